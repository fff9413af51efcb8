"""The stages one by one on made-up rows, and the whole pipeline on stored tables."""

import corpus_pipeline as pipeline
from rentwise.llm import simhash
from rentwise.sources.tables import read_table


def test_one_document_of_each_group_stays(spark):
    same = "one two three four five six seven eight nine ten"
    rows = [(5, same), (3, same), (3, same), (8, "quite another text of its own, with more words"), (None, same), (9, None), (7, ""), (8, "the id of another text, given out twice by mistake")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = pipeline.keep_one_of_each(docs, simhash.near_duplicate_components(docs))
    assert sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is None, i)) == [3, 7, 8, 8, None]


def test_stages_shrink_the_corpus_and_keep_its_columns(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, size = docs.columns, docs.count()
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.saved(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns and 0 < docs.count() <= size
        size = docs.count()
    assert pipeline.run(spark, small_dir).count() == size


def test_stages_take_an_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
