"""Aligned tokens against both tokenizer libraries and a plain comparison of byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from rentwise.llm import token_alignment
from rentwise.llm.byte_bpe import text_slices
from rentwise.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]

# made-up texts: special names, white space, characters of several tokens, a space character that is not given back
TEXTS = [
    None, "", " ", "a", "Hello world, hello   World!\n\n\tend ", "<|endoftext|> </s> <s> <unk> <0x41>", "naïve façade — 東京 🙂🙂 é́",
    "a▁b", "\x00\x01 x\x7f", "x" * 3000, "internationalisation antidisestablishmentarianism 1234567890", "don't we'll I'M", "  two", "two  ", " 　 z",
]


def ranges(tokens):
    end, found = 0, []
    for number, token in tokens:
        found.append((number, end, end + len(token)))
        end += len(token)
    return found


def plain(texts):
    """All columns but the id, by comparing every token of one side with every one of the other."""
    byte_level = tokenizers.Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    ranks = {number: token for token, number in token_alignment.byte_level_ranks(FILES[0]).items()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    documents, counts = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = ranges((i, ranks[i]) for i in byte_level.encode(raw.decode(), add_special_tokens=False).ids) if text else []
        b = ranges((i, token_alignment.piece_bytes(pieces, i)) for i in pieces.encode(text)) if text else []
        if not text or b"".join(token_alignment.piece_bytes(pieces, i) for i, *_ in b) != raw:
            documents.append(([], [], []))
            continue
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        documents.append((a, b, links))
    most = defaultdict(int)
    for (_, j), count in counts.items():
        most[j] = max(most[j], count)
    for a, b, links in documents:
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        yield len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest


def found(frame):
    return sorted((tuple(row) for row in token_alignment.aligned_tokens(frame, *FILES).collect()), key=str)


@pytest.mark.parametrize("merge,links", [(1 << 20, 4_000_000), (50, 100)])
def test_alignment_equals_plain_comparison(spark, monkeypatch, merge, links):
    monkeypatch.setattr(token_alignment, "MERGE_CHARS", merge)
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", links)
    texts = [*TEXTS, *TEXTS[4:6]]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, links string").coalesce(2)
    assert found(frame) == sorted(((i, *row) for i, row in enumerate(plain(texts))), key=str)


def test_long_texts_are_aligned_in_slices(spark, monkeypatch):
    text = " ".join(f"word{i} ünd  so\nweiter" for i in range(300))  # made up
    monkeypatch.setattr(token_alignment, "text_slices", lambda whole: text_slices(whole, 200))
    frame = spark.createDataFrame([(0, text), (1, "a▁ " + text)], "doc_id long, text string")
    assert found(frame) == [(i, *row) for i, row in enumerate(plain([text, "a▁ " + text]))]


def test_documents_of_the_table(spark, odd_dir):
    rows = read_table(spark, odd_dir, "documents").where("length(text) < 3000 OR text IS NULL").limit(60).collect()
    frame = spark.createDataFrame([(i, row.text) for i, row in enumerate(rows)], "doc_id long, text string")
    assert found(frame) == sorted(((i, *row) for i, row in enumerate(plain([row.text for row in rows]))), key=str)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_only_a_few_chunks_are_in_a_batch(spark, monkeypatch):
    batches = {}

    def recorded(frame, name, save=token_alignment.saved):
        batches[name] = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        return save(frame, name)

    monkeypatch.setattr(token_alignment, "saved", recorded)
    assert len(found(spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string"))) == len(TEXTS)
    assert batches["aligned-documents"] == token_alignment.CHUNKS_AT_ONCE
