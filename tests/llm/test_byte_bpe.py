"""Byte-level BPE: against tiktoken, exact round trips, appends and edits."""

import hashlib
import os
import random

import pytest
import tiktoken

from rentwise.llm import byte_bpe

# Texts made up for these tests.
TEXTS = [
    None,
    "",
    " ",
    "Hello world, it's a test. We'll see!",
    "  two  spaces\t\ttabs\r\n\n  end  ",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40,
    "naïve façade ÄÖÜß 日本語のテキスト 🙂🙂 12345 ١٢٣",
    "<|endoftext|> is ordinary text",
    " " * 300 + "x" + " " * 7,
    "word " * 3000,
    "a\x00b\x1fc",
]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(ranks_path), special_tokens={})


def test_digests_match_the_library(spark, ranks_path, library):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "again"), (None, "no id", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = byte_bpe.token_digests(frame, ranks_path).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert by_id[i].n_tokens == len(ids)
        assert by_id[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert by_id[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert by_id[i].exact


def test_ids_decode_to_the_text(spark, ranks_path, library):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = byte_bpe.encode_texts(frame, ranks_path, ["doc_id"])
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in byte_bpe.decode_ids(encoded, ranks_path, ["doc_id"]).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_empty_table_gives_no_rows(spark, ranks_path):
    assert byte_bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), ranks_path).collect() == []


def test_long_texts_are_cut_only_between_pieces(library):
    text = "ab  cd ef\n gh 12 3 . x" * 50
    parts = list(byte_bpe.text_slices(text, 37))
    assert len(parts) > 5 and "".join(parts) == text
    assert [i for part in parts for i in library.encode_ordinary(part)] == library.encode_ordinary(text)


def test_appends_and_edits_equal_a_fresh_encoding(ranks_path):
    encoder = byte_bpe.PrefixEncoder(byte_bpe.load_ranks(ranks_path))
    dice = random.Random(5)
    piece = byte_bpe.EncodedPiece(encoder)
    for _ in range(60):
        piece.append(bytes(dice.choices(b"thention ers", k=dice.randrange(9))))
        assert piece.last == byte_bpe.EncodedPiece(encoder, piece.data).last
        start = dice.randrange(len(piece.data) + 1)
        end = min(len(piece.data), start + dice.randrange(4))
        piece.replace(start, end, bytes(dice.choices(b"aeiou th", k=dice.randrange(4))))
        assert piece.last == byte_bpe.EncodedPiece(encoder, piece.data).last
        assert piece.ids() == [encoder.ranks[part] for part in encoder._merge(piece.data)]


def test_an_edit_touches_only_its_surroundings(ranks_path):
    encoder = byte_bpe.PrefixEncoder(byte_bpe.load_ranks(ranks_path))
    piece = byte_bpe.EncodedPiece(encoder, b"therention" * 200)
    assert piece.replace(50, 51, b"xy") <= 3 * encoder.longest
    assert piece.ids() == encoder.encode(piece.data)


def test_tokens_stay_side_by_side_as_merging_leaves_them(ranks_path):
    encoder = byte_bpe.PrefixEncoder(byte_bpe.load_ranks(ranks_path))
    dice = random.Random(7)
    short = [token for token in encoder.ranks if len(token) < 4]
    repeated = [token for token in encoder.ranks if len(set(token)) == 1]
    for tokens in (list(encoder.ranks), short, repeated):
        for _ in range(4000):
            left, right = dice.choice(tokens), dice.choice(tokens)
            stays = encoder._merge(left + right) == [left, right]
            assert encoder.may_follow(encoder.ranks[left], encoder.ranks[right]) == stays, (left, right)
