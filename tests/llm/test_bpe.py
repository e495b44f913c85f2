"""Encoding equals the tiktoken library, and decoding gives the text back."""

import os
import tracemalloc

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ledgerline.llm import bpe

TOKENS = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
ENCODER = bpe.BytePairEncoder(TOKENS)
EXPECTED = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(TOKENS) if t})
ODD = ["", " ", "a" * 3000, "ab" * 1500 + "é" * 400, "\n\n \t x ", "it's I'LL 123 ½ 日本語 🙂", "\0\x01", "<|endoftext|>"]


def ids(texts):
    return [memoryview(e).cast("i").tolist() for e in ENCODER.encode(texts)]


def test_odd_texts():
    assert ids(ODD) == [EXPECTED.encode_ordinary(t) for t in ODD]


@settings(max_examples=100, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=200))
def test_any_text(text):
    assert ids([text]) == [EXPECTED.encode_ordinary(text)]


def test_memory_follows_no_number_of_texts():
    texts = [f"{k} " + "some words, again and again; " * 700 for k in range(200)]  # 4 million characters
    ENCODER.encode(texts[:1])
    tracemalloc.start()
    try:
        coded = ENCODER.encode(texts)
        peak = tracemalloc.get_traced_memory()[1] - sum(map(len, coded))
    finally:
        tracemalloc.stop()
    assert peak < 30_000_000
    assert memoryview(coded[7]).cast("i").tolist() == EXPECTED.encode_ordinary(texts[7])


def test_decoding_null_and_unknown_ids(spark):
    decode = lambda rows: bpe.decode_documents(spark.createDataFrame(rows, "k int, ids array<int>").coalesce(1), TOKENS).collect()
    assert [bytes(r["decoded"]) for r in decode([(1, None), (2, []), (3, [5, 300]), (4, None), (5, [7])])] == [b"", b"", TOKENS[5] + TOKENS[300], b"", TOKENS[7]]
    for wrong in (None, -1, len(TOKENS)):
        with pytest.raises(PythonException):
            decode([(1, [5, wrong])])


def test_round_trip_keeps_rows_and_columns(spark):
    rows = [(1, "the same"), (1, "the same"), (None, None), *enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS ids", "'y' AS decoded")
    coded = bpe.decode_documents(bpe.encode_documents(docs, TOKENS), TOKENS)
    assert coded.columns == ["doc_id", "ids", "decoded"]
    assert sorted(bytes(r["decoded"]) for r in coded.collect()) == sorted((t or "").encode() for _, t in rows)
    assert bpe.encode_documents(docs.limit(0), TOKENS).count() == 0
