"""Spans of made-up credentials, and the limits that the randomness tests get."""

import random

from pyspark.sql import functions as F

from ledgerline.llm import secrets

NONE = [2.0] * len(secrets.LENGTHS)


def test_patterns():
    # All credentials here are made up for the test.
    text = 'é API_KEY = "abc123" token: short AKIA' + "Z9" * 8 + " AKIA12 " + "0a" * 12 + " password:12345"
    found = secrets.find_secrets(text, NONE)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", 'API_KEY = "abc123'), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12)]
    assert secrets.find_secrets(None, NONE) == secrets.find_secrets("", NONE) == []
    assert secrets.find_secrets("\u017fecret=abcdefgh to\u212aen=abcdefgh", NONE) == []  # look-alike letters are not the keyword's


def random_keys(count, length=40):
    # Random strings made up for the test stand for keys.
    draw = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    return ["".join(draw.choices(letters, k=length)) for _ in range(count)]


def found_tokens(docs):
    spans = docs.select("text", F.explode(secrets.span_finder(secrets.cut_offs())("text")).alias("s"))
    return [r[0] for r in spans.select(F.substring("text", F.col("s.start") + 1, F.col("s.end") - F.col("s.start"))).collect()]


def test_random_keys_are_found_whatever_else_there_is(spark):
    keys = random_keys(200)
    docs = spark.createDataFrame([(f"see {k} there",) for k in keys], "text string")
    alone = set(found_tokens(docs))
    assert len(alone) >= 190 and alone <= set(keys)
    slugs = [f"session-{2000 + k % 40}-chapter-{k}-of-the-long-story" for k in range(3000)]
    among = found_tokens(docs.unionByName(spark.createDataFrame([(s,) for s in slugs], "text string")))
    assert set(among) & set(keys) == alone and len(set(among) - set(keys)) <= 30


def test_cut_offs_rise_as_tokens_get_shorter():
    cuts = secrets.cut_offs()
    assert len(cuts) == len(secrets.LENGTHS) and cuts[0] > cuts[-1] > 0


def test_repeated_rows_very_long_texts_and_none(spark):
    key = random_keys(1)[0]
    docs = spark.createDataFrame([(f"{'word ' * 200_000}{key}",), (key,), (key,)], "text string")
    assert found_tokens(docs) == [key] * 3 and found_tokens(docs.limit(0)) == []


def test_a_token_that_a_pattern_has_found_is_not_found_again():
    # All credentials here are made up for the test.
    text = "token=abcdef0123456789abcdef01 x1y2z3x1y2z3x1y2z3 " + "0a" * 12 + " secret: q1w2e3r4t5y6u7i8o9"
    found = secrets.find_secrets(text, [0.0] * len(secrets.LENGTHS))
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", "token=abcdef0123456789abcdef01"), ("hex", "abcdef0123456789abcdef01"),
        ("random", "x1y2z3x1y2z3x1y2z3"), ("hex", "0a" * 12), ("assign", "secret: q1w2e3r4t5y6u7i8o9")]


def test_redaction(spark):
    docs = spark.createDataFrame([("a token=abcdef01 b",), (None,), ("",), ("plain",)], "text string")
    assert [r[0] for r in docs.select(secrets.redactor(NONE)("text")).collect()] == ["a [SECRET] b", None, "", "plain"]
