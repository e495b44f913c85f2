"""Spans and extensions of prefix hashes, and edits against a plain version."""

import os
import random
from difflib import SequenceMatcher

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm.fingerprints import PrefixHashes, fingerprint_edits, likeness


@settings(max_examples=60, deadline=None)
@given(st.text("ab", max_size=40), st.text("ab", max_size=40), st.integers(0, 40), st.integers(0, 40))
def test_common_extension(a, b, i, j):
    i, j = min(i, len(a)), min(j, len(b))
    expected = next((k for k, (x, y) in enumerate(zip(a[i:], b[j:])) if x != y), min(len(a) - i, len(b) - j))
    assert PrefixHashes(a).common_extension(i, PrefixHashes(b), j) == expected


def made_up_text(draw, length):
    return "".join(draw.choices("abcdefghij klmnop.", k=length))


def test_shared_text_counts_wherever_it_lies():
    draw = random.Random(4)
    mark = lambda text: PrefixHashes(text).fingerprint()
    for length in (2_000, 9_000, 60_000):
        text = made_up_text(draw, length)
        assert likeness(mark(text), mark("x" + text + "y")) > 0.9
        assert likeness(mark(text), mark(made_up_text(draw, 50) + text + made_up_text(draw, 50))) > 0.85
        assert likeness(mark(text), mark(made_up_text(draw, length))) < 0.02
        middle = made_up_text(draw, length // 2) + text[:length // 2] + made_up_text(draw, 9)
        plain = SequenceMatcher(None, text, middle, autojunk=False).find_longest_match().size / len(text) if length < 10_000 else 0.5
        assert abs(likeness(mark(text), mark(middle)) - plain) < 0.15


def test_repeated_ids_and_long_texts(spark):
    long = "long text " * 100_000
    rows = [(1, "a"), (1, "b"), (2, long), (2, long), (None, "c")]
    found = fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5 and {r.fingerprint for r in found if r.doc_id == 2} == {PrefixHashes(long).fingerprint()}


def test_edits(spark):
    texts = {k: None if k == 4 else f"text {k} " * (k * 7 % 30) for k in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("fingerprint", F.lit(0))
    found = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    for k in texts:
        own, after = texts[k] or "", texts[(k - 1) % 60] or ""
        cut = len(own) // 3
        assert (found[k].n_chars, found[k].edited) == (len(own), own[:len(own) - cut] + after[:cut])
        assert found[k].fingerprint == PrefixHashes(own).fingerprint()
        assert found[k].same_start == len(os.path.commonprefix([own, found[k].edited]))
        assert found[k].near_edited == likeness(found[k].fingerprint, found[k].edited_fingerprint)
        assert not own or found[k].near_edited > 0.5 or found[k].n_chars < 3
    assert fingerprint_edits(docs.limit(0)).count() == 0
