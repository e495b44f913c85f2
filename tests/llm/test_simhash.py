"""Fingerprints against Spark's own hash, groups against all pairs."""

import random

from pyspark.sql import functions as F

from ledgerline.llm import simhash
from tests.llm.brute import components


def signed(x):
    return x - 2**64 if x >> 63 else x


def test_one_shingle_has_its_hash(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("the quick brown"))).first()[0]
    assert signed(simhash.simhash(" The\tQUICK brown\n")) == expected
    assert simhash.simhash("") == simhash.simhash(" \n") == 0


def test_groups_equal_all_pairs(spark, monkeypatch):
    random.seed(1)
    values = {0}
    for size in [0] * 50 + [3] * 20 + [80] * 3:
        own = random.getrandbits(64)
        values.add(own)
        for _ in range(size):
            near = own
            for bit in random.sample(range(64), random.choice([1, 2, 3])):
                near ^= 1 << bit
            values.add(near)
            own = random.choice([own, near])
    values = sorted(values)
    table = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    for distance in (0, 2, 3):
        pairs = [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= distance]
        expected = components(map(signed, values), [(signed(a), signed(b)) for a, b in pairs])
        for group in (4, 32):
            monkeypatch.setattr(simhash, "PAIRED_GROUP", group)
            links = simhash.link_fingerprints(table, distance)
            assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= distance for r in links.collect())
            roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
            assert {v: roots.get(v, v) for v in map(signed, values)} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "one two three four"), (3, "ONE two  three four"), (3, "one two three four"), (9, None), (8, ""),
                                  (None, "alone here by itself now")], "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 0), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
