"""Spellings grouped by what bears them, against a plain model, and the usual duration of a group."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.rollup import smallest_covering
from ledgerline.operators.spellings import distinct_spellings, spelling_groups
from tests.support import rows


def plain_groups(seen, share):
    """``share`` is a whole number of hundredths."""
    borne = defaultdict(set)
    for thing, name in seen:
        borne[thing].add(name)
    count = Counter(n for names in borne.values() for n in names)
    both = Counter(p for names in borne.values() for p in combinations(sorted(names), 2))
    group = {n: {n} for n in count}
    for (a, b), n in both.items():
        if n * 100 >= share * min(count[a], count[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for name in group[b]:
                group[name] = group[a]
    return sorted((n, count[n], min(group[n], key=lambda m: (-count[m], m))) for n in count)


@settings(max_examples=5, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([5, 30, 100]))
def test_groups_equal_a_plain_model(spark, seed, share):
    pick = random.Random(seed)
    names = ["A", "a", " A", "Ä", "B", "b", "\U0001F600", "�", "C"]
    seen = [(pick.randrange(40), names[min(int(pick.expovariate(0.5)), 8)]) for _ in range(90)]
    found = spelling_groups(spark.createDataFrame(seen, "thing int, name string"), ["thing"], "name", share / 100)
    assert rows(found) == sorted(plain_groups(seen, share), key=repr)


def test_a_pair_exactly_on_the_limit_is_linked(spark):
    # Of 100 things that bear y, 7 also bear x; 0.07 * 100 is a little over 7 in binary.
    seen = [(i, "y") for i in range(100)] + [(i, "x") for i in range(93, 300)]
    df = spark.createDataFrame(seen, "thing int, name string")
    assert rows(spelling_groups(df, ["thing"], "name", 0.07)) == [("x", 207, "x"), ("y", 100, "x")]
    assert rows(spelling_groups(df, ["thing"], "name", 0.08)) == [("x", 207, "x"), ("y", 100, "y")]


def test_repeats_are_dropped_where_a_things_rows_meet(spark):
    seen = spark.createDataFrame([(k % 5, "x") for k in range(20)], "thing int, name string")
    found = distinct_spellings(seen, ["thing"], "name")
    above, *below = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in above and len(below) == 1 and "Aggregate" not in below[0]
    assert rows(found) == [(k, "x") for k in range(5)]


def test_no_spellings(spark):
    assert rows(spelling_groups(spark.createDataFrame([], "thing int, name string"), ["thing"], "name")) == []


def test_smallest_covering(spark):
    made = [("a", float(v)) for v in range(1, 11)] + [("b", 5.0)] * 9 + [("b", 7.0), ("b", 8.0), ("c", 3.0)]
    found = smallest_covering(spark.createDataFrame(made, "k string, v double"), ["k"], "v", 0.9)
    assert rows(found) == [("a", 9.0), ("b", 7.0), ("c", 3.0)]
