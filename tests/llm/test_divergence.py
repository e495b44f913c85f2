"""Distances between sources and their telling terms against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least=3, top=200):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def share(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 1) // (total + len(kept)) for t in kept}

        p, whole = share(own), Counter()
        pairs = []
        for (other_lang, other), theirs in counts.items():
            if other_lang == lang:
                whole += theirs
                if other != source:
                    q = share(theirs)
                    pairs.append((-sum((p[t] - q[t])**2 // q[t] for t in kept), other.encode()))
        q = share(whole)
        terms = [(-((p[t] - q[t])**2 // q[t]), t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    random.seed(5)
    words = ["".join(random.choice("abcdeéßДж中") for _ in range(random.choice((1, 3, 7, 8, 9, 15, 17, 30, 70)))) for _ in range(120)]
    rows = [(" ".join(random.choices(words, k=random.randrange(60))) + random.choice("-.5 A"), random.choice(["en", "de", None]), random.choice(["a", "b", "ab", "é", None]))
            for _ in range(150)]
    return rows + [(None, "en", "only-null"), ("", "xx", "a"), ("Word word", "xx", "b"), ("x" * 50_000, "en", "a"), *[("Same Text again", "de", "a")] * 4]


def test_equals_plain_counting(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumns({c: F.lit("clash") for c in ("term", "n", "part", "item")})
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == expected(rows)
    few = divergence.source_divergence(docs, least_documents=5, top_terms=2)
    assert sorted(map(tuple, few.collect())) == expected(rows, 5, 2)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_small_slices_and_blocks_change_nothing(spark, monkeypatch):
    rows = made_up_rows()
    for name, value in (("SLICE_BYTES", 500), ("MATRIX_CELLS", 40), ("SOURCE_BLOCK", 2)):
        monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == expected(rows)


def test_shares_are_exact_for_large_counts():
    counts, total = [0, 1, 10**12, 8 * 10**15], 9 * 10**15
    assert divergence.shares(np.array(counts), np.array([total])).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]
