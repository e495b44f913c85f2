"""Removed passages against every window of every document."""

import random

from ledgerline.llm import substrings


def expected(rows):
    out = []
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 49):
            window = words[k:k + 50]
            for other, own in rows:
                if doc is not None and other is not None and other < doc:
                    own = (own or "").split()
                    if any(own[j:j + 50] == window for j in range(len(own) - 49)):
                        gone |= set(range(k, k + 50))
        out.append((doc or -1, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_equals_all_windows(spark):
    random.seed(3)
    prose = lambda n: " ".join(random.choice("abcdefghij") + str(random.randrange(50)) for _ in range(n))
    passages = [prose(n) for n in (49, 50, 51, 80, 130)]
    rows = [(k, " ".join([prose(random.randrange(60)), *random.sample(passages, 2), prose(random.randrange(60))])) for k in range(14)]
    rows += [(20, rows[0][1]), (20, rows[1][1]), (21, None), (22, ""), (None, rows[0][1]), (23, "x " * 120), (24, "x " * 60), (25, passages[0])]
    found = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.kept) for r in found.collect()) == expected(rows)
    assert substrings.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cover_has_every_difference():
    found = {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER}
    assert found == set(range(substrings.PERIOD))
