"""Benchmark text in documents against a plain search for every window."""

import random
import re

from pyspark.sql import functions as F

from ledgerline.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    words, hit, names = plain_words(text), set(), set()
    for name, own in items:
        own = plain_words(own)
        size = min(window, len(own))
        for run in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} - {()}:
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) == run:
                    hit |= set(range(at, at + size))
                    names.add(str(name) if name is not None else "")
    return len(words), len(hit), sorted(names)


def made_up_tables():
    random.seed(11)
    prose = lambda n, letters="abcd": " ".join(random.choice(letters) for _ in range(n))
    items = [(k, prose(random.choice((3, 4, 5, 9, 30)))) for k in range(25)]
    items += [(3, "one more text of item three"), (90, None), (91, ""), (92, "--"), (None, "Zwölf Ärzte, 12 Tests"), (93, "unique"), (94, items[0][1])]
    docs = [(k, prose(random.randrange(80), "abcdeF") + ".") for k in range(40)]
    docs += [(50, None), (51, ""), (52, "?!"), (53, "the UNIQUE thing"), (54, "zwölf ärzte 12 tests"), (1, docs[1][1]), (None, items[4][1]), (55, "a b " * 20_000)]
    return docs, items


def test_equals_every_window(spark, monkeypatch):
    docs, items = made_up_tables()
    want = sorted((doc or -1, *expected(text, items, 5)) for doc, text in docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("found", "item_id", "key")})
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (decontaminate.BLOCK_WORDS, 60):  # in one automaton, and in several
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
        found = decontaminate.find_benchmark_text(table, benchmark, window=5)
        assert found.columns == ["doc_id", "text", "item_id", "key", "found"]
        assert sorted((r.doc_id or -1, r.found.n_words, r.found.n_hit, r.found["items"]) for r in found.collect()) == want
    assert decontaminate.find_benchmark_text(table.limit(0), benchmark).count() == 0
    assert decontaminate.find_benchmark_text(table, benchmark.limit(0)).filter("found.n_hit > 0").count() == 0


def test_long_items_go_in_as_pieces(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PIECE_WORDS", 7)
    words = " ".join(f"w{i}" for i in range(40))
    found = decontaminate.find_benchmark_text(spark.createDataFrame([(f"x {words} y",)], "text string"), spark.createDataFrame([(1, words)], "item_id long, text string"))
    assert [tuple(s) for s in found.first().found.spans] == [(1, 41)]


def test_removal(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = [(1, f"Before it, {item.upper()}! and eleven or more words that follow on after this passage here."), (2, item), (3, None), (4, "nothing of it"), (5, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("found", F.lit("own"))
    left = decontaminate.remove_benchmark_text(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [
        (1, "Before it, ! and eleven or more words that follow on after this passage here."), (3, None), (4, "nothing of it"), (5, "")]
