"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every slot of the filter holds one bit for each language. Looking up an n-gram
gives at once all the languages that use it. A text's n-grams are counted by
language, the counts are corrected for the filter's false positives, and the
language that knows the largest share of the n-grams wins."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.quality import fold
from ledgerline.llm.staging import stage, text_slices
from ledgerline.sources import tables

GRAM = 4
RARE = 50_000  # an n-gram counts as used from one in so many of a language's n-grams, so a language has no more of them
SLOTS_PER_GRAM = 16
UNKNOWN = "und"
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_lower: np.ndarray | None = None


def _lower_letters() -> np.ndarray:
    """Code point of each letter's lower-case form; 0 for everything that is not a letter."""
    global _lower
    if _lower is None:
        _lower = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))], np.uint64)
    return _lower


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts, the index of each one's text, and whether each
    text has a letter. An n-gram has one place that is not a letter at most."""
    gap = "\0" * GRAM  # keeps n-grams from spanning two texts
    codes = _lower_letters()[np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + GRAM for t in texts])
    letter = codes > 0
    lettered = np.bincount(owner[letter], minlength=len(texts)) > 0
    size = len(codes) - GRAM + 1
    letters, hashes = np.zeros(size, np.int8), np.zeros(size, np.uint64)
    for k in range(GRAM):
        letters += letter[k:k + size]
        hashes += codes[k:k + size] * _PRIMES[k]
    used = letters >= GRAM - 1
    hashes = hashes[used]
    return (hashes ^ hashes >> np.uint64(29)) * _PRIMES[1], owner[:size][used], lettered


@dataclass
class LanguageFilter:
    """``masks``: for each slot, the bits of its languages in 64-bit words."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """Fill the filter with each language's n-gram hashes, two slots for each."""
        most = max((len(g) for g in grams.values()), default=0)
        bits = max(10, int(most * SLOTS_PER_GRAM).bit_length())
        own = cls(list(grams), np.zeros((1 << bits, len(grams) // 64 + 1), np.uint64))
        for k, hashes in enumerate(grams.values()):
            for slots in own._slots(hashes):
                own.masks[slots, k // 64] |= np.uint64(1 << k % 64)
        return own

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = len(self.masks).bit_length() - 1
        return hashes >> np.uint64(64 - bits), hashes & np.uint64(len(self.masks) - 1)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score of each text. The score is the winner's part of all languages'
        corrected shares; 0 for a text that no language knows, which gets the first language."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        hashes, owner, lettered = text_grams(texts)
        first, second = self._slots(hashes)
        known = self.masks[first] & self.masks[second]
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        shares = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            bit = np.uint64(k % 64)
            false = (self.masks[:, k // 64] >> bit & np.uint64(1)).mean()**2
            hits = np.bincount(owner[(known[:, k // 64] >> bit & np.uint64(1)).astype(bool)], minlength=len(texts))
            shares[:, k] = np.maximum(hits / total - false, 0) / (1 - false)
        best, whole = shares.argmax(axis=1), np.maximum(shares.sum(axis=1), 1e-12)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        return names, np.where(lettered, shares.max(axis=1) / whole, 0.0).tolist()


def train(docs: DataFrame) -> LanguageFilter:
    """Learn the n-grams of each language from all rows of ``docs`` (text, lang) whose lang is not null.

    N-grams are counted over all the texts; those that make up at least one in RARE of a
    language's go into the filter. Languages are ordered by the amount of their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            hashes, owner, _ = text_grams(texts)
            langs, codes = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            for k, lang in enumerate(langs):
                grams, counts = np.unique(hashes[codes[owner] == k], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [str(lang)] * len(grams), "gram": grams.view(np.int64), "n": counts})

    counts = (docs.filter("lang is not null and text is not null").select("text", "lang")
              .mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = stage(counts, "language-grams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").collect()}
    grams = {}
    for lang, total in totals.items():
        kept = counts.filter((F.col("lang") == lang) & (F.col("n") * RARE >= total)).select("gram").toPandas()  # RARE rows at most
        grams[lang] = kept["gram"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter.build(grams)


def identifier(model: LanguageFilter) -> Callable[[Column], Column]:
    """A column function from text to a struct of ``lang`` and ``score``; ``und`` for a null
    text or one without letters."""
    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict(own) for _, own in text_slices([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})], "text")]
            yield pd.DataFrame({"lang": [x for names, _ in parts for x in names], "score": [x for _, s in parts for x in s]})
    return identify


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents outside the held-out quarter."""
    docs = tables.read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = docs.select("doc_id", held_out.alias("held_out"), identifier(train(docs.filter(~held_out)))("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
