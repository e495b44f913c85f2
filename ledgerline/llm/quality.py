"""Quality classifier: gradient-boosted trees over statistics of a document's text.

The trees are grown on histograms of binned statistics from a bounded sample of
labelled documents, and flattened into arrays, so that numpy walks every tree
for a whole batch of documents at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import hash_sample
from ledgerline.sources import tables

TRAINING_ROWS = 20_000  # labelled documents the trees are grown on, at most
KEEP_SCORE = 0.3
TREES, DEPTH, BINS, LEARNING_RATE, SMOOTHING = 120, 4, 64, 0.1, 2.0

STATISTICS = ("log_chars", "log_words", "mean_word", "longest_word", "lower", "upper", "digits", "space", "prose_marks",
              "symbols", "distinct_words", "distinct_pairs", "distinct_triples", "top_word", "repeated_next",
              "letterless_words", "marked_words", "distinct_lines", "mean_line")
_CLASSES = 6  # lower or uncased letter, upper, digit, white space, prose mark, other


def _character_classes() -> np.ndarray:
    table = np.full(0x110000, 5, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = 1 if char.isupper() else 0
        elif char.isdigit():
            table[code] = 2
        elif char.isspace():
            table[code] = 3
    table[[ord(c) for c in ".,;:'\"?!-()"]] = 4
    return table


_class_table: np.ndarray | None = None


def text_statistics(text: str | None) -> list[float]:
    """The values of STATISTICS; all zero for a null text or one without words."""
    global _class_table
    if _class_table is None:
        _class_table = _character_classes()
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    classes = _class_table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    shares = np.bincount(classes, minlength=_CLASSES) / len(classes)
    seen: dict[str, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    pairs = ids[:-1] * len(seen) + ids[1:]
    triples = pairs[:-1] * np.int64(1_000_003) + ids[2:]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line]
    letters = sum(1 for w in seen if not any(map(str.isalpha, w)))
    marked = sum(1 for w in seen if not w[-1].isalnum() and not w[-2:-1].isalnum())
    return [np.log1p(len(text)), np.log1p(len(words)), lengths.mean(), lengths.max(), *shares,
            len(seen) / len(words), _distinct(pairs), _distinct(triples), np.bincount(ids).max() / len(words),
            float((ids[1:] == ids[:-1]).mean()) if len(ids) > 1 else 0.0, letters / len(seen), marked / len(seen),
            len(set(lines)) / max(len(lines), 1), len(text) / max(len(lines), 1)]


def _distinct(values: np.ndarray) -> float:
    return len(np.unique(values)) / len(values) if len(values) else 1.0


@dataclass
class BoostedTrees:
    """Full binary trees of one depth as arrays: ``feature`` and ``threshold`` by tree and
    inner node, ``leaf`` by tree and leaf. A node's children are 2n + 1 and 2n + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        if not len(rows):
            return np.zeros(0)
        trees = np.arange(len(self.feature))[None]
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        line = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(self.leaf.shape[1])) if len(self.feature) else 0):
            right = rows[line, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        logit = self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-logit))


def grow_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Fit boosted trees for the logistic loss. Without rows every score is one half;
    with one label only, all scores are near that label's smoothed share."""
    inner, width = 2**depth - 1, rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, 2**depth)))
    if not len(rows) or labels.min() == labels.max():
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)  # bin <= k just if value <= cut k
    offsets = np.arange(width) * BINS
    logit = np.full(len(rows), model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-logit))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            keys = ((node - first)[:, None] * (width * BINS) + offsets + binned).ravel()
            shape = (count, width, BINS)
            g = np.bincount(keys, np.repeat(slope, width), count * width * BINS).reshape(shape).cumsum(axis=2)
            h = np.bincount(keys, np.repeat(weight, width), count * width * BINS).reshape(shape).cumsum(axis=2)
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + SMOOTHING) + (whole_g - g)**2 / (whole_h - h + SMOOTHING) - whole_g**2 / (whole_h + SMOOTHING)
            gain[(h < 1) | (whole_h - h < 1)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, flat in enumerate(best):
                column, cut = divmod(int(flat), BINS)
                if gain[k, column, cut] > 1e-6 and cut < len(cuts[column]):
                    model.feature[tree, first + k] = column
                    model.threshold[tree, first + k] = cuts[column][cut]
            own = model.feature[tree, node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), own] > model.threshold[tree, node])
        leaf = node - inner
        model.leaf[tree] = LEARNING_RATE * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + SMOOTHING)
        logit += model.leaf[tree][leaf]
    return model


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(1))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Grow trees on the texts of up to ``training_rows`` labelled documents, taken by hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1). Ids or labels that
    are null, and ids with conflicting labels, are left out."""
    labels = labels.filter("doc_id is not null and quality in (0, 1)")
    chosen = (labels.filter(hash_sample("doc_id", labels.count(), training_rows)).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).filter("quality = other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("doc_id", "quality"))
    measure = F.udf(lambda text: [float(x) for x in text_statistics(text)], "array<double>")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("quality", measure("text").alias("row")).collect())  # bounded by training_rows
    rows = np.array([r["row"] for r in sample], float).reshape(-1, len(STATISTICS))
    return grow_trees(rows, np.array([r["quality"] for r in sample], float))


def scorer(model: BoostedTrees) -> Callable[[Column], Column]:
    """A column function from text to its score; null and empty texts get one too."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([text_statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))
            yield pd.Series(model.score(rows))
    return score


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    docs = tables.read_table(spark, tables_dir, "documents")
    labels = tables.read_table(spark, tables_dir, "labels")
    model = train(docs, labels.filter(fold(F.col("doc_id"), 5) != 0))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), scorer(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
