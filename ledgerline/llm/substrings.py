"""Remove passages of 50 words or more that an earlier document holds too.

Documents are searched for common passages through anchors: runs of 20 words,
hashed only where their position modulo 31 is in a difference cover. For any two
positions, some shift below 31 takes both into the cover, so two copies of a
50-word window always share an anchor at the same place within them. Around the
anchors that occur in more than one document the search extends to every whole
window, and a window is dropped where a document with a smaller id has it too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import hex_sha256, stage, text_slices
from ledgerline.sources import tables

WINDOW = 50
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)  # every difference modulo 31 is one of two members
ANCHOR = WINDOW - PERIOD + 1


class Words:
    """The words of a text, split at ASCII white space, as slices of one byte line."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.line = b" ".join(self.words)
        self.ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1) - 1
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if self.words else self.ends

    def hashes(self, first: np.ndarray, length: int) -> np.ndarray:
        """64-bit hashes of the runs of ``length`` words from each of the positions ``first``."""
        digest, line = xxhash.xxh3_64_intdigest, self.line
        return np.array([digest(line[s:e]) for s, e in zip(self.starts[first].tolist(), self.ends[first + length - 1].tolist())],
                        np.uint64).view(np.int64)


def _anchors(words: Words, _: object) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors; none for a text shorter than a window."""
    count = len(words.words)
    places = np.arange(count - ANCHOR + 1 if count >= WINDOW else 0)
    places = places[np.isin(places % PERIOD, COVER)]
    return places, words.hashes(places, ANCHOR)


def _windows(words: Words, anchors: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows that hold one of the anchors early enough."""
    near = np.zeros(len(words.words) + 1, np.int64)
    places = np.array(anchors)
    np.add.at(near, np.maximum(places - PERIOD + 1, 0), 1)
    np.add.at(near, places + 1, -1)
    places = np.nonzero(near.cumsum()[:max(len(words.words) - WINDOW + 1, 0)])[0]
    return places, words.hashes(places, WINDOW)


def _hash_runs(rows: DataFrame, find, found: str | None = None) -> DataFrame:
    """A row (doc, row_key, hash, place) for each run of words that ``find`` picks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            lists = batch.column(found).to_pylist() if found else [None] * len(texts)
            parts = [find(Words(text), own) for text, own in zip(texts, lists)]
            counts = [len(places) for places, _ in parts]
            repeat = np.repeat(np.arange(len(parts)), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(repeat)), batch.column("row_key").take(pa.array(repeat)),
                 pa.array(np.concatenate([h for _, h in parts] or [[]]).astype(np.int64)),
                 pa.array(np.concatenate([p for p, _ in parts] or [[]]).astype(np.int32))], names=["doc", "row_key", "hash", "place"])

    return rows.mapInArrow(run, "doc long, row_key long, hash long, place int")


def _shared(runs: DataFrame, later_only: bool) -> DataFrame:
    """Places by row of the runs that several documents hold; with ``later_only`` not those of
    the first such document."""
    several = runs.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    # Written first, so that the join has plain tables on both sides and Spark can split a very common run.
    found = runs.join(stage(several.select("hash", "first"), "shared-runs"), "hash")
    if later_only:
        found = found.filter("doc > first")
    return found.groupBy("row_key").agg(F.collect_set("place").alias("places"))


def repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Places of the windows to drop, by ``row_key`` (see that function)."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"), row_key(doc_id, text).alias("row_key")) \
        .filter("doc is not null and text is not null")
    anchors = stage(_shared(stage(_hash_runs(rows, _anchors), "anchors"), later_only=False), "shared-anchors")
    windows = stage(_hash_runs(rows.join(anchors, "row_key"), _windows, "places"), "windows")
    return stage(_shared(windows, later_only=True), "repeated-windows")


def row_key(doc_id: str, text: str) -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64(doc_id, text)


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one space.

    Windows are judged on the texts as given. A document without an id keeps all its words and
    removes none elsewhere; rows with the same id don't affect each other. A null text has no words."""
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for own, starts in zip(texts, places):
            words = (own or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            if starts is not None:
                np.add.at(gone, starts, 1)
                np.add.at(gone, np.asarray(starts) + WINDOW, -1)
            gone = gone.cumsum()[:-1] > 0
            left = [w for w, drop in zip(words, gone.tolist()) if not drop] if gone.any() else words
            out.append((len(words), int(gone.sum()), b" ".join(left).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_key(doc_id, text).alias("row_key"))
    return (rows.join(repeated_windows(docs, doc_id, text), "row_key", "left")
            .select("doc_id", cut("text", "places").alias("cut")).select("doc_id", "cut.*"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many go as repeats, and a digest of what is kept."""
    found = drop_repeats(tables.read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", hex_sha256(F.col("kept")).alias("kept_sha256"))
