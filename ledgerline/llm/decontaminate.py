"""Benchmark decontamination: find and remove passages of test items in training texts.

The items' words form a generalised suffix automaton, through which every text is
streamed word by word. The state reached tells the longest run of words, up to there,
that some item holds too. Runs as long as a window are benchmark text: they are cut out,
and a text that consists mostly of them goes whole.

The automaton is built and sent out for a block of items at a time, so that its size is
bounded; a benchmark of many blocks takes a pass over the texts for each of them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.staging import hex_sha256, stage, text_slices
from ledgerline.sources import tables

WINDOW = 10  # words
BLOCK_WORDS = 150_000  # of items in one automaton, which then takes about 100 MB of a worker
PIECE_WORDS = 10_000  # longer items go in as overlapping pieces
MOST_COVERED = 0.5  # part of a text's words that may be benchmark text if the rest is to stay
FOUND = "struct<n_words:bigint,n_hit:bigint,longest:int,spans:array<struct<start:int,end:int>>,items:array<string>>"

# Words are ASCII digits and letters, in lower case, and all non-ASCII characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class ItemAutomaton:
    """All runs of words within the items (name, words), and the items that hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.word_ids: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]  # by state: the next state for each word that can follow
        self.link, self.size = [-1], [0]  # the state of the longest suffix held elsewhere; the state's longest run
        coded = [(name, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words]) for name, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._note_windows(coded, window)

    def _extend(self, last: int, word: int) -> int:
        """The state for the run of ``last`` with ``word`` behind it, made if there is none."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new = self._state(self.size[last] + 1, {})
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.steps[at][word]
            self.link[new] = known if self.size[known] == self.size[at] + 1 else self._split(at, word, known)
        return new

    def _state(self, size: int, steps: dict[int, int], link: int = 0) -> int:
        self.steps.append(steps)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known``, which end in more places, a state of their own."""
        own = self._state(self.size[at] + 1, dict(self.steps[known]), self.link[known])
        self.link[known] = own
        while at >= 0 and self.steps[at].get(word) == known:
            self.steps[at][word] = own
            at = self.link[at]
        return own

    def _note_windows(self, coded: list[tuple[str, list[int]]], window: int) -> None:
        """``windows[k][state]``: number of the window of k words that ends where the state's runs end, or -1."""
        order = np.argsort(self.size, kind="stable").tolist()
        self.windows: dict[int, np.ndarray] = {}
        self.holders: list[list[str]] = []  # names of the items by window
        for k in sorted({min(window, len(words)) for _, words in coded}):
            cut = [-1] * len(order)  # the state that holds the last k words of a state's runs
            for state in order[1:]:
                cut[state] = cut[self.link[state]] if self.size[self.link[state]] >= k else state if self.size[state] >= k else -1
            names: dict[int, set[str]] = defaultdict(set)
            for name, words in coded:
                if min(window, len(words)) == k:
                    state = 0
                    for place, word in enumerate(words, 1):
                        state = self.steps[state][word]
                        if place >= k:
                            names[cut[state]].add(name)
            numbers = {state: len(self.holders) + i for i, state in enumerate(names)}
            self.holders += [sorted(own) for own in names.values()]
            self.windows[k] = np.array([numbers.get(c, -1) for c in cut], np.int32)

    def _stream(self, words: list[int]) -> tuple[list[int], list[int]]:
        """After each word: the state, and the length of the longest run of an item that ends there."""
        steps, link, size = self.steps, self.link, self.size
        state = length = 0
        states, lengths = [], []
        for word in words:
            after = steps[state].get(word)
            while after is None:  # every known word can follow the first state
                state = link[state]
                length = size[state]
                after = steps[state].get(word)
            state, length = after, length + 1
            states.append(state)
            lengths.append(length)
        return states, lengths

    def search(self, text: str) -> dict:
        """Benchmark text within ``text``: a value of the type FOUND."""
        words = words_of(text)
        ids = np.fromiter(map(self.word_ids.get, words, repeat(-1)), np.int32, len(words))
        limits = np.flatnonzero(np.diff(ids >= 0, prepend=False, append=False)).reshape(-1, 2)
        limits = limits[limits[:, 1] - limits[:, 0] >= min(self.windows, default=1)]  # a word of no item ends every run
        marks, found, longest = np.zeros(len(words) + 1, np.int64), set(), 0
        for start, end in limits.tolist():
            states, lengths = map(np.array, self._stream(ids[start:end].tolist()))
            for k, numbers in self.windows.items():
                own = np.where(lengths >= k, numbers[states], -1)
                ends = np.flatnonzero(own >= 0) + start + 1
                if len(ends):
                    np.add.at(marks, ends - k, 1)
                    np.add.at(marks, ends, -1)
                    found.update(own[own >= 0].tolist())
                    longest = max(longest, int(lengths[own >= 0].max()))
        spans = np.flatnonzero(np.diff(marks.cumsum()[:-1] > 0, prepend=False, append=False)).reshape(-1, 2) if found else np.zeros((0, 2), int)
        return {"n_words": len(words), "n_hit": int((spans[:, 1] - spans[:, 0]).sum()), "longest": longest,
                "spans": [{"start": a, "end": b} for a, b in spans.tolist()], "items": sorted(set().union(*(self.holders[i] for i in found)))}


def item_blocks(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about BLOCK_WORDS words, one block at a time on the driver."""
    block, size = [], 0
    for name, own in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text).toLocalIterator():
        words = words_of(own)
        for at in range(0, max(1, len(words) - window + 1), PIECE_WORDS):
            piece = words[at:at + PIECE_WORDS + window - 1]
            if size and size + len(piece) > BLOCK_WORDS:
                yield block
                block, size = [], 0
            block.append((name, piece))
            size += len(piece)
    yield block


def _search_block(docs: DataFrame, automaton: ItemAutomaton, text: str, found: str, keep_text: bool) -> DataFrame:
    fields = [f for f in docs.schema.fields if f.name != found and (keep_text or f.name != text)]
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int32()),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text):
            column = pa.array(map(shared.value.search, texts), kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), column], names=[*(f.name for f in fields), found])

    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(found, T.DataType.fromDDL(FOUND))]))


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                        window: int = WINDOW, found: str = "found", keep_text: bool = True) -> DataFrame:
    """Add ``found`` to each row of ``docs``: its number of words, those in benchmark text (``n_hit``),
    the longest run shared with an item, the ``spans`` of benchmark text in words, and the ``items``
    that it comes from, sorted.

    Benchmark text is every occurrence of ``window`` words in a row that an item has, or of a
    shorter item as a whole. Null and empty texts have no words, and items without words match
    nothing. Rows that repeat an item's id count as one item; items without an id go by ''.
    Repeated documents each get their own row; a column already named ``found`` is replaced."""
    blocks = item_blocks(items, item_id, item_text, window)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _search_block(docs, ItemAutomaton(first, window), text, found, keep_text)
    # More items than one automaton takes: each block's finds are written, then put together by text.
    key = F.sha2(text, 256)
    distinct = stage(docs.select(F.col(text).alias("text")).distinct().withColumn("key", F.sha2("text", 256)), "distinct-texts")
    parts = None
    for block in (b for group in ([first, second], blocks) for b in group):
        own = stage(_search_block(distinct, ItemAutomaton(block, window), "text", "part", False), "benchmark-text")
        parts = own if parts is None else parts.unionByName(own)
    pandas_union = F.pandas_udf(_union_spans, "n_hit long, spans array<struct<start:int,end:int>>")
    merged = (parts.groupBy("key").agg(F.max("part.n_words").alias("n_words"), F.max("part.longest").alias("longest"),
                                       F.flatten(F.collect_list("part.spans")).alias("all"), F.flatten(F.collect_list("part.items")).alias("names"))
              .withColumn("hit", pandas_union("all"))
              .select("key", F.struct("n_words", "hit.n_hit", "longest", "hit.spans", F.array_sort(F.array_distinct("names")).alias("items")).cast(FOUND).alias("_found")))
    kept = [c for c in docs.columns if c != found and (keep_text or c != text)]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(key, F.lit("")).alias("key"))
    return rows.join(merged.withColumn("key", F.coalesce("key", F.lit(""))), "key").select("row.*", F.col("_found").alias(found))


def _union_spans(lists: pd.Series) -> pd.DataFrame:
    out = []
    for spans in lists:
        joined: list[list[int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([start, end])
        out.append((sum(b - a for a, b in joined), [{"start": a, "end": b} for a, b in joined]))
    return pd.DataFrame(out, columns=["n_hit", "spans"])


def remove_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, most_covered: float = MOST_COVERED, **names: str) -> DataFrame:
    """The documents without benchmark text: it is cut out of the texts, and a document goes
    if more than ``most_covered`` of its words are such text. All columns stay; texts without
    any benchmark text, null ones included, stay as they are."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.Series:
        out = []
        for own, spans in zip(texts, lists):
            if len(spans):
                data = own.encode()
                inside = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 32
                limits = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
                at, parts = 0, []
                for s in spans:
                    parts.append(data[at:limits[s["start"], 0]])
                    at = limits[s["end"] - 1, 1]
                own = b"".join([*parts, data[at:]]).decode()
            out.append(own)
        return pd.Series(out, dtype=object)

    searched = find_benchmark_text(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text")), items, window=window, **names)
    kept = searched.filter(F.col("found.n_hit") <= most_covered * F.col("found.n_words"))
    return kept.withColumn("text", cut("text", "found.spans")).select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items that it comes from."""
    docs = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, tables.read_table(spark, tables_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        hex_sha256(F.array_join("found.items", ",")).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
