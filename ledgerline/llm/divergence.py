"""Source divergence audit: how far the wording of each source lies from that of the
other sources in its language, and which terms set it apart.

Terms are counted in numpy, text by text in slices. Terms of up to 16 bytes are packed
into one or two 64-bit words, which a radix sort brings into runs; longer ones are
sorted as byte strings, by classes of length. Spark adds the slices' counts up, keeps the
terms that enough documents of a language have, and compares the sources."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.sources import tables

LEAST_DOCUMENTS = 3  # of a language, that must have a term
TOP_TERMS = 200
SCALE = 1_000_000_000  # shares are whole numbers of this part
SLICE_BYTES = 12_000_000  # text counted at a time, or one longer document
MATRIX_CELLS = 2_000_000  # shares compared at a time
SOURCE_BLOCK = 1_000  # sources compared with all others in one pass
TERM_COUNTS = "lang string, source string, term string, n long, docs long"

# Bytes of terms: ASCII letters, in lower case, and all of non-ASCII characters. 0 ends a term.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
FIRST_BYTES = np.array([0, *(((1 << 8 * k) - 1) << (64 - 8 * k) for k in range(1, 9))], np.uint64)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in lower case, and of each term its text, start and length."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    chars = TERM_BYTES[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = chars != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = ends[1:] > ends[:-1]  # a text's limits are limits of its terms too
    first[ends[:-1][filled]], last[ends[1:][filled] - 1] = inside[ends[:-1][filled]], inside[ends[1:][filled] - 1]
    starts = np.flatnonzero(first)
    return chars, np.searchsorted(ends, starts, "right") - 1, starts, np.flatnonzero(last) + 1 - starts


def _packed(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: int) -> list[np.ndarray]:
    """Terms of up to 8 * ``words`` bytes as so many big-endian 64-bit words each."""
    padded = np.concatenate((chars, np.zeros(8 * words, np.uint8)))
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    return [eights[starts + 8 * k].view(">u8").ravel().astype(np.uint64) & FIRST_BYTES[np.clip(lengths - 8 * k, 0, 8)] for k in range(words)]


def _radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """Order of the rows by 64-bit columns, the first one foremost; equal rows stay in place."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 64, 16):
            digit = (column >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, columns: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal rows in a stable order: one row of each, its rows, and its different texts."""
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[order[1:]] != c[order[:-1]] for c in columns])
    begin = np.flatnonzero(new)
    other_doc = new.copy()
    other_doc[1:] |= doc[order[1:]] != doc[order[:-1]]
    return order[begin], np.diff(begin, append=len(order)), np.add.reduceat(other_doc.astype(np.int64), begin)


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Terms of the texts by group: the group, the term, its occurrences, and the texts that have it."""
    chars, doc, starts, lengths = _terms(texts)
    groups = group[doc].astype(np.uint64)
    found = []
    for words, chosen in ((1, np.flatnonzero(lengths <= 8)), (2, np.flatnonzero((lengths > 8) & (lengths <= 16)))):
        if len(chosen):
            columns = [groups[chosen], *_packed(chars, starts[chosen], lengths[chosen], words)]
            rows, n, docs = _runs(_radix_order(columns), columns, doc[chosen])
            found.append((chosen[rows], n, docs))
    width, longest, text = 16, int(lengths.max(initial=0)), chars.tobytes() if (lengths > 16).any() else b""
    while width < longest:
        chosen = np.flatnonzero((lengths > width) & (lengths <= 2 * width))
        width *= 2
        if len(chosen):
            own = np.array([text[s:s + k] for s, k in zip(starts[chosen].tolist(), lengths[chosen].tolist())], f"S{width}")
            order = np.argsort(own, kind="stable")
            order = order[np.argsort(groups[chosen][order], kind="stable")]
            rows, n, docs = _runs(order, [groups[chosen], own], doc[chosen])
            found.append((chosen[rows], n, docs))
    rows, n, docs = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    ends = np.concatenate(([0], np.cumsum(lengths[rows])))
    data = chars[np.repeat(starts[rows] - ends[:-1], lengths[rows]) + np.arange(ends[-1])]
    terms = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
    return groups[rows].astype(np.int64), terms.cast(pa.string()), n, docs


def term_counts(docs: DataFrame) -> DataFrame:
    """Counts of each slice of ``docs`` (lang, source, text, none of the first two null), not yet added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            ends = np.cumsum([0, *pc.binary_length(whole.column("text")).to_pylist()])
            at = 0
            while at < len(whole):
                upto = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
                batch = whole.slice(at, upto - at)
                at = upto
                langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
                group, term, n, in_docs = count_terms(batch.column("text"), langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy())
                lang, source = np.divmod(group, max(1, len(sources.dictionary)))
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), term, pa.array(n), pa.array(in_docs)],
                                                 names=["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(run, TERM_COUNTS)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (counts + 1) / totals), by long division in steps of 1,000, which stays
    exact for totals up to 9 * 10^15. No count is larger than its total."""
    out, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + digit
    return out + 1


def _share(count: str, total: Column) -> Column:
    """The same as a column; a decimal holds the product."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (F.col(count) + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def _source_gaps(terms: DataFrame, totals: dict[str, tuple[list[str], list[int]]], block: int) -> DataFrame:
    """Sums over the terms of each task: lang, source, item (one of a block of sources), value."""
    shared = terms.sparkSession.sparkContext.broadcast(totals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for lang in whole.column("lang").unique().to_pylist():
                sources, sizes = shared.value[lang]
                places, size = {s: i for i, s in enumerate(sources)}, np.array(sizes, np.int64)
                others = range(block, min(block + SOURCE_BLOCK, len(sources)))
                own = whole.filter(pc.equal(whole.column("lang"), lang))
                step = max(1, MATRIX_CELLS // len(sources))
                for at in range(0, len(own) if len(others) else 0, step):
                    lists = own.column("sources").slice(at, step)
                    held = lists.flatten()
                    names = held.field("source").dictionary_encode()
                    column = np.array([places[s] for s in names.dictionary.to_pylist()])[names.indices.to_numpy()]
                    counts = np.zeros((len(lists), len(sources)), np.int64)
                    counts[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), column] = held.field("n").to_numpy()
                    p = shares(counts, size)
                    total = sums.setdefault(lang, np.zeros((len(others), len(sources)), np.int64))
                    for row, k in enumerate(others):
                        gap = p - p[:, k:k + 1]
                        total[row] += (gap * gap // p[:, k:k + 1]).sum(axis=0)
        for lang, total in sums.items():
            sources = shared.value[lang][0]
            for row, values in enumerate(total):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(sources), "source": sources, "item": [sources[block + row]] * len(sources), "value": values})

    return terms.select("lang", "sources").mapInArrow(run, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each source of each language, its distance from the language's other sources (``part``
    'pair') and the terms that it uses more than the language does ('term', the first ``top_terms``).

    Only terms that ``least_documents`` documents of the language have are compared. With p and q
    the shares of a term here and there, in billionths and smoothed by one, the value is
    (p - q)^2 / q; that of a pair is the sum over all terms. Null languages, sources and texts
    read as empty; a repeated row counts each time. Sources without a term are compared by
    their smoothed shares, and pairs in a language without any term have 0. An empty table gives none.

    The list of sources goes to every task; it is short beside the result, which has a row for
    every pair of them."""
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    # Counts of a term meet in one task, where both sums below are made without another shuffle.
    terms = stage(term_counts(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
                  .filter(F.col("docs") >= least_documents), "terms")
    counted = terms.select("lang", "term", "lang_n", F.inline("sources"))
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = stage(rows.select("lang", "source").distinct().join(counted.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(of_lang, "lang", "left").select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "kept", "lang_total"))), "source-totals")
    known: dict[str, tuple[list[str], list[int]]] = {}
    for row in totals.filter("kept > 0").select("lang", "source", F.col("total") + F.col("kept")).collect():
        sources, sizes = known.setdefault(row[0], ([], []))
        sources.append(row[1])
        sizes.append(row[2])
    pairs = totals.select("lang", "source").join(totals.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    gaps = pairs.withColumn("value", F.lit(0).cast("long"))
    for block in range(0, max((len(s) for s, _ in known.values()), default=0), SOURCE_BLOCK):
        gaps = gaps.unionByName(_source_gaps(terms, known, block).filter("source != item"))
    gaps = gaps.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    p, q = F.col("p"), F.col("q")
    telling = (counted.join(totals, ["lang", "source"]).withColumn("p", _share("n", F.col("total") + F.col("kept")))
               .withColumn("q", _share("lang_n", F.col("lang_total") + F.col("kept"))).filter(p > q)
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    place = F.row_number().over(ranked).alias("rank")
    columns = ("lang", "source", "part", "item", "value")
    return gaps.select(*columns, place).unionByName(telling.select(*columns, place).filter(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of the documents, by language, and the terms that set each apart."""
    return source_divergence(tables.read_table(spark, tables_dir, "documents"))
