"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, kept as one modular array, give the hash of
any span by a subtraction, and the longest common extension of two places by binary
search. A fingerprint holds the hash of the whole text, those of its beginnings and
endings at fixed, geometrically growing lengths, and a sample of the hashes of its pieces.
Pieces are cut where the text itself says so, so shared text gives the same ones wherever
it lies. Two fingerprints tell how much two texts have in common."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import hex_sha256, text_slices
from ledgerline.sources import tables

MODULUS = 2**31 - 1
BASES = (1_103_515_245, 742_938_285)
LENGTHS = sorted({int(2**(k / 4)) for k in range(116)})  # of the beginnings and endings in a fingerprint
WINDOW = 8  # characters whose hash decides whether a piece begins with them
PIECE = 32  # characters of a piece on average
LEAST_PIECE = 16  # shorter pieces are too common to count
SAMPLED = 96  # pieces in a fingerprint; of a text with more, those with the smallest hashes
EDITED_PART = 3  # the last third of a text is replaced


class Powers:
    """Powers of a base and of its inverse, as far as they have been needed."""

    def __init__(self, base: int):
        self.steps = base, pow(base, -1, MODULUS)
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, count: int) -> list[np.ndarray]:
        while len(self.tables[0]) < count:
            size = len(self.tables[0])
            self.tables = [np.concatenate([t, t * np.uint64(pow(step, size, MODULUS)) % np.uint64(MODULUS)])
                           for t, step in zip(self.tables, self.steps)]
        return self.tables


POWERS = [Powers(base) for base in BASES]


class PrefixHashes:
    """Hashes of all prefixes of a text, for questions about its spans."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * p.upto(self.size)[0][:self.size] % np.uint64(MODULUS))))
                     for p in POWERS]

    def span(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """62-bit hashes of the spans from ``start`` to ``end``, wherever they lie in the text."""
        high, low = ((s[end] - s[start]) % np.uint64(MODULUS) * p.upto(self.size + 1)[1][start] % np.uint64(MODULUS)
                     for s, p in zip(self.sums, POWERS))
        return high << np.uint64(31) | low

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest span that begins at ``start`` here and at ``other_start`` there."""
        longest = min(self.size - start, other.size - other_start)
        return bisect_left(range(1, longest + 1), True, key=lambda k: bool(
            self.span(start, start + k) != other.span(other_start, other_start + k)))

    def pieces(self) -> np.ndarray:
        """Short hashes of the text's different pieces of LEAST_PIECE characters or more, in order."""
        starts = np.arange(max(self.size - WINDOW + 1, 0))
        sums, inverse = self.sums[0], POWERS[0].upto(self.size + 1)[1]
        cut = (sums[starts + WINDOW] - sums[starts]) % np.uint64(MODULUS) * inverse[starts] % np.uint64(MODULUS) % np.uint64(PIECE) == 0
        limits = np.concatenate(([0], starts[cut], [self.size]))
        long = np.flatnonzero(np.diff(limits) >= LEAST_PIECE)
        return np.unique(self.span(limits[long], limits[long + 1]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32))

    def fingerprint(self) -> str:
        """Length, hash of the whole, short hashes of beginnings and endings, the number of pieces
        and the sample of their hashes, in hexadecimal."""
        ends = np.array(LENGTHS[:bisect_left(LENGTHS, self.size)], np.int64)
        short = np.uint64(2**32 - 1)
        begin, finish = self.span(np.zeros_like(ends), ends) & short, self.span(self.size - ends, np.full_like(ends, self.size)) & short
        whole = int(self.span(0, self.size)) if self.size else 0
        pieces = self.pieces()
        return ":".join([f"{self.size:x}", f"{whole:016x}", *(x.astype(">u4").tobytes().hex() for x in (begin, finish)),
                         f"{len(pieces):x}", pieces[:SAMPLED].astype(">u4").tobytes().hex()])


def likeness(a: str, b: str) -> float:
    """Part of the longer text that the two have in common, from their fingerprints: 1 for equal
    texts. It is the larger of two estimates: what they share at both ends, below the truth by up
    to a sixth, and the share of common pieces, within a tenth or so for texts of many pieces."""
    if a == b:
        return 1.0
    (size_a, _, *ends_a, count_a, pieces_a), (size_b, _, *ends_b, count_b, pieces_b) = a.split(":"), b.split(":")
    shared = 0
    for own, other in zip(ends_a, ends_b):
        count = min(len(own), len(other)) // 8
        known = bisect_left(range(1, count + 1), True, key=lambda k: own[8 * k - 8:8 * k] != other[8 * k - 8:8 * k])
        shared += LENGTHS[known - 1] if known else 0
    longest = max(int(size_a, 16), int(size_b, 16))
    return min(max(shared, longest * _common_pieces(int(count_a, 16), pieces_a, int(count_b, 16), pieces_b)), longest - 1) / longest


def _common_pieces(count_a: int, pieces_a: str, count_b: int, pieces_b: str) -> float:
    """Common pieces as a part of those of the text that has more, from both samples."""
    a, b = ({own[k:k + 8] for k in range(0, len(own), 8)} for own in (pieces_a, pieces_b))
    if not a or not b:
        return 0.0
    # Up to the smaller of the samples' limits, both are complete.
    limit = min(max(own) if count > SAMPLED else "g" for own, count in ((a, count_a), (b, count_b)))
    either, both = sum(x <= limit for x in a | b), sum(x <= limit for x in a & b)
    overlap = both / max(either, 1)
    return overlap * (count_a + count_b) / (1 + overlap) / max(count_a, count_b)


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal documents (doc_id, text) into ranges of falling ids, each followed by the first
    document of the next range, and the last one by the first of all; ``extra`` marks these.

    Only the limits of the ranges, a few for each shuffle partition, come to the driver."""
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile("id", [k / ranges for k in range(1, ranges)], 0.1 / ranges)
    limits = F.array(*(F.lit(x) for x in sorted(set(limits)))) if limits else F.array().cast("array<double>")
    dealt = docs.withColumn("part", F.coalesce(F.size(F.filter(limits, lambda x: x < F.col("doc_id"))), F.lit(0)))
    dealt = dealt.withColumn("part", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("part")))
    heads = dealt.groupBy("part").agg(F.max("doc_id").alias("head")).orderBy(F.desc("part")).collect()
    follows = [(heads[k]["head"], heads[k - 1]["part"]) for k in range(len(heads))]  # the first head follows the last range
    after = docs.sparkSession.createDataFrame(follows, "head long, after int")
    return (dealt.join(F.broadcast(after), F.col("doc_id").eqNullSafe(F.col("head")), "left")
            .withColumn("place", F.explode(F.when(F.col("after").isNull(), F.array(F.struct("part", F.lit(False).alias("extra"))))
                                           .otherwise(F.array(F.struct("part", F.lit(False).alias("extra")),
                                                              F.struct(F.col("after").alias("part"), F.lit(True).alias("extra"))))))
            .select("doc_id", "text", "place.part", "place.extra").repartition("part")
            .sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), "text"))


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, length, the edited text, the fingerprints of both, and the
    likeness of the text to its edit (``near_edited``) and to the next document (``near_next``),
    and ``same_start``, the exact number of characters up to where text and edit first differ.

    The edit puts the beginning of the next document, by falling id, in place of the text's last
    third. Null texts count as empty. Documents without an id come last; rows that repeat an id
    are ordered by text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the row before this one: id, part, text, fingerprint, hashes
        for batch, texts in text_slices(batches, "text"):
            out = []
            for own_id, part, extra, own in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "extra")), texts):
                hashes = PrefixHashes(own)
                mark = hashes.fingerprint()
                if waiting and waiting[1] == part:
                    last_id, _, last, last_mark, last_hashes = waiting
                    cut = len(last) // EDITED_PART
                    edited = last[:len(last) - cut] + own[:cut]
                    edited_hashes = PrefixHashes(edited)
                    edited_mark = edited_hashes.fingerprint()
                    out.append((last_id, len(last), edited, last_mark, edited_mark, likeness(last_mark, edited_mark), likeness(last_mark, mark),
                                last_hashes.common_extension(0, edited_hashes, 0)))
                waiting = None if extra else (own_id, part, own, mark, hashes)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, types)], names=names)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_start"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return _with_next(rows).mapInArrow(run, "doc_id long, n_chars long, edited string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double, same_start long")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edit, with their likeness."""
    found = fingerprint_edits(tables.read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", hex_sha256(F.col("edited")).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
