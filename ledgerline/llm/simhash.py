"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

Candidate search is a generalised pigeonhole. The 64 bits are grouped into
parts, correlated bits together, and each part gets its own threshold, so that
two fingerprints within the maximum distance must agree up to the threshold on
at least one part. The thresholds come from a dynamic programme over the number
of candidates that each choice is expected to bring. Fingerprints are probed by
part, and each candidate pair is verified on all 64 bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.staging import stage, text_slices
from ledgerline.operators.components import connected_components
from ledgerline.sources import tables

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PAIRED_GROUP = 32  # larger groups of one probe are linked through shared neighbours, not pair by pair
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is set if it is in over half of the shingles' hashes."""
    words = text.encode().translate(_LOWER).split()  # splits at ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts, ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at:at + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes())


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     fingerprint: str = "fingerprint") -> DataFrame:
    """Replace ``text`` by its fingerprint as a signed 64-bit integer; null reads as empty."""
    fields = [f for f in docs.schema.fields if f.name not in (text, fingerprint)]
    schema = T.StructType([*fields, T.StructField(fingerprint, T.LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text):
            own = np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), pa.array(own)],
                                             names=[*(f.name for f in fields), fingerprint])

    return docs.mapInArrow(run, schema)


def bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Over all fingerprints: their number, and how many have bits i and j both set."""
    def run(batches):
        total, seen = np.zeros((BITS, BITS)), 0
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(own), 65_536):
                bits = np.unpackbits(own[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
                total += (bits := bits.astype(np.float32)).T @ bits
            seen += len(own)
        yield pa.RecordBatch.from_pydict({"i": np.arange(BITS + 1, dtype=np.int32), "row": [*total.tolist(), [float(seen)] * BITS]})

    rows = (fingerprints.select("fingerprint").mapInArrow(run, "i int, row array<double>")
            .groupBy("i").agg(*(F.sum(F.col("row")[k]).alias(str(k)) for k in range(BITS))).collect())
    table = np.zeros((BITS + 1, BITS))
    for row in rows:
        table[row[0]] = row[1:]
    return int(table[BITS, 0]), table[:BITS]


def plan_probes(count: int, joint: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds; thresholds plus one sum to ``max_distance`` plus one."""
    share = joint / max(count, 1)
    ones = np.diag(share)
    both_clear = 1 - ones[:, None] - ones[None] + share
    agree2 = share**2 + (ones[:, None] - share)**2 + (ones[None] - share)**2 + both_clear**2  # two random rows agree on i and j
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs(share - ones[:, None] * ones[None]) / (spread[:, None] * spread[None])
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, max_distance + 2):
        groups = _group_bits(related, parts)
        costs = [[0.0] + [_probe_cost(g, t, count, agree2) for t in range(max_distance + 1)] for g in groups]
        # cheapest[s]: cost and thresholds of the parts so far whose (threshold + 1) sum to s
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (so_far, chosen) in cheapest.items():
                for take in range(max_distance + 2 - used):
                    total = so_far + cost[take]
                    if used + take not in step or total < step[used + take][0]:
                        step[used + take] = (total, [*chosen, take - 1])
            cheapest = step
        cost, chosen = cheapest[max_distance + 1]
        if cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]
    return best[1]


def _group_bits(related: np.ndarray, parts: int) -> list[list[int]]:
    """Equal groups; each starts with a free bit and takes the bits most correlated with it."""
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [free.pop(0)]
        while len(group) < size:
            nearest = max(free, key=lambda b: related[b, group].mean())
            free.remove(nearest)
            group.append(nearest)
        groups.append(group)
    return groups


def _probe_cost(group: list[int], threshold: int, count: int, agree2: np.ndarray) -> float:
    """Probe rows plus expected candidate pairs. The chance that two rows differ in at
    most ``threshold`` bits of the group follows from a chain over neighbouring bits."""
    agree = np.diag(agree2)
    chance = np.zeros((threshold + 2, 2))  # by differing bits so far, and whether the last one agreed
    chance[0, 1], chance[1, 0] = agree[group[0]], 1 - agree[group[0]]
    for last, bit in zip(group, group[1:]):
        both = agree2[last, bit]
        given_agree = both / max(agree[last], 1e-12)
        given_differ = (agree[bit] - both) / max(1 - agree[last], 1e-12)
        step = np.zeros_like(chance)
        step[:, 1] = chance[:, 1] * given_agree + chance[:, 0] * given_differ
        step[1:, 0] = chance[:-1, 1] * (1 - given_agree) + chance[:-1, 0] * (1 - given_differ)
        chance = step
    probes = sum(comb(len(group), k) for k in range(threshold + 1))
    return count * probes * 4 + count**2 / 2 * chance[:threshold + 1].sum()


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << 64) if value >> 63 else value


def link_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values, each of at most
    ``max_distance`` bits, that connect the same values as all such pairs do.

    Of a part with threshold t, every row probes for rows that differ from it in up
    to t bits there. Where very many rows answer one probe, all concerned are linked
    through shared neighbours instead of pair by pair, so the links grow with the
    number of rows and not with its square."""
    count, joint = bit_counts(distinct)
    links, crowded = None, None
    for group, threshold in plan_probes(count, joint, max_distance):
        own = distinct.select("fingerprint", F.col("fingerprint").bitwiseAND(F.lit(_mask(group))).alias("probe"))
        probing = _flipped(own, "probe", group, threshold)
        sizes = own.groupBy("probe").agg(F.count(F.lit(1)).alias("size"))
        if not threshold:
            sizes = sizes.filter("size > 1")
        answers = own.join(sizes.filter(F.col("size") <= PAIRED_GROUP).select("probe"), "probe")
        pairs = (probing.select("probe", F.col("fingerprint").alias("a"))
                 .join(answers.select("probe", F.col("fingerprint").alias("b")), "probe").filter("a < b")
                 .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).select("a", "b"))
        many = probing.join(sizes.filter(F.col("size") > PAIRED_GROUP).select("probe"), "probe").select("fingerprint")
        links = pairs if links is None else links.unionByName(pairs)
        crowded = many if crowded is None else crowded.unionByName(many)
    return links.unionByName(_link_through_neighbours(crowded.distinct(), max_distance))


def _flipped(rows: DataFrame, column: str, bits: list[int], most: int) -> DataFrame:
    """Each row once for every choice of up to ``most`` of the ``bits``, flipped in ``column``;
    ``flips`` counts them."""
    if not most:
        return rows.withColumn("flips", F.lit(0))
    moves = F.array(*(F.lit(_mask(c)).cast("long") for k in range(most + 1) for c in combinations(bits, k)))
    return (rows.withColumn("move", F.explode(moves)).withColumn("flips", F.bit_count("move"))
            .withColumn(column, F.col(column).bitwiseXOR(F.col("move"))).drop("move"))


def _link_through_neighbours(rows: DataFrame, max_distance: int) -> DataFrame:
    """Two values lie within the maximum distance just if some value is within half of it
    from one and within the other half from the other. So each such centre links its
    surroundings to one of its nearer rows; it can have no more rows than the ball has points."""
    near = max_distance // 2
    around = _flipped(rows.withColumn("centre", F.col("fingerprint")), "centre", list(range(BITS)), max_distance - near)
    return (around.groupBy("centre")
            .agg(F.min(F.when(F.col("flips") <= near, F.col("fingerprint"))).alias("a"),
                 F.collect_list("fingerprint").alias("members"))
            .filter("a is not null and size(members) > 1")
            .select("a", F.explode("members").alias("b")).filter("a != b").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: its id, its ``fingerprint`` and ``component_id``, the
    smallest id among the documents reachable over links of at most ``max_distance`` bits.

    Null and empty texts have fingerprint zero and are linked like any other. Repeated
    rows and ids give a row each. An empty table gives none."""
    own = stage(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                 shingle_words=shingle_words), "fingerprints")
    distinct = stage(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, max_distance))
    member = distinct.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = member.join(smallest, "root").select("fingerprint", "component_id")
    return own.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(tables.read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
