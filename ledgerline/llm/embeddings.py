"""Near-duplicate vectors: an exact join of all pairs within a cosine similarity.

On unit vectors a least cosine is a largest distance r. Pivots divide the vectors
into cells by nearest pivot. If two vectors of different cells are within r, the
triangle inequality puts each within r of the plane between the two pivots; such
vectors are copied to the other cell. After that, cells are joined independently,
a large one in blocks, so no task holds more than two blocks."""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.operators.components import connected_components
from ledgerline.sources import tables

MIN_COSINE = 0.95
PIVOTS = 16  # sampled vectors; more give smaller cells but more copies
BLOCK = 4096
ROUNDING = 1e-5  # room for single precision in the first look at a block


def _unit(vectors: list) -> np.ndarray:
    rows = np.asarray(vectors, np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and very small values from overflowing
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(distinct: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """A row (size, cell, home, node, copies, vector) for the cell of each vector and for each
    other cell that it must be compared in. Of two cells, one takes the other's copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frame = batch.to_pandas()
            for size, part in frame.groupby(frame["vector"].map(len)):
                own = pivots.get(size, np.eye(1, size))
                gaps = np.sqrt(np.maximum(2 - 2 * own @ own.T, 0))
                squares = 2 - 2 * _unit(part["vector"].tolist()) @ own.T
                home = squares.argmin(axis=1)
                cell = np.arange(len(own))[None]
                takes = np.where((cell + home[:, None]) % 2, cell < home[:, None], cell > home[:, None])
                near = squares - squares.min(axis=1, keepdims=True) <= 2 * reach * gaps[home] + 1e-9
                row, cell = np.nonzero((takes & near) | (cell == home[:, None]))
                out = part.iloc[row]
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "size": np.full(len(out), size, np.int32), "cell": cell.astype(np.int32), "home": cell == home[row],
                    "node": out["node"].to_numpy(), "copies": out["copies"].to_numpy(), "vector": out["vector"].to_numpy()}), preserve_index=False)

    return distinct.select("node", "copies", "vector").mapInArrow(
        run, "size int, cell int, home boolean, node long, copies long, vector array<float>")


def _stars(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Smallest index that each of ``count`` places reaches over the links a-b."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(first: pd.DataFrame, second: pd.DataFrame | None, min_cosine: float) -> Iterator[pd.DataFrame]:
    """Links between two blocks, or within one: for each vector with a link, one it is connected
    with, and how many vectors it is linked to, counting copies."""
    left = _unit(first["vector"].tolist())
    right = left if second is None else _unit(second["vector"].tolist())
    nodes = np.concatenate([first["node"], (first if second is None else second)["node"]])
    copies = np.concatenate([first["copies"], (first if second is None else second)["copies"]])
    quick = right.astype(np.float32).T
    for at in range(0, len(left), 512):
        a, b = np.nonzero(left[at:at + 512].astype(np.float32) @ quick >= min_cosine - ROUNDING)
        a += at
        if second is None:
            a, b = a[a < b], b[a < b]
        exact = np.concatenate([np.einsum("ij,ij->i", left[a[k:k + 65_536]], right[b[k:k + 65_536]])
                                for k in range(0, len(a), 65_536)] or [np.zeros(0)]) >= min_cosine
        a, b = a[exact], b[exact] + (0 if second is None else len(left))
        if len(a):
            root = _stars(a, b, len(nodes))
            links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
            linked = np.nonzero(links)[0]
            yield pd.DataFrame({"node": nodes[linked], "hub": nodes[root[linked]], "links": links[linked].astype(np.int64)})


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, the number of other rows within the
    similarity, and ``component_id``, the smallest id reachable over such links.

    Equal vectors are compared once and counted with their number. A vector that is null, empty,
    zero or holds a null or non-finite component links with nothing, nor do vectors of different
    lengths with each other."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<float>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = stage(rows.filter(sound).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    pivots: dict[int, list] = {}
    for row in distinct.orderBy(F.xxhash64("vector")).limit(PIVOTS).select("vector").collect():
        pivots.setdefault(len(row[0]), []).append(row[0])
    cells = stage(_cells(distinct, {size: _unit(own) for size, own in pivots.items()}, sqrt(2 - 2 * min_cosine)), "cells")

    # Blocks of a cell: its own vectors first, then the copies; each own block meets itself and all later ones.
    sizes = cells.groupBy("size", "cell").agg(F.count(F.when(F.col("home"), 1)).alias("own"), F.count(F.when(~F.col("home"), 1)).alias("other"))
    sizes = sizes.select("size", "cell", F.ceil(F.col("own") / BLOCK).alias("own"), F.ceil(F.col("other") / BLOCK).alias("other"))
    numbered = cells.join(sizes, ["size", "cell"]).withColumn("block", F.when(
        F.col("home"), F.pmod(F.xxhash64("node"), "own")).otherwise(F.col("own") + F.pmod(F.xxhash64("node"), F.greatest("other", F.lit(1)))))
    pairs = F.when(F.col("home"), F.transform(F.sequence(F.lit(0), F.col("own") + F.col("other") - 1), lambda k: F.struct(
        F.least(k, "block").alias("a"), F.greatest(k, "block").alias("b")))) \
        .otherwise(F.transform(F.sequence(F.lit(0), F.col("own") - 1), lambda k: F.struct(k.alias("a"), F.col("block").alias("b"))))
    dealt = numbered.filter("own > 0").withColumn("pair", F.explode(pairs)).select("size", "cell", "pair.a", "pair.b", "block", "node", "copies", "vector")

    def join(block_pair: pd.DataFrame) -> pd.DataFrame:
        a, b = int(block_pair["a"].iloc[0]), int(block_pair["b"].iloc[0])
        first, second = (block_pair[block_pair["block"] == k] for k in (a, b))
        found = list(_compare(first, None if a == b else second, min_cosine)) if len(first) and len(second) else []
        return pd.concat(found) if found else pd.DataFrame({"node": [], "hub": [], "links": []}).astype("int64")

    found = stage(dealt.groupBy("size", "cell", "a", "b").applyInPandas(join, "node long, hub long, links long"), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    member = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = member.join(smallest, "root").select("vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.filter(sound).join(labels, "vector").select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.filter(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector; the first of a group is kept."""
    found = similar_vectors(tables.read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
