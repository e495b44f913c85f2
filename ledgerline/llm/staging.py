"""Intermediate tables of the corpus jobs, and small pieces they share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources import tables

SLICE_BYTES = 4_000_000  # text that a Python worker holds decoded at a time, or one longer document


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Cuts the lineage: later steps survive the loss of executors without
    repeating what led here, and reuse the rows without computing them twice."""
    path = tables.work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches so that the texts of a slice stay within memory; yields
    each slice with its texts as Python strings, null read as empty."""
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.binary_length(texts).fill_null(0).to_pylist()
        start = total = 0
        for end, size in enumerate(sizes):
            if total and total + size > slice_bytes:
                yield batch.slice(start, end - start), _strings(texts.slice(start, end - start))
                start, total = end, 0
            total += size
        if len(batch) > start:
            yield batch.slice(start), _strings(texts.slice(start))


def _strings(texts: pa.Array) -> list[str]:
    return texts.fill_null("").to_pylist()


def hash_sample(key: str | Column, rows: int, wanted: int) -> Column:
    """True for about ``wanted`` of the ``rows`` values of ``key``, the same ones each time.

    Leaves a task nothing to rank or send on but its share of the sample."""
    return F.pmod(F.xxhash64(key), F.lit(2**31)) < int(2**31 * min(1.0, wanted / max(rows, 1)))


def hex_sha256(column: Column) -> Column:
    return F.sha2(column.cast("binary"), 256)
