"""File sources and sinks: staged stage outputs, JSON-lines hand-over,
whole-file document scans and append-only raw landing."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import settings
from ledgerline.sources import storage, tables

LISTED_FILE = "file_path string, size long, changed long"
LISTED_ROWS = 10_000          # names sent on at once
READ_BYTES = 8_000_000        # text sent on at once; a longer file goes alone
TASK_ROWS = 1_000_000         # that a task sorts or groups in memory, where partitions follow the rows


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def stage_parquet(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a stage's result as Parquet and read it back.

    Reading back cuts the lineage: a lost executor recomputes from the staged
    files, not from the start of the job. An existing path is an error unless
    ``replace`` is set, for folders the job itself owns and rewrites (the
    previous stage, or a replayed batch's own output)."""
    df.write.mode(_mode(replace)).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_by_key(df: DataFrame, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Stage rows that are needed several times, in one bucket of ``key`` for each of their
    partitions, and read them back. Joins, groups and windows by ``key`` then need no shuffle.

    ``df`` must come from ``repartition(buckets, key)``; by default, these are as many as the session's
    shuffle partitions. Spark knows buckets only by a table's name, so one exists while it is read in."""
    spark, name = df.sparkSession, f"staged_{uuid.uuid4().hex}"
    df.write.option("path", path).bucketBy(buckets or shuffle_partitions(spark), key).saveAsTable(name)
    staged = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only: the files lie under a path of their own
    return staged


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(*inputs: DataFrame) -> int:
    """In how many partitions ``inputs`` can meet by a key: the session's shuffle partitions, or
    more where a task would get over ``TASK_ROWS`` of their rows."""
    return max(shuffle_partitions(inputs[0].sparkSession), sum(df.count() for df in inputs) // TASK_ROWS + 1)


def stage_json(df: DataFrame, path: str, schema: T.StructType = settings.POINT_SCHEMA,
               replace: bool = False) -> DataFrame:
    """Hand records over as JSON lines and read them back under a fixed schema.

    JSON lines split across tasks, unlike one large array. NaN is written as
    the bare token NaN, which the reader accepts again."""
    out = df.select(*[F.col(f.name) for f in schema.fields])
    out.write.mode(_mode(replace)).option("ignoreNullFields", "false") \
        .option("dateFormat", "yyyy-MM-dd").json(path)
    return (df.sparkSession.read.schema(schema)
            .option("allowNonNumericNumbers", "true").option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST").json(path))


def _store(spark: SparkSession, root: str) -> tuple[str, str]:
    """Where ``root`` lies, as Arrow names it: its store, and its path there."""
    store, folder = storage.location(spark, root)
    return re.sub("^s3[an]:", "s3:", store), folder


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` (``LISTED_FILE``, paths relative to it), whatever its name.

    Tasks list the folders, one level below the other, and write what they find: a listing
    of any length stays out of the Spark driver."""
    store, top = _store(spark, root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = None
        for batch in batches:
            opened = opened or FileSystem.from_uri(store)
            for folder in batch.column("file_path").to_pylist():
                found = opened[0].get_file_info(FileSelector(f"{opened[1].rstrip('/')}{top}/{folder}".rstrip("/") or "/"))
                found = [f for f in found if f.type in (FileType.File, FileType.Directory)]
                for at in range(0, len(found), LISTED_ROWS):
                    yield pa.RecordBatch.from_pylist([{
                        "file_path": f"{folder}/{f.base_name}".lstrip("/"), "size": f.size, "changed": (f.mtime_ns or 0) // 1_000_000,
                        "is_folder": f.type == FileType.Directory} for f in found[at:at + LISTED_ROWS]], schema)

    schema = pa.schema([("file_path", pa.string()), ("size", pa.int64()), ("changed", pa.int64()), ("is_folder", pa.bool_())])
    path, depth = tables.work_dir(spark, "listing"), 0
    folders = spark.createDataFrame([("",)], "file_path string")
    while not folders.isEmpty():
        level = folders.repartition(spark.sparkContext.defaultParallelism).mapInArrow(run, f"{LISTED_FILE}, is_folder boolean")
        folders = stage_parquet(level, f"{path}/depth={depth}").filter("is_folder").select("file_path")
        depth += 1
    return spark.read.parquet(path).filter("not is_folder").select("file_path", "size", "changed")


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as one text: ``file_path`` (relative to it), ``folder``,
    ``file_name``, ``content`` and ``arrived_at``. An empty file has empty content."""
    return read_listed(list_files(spark, root), root)


def named(listed: DataFrame) -> DataFrame:
    """Add each file's ``folder`` and ``file_name``."""
    return listed.withColumns({"folder": F.regexp_extract("file_path", "^(?:(.*)/)?[^/]*$", 1), "file_name": F.substring_index("file_path", "/", -1)})


def read_listed(listed: DataFrame, root: str) -> DataFrame:
    """Read the listed files (``LISTED_FILE``, paths relative to ``root``) whatever their names, each
    by the task that holds its row. Columns as of :func:`scan_files`.

    The tasks open the files through Arrow, which reaches shared folders and the common object stores."""
    store, folder = _store(listed.sparkSession, root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = None
        for batch in batches:
            opened = opened or FileSystem.from_uri(store)
            texts, held = [], 0
            for at, path in enumerate(batch.column("file_path").to_pylist(), 1):
                with opened[0].open_input_stream(f"{opened[1].rstrip('/')}{folder}/{path}") as file:
                    texts.append(file.read().decode("utf-8", "replace"))
                held += len(texts[-1])
                if held >= READ_BYTES or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([*batch.slice(at - len(texts), len(texts)).columns, pa.array(texts, pa.string())],
                                                     names=[*batch.schema.names, "content"])
                    texts, held = [], 0

    rows = listed.select("file_path", "size", "changed")
    read = rows.repartition(listed.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, f"{LISTED_FILE}, content string")
    return named(read).select("file_path", "folder", "file_name", "content", F.timestamp_millis("changed").alias("arrived_at"))


def scan_json_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each ``*.json`` file (suffix in any case) directly in ``directory``
    as one document: ``file_name``, ``json_content``. No recursion."""
    found = scan_files(spark, directory).filter((F.col("folder") == "") & F.lower("file_name").endswith(".json"))
    return found.select("file_name", F.col("content").alias("json_content"))


def read_raw(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read a raw document table stored as a base table plus appended batches."""
    return spark.read.schema(settings.RAW_DOCUMENT_SCHEMA).parquet(*paths)
