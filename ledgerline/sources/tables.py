"""The warehouse layout: one Parquet table per name under a tables folder,
and work folders under the session's checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input arrives in so few
    partitions that most cores would idle (one row group is read by one task).

    For per-row work much heavier than moving the row, such as parsing and
    exploding documents. An input in a quarter as many partitions as cores, or
    more, is left as it is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 4 >= cores:
        return df
    return df.repartition(cores)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs write intermediate tables there, never to a machine-local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared work folder")
        # A single-machine session without a checkpoint folder gets its own.
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def reads_from(df: DataFrame, folder: str) -> bool:
    """True when any file ``df`` reads lies in ``folder`` (scheme ignored)."""
    def bare(p: str) -> str:
        return p.split(":", 1)[1].lstrip("/") if ":" in p.split("/", 1)[0] else p.lstrip("/")
    root = bare(folder.rstrip("/")) + "/"
    return any(bare(f).startswith(root) for f in df.inputFiles())


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
