"""Table sinks and the shared work folder.

Jobs write their results as parquet below a shared folder that every
executor can reach.  The folder comes from the session setting
``spark.checkpoint.dir`` (the cluster's shared checkpoint location); each run
writes into a fresh sub-folder so that no earlier output is ever replaced or
removed.  Reading a written table back also cuts the lineage of iterative
jobs, so a lost executor recomputes from the stored table, not from scratch.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach
    (an object-store or HDFS path).  Only in local mode, where the driver
    machine is the whole cluster, an unset setting is filled with a fresh
    temporary folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="haulspec-")
        spark.conf.set(CHECKPOINT_CONF, path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/haulspec/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as parquet at a path no one else writes to and read it back.

    ``compression`` names a codec other than the session's.
    """
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    reader = df.sparkSession.read
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        reader = reader.schema(df.schema)  # folder names alone don't tell the columns' types
    writer.parquet(path)
    return reader.parquet(path)
