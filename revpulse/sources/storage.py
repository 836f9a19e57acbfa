"""Where jobs write their stage outputs, and the writers they use.

Stage outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read what another wrote and a
lost executor's work can be recomputed from durable files. Writing a stage
and reading it back also cuts the lineage of long plans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="revpulse-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/revpulse/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a stage output as Parquet (default) or headered CSV."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the stored table."""
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
