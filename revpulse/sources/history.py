"""Append-only feed history: read-only base tables plus batches appended by runs.

A history is its base (for example the exported news table) together with a
folder of appended batches, one ``batch=<id>`` subfolder per run or stream
micro-batch. Appends never rewrite the base. Writing a batch overwrites only
that batch's own folder, so replaying a run or micro-batch after a failure
replaces its earlier attempt instead of adding rows twice. Readers see a batch
only once Spark has marked its folder as complete, so never a part of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class AppendHistory:
    def __init__(self, spark: SparkSession, schema: T.StructType, delta_path: str,
                 base: Sequence[DataFrame] = ()):
        self.spark = spark
        self.schema = schema
        self.delta_path = delta_path.rstrip("/")
        self.base = list(base)

    def batch_ids(self) -> list[str]:
        """The ids of all complete batches, in order: one per run, so a short list."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.delta_path}/batch=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(s.getPath().getParent().getName().removeprefix("batch=") for s in found or ())

    def batches(self, before: str | None = None, since: str = "") -> DataFrame:
        """Rows of complete batches whose ids sort from ``since`` on and before ``before``."""
        paths = [f"{self.delta_path}/batch={i}" for i in self.batch_ids()
                 if i >= since and (before is None or i < before)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, before: str | None = None) -> DataFrame:
        """The whole history: base rows (repeats kept) and appended rows."""
        cols = [f.name for f in self.schema.fields]
        out = self.batches(before)
        for b in self.base:
            out = b.select(*cols).unionByName(out)
        return out

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        """Store ``df`` as batch ``batch_id``, replacing an earlier attempt of the same batch."""
        cols = [f.name for f in self.schema.fields]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.delta_path}/batch={batch_id}")

    def append_new(self, df: DataFrame, keys: Sequence[str], batch_id: str) -> DataFrame:
        """Append the rows whose keys the history (before this batch) lacks; return them as stored."""
        known = self.read(before=batch_id).select(*keys).filter(
            F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))).distinct()
        fresh = df.join(known, list(keys), "left_anti")
        self.write_batch(fresh, batch_id)
        return self.spark.read.schema(self.schema).parquet(f"{self.delta_path}/batch={batch_id}")
