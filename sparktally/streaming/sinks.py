"""An exactly-once table sink for ``foreachBatch``: per-batch folders plus a commit log.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same rows.  Each attempt writes to a fresh folder and
then appends one row to the commit log; readers use one committed folder per
batch id, so a repeated batch is counted once and a failed attempt (which
never reaches the log) is never read.  Nothing is deleted.

Layout::

    <root>/batches/b-<batch id>-<attempt>/   Parquet rows of that batch
    <root>/_commits/                         Parquet: batch_id, path
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.sources.tables import read_if_present

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
])


class BatchTableSink:
    """Append each micro-batch as its own folder and record it once written."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def commits(self, spark: SparkSession) -> DataFrame:
        log = read_if_present(spark, f"{self.root}/{COMMITS}", COMMIT_SCHEMA)
        if log is None:
            return spark.createDataFrame([], COMMIT_SCHEMA)
        # One committed folder per batch id, even if a batch was committed twice.
        return log.groupBy("batch_id").agg(F.min("path").alias("path"))

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return self.commits(spark).where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def new_path(self, batch_id: int) -> str:
        """A fresh folder for one attempt at a batch."""
        return f"{self.root}/batches/b-{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def commit(self, spark: SparkSession, batch_id: int, path: str) -> None:
        """Record that ``path`` holds the complete output of ``batch_id``."""
        spark.createDataFrame([(batch_id, path)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/{COMMITS}"
        )

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write a batch's rows to a fresh folder, then commit it."""
        path = self.new_path(batch_id)
        df.write.parquet(path)
        self.commit(df.sparkSession, batch_id, path)
        return path

    def committed_paths(self, spark: SparkSession) -> list[str]:
        return [r["path"] for r in self.commits(spark).orderBy("batch_id").select("path").collect()]

    def newest(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The rows of the newest committed batch; only its folder is read."""
        last = self.commits(spark).orderBy(F.col("batch_id").desc()).first()
        return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(last["path"])
