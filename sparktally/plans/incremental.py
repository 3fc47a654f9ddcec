"""A stored count table kept current by merging batches into it.

Layout of a store folder::

    <store>/deltas/b-<seq>-<id>/               Parquet (key, cnt): one applied batch's counts
    <store>/snapshots/s-<seq>-<id>-<buckets>/  Parquet (key, cnt), bucketed by key: the whole table as of <seq>
    <store>/merged/                            Parquet (batch_id, path): batches each snapshot took in
    <store>/_log/                              Parquet: seq, batch_id, kind, path

A single batch (:meth:`CountStore.apply`) is written as its own per-key counts
and then recorded in the log, so its cost grows with the batch, not with the
stored table.  The current table is the newest snapshot plus the deltas logged
after it, summed per key; folding the deltas into a new snapshot bounds what a
reader has to merge.

A backlog (:meth:`CountStore.apply_pending`) is merged in a bounded number of
steps, however many batches it holds, each into a new snapshot.  Snapshots are
bucketed by key, so a merge shuffles only the new counts: every task adds those
of one bucket to what is stored there and writes that bucket again.

A batch already in the log is skipped, so replaying it changes nothing, and
a job stopped midway resumes at its first unapplied batch.  Files written by
a run that stopped before logging them are never read, and a later run
writes to fresh folders.  Nothing is deleted; pruning folders no longer
named by the log is left to the owner of the storage.

Spark knows bucketed files only as tables, so a snapshot is registered in the
session's current database while it is written or opened.  The entry is dropped
at once; that leaves the files alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.sources.tables import read_if_present

LOG = "_log"
MERGED = "merged"
DELTA = "delta"
SNAPSHOT = "snapshot"
LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
])

# Batches merged between two snapshots, and how many merges a backlog may take.
DEFAULT_COMPACT_EVERY = 16
MOST_MERGES = 4


class CountStore:
    """A store folder.  Only the log's entries since the newest snapshot are held in memory.

    ``buckets`` is the number of files of the next snapshot, by default the
    session's shuffle width.  A snapshot with another number is shuffled once.
    """

    def __init__(self, spark: SparkSession, store: str, key: str = "key", cnt: str = "cnt",
                 buckets: int | None = None):
        self.spark = spark
        self.store = store.rstrip("/")
        self.key = key
        self.cnt = cnt
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        log = self._read_log()
        newest = log.where(F.col("kind") == SNAPSHOT).agg(F.max("seq")).first()[0] or 0
        self.entries = [tuple(r) for r in log.where(F.col("seq") >= newest).orderBy("seq").collect()]

    def _read_log(self) -> DataFrame:
        log = read_if_present(self.spark, f"{self.store}/{LOG}", LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    @property
    def schema(self) -> str:
        return f"`{self.key}` string, `{self.cnt}` bigint"

    def applied(self) -> DataFrame:
        """The ids of all batches applied so far: ``(batch_id)``."""
        log = self._read_log()
        single = log.where(F.col("kind") == DELTA).select("batch_id")
        merged = read_if_present(self.spark, f"{self.store}/{MERGED}", "batch_id string, path string")
        if merged is None:
            return single
        snapshots = log.where(F.col("kind") == SNAPSHOT).select("path")
        return single.union(merged.join(snapshots, "path", "left_semi").select("batch_id"))

    def _seq(self) -> int:
        return max((e[0] for e in self.entries), default=0)

    def _log(self, batch_id: str, kind: str, path: str) -> None:
        entry = (self._seq() + 1, batch_id, kind, path)
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.store}/{LOG}")
        self.entries.append(entry)

    def _live_paths(self) -> tuple[str | None, list[str]]:
        snapshot, deltas = None, []
        for _, _, kind, path in self.entries:
            if kind == SNAPSHOT:
                snapshot, deltas = path, []
            else:
                deltas.append(path)
        return snapshot, deltas

    def _register(self, path: str) -> str:
        """A table name for the bucketed files at ``path``, to be dropped after use."""
        name = f"counts_{uuid.uuid4().hex}"
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} (`{self.key}` STRING, `{self.cnt}` BIGINT) USING parquet CLUSTERED BY (`{self.key}`) "
            f"SORTED BY (`{self.key}`) INTO {int(path.rsplit('-', 1)[1])} BUCKETS LOCATION '{place}'")
        return name

    def _snapshot(self) -> DataFrame:
        path, _ = self._live_paths()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        name = self._register(path)
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _deltas(self) -> DataFrame:
        _, deltas = self._live_paths()
        return self.spark.read.schema(self.schema).parquet(*deltas) if deltas else self.spark.createDataFrame([], self.schema)

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(self.key).agg(F.sum(self.cnt).cast("bigint").alias(self.cnt))

    def table(self) -> DataFrame:
        """The current table: newest snapshot plus later deltas, summed per key."""
        return self.merged(self._deltas()) if self._live_paths()[1] else self._snapshot()

    def merged(self, counts: DataFrame) -> DataFrame:
        """The newest snapshot with ``counts`` (key, cnt) added; of the two only ``counts`` is shuffled."""
        fresh = self._summed(counts).repartition(self.buckets, self.key)
        return self._summed(self._snapshot().unionByName(fresh)) if self._live_paths()[0] else fresh

    def _write_snapshot(self, table: DataFrame) -> str:
        path = f"{self.store}/snapshots/s-{self._seq() + 1:08d}-{uuid.uuid4().hex[:8]}-{self.buckets}"
        name = self._register(path)
        try:
            table.select(self.key, self.cnt).write.insertInto(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")
        return path

    def apply(self, batch_id: str, counts: DataFrame) -> bool:
        """Record ``counts`` (key, cnt) as batch ``batch_id`` unless it was applied; True if applied."""
        if not self.applied().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        path = f"{self.store}/deltas/b-{self._seq() + 1:08d}-{uuid.uuid4().hex[:8]}"
        self._summed(counts).write.parquet(path)
        self._log(batch_id, DELTA, path)
        return True

    def apply_pending(self, rows: DataFrame, batch_col: str, count: Callable[[DataFrame], DataFrame],
                      at_once: int = DEFAULT_COMPACT_EVERY) -> int:
        """Merge the batches of ``rows`` that were not applied yet, in ascending order of their id.

        ``batch_col`` (string) names each row's batch; rows without one form the
        batch ``""``.  ``count`` turns rows into ``(key, cnt)``.  A merge takes
        ``at_once`` batches, or more where that would need over ``MOST_MERGES``
        merges, so ``rows`` is read a fixed number of times whatever the number
        of batches.  A stop loses no more than the merge under way.  Rows of applied
        batches are not counted again.  Returns the number of batches applied.
        """
        name = F.coalesce(F.col(batch_col), F.lit("")).alias("batch_id")
        pending = rows.select(name).distinct().join(self.applied(), "batch_id", "left_anti")
        path = f"{self.store}/pending/p-{uuid.uuid4().hex[:8]}"
        pending.write.parquet(path)
        pending = self.spark.read.schema("batch_id string").parquet(path)
        total = pending.count()
        if not total:
            return 0
        merges = min(MOST_MERGES, -(-total // at_once))
        ranged = pending.repartitionByRange(merges, "batch_id").select("batch_id", F.spark_partition_id().alias("part"))
        ranges = ranged.groupBy("part").agg(F.min("batch_id"), F.max("batch_id")).orderBy("part").collect()
        for _, first, last in ranges:
            within = F.col(batch_col).between(first, last)
            here = rows.where(within if first else within | F.col(batch_col).isNull())
            done = self.applied().where(F.col("batch_id").between(first, last))
            fresh = here.join(done, F.coalesce(F.col(batch_col), F.lit("")) == done["batch_id"], "left_anti")
            snapshot = self._write_snapshot(self.merged(count(fresh).select(self.key, self.cnt).unionByName(self._deltas())))
            ids = pending.where(F.col("batch_id").between(first, last)).withColumn("path", F.lit(snapshot))
            ids.write.mode("append").parquet(f"{self.store}/{MERGED}")
            self._log("", SNAPSHOT, snapshot)  # from here on the merge counts, before it nothing of it does
        return total

    def compact(self) -> None:
        """Fold the deltas into a new snapshot."""
        if self._live_paths()[1]:
            self._log("", SNAPSHOT, self._write_snapshot(self.table()))


def apply_batch(spark: SparkSession, store: str, batch_id: str, batch_counts: DataFrame,
                key: str = "key", cnt: str = "cnt") -> bool:
    """Add one batch's ``(key, cnt)`` to the store unless ``batch_id`` was applied."""
    return CountStore(spark, store, key, cnt).apply(batch_id, batch_counts)


def current_table(spark: SparkSession, store: str, key: str = "key", cnt: str = "cnt") -> DataFrame:
    """The store's current table."""
    return CountStore(spark, store, key, cnt).table()


def merge_batches(spark: SparkSession, store: str, batches, key: str = "key", cnt: str = "cnt",
                  compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Apply ``(batch_id, counts)`` pairs in order, compacting every ``compact_every`` batches.

    ``batches`` may be a generator, so a batch's counts are only planned when
    its turn comes.  Returns the current table.
    """
    counts_store = CountStore(spark, store, key, cnt)
    for batch_id, counts in batches:
        if counts_store.apply(batch_id, counts):
            _, deltas = counts_store._live_paths()
            if len(deltas) >= compact_every:
                counts_store.compact()
    return counts_store.table()
