"""Structured Streaming versions of the counting, merging, top-N, dedupe and packing jobs.

Every job reads Parquet files as they land in a source folder, keeps its
progress and state under ``work/state`` (so a stopped job restarts where it
left off, with no row lost or counted twice) and runs until the files present
at start are processed (``availableNow``).  Call it again to pick up newer
files.

Running totals live in Spark's state store (RocksDB) and go to an exactly-once
batch table (:class:`~sparktally.streaming.sinks.BatchTableSink`).  Most jobs
write the complete table after every micro-batch, so a reader opens one folder;
:func:`stream_changed_counts` writes only the keys a batch changed.  Rejected
rows go to a Parquet file sink, which is exactly-once by its own log.

``state_partitions`` sets the number of state stores when a job first runs
(it is fixed in the saved progress afterwards); by default the session's
shuffle width is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.functions.tokens import split_tokens, unsalt_key
from sparktally.operators.keys import key_line_problems, keyed_lines
from sparktally.operators.numbers import number_line_problems, parse_numbers
from sparktally.operators.partials import parse_partial_lines
from sparktally.session import new_work_dir
from sparktally.sources import archives
from sparktally.sources.small_files import file_records, is_visible_name
from sparktally.sources.tables import write_table
from sparktally.streaming.sinks import BatchTableSink

COUNT_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("cnt", T.LongType())])
CHANGE_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), *COUNT_SCHEMA.fields])
TOP_SCHEMA = T.StructType([T.StructField("pos", T.LongType()), T.StructField("value", T.LongType())])


def _session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session to run in: a child session with its own shuffle width when one is asked for.

    A stateful query keeps one state store per shuffle partition for its
    whole life, so the width is chosen when the query first starts.  The
    child session shares the cluster but leaves the caller's settings alone.
    """
    if not state_partitions:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    return child


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _rejects(df: DataFrame, work: str, name: str) -> None:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", f"{work}/{name}")
    _run(writer, f"{work}/state/{name}")


def _running_counts(counts: DataFrame, work: str) -> DataFrame:
    """Keep ``work/table`` at the complete counts after every batch; returns the newest."""
    sink = BatchTableSink(f"{work}/table")
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, bid: sink.write(df, bid))
    _run(writer, f"{work}/state/counts")
    return sink.newest(counts.sparkSession, COUNT_SCHEMA)


def stream_word_count(spark: SparkSession, source: str, schema: T.StructType, work: str,
                      files_per_batch: int = 1,
        state_partitions: int | None = None) -> DataFrame:
    """Token counts over a stream of lines; returns the current ``(word, cnt)`` table."""
    spark = _session(spark, state_partitions)
    lines = _source(spark, source, schema, files_per_batch)
    words = lines.where(F.col("line").isNotNull()).select(F.explode(split_tokens("line")).alias("key"))
    counts = _running_counts(words.groupBy("key").agg(F.count(F.lit(1)).alias("cnt")), work)
    return counts.select(F.col("key").alias("word"), "cnt")


def stream_key_count(spark: SparkSession, source: str, schema: T.StructType, work: str,
                     files_per_batch: int = 1,
        state_partitions: int | None = None) -> DataFrame:
    """Lines per first token over a stream; lines of only spaces go to ``work/rejected``."""
    spark = _session(spark, state_partitions)
    lines = _source(spark, source, schema, files_per_batch)
    keep = [c for c in ("line_id", "file_path", "line_no") if c in schema.fieldNames()]
    _rejects(key_line_problems(lines, keep=keep), work, "rejected")
    keyed = keyed_lines(_source(spark, source, schema, files_per_batch))
    return _running_counts(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("cnt")), work)


def stream_changed_counts(spark: SparkSession, source: str, schema: T.StructType, work: str,
                          files_per_batch: int = 1,
        state_partitions: int | None = None) -> DataFrame:
    """Lines per first token over a stream, writing after each batch only the keys it changed.

    A batch's output grows with the keys it touches, not with all keys ever
    seen.  Returns the current ``(key, cnt)``; :func:`changed_counts` gives what
    changed since a batch, for a copy of the table kept elsewhere.
    """
    spark = _session(spark, state_partitions)
    keyed = keyed_lines(_source(spark, source, schema, files_per_batch))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))
    sink = BatchTableSink(f"{work}/changes")

    def write(changed: DataFrame, batch_id: int) -> None:
        sink.write(changed.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "key", "cnt"), batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{work}/state/changes")
    return changed_counts(spark, work).select("key", "cnt")


def changed_counts(spark: SparkSession, work: str, after: int = -1) -> DataFrame:
    """Keys that :func:`stream_changed_counts` changed after batch ``after``: ``(key, cnt, batch_id)``, the newest row of each.

    Only the folders of later batches are read.  A reader applies the rows as
    they are and asks next time for what came after the largest ``batch_id``.
    """
    commits = BatchTableSink(f"{work}/changes").commits(spark)
    paths = [r["path"] for r in commits.where(F.col("batch_id") > after).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], CHANGE_SCHEMA).select("key", "cnt", "batch_id")
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(*paths)
    return changes.groupBy("key").agg(F.max_by("cnt", "batch_id").alias("cnt"), F.max("batch_id").alias("batch_id"))


def stream_salted_merge(spark: SparkSession, source: str, schema: T.StructType, work: str,
                        files_per_batch: int = 1,
        state_partitions: int | None = None) -> DataFrame:
    """Stored ``key<TAB>count`` lines merged per unsalted key as they arrive.

    Malformed lines go to ``work/rejected`` with their reason.
    """
    spark = _session(spark, state_partitions)
    parsed = parse_partial_lines(_source(spark, source, schema, files_per_batch))
    keep = [c for c in ("line_id", "file_path") if c in schema.fieldNames()]
    _rejects(parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason"), work, "rejected")
    good = parse_partial_lines(_source(spark, source, schema, files_per_batch)).where(F.col("reason").isNull())
    totals = good.select(unsalt_key("key").alias("key"), "cnt").groupBy("key").agg(
        F.sum("cnt").cast("bigint").alias("cnt")
    )
    return _running_counts(totals, work)


def stream_top_n(spark: SparkSession, source: str, schema: T.StructType, work: str, n: int = 5,
                 files_per_batch: int = 1,
        state_partitions: int | None = None) -> DataFrame:
    """The ``n`` largest numbers so far; the state is the previous top-``n`` (at most ``n`` rows).

    Each micro-batch takes its own top ``n`` (a bounded top-k per task),
    merges it with the stored top ``n`` and commits the new top.  A batch id
    already committed is skipped, so a replayed batch does not add its
    numbers twice.  Malformed lines go to ``work/rejected``.
    """
    spark = _session(spark, state_partitions)
    n = max(int(n), 0)
    lines = _source(spark, source, schema, files_per_batch)
    keep = [c for c in ("line_id", "file_path") if c in schema.fieldNames()]
    _rejects(number_line_problems(lines, keep=keep), work, "rejected")
    sink = BatchTableSink(f"{work}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if sink.is_committed(session, batch_id):
            return
        fresh = batch.orderBy(F.col("value").desc()).limit(n).select("value")
        previous = sink.newest(session, TOP_SCHEMA).select("value")
        top = fresh.unionByName(previous).orderBy(F.col("value").desc()).limit(n)
        # At most n rows: a window without partitioning is bounded here.
        ranked = top.withColumn("pos", F.row_number().over(Window.orderBy(F.col("value").desc())).cast("bigint"))
        sink.write(ranked.select("pos", "value"), batch_id)

    values = parse_numbers(_source(spark, source, schema, files_per_batch))
    _run(values.writeStream.foreachBatch(merge), f"{work}/state/top")
    return sink.newest(spark, TOP_SCHEMA).select("pos", "value")


def stream_dedupe(spark: SparkSession, source: str, schema: T.StructType, work: str, id_col: str = "line_id",
                  files_per_batch: int = 1,
        state_partitions: int | None = None) -> DataFrame:
    """Pass each id once: later deliveries of an id already seen are dropped.

    Seen ids are kept in the state store, so they survive restarts.  Passed
    rows are appended to ``work/clean`` by the exactly-once file sink.
    """
    spark = _session(spark, state_partitions)
    rows = _source(spark, source, schema, files_per_batch).dropDuplicates([id_col])
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", f"{work}/clean")
    _run(writer, f"{work}/state/dedupe")
    return spark.read.schema(schema).parquet(f"{work}/clean")


def stream_archive_append(spark: SparkSession, source: str, schema: T.StructType, work: str,
                          files_per_batch: int = 1,
        state_partitions: int | None = None) -> DataFrame:
    """Pack newly listed small files into new per-directory archives, batch by batch.

    Entries are deduplicated on ``file_id`` across batches and restarts by
    the state store; each batch writes one new archive version and commits
    it, so no directory is ever re-packed.  Returns every record readable
    from the committed archives.
    """
    spark = _session(spark, state_partitions)
    entries = (
        _source(spark, source, schema, files_per_batch)
        .where(~F.col("is_dir") & is_visible_name("file_name"))
        .dropDuplicates(["file_id"])
    )
    sink = BatchTableSink(f"{work}/archives")

    def pack(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if sink.is_committed(session, batch_id):
            return
        # Planning and writing both read the batch; stored, its stateful part runs once.
        records = write_table(file_records(batch, dedupe=False), new_work_dir(session, "archive-batch"))
        sink.commit(session, batch_id, archives.write_archives(records, sink.new_path(batch_id)))

    _run(entries.writeStream.foreachBatch(pack), f"{work}/state/archive")
    return archives.read_archive_versions(spark, sink.committed_paths(spark))


def stream_windowed_key_count(spark: SparkSession, source: str, schema: T.StructType, work: str,
                              window: str = "1 hour", lateness: str = "1 hour",
                              files_per_batch: int = 1,
        state_partitions: int | None = None) -> DataFrame:
    """First-token counts per hourly window of ``written_at``, closed by a watermark.

    A window is written once the watermark (the latest ``written_at`` seen,
    minus ``lateness``) passes its end; lines arriving for a closed window
    are dropped.  Returns the closed windows: ``(window_start, window_end,
    key, cnt)``.
    """
    spark = _session(spark, state_partitions)
    lines = _source(spark, source, schema, files_per_batch).withWatermark("written_at", lateness)
    keyed = keyed_lines(lines, keep=["written_at"])
    counts = keyed.groupBy(F.window("written_at", window).alias("w"), "key").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "cnt"
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("path", f"{work}/windows")
    _run(writer, f"{work}/state/windows")
    return spark.read.parquet(f"{work}/windows")
