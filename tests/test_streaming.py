"""Streaming jobs over files staged by the test, stopped and restarted between arrivals."""

import os

from pyspark.sql import functions as F

from sparktally.streaming import jobs

CORPUS = "line_id long, file_path string, line_no int, line string, written_at timestamp, read_at timestamp"


def _stage(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _corpus_rows(lines, start=0):
    import datetime as dt

    t0 = dt.datetime(2026, 2, 1)
    return [(start + i, "/f", i + 1, line, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=5))
            for i, line in enumerate(lines)]


def test_word_count_and_dedupe_survive_restart(spark, scratch):
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(CORPUS)
    src = os.path.join(scratch, "src")
    first = _corpus_rows(["a b", "a", "  ", None])
    second = _corpus_rows(["b c", ""], start=10) + [first[0]]  # line 0 delivered again
    _stage(spark, first, CORPUS, src)
    counts = jobs.stream_word_count(spark, src, schema, os.path.join(scratch, "wc"))
    assert sorted(map(tuple, counts.collect())) == [("a", 2), ("b", 1)]
    dedupe_work = os.path.join(scratch, "dd")
    assert jobs.stream_dedupe(spark, src, schema, dedupe_work).count() == 4
    _stage(spark, second, CORPUS, src)
    counts = jobs.stream_word_count(spark, src, schema, os.path.join(scratch, "wc"))
    stored = sorted(os.listdir(os.path.join(scratch, "wc", "table", "batches")))
    newest = spark.read.parquet(os.path.join(scratch, "wc", "table", "batches", stored[-1]))
    assert sorted(map(tuple, newest.collect())) == sorted(map(tuple, counts.collect()))  # complete after every batch
    # The re-delivered row counts again: the count job counts rows, the dedupe job drops them.
    assert sorted(map(tuple, counts.collect())) == [("", 1), ("a", 3), ("b", 3), ("c", 1)]
    clean = jobs.stream_dedupe(spark, src, schema, dedupe_work)
    assert sorted(r["line_id"] for r in clean.collect()) == [0, 1, 2, 3, 10, 11]


def test_key_count_and_top_n_stream(spark, scratch):
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(CORPUS)
    src = os.path.join(scratch, "src")
    _stage(spark, _corpus_rows(["5 a", "5 b", "  ", "x"]), CORPUS, src)
    work = os.path.join(scratch, "kc")
    jobs.stream_key_count(spark, src, schema, work)
    _stage(spark, _corpus_rows(["5", "y z"], start=10), CORPUS, src)
    counts = jobs.stream_key_count(spark, src, schema, work)
    assert sorted(map(tuple, counts.collect())) == [("5", 3), ("x", 1), ("y", 1)]
    assert spark.read.parquet(os.path.join(work, "rejected")).count() == 1

    nums = "line_id long, file_path string, line string, written_at timestamp"
    nschema = T._parse_datatype_string(nums)
    nsrc = os.path.join(scratch, "nums")
    import datetime as dt

    t = dt.datetime(2026, 2, 1)
    _stage(spark, [(1, "/n", "5 9 1", t), (2, "/n", "bad x", t)], nums, nsrc)
    jobs.stream_top_n(spark, nsrc, nschema, os.path.join(scratch, "top"), n=3)
    _stage(spark, [(3, "/n", "9 7", t), (4, "/n", "", t)], nums, nsrc)
    top = jobs.stream_top_n(spark, nsrc, nschema, os.path.join(scratch, "top"), n=3)
    assert [tuple(r) for r in top.orderBy("pos").collect()] == [(1, 9), (2, 9), (3, 7)]


def test_windowed_counts_drop_late_lines(spark, scratch):
    import datetime as dt
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(CORPUS)
    src = os.path.join(scratch, "src")
    t0 = dt.datetime(2026, 2, 1)
    h = dt.timedelta(hours=1)
    _stage(spark, [(1, "/f", 1, "5 a", t0, t0), (2, "/f", 2, "5 b", t0 + 5 * h, t0 + 5 * h)], CORPUS, src)
    work = os.path.join(scratch, "win")
    jobs.stream_windowed_key_count(spark, src, schema, work)
    # A line written in the first hour arrives after the watermark has passed it: it is dropped.
    _stage(spark, [(3, "/f", 3, "5 late", t0 + dt.timedelta(minutes=10), t0 + 6 * h),
                   (4, "/f", 4, "6 x", t0 + 9 * h, t0 + 9 * h)], CORPUS, src)
    out = jobs.stream_windowed_key_count(spark, src, schema, work)
    rows = {(r["window_start"], r["key"]): r["cnt"] for r in out.collect()}
    assert rows[(t0, "5")] == 1


def test_only_changed_counts_are_written(spark, scratch):
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(CORPUS)
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "changes")
    _stage(spark, _corpus_rows(["5 a", "5 b", "  ", None] + [f"k{i}" for i in range(50)]), CORPUS, src)
    assert jobs.stream_changed_counts(spark, src, schema, work, state_partitions=2).count() == 51
    seen = jobs.changed_counts(spark, work).agg(F.max("batch_id")).first()[0]
    _stage(spark, _corpus_rows(["5", "y z"], start=90), CORPUS, src)
    counts = {r["key"]: r["cnt"] for r in jobs.stream_changed_counts(spark, src, schema, work, state_partitions=2).collect()}
    assert counts == {"5": 3, "y": 1} | {f"k{i}": 1 for i in range(50)}
    changed = jobs.changed_counts(spark, work, after=seen)
    assert sorted((r["key"], r["cnt"]) for r in changed.collect()) == [("5", 3), ("y", 1)]
    assert jobs.changed_counts(spark, work, after=changed.agg(F.max("batch_id")).first()[0]).isEmpty()
