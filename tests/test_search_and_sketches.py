"""Phrase search, sessions and stored summaries against plain Python over the small tables."""

import datetime as dt
from collections import defaultdict

import pytest

from sparktally.operators import keys
from sparktally.plans import table_jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def tokens_of(line):
    if line is None:
        return []
    tokens = line.split(" ")
    while len(tokens) > 1 and tokens[-1] == "":
        tokens.pop()
    return [] if tokens == [""] and line else tokens


def test_phrase_search(spark, tables):
    lines = {r["line_id"]: tokens_of(r["line"]) for r in spark.read.parquet(f"{tables}/corpus_lines.parquet").select("line_id", "line").collect()}
    wanted = {tuple(t) for t in lines.values() if 2 <= len(t) <= 4}
    want = defaultdict(list)
    for line_id, tokens in lines.items():
        for at in range(len(tokens)):
            for size in (2, 3, 4):
                if at + size <= len(tokens) and tuple(tokens[at:at + size]) in wanted:
                    want[" ".join(tokens[at:at + size]), line_id].append(at)
    found = table_jobs.phrase_search_job(spark, tables).collect()
    assert len(found) == len(want) and {(r["phrase"], r["line_id"]): r["positions"] for r in found} == want


def test_sessions(spark):
    """Times made up for the test: pauses of just 30 minutes, a microsecond more, and equal times."""
    start, half = dt.datetime(2026, 2, 1), dt.timedelta(minutes=30)
    step = dt.timedelta(microseconds=1)
    times = [start, start, start + half, start + 2 * half + step, start + 3 * half + step]
    keyed = spark.createDataFrame([("5", t) for t in reversed(times)] + [("", start)], "key string, at timestamp").repartition(3)
    assert sorted(map(tuple, keys.key_sessions(keyed, "at").collect())) == [
        ("", start, start, 1), ("5", start, start + half, 3), ("5", times[3], times[4], 2)]


def test_sessions_hold_every_keyed_line(spark, tables):
    found = table_jobs.key_session_job(spark, tables).groupBy("key").sum("cnt").collect()
    assert dict(map(tuple, found)) == dict(map(tuple, keys.key_count(spark.read.parquet(f"{tables}/corpus_lines.parquet")).collect()))


def test_tokens_shared_by_days(spark, data_root):
    tables = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{tables}/corpus_lines.parquet").select(table_jobs._utc_day("read_at").alias("day"), "line")
    words = defaultdict(set)
    for r in lines.collect():
        words[r["day"]].update(tokens_of(r["line"]))
    days = sorted(d for d in words if words[d])
    found = {(r["day_a"], r["day_b"]): r for r in table_jobs.shared_words_by_day(spark, tables).collect()}
    assert set(found) == {(a, b) for a in days for b in days if a < b}
    for (a, b), r in found.items():
        either = len(words[a] | words[b])
        for name, exact in (("n_either", either), ("n_both", len(words[a] & words[b])), ("n_only_a", len(words[a] - words[b]))):
            assert abs(r[name] - exact) <= 0.05 * either and r[name] >= 0


def test_line_index_of_odd_rows(spark):
    """Null paths and numbers, empty and blank lines, repeated rows and repeated words, in batches of two lines."""
    from sparktally.operators.tokens import line_index

    rows = [("f", 2, "a b a"), ("f", 1, "a"), ("f", 2, "a b a"), ("g", 3, ""), ("g", 4, "  "), ("g", 5, None), (None, 6, "a  b "), ("h", None, "b"), ("f", None, "a"), ("f", 12, "a")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string").coalesce(1)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "2")
    try:
        found = [tuple(r) for r in line_index(lines).collect()]
    finally:
        spark.conf.set(size, before)
    want = {("a", "f", (1, 2, 12)), ("b", "f", (2,)), ("", "g", (3,)), ("a", None, (6,)), ("", None, (6,)), ("b", None, (6,)), ("b", "h", ())}
    assert len(found) == len(want) and {(w, p, tuple(n)) for w, p, n in found} == want


def test_line_index_sorts_once_and_only_after_its_one_shuffle(spark):
    from sparktally.operators.tokens import GROUP_SORTED_ROWS, line_index
    from sparktally.session import session_setting

    lines = spark.createDataFrame([("f", 1, "a b")], "file_path string, line_no int, line string")
    before = spark.conf.get(GROUP_SORTED_ROWS)
    with session_setting(spark, GROUP_SORTED_ROWS, "true"):
        plan = line_index(lines).sortWithinPartitions("word", "file_path")._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get(GROUP_SORTED_ROWS) == before
    above, shuffle, below = plan.partition("Exchange rangepartitioning(word")
    assert shuffle and "Exchange" not in above + below and "Aggregate" not in below and "Sort [" not in below
    assert above.count("Sort [") == 1 and above.count("SortAggregate") == 1 and "ObjectHashAggregate" not in above
