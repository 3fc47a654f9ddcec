"""Operators on small hand-made inputs, plus properties that tie operators together."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparktally.operators import blocks, keys, ordering, sketches, tokens


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value long")


def test_word_count_example(spark):
    counts = tokens.word_count(_lines(spark, ["hello you", "hello me"]))
    assert sorted(map(tuple, counts.collect())) == [("hello", 2), ("me", 1), ("you", 1)]


def test_emit_tokens_does_not_sum(spark):
    emitted = tokens.emit_tokens(_lines(spark, ["hello you", "hello me"]))
    assert Counter(map(tuple, emitted.collect())) == Counter(
        {("hello", 1): 2, ("you", 1): 1, ("me", 1): 1})


def test_counts_sum_to_token_rows_with_odd_lines(spark):
    lines = ["a  b", " a", "a  ", "", "  ", None, "a\tb", "A a, a", "a a a"]
    df = _lines(spark, lines)
    total = tokens.word_count(df).agg(F.sum("cnt")).first()[0]
    assert total == tokens.emit_tokens(df).count() == 2 + 3 + 1 + 1 + 0 + 1 + 3 + 3 + 0 + 0


def test_key_count_example_and_blank_lines(spark):
    df = _lines(spark, ["hello you", "hello me", "  ", None, "", " x"])
    assert sorted(map(tuple, keys.key_count(df).collect())) == [("", 2), ("hello", 2)]
    problems = keys.key_line_problems(df, keep=["line_id"]).collect()
    assert sorted(map(tuple, problems)) == [(2, "no_token"), (3, "null_line")]


def test_salted_stages_equal_plain_count(spark):
    lines = ["5 x"] * 1000 + ["1 y", "55 z", "5_3 w"]
    df = _lines(spark, lines)
    keyed = keys.keyed_lines(df, keep=["line_id"])
    for salt_by in (None, "line_id"):
        partial = keys.salted_partial_count(keyed, ["5"], 10, salt_by=salt_by, seed=3)
        hot = partial.where(F.col("key") == "5").collect()
        assert 1 <= len(hot) <= 10 and all(0 <= r["salt"] <= 9 for r in hot)
        assert partial.where((F.col("key") != "5") & F.col("salt").isNotNull()).count() == 0
        merged = keys.merge_partial_counts(partial)
        assert sorted(map(tuple, merged.collect())) == [("1", 1), ("5", 1000), ("55", 1), ("5_3", 1)]


def test_top_n_example(spark):
    values = _values(spark, [2, 1, 10, 4, 8, 5, 7, 6, 3, 9])
    assert [r["value"] for r in ordering.top_n(values, 5).orderBy("pos").collect()] == [10, 9, 8, 7, 6]
    assert [r["value"] for r in ordering.top_n_groups(values, 5).orderBy("pos").collect()] == [10, 9, 8, 7, 6]


@pytest.mark.parametrize(
    "values,n,limit,groups",
    [([1, 2, 2, 2], 2, [2, 2], [2, 2, 2]),
     ([1, 1, 1, 2], 3, [2, 1, 1], [2]),
     ([1, 2, 2, 3, 3], 3, [3, 3, 2], [3, 3, 2, 2]),
     ([1, 2], 5, [2, 1], [2, 1]),
     ([1, 2], 0, [], []),
     ([1, 2], -1, [], []),
     ([], 5, [], [])],
)
def test_top_n_with_duplicates(spark, values, n, limit, groups):
    df = _values(spark, values)
    top = ordering.top_n(df, n).orderBy("pos").collect()
    assert [r["value"] for r in top] == limit and [r["pos"] for r in top] == list(range(1, len(limit) + 1))
    grouped = ordering.top_n_groups(df, n).orderBy("pos").collect()
    assert [r["value"] for r in grouped] == groups
    assert [r["pos"] for r in grouped] == list(range(1, len(groups) + 1))


def test_top_n_groups_brute_force(spark):
    import random

    rng = random.Random(5)
    for _ in range(5):
        vals = [rng.randint(0, 6) for _ in range(rng.randint(0, 30))]
        n = rng.randint(0, 8)
        freq = Counter(vals)
        out, cum, c1 = [], 0, None
        for i, v in enumerate(sorted(freq, reverse=True)):
            c = freq[v]
            cum += c
            c1 = c if i == 0 else c1
            if cum - c1 < n and cum - c < n:
                out += [v] * c
        got = [r["value"] for r in ordering.top_n_groups(_values(spark, vals), n).orderBy("pos").collect()]
        assert got == out


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("a", v) for v in [1, 9, 9, 3, 7, 5, 2]] + [("b", 4)], "g string, value long")
    got = sorted(map(tuple, ordering.top_n_per_group(df, "g", 3).collect()))
    assert got == [("a", 1, 9), ("a", 2, 9), ("a", 3, 7), ("b", 1, 4)]


def test_number_rows_spans_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"),
                                                       (F.col("id") % 3).alias("g"))
    numbered = ordering.number_rows(df, [F.col("v").desc()])
    assert sorted((r["pos"], r["v"]) for r in numbered.collect()) == [(i + 1, 4999 - i) for i in range(5000)]
    per_group = ordering.number_rows(df, [F.col("v").asc()], partition_cols=["g"]).collect()
    by_group = {}
    for r in per_group:
        by_group.setdefault(r["g"], []).append((r["v"], r["pos"]))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_partition_sorted_layout(spark):
    df = spark.createDataFrame([(str(i % 37), i) for i in range(500)], "key string, v long")
    counts = df.groupBy("key").count()
    laid = ordering.partition_sorted(counts, "key", 4)
    parts = laid.rdd.glom().collect()
    assert len(parts) == 4
    seen = set()
    for part in parts:
        ks = [r["key"] for r in part]
        assert ks == sorted(ks) and not (set(ks) & seen)
        seen |= set(ks)
    assert len(seen) == 37


def test_block_example(spark):
    files = spark.createDataFrame([(1, "/d/f", False, 345625475, 134217728), (2, "/d/z", False, 0, 134217728),
                                   (2, "/d/z", False, 0, 134217728), (3, "/d", True, 0, 0)],
                                  "entry_id long, path string, is_dir boolean, length long, block_size long")
    rows = blocks.file_blocks(blocks.listed_files(files)).orderBy("block_index").collect()
    assert [(r["n_blocks"], r["block_index"], r["block_length"]) for r in rows] == [
        (3, 0, 134217728), (3, 1, 134217728), (3, 2, 77190019)]
    usage = blocks.directory_usage(blocks.listed_files(files)).collect()
    assert [tuple(r) for r in usage] == [("/d", 2, 1, 345625475, 3)]


def test_hot_keys_and_sketches_against_exact(spark, data_root):
    from sparktally.plans import jobs
    from sparktally.sources.tables import read_table

    corpus = read_table(spark, f"{data_root}/sf0.01", "corpus_lines", ["line"])
    exact = {r["key"]: r["share"] for r in keys.hot_keys_exact(keys.keyed_lines(corpus), 0.05).collect()}
    assert "5" in exact
    sampled = {r["key"]: r["est_share"] for r in keys.hot_keys_sampled(corpus, sample_rows=5000, seed=1).collect()}
    all_shares = {r["key"]: r["cnt"] for r in keys.key_count(corpus).collect()}
    total = sum(all_shares.values())
    for k, share in exact.items():
        if share >= 0.10:
            assert k in sampled
    for k, est in sampled.items():
        assert all_shares[k] / total >= 0.02 and abs(est - all_shares[k] / total) <= 0.01

    words = jobs.tokens_of(corpus)
    exact_counts = {r["word"]: r["cnt"] for r in tokens.word_count(corpus).collect()}
    n = sketches.approx_distinct(words).first()["n_distinct"]
    assert abs(n - len(exact_counts)) <= 0.05 * len(exact_counts)
    t = sum(exact_counts.values())
    heavy = {r["word"]: r["est_cnt"] for r in sketches.heavy_hitters(words, 0.001).collect()}
    for w, c in exact_counts.items():
        if c >= 0.001 * t:
            assert w in heavy
    for w, c in heavy.items():
        assert exact_counts[w] >= 0.0005 * t and abs(c - exact_counts[w]) <= 0.0005 * t


def test_file_block_inventory_on_a_folder(spark, scratch):
    import os

    os.makedirs(os.path.join(scratch, "d"))
    for name, size in (("a", 2500), ("d/b", 1024), ("d/empty", 0)):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(b"x" * size)
    rows = blocks.file_block_inventory(spark, scratch, 1024).collect()
    got = sorted((r["path"].rsplit("/", 1)[-1], r["n_blocks"], r["block_index"], r["block_length"]) for r in rows)
    assert got == [("a", 3, 0, 1024), ("a", 3, 1, 1024), ("a", 3, 2, 452), ("b", 1, 0, 1024)]


def test_small_shares_lose_no_heavy_token(spark):
    words = spark.range(30_000).selectExpr("concat('w', id % 3000) AS word")  # 3,000 tokens of equal weight
    found = sketches.heavy_hitters(words, 0.0003).collect()
    assert len(found) == 3000 and all(r["est_cnt"] >= 9 for r in found)
    for share in (0, 0.00001):
        with pytest.raises(ValueError):
            sketches.heavy_hitters(words, share)


def test_late_lines_that_arrive_within_one_second(spark):
    """Lines made up for the test: many share a second or even a moment of arrival."""
    import datetime as dt
    import random

    from sparktally.operators.lateness import late_lines

    rng, start = random.Random(3), dt.datetime(2026, 2, 1, 23, 59, 58)
    moments = [dt.timedelta(microseconds=rng.choice([0, 1, 999_999, 1_000_000, 2_000_001, 3_600_000_000, 9_000_000_000])) for _ in range(300)]
    rows = [(i, f"k{i}", start + m - dt.timedelta(minutes=rng.randint(0, 400)), start + m) for i, m in enumerate(moments)]
    late = set()
    for i, _, written, read in rows:
        earlier = [w for _, _, w, r in rows if r < read]
        closes = written.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        if earlier and closes <= max(earlier) - dt.timedelta(hours=1):
            late.add(i)
    lines = spark.createDataFrame(rows, "line_id long, line string, written_at timestamp, read_at timestamp")
    assert {r["line_id"] for r in late_lines(lines).collect()} == late and late
