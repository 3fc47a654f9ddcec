"""Counting lines per first token on skewed keys, with and without salting.

The record key of a line is its first token.  A line made only of spaces has
no first token: it is set aside (see :func:`key_line_problems`), never counted.

Spark already combines counts in every map task before the shuffle, so a hot
key arrives at its reducer as one row per map task.  Salting (spreading a hot
key over several buckets and merging the partial counts in a second
aggregation) is still provided: it keeps stored partial counts per bucket,
and its two stages must agree with the plain count for any choice of salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.tokens import first_token, has_tokens


def keyed_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``(*keep, key)`` for every line that has a first token."""
    keep = keep or []
    return lines.where(has_tokens(line_col)).select(*keep, first_token(line_col).alias("key"))


def key_line_problems(lines: DataFrame, line_col: str = "line",
                      keep: list[str] | None = None) -> DataFrame:
    """Lines without a first token: ``(*keep, reason)``.

    ``null_line`` for a NULL line, ``no_token`` for a non-empty line made only
    of U+0020 spaces.  Empty lines have the empty key and are not listed.
    """
    keep = keep if keep is not None else ["line_id", "file_path", "line_no"]
    s = F.col(line_col)
    reason = F.when(s.isNull(), F.lit("null_line")).when(~has_tokens(s), F.lit("no_token"))
    return lines.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def key_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per first token: ``(key, cnt)``."""
    return keyed_lines(lines, line_col).groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))


def key_sessions(keyed: DataFrame, time_col: str, pause: str = "30 minutes") -> DataFrame:
    """Rows of each key grouped into sessions: ``(key, first_at, last_at, cnt)``.

    A row at most ``pause`` after the one before it belongs to the same session, whatever order rows arrive in.
    Sessions are merged within each task before the shuffle, so a hot key reaches its reducer as few rows.
    """
    window = F.session_window(time_col, pause)  # a row at the very end of a pause still joins
    sessions = keyed.groupBy("key", window).agg(F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), F.count(F.lit(1)).alias("cnt"))
    return sessions.select("key", "first_at", "last_at", "cnt")


def salt_hot_keys(df: DataFrame, key: str = "key", hot_keys: list[str] = ("5",), buckets: int = 10,
                  salt_by: str | Column | None = None, seed: int | None = None) -> DataFrame:
    """Add ``salt INT``: a bucket in ``0 .. buckets-1`` for rows of a hot key, NULL otherwise.

    With ``salt_by`` the bucket is ``salt_by`` modulo ``buckets`` and
    repeatable; without it the bucket is drawn uniformly at random per row.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    if salt_by is not None:
        source = F.col(salt_by) if isinstance(salt_by, str) else salt_by
        bucket = F.pmod(source, F.lit(buckets))
    else:
        bucket = F.floor(F.rand(seed) * buckets)
    return df.withColumn(
        "salt", F.when(F.col(key).isin(list(hot_keys)), bucket.cast("int")).otherwise(F.lit(None).cast("int"))
    )


def salted_partial_count(keys: DataFrame, hot_keys: list[str] = ("5",), buckets: int = 10,
                         salt_by: str | Column | None = None, seed: int | None = None) -> DataFrame:
    """Stage one: ``(key, salt, cnt)`` per salted key.  Other keys have one row with NULL salt."""
    salted = salt_hot_keys(keys, "key", hot_keys, buckets, salt_by, seed)
    return salted.groupBy("key", "salt").agg(F.count(F.lit(1)).alias("cnt"))


def merge_partial_counts(partials: DataFrame) -> DataFrame:
    """Stage two: drop the salt and sum the partial counts per key: ``(key, cnt)``."""
    return partials.groupBy("key").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def render_salted_key(key: str = "key", salt: str = "salt") -> Column:
    """``key_salt`` for salted rows, the bare key otherwise: the stored form of a partial key."""
    return F.concat_ws("_", F.col(key), F.col(salt).cast("string"))


def compare_counts(plain: DataFrame, salted: DataFrame) -> DataFrame:
    """Per key, the two counts side by side: ``(key, plain_cnt, salted_cnt, equal)``."""
    joined = plain.select("key", F.col("cnt").alias("plain_cnt")).join(
        salted.select("key", F.col("cnt").alias("salted_cnt")), "key", "full_outer"
    )
    return joined.withColumn(
        "equal", F.coalesce(F.col("plain_cnt") == F.col("salted_cnt"), F.lit(False))
    )


def hot_keys_exact(keys: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Keys holding at least ``threshold`` of all keyed lines: ``(key, cnt, share)``.

    The total is a scalar subquery over the per-key counts, evaluated once
    and compared in every task.
    """
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))
    total = counts.select(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= F.lit(threshold) * total).select(
        "key", "cnt", (F.col("cnt") / total).cast("double").alias("share")
    )


# About how many lines a sample of a very large table holds.  The standard error
# of a share is then at most 0.0025, and 0.0011 at a share of 0.05.
SAMPLE_ROWS = 40_000


def hot_keys_sampled(lines: DataFrame, line_col: str = "line", threshold: float = 0.05,
                     sample_rows: int = SAMPLE_ROWS, seed: int | None = None) -> DataFrame:
    """Estimate the hot keys from a Bernoulli sample of lines: ``(key, est_share)``.

    Each line is drawn with probability ``sample_rows / (sample_rows + rows)``:
    most lines of a small table, about ``sample_rows`` of a large one.  Spark
    answers the number of rows from the Parquet footers.
    """
    sample = lines.sample(fraction=sample_rows / (sample_rows + lines.count()), seed=seed)
    keys = keyed_lines(sample, line_col)
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))
    total = counts.select(F.sum("cnt")).scalar()
    est = counts.select("key", (F.col("cnt") / total).cast("double").alias("est_share"))
    return est.where(F.col("est_share") >= threshold)
