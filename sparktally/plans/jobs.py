"""Batch jobs: read lines, compute, write part files, return the typed result.

Each job writes its deliverable (tab-separated part files, or a table) and
returns the result as a DataFrame read from a Parquet copy written once under
the session's working folder, so the expensive scan and shuffle run once and
the returned rows do not depend on executors staying alive.  Rows a job
cannot use are written to ``<out>/_rejected`` with a reason; names starting
with an underscore are skipped by readers of the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.tokens import split_tokens
from sparktally.operators.keys import (
    hot_keys_sampled,
    key_count,
    key_line_problems,
    keyed_lines,
    merge_partial_counts,
    render_salted_key,
    salted_partial_count,
)
from sparktally.operators.numbers import (
    int_pairs,
    number_line_problems,
    pair_line_problems,
    parse_numbers,
)
from sparktally.operators.ordering import sort_pairs, top_n, top_n_groups
from sparktally.operators.partials import merge_stored_partials, partial_line_problems
from sparktally.operators.tokens import GROUP_SORTED_ROWS, line_index, word_count
from sparktally.session import new_work_dir, session_setting
from sparktally.sources.lines import write_kv_text
from sparktally.sources.tables import drop_redelivered, read_if_present, require_absent, write_table

REJECTED = "_rejected"


def _rejected_path(out: str) -> str:
    return out.rstrip("/") + "/" + REJECTED


def _typed_copy(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, new_work_dir(spark, name))


def _set_aside_blank(lines: DataFrame, out: str, keep: list[str] | None) -> None:
    """Write the lines of only spaces next to the output; NULL lines are skipped, not set aside."""
    blank = key_line_problems(lines, keep=keep or []).where("reason = 'no_token'")
    blank.write.mode("error").parquet(_rejected_path(out))


def word_count_job(spark: SparkSession, lines: DataFrame, out: str, mode: str = "error",
                   num_partitions: int | None = None) -> DataFrame:
    """Count every token over all lines and write ``word<TAB>count`` part files.

    Keys ascend within each part file.  Returns ``(word, cnt)``.
    """
    require_absent(spark, out, mode)
    counts = _typed_copy(spark, word_count(lines), "word-count")
    write_kv_text(counts, out, "word", "cnt", mode=mode, num_partitions=num_partitions)
    return counts


def token_emit_job(spark: SparkSession, lines: DataFrame, out: str, mode: str = "error") -> DataFrame:
    """Map-only: write one ``word<TAB>1`` line per token occurrence, without summing.

    The plan is scan, generate, write, with no exchange.  Returns the
    ``(word, cnt)`` rows as a lazy DataFrame over the same narrow plan.
    """
    from sparktally.operators.tokens import emit_tokens

    emitted = emit_tokens(lines)
    write_kv_text(emitted, out, "word", "cnt", mode=mode, sort_keys=False)
    return emitted


def key_count_job(spark: SparkSession, lines: DataFrame, out: str, num_partitions: int = 1,
                  mode: str = "error", keep: list[str] | None = None) -> DataFrame:
    """Lines per first token, written as ``num_partitions`` parts, each key in one part.

    Lines made only of spaces are set aside in ``<out>/_rejected``.  The
    aggregation runs first (map-side combined), then the per-key rows are
    laid out, so the skewed key never crosses the network row by row.
    Returns ``(key, cnt)``.
    """
    require_absent(spark, out, mode)
    counts = _typed_copy(spark, key_count(lines), "key-count")
    write_kv_text(counts, out, "key", "cnt", mode=mode, num_partitions=num_partitions)
    _set_aside_blank(lines, out, keep)
    return counts


def salted_count_stage1_job(spark: SparkSession, lines: DataFrame, out: str, hot_keys=("5",),
                            buckets: int = 10, num_partitions: int | None = None,
                            salt_by: str | None = None, seed: int | None = None,
                            mode: str = "error", keep: list[str] | None = None) -> DataFrame:
    """First salted stage: write ``key_salt<TAB>count`` (bare key when unsalted).

    The salt of a hot-key line is random per line unless ``salt_by`` names a
    column to derive it from.  Returns ``(key, salt, cnt)``.
    """
    require_absent(spark, out, mode)
    keep_cols = [salt_by] if salt_by else []
    keys = keyed_lines(lines, keep=keep_cols)
    partials = _typed_copy(
        spark, salted_partial_count(keys, list(hot_keys), buckets, salt_by, seed), "salted-partials"
    )
    rendered = partials.select(render_salted_key().alias("key"), "cnt")
    write_kv_text(rendered, out, "key", "cnt", mode=mode, num_partitions=num_partitions)
    _set_aside_blank(lines, out, keep)
    return partials


def salted_count_stage2_job(spark: SparkSession, partial_lines: DataFrame, out: str,
                            num_partitions: int | None = None, hot_keys=None, mode: str = "error",
                            keep: list[str] | None = None) -> DataFrame:
    """Second salted stage over stored ``key<TAB>count`` lines: unsalt and sum per key.

    Without ``hot_keys`` keys are cut at their first underscore (``user_a``
    and ``user_b`` merge into ``user``); with ``hot_keys`` only a salt suffix on
    a hot key is removed.  Malformed lines go to ``<out>/_rejected`` with a
    reason.  Returns ``(key, cnt)``.
    """
    require_absent(spark, out, mode)
    totals = _typed_copy(spark, merge_stored_partials(partial_lines, hot_keys=hot_keys), "salted-totals")
    write_kv_text(totals, out, "key", "cnt", mode=mode, num_partitions=num_partitions)
    partial_line_problems(partial_lines, keep=keep or []).write.mode("error").parquet(_rejected_path(out))
    return totals


def salted_key_count_job(spark: SparkSession, lines: DataFrame, out: str, hot_keys=("5",),
                         buckets: int = 10, num_partitions: int | None = None,
                         salt_by: str | None = None, seed: int | None = None,
                         mode: str = "error", keep: list[str] | None = None) -> DataFrame:
    """Both salted stages in one plan: partial counts per (key, salt), then the sum per key.

    The salt is a column of its own, never glued to the key, so keys with
    underscores of their own are never cut.  Returns ``(key, cnt)``.
    """
    require_absent(spark, out, mode)
    keep_cols = [salt_by] if salt_by else []
    keys = keyed_lines(lines, keep=keep_cols)
    partials = salted_partial_count(keys, list(hot_keys), buckets, salt_by, seed)
    totals = _typed_copy(spark, merge_partial_counts(partials), "salted-key-count")
    write_kv_text(totals, out, "key", "cnt", mode=mode, num_partitions=num_partitions)
    _set_aside_blank(lines, out, keep)
    return totals


def salted_key_count_auto_job(spark: SparkSession, lines: DataFrame, out: str, threshold: float = 0.05,
                              keep: list[str] | None = None) -> DataFrame:
    """The salted count with the hot keys that a sample of ``lines`` shows: ``(key, cnt, hot)``.

    At most ``1 / threshold`` keys can be hot, so their list is small.  The
    counts are exact whatever the sample finds.
    """
    hot = [r["key"] for r in hot_keys_sampled(lines, threshold=threshold).select("key").collect()]
    totals = salted_key_count_job(spark, lines, out, hot_keys=hot, keep=keep)
    return totals.withColumn("hot", F.col("key").isin(hot) if hot else F.lit(False))


def line_index_job(lines: DataFrame, out: str) -> DataFrame:
    """Write the index from tokens to lines in ranges of words, so a lookup skips files and row groups by their statistics."""
    with session_setting(lines.sparkSession, GROUP_SORTED_ROWS, "true"):
        return write_table(line_index(lines).sortWithinPartitions("word", "file_path"), out)


def pair_sort_job(spark: SparkSession, pair_lines: DataFrame, out: str, mode: str = "error",
                  keep: list[str] | None = None) -> DataFrame:
    """Distinct integer pairs in one total order, written as ``a->b`` lines.

    Part files follow the order (a range-partitioned sort), so reading them
    by name gives ``a`` ascending, then ``b`` descending.  Malformed lines go
    to ``<out>/_rejected``.  Returns ``(pos, a, b, pair)``.
    """
    require_absent(spark, out, mode)
    pairs = int_pairs(pair_lines, keep=[])
    ordered = _typed_copy(spark, sort_pairs(pairs), "pair-sort")
    ordered.orderBy("pos").select(F.col("pair").alias("value")).write.mode(mode).text(out)
    pair_line_problems(pair_lines, keep=keep or []).write.mode("error").parquet(_rejected_path(out))
    return ordered


def top_n_job(spark: SparkSession, number_lines: DataFrame, out: str, n: int = 5, mode: str = "error",
              keep: list[str] | None = None) -> DataFrame:
    """The ``n`` largest numbers, written one per line, descending, in one file.

    Lines with any malformed token go whole to ``<out>/_rejected``.  Returns
    ``(pos, value)``.
    """
    require_absent(spark, out, mode)
    values = parse_numbers(number_lines)
    top = _typed_copy(spark, top_n(values, n), "top-n")
    top.repartition(1).sortWithinPartitions("pos").select(F.col("value").cast("string")).write.mode(mode).text(out)
    number_line_problems(number_lines, keep=keep or []).write.mode("error").parquet(_rejected_path(out))
    return top


def top_n_groups_job(spark: SparkSession, number_lines: DataFrame, out: str, n: int = 5,
                     mode: str = "error", keep: list[str] | None = None) -> DataFrame:
    """Top-N by whole groups of equal values, written one per line, descending, in one file.

    Returns ``(pos, value)``; see :func:`sparktally.operators.ordering.top_n_groups`.
    """
    require_absent(spark, out, mode)
    values = parse_numbers(number_lines)
    top = _typed_copy(spark, top_n_groups(values, n), "top-n-groups")
    top.repartition(1).sortWithinPartitions("pos").select(F.col("value").cast("string")).write.mode(mode).text(out)
    number_line_problems(number_lines, keep=keep or []).write.mode("error").parquet(_rejected_path(out))
    return top


def dedupe_lines_job(spark: SparkSession, lines: DataFrame, out: str, id_col: str = "line_id") -> DataFrame:
    """Write the lines once each, dropping repeated deliveries of the same id.

    Rows with different ids are kept even when their text is equal.  When
    ``out`` already holds the table, a rerun adds the ids that are not in it yet
    and leaves its rows as they are.  Returns the written table.
    """
    new, old = drop_redelivered(lines, id_col), read_if_present(spark, out, lines.schema)
    if old is not None:
        new = new.join(old.select(id_col), id_col, "left_anti").select(*lines.columns)
    new.write.mode("append").parquet(out)
    return spark.read.schema(lines.schema).parquet(out)


def tokens_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every token occurrence as ``(word)``; the input of the approximate token statistics."""
    return lines.where(F.col(line_col).isNotNull()).select(F.explode(split_tokens(line_col)).alias("word"))
