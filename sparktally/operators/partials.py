"""Reading stored partial counts (``key<TAB>count`` lines) and merging them.

A stored line is split at tabs with trailing empty fields dropped.  Field 1
is the key exactly as stored; field 2 must be a strict signed 64-bit decimal;
further fields are ignored.  Lines that break this are set aside with a
reason instead of failing the whole merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.tokens import (
    is_integer_text,
    split_fields,
    unsalt_hot_key,
    unsalt_key,
)


def parse_partial_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``key``, ``cnt`` and ``reason`` (NULL for a good line) to stored partial-count lines."""
    fields = split_fields(line_col, "\t")
    count_text = F.get(F.col("_fields"), 1)
    reason = (
        F.when(F.size("_fields") < 2, F.lit("no_count"))
        .when(~is_integer_text(count_text), F.lit("bad_count"))
        .when(count_text.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )
    return (
        lines.where(F.col(line_col).isNotNull())
        .withColumn("_fields", fields)
        .withColumn("reason", reason)
        .withColumn("key", F.substring_index(F.col(line_col), "\t", 1))
        .withColumn("cnt", F.when(F.col("reason").isNull(), count_text.try_cast("bigint")))
        .drop("_fields")
    )


def partial_count_records(lines: DataFrame, line_col: str = "line",
                          keep: list[str] | None = None) -> DataFrame:
    """Good stored lines as typed rows: ``(*keep, key, cnt)``."""
    keep = keep if keep is not None else ["line_id"]
    parsed = parse_partial_lines(lines, line_col)
    return parsed.where(F.col("reason").isNull()).select(*keep, "key", "cnt")


def partial_line_problems(lines: DataFrame, line_col: str = "line",
                          keep: list[str] | None = None) -> DataFrame:
    """Stored lines the merge cannot read: ``(*keep, line, reason)``."""
    keep = keep if keep is not None else ["line_id", "file_path"]
    parsed = parse_partial_lines(lines, line_col)
    return parsed.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason")


def unsalt_keys(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``(*keep, raw_key, key)``: the stored key and the text before its first underscore.

    The raw key is the text before the first tab (the whole line when there
    is none), whether or not the count field is valid.
    """
    keep = keep if keep is not None else ["line_id"]
    raw = F.substring_index(F.col(line_col), "\t", 1)
    return (
        lines.where(F.col(line_col).isNotNull())
        .select(*keep, raw.alias("raw_key"))
        .withColumn("key", unsalt_key("raw_key"))
    )


def merge_stored_partials(lines: DataFrame, line_col: str = "line",
                          hot_keys: list[str] | None = None) -> DataFrame:
    """Second stage of a salted count over stored lines: ``(key, cnt)``.

    Without ``hot_keys`` every key is cut at its first underscore.  With
    ``hot_keys`` only a trailing ``_<digits>`` on a hot key is removed, so keys
    with underscores of their own stay apart.  Bad lines are left out.
    """
    good = parse_partial_lines(lines, line_col).where(F.col("reason").isNull())
    key = unsalt_key("key") if hot_keys is None else unsalt_hot_key("key", list(hot_keys))
    return (
        good.select(key.alias("key"), "cnt")
        .groupBy("key")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )
