"""Ordering operators: frequencies, distinct pairs, total orders, top-N and layout.

Positions in a total order are assigned without funnelling rows into one
task: the rows are range-partitioned and sorted, each task numbers its own
rows, and a table of per-partition row counts (one row per partition) gives
every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.tokens import format_pair
from sparktally.session import checkpoint_dir

# Rows generated per task when equal values are expanded back into copies.
COPY_CHUNK = 1_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_small(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Number the rows of a result already cut to a small bound (a top-k) from 1.

    The global window runs in one task, so callers use it only after a
    ``limit``.
    """
    w = Window.orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w).cast("bigint"))


def number_rows(df: DataFrame, order: list[Column], partition_cols: list[str] | None = None,
                pos_col: str = "pos", weight: str | None = None, before_col: str = "before") -> DataFrame:
    """Add the 1-based position of every row in ``order``, optionally restarting per group.

    With ``weight`` also add ``before_col``, the sum of that column over all
    earlier rows (of the group).  The sort is a distributed range sort; a hot group is cut into several
    range partitions like any other key range.  The sorted rows are
    checkpointed so that partition ids and row ids stay fixed while the
    per-partition offsets are computed and joined back.  Rows that compare
    equal in ``order`` get distinct positions in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    partition_cols = partition_cols or []
    keys = [F.col(c).asc() for c in partition_cols] + list(order)
    tagged = (
        df.orderBy(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    heavy = F.sum(weight) if weight else F.lit(0)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), heavy.cast("bigint").alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven bound, so broadcasting it is safe.
    offsets = sizes.select("_part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(start) for c, start in (("_n", "_start"), ("_w", "_base"))))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        pos_col,
        (F.col("_start") + F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1).cast("bigint"),
    )
    firsts = [F.min(pos_col).alias("_group_start")]
    if weight:
        within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        numbered = numbered.withColumn(before_col, (F.col("_base") + F.coalesce(F.sum(weight).over(within), F.lit(0))).cast("bigint"))
        firsts.append(F.min(before_col).alias("_group_base"))
    if partition_cols:
        numbered = numbered.join(numbered.groupBy(*partition_cols).agg(*firsts), partition_cols).withColumn(
            pos_col, (F.col(pos_col) - F.col("_group_start") + 1).cast("bigint")
        )
        if weight:
            numbered = numbered.withColumn(before_col, F.col(before_col) - F.col("_group_base"))
    return numbered.drop("_part", "_row", "_start", "_base", "_group_start", "_group_base")


def value_frequencies(values: DataFrame, col: str = "value") -> DataFrame:
    """Multiplicity of each value: ``(value, cnt)``; NULL values are dropped."""
    return (
        values.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """One row per distinct ``(a, b)`` with ``n_lines``, the rows that gave it."""
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_lines"))


def sort_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct pairs in one total order, ``a`` ascending then ``b`` descending.

    Returns ``(pos, a, b, pair)`` where ``pair`` renders as ``a->b``.
    """
    distinct = pairs.select("a", "b").distinct()
    numbered = number_rows(distinct, [F.col("a").asc(), F.col("b").desc()])
    return numbered.select("pos", "a", "b", format_pair("a", "b").alias("pair"))


def top_n(values: DataFrame, n: int = 5, col: str = "value") -> DataFrame:
    """The ``n`` largest values as a multiset, descending: ``(pos, value)``.

    Plans as a bounded top-k per task (``TakeOrderedAndProject``).  ``n`` of
    zero or less gives no rows.
    """
    n = max(int(n), 0)
    order = [F.col(col).desc()]
    top = values.where(F.col(col).isNotNull()).select(col).orderBy(*order).limit(n)
    return number_small(top, order).select("pos", F.col(col).alias("value"))


def top_n_groups(values: DataFrame, n: int = 5, col: str = "value") -> DataFrame:
    """Top-N by whole groups of equal values: ``(pos, value)``.

    Number the distinct values from the largest with counts ``c_i`` and
    running totals ``cum_i``; value ``i`` is emitted with all of its copies
    exactly when ``cum_i - c_1 < n`` and ``cum_i - c_i < n``.  The result can
    hold more or fewer than ``n`` rows.  Only the ``n`` largest distinct
    values can qualify, so the group table stays within ``n`` rows; the
    copies are generated in chunks spread over tasks, never as one array.
    """
    n = max(int(n), 0)
    freq = value_frequencies(values, col).withColumnRenamed(col, "value")
    order = [F.col("value").desc()]
    top = freq.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    groups = (
        top.withColumn("cum", F.sum("cnt").over(running))
        .withColumn("c1", F.first("cnt").over(running))
        .where((F.col("cum") - F.col("c1") < n) & (F.col("cum") - F.col("cnt") < n))
        .select("value", "cnt", (F.col("cum") - F.col("cnt")).alias("start"))
    )
    return expand_positions(groups).select("pos", "value")


def expand_positions(groups: DataFrame) -> DataFrame:
    """Turn ``(value, cnt, start)`` groups into rows ``(pos, value)``, pos = start+1 .. start+cnt."""
    n_chunks = F.ceil(F.col("cnt") / F.lit(COPY_CHUNK)).cast("bigint")
    chunks = groups.select(
        "value", "cnt", "start", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("chunk")
    )
    spark = groups.sparkSession
    chunks = chunks.repartition(spark.sparkContext.defaultParallelism)
    lo = F.col("start") + F.col("chunk") * COPY_CHUNK + 1
    hi = F.col("start") + F.least(F.col("cnt"), (F.col("chunk") + 1) * COPY_CHUNK)
    return chunks.select(F.explode(F.sequence(lo, hi)).alias("pos"), "value")


def top_n_per_group(values: DataFrame, group: str, n: int = 5, col: str = "value") -> DataFrame:
    """The ``n`` largest values of every group: ``(group, pos, value)``.

    The row-number filter is planned with a group limit applied in every map
    task before the shuffle, so a group holding a large share of the rows
    sends at most ``n`` rows per task.
    """
    n = max(int(n), 0)
    w = Window.partitionBy(group).orderBy(F.col(col).desc())
    ranked = values.where(F.col(col).isNotNull()).withColumn("pos", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("pos") <= n).select(group, "pos", F.col(col).alias("value"))


def partition_sorted(df: DataFrame, key: str, num_partitions: int = 1) -> DataFrame:
    """Lay out rows in ``num_partitions`` parts: each key in one part, keys ascending within a part.

    Apply it after aggregating, so the hash exchange moves one row per key.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
