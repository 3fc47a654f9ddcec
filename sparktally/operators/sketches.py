"""Approximate token statistics that avoid shuffling every distinct token.

* Distinct tokens: HyperLogLog++ sketches built in every map task and merged,
  so only fixed-size sketches cross the network.
* Heavy hitters: one pass with Spark's frequent-items sketch, which keeps a fixed
  number of counters in every map task and merges them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.  One percent makes
# an error beyond five percent a five-sigma event.
DISTINCT_RSD = 0.01

# The most counters Spark's frequent-items sketch can have, and so the smallest share it can find.
MOST_COUNTERS = 1_000_000
COUNTERS_PER_HIT = 20


def approx_distinct(words: DataFrame, col: str = "word", rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row, ``n_distinct``: the estimated number of distinct values of ``col``."""
    return words.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias("n_distinct"))


def heavy_hitters(words: DataFrame, share: float = 0.001, col: str = "word") -> DataFrame:
    """Tokens estimated to hold at least ``share`` of all occurrences: ``(word, est_cnt)``.

    At most ``1 / share`` tokens can, so the sketch has ``20 / share`` counters and returns
    the largest tenth of them; an estimate is off by less than a fifth of ``share``.
    Shares below 0.00002 would need more counters than the sketch can have and are refused.
    """
    counters = max(COUNTERS_PER_HIT, math.ceil(round(COUNTERS_PER_HIT / share, 6))) if share > 0 else math.inf
    if counters > MOST_COUNTERS:
        raise ValueError(f"share must be at least {COUNTERS_PER_HIT / MOST_COUNTERS}")
    sketch = words.agg(
        F.expr(f"approx_top_k(`{col}`, {counters // 10}, {counters})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = sketch.select("total", F.inline("top").alias("word", "est_cnt"))
    return found.where(F.col("est_cnt") >= F.lit(share) * F.col("total")).select("word", F.col("est_cnt").cast("bigint").alias("est_cnt"))


# A KLL sketch of this size misses a rank by about 0.4 % at most, a theta sketch of 2**14 entries a count by about 2 %
# (both in 99 of 100 cases).
KLL_SIZE = 800
THETA_BITS = 14


def value_summaries(values: DataFrame, by: list[str], col: str = "value") -> DataFrame:
    """One mergeable summary of the numbers per group: ``(*by, summary)``, a KLL sketch."""
    return values.where(F.col(col).isNotNull()).groupBy(*by).agg(F.kll_sketch_agg_bigint(col, KLL_SIZE).alias("summary"))


def quantiles(summaries: DataFrame, by: list[str], percents: list[int]) -> DataFrame:
    """Quantiles of merged summaries: ``(*by, percent, n, value)``; ``n`` is exact and every value occurs in the group."""
    merged = summaries.groupBy(*by).agg(F.kll_merge_agg_bigint("summary", KLL_SIZE).alias("_all"))
    values = F.kll_sketch_get_quantile_bigint("_all", F.lit([p / 100 for p in percents]))
    asked = merged.select(*by, F.kll_sketch_get_n_bigint("_all").alias("n"), F.posexplode(values).alias("_i", "value"))
    return asked.select(*by, F.get(F.lit(percents), F.col("_i")).alias("percent"), "n", "value")


def token_summaries(tokens: DataFrame, by: str, col: str = "word") -> DataFrame:
    """One summary of the distinct tokens per group: ``(by, summary)``, a theta sketch."""
    # Sketches pass over empty strings, so every token gets a letter in front.
    return tokens.groupBy(by).agg(F.theta_sketch_agg(F.concat(F.lit("="), col), THETA_BITS).alias("summary"))


def shared_tokens(summaries: DataFrame, by: str) -> DataFrame:
    """Estimated distinct tokens of every two groups: ``(by_a, by_b, n_either, n_both, n_only_a)``, the smaller group first."""
    a, b = (summaries.select(F.col(by).alias(f"{by}_{x}"), F.col("summary").alias(f"_{x}")) for x in "ab")
    pairs = a.join(b, F.col(f"{by}_a") < F.col(f"{by}_b"))  # one row of a few kilobytes per group
    size = lambda sketch: F.theta_sketch_estimate(sketch)
    return pairs.select(
        f"{by}_a", f"{by}_b", size(F.theta_union("_a", "_b", THETA_BITS)).alias("n_either"),
        size(F.theta_intersection("_a", "_b")).alias("n_both"), size(F.theta_difference("_a", "_b")).alias("n_only_a"))
