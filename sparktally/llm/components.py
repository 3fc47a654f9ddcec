"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """One row (id, component_id) per node of ``edges`` (a, b); component_id is the smallest id reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of edges never grows and the steps are about the logarithm of the
    number of nodes.  The smallest neighbour is found by partial aggregation and
    joined back, so a node with very many neighbours is no single task's work.
    Each step is written out, so none is repeated when an executor is lost.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = _state(links)
    while True:
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        if (now := _state(links)) == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    both = links.union(links.select("b", "a")) if larger else links
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = both.join(smallest, "a")
    if larger:
        found = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
    return found.filter("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
