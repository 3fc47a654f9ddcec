"""Exact deduplication by sorting the normalised texts.

Texts are range-partitioned at sampled splitters and sorted on disk by Spark.
The keys are the first characters, a digest of the rest and the identifier, so
splitters stay short however long the texts are, equal texts stand next to each other and
a text with very many copies is spread over several partitions.  One pass over
each partition compares neighbours in full; the first row of a run of equal
texts is the one that stays.  Only the first and last run of a partition can
continue in another one: those, two per partition, are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import stored

HEAD = 64
RUNS = "doc_id long, text_sha256 string, keep_id long, group_size long, first boolean, part int, border boolean"


def normalised(text: str) -> F.Column:
    """Null as empty text; every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of the rows with equal normalised text the one with the smallest id stays
    (``kept``); a null id counts as the largest.  Of repeated rows with the same
    id one stays.  Null and empty texts are equal.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalised(text_col).alias("text"))
    keyed = texts.select("doc_id", "text", F.substring("text", 1, HEAD).alias("start"), F.sha2("text", 256).alias("text_sha256"))
    order = [F.col("start"), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    runs = (
        keyed.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("doc_id", "text", "text_sha256")
        .mapInArrow(_runs, RUNS)
    )
    runs = stored(runs, "exact-dedup")
    head = F.struct(F.col("keep_id").isNull().alias("none"), "keep_id", "part")
    borders = runs.filter("border").groupBy("text_sha256").agg(F.min(head).alias("head"), F.count("*").alias("size"))
    borders = borders.select("text_sha256", F.lit(True).alias("border"), "head", "size")
    merged = runs.join(F.broadcast(borders), ["text_sha256", "border"], "left")  # at most two rows per partition
    return merged.select(
        "doc_id",
        F.when(F.col("border"), F.col("head.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("first") & (~F.col("border") | (F.col("part") == F.col("head.part")))).alias("kept"),
        "text_sha256",
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the runs of equal neighbours in a sorted partition."""
    part, last, at_start = TaskContext.get().partitionId(), None, True
    open_run: list[pa.RecordBatch] = []  # ids and digests of the run that may go on

    def closed(border: bool) -> Iterator[pa.RecordBatch]:
        if open_run:
            size = sum(x.num_rows for x in open_run)
            keep = open_run[0]["doc_id"][0].as_py()
            for i, x in enumerate(open_run):
                first = np.zeros(x.num_rows, bool)
                first[0] = i == 0
                yield _rows(x, np.full(x.num_rows, size), pa.array([keep] * x.num_rows, pa.int64()), first, part, border)
            open_run.clear()

    for batch in batches:
        if not batch.num_rows:
            continue
        text, n = batch["text"], batch.num_rows
        new = np.ones(n, bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or text[0].as_py() != last
        last = text[n - 1].as_py()
        ids = batch.select(["doc_id", "text_sha256"])
        starts = np.flatnonzero(new)
        if not len(starts):
            open_run.append(ids)
            continue
        if starts[0]:
            open_run.append(ids.slice(0, starts[0]))
        if open_run:
            yield from closed(at_start)
            at_start = False
        whole = starts[:-1]
        if len(whole):
            if at_start:  # the partition's first run ends within its first batch
                open_run.append(ids.slice(0, starts[1]))
                yield from closed(True)
                at_start, whole = False, whole[1:]
        if len(whole):
            sizes = np.diff(np.append(whole, starts[-1]))
            inside = ids.slice(whole[0], starts[-1] - whole[0])
            heads = np.repeat(whole - whole[0], sizes)
            yield _rows(inside, np.repeat(sizes, sizes), inside["doc_id"].take(pa.array(heads)), new[whole[0]:starts[-1]], part, False)
        open_run.append(ids.slice(starts[-1]))
    yield from closed(True)


def _rows(ids: pa.RecordBatch, size, keep: pa.Array, first, part: int, border: bool) -> pa.RecordBatch:
    n = ids.num_rows
    return pa.RecordBatch.from_arrays(
        [ids["doc_id"], ids["text_sha256"], keep, pa.array(size, pa.int64()), pa.array(first),
         pa.array(np.full(n, part, np.int32)), pa.array(np.full(n, border))],
        names=["doc_id", "text_sha256", "keep_id", "group_size", "first", "part", "border"],
    )
