"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.session import new_work_dir

SLICE_BYTES = 8 << 20
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of the steps before.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a written table for broadcasting if its rows are measured to be small; else Spark joins it by shuffling."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def keyed_rows(docs: DataFrame, id_col: str, key: str) -> DataFrame:
    """Add ``key``, a number that no two rows share and that ascends with ``id_col``, null ids last.

    Unique ids are keys themselves.  Else the rows are sorted by range and written out with their places.
    """
    own = F.col(id_col).cast("long")
    ids = docs.select(own.alias("id")).agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        return docs.withColumn(key, own)
    order = [own.asc_nulls_last(), F.xxhash64(*docs.columns)]
    ranged = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch[column]), 0).cast(pa.int64())).to_numpy()
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(ends.searchsorted(before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sorted_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys`` in a partition sorted by them."""
    pending: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        new = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch[key]
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        if pending and tuple(batch[k][0].as_py() for k in keys) != last:
            yield pa.concat_tables(pending)
            pending = []
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for start, stop in zip(cuts[:-2], cuts[1:-1]):
            pending.append(table.slice(start, stop - start))
            yield pa.concat_tables(pending)
            pending = []
        pending.append(table.slice(cuts[-2]))
        last = tuple(batch[k][batch.num_rows - 1].as_py() for k in keys)
    if pending:
        yield pa.concat_tables(pending)
