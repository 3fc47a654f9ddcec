"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes are its address in
several hash tables; vectors at a small angle share an address in at least one
of them.  Every pair with a common address is compared exactly, in double
precision, and counted only in the first table where it meets.  An address held
by many vectors is cut into blocks, and the pairs of blocks are separate work.
What leaves a block are counts and one link per vector, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import sorted_groups, stored
from sparktally.llm.components import components

BLOCK = 1000
MISSED = 1e-5  # share of the pairs right at the threshold that meet in no table


def table_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of an address, for about 64 unrelated vectors at each, and the tables that then miss few pairs."""
    bits = max(4, math.ceil(math.log2(max(1, vectors) / 64)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same))


def addresses(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One row per vector, one column per table."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length one in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # else squares of very large or small values overflow
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Two vectors are linked when their labels are equal and not null, their
    lengths are equal and their cosine is at least ``threshold``.  Vectors that
    are null, empty or zero, or hold a null, NaN or infinite component, are linked with
    nothing and stay.  Rows with a null id are left out; of repeated ids each row counts as a vector.
    Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).alias("label")).filter("vec_id is not null")
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = rows.filter(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(classes, "embedding-classes")
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_shape(most, threshold)

    def addressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None] * batch.num_rows
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for i, row in zip(at, addresses(unit_vectors(batch["vector"].take(pa.array(at))), bits, tables).tolist(), strict=True):
                    found[i] = row
            yield batch.append_column("address", pa.array(found, pa.list_(pa.int64())))

    schema = classes.schema.simpleString()[len("struct<"):-1].replace(":", " ").replace(",", ", ")
    entries = classes.mapInArrow(addressed, schema + ", address array<long>").select(
        "label", F.size("vector").alias("width"), "first_id", "copies", F.posexplode("address").alias("table", "address"))
    key = ["label", "width", "table", "address"]
    full = entries.groupBy(*key).count().filter("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("long")).drop("count")
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    met = entries.join(full, key).withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    met = met.select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "first_id", "copies")
    keys = [*key, "low", "high"]
    groups = met.join(classes.select("first_id", "vector"), "first_id").repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, *keys):
            ids, copies, own = (group[c].to_numpy() for c in ("first_id", "copies", "block"))
            if len(ids) < 2:
                continue
            unit = unit_vectors(group["vector"])
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            if group["low"][0] != group["high"][0]:
                linked &= own[:, None] != own[None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            least = ids.copy()
            while True:  # the smallest id that the links found here reach
                now = least.copy()
                np.minimum.at(now, a, least[b])
                if (now == least).all():
                    break
                least = now
            earlier = addresses(unit, bits, tables)[:, :group["table"][0].as_py()]
            fresh = ~(earlier[a] == earlier[b]).any(axis=1)
            links = np.bincount(a[fresh], copies[b[fresh]], len(ids)).astype(np.int64)
            some = np.unique(a)
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, least)], names=["first_id", "links", "least"])

    found = stored(groups.mapInArrow(compare, "first_id long, links long, least long"), "embedding-links")
    counts = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("first_id").alias("a"), F.col("least").alias("b")))
    judged = classes.join(counts, "first_id", "left").join(reached.withColumnRenamed("id", "first_id"), "first_id", "left")
    judged = judged.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component_id", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.withColumn("vector", F.when(usable, F.col("vector"))).join(judged, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
