"""Near-duplicate documents by min-max hashing of word shingles.

Under every permutation a document keeps both the smallest and the largest hash
of its shingles: two values, each equal in two documents with a probability of
their similarity, for one evaluation.  Bands of four values, none twice from
one permutation, bring similar documents into a common bucket.  Documents with
equal shingle sets are represented by the one with the smallest id.  In every
bucket each document is compared with the bucket's first and last one, on the
full sets.  Where a bucket then still holds several components, its documents
of different components are compared too, in blocks within a task that give back
only the links found, so no link between them is lost and no list of pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import sorted_groups, stored, text_slices
from sparktally.llm.components import components
from sparktally.llm.shingles import mix, windows, word_hashes

WIDTH = 5
PERCENT = 75
BLOCK = 1000  # documents of a bucket that one task compares with as many others
COLUMNS = 4096
BANDS = 28  # of four values: a pair at the threshold shares a bucket with a probability over 0.9999


def shingle_sets(texts: list[str | None], width: int = WIDTH) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a shorter text is one shingle, none without words."""
    words, sizes = word_hashes([(t or "").encode() for t in texts], lower=True)
    found = windows(words, width)
    sets = []
    for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
        if 0 < size < width:
            sets.append(mix(windows(words[end - size:end], size) + np.uint64(size)))
        else:
            sets.append(np.unique(found[end - size:end - width + 1] if size else found[:0]))
    return sets


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest and bands of every document."""
    random = np.random.default_rng(20)
    factors = random.integers(0, 1 << 63, 2 * BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch["text"].to_pylist())
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        digest, bands = np.zeros((2, len(sets)), np.uint64), np.zeros((BANDS, len(full)), np.uint64)
        if len(full):
            values, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
            digest[0][full] = np.add.reduceat(values, starts)
            digest[1][full] = np.add.reduceat(mix(values), starts)
            for i, factor in enumerate(factors):
                turned = values * factor
                turned ^= turned >> np.uint64(29)
                low, high = np.minimum.reduceat(turned, starts), np.maximum.reduceat(turned, starts)
                for band, value in ((i % BANDS, low), ((i + 1 + i // BANDS) % BANDS, high)):
                    bands[band] = mix(bands[band] * factors[0] + value)
        rows = [None] * len(sets)
        for i, row in zip(full, bands.T.view(np.int64).tolist(), strict=True):
            rows[i] = row
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(d.view(np.int64)) for d in digest), pa.array(rows, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_b"):
            last, left, keep = None, None, []
            for a, text_a, right in zip(batch["a"].to_pylist(), batch["text_a"], shingle_sets(batch["text_b"].to_pylist()), strict=True):
                if left is None or a != last:
                    last, left = a, shingle_sets([text_a.as_py()])[0]
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def links_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of different components in each block: one per document and other component."""
    for group in sorted_groups(batches, "band", "value", "low", "high"):
        component = group["component_id"].to_numpy()
        names, own, members = np.unique(component, return_inverse=True, return_counts=True)
        if len(names) < 2:
            continue
        sets = shingle_sets(group["text"].to_pylist())
        sizes = np.array([len(x) for x in sets])
        _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, held = np.repeat(np.arange(len(sets)), sizes), holders[column] > 1
        row, column = row[held], (np.cumsum(holders > 1) - 1)[column[held]]
        few = np.flatnonzero(own != np.argmax(members))  # every pair of components has one of these
        both = np.zeros((len(few), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            part = slice(*np.searchsorted(column, (start, start + COLUMNS)))
            holds = np.zeros((len(sets), COLUMNS), np.float32)
            holds[row[part], column[part] - start] = 1
            both += holds[few] @ holds.T
        similar = 100 * both >= PERCENT * (sizes[few][:, None] + sizes - both)
        x, y = np.nonzero(similar & (own[few][:, None] != own))
        _, first = np.unique(few[x] * len(names) + own[y], return_index=True)
        ids = group["id"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids[few[x[first]]]), pa.array(ids[y[first]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest id reachable by links), kept.

    Documents are linked when 100 * shared >= 75 * all of their distinct
    shingles of five words.  Texts without words (null, empty) are linked with
    nothing.  Rows with a null id are left out; repeated rows with one id are
    one document, judged by all their texts.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).filter("doc_id is not null")
    signed = stored(texts.mapInArrow(signatures, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"), "minhash-signatures")
    same_set = ["n_shingles", "digest_a", "digest_b"]
    classes = signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
    classes = stored(classes, "minhash-classes")
    entries = classes.select(F.col("first_id").alias("id"), "n_shingles", F.posexplode("bands").alias("band", "value"))
    shared = entries.groupBy("band", "value").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = stored(entries.join(shared, ["band", "value"]), "minhash-members")

    near = members.select(F.col("id").alias("b"), F.explode(F.array("low", "high")).alias("a")).filter("a != b")
    pairs = stored(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "minhash-pairs")
    needed = stored(texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "minhash-texts")
    links = stored(confirmed(pairs, needed), "minhash-links")
    found = components(links)

    placed = members.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    mixed = placed.groupBy("band", "value").agg(F.min("component_id").alias("c"), F.max("component_id").alias("d"), F.count("*").alias("size"))
    mixed = mixed.filter("c < d").select("band", "value", F.ceil(F.col("size") / BLOCK).cast("long").alias("blocks"))
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.expr("sequence(0L, blocks - 1)"))
    opened = placed.join(mixed, ["band", "value"]).select("band", "value", "id", "component_id", block.alias("block"), other.alias("other"))
    opened = opened.select("band", "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "component_id")
    keys = ["band", "value", "low", "high"]
    spread = opened.join(needed.withColumnRenamed("doc_id", "id"), "id").repartition(*keys).sortWithinPartitions(*keys)
    more = stored(spread.mapInArrow(links_between, "a long, b long").distinct(), "minhash-links")
    copies = signed.filter("n_shingles > 0").join(classes.select(*same_set, "first_id"), same_set).filter("doc_id != first_id")
    whole = components(links.union(more).union(copies.select("first_id", "doc_id")))
    sizes = signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    out = sizes.join(whole.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return (
        out.withColumn("again", F.explode(F.expr("sequence(1L, copies)")))
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )
