"""Finding which windows of a corpus occur again, by fingerprints that travel in packed blocks.

A task settles what repeats within its own block of documents and sends every
distinct window on once, so a passage that very many documents share reaches
its bucket once per block.  Buckets are sized from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sparktally.llm.common import sorted_groups, text_slices

BLOCK_BYTES = 3 << 20
WINDOWS_PER_BUCKET = 1 << 18
PACKED = "bucket long, doc_id long, start int, size int, prints binary, docs binary, starts binary"
RUNS = "doc_id long, start int, size int"


def bucket_count(texts: DataFrame, bytes_per_window: float) -> int:
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(total / bytes_per_window / WINDOWS_PER_BUCKET) + 1


def runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted single positions into runs (document, start, size)."""
    new = np.ones(len(start), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    at = np.flatnonzero(new)
    return doc[at], start[at], np.diff(np.append(at, len(start)))


def repeating(prints: np.ndarray, doc: np.ndarray, earlier_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which windows repeat, and which have to be sent on.

    The windows come in ascending order of ``doc``.  With ``earlier_only`` a window repeats if a
    document with a smaller id has it, and those that don't repeat are sent on.  Else it repeats
    if it occurs anywhere else, and one of each kind is sent on.
    """
    order = np.argsort(prints, kind="stable")
    same = prints[order]
    new = np.ones(len(order), bool)
    new[1:] = same[1:] != same[:-1]
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(order)))
    again, sent = np.empty(len(order), bool), np.empty(len(order), bool)
    again[order] = doc[order] > np.repeat(doc[order[heads]], sizes) if earlier_only else np.repeat(sizes > 1, sizes)
    sent[order] = new
    return again, ~again if earlier_only else sent


def packed(bucket: np.ndarray, prints: np.ndarray, doc: np.ndarray, start: np.ndarray, earlier_only: bool) -> pa.RecordBatch:
    """What a block sends: its own findings as runs, and one row of distinct windows per bucket."""
    again, sent = repeating(prints, doc, earlier_only)
    found = runs(doc[again], start[again])
    at = np.flatnonzero(sent)
    at = at[np.argsort(bucket[at], kind="stable")]
    heads = np.flatnonzero(np.r_[True, np.diff(bucket[at]) != 0]) if len(at) else at
    ends = np.append(heads, len(at))
    # Differences from row to row are mostly zero or small, which the shuffle's compression removes.
    d, s = np.diff(doc[at], prepend=0), np.diff(start[at].astype(np.int32), prepend=np.int32(0))
    d[heads], s[heads] = doc[at][heads], start[at][heads]
    none, n, m = len(found[0]), len(heads), len(found[0]) + len(heads)

    def binary(values: np.ndarray, width: int) -> pa.Array:
        offsets = np.r_[np.zeros(none, np.int64), ends * width].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), m, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values).tobytes())])

    return pa.RecordBatch.from_arrays(
        [pa.array(np.r_[-1 - found[0] % 4096, bucket[at][heads]].astype(np.int64)), pa.array(np.r_[found[0], np.zeros(n, np.int64)]),
         pa.array(np.r_[found[1], np.zeros(n)].astype(np.int32)), pa.array(np.r_[found[2], np.zeros(n)].astype(np.int32)),
         binary(prints[at].astype("<u8"), 8), binary(d, 8), binary(s, 4)],
        names=["bucket", "doc_id", "start", "size", "prints", "docs", "starts"])


def settled(blocks: DataFrame, buckets: int, earlier_only: bool) -> DataFrame:
    """Runs (doc_id, start, size) of the windows that repeat, from the blocks' rows."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "bucket"):
            if group["bucket"][0].as_py() < 0:  # found within a block
                yield from group.select(["doc_id", "start", "size"]).combine_chunks().to_batches()
                continue
            prints, docs, starts = [], [], []
            for p, d, s in zip(*(group[c].to_pylist() for c in ("prints", "docs", "starts")), strict=True):
                prints.append(np.frombuffer(p, "<u8"))
                docs.append(np.cumsum(np.frombuffer(d, np.int64)))
                starts.append(np.cumsum(np.frombuffer(s, np.int32)))
            p, d, s = map(np.concatenate, (prints, docs, starts))
            order = np.lexsort((s, d))
            again, _ = repeating(p[order], d[order], earlier_only)
            found = runs(d[order][again], s[order][again])
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), *(pa.array(x.astype(np.int32)) for x in found[1:])], names=["doc_id", "start", "size"])

    spread = blocks.repartition(max(1, buckets // 2), "bucket").sortWithinPartitions("bucket")
    return spread.mapInArrow(settle, RUNS)


def with_runs(texts: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Each text (doc_id, packed: zstd) with the list of its runs and all other columns; texts cross the network compressed."""
    others = [f for f in texts.schema if f.name not in ("doc_id", "text")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in text_slices(batches, "text"):
            packed = pa.array([squeeze((t or "").encode()) for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], packed, *(batch[f.name] for f in others)], names=["doc_id", "packed", *(f.name for f in others)])

    per_document = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    schema = StructType([StructField("doc_id", LongType()), StructField("packed", BinaryType()), *others])
    return texts.mapInArrow(pack, schema).join(per_document, "doc_id", how)


def marked(length: int, found: list[dict] | None, reach: int) -> np.ndarray:
    """Which of ``length`` units a window of ``reach`` units starting in one of the runs covers."""
    change = np.zeros(length + 1, np.int32)
    for run in found or ():
        change[run["start"]] += 1
        change[run["start"] + run["size"] + reach - 1] -= 1
    return np.cumsum(change[:-1]) > 0
