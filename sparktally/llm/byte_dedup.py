"""Removing byte strings that stand anywhere else in the corpus.

Every window of ``width`` bytes goes by the smallest hash among the shorter
strings in it, so equal windows go by the same one and neighbouring windows
mostly share it.  Neighbours that do are one stretch.  Stretches meet by that
hash: equal ones repeat as a whole and one without company is unique.  Only
stretches that share the hash but differ, as at the ends of a copied passage,
and those that hold the sampled string twice are compared window by window.  Everything that travels is a fingerprint and a
position in packed blocks, and a block sends equal stretches only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm import repeats
from sparktally.llm.common import keyed_rows, sorted_groups, stored, text_slices
from sparktally.llm.shingles import MIX, mix

WIDTH = 200
SAMPLE = 64  # bytes of the strings that windows go by
STRETCH = np.dtype([("name", "<u8"), ("print", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("size", "<i4"), ("inner", "u1")])
BYTES_PER_STRETCH = 60
_FORTH = int(MIX)
_BACK = pow(_FORTH, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... base**(n - 1), modulo 2**64."""
    low = np.multiply.accumulate(np.array([1] + [base] * 4095, np.uint64))
    high = np.multiply.accumulate(np.array([1] + [pow(base, 4096, 1 << 64)] * (n // 4096), np.uint64))
    return np.outer(high, low).ravel()[:n]


class Strings:
    """Hashes of any substrings of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        code = mix(np.arange(1, 257, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(code[data] * _powers(_FORTH, len(data)), out=self.sums[1:])
        self.back = _powers(_BACK, len(data) + 1)

    def all(self, width: int) -> np.ndarray:
        return mix((self.sums[width:] - self.sums[:-width]) * self.back[:-width]) if len(self.sums) > width else self.sums[:0]

    def some(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(np.uint64))


def stretches(texts: list[bytes], width: int = WIDTH) -> np.ndarray:
    """The stretches of windows of all texts; ``doc`` is the index of the text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    if len(data) < width:
        return np.empty(0, STRETCH)
    strings = Strings(data)
    samples = least = strings.all(SAMPLE)
    covered, wanted = 1, width - SAMPLE + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    first = np.zeros(len(least) + 1, bool)
    first[0], first[1:-1] = True, least[1:] != least[:-1]
    long = sizes >= width
    first[begins[long]] = True
    ends = (begins + sizes - width + 1)[long]  # past the last window of each text
    first[ends] = True
    first[-1] = True
    at = np.flatnonzero(first)
    text = np.searchsorted(begins, at[:-1], side="right") - 1
    whole = at[1:] <= begins[text] + sizes[text] - width + 1
    start, stop, text = at[:-1][whole], at[1:][whole], text[whole]
    out = np.empty(len(start), STRETCH)
    out["name"], out["print"] = least[start], strings.some(start, stop + width - 1)
    out["doc"], out["start"], out["size"] = text, start - begins[text], stop - start
    spans = stop - start + width - SAMPLE
    for some in np.array_split(np.arange(len(out)), spans.sum() // (1 << 20) + 1):
        if len(some):  # does the string that a stretch goes by occur in it more than once?
            first = np.cumsum(spans[some]) - spans[some]
            at = np.arange(spans[some].sum()) + np.repeat(start[some] - first, spans[some])
            same = samples[at] == np.repeat(out["name"][some], spans[some])
            out["inner"][some] = np.add.reduceat(same.astype(np.int64), first) > 1
    return out


def _rows(found: np.ndarray, differs: bool) -> pa.RecordBatch:
    n = len(found)
    return pa.RecordBatch.from_arrays(
        [pa.array(found["doc"]), pa.array(found["start"]), pa.array(found["size"]), pa.array(np.full(n, differs))], names=["doc_id", "start", "size", "differs"])


def drop_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (bytes).

    A byte of the UTF-8 text goes if a string of ``width`` bytes that covers it
    also starts anywhere else, in the same document too; overlaps count.  Null
    texts are empty.  Every row is a document of its own, also where rows share an
    id or have none, so repeated rows are copies of each other.  Other columns are ignored.
    """
    rows = keyed_rows(docs.select(F.col(id_col).cast("long").alias("own_id"), F.col(text_col).cast("string").alias("text")), "own_id", "doc_id")
    texts = rows.select("doc_id", "text")
    buckets = repeats.bucket_count(texts, BYTES_PER_STRETCH)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", repeats.BLOCK_BYTES // 2):
            found = stretches([(t or "").encode() for t in batch["text"].to_pylist()], width)
            found["doc"] = batch["doc_id"].to_numpy()[found["doc"]]
            order = np.lexsort((found["print"], mix(found["name"]) % np.uint64(buckets)))
            found = found[order]
            new = np.r_[True, found["print"][1:] != found["print"][:-1]] if len(found) else np.empty(0, bool)
            heads = np.flatnonzero(new)
            again = np.repeat(np.diff(np.r_[heads, len(found)]) > 1, np.diff(np.r_[heads, len(found)]))
            sent = found[new]
            bucket = (mix(sent["name"]) % np.uint64(buckets)).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(sent) else heads
            parts = [found[again], *np.split(sent, cuts[1:])] if len(sent) else []
            keys = [-1 - int(found["doc"][0]) % 4096, *bucket[cuts].tolist()] if len(sent) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), *(pa.array([p[c].tobytes() for p in parts], pa.binary()) for c in STRETCH.names)], names=["bucket", *STRETCH.names])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "bucket"):
            columns = {c: np.frombuffer(b"".join(group[c].to_pylist()), STRETCH[c]) for c in STRETCH.names}
            found = np.empty(len(columns["doc"]), STRETCH)
            for c, values in columns.items():
                found[c] = values
            if group["bucket"][0].as_py() < 0:  # repeated within a block
                yield _rows(found, False)
                continue
            found = found[np.lexsort((found["print"], found["name"]))]
            other_name = np.r_[True, found["name"][1:] != found["name"][:-1]]
            new = other_name | np.r_[True, found["print"][1:] != found["print"][:-1]]
            heads, names = np.flatnonzero(new), np.flatnonzero(other_name)
            sizes = np.diff(np.r_[heads, len(found)])
            yield _rows(found[np.repeat(sizes > 1, sizes)], False)
            kinds = np.add.reduceat(new.astype(np.int64), names)
            differs = np.repeat(kinds > 1, np.diff(np.r_[names, len(found)])) | (found["inner"] > 0)
            yield _rows(found[new & differs], True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in text_slices([batch], "packed", repeats.BLOCK_BYTES // 8):
                prints, docs_, starts = [], [], []
                for i in np.argsort(part["doc_id"].to_numpy(), kind="stable").tolist():
                    strings = Strings(np.frombuffer(unpack(part["packed"][i].as_py()), np.uint8))
                    at = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["size"]) for r in part["runs"][i].as_py()]))
                    prints.append(strings.some(at, at + width))
                    docs_.append(np.full(len(at), part["doc_id"][i].as_py()))
                    starts.append(at)
                p, d, s = map(np.concatenate, (prints, docs_, starts))
                yield repeats.packed((mix(p) % np.uint64(buckets)).astype(np.int64), p, d, s, earlier_only=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in text_slices([batch], "packed", repeats.BLOCK_BYTES // 4):
                rows = []
                for doc, text, found in zip(*(part[c].to_pylist() for c in ("doc_id", "packed", "runs")), strict=True):
                    data = np.frombuffer(unpack(text), np.uint8)
                    gone = repeats.marked(len(data), found, width)
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                    rows.append((doc, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (*[pa.int64()] * 4, pa.binary()), strict=True)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).set_column(0, "doc_id", part["own_id"])

    blocks = texts.mapInArrow(block, "bucket long, name binary, print binary, doc binary, start binary, size binary, inner binary")
    spread = blocks.repartition(max(1, buckets // 2), "bucket").sortWithinPartitions("bucket")
    met = stored(spread.mapInArrow(meet, repeats.RUNS + ", differs boolean"), "repeated-stretches")
    single = repeats.with_runs(texts, met.filter("differs"), "inner").mapInArrow(compare, repeats.PACKED)
    found = repeats.settled(single, buckets, earlier_only=False).union(met.filter("not differs").select("doc_id", "start", "size"))
    return repeats.with_runs(rows, found).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
