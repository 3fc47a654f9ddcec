"""Removing word passages that an earlier document already has, by recompression.

Every round names runs of one token and then pairs of neighbours, by hashes
that are the same everywhere.  A token is a left or a right one by a bit of its
name, and a left one joins the right one after it, so which symbols arise inside
a passage depends on the passage alone, except near its ends.  Every window of
words goes by the highest symbol that its own words determine: equal windows
have equal symbols and meet in one bucket, where their fingerprints are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparktally.llm import repeats
from sparktally.llm.common import keyed_rows, text_slices
from sparktally.llm.shingles import MIX, mix, windows, word_hashes

WINDOW = 13
BYTES_PER_WORD = 6
#: Words that determine a symbol of each round, at most, for it to stand for a window.
SPANS = (2, 4, 7)


def symbols(words: np.ndarray, rounds: int = len(SPANS)) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Names of the pairs made in each round, and the words [low, high) that determine each."""
    name, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    for turn in range(rounds):
        if len(name) < 2:
            return
        new = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])  # a run is named by its token, so where it began does not matter
        last = np.r_[new[1:], len(name)] - 1
        name, low, high = name[new], low[last], high[new]
        right = (mix(name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        first = np.flatnonzero(~right[:-1] & right[1:])
        pair = mix(name[first] * MIX + name[first + 1] + np.uint64(turn))
        pair_low, pair_high = np.minimum(low[first], low[first + 1]), np.maximum(high[first], high[first + 1])
        yield pair, pair_low, pair_high
        joined, gone = np.zeros(len(name), bool), np.zeros(len(name), bool)
        joined[first], gone[first + 1] = True, True
        # A token that stays single depends on the neighbour that it could have joined.
        low_next, high_next = low.copy(), high.copy()
        low_next[1:] = np.where(right[1:], np.minimum(low[1:], low[:-1]), low[1:])
        high_next[:-1] = np.where(right[:-1], high[:-1], np.maximum(high[:-1], high[1:]))
        if right[0]:
            low_next[0] = -1  # elsewhere it could have joined what the text's start leaves open
        if not right[-1]:
            high_next[-1] = 1 << 40
        low_next[first], high_next[first] = pair_low, pair_high
        name = name.copy()
        name[first] = pair
        name, low, high = name[~gone], low_next[~gone], high_next[~gone]


def window_symbols(words: np.ndarray, prints: np.ndarray, width: int) -> np.ndarray:
    """For every window the highest symbol that it determines, the smallest name among those of one round; else its own print."""
    none = np.iinfo(np.uint64).max
    best = np.full(len(prints), none)
    for turn, (name, low, high) in enumerate(symbols(words)):
        span = SPANS[turn]
        fits = (low >= 0) & (high - low <= span)
        least = np.full(len(words), none)
        np.minimum.at(least, low[fits], (name[fits] >> np.uint64(2)) | (np.uint64(len(SPANS) - 1 - turn) << np.uint64(62)))
        covered, wanted = 1, width - span + 1  # places in a window where such a symbol can start
        while covered < wanted:
            step = min(covered, wanted - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        np.minimum(best, least[:len(best)], out=best)
    return np.where(best == none, prints, best)


def without(text: bytes, gone: np.ndarray) -> bytes:
    """Cut each run of words marked in ``gone`` out of ``text``, from its first word's start to its last word's end."""
    data = np.frombuffer(text, np.uint8)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, white, True]))  # start and end of every word
    turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))  # first word of every run, and the first after it
    cuts = [0, *np.c_[edges[2 * turns[::2]], edges[2 * turns[1::2] - 1]].ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))


def drop_repeats(docs: DataFrame, width: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, text, and ``carried``, a struct of the columns in ``carry``.

    ``text`` is the original without the words that go and the white space between them; all else is unchanged.

    A word goes if it lies in a run of ``width`` words that also stands in a
    document with a smaller id.  Words are cut at ASCII white space and compared
    unchanged.  Null texts have no words.  A null id counts as the largest.  Of rows
    that share an id one is the earlier, the same in every run, and a repeated
    row so loses what the first one keeps.  Other columns are ignored.
    """
    own = F.col(id_col).cast("long").alias("own_id")
    rows = keyed_rows(docs.select(own, F.col(text_col).cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried")), "own_id", "doc_id")
    texts = rows.select("doc_id", "text")
    buckets = repeats.bucket_count(texts, BYTES_PER_WORD)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", repeats.BLOCK_BYTES):
            ids = batch["doc_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            found, sizes = word_hashes([(batch["text"][int(i)].as_py() or "").encode() for i in order])
            sizes, before = sizes + 1, np.cumsum(sizes)
            ends = np.cumsum(sizes)
            # Each text is followed by a token of its own, so what depends on a text's end is in no window.
            words = np.insert(found, before, mix(np.uint64(1 << 60) + ends.astype(np.uint64)))
            prints = windows(words, width)
            text = np.repeat(np.arange(len(sizes)), sizes)[:len(prints)]
            inside = np.flatnonzero(np.arange(len(prints)) + width < ends[text])
            if len(inside):
                symbol, text = window_symbols(words, prints, width)[inside], text[inside]
                yield repeats.packed((mix(symbol) % np.uint64(buckets)).astype(np.int64), prints[inside], ids[order][text],
                                     inside - (ends - sizes)[text], earlier_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in text_slices([batch], "packed", repeats.BLOCK_BYTES // 4):
                rows = []
                for doc, squeezed, found in zip(*(part[c].to_pylist() for c in ("doc_id", "packed", "runs")), strict=True):
                    text = unpack(squeezed)
                    words = text.split()
                    gone = repeats.marked(len(words), found, width)
                    if found:
                        text = without(text, gone)
                    rows.append((doc, len(words), int(gone.sum()), text.decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                    names=["doc_id", "n_words", "n_removed", "text"]).set_column(0, "doc_id", part["own_id"]).append_column("carried", part["carried"])

    found = repeats.settled(texts.mapInArrow(block, repeats.PACKED), buckets, earlier_only=True)
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, text string").add(rows.schema["carried"])
    cleaned = repeats.with_runs(rows, found).mapInArrow(cut, schema)
    return cleaned.withColumn("carried", F.struct(*(F.col(f"carried.`{c}`") for c in carry))) if carry else cleaned.drop("carried")
