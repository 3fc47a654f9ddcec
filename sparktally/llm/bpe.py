"""Byte-pair encoding and decoding with a vocabulary whose tokens mark word ends.

A short word is merged in place: its part boundaries and the ranks of adjacent
parts lie in two short arrays; the smallest rank is found by scanning, the
boundary between its two parts is deleted, and the ranks beside it are
refreshed.  Scanning beats a heap as long as a word has few parts; longer
words go through a heap and give the same tokens.  Each distinct word is merged
once while it stays in the worker's cache, so the cost of frequent words is a
lookup.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import text_slices

NEVER = 1 << 60
SHORT = 100
CACHED = 400_000
#: Text between white space as the vocabulary's splitter sees it; str.split() also splits at U+001C to U+001F.
PIECE = re.compile(r"[^\t-\r \x85\xa0  -     　]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
PLAIN = re.compile(r"[\x21-\x7e]+")


class WordEncoder(dict):
    """Maps a piece of text without white space to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.tokenizer = Tokenizer.from_file(path)  # for its normaliser and splitter
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.merged: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; the strings of special tokens stand for those tokens."""
        if self.cut_special and any(s in text for s in self.special):
            return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._plain(part)
                            for part in self.cut_special.split(text))
        return self._plain(text)

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings, word-end marks included, with a space between any two."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _plain(self, text: str) -> bytes:
        words = PIECE.findall(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        if PLAIN.fullmatch(piece):
            words = PLAIN_PIECES.findall(piece.lower())
        else:
            words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))]
        self[piece] = ids = b"".join(map(self._word, words))
        return ids

    def _word(self, word: str) -> bytes:
        if (ids := self.merged.get(word)) is None:
            if len(self.merged) >= CACHED:
                self.merged.clear()
            parts = [*word[:-1], word[-1] + self.end]
            parts = merge_short(parts, self.ranks) if len(parts) <= SHORT else merge_long(parts, self.ranks)
            ids = self.merged[word] = np.array([self.ids[p] for p in parts], "<u4").tobytes()
        return ids


def merge_short(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge by scanning a contiguous array of the ranks of adjacent parts."""
    bounds = list(range(len(symbols) + 1))
    text, end = "".join(symbols), len(symbols[-1]) - 1
    adjacent = [ranks.get(pair, NEVER) for pair in zip(symbols, symbols[1:])]  # one shorter than the parts

    def part(i: int) -> str:
        return text[bounds[i]:bounds[i + 1] + (end if i + 2 == len(bounds) else 0)]

    while adjacent and (least := min(adjacent)) != NEVER:
        at = adjacent.index(least)
        del bounds[at + 1], adjacent[at]
        if at:
            adjacent[at - 1] = ranks.get((part(at - 1), part(at)), NEVER)
        if at < len(adjacent):
            adjacent[at] = ranks.get((part(at), part(at + 1)), NEVER)
    return [part(i) for i in range(len(bounds) - 1)]


def merge_long(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The same merges for a word of any length, smallest rank and then leftmost first, from a heap."""
    parts: list[str | None] = list(symbols)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= len(parts) or parts[j] != right:
            continue  # one of the two has been merged since
        parts[i], parts[j], after[i] = left + right, None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < len(parts) and (rank := ranks.get((parts[a], parts[b]))) is not None:
                heapq.heappush(heap, (rank, a, parts[a], parts[b]))
    return [p for p in parts if p is not None]


_encoders: dict[str, WordEncoder] = {}


def encode_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (little-endian unsigned 32-bit) and decoded, the text those ids give.

    Null texts are empty: no ids, empty decoded text.  Repeated rows are kept.
    Other columns are ignored.  No shuffle; memory is bounded by the longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _encoders:  # a Python worker keeps its cache from task to task
            _encoders[vocabulary] = WordEncoder(vocabulary)
        encoder = _encoders[vocabulary]
        for batch in text_slices(batches, "text"):
            ids = [encoder.encode(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")
