"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Documents are tokenized where they are read and cut into pieces of at most
``capacity`` tokens.  Only the number of pieces of each length (at most
``capacity`` numbers) reaches the planner, which packs by bin completion:
take the longest piece left, enumerate the undominated fillings of the room
beside it, search them depth first and give up a branch as soon as its waste
shows that it cannot beat the best packing found so far, which at first is the
best-fit one.  A filling is applied
as often as the counts allow, so planning takes as long for a billion documents
as for a thousand.  The plan says which ranks of each length go where; every
piece looks up its place by its own rank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.common import stored, text_slices

PIECES = "doc_id long, piece int, start long, length long, tokens binary, part int, nth long"
CACHED_WORDS = 600_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of byte-level vocabularies of this kind
# Between two words parted by one space; no token reaches across such a place.
WORD_START = re.compile(r"(?<=\S) (?=\S)")


class WordCachedEncoder(dict):
    """Encodes texts with a byte-level vocabulary, each distinct word only once while it stays cached.

    Maps what stands between two spaces to the ids of the space and the word,
    as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        from tiktoken import Encoding
        from tokenizers import Tokenizer, decoders

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        # Printable characters stand for themselves, the other bytes for those from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if i not in added}
        self.words = Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.words.encode_ordinary(" " + word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids that the tokenizers library gives for the whole text."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        single = len(" ".join(text.split())) == len(text)  # no two white space characters together
        first, *words = text.split(" ") if single else WORD_START.split(text)
        return np.array(self.words.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.__getitem__, words))


_encoders: dict[str, WordCachedEncoder] = {}


def tokenized_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens; a document's first piece takes what is over.

    ``nth`` counts the pieces of one length within the task ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _encoders:  # a Python worker keeps its cache from task to task
            _encoders[vocabulary] = WordCachedEncoder(vocabulary)
        encoder = _encoders[vocabulary]
        part, seen, end = TaskContext.get().partitionId(), [0] * (capacity + 1), np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, "text"):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), (encoder.encode(t or "") for t in batch["text"].to_pylist()), strict=True):
                ids += end
                n, start = len(ids) // 4, 0
                stop = n % capacity or capacity
                for piece in range(-(-n // capacity)):
                    length = stop - start
                    rows.append((doc, piece, start, length, ids[4 * start:4 * stop], part, seen[length]))
                    seen[length] += 1
                    start, stop = stop, stop + capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "tokens", "part", "nth"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as the planner finds.

    Returns one row per piece: doc_id, piece (from 0), start and length in the
    document's tokens, tokens (little-endian unsigned 32-bit ids, the last
    piece ending with ``end_id``), sequence_id and offset (its place there; a
    sequence has no gaps).  Null texts are empty, and so only ``end_id``.
    Repeated rows are packed each by itself.  Other columns are ignored.
    """
    pieces = stored(tokenized_pieces(docs, vocabulary, end_id, capacity, id_col, text_col), "packing-pieces")
    whole, short = F.col("length") == capacity, F.col("length") < capacity
    per_part = pieces.filter(short).groupBy("length", "part").count()
    lengths = per_part.groupBy("length").agg(F.sum("count")).collect()  # one row per length below the capacity
    plan = pack_lengths({int(n): int(c) for n, c in lengths}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = per_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = _placer(plan)
    shorter = pieces.filter(short).join(base, ["length", "part"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    columns = ["doc_id", "piece", "start", "length", "tokens"]
    full = pieces.filter(whole).select(  # full sequences are numbered below zero, so they need no plan
        *columns, (-1 - F.shiftleft(F.col("part").cast("long"), 36) - F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return shorter.select(*columns, "at.sequence_id", "at.offset").unionByName(full)


def _placer(plan: list[tuple[int, tuple[int, ...]]]):
    """The lookup from a piece's length and rank to its sequence and offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for length in filling:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    slots = np.array(sorted(rows) or [(0, 0, 0, 0)], np.int64)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        slot = slots[np.searchsorted(keys, (n << 48) + r, side="right") - 1]
        return pd.DataFrame({"sequence_id": slot[:, 2] + r - slot[:, 1], "offset": slot[:, 3]})

    return place


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Plan (times, lengths of one sequence) by best-fit decreasing: every piece, longest first, goes where least room is left over."""
    rooms: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for size, left in sorted(counts.items(), reverse=True):
        while left:
            room = min((r for r in rooms if r >= size), default=capacity)
            times, filling = rooms[room].pop() if room in rooms else (left, ())
            if room in rooms and not rooms[room]:
                del rooms[room]
            each = min(left, room // size)  # as long as another one fits, no other sequence has less room for it
            used = min(times, left // each)
            for n, chosen in ((used, filling + (size,) * each), (times - used, filling)):
                if n and chosen:
                    rooms.setdefault(room - sum(chosen[len(filling):]), []).append((n, chosen))
            left -= used * each
    return [plan for plans in rooms.values() for plan in plans]


def fillings(counts: dict[int, int], room: int, tries: int = 2000) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with pieces left in ``counts``, least waste first.

    One piece that fits exactly dominates everything else, and a filling to which another piece could be added is
    dominated too.  ``tries`` bounds the steps of the search.
    """
    if counts.get(room):
        return [(room,)]
    sizes = sorted((s for s, c in counts.items() if c and s <= room), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []
    budget = tries

    def extend(chosen: tuple[int, ...], left: int, start: int, spare: int) -> None:
        """Add pieces of each length from ``start`` on; ``spare`` is the shortest length of which one more could be taken."""
        nonlocal budget
        for i in range(start, len(sizes)):
            size = sizes[i]
            most = min(left // size, counts[size])
            for times in range(most, 0, -1):  # all of one length at once, so the depth is at most the number of lengths
                budget -= 1
                extend(chosen + (size,) * times, left - times * size, i + 1, spare if times == most else size)
                if budget <= 0:
                    return
            if most:
                spare = min(spare, size)  # from here on none of this length is taken
        if left < spare:
            found.append((left, chosen))

    extend((), room, 0, room + 1)
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])]


def pack_lengths(counts: dict[int, int], capacity: int, nodes: int = 20_000) -> list[tuple[int, tuple[int, ...]]]:
    """Plan (times, lengths of one sequence) for ``counts`` pieces of each length.

    The best-fit packing is the first incumbent, so no plan is worse.  The search fills the sequence of the longest
    piece left, first as often as the counts allow, then less often.  It backs up as soon as the waste so far leaves no
    chance to save a sequence, and ends when the volume bound is reached or after ``nodes`` fillings.
    """
    total = sum(n * c for n, c in counts.items())
    bound = -(-total // capacity)
    left = {n: c for n, c in counts.items() if c}
    best = best_fit(left, capacity)
    fewest = sum(times for times, _ in best)
    path: list[tuple[int, tuple[int, ...]]] = []
    branches: list[Iterator[tuple[int, tuple[int, ...]]]] = []
    waste = sequences = 0

    def options() -> Iterator[tuple[int, tuple[int, ...]]]:
        largest = max(left)
        left[largest] -= 1
        beside = fillings(left, capacity - largest)
        left[largest] += 1
        for filling in ((largest, *f) for f in beside):
            yield from ((times, filling) for times in range(min(left[n] // filling.count(n) for n in set(filling)), 0, -1))

    while fewest > bound and nodes > 0:
        if not left:
            if sequences < fewest:
                best, fewest = list(path), sequences
                continue
            branches.append(iter(()))
        else:  # with the waste so far, can this branch still save a sequence?
            branches.append(options() if total + waste <= (fewest - 1) * capacity else iter(()))
        while branches and (step := next(branches[-1], None)) is None:
            branches.pop()
            if path:
                times, filling = path.pop()
                for n in filling:
                    left[n] = left.get(n, 0) + times
                waste -= times * (capacity - sum(filling))
                sequences -= times
        if not branches:
            break
        times, filling = step
        nodes -= 1
        for n in filling:
            left[n] -= times
            if not left[n]:
                del left[n]
        path.append(step)
        waste += times * (capacity - sum(filling))
        sequences += times
    return best
