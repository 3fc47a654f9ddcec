"""Phrases whose words stand together more often than chance would have it.

Every word opens one window: itself and the words that follow it in its piece
of text, as lead columns padded with nulls where the piece ends.  Only these
longest windows are counted.  Spark's ROLLUP over the columns then sums them to
the counts of all shorter prefixes, down to single words and to all words of a
language, so no phrase length is counted by a pass of its own.

Windows travel in packed blocks, first combined within a task, to the bucket of
their first two words.  There every prefix of two words or more is complete, so
a window is cut back to its longest prefix that is frequent enough before it
enters the ROLLUP: what is cut off could not have become a phrase, nor a part of
one.

Windows of a pair that is much more common than others are spread over buckets
by their third word, so that no task gets all of them.  There only prefixes of
three words or more are complete, and windows are cut back no further than to
the pair.  Which pairs are spread is estimated; it decides where the
work is done and never what is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm import repeats
from sparktally.llm.common import broadcast_if_small, sorted_groups, stored, text_slices
from sparktally.llm.shingles import MIX, mix

LONGEST = 5
BYTES_PER_WINDOW = 48  # text per window of a bucket's share: buckets of about two million windows
SPREAD_SHARE = 1 / 8  # of a bucket's windows: a pair with more is spread
LEAST_SHARE = 1e-5  # of all windows: at most 100,000 pairs are spread, 800 kB for every task
ESTIMATE_FROM = 1 / 16  # of the rows
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
WIDE = "decimal(38,0)"
_END = b"."  # stands for every character that ends a piece; no word holds it
_FORM = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + _END * 9)


def lead_columns(codes: np.ndarray) -> list[np.ndarray]:
    """The word at each place and the ones after it, 0 from the end of the piece (code 0) on."""
    columns = [codes]
    for ahead in range(1, LONGEST):
        column = np.zeros_like(codes)
        column[:-ahead] = codes[ahead:]
        columns.append(np.where(columns[-1] > 0, column, 0))
    opens = codes > 0
    return [c[opens] for c in columns]


def combined(columns: list[np.ndarray], counts: np.ndarray, n_codes: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``columns`` in ascending order, with the sums of their counts."""
    if not len(counts):
        return columns, counts
    bits = max(1, int(n_codes).bit_length())
    keys = []
    for start in range(0, len(columns), 64 // bits):  # as many codes as fit into one number
        key = np.zeros(len(counts), np.uint64)
        for column in columns[start:start + 64 // bits]:
            key = (key << np.uint64(bits)) | column.astype(np.uint64)
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    heads = np.flatnonzero(new)
    return [c[order[heads]] for c in columns], np.add.reduceat(counts[order], heads)


def frequent_prefixes(columns: list[np.ndarray], counts: np.ndarray, least: int, always: int = 1) -> list[np.ndarray]:
    """Cut sorted windows back to the longest prefix counted ``least`` times, but to no fewer than ``always`` words."""
    new = np.zeros(len(counts), bool)
    new[:1] = True
    new[1:] = columns[0][1:] != columns[0][:-1]
    out = [columns[0]]
    for column in columns[1:]:
        new[1:] |= column[1:] != column[:-1]
        heads = np.flatnonzero(new)
        totals = np.repeat(np.add.reduceat(counts, heads), np.diff(np.append(heads, len(counts))))
        out.append(column if len(out) < always else np.where(totals >= least, column, 0))
    return out


def piece_words(texts: list[str | None]) -> pa.DictionaryArray:
    """The lower-cased words of all texts, and the word ``.`` (code 0) wherever a piece ends."""
    joined = (_END + b"\n".join((t or "").encode() for t in texts)).translate(_FORM)
    return pa.array(joined.replace(_END, b" . ").split(), pa.binary()).dictionary_encode()


def word_prints(names: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in names), np.uint64, len(names))


def common_pairs(docs: DataFrame, buckets: int) -> np.ndarray:
    """Prints, sorted, of the pairs of words that open an outstanding share of all windows, estimated from some of the rows."""
    share = max(SPREAD_SHARE / buckets, LEAST_SHARE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = piece_words(batch["text"].to_pylist())
            codes, prints = words.indices.to_numpy(), word_prints(words.dictionary.to_pylist())
            first, second = lead_columns(codes)[:2]
            pairs, counts = np.unique(mix(prints[first] * MIX + prints[second]), return_counts=True)
            some = counts > len(first) * share / 16  # a pair that common reaches this in most slices
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[pairs[some].view(np.int64), 0]), pa.array(np.r_[counts[some], len(first)]),
                                              pa.array(np.arange(some.sum() + 1) == some.sum())], names=["pair", "n", "total"])

    found = stored(docs.sample(ESTIMATE_FROM, seed=1).mapInArrow(count, "pair long, n long, total boolean").groupBy("total", "pair").agg(F.sum("n").alias("n")), "pair-counts")
    total = found.filter("total").agg(F.sum("n")).first()[0] or 0
    common = found.filter(~F.col("total") & (F.col("n") > F.lit(total * share))).select("pair").collect()
    return np.sort(np.array([r[0] for r in common], np.int64).view(np.uint64))


def window_counts(docs: DataFrame, least: int) -> DataFrame:
    """Counts of padded windows (lang, w1 ... w5, n), cut back to what can still reach ``least``."""
    buckets = repeats.bucket_count(docs, BYTES_PER_WINDOW)
    common = common_pairs(docs, buckets) if buckets > 1 else np.empty(0, np.uint64)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in text_slices(batches, "text"):
            by_lang: dict[str, list[str | None]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                encoded = piece_words(texts)
                names = encoded.dictionary.to_pylist()
                columns = lead_columns(encoded.indices.to_numpy())
                columns, counts = combined(columns, np.ones(len(columns[0]), np.int64), len(names))
                prints = word_prints(names)
                pair = mix(prints[columns[0]] * MIX + prints[columns[1]])
                bucket = pair % np.uint64(buckets)
                spread = np.flatnonzero(np.isin(pair, common))  # these go to buckets of their own, numbered from ``buckets`` on
                bucket[spread] = mix(pair[spread] * MIX + prints[columns[2][spread]]) % np.uint64(buckets) + np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 15 else bucket, kind="stable")
                bucket, table = bucket[order], np.stack([*columns, counts])[:, order].astype(np.int32)
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else bucket
                rows = []
                for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    part = table[:, start:stop].copy()
                    used = np.zeros(len(names), bool)
                    used[part[:-1]] = True
                    used[0] = True
                    own = np.flatnonzero(used)
                    part[:-1] = (np.cumsum(used) - 1)[part[:-1]]
                    rows.append((int(bucket[start]), lang, squeeze(b" ".join(names[i] for i in own.tolist())), squeeze(part.tobytes())))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.binary(), pa.binary()), strict=True)],
                        names=["bucket", "lang", "names", "windows"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for group in sorted_groups(batches, "bucket", "lang"):
            names = [unpack(n).split(b" ") for n in group["names"].to_pylist()]
            encoded = pa.array([w for part in names for w in part], pa.binary()).dictionary_encode()  # the first of each is the end
            codes = np.split(encoded.indices.to_numpy(), np.cumsum([len(part) for part in names])[:-1])
            tables = [np.frombuffer(unpack(w), np.int32).reshape(LONGEST + 1, -1) for w in group["windows"].to_pylist()]
            columns = [np.concatenate([own[t[i]] for own, t in zip(codes, tables, strict=True)]) for i in range(LONGEST)]
            counts = np.concatenate([t[LONGEST] for t in tables]).astype(np.int64)
            columns, counts = combined(columns, counts, len(encoded.dictionary))
            always = 2 if group["bucket"][0].as_py() >= buckets else 1
            columns, counts = combined(frequent_prefixes(columns, counts, least, always), counts, len(encoded.dictionary))
            text = encoded.dictionary.cast(pa.string())
            lang = group["lang"][0].as_py()
            for start in range(0, len(counts), 1 << 16):
                part = [pa.array(c[start:start + (1 << 16)]) for c in columns]
                n = len(part[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), *(text.take(pa.array(p.to_numpy(), mask=p.to_numpy() == 0)) for p in part),
                     pa.array(counts[start:start + n])], names=["lang", *WORDS, "n"])

    blocks = docs.mapInArrow(block, "bucket long, lang string, names binary, windows binary")
    spread = blocks.repartitionById(buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket", "lang")  # one bucket of each kind a task
    return spread.mapInArrow(settle, ", ".join(["lang string", *(f"{w} string" for w in WORDS), "n long"]))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, size, phrase, n) of everything of 1 to 5 words found ``least`` times, and of size 0 for all words of a language."""
    rolled = window_counts(docs, least).rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    # A prefix of k words leaves LONGEST - k columns summed over; where its last word is padding, it is a shorter one.
    size = F.lit(LONGEST) - F.bit_count("summed")
    last = F.array(F.lit(""), *WORDS)
    found = rolled.withColumn("size", size).filter("size >= 0").filter(F.get(last, F.col("size")).isNotNull())
    return found.filter((F.col("size") == 0) | (F.col("n") >= least)).select("lang", "size", F.concat_ws(" ", *WORDS).alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and end a piece at ``. , ; : ! ?`` and line breaks; words are parted by spaces and tabs.
    Candidates are phrases of 2 to 5 words with a count ``a`` of ``least`` or more.  Cut in two parts with the counts
    ``l`` and ``r``, a phrase scores floor(1000 * a * n / (l * r)), ``n`` being all words of the language; its
    lowest-scoring cut counts, the earliest of equal ones.  A phrase that a longer candidate holds in all its places is
    left out.  Order: score and ``a`` descending, then the phrase by its UTF-8 bytes.

    Rows with a null language form the language ``und``.  Null and empty texts have no words.  Repeated rows count each time.
    Tables without frequent phrases give no rows.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = stored(phrase_counts(texts, least), "phrase-counts")
    candidates = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    def counted(name: str, n: str) -> DataFrame:
        return counts.filter("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))

    cut = F.col("cut")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("first"), part(cut + 1, F.col("size") - cut).alias("rest"))
    totals = broadcast_if_small(counts.filter("size = 0").select("lang", F.col("n").alias("total")))
    scored = cuts.join(counted("first", "l"), ["lang", "first"]).join(counted("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = F.expr(f"cast(1000 as {WIDE}) * cast(a as decimal(19,0)) * cast(total as decimal(19,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = scored.withColumn("score", exact).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r", "total")).alias("best"))

    inner = candidates.filter("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    held = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = best.join(held, ["lang", "phrase"], "left").filter("longer is null or longer < a")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("best.score").desc(), F.col("a").desc(), F.col("phrase")))
    return free.withColumn("rank", place.cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", F.col("best.total").alias("n"), "best.score")
