"""Language identification that fuses the text with what else is known about a page.

The text gives a likelihood for each language from its letter trigrams.  Bayes'
rule joins it with the language declared in the markup, the suffix of the
address and a prior of the host.  How far each of these can be trusted is learnt
from the pages themselves: the text's verdicts are summed for every declared
language, suffix, host and site by grouped aggregation.  A host's prior leans on
its site's, and that on the whole collection's, the more the fewer pages it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import stored, text_slices

SLOTS = 1 << 15
ROWS_PER_LANGUAGE = 5_000
#: Texts with fewer trigrams say too little to be judged as fitting no language.
SHORT = 20
EVIDENCE = "id long, declared string, suffix string, host string, site string, letters long, likelihood array<double>, shares array<double>"


@dataclass(frozen=True)
class Model:
    """Log-likelihood of every trigram slot under every language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the trigrams that hold a letter, and where each text's begin and how many it has."""
    raw = [(t or "").encode() + b"\n\n" for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    letter = np.arange(256, dtype=np.uint32)
    letter[65:91] += 32
    letter[:65] = letter[91:97] = letter[123:128] = 0  # all else in ASCII is a gap
    code = letter[data]
    joined = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
    held = joined > 0
    sizes = np.array([len(r) for r in raw])
    ends = np.cumsum(sizes)
    held[ends[:-1] - 1] = held[ends[:-1] - 2] = False  # those would reach into the next text
    before = np.r_[0, np.cumsum(held), held.sum(), held.sum()] if len(held) else np.zeros(len(data) + 1, np.int64)
    counts = before[ends] - before[ends - sizes]
    return (joined[held] * np.uint32(2654435761)) >> np.uint32(17), np.cumsum(counts) - counts, counts


def fit(docs: DataFrame, rows: int = ROWS_PER_LANGUAGE, text_col: str = "text", language_col: str = "lang") -> Model:
    """Count trigrams over about ``rows`` labelled documents of each language, or all if it has fewer.

    Every labelled language is learnt, however rare, unless its documents have
    no letters.  Rows without a text or language are not used.
    """
    labelled = docs.select(F.col(text_col).cast("string").alias("text"), F.lower(language_col).alias("language")).dropna().filter("language != ''")
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    sample = labelled.sampleBy("language", {language: min(1.0, rows / n) for language, n in sizes.items()}, seed=5)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            slots, starts, counts = _trigrams(batch["text"].to_pylist())
            languages, own = np.unique(np.array(batch["language"].to_pylist()), return_inverse=True)
            pairs, n = np.unique(np.repeat(own, counts).astype(np.int64) * SLOTS + slots, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages[pairs // SLOTS].tolist(), pa.string()), pa.array(pairs % SLOTS), pa.array(n.astype(np.int64))], names=["language", "slot", "n"])

    counted = sample.mapInArrow(count, "language string, slot long, n long")
    totals = counted.groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow()  # at most SLOTS rows for each language
    languages, own = np.unique(np.array(totals["language"].to_pylist(), dtype=str), return_inverse=True)
    languages = tuple(languages.tolist())
    weights = np.full((SLOTS, len(languages)), 0.5)
    weights[totals["slot"].to_numpy(), own] += totals["n"].to_numpy()
    return Model(languages, np.log(weights / weights.sum(axis=0, keepdims=True)))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language, address suffix, host and site of web pages (page_id, url, html)."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    path = F.lower(F.regexp_extract("url", r"^[^:]+://[^/?#]+/([a-zA-Z]{2})(?:[/?#]|$)", 1))
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>|&\w+;", " ")
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    return pages.select("page_id", text.alias("text"), declared.alias("declared"),
                        F.when(path != "", path).otherwise(F.substring_index(host, ".", -1)).alias("suffix"),
                        host.alias("host"), F.substring_index(host, ".", -2).alias("site"))


def has_letters(text: str) -> Column:
    """Whether a text holds a letter of any script; null and empty texts don't."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def document_evidence(docs: DataFrame) -> DataFrame:
    """The same of documents (doc_id, text, lang, source): a declared language and a source in place of the host."""
    none = F.lit(None).cast("string")
    return docs.select("doc_id", "text", F.lower("lang").alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("site"))


def identify(pages: DataFrame, model: Model, id_col: str = "page_id", lean: float = 20.0) -> DataFrame:
    """One row per row of ``pages`` (text, declared, suffix, host, site): id, language, probability.

    ``language`` is null where the text is null, empty or without letters, and where
    it fits no language of the model: trigrams drawn at random would be as likely as
    under the best one.  That is far below labelled documents, but also holds for
    most texts in a script that no labelled document has.  Null
    or empty evidence of another kind changes nothing.  ``lean`` is the number of pages at
    which a host counts as much as its site.  Repeated rows are judged each by itself.
    """
    languages = len(model.languages)
    kinds = ("declared", "suffix", "host", "site")
    if not languages:
        return pages.select(F.col(id_col).cast("long").alias("id"), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col("text").cast("string").alias("text"), has_letters("text").alias("lettered"),
                        *(F.when(F.col(k) != "", F.col(k).cast("string")).alias(k) for k in kinds))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            slots, starts, counts = _trigrams(batch["text"].to_pylist())
            fits, full = np.zeros((len(counts), languages)), np.flatnonzero(counts)
            if len(full):
                for i in range(languages):
                    fits[full, i] = np.add.reduceat(model.weights[slots, i], starts[full])
                fitting = (fits.max(axis=1) > -np.log(SLOTS) * counts) | (counts < SHORT)
                counts = np.where(fitting & batch["lettered"].to_numpy(zero_copy_only=False), counts, 0)
                # Neighbouring trigrams say much the same, so their evidence grows with the root of their number.
                fits[full] /= np.sqrt(np.maximum(counts[full], 1))[:, None]
            fits -= fits.max(axis=1, keepdims=True)
            shares = np.exp(fits)
            shares /= shares.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("id", *kinds)), pa.array(counts.astype(np.int64)), *(pa.array(x.tolist(), pa.list_(pa.float64())) for x in (fits, shares))],
                names=["id", *kinds, "letters", "likelihood", "shares"])

    read_rows = stored(rows.mapInArrow(read, EVIDENCE), "language-evidence")
    judged = read_rows.filter("letters > 0")
    sums = [F.sum(F.col("shares")[i]) for i in range(languages)]
    total = np.array([t or 0.0 for t in judged.agg(*sums).first()])
    overall = (total + 1) / (total.sum() + languages)

    out = read_rows.drop("shares")
    for kind in kinds:
        out = out.join(judged.filter(F.col(kind).isNotNull()).groupBy(kind).agg(F.array(*sums).alias(f"{kind}_sums")), kind, "left")
    none = F.array_repeat(F.lit(0.0), languages)
    out = out.select("id", "letters", "likelihood", *(F.coalesce(f"{k}_sums", none).alias(k) for k in kinds))
    names = np.array(model.languages, dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, declared, suffix, host, site = (batch[c].flatten().to_numpy().reshape(batch.num_rows, languages) for c in ("likelihood", *kinds))
            prior = _leaning(host, _leaning(site, overall, lean), lean)
            scores = fits + np.log(prior) + _said(declared, total) + _said(suffix, total)
            best = languages - 1 - scores[:, ::-1].argmax(axis=1)  # of equal scores the last language
            probability = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            unknown = batch["letters"].to_numpy() == 0
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names[best], pa.string(), mask=unknown), pa.array(probability, mask=unknown)],
                                             names=["id", "language", "probability"])

    return out.mapInArrow(judge, "id long, language string, probability double")


def _leaning(sums: np.ndarray, above: np.ndarray, lean: float) -> np.ndarray:
    """Shares of the languages in the summed verdicts, drawn towards the shares one level up."""
    return (sums + lean * above) / (sums.sum(axis=1, keepdims=True) + lean)


def _said(sums: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log-probability that a page in each language carries this declaration or suffix; 0 where there is none."""
    return np.where(sums.sum(axis=1, keepdims=True) > 0, np.log((sums + 0.5) / (total + 1.0)), 0.0)
