"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one returns packed sequences.  All
stages take a documents table (doc_id, text, lang, source, n_chars): null texts
are empty, and repeated rows are what the exact deduplication removes.  Rows are
judged each by itself, also where they share an id or have none; rows without an
id count as the last ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import exact_dedup, language_id, minhash_dedup, packing, substring_dedup
from sparktally.llm.common import keyed_rows, stored, tokenizer_file
from sparktally.llm.queries import END_OF_TEXT
from sparktally.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be made out, such as empty texts and ones without a letter.

    The model learns from the labelled rows of the documents themselves.  Texts that it can't judge stay: all with a
    letter where there are no labels, and those mainly in letters that are not Latin.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(language_id.has_letters("text"))
    other = F.regexp_count("text", F.lit(r"[\p{L}&&[^\p{IsLatin}]]+")) > F.regexp_count("text", F.lit(r"\p{IsLatin}+"))

    def with_language(rows: DataFrame) -> DataFrame:
        found = language_id.identify(language_id.document_evidence(rows), model, id_col="doc_id")
        foreign = rows.filter(other).select("doc_id")
        return found.filter("language is not null").select(F.col("id").alias("doc_id")).union(foreign)

    return _kept(docs, with_language)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by id, of those with equal texts."""
    return _kept(docs, lambda rows: exact_dedup.exact_dedup(rows).filter("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _kept(docs, lambda rows: minhash_dedup.near_duplicates(rows).filter("kept").select("doc_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing stays is dropped."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = substring_dedup.drop_repeats(docs, carry=others).filter("n_removed < n_words or n_words = 0")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("carried.n_chars")).cast(docs.schema["n_chars"].dataType)
    columns = {c: F.col(f"carried.{c}") for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": length}
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``judge`` gives back; it sees them with unique ids in the order of their own."""
    rows = keyed_rows(docs, "doc_id", "row_key")
    chosen = judge(rows.withColumn("doc_id", F.col("row_key")).drop("row_key")).select(F.col("doc_id").alias("row_key"))
    return rows.join(chosen, "row_key", "left_semi").select(*docs.columns)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, each to what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
