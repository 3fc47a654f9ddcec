"""The corpus operators applied to a folder of input tables.

Each query reads whole tables, runs one operator with its production settings
and returns one row per input row or piece, with digests in place of long
texts and token lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import (bpe, byte_dedup, collocations, embedding_dedup, exact_dedup, language_id, licences, minhash_dedup,
                            packing, quality, substring_dedup)
from sparktally.llm.common import tokenizer_file
from sparktally.sources.tables import read_table

END_OF_TEXT = 2


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    encoded = bpe.encode_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those whose texts differ in white space at most."""
    found = exact_dedup.exact_dedup(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document and whether it is the one that stays."""
    return minhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of links, group and survivor of the embeddings with a cosine of 0.93 or more under one label."""
    return embedding_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"))


def licence_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the base licence phrases in every document, and all licence labels found."""
    found = licences.licence_scan(read_table(spark, tables_dir, "documents"))
    base = F.filter("places", lambda p: p["phrase"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"), F.array_max("base.start").cast("long").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in 13-word passages of earlier documents, and a digest of the rest."""
    kept = substring_dedup.drop_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(exact_dedup.normalised("text")), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in 200-byte strings found elsewhere, and a digest of the rest."""
    kept = byte_dedup.drop_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, by a text model learnt from the labelled documents and the page's other evidence."""
    model = language_id.fit(read_table(spark, tables_dir, "documents"))
    pages = language_id.page_evidence(read_table(spark, tables_dir, "pages"))
    return language_id.identify(pages, model, id_col="page_id").withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions in every document, and whether it reads like its language."""
    return quality.quality_rules(read_table(spark, tables_dir, "documents"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
