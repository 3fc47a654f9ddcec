"""Small files as records: from a directory listing table or from a real folder.

A record is one regular file: subdirectories are skipped, and so are names
starting with an underscore or a dot (job markers and hidden files), as
Hadoop-style readers skip them.  Content is decoded as UTF-8 with every
maximal invalid byte subpart replaced by U+FFFD; a leading byte-order mark
stays a character unless the content is read as lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import decode_utf8, drop_byte_order_mark, split_lines
from sparktally.sources.tables import drop_redelivered


def is_visible_name(name_col: str = "file_name"):
    """False for names starting with an underscore or a dot."""
    c = F.col(name_col)
    return ~(c.startswith("_") | c.startswith("."))


def file_entries(listing: DataFrame, dedupe: bool = True) -> DataFrame:
    """Visible regular files of a listing, each entry once, content still as bytes."""
    files = listing.where(~F.col("is_dir") & is_visible_name("file_name"))
    return drop_redelivered(files, "file_id") if dedupe else files


def file_records(listing: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(dir_path, file_name, content, length)`` with content decoded to text.

    A zero-byte file is a record with empty content.
    """
    entries = file_entries(listing, dedupe)
    return entries.select(
        "dir_path",
        "file_name",
        F.coalesce(decode_utf8("content"), F.lit("")).alias("content"),
        F.coalesce(F.col("length"), F.length("content")).cast("bigint").alias("length"),
    )


def file_lines(records: DataFrame) -> DataFrame:
    """One row per line of every record: ``(dir_path, file_name, line_no, line)``.

    A leading byte-order mark is dropped; lines end at LF, CRLF or a lone CR;
    a final line ending does not start another line; empty content has no
    lines.
    """
    lines = split_lines(drop_byte_order_mark("content"))
    exploded = records.select("dir_path", "file_name", F.posexplode(lines).alias("_i", "line"))
    return exploded.select(
        "dir_path", "file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line"
    )


def read_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the visible files directly inside ``folder`` as ``(file_name, content)``.

    Zero-byte files, which the binary file source leaves out, are added back
    from the source's file listing with empty content.  Subdirectories and
    hidden or marker names are skipped.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    read = raw.select(
        F.substring_index(F.col("path"), "/", -1).alias("file_name"),
        decode_utf8("content").alias("content"),
    )
    # inputFiles() names are URIs: percent-encoded, with '+' kept literally.
    uri_names = [(p.rsplit("/", 1)[-1],) for p in raw.inputFiles()]
    listed = spark.createDataFrame(uri_names, "uri_name string").select(
        F.url_decode(F.replace(F.col("uri_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")
    )
    empty = listed.join(read.select("file_name"), "file_name", "left_anti").withColumn("content", F.lit(""))
    return read.unionByName(empty).where(is_visible_name("file_name"))
