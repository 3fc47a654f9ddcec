"""Storage-block accounting over a file-system listing.

A file of length ``L`` stored in blocks of ``B`` bytes occupies
``ceil(L / B)`` blocks, all full but the last.  These tables show where small
files waste blocks and which directories are worth compacting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.sources.tables import drop_redelivered

# Block size of the sample layout: 128 MiB.
DEFAULT_BLOCK_SIZE = 134_217_728


def ceil_div(a: str, b: str):
    """``ceil(a / b)`` for positive BIGINT columns, in exact integer arithmetic."""
    return F.expr(f"(CAST({a} AS BIGINT) + CAST({b} AS BIGINT) - 1) div CAST({b} AS BIGINT)")


def listed_files(listing: DataFrame, id_col: str | None = "entry_id") -> DataFrame:
    """Files of a listing (directories dropped), each entry once."""
    files = listing.where(~F.col("is_dir"))
    return drop_redelivered(files, id_col) if id_col else files


def file_blocks(files: DataFrame, block_size: int | None = None) -> DataFrame:
    """One row per storage block: ``(path, n_blocks, block_index, block_length)``.

    The block size comes from each row's ``block_size`` column unless
    ``block_size`` is given.  A zero-length file has no blocks and no row.
    """
    bs = F.lit(block_size).cast("bigint") if block_size else F.col("block_size").cast("bigint")
    length = F.col("length").cast("bigint")
    with_n = files.select("path", length.alias("_len"), bs.alias("_bs")).withColumn(
        "n_blocks", F.when(F.col("_len") > 0, ceil_div("_len", "_bs")).otherwise(F.lit(0).cast("bigint"))
    )
    exploded = with_n.where(F.col("n_blocks") > 0).select(
        "path", "n_blocks", "_len", "_bs",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)).alias("block_index"),
    )
    return exploded.select(
        "path", "n_blocks", "block_index",
        F.least(F.col("_bs"), F.col("_len") - F.col("block_index") * F.col("_bs")).alias("block_length"),
    )


def parent_dir(path_col: str = "path"):
    """A path up to, not including, its last slash."""
    return F.regexp_extract(F.col(path_col), r"(?s)\A(.*)/[^/]*\z", 1)


def directory_usage(files: DataFrame) -> DataFrame:
    """Per directory: ``(dir, n_files, n_small, total_bytes, n_blocks)``.

    A file is small when its length is below its block size.  The aggregate
    is combined in every map task first, so a directory holding a large share
    of the files costs one row per task in the shuffle.
    """
    blocks = ceil_div("length", "block_size")
    return (
        files.select(
            parent_dir("path").alias("dir"),
            "length",
            (F.col("length") < F.col("block_size")).alias("_small"),
            F.when(F.col("length") > 0, blocks).otherwise(F.lit(0).cast("bigint")).alias("_blocks"),
        )
        .groupBy("dir")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(F.col("_small")).alias("n_small"),
            F.sum("length").cast("bigint").alias("total_bytes"),
            F.sum("_blocks").cast("bigint").alias("n_blocks"),
        )
    )


def compaction_candidates(files: DataFrame, min_files: int = 2) -> DataFrame:
    """Directories with at least ``min_files`` small non-empty files, and the blocks packing saves.

    ``blocks_now`` counts one block per small file; ``blocks_packed`` is the
    blocks their total size needs at the largest block size among them.
    """
    small = files.where((F.col("length") > 0) & (F.col("length") < F.col("block_size")))
    per_dir = small.groupBy(parent_dir("path").alias("dir")).agg(
        F.count(F.lit(1)).alias("n_small"),
        F.sum("length").cast("bigint").alias("small_bytes"),
        F.max("block_size").cast("bigint").alias("_block"),
    )
    return (
        per_dir.where(F.col("n_small") >= min_files)
        .withColumn("blocks_now", F.col("n_small"))
        .withColumn("blocks_packed", ceil_div("small_bytes", "_block"))
        .withColumn("saved", F.col("blocks_now") - F.col("blocks_packed"))
        .select("dir", "n_small", "small_bytes", "blocks_now", "blocks_packed", "saved")
    )


def list_files(spark, path: str) -> DataFrame:
    """Walk ``path`` recursively: ``(path, length)`` of every visible file, contents never read."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select("path", F.col("length").cast("bigint").alias("length"))
    )


def file_block_inventory(spark, path: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every storage block of every file under ``path``, for a fixed block size."""
    return file_blocks(list_files(spark, path), block_size)


def superseded_versions(files: DataFrame) -> DataFrame:
    """Versions of archives for which a complete one with a higher number exists.

    ``files`` has one row per file (archive_path, version, file_name, length).  A
    version is complete when it has a file named exactly ``_SUCCESS``.
    """
    versions = files.groupBy("archive_path", "version").agg(
        F.bool_or(F.col("file_name").eqNullSafe("_SUCCESS")).alias("complete"),
        F.count("*").alias("n_files"), F.sum("length").alias("total_bytes"))
    newest = versions.where("complete").groupBy("archive_path").agg(F.max("version").alias("superseded_by"))
    return versions.join(newest, "archive_path").where("version < superseded_by").select(
        "archive_path", "version", "complete", "superseded_by", "n_files", "total_bytes")


def usage_tree(files: DataFrame) -> DataFrame:
    """Files and bytes below every directory, at any depth: ``(dir, n_files, total_bytes, stored_bytes)``.

    ``stored_bytes`` counts every replica.  Files are summed per directory
    first, so only directories are repeated for the ones above them.
    """
    parts = F.slice(F.split("path", "/"), F.lit(1), F.size(F.split("path", "/")) - 1)
    direct = files.groupBy(parts.alias("parts")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("b"),
        F.sum(F.col("length").cast("bigint") * F.col("replication")).alias("s"),
    )
    above = F.when(F.size("parts") > 1, F.transform(
        F.sequence(F.lit(2), F.size("parts")), lambda depth: F.array_join(F.slice("parts", F.lit(1), depth), "/")
    )).otherwise(F.array().cast("array<string>"))
    dirs = F.explode(F.array_distinct(F.concat(F.array(F.lit("/")), above)))
    return direct.select(dirs.alias("dir"), "n", "b", "s").groupBy("dir").agg(
        F.sum("n").cast("bigint").alias("n_files"), F.sum("b").cast("bigint").alias("total_bytes"),
        F.sum("s").cast("bigint").alias("stored_bytes"),
    )
