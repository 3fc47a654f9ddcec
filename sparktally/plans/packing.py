"""Jobs that compact small files into archives and work from the archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import decode_utf8
from sparktally.operators.blocks import ceil_div
from sparktally.operators.tokens import word_count
from sparktally.session import new_work_dir
from sparktally.sources import archives, folders, offsets
from sparktally.sources.lines import write_kv_text
from sparktally.sources.small_files import is_visible_name
from sparktally.sources.tables import write_table


def pack_job(spark: SparkSession, records: DataFrame, root: str, kind: str = archives.SEQUENCE,
             target_part_bytes: int = archives.DEFAULT_PART_BYTES, mode: str = "overwrite") -> DataFrame:
    """Write one archive per directory under ``root``, in place of an earlier one, and return the records read back.

    Returns ``(dir_path, file_name, content)`` for sequence archives and adds
    ``pos``, the record's 1-based position in its directory's key order, for
    indexed archives.
    """
    version = archives.write_archives(records, root, kind, target_part_bytes, mode)
    return dump_job(spark, version, kind)


def folder_pack_job(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Pack every file below ``folder``, hidden and empty ones included, into one sequence archive per folder under ``root``.

    Returns the records read back, ``dir_path`` being the path below ``folder``.
    """
    files = write_table(folders.list_files(spark, folder), new_work_dir(spark, "folder-files"))
    text = F.coalesce(decode_utf8("content"), F.lit(""))
    records = folders.read_files(files, folder).select("dir_path", "file_name", text.alias("content"))
    sizes = files.select("dir_path", "file_name", F.col("length").alias("size"))
    return dump_job(spark, archives.write_archives(records, root, mode="overwrite", sizes=sizes))


def balanced_pack_job(spark: SparkSession, records: DataFrame, root: str, target_bytes: int) -> DataFrame:
    """Pack the records of all directories into archives of about equal size and return them read back, with ``archive_no``."""
    return archives.read_balanced_archives(spark, archives.write_balanced_archives(records, root, target_bytes, "overwrite"))


def dump_job(spark: SparkSession, path: str, kind: str = archives.SEQUENCE) -> DataFrame:
    """Every record of the archives at ``path``; indexed archives also give ``pos``."""
    return archives.read_archives(spark, path, positions=kind == archives.INDEXED)


def packed_word_count_job(spark: SparkSession, records: DataFrame, root: str, out: str,
                          mode: str = "error") -> DataFrame:
    """Pack the files into a sequence archive, then count tokens over the archive.

    Each archive record (a whole file) is one line for the tokenizer, so line
    endings stay inside tokens.  Writes ``word<TAB>count`` part files and
    returns ``(word, cnt)``.
    """
    version = archives.write_archives(records, root, archives.SEQUENCE)
    packed = archives.read_archives(spark, version)
    counts = write_table(word_count(packed, "content"), new_work_dir(spark, "packed-word-count"))
    write_kv_text(counts, out, "word", "cnt", mode=mode)
    return counts


def archive_block_report(spark: SparkSession, records: DataFrame, version: str,
                         block_size: int = 134_217_728) -> DataFrame:
    """Blocks per directory before and after packing.

    Before: every non-empty small file takes ``ceil(length / block_size)``
    blocks.  After: each archive part file takes ``ceil(size / block_size)``,
    measured from the written files.  Returns ``(dir_path, n_files,
    files_bytes, files_blocks, n_parts, archive_bytes, archive_blocks,
    saved_blocks)``.
    """
    bs = F.lit(block_size).cast("bigint")
    before = (
        records.select("dir_path", F.col("length").cast("bigint").alias("length"))
        .withColumn("_bs", bs)
        .withColumn("_blocks", F.when(F.col("length") > 0, ceil_div("length", "_bs")).otherwise(0))
        .groupBy("dir_path")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("length").cast("bigint").alias("files_bytes"),
            F.sum("_blocks").cast("bigint").alias("files_blocks"),
        )
    )
    manifest = spark.read.parquet(f"{version.rstrip('/')}/{archives.MANIFEST}")
    # Only the path and length of each written file are read, never the content.
    sizes = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(version)
        .select(F.col("path").alias("_file"), F.col("length").alias("_size"))
    )
    part_sizes = sizes.select(
        F.regexp_extract(F.col("_file"), r"(part-r-[0-9]+)", 1).alias("_part_name"), "_size"
    ).where(F.col("_part_name") != "")
    per_part = part_sizes.groupBy("_part_name").agg(F.sum("_size").cast("bigint").alias("_bytes"))
    parts = manifest.select(
        "dir_path", F.regexp_extract(F.col("path"), r"(part-r-[0-9]+)", 1).alias("_part_name")
    )
    after = (
        parts.join(per_part, "_part_name", "left")
        .withColumn("_bytes", F.coalesce(F.col("_bytes"), F.lit(0).cast("bigint")))
        .withColumn("_bs", bs)
        .withColumn("_blocks", F.when(F.col("_bytes") > 0, ceil_div("_bytes", "_bs")).otherwise(0))
        .groupBy("dir_path")
        .agg(
            F.count(F.lit(1)).alias("n_parts"),
            F.sum("_bytes").cast("bigint").alias("archive_bytes"),
            F.sum("_blocks").cast("bigint").alias("archive_blocks"),
        )
    )
    return before.join(after, "dir_path", "full_outer").withColumn(
        "saved_blocks", F.col("files_blocks") - F.col("archive_blocks")
    )


def import_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Import the archives that other programs wrote below ``root`` into one table at ``out``."""
    return write_table(archives.import_archives(spark, root), out)


def restore_job(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Unpack the archives at ``path`` into real files below ``folder``; returns ``(dir_path, file_name, length)`` of each."""
    return folders.write_files(archives.read_archives(spark, path), folder)


def restored_files(spark: SparkSession, originals: DataFrame, folder: str) -> DataFrame:
    """Which originals ``(dir_path, file_name, content as bytes)`` came back byte for byte in ``folder``.

    Returns ``(dir_path, file_name, original_bytes, restored_bytes, state)``, one row per original path.  ``state`` is
    ``same``, ``changed`` or ``missing``.  The files are read again; only their sizes and digests are shuffled.
    """
    files = write_table(folders.list_files(spark, folder), new_work_dir(spark, "restored-files"))

    def digests(contents: DataFrame, size: str, digest: str) -> DataFrame:
        held = F.coalesce(F.col("content"), F.lit(b""))
        return contents.select("dir_path", "file_name", F.octet_length(held).cast("bigint").alias(size), F.sha2(held, 256).alias(digest))

    wanted = digests(originals, "original_bytes", "_wanted").dropDuplicates(["dir_path", "file_name"])
    found = digests(folders.read_files(files, folder), "restored_bytes", "_found")
    state = F.when(F.col("_found").isNull(), "missing").when(F.col("_found") == F.col("_wanted"), "same").otherwise("changed")
    return wanted.join(found, ["dir_path", "file_name"], "left").select(
        "dir_path", "file_name", "original_bytes", "restored_bytes", state.alias("state"))


def line_offset_index_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the index of all lines below ``folder`` by byte offset as a table at ``out``; hidden and marker names are skipped."""
    files = write_table(folders.list_files(spark, folder).where(is_visible_name("file_name")), new_work_dir(spark, "folder-files"))
    return write_table(offsets.line_offsets(files, folder).withColumn("line_no", F.col("line_no").cast("int")), out)
