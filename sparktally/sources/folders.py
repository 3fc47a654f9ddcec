"""Real folders of files as tables: every file, hidden ones and empty ones included.

Spark's own file sources pass over names that start with an underscore or a
dot.  Here tasks list the folders themselves, one level of the tree at a time,
and tasks read the files, so neither names nor contents pass through Spark's driver.
Paths may be local (shared by all executors) or any URI that pyarrow can open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.session import new_work_dir
from sparktally.sources.tables import write_table

# Contents handed to Spark at a time, and bytes of files for one reading task.
BATCH_BYTES = 8 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024


def file_system(root: str) -> tuple:
    """The pyarrow file system of ``root``, and ``root``'s path in it without a slash at its end."""
    from pyarrow import fs

    system, base = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    return system, base.rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(dir_path, file_name, length)`` of every file at any depth below ``root``.

    ``dir_path`` is the folder's path below ``root``, starting with a slash
    (``/`` for ``root`` itself).  Names are exactly those in the file system.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, base = file_system(root)
        for batch in batches:
            for folder in batch["dir_path"].to_pylist():
                found = system.get_file_info(fs.FileSelector(base + folder))
                kinds = [f.type == fs.FileType.Directory for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([folder] * len(found), pa.string()), pa.array([f.base_name for f in found], pa.string()),
                     pa.array([f.size or 0 for f in found], pa.int64()), pa.array(kinds, pa.bool_())],
                    names=["dir_path", "file_name", "length", "is_dir"])

    levels = []
    folders = spark.range(1).select(F.lit("/").alias("dir_path"))
    while True:  # as often as the tree is deep
        level = write_table(folders.mapInArrow(listed, "dir_path string, file_name string, length long, is_dir boolean"), new_work_dir(spark, "folder-listing"))
        levels.append(level.where(~F.col("is_dir")).drop("is_dir"))
        folders = level.where("is_dir").select(F.concat(F.when(F.col("dir_path") != "/", F.col("dir_path")).otherwise(""), F.lit("/"), "file_name").alias("dir_path"))
        if folders.isEmpty():
            break
        folders = folders.repartition(spark.sparkContext.defaultParallelism)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def read_files(files: DataFrame, root: str) -> DataFrame:
    """``(dir_path, file_name, content)`` with the bytes of every listed file, as :func:`list_files` gives them."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)

        def packed(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.binary()))],
                                              names=["dir_path", "file_name", "content"])

        rows, size = [], 0
        for batch in batches:
            for folder, name in zip(batch["dir_path"].to_pylist(), batch["file_name"].to_pylist()):
                with system.open_input_stream(f"{base}{folder.rstrip('/')}/{name}", compression=None) as stream:
                    rows.append((folder, name, stream.read()))
                size += len(rows[-1][2])
                if size >= BATCH_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
        if rows:
            yield packed(rows)

    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES + 1)
    return files.repartition(tasks, "dir_path", "file_name").mapInArrow(contents, "dir_path string, file_name string, content binary")


def write_files(records: DataFrame, root: str) -> DataFrame:
    """Write every record ``(dir_path, file_name, content)`` as a real file below ``root``; text becomes UTF-8.

    Returns ``(dir_path, file_name, length)``, one row per file, after all are written.  A task that runs again writes
    the same bytes again.  Names that lead out of their folder fail the job before that file is written.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        made = None
        for batch in batches:
            for folder, name, content in zip(*(batch[c].to_pylist() for c in ("dir_path", "file_name", "content"))):
                if "/" in name or name in ("", ".", "..") or ".." in folder.split("/"):
                    raise ValueError(f"no plain file name: {folder}/{name}")
                target = f"{base}/{folder.strip('/')}".rstrip("/")
                if target != made:
                    system.create_dir(target, recursive=True)
                    made = target
                with system.open_output_stream(f"{target}/{name}", compression=None) as out:
                    out.write(content)
            yield pa.RecordBatch.from_arrays([batch["dir_path"], batch["file_name"], pa.array([len(c) for c in batch["content"].to_pylist()], pa.int64())],
                                             names=["dir_path", "file_name", "length"])

    files = records.select("dir_path", "file_name", F.coalesce(F.col("content").cast("binary"), F.lit(b"")).alias("content"))
    return write_table(files.mapInArrow(written, "dir_path string, file_name string, length long"), new_work_dir(records.sparkSession, "written-files"))
