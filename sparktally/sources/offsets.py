"""An index of text files by the byte offset of every line.

Files are divided into splits, so a very large one is read by many tasks.  A
split holds the lines that start in it; its task looks at the byte before the
split, to know whether a line starts there, and reads on past its end until
the last line is complete.  Line numbers are the lines of all earlier splits
plus the place within the split.  How files are divided never shows in the
result.

Lines end at LF, CRLF or a lone CR, and a final ending starts no further line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.sources.folders import BATCH_BYTES, TASK_BYTES, file_system

SPLIT_BYTES = 32 * 1024 * 1024
# Bytes read at a time while looking for the end of a split's last line.
TAIL_BYTES = 64 * 1024
LF, CR = 10, 13
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
LINES = "dir_path string, file_name string, byte_offset long, line_no long, n_bytes long, line string"


def line_starts(data: bytes) -> np.ndarray:
    """Places after the first byte of ``data`` at which a line starts."""
    found = np.frombuffer(data, np.uint8)
    before, here = found[:-1], found[1:]
    return np.flatnonzero((before == LF) | ((before == CR) & (here != LF))) + 1


def split_starts(stream, start: int, length: int) -> tuple[bytes, np.ndarray]:
    """The bytes of a split and the places in them at which lines start."""
    lead = min(start, 1)
    stream.seek(start - lead)
    data = stream.read(length + lead)
    starts = line_starts(data) - lead
    return data[lead:], starts if lead else np.r_[0, starts]


def rest_of_line(stream, last: bytes) -> bytes:
    """What follows up to the next line's start; ``last`` is the byte before the stream's place."""
    parts = []
    while chunk := stream.read(TAIL_BYTES):
        starts = line_starts(last + chunk)
        if len(starts):
            parts.append(chunk[:starts[0] - 1])
            break
        parts.append(chunk)
        last = chunk[-1:]
    return b"".join(parts)


def line_text(line: bytes, first: bool) -> str:
    """A line without its ending and, at the start of a file, without a byte-order mark."""
    line = line[:-2] if line.endswith(b"\r\n") else line[:-1] if line.endswith((b"\n", b"\r")) else line
    return (line.removeprefix(BYTE_ORDER_MARK) if first else line).decode("utf-8", "replace")


def _path(base: str, folder: str, name: str) -> str:
    return f"{base}{folder.rstrip('/')}/{name}"


def _tasks(files: DataFrame) -> int:
    total = files.agg(F.sum("length")).first()[0] or 0
    return max(files.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES + 1)


def _splits(files: DataFrame, split_bytes: int, tasks: int) -> DataFrame:
    """``(dir_path, file_name, length, start, size)`` of every split of the files that aren't empty, spread over tasks."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    cut = files.where("length > 0").select("dir_path", "file_name", "length", starts.alias("start"))
    size = F.least(F.lit(split_bytes).cast("long"), F.col("length") - F.col("start"))
    return cut.withColumn("size", size).repartition(tasks, "dir_path", "file_name", "start")


def line_offsets(files: DataFrame, root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``(dir_path, file_name, byte_offset, line_no, n_bytes, line)`` of every line of the files listed below ``root``.

    ``files`` is a listing as :func:`sparktally.sources.folders.list_files` gives it.  ``n_bytes`` reaches to the next
    line's start, so a file's lines sum to its size.  ``line`` is decoded as UTF-8, invalid bytes becoming U+FFFD; a
    byte-order mark at the start of a file is left out of it, but its bytes count.  A file of only that mark has no lines.

    Files of several splits are read twice, first to count the lines of each split.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        for batch in batches:
            lines = []
            for row in batch.to_pylist():
                with system.open_input_file(_path(base, row["dir_path"], row["file_name"])) as stream:
                    lines.append(len(split_starts(stream, row["start"], row["size"])[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lines, pa.int64())], names=[*batch.schema.names, "n_lines"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(_path(base, row["dir_path"], row["file_name"])) as stream:
                    data, starts = split_starts(stream, row["start"], row["size"])
                    if len(starts):
                        data += rest_of_line(stream, data[-1:])
                if not len(starts) or (row["length"] == len(BYTE_ORDER_MARK) and data == BYTE_ORDER_MARK):
                    continue
                ends = np.r_[starts[1:], len(data)]
                cuts = np.flatnonzero(np.diff(starts // BATCH_BYTES, prepend=-1))  # where a new batch begins
                for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(starts)]):
                    n = high - low
                    places = row["start"] + starts[low:high]
                    lines = [line_text(data[a:b], row["start"] + a == 0) for a, b in zip(starts[low:high].tolist(), ends[low:high].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["dir_path"]] * n), pa.array([row["file_name"]] * n), pa.array(places, pa.int64()),
                         pa.array(row["before"] + np.arange(low + 1, high + 1), pa.int64()), pa.array(ends[low:high] - starts[low:high], pa.int64()),
                         pa.array(lines, pa.string())], names=["dir_path", "file_name", "byte_offset", "line_no", "n_bytes", "line"])

    split = "dir_path string, file_name string, length long, start long, size long"
    small, big = files.where(F.col("length") <= split_bytes), files.where(F.col("length") > split_bytes)
    tasks = _tasks(big)
    whole = _splits(small, split_bytes, _tasks(small)).withColumn("before", F.lit(0).cast("long"))
    large = _splits(big, split_bytes, tasks).mapInArrow(counted, f"{split}, n_lines long")
    earlier = Window.partitionBy("dir_path", "file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = large.withColumn("before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))).drop("n_lines")
    # The sum leaves all splits of a file in one task.
    spread = numbered.repartition(tasks, "dir_path", "file_name", "start")
    return whole.mapInArrow(read, LINES).unionByName(spread.mapInArrow(read, LINES))


def fetch_lines(places: DataFrame, root: str) -> DataFrame:
    """``(dir_path, file_name, byte_offset, line)`` for rows ``(dir_path, file_name, byte_offset, n_bytes)`` of the index.

    Only the bytes of the wanted lines are read.
    """

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        path, stream = None, None
        for batch in batches:
            lines = []
            for row in batch.to_pylist():
                wanted = _path(base, row["dir_path"], row["file_name"])
                if wanted != path:
                    if stream:
                        stream.close()
                    path, stream = wanted, system.open_input_file(wanted)
                stream.seek(row["byte_offset"])
                lines.append(line_text(stream.read(row["n_bytes"]), row["byte_offset"] == 0))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("dir_path", "file_name", "byte_offset")), pa.array(lines, pa.string())],
                                             names=["dir_path", "file_name", "byte_offset", "line"])
        if stream:
            stream.close()

    order = ["dir_path", "file_name", "byte_offset"]
    ranged = places.select(*order, "n_bytes").repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.mapInArrow(fetched, "dir_path string, file_name string, byte_offset long, line string")
