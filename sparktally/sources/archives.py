"""Key/value archives of small files: Hadoop SequenceFiles and indexed MapFiles.

Packing many small files into a few large archives cuts the number of stored
files and blocks.  Each archive record has the file name as its ``Text`` key
and the whole decoded content as its ``Text`` value.

Layout of an archive root::

    <root>/v-<time>-<id>/part-r-00000 ...     sequence archives (one file per part)
    <root>/v-<time>-<id>/part-r-00000/{data,index}   indexed archives (one MapFile per part)
    <root>/v-<time>-<id>/_manifest/            Parquet, one row per part: its directory, place and names

Every directory of the input gets its own archive: one part, or several when
its content is larger than ``target_part_bytes``.  Parts are consecutive
ranges of file names (UTF-8 byte order, ascending within a part as well), so
the parts of a directory read one after another are in one key order.

Each write adds a new version folder, and readers of the root use the newest
version whose manifest is complete.  In mode ``overwrite`` a complete version
replaces those that the same process wrote before; removing versions of other
runs is left to the owner of the storage.

Archives that other programs wrote need no manifest: :func:`import_archives`
finds sequence files and map files anywhere below a folder.

Spark plans, shuffles and sorts the records.  Only the last step, to and from
the Hadoop formats, goes through the RDD API and so through Python workers.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.operators.ordering import number_rows, number_small
from sparktally.session import new_work_dir
from sparktally.sources.tables import read_if_present, write_table

SEQUENCE = "sequence"
INDEXED = "indexed"

_OUTPUT_FORMATS = {
    SEQUENCE: "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
    INDEXED: "org.apache.hadoop.mapreduce.lib.output.MapFileOutputFormat",
}
_INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
_TEXT = "org.apache.hadoop.io.Text"
# Each task moves its own part into place, so no single process renames them all; without its manifest a version is not read.
_COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Content per archive part before a directory is split over several parts.
DEFAULT_PART_BYTES = 128 * 1024 * 1024

MANIFEST = "_manifest"
# The version folder and part name at the end of a written file's path.
_PART_PATH = r"(v-[^/]+/part-r-[0-9]+)(?:/data)?$"

_STORED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("_row", T.LongType()),
])


# Versions that this process has written, by archive root: the only ones it may remove again.
_written: dict[str, list[str]] = {}


def _plan_parts(sizes: DataFrame, target_part_bytes: int) -> tuple[DataFrame, DataFrame | None]:
    """One row per part, and the range ``(dir_path, file_name, range)`` of every file whose directory needs several parts.

    Works on ``(dir_path, file_name, size)`` only.  A directory below the
    target is one part, range 0, so only the names of larger ones are put in
    order.  Their parts take names, in order, until their bytes reach the
    target, so a part exceeds the target by less than its last file.
    """
    spark = sizes.sparkSession
    files = sizes.where(F.col("dir_path").isNotNull()).groupBy("dir_path", "file_name").agg(F.max("size").alias("size"))
    names = [F.min("file_name").alias("first_name"), F.max("file_name").alias("last_name")]
    folders = write_table(files.groupBy("dir_path").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"), *names),
                          new_work_dir(spark, "archive-folders"))
    fits = F.col("size") < F.lit(target_part_bytes)
    start = [F.lit(0).cast("bigint").alias("range"), F.lit(1).cast("bigint").alias("first_pos")]
    ranges, split = folders.where(fits).select("dir_path", *start, "first_name", "last_name"), None
    large = folders.where(~fits).select("dir_path")
    if not large.isEmpty():
        ordered = number_rows(files.join(large, "dir_path", "left_semi"), [F.col("file_name").asc()], partition_cols=["dir_path"], weight="size")
        placed = ordered.withColumn("range", F.floor(F.col("before") / F.lit(target_part_bytes)).cast("bigint"))
        ranges = ranges.unionByName(placed.groupBy("dir_path", "range").agg(F.min("pos").alias("first_pos"), *names))
        split = write_table(placed.select("dir_path", "file_name", "range"), new_work_dir(spark, "archive-files"))
    # One row per part of the archives, as many as the files that Spark's driver lists to read them.
    numbered = number_small(ranges, [F.col("dir_path").asc(), F.col("range").asc()], pos_col="number")
    parts = numbered.withColumn("part", (F.col("number") - 1).cast("int")).drop("number")
    return write_table(parts, new_work_dir(spark, "archive-parts")), split


def _new_version(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _finish_version(spark: SparkSession, root: str, version: str, mode: str) -> None:
    """Note a complete version; in mode ``overwrite`` remove the older ones that this process wrote at ``root``."""
    own = _written.setdefault(root.rstrip("/"), [])
    if mode == "overwrite":
        for old in own:
            path = spark._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        own.clear()
    own.append(version)


def _save(laid_out: DataFrame, n_parts: int, path: str, kind: str) -> None:
    """Write ``(part, key, value)`` rows as ``n_parts`` archive parts, each in key order and with every key once."""

    # Functions shipped to Python workers are defined here, not at module
    # level, so they travel by value and workers need not import this package.
    def once_per_key(rows):
        last = None
        for key, value in rows:
            if key != last:
                yield key, value
                last = key

    rows = laid_out.repartitionById(n_parts, "part").sortWithinPartitions("key").select("key", "value")
    rows.rdd.mapPartitions(once_per_key).saveAsNewAPIHadoopFile(
        path, _OUTPUT_FORMATS[kind], keyClass=_TEXT, valueClass=_TEXT, conf=_COMMIT_IN_TASKS)


def write_archives(records: DataFrame, root: str, kind: str = SEQUENCE, target_part_bytes: int = DEFAULT_PART_BYTES,
                   mode: str = "append", sizes: DataFrame | None = None) -> str:
    """Pack ``(dir_path, file_name, content)`` records into one archive per directory.

    Records repeated with the same directory and name are stored once.
    ``sizes`` (dir_path, file_name, size) spares a reading of the contents to
    plan the parts.  In mode ``overwrite`` the versions that this process wrote
    at ``root`` before are removed once the new one is complete; those of other
    runs stay for their owner to remove.  Returns the new version folder.
    """
    if kind not in _OUTPUT_FORMATS:
        raise ValueError(f"unknown archive kind: {kind}")
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode: {mode}")
    version = _new_version(root)
    if sizes is None:
        sizes = records.select("dir_path", "file_name", F.octet_length("content").alias("size"))
    parts, split = _plan_parts(sizes, target_part_bytes)
    total_parts = parts.count()
    if total_parts > 0:
        named = records.select("dir_path", "file_name", "content").where(F.col("file_name").isNotNull())
        if split is None:
            laid_out = named.join(parts.select("dir_path", "part"), "dir_path")
        else:
            ranged = named.join(split, ["dir_path", "file_name"], "left").withColumn("range", F.coalesce("range", F.lit(0)))
            laid_out = ranged.join(parts.select("dir_path", "range", "part"), ["dir_path", "range"])
        _save(laid_out.select("part", F.col("file_name").alias("key"), F.col("content").alias("value")), total_parts, version, kind)

    manifest = parts.select(
        "dir_path", "part", "first_pos", "first_name", "last_name", F.lit(kind).alias("kind"),
        F.concat(F.lit(version + "/part-r-"), F.lpad(F.col("part").cast("string"), 5, "0")).alias("path"),
    )
    manifest.write.parquet(f"{version}/{MANIFEST}")
    _finish_version(records.sparkSession, root, version, mode)
    return version


def write_balanced_archives(records: DataFrame, root: str, target_bytes: int, mode: str = "append") -> str:
    """Pack the records of all directories together into sequence archives of about ``target_bytes`` of content.

    A record's key is its directory, a slash and its name.  An archive takes
    records in key order until the target is reached, so it exceeds the target
    by less than its last record, and only the last archive can be much smaller.
    Repeated records are stored once.  Returns the new version folder, which holds one file per archive.
    """
    spark, version = records.sparkSession, _new_version(root)
    sizes = records.groupBy("dir_path", "file_name").agg(F.max(F.octet_length("content")).alias("size"))
    placed = number_rows(sizes, [F.col("dir_path").asc(), F.col("file_name").asc()], weight="size")
    number = F.floor(F.col("before") / F.lit(target_bytes)).cast("int")
    placed = write_table(placed.select("dir_path", "file_name", number.alias("part")), new_work_dir(spark, "archive-files"))
    last = placed.agg(F.max("part")).first()[0]
    if last is not None:
        key = F.concat_ws("/", "dir_path", "file_name")
        laid_out = records.join(placed, ["dir_path", "file_name"]).select("part", key.alias("key"), F.col("content").alias("value"))
        _save(laid_out, last + 1, version, SEQUENCE)
    _finish_version(spark, root, version, mode)
    return version


def read_balanced_archives(spark: SparkSession, version: str) -> DataFrame:
    """Every record of balanced archives: ``(archive_no, dir_path, file_name, content)``."""
    stored = _stored_records(spark, version, whole_files=False, recursive=False)
    return stored.select(
        F.regexp_extract("_file", r"part-r-([0-9]+)$", 1).cast("bigint").alias("archive_no"),
        F.regexp_replace("file_name", r"/[^/]*$", "").alias("dir_path"), F.substring_index("file_name", "/", -1).alias("file_name"), "content")


def _stored_records(spark: SparkSession, paths: str, whole_files: bool, recursive: bool) -> DataFrame:
    """``(file_name, content, _row, _file)`` of the sequence and map files at comma-separated ``paths``.

    With ``whole_files`` each file is read by one task and ``_row`` is the
    record's place in it.  Entries of a map file's index hold positions, not
    text, and are left out.
    """
    conf = {"mapreduce.input.fileinputformat.input.dir.recursive": str(recursive).lower()}
    if whole_files:
        conf["mapreduce.input.fileinputformat.split.minsize"] = str(2**62)
    stored: RDD = spark.sparkContext.newAPIHadoopFile(paths, _INPUT_FORMAT, _TEXT, _TEXT, conf=conf)

    def rows(records):
        return ((k, v, i) for i, (k, v) in enumerate(records) if isinstance(v, str))

    return spark.createDataFrame(stored.mapPartitions(rows), _STORED_SCHEMA).withColumn("_file", F.input_file_name())


def _find_manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """The manifest for ``path`` (an archive root, a version folder, or one part of a version), if it has one."""
    p = path.rstrip("/")
    manifest = read_if_present(spark, f"{p}/{MANIFEST}")
    if manifest is not None:
        return manifest
    versions = read_if_present(spark, f"{p}/v-*/{MANIFEST}")
    if versions is not None:
        newest = versions.agg(F.max(F.regexp_extract("path", _PART_PATH, 1)).alias("newest"))
        folder = F.substring_index("newest", "/", 1)
        return versions.join(F.broadcast(newest.select(folder.alias("_version"))),
                             F.substring_index(F.regexp_extract("path", _PART_PATH, 1), "/", 1) == F.col("_version")
                             ).drop("_version")
    parent, _, leaf = p.rpartition("/")
    manifest = read_if_present(spark, f"{parent}/{MANIFEST}")
    return None if manifest is None else manifest.where(F.col("path").endswith(f"/{leaf}"))


def _part_files(version: str, kind: str) -> str:
    """A pattern for the files that hold a version's records.

    Hadoop asks for the permissions of every file in a folder it is given, one
    after another, but not for those of files that a pattern finds.
    """
    return f"{version.rstrip('/')}/part-r-*" + ("/data" if kind == INDEXED else "")


def _read_parts(spark: SparkSession, manifest: DataFrame, paths: list[str]) -> DataFrame:
    """The records of the parts at ``paths``, with their directory and position from the manifest."""
    places = manifest.select("dir_path", "first_pos", F.regexp_extract("path", _PART_PATH, 1).alias("_at"))
    stored = _stored_records(spark, ",".join(paths), whole_files=True, recursive=True)
    found = stored.withColumn("_at", F.regexp_extract("_file", _PART_PATH, 1)).join(places, "_at")
    return found.select("dir_path", "file_name", "content", (F.col("first_pos") + F.col("_row")).alias("pos"))


def _no_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "dir_path string, file_name string, content string, pos bigint")


def read_archive_versions(spark: SparkSession, versions: list[str]) -> DataFrame:
    """Every record of several archive versions, such as the batches of an appending stream."""
    if not versions:
        return _no_records(spark).drop("pos")
    manifest = spark.read.parquet(*[f"{v.rstrip('/')}/{MANIFEST}" for v in versions])
    # A version of an empty batch has a manifest and no parts, so it is not among these.
    kinds = dict(manifest.select(F.element_at(F.split("path", "/"), -2), "kind").distinct().collect())
    found = [(v, kinds.get(v.rstrip("/").rpartition("/")[2])) for v in versions]
    paths = [_part_files(v, kind) for v, kind in found if kind]
    return (_read_parts(spark, manifest, paths) if paths else _no_records(spark)).drop("pos")


def read_archives(spark: SparkSession, path: str, positions: bool = False) -> DataFrame:
    """Every record of the archives at ``path`` as ``(dir_path, file_name, content)``.

    ``path`` may be an archive root (its newest complete version is read), a
    version folder, a single part of a version, or a folder of archives
    without a manifest (see :func:`import_archives`).  ``positions`` adds
    ``pos``, the record's 1-based place in its directory's key order, which
    needs a manifest.  Entries of an indexed archive's key index are never
    returned.
    """
    manifest = _find_manifest(spark, path)
    if manifest is None:
        if positions:
            raise ValueError(f"no manifest gives the order of the archives at {path}")
        return import_archives(spark, path)
    first = manifest.select("path", "kind").first()
    if first is None:
        found = _no_records(spark)
    else:
        one_part = path.rstrip("/").rpartition("/")[2].startswith("part-r-")
        found = _read_parts(spark, manifest, [path if one_part else _part_files(first[0].rpartition("/")[0], first[1])])
    return found if positions else found.drop("pos")


def import_archives(spark: SparkSession, root: str) -> DataFrame:
    """Records of archives that any program wrote below ``root``: ``(dir_path, file_name, content)``.

    An archive is a sequence file, a map file (a folder with ``data`` and
    ``index``), or a folder of part files of either kind.  Nothing but the
    formats' own files is needed, and one scan reads them all.  ``dir_path``
    is the archive's path below ``root``, or ``/`` for ``root`` itself.
    Hadoop passes over names starting with an underscore or a dot.
    """
    stored = _stored_records(spark, root, whole_files=False, recursive=True)
    path_of = F.regexp_replace(F.lit(root.rstrip("/")), r"^[a-z0-9+.-]+:(//[^/]*)?", "")
    file_path = F.regexp_replace("_file", r"^[a-z0-9+.-]+:(//[^/]*)?", "")
    below = F.substring(file_path, F.length(path_of) + 1, F.length(file_path))
    archive = F.regexp_replace(F.regexp_replace(below, "/data$", ""), r"/part-[^/]*$", "")
    return stored.select(F.when(archive == "", "/").otherwise(archive).alias("dir_path"), "file_name", "content")


def lookup(spark: SparkSession, path: str, probes: DataFrame) -> DataFrame:
    """Look names up in the archives: ``(dir_path, file_name, found, content)`` per distinct probe.

    Each probe is routed to the single part whose range of names can hold
    it, and only those parts are scanned.  ``content`` is NULL when the name
    is absent.
    """
    manifest = _find_manifest(spark, path)
    if manifest is None:
        raise ValueError(f"no manifest to look names up in at {path}")
    probes = probes.select("dir_path", "file_name").distinct()
    can_hold = (F.col("_dir") == F.col("dir_path")) & F.col("file_name").between(F.col("first_name"), F.col("last_name"))
    ranges = manifest.select(F.col("dir_path").alias("_dir"), "first_name", "last_name", "path")
    wanted = ranges.join(probes, can_hold, "left_semi")
    # Paths only, at most one per part: the list of files that any scan hands to its tasks.
    paths = [r[0] for r in wanted.select("path").collect()]
    records = _read_parts(spark, manifest, paths) if paths else _no_records(spark)
    hits = records.join(probes, ["dir_path", "file_name"], "left_semi")
    return probes.join(hits, ["dir_path", "file_name"], "left").select(
        "dir_path", "file_name", F.col("content").isNotNull().alias("found"), "content"
    )
