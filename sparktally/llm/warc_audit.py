"""Fixity audit of two replicas of WARC files with Merkle trees.

Every record is hashed.  The digests of the records that start in one range of
offsets are hashed together in order, and so are those of neighbouring ranges,
up to one root per file.  Files with equal roots are equal and are looked at no
further; below unequal nodes only the branches that differ are followed, down
to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.common import stored

RANGE_BYTES = 1 << 18
FANOUT = 16


def as_records(pages: DataFrame, per_file: int = 500) -> DataFrame:
    """Web pages (page_id, url, html) as WARC response records: file, offset, record.

    A file holds the pages of ``per_file`` successive ids.  Null url and html are empty; pages without an id are left out.
    """
    body = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    head = F.format_string("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Target-URI: %s\r\nContent-Length: %d\r\n\r\n",
                           F.col("page_id").cast("long"), F.coalesce(F.col("url"), F.lit("")), F.octet_length(body))
    records = pages.filter("page_id is not null").select(
        F.format_string("pages-%012d.warc", F.floor(F.col("page_id") / per_file)).alias("file"), F.col("page_id").alias("number"),
        F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    before = Window.partitionBy("file").orderBy("number", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)).alias("offset"), "record")


def leaves(records: DataFrame) -> DataFrame:
    """The digest of every record (file, node, digest), written out, so that the records are read once; ``node`` is the offset."""
    digests = records.select("file", F.col("offset").cast("long").alias("node"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))
    return stored(digests, "warc-records")


def tree(lowest: DataFrame, levels: int | None = None) -> list[DataFrame]:
    """The tree's levels (file, node, digest), the :func:`leaves` first and one root per file last.

    Each further level has at most ``FANOUT`` children per node, and the one
    above the records as many as start in a range.
    """
    found = [lowest]
    while levels is None or len(found) < levels:
        width = RANGE_BYTES if len(found) == 1 else FANOUT
        parts = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("node", "digest"))), lambda c: F.concat_ws(":", c["node"], c["digest"])), ",")
        above = found[-1].groupBy("file", F.floor(F.col("node") / width).alias("node")).agg(F.sha2(parts, 256).alias("digest"))
        found.append(stored(above, "warc-ranges"))
        if levels is None and not (found[-1].agg(F.max("node")).first()[0] or 0):
            break
    return found


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records (file, offset, record) that differ: file, offset, state, original_sha256, replica_sha256.

    ``state`` is changed, missing (not in the replica) or added (only there).
    A null record is empty.  Rows with a null file or offset are left out.  Of
    repeated rows each counts: a record that one replica holds twice is reported.
    """
    ours, theirs = (leaves(df.filter("file is not null and offset is not null")) for df in (original, replica))
    reach = max(df.agg(F.max("node")).first()[0] or 0 for df in (ours, theirs)) // RANGE_BYTES
    levels = 2
    while reach:
        reach, levels = reach // FANOUT, levels + 1
    ours, theirs = tree(ours, levels), tree(theirs, levels)
    suspect = None
    for level in range(levels - 1, -1, -1):
        a, b = ours[level], theirs[level]
        if suspect is not None:
            width = RANGE_BYTES if level == 0 else FANOUT
            below = lambda df: df.withColumn("above", F.floor(F.col("node") / width)).join(suspect, ["file", "above"], "left_semi").drop("above")
            a, b = below(a), below(b)
        if level == 0:
            a, b = (df.groupBy("file", "node").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest")) for df in (a, b))
        both = a.withColumnRenamed("digest", "original_sha256").join(b.withColumnRenamed("digest", "replica_sha256"), ["file", "node"], "full")
        unequal = both.filter(~F.col("original_sha256").eqNullSafe(F.col("replica_sha256")))
        suspect = unequal.select("file", F.col("node").alias("above"))
    state = F.when(F.col("replica_sha256").isNull(), "missing").when(F.col("original_sha256").isNull(), "added").otherwise("changed")
    return unequal.select("file", F.col("node").alias("offset"), state.alias("state"), "original_sha256", "replica_sha256")
