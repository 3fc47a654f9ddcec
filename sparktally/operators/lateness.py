"""Lines that a windowed stream count drops as late, found from their order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.keys import keyed_lines

SECOND = 1_000_000  # microseconds
HOUR = 3600 * SECOND


def late_lines(lines: DataFrame) -> DataFrame:
    """Keyed lines whose UTC hour of ``written_at`` had closed when they arrived, with their lateness.

    The watermark a line meets is the latest ``written_at`` of all lines with
    an earlier ``read_at``, less one hour.  Returns ``(line_id, key,
    written_at, read_at, window_end, late_seconds)``.

    The running maximum is taken within each second of arrival, over the earlier
    seconds of its hour and over the hours before.  So however many lines arrive
    at once, no window holds more than a million rows for a second, 3,600
    for an hour, or one an hour for everything.
    """
    arrived, written = F.unix_micros(F.col("read_at").cast("timestamp")), F.unix_micros(F.col("written_at").cast("timestamp"))
    seen = lines.groupBy(arrived.alias("at")).agg(F.max(written).alias("latest")).withColumn("second", F.floor(F.col("at") / SECOND))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    seconds = seen.groupBy("second").agg(F.max("latest").alias("latest")).withColumn("hour", F.floor(F.col("second") / 3600))
    hours = seconds.groupBy("hour").agg(F.max("latest").alias("latest")).select(
        "hour", F.max("latest").over(earlier.orderBy("hour")).alias("hours_before")
    )
    seconds = seconds.select("second", "hour", F.max("latest").over(earlier.partitionBy("hour").orderBy("second")).alias("seconds_before"))
    within = F.max("latest").over(earlier.partitionBy("second").orderBy("at"))
    marks = seen.withColumn("within", within).join(seconds.join(hours, "hour"), "second").select(
        "at", (F.greatest("within", "seconds_before", "hours_before") - HOUR).alias("watermark")
    )
    keyed = keyed_lines(lines, keep=["line_id", "written_at", "read_at"])
    closes = (F.floor(written / HOUR) + 1) * HOUR
    late = keyed.withColumn("at", arrived).withColumn("closes", closes).join(marks, "at").where("closes <= watermark")
    return late.select(
        "line_id", "key", "written_at", "read_at", F.timestamp_micros("closes").alias("window_end"),
        F.floor((F.col("watermark") - F.col("closes")) / 1_000_000).cast("bigint").alias("late_seconds"),
    )
