"""Text lines in, tab-separated key/value part files out, and back.

The key/value text format is one record per line: the key, a tab, then the
value in decimal; a record without a value is the bare key.  Nothing is
quoted, so an empty key or one holding quotes is written as it is.  A key
holding a tab, LF or CR cannot be read back: the writer sets it aside with its
value in ``<path>/_unsafe_keys``.  Text readers drop one U+FEFF (byte-order
mark) at the start of a file, so the writer doubles one that stands there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.tokens import is_integer_text, split_fields

# Characters that would break a key/value text record.
UNSAFE_KEY_PATTERN = r"[\t\n\r]"
UNSAFE_KEYS = "_unsafe_keys"
BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str, fmt: str = "text", line_col: str = "line") -> DataFrame:
    """One row per line: ``(line)``.

    ``fmt="text"`` reads text files (a file, directory or glob; LF, CRLF and
    CR end lines).  Any other format names a table with a ``line`` column,
    e.g. ``parquet``; only that column is read.
    """
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", line_col)
    return spark.read.format(fmt).load(path).select(line_col)


def kv_text(key: Column | str, value: Column | str | None = None) -> Column:
    """The text record of a key and optional value."""
    k = F.col(key) if isinstance(key, str) else key
    if value is None:
        return k
    v = F.col(value) if isinstance(value, str) else value
    return F.concat_ws("\t", k, v.cast("string"))


def unsafe_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key cannot survive the key/value text format."""
    return df.where(F.col(key).rlike(UNSAFE_KEY_PATTERN))


def write_kv_text(df: DataFrame, path: str, key: str, value: str | None = None, mode: str = "error",
                  num_partitions: int | None = None, sort_keys: bool = True) -> None:
    """Write ``key<TAB>value`` part files to ``path``.

    With ``num_partitions`` the rows are hash-partitioned on the key into
    exactly that many tasks, so every key lands in one part.  With
    ``sort_keys`` keys ascend within each part.  ``mode`` is a Spark save
    mode; the default fails when ``path`` exists.  ``df`` is computed once, and
    again only if the write met keys to set aside.
    """
    met = Observation()
    out = df.observe(met, F.count_if(F.col(key).rlike(UNSAFE_KEY_PATTERN)).alias("unsafe"))
    out = out.where(~F.col(key).rlike(UNSAFE_KEY_PATTERN))
    if num_partitions is not None:
        if num_partitions < 1:
            raise ValueError("num_partitions must be at least 1")
        out = out.repartition(num_partitions, key)
    if sort_keys:
        out = out.sortWithinPartitions(key)
    text = kv_text(key, value)
    # The low 33 bits of the id count the rows of a task, and a task writes one file.
    starts_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    doubled = F.when(starts_file & text.startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), text))
    out.select(doubled.otherwise(text).alias("value")).write.mode(mode).text(path)
    aside = unsafe_keys(df, key) if met.get.get("unsafe") else df.limit(0)
    aside.write.mode(mode).parquet(f"{path.rstrip('/')}/{UNSAFE_KEYS}")


def parse_kv_lines(lines: DataFrame, line_col: str = "line", strict: bool = True) -> DataFrame:
    """``(key, cnt)`` from key/value text lines: field 1 is the key, field 2 a 64-bit count.

    Further fields are ignored.  With ``strict`` a line without a valid count
    fails the job; otherwise such lines are dropped.
    """
    fields = split_fields(line_col, "\t")
    count_text = F.get(fields, 1)
    valid = is_integer_text(count_text) & count_text.try_cast("bigint").isNotNull()
    cnt = count_text.try_cast("bigint")
    if strict:
        cnt = F.when(
            F.coalesce(valid, F.lit(False)),
            cnt,
        ).otherwise(F.raise_error(F.concat(F.lit("record without a valid count: "), F.col(line_col))))
        parsed = lines.select(F.substring_index(F.col(line_col), "\t", 1).alias("key"), cnt.alias("cnt"))
        return parsed
    return lines.where(F.coalesce(valid, F.lit(False))).select(
        F.substring_index(F.col(line_col), "\t", 1).alias("key"), cnt.alias("cnt")
    )


def read_kv_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read key/value part files written by :func:`write_kv_text` as ``(key, cnt)``."""
    return parse_kv_lines(read_lines(spark, path), "line", strict)
