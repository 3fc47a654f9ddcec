"""Reading the input tables.

Each input is one Parquet table named after its content.  Reads select only
the columns a job needs, so the scan's ``ReadSchema`` stays narrow and
filters on those columns are pushed into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def drop_redelivered(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ``id_col``.

    Rows that share an id are repeated deliveries of the same record and are
    equal in every column, so which copy survives does not matter.  The
    shuffle is on the id, which never holds more than a few copies, so it
    spreads evenly.
    """
    return df.dropDuplicates([id_col])


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there.  Any other fault is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def require_absent(spark: SparkSession, path: str, mode: str = "error") -> None:
    """Fail if a job that may not replace its output finds something at ``path``, before it computes anything."""
    if mode not in ("error", "errorifexists"):
        return
    try:
        spark.read.text(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    raise FileExistsError(f"output exists already: {path}")


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    The returned DataFrame reads the files, so later actions reuse the
    result instead of recomputing it, and its lineage no longer depends on
    executors that computed it.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
