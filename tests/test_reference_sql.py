"""Every table job against the DuckDB SQL that states its rows, on the smallest and the odd tables."""

import pytest

from sparktally.plans import table_jobs
from sparktally.plans.reference_sql import  load
from sparktally.testing import diff, duckdb_rows, spark_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_sampled_salting_keeps_the_plain_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    found = table_jobs.salted_key_count_auto(spark, folder)
    assert spark_rows(found.select("key", "cnt")) == duckdb_rows(load("key_count"), folder)
    total = found.agg({"cnt": "sum"}).first()[0]
    for row in found.where("hot").collect():
        assert row["cnt"] >= 0.02 * total
