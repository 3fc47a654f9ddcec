"""Properties over generated inputs: the tokenizer against a plain-Python statement of the rule,
and results that must not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparktally.functions import first_token, split_tokens
from sparktally.operators import keys, ordering, tokens


def python_tokens(line: str) -> list[str]:
    """Cut at every U+0020, drop trailing empty tokens; an empty line is one empty token."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = st.lists(st.text(alphabet=[" ", "a", "B", "\t", "\r", "_", "5", "\u00a0", "\u00e9"], max_size=12), max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_tokenizer_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i long, line string")
    got = {r["i"]: (r["t"], r["k"]) for r in df.select("i", split_tokens("line").alias("t"),
                                                       first_token("line").alias("k")).collect()}
    for i, line in enumerate(lines):
        want = python_tokens(line)
        assert got[i][0] == want
        if want:
            assert got[i][1] == want[0]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES, st.integers(min_value=1, max_value=7))
def test_counts_do_not_depend_on_partitioning(spark, lines, parts):
    one = spark.createDataFrame([(l,) for l in lines], "line string").coalesce(1)
    many = one.repartition(parts)
    assert sorted(map(tuple, tokens.word_count(one).collect())) == sorted(map(tuple, tokens.word_count(many).collect()))
    assert sorted(map(tuple, keys.key_count(one).collect())) == sorted(map(tuple, keys.key_count(many).collect()))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=50), unique=True, max_size=30), st.integers(-2, 12))
def test_top_n_forms_agree_on_distinct_values(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "value long")
    a = [r["value"] for r in ordering.top_n(df, n).orderBy("pos").collect()]
    b = [r["value"] for r in ordering.top_n_groups(df, n).orderBy("pos").collect()]
    assert a == b == sorted(values, reverse=True)[: max(n, 0)]
