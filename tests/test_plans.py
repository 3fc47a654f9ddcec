"""Physical plan shape: pruned scans, no Python in the hot path, partial aggregation, bounded top-k."""

import io
from contextlib import redirect_stdout

from sparktally.operators import keys, tokens
from sparktally.sources.tables import read_table


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _corpus(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "corpus_lines", ["line"])


def test_word_count_plan(spark, data_root):
    plan = _plan(tokens.word_count(_corpus(spark, data_root)))
    assert "ReadSchema: struct<line:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") >= 2 and "Exchange" in plan
    assert "partial_count" in plan


def test_emit_tokens_has_no_exchange(spark, data_root):
    plan = _plan(tokens.emit_tokens(_corpus(spark, data_root)))
    assert "Exchange" not in plan and "Generate" in plan


def test_key_count_reads_one_column_and_combines_map_side(spark, data_root):
    plan = _plan(keys.key_count(_corpus(spark, data_root)))
    assert "ReadSchema: struct<line:string>" in plan and "partial_count" in plan
    assert "PushedFilters: [IsNotNull(line)]" in plan
