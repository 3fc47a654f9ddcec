"""Column functions on hand-made edge cases: the single-space tokenizer and strict integers."""

import pytest
from pyspark.sql import functions as F

from sparktally.functions import (
    decode_utf8,
    drop_byte_order_mark,
    first_integer_problem,
    first_token,
    format_pair,
    has_tokens,
    parse_integer,
    split_fields,
    split_lines,
    split_tokens,
    unsalt_hot_key,
    unsalt_key,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


TOKEN_CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb", ["a\tb"]),
    ("A a, a", ["A", "a,", "a"]),
    ("x \r", ["x", "\r"]),
    ("\u00a0a b", ["\u00a0a", "b"]),
    ("\ufeff5 x", ["\ufeff5", "x"]),
]


def test_split_tokens_matches_single_space_rule(spark):
    got = _one(spark, [c for c, _ in TOKEN_CASES], split_tokens)
    assert got == [t for _, t in TOKEN_CASES]


def test_split_tokens_null_is_null(spark):
    assert _one(spark, [None], split_tokens) == [None]


def test_first_token_and_keyed_lines(spark):
    lines = ["a  b", " a", "a  ", "", "a\tb", "A a, a", "  "]
    assert _one(spark, lines, first_token)[:6] == ["a", "", "a", "", "a\tb", "A"]
    assert _one(spark, lines + [None], has_tokens) == [True] * 6 + [False, False]


@pytest.mark.parametrize(
    "text,value",
    [("7", 7), ("+5", 5), ("-007", -7), ("-0", 0), ("2147483648", 2147483648),
     ("9223372036854775807", 9223372036854775807), ("-9223372036854775808", -9223372036854775808)],
)
def test_parse_integer_accepts(spark, text, value):
    assert _one(spark, [text], lambda c: parse_integer(c, "bigint")) == [value]


@pytest.mark.parametrize("text", ["", "5\t", "1.0", "9223372036854775808", " 5", "5 ", "\uff15", "0x1f", "1e3", "-"])
def test_parse_integer_rejects(spark, text):
    assert _one(spark, [text], lambda c: parse_integer(c, "bigint", strict=False)) == [None]
    with pytest.raises(Exception):
        _one(spark, [text], lambda c: parse_integer(c, "bigint", strict=True))


def test_parse_integer_int_range(spark):
    assert _one(spark, ["2147483647", "2147483648"], lambda c: parse_integer(c, "int", strict=False)) == [
        2147483647, None]


def test_first_integer_problem_reasons(spark):
    df = spark.createDataFrame([(["1", "", "x"],), (["1", "x", ""],), (["99999999999999999999"],), (["1", "+2"],)],
                               "t array<string>")
    got = [r[0] for r in df.select(first_integer_problem("t")).collect()]
    assert got == ["empty_token", "not_integer", "out_of_range", None]


def test_format_pair(spark):
    df = spark.createDataFrame([(5, -7)], "a int, b int")
    assert df.select(format_pair("a", "b")).first()[0] == "5->-7"


def test_unsalt_rules(spark):
    keys = ["5_0", "5_9", "user_a", "user_b", "___", "", "5_", "_a", "55_1", "5"]
    assert _one(spark, keys, unsalt_key) == ["5", "5", "user", "user", "", "", "5", "", "55", "5"]
    assert _one(spark, keys, lambda c: unsalt_hot_key(c, ["5"])) == [
        "5", "5", "user_a", "user_b", "___", "", "5_", "_a", "55_1", "5"]


def test_split_fields_drops_trailing_empty_fields(spark):
    lines = ["k\t3\textra", "k", "k\t", "\t5", "a\t\t5", "", "\t\t"]
    assert _one(spark, lines, lambda c: split_fields(c, "\t")) == [
        ["k", "3", "extra"], ["k"], ["k"], ["", "5"], ["a", "", "5"], [""], []]


def test_split_lines(spark):
    texts = ["a b\r\nc\rd\n\ne", "x\n", "", "one", "\n", "a\r\n\r\nb\r"]
    assert _one(spark, texts, split_lines) == [
        ["a b", "c", "d", "", "e"], ["x"], [], ["one"], [""], ["a", "", "b"]]


def test_decode_replaces_invalid_bytes_like_python(spark):
    samples = [b"a\xffb", b"\xe2\x82", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b"ok", b"\xef\xbb\xbfhi"]
    got = _one(spark, samples, decode_utf8, "binary")
    assert got == [b.decode("utf-8", "replace") for b in samples]
    assert _one(spark, ["\ufeffhi", "hi\ufeff"], drop_byte_order_mark) == ["hi", "hi\ufeff"]
