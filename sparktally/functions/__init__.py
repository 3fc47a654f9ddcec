"""Column expressions: tokenizing, strict integer parsing, key salting and text decoding."""

from sparktally.functions.text import decode_utf8, drop_byte_order_mark, split_lines
from sparktally.functions.tokens import (
    INTEGER_PATTERN,
    first_integer_problem,
    first_token,
    format_pair,
    has_tokens,
    integer_problem,
    is_blank_line,
    is_integer_text,
    parse_integer,
    split_fields,
    split_tokens,
    unsalt_hot_key,
    unsalt_key,
)

__all__ = [
    "INTEGER_PATTERN",
    "decode_utf8",
    "drop_byte_order_mark",
    "first_integer_problem",
    "first_token",
    "format_pair",
    "has_tokens",
    "integer_problem",
    "is_blank_line",
    "is_integer_text",
    "parse_integer",
    "split_fields",
    "split_lines",
    "split_tokens",
    "unsalt_hot_key",
    "unsalt_key",
]
