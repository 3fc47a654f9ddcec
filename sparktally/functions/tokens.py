"""Column expressions for tokenizing text lines and parsing integer fields.

Every function here builds a Catalyst expression from built-in Spark SQL
functions, so it runs inside whole-stage code generation on the executors and
never calls back into Python.

Tokenizing follows one rule throughout the library: a line is cut at every
single space character (U+0020).  Empty tokens produced by leading or
repeated spaces are kept, trailing empty tokens are dropped, an empty line
gives one empty token and a line made only of spaces gives no token.  Tabs,
other white space, case and punctuation stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict signed decimal: optional sign, then one or more ASCII digits.
# \A and \z anchor the whole string (Java's $ would accept a final newline).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Spark type names accepted by parse_integer.
_INTEGER_TYPES = {"int": "INT", "bigint": "BIGINT", "long": "BIGINT"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rtrim_spaces(s: Column) -> Column:
    # Spark's one-argument rtrim removes only U+0020.
    return F.rtrim(s)


def split_tokens(c: Column | str) -> Column:
    """Split a line into its tokens by the single-space rule.

    Returns ``ARRAY<STRING>``; NULL for a NULL line.
    """
    s = _col(c)
    trimmed = _rtrim_spaces(s)
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def has_tokens(c: Column | str) -> Column:
    """True when the line has at least one token (it is not NULL and not made only of spaces)."""
    s = _col(c)
    return s.isNotNull() & ((s == "") | (_rtrim_spaces(s) != ""))


def is_blank_line(c: Column | str) -> Column:
    """True for a non-empty line made only of U+0020 spaces: such a line has no first token."""
    s = _col(c)
    return (s != "") & (_rtrim_spaces(s) == "")


def first_token(c: Column | str) -> Column:
    """The text before the first space, or the whole line when it has none.

    An empty line or a line starting with a space gives the empty string.
    Callers drop lines made only of spaces with :func:`has_tokens` first,
    since those have no first token.
    """
    return F.substring_index(_col(c), " ", 1)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def parse_integer(c: Column | str, dtype: str = "bigint", strict: bool = True) -> Column:
    """Convert strict signed decimal text to ``INT`` or ``BIGINT``.

    Leading zeros and a ``+`` sign are accepted.  White space, decimal points,
    exponents, non-ASCII digits and out-of-range values are not.  With
    ``strict`` the task fails on such input (as a malformed record fails a
    batch job); otherwise the result is NULL.  NULL input gives NULL.
    """
    target = _INTEGER_TYPES[dtype.lower()]
    s = _col(c)
    value = F.when(is_integer_text(s), s.try_cast(target))
    if not strict:
        return value
    return F.when(s.isNull(), F.lit(None).cast(target)).otherwise(
        F.when(
            value.isNull(),
            F.raise_error(F.concat(F.lit(f"not a valid {target} value: "), s)),
        ).otherwise(value)
    )


def integer_problem(c: Column | str, dtype: str = "bigint") -> Column:
    """Why a token is not a valid integer, or NULL when it is valid or missing.

    ``empty_token`` for an empty token, ``out_of_range`` for well-formed
    digits that do not fit the type, ``not_integer`` for anything else.
    """
    target = _INTEGER_TYPES[dtype.lower()]
    s = _col(c)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "", F.lit("empty_token"))
        .when(~is_integer_text(s), F.lit("not_integer"))
        .when(s.try_cast(target).isNull(), F.lit("out_of_range"))
    )


def first_integer_problem(tokens: Column | str, dtype: str = "bigint") -> Column:
    """The problem of the first invalid token of an array, or NULL when all are valid."""
    problems = F.transform(_col(tokens), lambda t: integer_problem(t, dtype))
    return F.get(F.filter(problems, lambda p: p.isNotNull()), 0)


def format_pair(a: Column | str, b: Column | str) -> Column:
    """Render an integer pair as ``a->b`` in plain decimal."""
    return F.concat_ws("->", _col(a).cast("string"), _col(b).cast("string"))


def unsalt_key(c: Column | str) -> Column:
    """Keep the text before the first underscore of a stored key.

    This is the blunt rule of a two-stage count that appends ``_<salt>`` to
    keys: every key is cut, so ``user_a`` becomes ``user``, and a key made
    only of underscores becomes the empty string.
    """
    return F.substring_index(_col(c), "_", 1)


def unsalt_hot_key(c: Column | str, hot_keys: list[str]) -> Column:
    """Remove a trailing ``_<digits>`` only where the rest is one of ``hot_keys``.

    ``5_7`` becomes ``5`` for hot key ``5``; ``user_a``, ``5_`` and ``55_1``
    stay whole.
    """
    s = _col(c)
    base = F.regexp_extract(s, r"\A(.*)_[0-9]+\z", 1)
    salted = s.rlike(r"_[0-9]+\z") & base.isin(list(hot_keys))
    return F.when(salted, base).otherwise(s)


def split_fields(c: Column | str, sep: str = "\t") -> Column:
    """Split a stored record at ``sep``, dropping trailing empty fields.

    An empty line gives one empty field; a line made only of separators
    gives none.  ``sep`` is a single literal character.
    """
    s = _col(c)
    trimmed = _rtrim_char(s, sep)
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _regex_quote(sep), -1))
    )


def _rtrim_char(s: Column, ch: str) -> Column:
    return F.rtrim(s, F.lit(ch))


def _regex_quote(ch: str) -> str:
    return "\\Q" + ch + "\\E"
