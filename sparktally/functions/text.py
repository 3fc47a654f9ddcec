"""Column expressions for decoding file contents and cutting them into lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line endings recognised when a file is read as lines: CRLF, lone CR, LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid byte subpart with U+FFFD.

    A leading byte-order mark is kept as a character.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def drop_byte_order_mark(c: Column | str) -> Column:
    """Remove one leading U+FEFF."""
    s = _col(c)
    return F.when(s.startswith(BYTE_ORDER_MARK), F.substring(s, 2, 2147483647)).otherwise(s)


def split_lines(c: Column | str) -> Column:
    """Cut text into lines at LF, CRLF or a lone CR.

    Line endings are not part of the lines, a final line ending does not
    start another line, and empty text has no lines.
    """
    s = _col(c)
    parts = F.split(s, LINE_BREAK_PATTERN, -1)
    ends_with_break = s.endswith("\n") | s.endswith("\r")
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )
