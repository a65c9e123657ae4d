"""Text expressions. All of them are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between records of the text outputs. Words and payloads may hold
# line breaks, so a newline cannot end a record; U+001E (record separator) can.
RECORD_SEP = "\x1e"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Split on the ASCII space only, like Java's ``split(" ")``.

    Leading and inner empty tokens stay and trailing ones are dropped; '' gives
    one empty token, an all-space text none, and null gives null (no rows once
    exploded). ``rtrim`` strips only U+0020, so tabs, newlines and no-break
    spaces stay inside tokens.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def decode_utf8(data: str | Column) -> Column:
    """Bytes to text as UTF-8, each ill-formed sequence replaced by U+FFFD
    (maximal-subpart rule). A byte-order mark stays as U+FEFF; null stays null."""
    return F.make_valid_utf8(_col(data).cast("string"))


def text_or_null(c: str | Column) -> Column:
    """A value as text, with null printed as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def tap_line(names: list[str], columns: list[str | Column] | None = None) -> Column:
    """``{a =1, b=2}``: every field as ``name=value``, the first with a space
    before ``=``, nulls printed as ``null``, values neither trimmed nor escaped."""
    columns = columns or names
    parts: list[Column] = [F.lit("{")]
    for i, (name, c) in enumerate(zip(names, columns)):
        parts.append(F.lit(f"{name} =" if i == 0 else f", {name}="))
        parts.append(text_or_null(c))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def kv_line(key: str | Column, value: str | Column, sep: str = "=") -> Column:
    """``key<sep>value`` with nulls printed as ``null``."""
    return F.concat(text_or_null(key), F.lit(sep), text_or_null(value))
