"""Column expressions that turn a delimited text line into fields.

A record is read by position: the line is split on one separator character and
field ``i`` is the ``i``-th piece, 0-based.  Splitting follows the classic
``String.split`` rule of JVM line-oriented jobs: trailing empty pieces are
dropped, so ``"a,b,,"`` has two fields, ``",,,"`` has none, and the empty line
has exactly one (empty) field.  A field past the end is *absent*; most rules
treat absent and empty alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns for numbers written as plain decimal ASCII.  \z is the
# absolute end: a JVM "$" would also accept a trailing line terminator ("12\r").
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimals that a decimal(38,12) holds exactly.
SHORT_DECIMAL_PATTERN = r"^[+-]?[0-9]{1,20}(\.[0-9]{1,12})?\z"
NAN_TEXT = "NaN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` on the single character ``sep``, dropping trailing empty pieces.

    The trailing separators are trimmed first, so the split never produces the
    trailing empties; a line made only of separators becomes an empty array,
    while the empty line keeps its one empty field.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    line = _col(line)
    stripped = F.rtrim(line, F.lit(sep))
    pattern = re.escape(sep) if sep in r".$|()[]{}^?*+\\" else sep
    pieces = F.split(stripped, pattern, -1)
    only_separators = (F.length(stripped) == 0) & (F.length(line) > 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(pieces)


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` of a split line, NULL when absent."""
    return F.get(_col(fields), i)


def field_text(fields: Column | str, i: int) -> Column:
    """Field ``i`` with an absent field read as the empty string."""
    return F.coalesce(field(fields, i), F.lit(""))


def empty_to_null(c: Column) -> Column:
    """NULL for an empty or absent text value, the text otherwise."""
    return F.when(F.length(c) > 0, c)


def count_empty(fields: Column | str) -> Column:
    """Number of zero-length fields in a split line."""
    return F.size(F.filter(_col(fields), lambda x: F.length(x) == 0))


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of white space."""
    return ~_col(line).rlike(r"\S")


def is_integer_text(c: Column) -> Column:
    """True when the text is decimal ASCII digits with an optional sign."""
    return F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False))


def parse_integer(c: Column, type_name: str = "bigint") -> Column:
    """The integer a text holds, or NULL when it is not decimal ASCII or out of range.

    Spark's own cast would also accept surrounding spaces; the pattern check
    keeps only plain digits with an optional sign, leading zeros allowed.
    """
    return F.when(is_integer_text(c), c.try_cast(type_name))


def parse_grade(c: Column) -> Column:
    """A rating as a double: an integer, a decimal fraction, or exactly ``NaN``.

    Any other text, and the empty string, gives NULL (a missing value).
    """
    return (
        F.when(c == NAN_TEXT, F.lit(float("nan")))
        .when(F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False)), c.try_cast("double"))
    )


def grade_decimal(c: Column, scale: int = 12) -> Column:
    """A rating's exact decimal value, for sums that do not depend on row order.

    NULL for ``NaN``, for anything :func:`parse_grade` treats as missing, and for
    numbers with more than 20 digits before or 12 after the point.
    """
    ok = F.coalesce(c.rlike(SHORT_DECIMAL_PATTERN), F.lit(False))
    return F.when(ok, c.try_cast(f"decimal(38,{scale})"))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts two."""
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16BE")), 1).cast("int")


def utf16_order_key(c: Column | str) -> Column:
    """A binary key whose byte order equals comparing UTF-16 code units as unsigned numbers."""
    return F.encode(_col(c), "UTF-16BE")
