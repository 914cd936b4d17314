"""Text rendering of numbers and records for the line-oriented outputs.

Integers are written in plain decimal.  Doubles use the JVM's ``Double.toString``
layout (``4.0``, ``0.2``, ``1.0E7``, ``9.0E-4``, ``NaN``) but with the shortest
digit string that reads back to the same double.  Spark's own double-to-string
cast is the platform ``Double.toString``, which on older JDKs sometimes prints a
digit too many (``2.82879384806159008E17``), so :func:`double_text` searches
for the shortest round-trip digits itself, with JVM expressions only.
:func:`java_double_string` states the same rule in plain Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes rendered without an exponent: [PLAIN_LOW, PLAIN_HIGH).
PLAIN_LOW = 1e-3
PLAIN_HIGH = 1e7


def java_double_string(x: float) -> str:
    """Render one double the way the JVM does, with the shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mantissa, _, exponent = repr(abs(x)).partition("e")
    int_part, _, frac_part = mantissa.partition(".")
    raw = int_part + frac_part
    leading = len(raw) - len(raw.lstrip("0"))
    digits = raw.lstrip("0").rstrip("0") or "0"
    # value = 0.<digits> * 10**point
    point = len(int_part) + (int(exponent) if exponent else 0) - leading
    if PLAIN_LOW <= abs(x) < PLAIN_HIGH:
        if point <= 0:
            text = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            text = digits + "0" * (point - len(digits)) + ".0"
        else:
            text = digits[:point] + "." + digits[point:]
    else:
        text = f"{digits[0]}.{digits[1:] or '0'}E{point - 1}"
    return sign + text


# Significant digits that always identify a double uniquely.
MAX_DIGITS = 17


def _shortest_scientific(c: Column) -> Column:
    """``d.ddde+XX`` with the fewest significant digits that still read back to ``c``."""
    precisions = F.sequence(F.lit(0), F.lit(MAX_DIGITS - 1))
    candidates = F.transform(
        precisions, lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), c)
    )
    return F.get(F.filter(candidates, lambda text: text.try_cast("double") == c), 0)


def _layout(sci: Column, c: Column) -> Column:
    """Lay out shortest scientific digits the way ``Double.toString`` does."""
    pattern = r"^(-?)([0-9])(?:[.]([0-9]*))?e([+-][0-9]+)$"
    sign = F.regexp_extract(sci, pattern, 1)
    raw = F.concat(F.regexp_extract(sci, pattern, 2), F.rtrim(F.regexp_extract(sci, pattern, 3), F.lit("0")))
    exp = F.regexp_extract(sci, pattern, 4).cast("int")

    def with_digits(digits: Column) -> Column:
        n = F.length(digits)
        int_part = F.rpad(digits.substr(F.lit(1), exp + 1), exp + 1, F.lit("0"))
        frac_part = F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0"))
        plain = F.when(exp >= 0, F.concat(int_part, F.lit("."), frac_part)).otherwise(
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        )
        rest = F.when(n > 1, digits.substr(F.lit(2), n)).otherwise(F.lit("0"))
        scientific = F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), rest, F.lit("E"), exp.cast("string"))
        magnitude = F.abs(c)
        in_plain_range = ((magnitude >= PLAIN_LOW) & (magnitude < PLAIN_HIGH)) | (c == 0)
        return F.concat(sign, F.when(in_plain_range, plain).otherwise(scientific))

    return F.get(F.transform(F.array(raw), with_digits), 0)


def double_text(c: Column | str) -> Column:
    """Column of doubles rendered as JVM-style shortest text; NULL stays NULL.

    The digits come from the shortest ``%e`` rendering that reads back to the
    same double; they are then laid out as ``Double.toString`` does: plain
    with at least one fractional digit for magnitudes in [0.001, 10^7), else
    ``d.dddE<n>``.  Intermediate values are bound once through array lambdas,
    so the expression stays small.  It is meant for aggregated rows.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.get(F.transform(F.array(_shortest_scientific(c)), lambda sci: _layout(sci, c)), 0)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == float("inf"), F.lit("Infinity"))
        .when(c == float("-inf"), F.lit("-Infinity"))
        .otherwise(text)
    )


def join_text(sep: str, *parts: Column) -> Column:
    """Concatenate parts with ``sep``; a NULL part is written as empty text.

    ``concat_ws`` alone would skip NULL parts and shift the fields after them.
    """
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
