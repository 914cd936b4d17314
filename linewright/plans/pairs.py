"""Pair jobs: sort (key, number) pairs and set aside lines without a valid number.

Input is the raw ``pair_lines`` table: ``first<TAB>second`` with optional
further fields.  A line is valid when its field 1 is a 32-bit integer written
as decimal ASCII with an optional sign (leading zeros allowed).  Keys are
ordered by UTF-16 code units, compared as unsigned numbers; this differs from
Spark's UTF-8 byte order only between characters above U+FFFF and
U+E000-U+FFFF, so the sort runs on the UTF-16 encoding of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.functions import field, parse_integer, utf16_order_key
from linewright.operators import number_rows
from linewright.sources import with_fields, write_delimited

SEP = "\t"
FIRST = 0
SECOND = 1


def _parsed(pair_lines: DataFrame) -> DataFrame:
    f = F.col("fields")
    return with_fields(pair_lines, SEP).select(
        "line_id", "line", field(f, FIRST).alias("first"), parse_integer(field(f, SECOND), "int").alias("second")
    )


def pairs(pair_lines: DataFrame) -> DataFrame:
    """line_id, first, second for every valid line; repeats stay, later fields are ignored."""
    return _parsed(pair_lines).filter(F.col("second").isNotNull()).select("line_id", "first", "second")


def pair_rejects(pair_lines: DataFrame) -> DataFrame:
    """line_id, line of every line without a valid 32-bit integer in field 1."""
    return _parsed(pair_lines).filter(F.col("second").isNull()).select("line_id", "line")


def pair_sort(pair_lines: DataFrame) -> DataFrame:
    """pos, first, second: valid pairs numbered by key (UTF-16 order), then number.

    Equal pairs are interchangeable; ordering them by line_id as well lets the
    range partitioner split a pair that repeats across a large share of the
    lines instead of sending all its copies to one task.
    """
    keyed = pairs(pair_lines).withColumn("_key", utf16_order_key("first"))
    return number_rows(keyed, ["_key", "second", "line_id"]).select("pos", "first", "second")


def write_pairs(pair_lines: DataFrame, path: str) -> None:
    """Write the valid pairs as ``first<TAB>second`` lines, sorted once; fails if ``path`` exists."""
    order = [utf16_order_key("first"), "second", "line_id"]
    write_delimited(pairs(pair_lines), path, ["first", "second"], SEP, order_by=order)
