"""Exact duplicates by most-significant-digit radix partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.llm.common import Scratch, ascii_lower

FIRST_DIGIT = 64
GROWTH = 4
# Buckets of first digits that more than one text has: at most this many 8-byte numbers are sent to every executor.
SHARED_BUCKETS = 1 << 20


def _shared(scratch: Scratch, rows: DataFrame, key: list[str]) -> DataFrame:
    """The groups with more than one row: largest id and number of rows."""
    groups = rows.groupBy(*key).agg(F.max("_id").alias("_group"), F.count(F.lit(1)).alias("_n"))
    return scratch.store(groups.filter("_n > 1"))


def _settled(rows: DataFrame) -> DataFrame:
    return rows.select("_id", "_also", F.coalesce("_group", "_id").alias("_group"), F.coalesce("_n", F.lit(1)).cast("bigint").alias("_n"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group equal texts (A-Z lower-cased, null as empty) and name the row of each group that stays.

    Texts are split like the keys of a radix sort, most significant digit first:
    the first digit is the length and 64 bytes, later ones are the next 256,
    1,024, ... bytes.  After each digit a group that has one member, or whose
    texts have ended, is finished; only the others go on, with the bytes not yet
    compared.  Equality rests on the bytes themselves, not on a digest.  Groups are
    counted with partial aggregates, so a text repeated in a third of all rows
    costs each task one row; the longest texts of a group decide the number of
    rounds, which grows with the logarithm of their length.

    Returns id_col, keep_id (the largest id of the group), group_size and the
    ``extra`` columns (expressions over ``docs``), one row per input row.  A row whose id is null is returned in a group of its own with
    no keep_id.  Rows repeated with the same id count as copies of each other.
    """
    scratch = Scratch(docs.sparkSession)
    extra = extra or {}
    also = F.struct(*(column.alias(name) for name, column in extra.items())) if extra else F.lit(None).cast("int")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Lower-casing A-Z changes no length, and the first 64 characters hold the first 64 bytes.
    opening = F.substring(ascii_lower(F.substring(text, 1, FIRST_DIGIT)).cast("binary"), 1, FIRST_DIGIT)
    rows = docs.select(
        F.col(id_col).alias("_id"), text.alias("_text"), also.alias("_also"), F.octet_length(text).alias("_length"), opening.alias("_digit")
    )
    named = rows.filter("_id is not null")
    keys = scratch.store(named.drop("_text"))
    first = ["_length", "_digit"]
    groups = _shared(scratch, keys, first)
    grouped = keys.join(groups, first, "left")
    settled = F.col("_n").isNull() | (F.col("_length") <= FIRST_DIGIT)
    done = [_settled(grouped.filter(settled))]

    # Only texts that share length and beginning with another one go on; most others are left out before the shuffle.
    open_groups = groups.filter(F.col("_length") > FIRST_DIGIT)
    bucket = F.pmod(F.xxhash64(*first), F.lit(SHARED_BUCKETS)).alias("_bucket")
    buckets = F.broadcast(open_groups.select(bucket).distinct())
    at, width = FIRST_DIGIT, FIRST_DIGIT * GROWTH
    state = scratch.store(
        named.withColumn("_bucket", bucket)
        .join(buckets, "_bucket", "left_semi")
        .join(open_groups, first)
        .withColumn("_rest", F.substr(ascii_lower(F.col("_text")).cast("binary"), F.lit(at + 1)))
        .select("_id", "_also", "_group", "_length", "_rest")
    )
    while not state.isEmpty():
        unsettled = state.withColumn("_digit", F.substring("_rest", 1, width)).withColumnRenamed("_group", "_of")
        groups = _shared(scratch, unsettled, ["_of", "_digit"])
        at += width
        split = scratch.store(
            unsettled.join(groups, ["_of", "_digit"], "left")
            .select(
                "_id",
                "_also",
                "_group",
                "_n",
                "_length",
                F.when(F.col("_n").isNotNull() & (F.col("_length") > at), F.expr(f"substring(_rest, {width + 1})")).alias("_rest"),
            )
        )
        done.append(_settled(split.filter("_rest is null")))
        state = split.filter("_rest is not null").drop("_n")
        width *= GROWTH

    unnamed = rows.filter("_id is null").select("_id", "_also", F.col("_id").alias("_group"), F.lit(1).cast("bigint").alias("_n"))
    return reduce(DataFrame.unionByName, [*done, unnamed]).select(
        F.col("_id").alias(id_col),
        F.col("_group").alias("keep_id"),
        F.col("_n").alias("group_size"),
        *(F.col("_also")[name].alias(name) for name in extra),
    )
