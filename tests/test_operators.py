"""The generic operators on small tables built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from linewright.functions import field, split_fields
from linewright.operators import (
    dedupe_rows,
    drop_header_rows,
    extremes,
    fill_missing,
    keep_allowed,
    keep_below,
    length_bucket,
    rank_descending,
    removal_audit,
    sort_rows,
    spotlight,
    summarize,
    top_k,
    validation_audit,
)

# The rows and lines below are made up for these tests, some malformed on purpose.


def test_fill_missing_keeps_nan(spark):
    df = spark.createDataFrame([(1, None, None), (2, float("nan"), 3)], "id int, g double, n int")
    got = {r.id: (r.g, r.n) for r in fill_missing(df, {"g": 0.0, "n": 0}).collect()}
    assert got[1] == (0.0, 0) and math.isnan(got[2][0]) and got[2][1] == 3


def test_keep_below_has_no_lower_bound_and_drops_nan(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 4.99, 5.0, 5.5, float("nan"), None]], "g double")
    assert sorted(r.g for r in keep_below(df, "g", 5).collect()) == [-1.0, 4.99]
    assert sorted(r.g for r in keep_below(df, "g", 5, inclusive=True).collect()) == [-1.0, 4.99, 5.0]


def test_header_and_allowed_rules_treat_absent_fields(spark):
    df = spark.createDataFrame([("a,b",), ("x,grade",), ("",)], "line string").withColumn("f", split_fields("line", ","))
    assert sorted(r.line for r in drop_header_rows(df, field("f", 1), "grade").collect()) == ["", "a,b"]
    assert [r.line for r in keep_allowed(df, field("f", 1), ["b"]).collect()] == ["a,b"]


def test_dedupe_and_audits(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "a")], "id long, line string")
    distinct = dedupe_rows(df, ["line"], first_id="id")
    assert {r.line: (r.copies, r.first_id) for r in distinct.collect()} == {"a": (3, 1), "b": (1, 3)}
    audit = validation_audit(distinct, {"is_a": F.col("line") == "a"}).first().asDict()
    assert audit == {"is_a": 1, "duplicates": 2}
    removal = removal_audit(df, F.col("line") == "b").first().asDict()
    assert removal == {"rows_in": 4, "rows_kept": 1, "rows_removed": 3}
    empty = removal_audit(df.limit(0), F.col("line") == "b").first().asDict()
    assert empty == {"rows_in": 0, "rows_kept": 0, "rows_removed": 0}


def test_summarize_extremes_and_spotlight(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", float("nan")), ("y", 3.0), ("z", -2.0)], "k string, v double")
    sums = summarize(df.filter(~F.isnan("v")), ["k"], {"total": F.sum("v")})
    assert {r.k: r.total for r in sums.collect()} == {"x": 1.0, "y": 3.0, "z": -2.0}
    ext = extremes(df, ["v"]).first()
    assert (ext.max_v, ext.min_v) == (3.0, -2.0)
    seeded = extremes(df, ["v"], {"v": (10.0, 0.0)}).first()
    assert (seeded.max_v, seeded.min_v) == (10.0, -2.0)
    spot = spotlight(sums, "k", ["z", "q", "x"]).orderBy("pos").collect()
    assert [(r.pos, r.k) for r in spot] == [(1, "z"), (3, "x")]


def test_orderings(spark):
    df = spark.createDataFrame([("b", 2), ("a", None), ("c", 2), ("d", 5)], "k string, v int")
    assert [r.k for r in sort_rows(df, ["k"]).collect()] == ["a", "b", "c", "d"]
    ranked = rank_descending(df, "v", ["k"]).orderBy("pos").collect()
    assert [(r.pos, r.k) for r in ranked] == [(1, "d"), (2, "b"), (3, "c"), (4, "a")]
    top = top_k(df, [F.col("v").desc_nulls_last(), F.col("k")], 2).orderBy("pos").collect()
    assert [(r.pos, r.k) for r in top] == [(1, "d"), (2, "b")]


def test_length_bucket_counts_utf16_units(spark):
    df = spark.createDataFrame([(w,) for w in ["abcd", "abcde", "😀😀😀", "😀😀", "数据数据数"]], "w string")
    got = {r.w: r.b for r in df.select("w", length_bucket("w").alias("b")).collect()}
    assert got == {"abcd": 1, "abcde": 0, "😀😀😀": 0, "😀😀": 1, "数据数据数": 0}
