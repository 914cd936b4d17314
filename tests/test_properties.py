"""Properties: splitting, lengths, ordering, numbering and audits against plain-Python statements of the rules."""

from __future__ import annotations

import math
import os
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewright.functions import double_text, java_double_string, split_fields, utf16_length, utf16_order_key
from linewright.operators import number_rows, removal_audit, sparse_keep
from linewright.plans import hotels, pairs, traffic, words
from tests.conftest import data_root

# Lines and values below are generated for these tests, many malformed on purpose.
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ALPHABET = st.sampled_from([",", ",", "a", "Z", " ", "\t", "\r", "é", "数", "😀", "Ａ", ""])
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)


def plain_split(line: str, sep: str) -> list[str]:
    """String.split on a literal one-character separator: trailing empty pieces dropped."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SLOW
@given(LINES)
def test_split_matches_plain_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields("line", ",").alias("f")).collect()}
    assert got == {i: plain_split(s, ",") for i, s in enumerate(lines)}


@SLOW
@given(LINES)
def test_utf16_length_and_order(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    rows = df.select("i", "s", utf16_length("s").alias("n")).orderBy(utf16_order_key("s"), "i").collect()
    assert all(r.n == len(r.s.encode("utf-16-be")) // 2 for r in rows)
    keys = [r.s.encode("utf-16-be") for r in rows]
    assert keys == sorted(keys)


@settings(max_examples=300, deadline=None)
@given(st.floats(allow_nan=True, allow_infinity=False))
def test_double_text_reads_back(x):
    text = java_double_string(x)
    if math.isnan(x):
        assert text == "NaN"
        return
    assert float(text) == x
    assert "." in text
    mantissa = text.split("E")[0].lstrip("-")
    if x != 0 and (abs(x) < 1e-3 or abs(x) >= 1e7):
        assert "E" in text and 1 <= abs(float(mantissa)) < 10
    else:
        assert "E" not in text


def test_double_text_known_values():
    cases = {
        4.0: "4.0",
        0.2: "0.2",
        72.0: "72.0",
        4.666666666666667: "4.666666666666667",
        1e7: "1.0E7",
        0.0009: "9.0E-4",
        0.001: "0.001",
        2.82879384806159e17: "2.82879384806159E17",
        1e23: "1.0E23",
        -0.0: "-0.0",
        -1234.5: "-1234.5",
        struct.unpack(">d", bytes.fromhex("3ff0000000000001"))[0]: "1.0000000000000002",
    }
    for value, text in cases.items():
        assert java_double_string(value) == text


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "😀", ""]), st.integers(-5, 5)), max_size=60))
def test_number_rows_is_a_stable_permutation(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int") if rows else spark.createDataFrame([], "k string, v int")
    expected = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    for parts in (1, 3):
        got = number_rows(df, ["k", "v"], partitions=parts).orderBy("pos").collect()
        assert [r.pos for r in got] == list(range(1, len(rows) + 1))
        assert [(r.k, r.v) for r in got] == expected


@SLOW
@given(LINES)
def test_audit_adds_up(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string").withColumn("fields", split_fields("line", ","))
    audit = removal_audit(df, sparse_keep("fields")).first()
    assert audit.rows_in == len(lines)
    assert audit.rows_kept + audit.rows_removed == audit.rows_in
    assert audit.rows_kept == sum(1 for s in lines if sum(p == "" for p in plain_split(s, ",")) <= 3)


def test_dedupe_is_idempotent(spark):
    rows = [(i, "f", i, None, s) for i, s in enumerate(["a", "a", "b", "", "b ", "a"])]
    df = spark.createDataFrame(rows, "line_id bigint, file string, line_no int, received_at timestamp, line string")
    once = hotels.hotel_dedupe_lines(df)
    again = hotels.hotel_dedupe_lines(once.select(F.col("first_line_id").alias("line_id"), "line"))
    assert sorted(r.line for r in once.collect()) == sorted(r.line for r in again.collect())
    assert sum(r.copies for r in once.collect()) == len(rows)


def test_results_do_not_depend_on_partition_count(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(os.path.join(data_dir, "hotel_lines.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "5", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = hotels.city_stats(lines.repartition(int(parts))).collect()
            results.append(sorted((r.seq, r.city, r.total_bookings, repr(r.avg_grade), r.total_reviews) for r in rows))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@SLOW
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True), min_size=1, max_size=50))
def test_spark_double_text_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d double")
    got = {r.i: r.t for r in df.select("i", double_text("d").alias("t")).collect()}
    for i, v in enumerate(values):
        expected = "Infinity" if v == math.inf else "-Infinity" if v == -math.inf else java_double_string(v)
        assert got[i] == expected


def test_more_jobs_do_not_depend_on_partitioning(spark):
    data_dir = os.path.join(data_root(), "sf0.001")

    def table(name, parts):
        return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).repartition(parts)

    cases = [
        ("flow_lines", traffic.flow_totals),
        ("flow_lines", traffic.flow_top_phones),
        ("hotel_lines", hotels.hotel_clean_chain_audit),
        ("hotel_lines", hotels.city_capacity_ranking),
        ("hotel_lines", hotels.province_ranking),
        ("text_lines", words.word_count),
        ("text_lines", words.top_words),
        ("pair_lines", pairs.pair_sort),
    ]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for name, job in cases:
            results = []
            for parts in (1, 7):
                spark.conf.set("spark.sql.shuffle.partitions", str(parts))
                results.append(sorted(map(repr, job(table(name, parts)).collect())))
            assert results[0] == results[1], job.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
