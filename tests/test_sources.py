"""Text sources and sinks: round trips, positions, malformed numbers, and refusing to overwrite."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linewright.plans import hotels
from linewright.sources import read_delimited, read_line_files, read_lines, write_delimited, write_lines

LAYOUT = {"name": (0, "string"), "count": (1, "int"), "score": (2, "double"), "note": (4, "string")}

# Every line below is made up for these tests, malformed ones on purpose.


def test_delimited_round_trip(spark, scratch_dir):
    rows = [("a", 1, 2.5, "x"), ("b", None, None, None), ("", -7, 4.0, "tail"), ("é😀", 2147483647, float("nan"), "")]
    df = spark.createDataFrame(rows, "name string, count int, score double, note string")
    path = os.path.join(scratch_dir, "out")
    write_delimited(df, path, ["name", "count", "score", F.lit(""), "note"], sep="\t", order_by=["count"])
    lines = read_lines(spark, path)
    back = read_delimited(lines, "\t", LAYOUT, keep_fields=False)
    got = {r["name"]: (r["count"], repr(r["score"]), r["note"]) for r in back.collect()}
    assert got == {n or None: (c, repr(s), t or None) for n, c, s, t in rows}


def test_read_lines_keeps_blank_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "text")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("a,b,,\n\n,,,\n   \n")
    lines = read_lines(spark, path)
    split = read_delimited(lines, ",", {"first": (0, "string"), "second": (1, "string")})
    got = sorted((r.line, list(r.fields)) for r in split.collect())
    assert got == sorted([("a,b,,", ["a", "b"]), ("", [""]), (",,,", []), ("   ", ["   "])])


def test_malformed_numbers(spark):
    lines = spark.createDataFrame([("x\t12",), ("y\t 3",), ("z\t1.5",), ("w\t９",)], "line string")
    tolerant = read_delimited(lines, "\t", {"k": (0, "string"), "v": (1, "int")})
    assert {r.k: r.v for r in tolerant.collect()} == {"x": 12, "y": None, "z": None, "w": None}
    strict = read_delimited(lines.filter(F.col("line").startswith("z")), "\t", {"v": (1, "int")}, on_error="fail")
    with pytest.raises(Exception):
        strict.collect()


def test_writers_refuse_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([("a",)], "text string")
    path = os.path.join(scratch_dir, "once")
    write_lines(df, path)
    with pytest.raises(Exception):
        write_lines(df, path)


def test_raw_text_files_feed_the_jobs(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,x,x,province,city,x,x,star,x,rooms,x,grade,reviews,x,bookings\n")
        fh.write("a,x,x,p,北京市,x,x,五星,x,10,x,4.5,2,x,7\n\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("b,x,x,p,北京市,x,x,五星,x,5,x,3.5,1,x,3\n")
    lines = read_line_files(spark, folder)
    rows = lines.collect()
    assert len(rows) == 4 and len({r.line_id for r in rows}) == 4
    assert {os.path.basename(r.file) for r in rows} == {"a.csv", "b.csv"} and all(r.received_at for r in rows)
    stats = hotels.city_stats(lines).first()
    assert (stats.city, stats.total_bookings, stats.avg_grade, stats.total_reviews) == ("北京市", 10, 4.0, 3)
