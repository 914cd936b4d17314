"""Inputs at the edges: old files, extreme numbers, other time zones, failed runs and foreign checkpoints."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest

from linewright import session, streaming
from linewright.plans import batch, hotels, traffic
from linewright.sources import read_delimited, with_fields
from tests.conftest import data_root

LINE = "{}\t100\tm\ti\th\tc\t1\t2\t3\t4"
T0 = dt.datetime(2026, 10, 1, 20, 0, tzinfo=dt.timezone.utc)


def flows(spark, times, received=T0):
    return spark.createDataFrame(
        [(i, received, LINE.format(t)) for i, t in enumerate(times)], "line_id bigint, received_at timestamp, line string"
    )


def test_streams_read_old_files(spark, scratch_dir):
    incoming, table, checkpoint = (os.path.join(scratch_dir, n) for n in ("incoming", "table", "checkpoint"))
    flows(spark, ["1"]).coalesce(1).write.parquet(incoming)
    streaming.flow_totals_stream(spark, incoming, table, checkpoint)
    before = set(os.listdir(incoming))
    flows(spark, ["2", "3"]).coalesce(1).write.mode("append").parquet(incoming)
    month_ago = time.time() - 30 * 86400
    for name in set(os.listdir(incoming)) - before:
        os.utime(os.path.join(incoming, name), (month_ago, month_ago))
    totals = streaming.flow_totals_stream(spark, incoming, table, checkpoint)
    assert streaming.stored_flow_totals(totals).first().up_flow == 3
    with pytest.raises(Exception, match="written from another checkpoint"):
        streaming.flow_totals_stream(spark, incoming, table, os.path.join(scratch_dir, "other"))


def test_extreme_event_times(spark):
    got = traffic.flow_records(flows(spark, ["32503680000000", "-9223372036854775808", "9223372036854775807"]))
    assert [r[0] for r in got.orderBy("line_id").selectExpr("year(event_time)").collect()] == [3000, None, None]


def test_long_grades_count_in_the_mean(spark):
    lines = [f"a,x,x,p,c,x,x,s,x,1,x,{g},1,x,1" for g in ("1" + "0" * 30, "0.00000000000005", "4")]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    assert hotels.city_stats(frame).first().avg_grade == pytest.approx(1e30 / 3)
    assert hotels.city_stats(frame.filter("line_id = 1")).first().avg_grade == 5e-14


def test_results_do_not_depend_on_the_time_zone(spark, monkeypatch, scratch_dir):
    frame = flows(spark, ["1790000000000"])
    lines = spark.createDataFrame([(1, "f", 1, T0, "a,b")], "line_id bigint, file string, line_no int, received_at timestamp, line string")
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert [str(r.arrival_day) for r in traffic.flow_arrival_delays(frame).collect()] == ["2026-10-01"]
        assert [str(r.event_day) for r in traffic.flow_category_days(frame).collect()] == ["2026-09-21"]
        assert batch.arrival_window(lines, dt.datetime(2026, 10, 1, 20), dt.datetime(2026, 10, 1, 21)).count() == 1
        assert batch.arrival_window(lines, None, dt.datetime(2026, 10, 1, 20)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        monkeypatch.undo()
        time.tzset()


def test_batch_runs_can_be_repeated_after_a_failure(spark, scratch_dir):
    out = os.path.join(scratch_dir, "run")
    with pytest.raises(Exception):
        batch.run_word_batch(spark.range(1).selectExpr("cast(raise_error('broken input') as string) as line"), out)
    texts = spark.createDataFrame([("a\rb c",), ("d\x0be",)], "line string")
    manifest = {r.output: r.rows for r in batch.run_word_batch(texts, out).collect()}
    assert (manifest["bucket_0"], manifest["bucket_1"]) == (0, 3)
    with pytest.raises(FileExistsError):
        batch.run_word_batch(texts, out)


def test_both_number_modes_agree(spark):
    lines = spark.createDataFrame([("12;x",), (" 12;x",)], "line string")
    layout = {"n": (0, "int")}
    assert [r.n for r in read_delimited(lines, ";", layout).collect()] == [12, None]
    assert [r.n for r in read_delimited(lines.limit(1), ";", layout, on_error="fail").collect()] == [12]
    with pytest.raises(Exception, match="not a valid int"):
        read_delimited(lines, ";", layout, on_error="fail").collect()


def test_fields_of_another_separator_are_split_again(spark):
    lines = spark.createDataFrame([("a;b,c",)], "line string")
    assert with_fields(with_fields(lines, ","), ";").first().fields == ["a", "b,c"]


def test_session_leaves_cluster_settings_alone(monkeypatch):
    given = {}

    class Builder:
        def appName(self, name):
            return self

        def master(self, value):
            given["master"] = value
            return self

        def config(self, key, value):
            given[key] = value
            return self

        def getOrCreate(self):
            return given

    monkeypatch.setattr(session.SparkSession, "builder", Builder())
    assert not {"master", "spark.sql.shuffle.partitions"} & set(session.build_session())
    assert session.build_session("local[2]", shuffle_partitions=3)["master"] == "local[2]"


def test_a_total_beyond_64_bits_touches_no_other_phone(spark):
    line = lambda phone, up: f"1788000000000\t{phone}\tm\ti\th\tc\t{up}\t1\t{up}\t1\t200"
    lines = spark.createDataFrame([(i, text) for i, text in enumerate([line(1, 2**63 - 1), line(1, 1), line(2, 5), line(2, 6)])], "line_id bigint, line string")
    totals = {r.phone: r for r in traffic.flow_totals(lines).collect()}
    assert (totals["1"].up_flow, totals["1"].down_flow, totals["2"].up_flow) == (None, 2, 11)
    assert {r.phone: r.total_bytes for r in traffic.flow_top_phones(lines).collect()}["2"] == 13
    assert {r.phone: r.total_bytes for r in traffic.flow_sessions(lines).collect()} == {"1": None, "2": 13}
    assert traffic.flow_category_days(lines).count() == 1


def test_a_hotel_total_beyond_64_bits_touches_no_other_city(spark):
    line = lambda city, n: f"h,x,x,p,{city},x,x,五星,x,{n},x,4.5,{n},x,{n}"
    lines = spark.createDataFrame([(line("a", 2**63 - 1),), (line("a", 1),), (line("b", 5),)], "line string")
    assert {r.city: r.total_bookings for r in hotels.city_stats(lines).collect()} == {"a": None, "b": 5}
    assert {r.city: r.total_rooms for r in hotels.city_capacity(lines).collect()} == {"a": None, "b": 5}
    places = hotels.place_totals(hotels.records(lines))
    assert {r.city: r.total_reviews for r in hotels.cities_of(places).collect()} == {"a": None, "b": 5}
    assert hotels.provinces_of(places).first().reject_index is None


def test_all_days_equal_single_windows(spark, scratch_dir):
    """Each day's folder holds what a run over that day alone writes."""
    sample = spark.read.parquet(f"{data_root()}/sf0.001/hotel_lines.parquet")
    report = batch.run_hotel_days(sample, f"{scratch_dir}/days").orderBy("arrival_day").collect()
    assert sum(r.rows_in for r in report) == sample.count()
    day = max(report, key=lambda r: r.clean_lines).arrival_day
    start = dt.datetime.combine(day, dt.time())
    batch.run_hotel_batch(sample, f"{scratch_dir}/one", start, start + dt.timedelta(days=1))
    for output in ("drop_sparse", "require_fields", "validate", "clean_chain", "city_stats", "city_capacity", "city_capacity_ranking", "province_index", "province_ranking", "clean_city_stats", "clean_capacity_ranking"):
        text = lambda folder: "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{folder}/part-*")))
        assert text(f"{scratch_dir}/days/{output}/arrival_day={day}") == text(f"{scratch_dir}/one/{output}"), output
    for output in ("sparse_audit", "required_audit", "validation_audit", "clean_chain_audit", "city_extremes"):
        same = [spark.read.json(f).first().asDict() for f in (f"{scratch_dir}/days/{output}/arrival_day={day}", f"{scratch_dir}/one/{output}")]
        assert same[0] == same[1], output
    with pytest.raises(FileExistsError):
        batch.run_hotel_days(sample, f"{scratch_dir}/days")
