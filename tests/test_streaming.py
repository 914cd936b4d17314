"""Incremental jobs: stops, restarts and replayed batches give the batch result."""

from __future__ import annotations

import datetime as dt
import os

from linewright import streaming
from linewright.plans import hotels, traffic, words
from linewright.streaming import KeyedTable
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 10, 1, 8, 0, 0)
FLOW_SCHEMA = "line_id bigint, received_at timestamp, line string"
HOTEL_SCHEMA = "line_id bigint, file string, line_no int, received_at timestamp, line string"
TEXT_SCHEMA = "line_id bigint, source string, line_no int, line string"

# Every line below is made up for these tests, malformed ones on purpose.


def arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def flow_rows(start, lines, day=0):
    return [(start + i, T0 + dt.timedelta(days=day), line) for i, line in enumerate(lines)]


def test_flow_totals_stream_survives_restart(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    table_root = os.path.join(scratch_dir, "table")
    ckpt = os.path.join(scratch_dir, "ckpt")
    first = flow_rows(1, ["e\t100\tm\ti\th\tc\t1\t2\t3\t4", "e\t101\tm\ti\th\tc\t5\t-\t7\t8", "short\t100"])
    second = flow_rows(10, ["e\t100\tm\ti\th\tc\t1\t2\t3\t4", "", "e\t102\tm\ti\th\tc\t2147483647\t0\t2147483647\t0"], 1)
    third = flow_rows(20, ["e\t102\tm\ti\th\tc\t2147483647\t0\t2147483647\t0", "e\t100\tm\ti\th\tc\tx\t1\t1\t1"], 20)
    arrive(spark, first, FLOW_SCHEMA, incoming)
    table = streaming.flow_totals_stream(spark, incoming, table_root, ckpt)
    arrive(spark, second, FLOW_SCHEMA, incoming)
    arrive(spark, third, FLOW_SCHEMA, incoming)
    table = streaming.flow_totals_stream(spark, incoming, table_root, ckpt)
    got = streaming.stored_flow_totals(table)
    everything = spark.createDataFrame(first + second + third, FLOW_SCHEMA)
    assert_same_rows(got.collect(), traffic.flow_totals(everything).collect(), "flow totals")
    rejects = streaming.stored_flow_rejects(spark, table_root)
    assert_same_rows(rejects.collect(), traffic.flow_rejects(everything).collect(), "rejects")
    # A third run with nothing new changes nothing.
    table = streaming.flow_totals_stream(spark, incoming, table_root, ckpt)
    assert_same_rows(streaming.stored_flow_totals(table).collect(), got.collect(), "rerun")


def test_city_stats_incremental_late_files_change_totals(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    header = "id,x,x,province,city,x,x,star,x,rooms,x,grade,reviews,x,bookings"
    day1 = [(1, "f1", 1, T0, header), (2, "f1", 2, T0, "a,x,x,p,北京市,x,x,五星,x,1,x,4.5,10,x,100")]
    day2 = [(3, "f2", 1, T0, "b,x,x,p,上海市,x,x,五星,x,1,x,NaN,1,x,1")]
    late = [(4, "f0", 1, T0 - dt.timedelta(days=9), "c,x,x,p,北京市,x,x,四星,x,1,x,3.5,5,x,")]
    arrive(spark, day1, HOTEL_SCHEMA, incoming)
    args = (spark, incoming, os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt"))
    streaming.city_stats_incremental(*args)
    arrive(spark, day2, HOTEL_SCHEMA, incoming)
    arrive(spark, late, HOTEL_SCHEMA, incoming)
    table = streaming.city_stats_incremental(*args)
    rows = {r.city: r for r in streaming.stored_city_stats(table).collect()}
    assert rows["北京市"].total_bookings == 100 and rows["北京市"].avg_grade == 4.0 and rows["北京市"].seq == 2
    assert rows["上海市"].seq == 1 and rows["上海市"].avg_grade != rows["上海市"].avg_grade
    batch = hotels.city_stats(spark.createDataFrame(day1 + day2 + late, HOTEL_SCHEMA))
    assert sorted(r.asDict()["total_reviews"] for r in batch.collect()) == sorted(r.total_reviews for r in rows.values())


def test_word_and_dedupe_streams_match_batch(spark, scratch_dir):
    text_in = os.path.join(scratch_dir, "text")
    lines = ["a b  a", "", "   ", "😀 b\t", "A a"]
    for i, line in enumerate(lines):
        arrive(spark, [(i, "s", i + 1, line)], TEXT_SCHEMA, text_in)
    table = streaming.word_count_stream(
        spark, text_in, os.path.join(scratch_dir, "wt"), os.path.join(scratch_dir, "wc"), max_files_per_trigger=2
    )
    everything = spark.createDataFrame([(i, "s", i + 1, line) for i, line in enumerate(lines)], TEXT_SCHEMA)
    assert_same_rows(streaming.stored_word_count(table).collect(), words.word_count(everything).collect(), "words")

    hotel_in = os.path.join(scratch_dir, "hotels")
    rows = [(i, "f", i, T0, text) for i, text in enumerate(["x,1", "x,1", "", "x,1 ", "x,1"])]
    for row in rows:
        arrive(spark, [row], HOTEL_SCHEMA, hotel_in)
    table = streaming.hotel_dedupe_stream(
        spark, hotel_in, os.path.join(scratch_dir, "ht"), os.path.join(scratch_dir, "hc"), max_files_per_trigger=2
    )
    expected = hotels.hotel_dedupe_lines(spark.createDataFrame(rows, HOTEL_SCHEMA))
    assert_same_rows(streaming.stored_hotel_dedupe(table).collect(), expected.collect(), "dedupe")


def test_replayed_batch_replaces_itself(spark, scratch_dir):
    table = KeyedTable(spark, os.path.join(scratch_dir, "t"), ["k"])
    batches = [[("a", 1), ("b", 2)], [("a", 5), ("c", 1)], [("c", 4)]]
    for batch_id in (0, 1, 1, 2):
        table.store(spark.createDataFrame(batches[batch_id], "k string, n bigint"), batch_id)
    assert sorted(map(tuple, table.read().collect())) == [("a", 5), ("b", 2), ("c", 4)]
    assert len([name for name in os.listdir(table.root) if name.startswith("batch_id=")]) == 3


def test_continuous_run_keeps_the_table_current(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    lines = ["a b", "b"]
    arrive(spark, [(0, "s", 1, lines[0])], TEXT_SCHEMA, incoming)
    table = streaming.word_count_stream(
        spark, incoming, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"), processing_time="1 second"
    )
    running = [q for q in spark.streams.active]
    assert running
    try:
        for q in running:
            q.processAllAvailable()
        arrive(spark, [(1, "s", 2, lines[1])], TEXT_SCHEMA, incoming)
        for q in running:
            q.processAllAvailable()
        got = {r.word: r.n for r in streaming.stored_word_count(table).collect()}
        assert got == {"a": 1, "b": 2}
    finally:
        for q in running:
            q.stop()


def test_readers_before_anything_arrives(spark, scratch_dir):
    root = os.path.join(scratch_dir, "nothing")
    assert streaming.stored_flow_totals(KeyedTable(spark, f"{root}/totals", ["phone"])).count() == 0
    assert streaming.stored_flow_rejects(spark, root).columns == ["line_id", "line"]
    assert streaming.stored_city_stats(KeyedTable(spark, f"{root}/city", ["city"])).columns == [
        "seq", "city", "total_bookings", "avg_grade", "total_reviews"
    ]
    assert streaming.stored_word_count(KeyedTable(spark, f"{root}/w", ["word"])).count() == 0
    assert streaming.stored_hotel_dedupe(KeyedTable(spark, f"{root}/h", ["line"])).count() == 0


def test_stream_starts_before_any_file_lands(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "landing")
    os.makedirs(incoming)
    args = (spark, incoming, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"))
    assert streaming.stored_word_count(streaming.word_count_stream(*args)).count() == 0
    arrive(spark, [(0, "s", 1, "a a")], TEXT_SCHEMA, incoming)
    got = {r.word: r.n for r in streaming.stored_word_count(streaming.word_count_stream(*args)).collect()}
    assert got == {"a": 2}
