"""Small hand-built inputs with results worked out by hand, including the written text outputs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from linewright.plans import batch, hotels, pairs, traffic, words

T0 = dt.datetime(2026, 10, 1, 8, 0, 0)

# Every line below is made up for these tests, malformed ones on purpose.


def hotel_df(spark, lines):
    rows = [(1000 + i, "exports/a.csv", i + 1, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no int, received_at timestamp, line string")


def text_df(spark, lines):
    rows = [(3000 + i, "corpus/a.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source string, line_no int, line string")


def flow_df(spark, lines):
    rows = [(2000 + i, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")


def pair_df(spark, lines):
    return spark.createDataFrame([(5000 + i, line) for i, line in enumerate(lines)], "line_id bigint, line string")


def read_text_folder(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


HEADER = "id,x,x,province,city,x,x,star,x,rooms,x,grade,reviews,x,bookings,x,x,x,x,x,x,x,x,rejected,x"
H = {
    "h1": "h1,x,x,北京,北京市,x,x,五星,x,300,x,4.5,100,x,1000,x,x,x,x,x,x,x,x,10,x",
    "h2": "h2,x,x,北京,北京市,x,x,三星,x,120,x,5,50,x,400,x,x,x,x,x,x,x,x,40,x",
    "h3": "h3,x,x,上海,上海市,x,x,四星,x,200,x,4.0,80,x,600,x,x,x,x,x,x,x,x,,x",
    "h4": "h4,x,x,广东,广州市,x,x,经济型,x,80,x,3.5,20,x,150,x,x,x,x,x,x,x,x,15,x",
    "h5": "h5,x,x,广东,深圳市,x,x,二星,x,60,x,5.5,10,x,50,x,x,x,x,x,x,x,x,5,x",
    "h6": "h6,x,x,广东,深圳市,x,x,客栈,x,140,x,6.5,5,x,,x,x,x,x,x,x,x,x,0,x",
    "h7": "h7,x,x,广东,广州市,x,x,一星,x,40,x,,,x,,x,x,x,x,x,x,x,x,3,x",
    "h8": "h8,x,x,浙江,,x,x,,x,30,x,,,x,20,x,x,x,x,x,x,x,x,2,x",
}
HOTEL_LINES = [HEADER, H["h1"], H["h1"], H["h2"], H["h3"], H["h4"], H["h5"], H["h6"], H["h7"], H["h8"]]


@pytest.fixture
def hotel_lines(spark):
    return hotel_df(spark, HOTEL_LINES)


def test_sparse_rule_keeps_all_but_h8(hotel_lines, scratch_dir):
    kept = hotels.hotel_drop_sparse(hotel_lines)
    assert sorted(r.line for r in kept.collect()) == sorted(line for line in HOTEL_LINES if line != H["h8"])
    audit = hotels.hotel_sparse_audit(hotel_lines).first().asDict()
    assert audit == {"rows_in": 10, "rows_kept": 9, "rows_removed": 1}
    out = os.path.join(scratch_dir, "sparse")
    hotels.write_sorted_lines(kept, out)
    written = read_text_folder(out)
    assert written == sorted(written, key=lambda s: s.encode("utf-8")) and len(written) == 9


def test_required_rule_then_validation(spark, hotel_lines):
    required = hotels.hotel_require_fields(hotel_lines)
    assert sorted(r.line for r in required.collect()) == sorted(
        line for line in HOTEL_LINES if line not in (H["h7"], H["h8"])
    )
    assert hotels.hotel_required_audit(hotel_lines).first().rows_removed == 2
    after = hotel_df(spark, [r.line for r in required.collect()])
    assert sorted(r.line for r in hotels.hotel_validate(after).collect()) == sorted([H["h1"], H["h3"]])
    audit = hotels.hotel_validation_audit(after).first().asDict()
    assert audit == {"bad_grade": 2, "bad_star": 2, "duplicates": 1}
    inclusive = sorted(r.line for r in hotels.hotel_validate_inclusive(after).collect())
    assert inclusive == sorted([H["h1"], H["h2"], H["h3"]])


def test_clean_chain_and_audit(hotel_lines):
    assert sorted(r.line for r in hotels.hotel_clean_chain(hotel_lines).collect()) == sorted([H["h1"], H["h3"]])
    audit = hotels.hotel_clean_chain_audit(hotel_lines).first().asDict()
    assert audit == {
        "rows_in": 10,
        "removed_sparse": 1,
        "removed_required": 1,
        "duplicates": 1,
        "bad_grade": 2,
        "bad_star": 2,
        "rows_out": 2,
    }


def test_city_stats_lines_and_spotlight(hotel_lines, scratch_dir):
    texts = [r.text for r in hotels.city_stats_text(hotel_lines).orderBy("pos").collect()]
    assert texts == [
        "1,上海市,\t600,4.0,80",
        "2,北京市,\t2400,4.666666666666667,250",
        "3,广州市,\t150,1.75,20",
        "4,深圳市,\t50,6.0,15",
    ]
    spot = [(r.pos, r.city, r.total_bookings) for r in hotels.city_spotlight(hotel_lines).orderBy("pos").collect()]
    assert spot == [(1, "北京市", 2400), (2, "上海市", 600), (3, "广州市", 150)]
    out = os.path.join(scratch_dir, "city")
    hotels.write_city_stats(hotels.city_stats(hotel_lines), out)
    assert read_text_folder(out) == texts


def test_city_extremes_seeded_and_true(hotel_lines):
    seeded = hotels.city_extremes(hotel_lines).first().asDict()
    assert seeded == {
        "max_avg_grade": 6.0,
        "min_avg_grade": 1.75,
        "max_bookings": 2400,
        "min_bookings": 50,
        "max_reviews": 250,
        "min_reviews": 15,
    }
    true = hotels.city_true_extremes(hotel_lines).first().asDict()
    assert true == seeded


def test_extremes_clamp_and_empty_input(spark):
    big = "h9,x,x,北京,北京市,x,x,五星,x,300,x,4.5,100,x,2000000,x,x,x,x,x,x,x,x,10,x"
    ext = hotels.city_extremes(hotel_df(spark, [big])).first()
    assert ext.min_bookings == 1000000 and ext.max_bookings == 2000000
    empty = hotels.city_extremes(hotel_df(spark, [HEADER])).first().asDict()
    assert empty == {
        "max_avg_grade": 0.0,
        "min_avg_grade": 5.0,
        "max_bookings": 0,
        "min_bookings": 1000000,
        "max_reviews": 0,
        "min_reviews": 1000000,
    }
    assert set(hotels.city_true_extremes(hotel_df(spark, [HEADER])).first().asDict().values()) == {None}


def test_capacity_lines_and_ranking(hotel_lines, scratch_dir):
    texts = sorted(r.text for r in hotels.city_capacity_text(hotel_lines).collect())
    assert texts == sorted(["上海 上海市,1,200", "北京 北京市,3,720", "广东 广州市,2,120", "广东 深圳市,2,200", "浙江 ,1,30"])
    ranked = hotels.city_capacity_ranking(hotel_lines)
    out = os.path.join(scratch_dir, "ranked")
    hotels.write_capacity(ranked, out)
    assert read_text_folder(out) == [
        "北京 北京市,3,720",
        "上海 上海市,1,200",
        "广东 深圳市,2,200",
        "广东 广州市,2,120",
        "浙江 ,1,30",
    ]
    top = [(r.pos, r.city) for r in hotels.city_capacity_top10(hotel_lines).orderBy("pos").collect()]
    assert top[:2] == [(1, "北京市"), (2, "上海市")] and len(top) == 5


def test_province_index_and_rankings(hotel_lines, scratch_dir):
    texts = sorted(r.text for r in hotels.province_reject_text(hotel_lines).collect())
    assert texts == sorted(["上海,1,0.2", "北京,3,0.72", "广东,4,0.32", "浙江,1,0.03"])
    out = os.path.join(scratch_dir, "prov")
    hotels.write_province_lines(hotels.province_ranking(hotel_lines), out)
    assert read_text_folder(out) == ["广东,4,0.32", "北京,3,0.72", "上海,1,0.2", "浙江,1,0.03"]
    by_index = [r.province for r in hotels.province_ranking_by_index(hotel_lines).orderBy("pos").collect()]
    assert by_index == ["北京", "广东", "上海", "浙江"]
    rejected = {r.province: r.rejected_index for r in hotels.province_rejected_index(hotel_lines).collect()}
    assert rejected == {"北京": 0.06, "上海": 0.0, "广东": 0.023, "浙江": 0.002}


def test_sparse_edge_cases(spark):
    lines = ["a,b,,,,,", "a,,,,,b", ",,,,,", "", "   "]
    kept = sorted(r.line for r in hotels.hotel_drop_sparse(hotel_df(spark, lines)).collect())
    assert kept == sorted(["a,b,,,,,", ",,,,,", "", "   "])


def test_validation_edge_cases(spark):
    base = "v{n},x,x,p,c,x,x,三星,x,1,x,{grade},1,x,1"
    lines = [base.format(n=1, grade="-1"), base.format(n=2, grade="NaN"), base.format(n=3, grade="5.0")]
    kept = [r.line for r in hotels.hotel_validate(hotel_df(spark, lines)).collect()]
    assert kept == [lines[0]]
    audit = hotels.hotel_validation_audit(hotel_df(spark, lines)).first()
    assert audit.bad_grade == 0 and audit.bad_star == 0


def test_bad_and_empty_numbers_are_missing(spark):
    lines = [
        "r1,x,x,p,c,x,x,三星,x,,x,4,1,x,1",
        "r2,x,x,p,c,x,x,三星,x,abc,x,4,1,x,1",
        "r3,x,x,p,c,x,x,三星,x,+7,x,4,1,x,1",
    ]
    cap = hotels.city_capacity(hotel_df(spark, lines)).first()
    assert cap.hotel_count == 3 and cap.total_rooms == 7
    rejects = [r.line for r in hotels.hotel_parse_rejects(hotel_df(spark, lines)).collect()]
    assert rejects == [lines[1]]


def test_word_count_buckets_written_in_order(spark, scratch_dir):
    lines = ["hello world", "hello  harbor ", "", "   ", " Hello,world map", "😀😀😀 数据"]
    counts = words.word_count(text_df(spark, lines))
    out = os.path.join(scratch_dir, "wc")
    words.write_word_count(counts, out)
    assert read_text_folder(os.path.join(out, "bucket=0")) == [
        "Hello,world\t1",
        "harbor\t1",
        "hello\t2",
        "world\t1",
        "😀😀😀\t1",
    ]
    assert read_text_folder(os.path.join(out, "bucket=1")) == ["\t3", "map\t1", "数据\t1"]
    summary = {r.bucket: (r.words, r.tokens) for r in words.word_bucket_summary(text_df(spark, lines)).collect()}
    assert summary == {0: (5, 6), 1: (3, 5)}


def test_word_tokens_positions(spark):
    toks = words.word_tokens(text_df(spark, [" a  b\t ", "", "   "])).orderBy("line_id", "pos").collect()
    assert [(r.line_id, r.pos, r.token) for r in toks] == [
        (3000, 0, ""),
        (3000, 1, "a"),
        (3000, 2, ""),
        (3000, 3, "b\t"),
        (3001, 0, ""),
    ]


def test_document_lines_keep_trailing_empty_lines(spark):
    docs = spark.createDataFrame([(1, "a b\nb\n"), (2, None)], "doc_id bigint, text string")
    counts = {r.word: r.n for r in words.document_word_count(docs).collect()}
    assert counts == {"a": 1, "b": 2, "": 1}


def test_pair_sort_order_and_rejects(spark, scratch_dir):
    lines = ["b\t3", "a\t10", "a\t9", "a\t9", "B\t007\textra", "a\t-1", "x\t1.5", "y\t", "", "z\t+5", "Ａ\t1", "\U0001f600\t1"]
    df = pair_df(spark, lines)
    out = os.path.join(scratch_dir, "pairs")
    pairs.write_pairs(df, out)
    assert read_text_folder(out) == [
        "B\t7",
        "a\t-1",
        "a\t9",
        "a\t9",
        "a\t10",
        "b\t3",
        "z\t5",
        "\U0001f600\t1",
        "Ａ\t1",
    ]
    rejects = sorted(r.line for r in pairs.pair_rejects(df).collect())
    assert rejects == sorted(["x\t1.5", "y\t", ""])


def test_flow_totals_lines_and_overflow(spark, scratch_dir):
    lines = [
        "x\t002\tx\tx\tx\tx\t1\t2\t30\t40",
        "x\t001\tx\tx\tx\tx\t5\t0\t70\t0",
        "x\t002\tx\tx\t\t\t10\t20\t300\t400\tx",
    ]
    out = os.path.join(scratch_dir, "flows")
    traffic.write_flow_totals(traffic.flow_totals(flow_df(spark, lines)), out)
    assert read_text_folder(out) == ["001\t5\t0\t70\t0", "002\t11\t22\t330\t440"]
    with pytest.raises(Exception):
        traffic.write_flow_totals(traffic.flow_totals(flow_df(spark, lines)), out)
    big = ["t\t9\tm\ti\th\tc\t2000000000\t1\t2000000000\t1"] * 2
    row = traffic.flow_totals(flow_df(spark, big)).first()
    assert row.up_flow == 4000000000 and row.up_count_flow == 4000000000


def test_flow_records_and_rejects_cover_every_line(spark):
    lines = [
        "1788224341226\t136\tmac\tip\t\t\t1\t2\t3\t4\t200",
        "1788224341226\t136\tmac\tip\th\tc\t1\t-\t3\t4",
        "1788224341226\t136\tmac\tip\th\tc",
        "",
        "x\t\tmac\tip\th\tc\t1\t2\t3\t4",
        "bad\t137\tmac\tip\th\tc\t1\t2\t3\t4\tx\textra",
    ]
    df = flow_df(spark, lines)
    recs = traffic.flow_records(df).orderBy("line_id").collect()
    assert [r.line_id for r in recs] == [2000, 2005]
    first, second = recs
    assert first.host is None and first.status == 200 and first.event_time == dt.datetime(2026, 9, 1, 0, 59, 1, 226000)
    assert second.event_time is None and second.status is None and second.category == "c"
    rejects = sorted(r.line_id for r in traffic.flow_rejects(df).collect())
    assert rejects == [2001, 2002, 2003, 2004]
    totals = {r.phone: (r.up_flow, r.down_flow) for r in traffic.flow_totals(df).collect()}
    assert totals == {"136": (2, 2), "137": (1, 2)}


def test_batch_run_writes_every_output(spark, hotel_lines, scratch_dir):
    out = os.path.join(scratch_dir, "run")
    manifest = {r.output: r.rows for r in batch.run_hotel_batch(hotel_lines, out).collect()}
    assert manifest["validate"] == 2 and manifest["city_stats"] == 4 and manifest["city_capacity"] == 5
    assert read_text_folder(os.path.join(out, "city_stats"))[0] == "1,上海市,\t600,4.0,80"
    later = batch.run_hotel_batch(hotel_lines, os.path.join(scratch_dir, "empty"), start=T0 + dt.timedelta(days=1))
    assert {r.output: r.rows for r in later.collect()}["drop_sparse"] == 0


def test_every_arrival_day_is_run_by_itself(spark, scratch_dir):
    line = "h{},x,x,p,c,x,x,五星,x,{},x,4.0,1,x,1"
    late = dt.datetime(2026, 10, 2, 23, 59, 59, 999999)
    rows = [(T0, line.format(1, 5)), (T0, line.format(1, 5)), (T0, line.format(2, 7)), (late, line.format(1, 5)), (late, "")]
    lines = spark.createDataFrame(
        [(i, "a.csv", i, at, text) for i, (at, text) in enumerate(rows)],
        "line_id bigint, file string, line_no int, received_at timestamp, line string",
    )
    out = os.path.join(scratch_dir, "days")
    got = sorted(tuple(r) for r in batch.run_hotel_days(lines, out).collect())
    assert got == [
        (dt.date(2026, 10, 1), 3, 0, 0, 0, 0, 1, 2, 2, 1, 1, 1),
        (dt.date(2026, 10, 2), 2, 0, 1, 0, 1, 0, 1, 1, 1, 1, 1),
    ]
    written = lambda output, day: read_text_folder(os.path.join(out, output, f"arrival_day=2026-10-0{day}"))
    assert written("clean_chain", 1) == [line.format(1, 5), line.format(2, 7)]
    assert written("city_capacity_ranking", 1) == ["p c,3,17"]
    assert written("clean_capacity_ranking", 1) == ["p c,2,12"]
    assert written("province_ranking", 2) == ["p,1,0.005"]
    with pytest.raises(FileExistsError):
        batch.run_hotel_days(lines, out)


def test_resend_audit_counts_copies(spark):
    lines = ["e\t100\tm\ti\th\tc\t1\t2\t3\t4", "e\t100\tm\ti\th\tc\t1\t2\t3\t4", "f\t100\tm", "e\t101\tm", "", "x\t\t"]
    got = {r.phone: (r.lines, r.distinct_lines, r.resent_lines) for r in traffic.flow_resend_audit(flow_df(spark, lines)).collect()}
    assert got == {"100": (3, 2, 1), "101": (1, 1, 0)}


def test_star_labels(hotel_lines):
    got = {r.star: (r.lines, r.distinct_lines, r.rated) for r in hotels.hotel_star_labels(hotel_lines).collect()}
    assert got == {
        "五星": (2, 1, True),
        "三星": (1, 1, True),
        "四星": (1, 1, True),
        "经济型": (1, 1, False),
        "二星": (1, 1, True),
        "客栈": (1, 1, False),
        "一星": (1, 1, True),
        "": (1, 1, False),
    }


def test_area_batch_runs(spark, scratch_dir):
    flows = flow_df(spark, ["e\t100\tm\ti\th\tc\t1\t2\t3\t4", "short\t100", ""])
    manifest = {r.output: r.rows for r in batch.run_traffic_batch(flows, os.path.join(scratch_dir, "t")).collect()}
    assert manifest == {"flow_records": 1, "flow_rejects": 2, "flow_totals": 1, "flow_top_phones": 1}
    texts = text_df(spark, ["a b", "abcdef a"])
    manifest = {r.output: r.rows for r in batch.run_word_batch(texts, os.path.join(scratch_dir, "w")).collect()}
    assert manifest == {"bucket_0": 1, "bucket_1": 2, "top_words": 3, "word_bucket_summary": 2}
    assert read_text_folder(os.path.join(scratch_dir, "w", "bucket_1")) == ["a\t2", "b\t1"]
    pairs_in = pair_df(spark, ["b\t2", "a\t1", "x"])
    manifest = {r.output: r.rows for r in batch.run_pair_batch(pairs_in, os.path.join(scratch_dir, "p")).collect()}
    assert manifest == {"pair_sort": 2, "pair_rejects": 1}
    assert read_text_folder(os.path.join(scratch_dir, "p", "pair_sort")) == ["a\t1", "b\t2"]


def test_heavy_words_include_an_exact_one_percent_share(spark):
    lines = ["w"] + ["x"] * 49 + ["y z"] * 25
    heavy = {r.word: r.n_est for r in words.approx_top_words(text_df(spark, lines), share=0.01).collect()}
    assert heavy == {"w": 1, "x": 49, "y": 25, "z": 25}
    assert {r.word for r in words.approx_top_words(text_df(spark, lines), share=0.3).collect()} == {"x"}


def test_arrival_delays(spark):
    rows = [
        (1, dt.datetime(2026, 9, 1, 0, 30), "1788220800000\t1\tm\ti\th\tc\t1\t1\t1\t1"),
        (2, dt.datetime(2026, 9, 3, 6, 0), "1788220800000\t1\tm\ti\th\tc\t1\t1\t1\t1"),
        (3, dt.datetime(2026, 9, 3, 6, 0), "x\t1\tm\ti\th\tc\t1\t1\t1\t1"),
        (4, dt.datetime(2026, 9, 3, 7, 0), "short"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")
    got = {str(r.arrival_day): (r.lines, r.late_lines, r.max_delay_hours) for r in traffic.flow_arrival_delays(df).collect()}
    assert got == {"2026-09-01": (1, 0, 0.5), "2026-09-03": (1, 1, 54.0)}


def test_city_variants(spark):
    base = "h,x,x,p,{city},x,x,五星,x,1,x,4,1,x,1"
    lines = [base.format(city=c) for c in ["北京市", "北京市", "北京", "北京市 ", "上海市", ""]]
    got = {r.city_key: (r.spellings, r.lines, r.main_spelling) for r in hotels.hotel_city_variants(hotel_df(spark, lines)).collect()}
    assert got == {"北京": (3, 4, "北京市"), "上海": (1, 1, "上海市")}


def test_word_variants(spark):
    lines = ["Kalo kalo, KALO", "kalo (kalo) ...", "数据 数据!"]
    got = {r.word_key: (r.spellings, r.n, r.main_spelling) for r in words.word_variants(text_df(spark, lines)).collect()}
    assert got == {"kalo": (5, 5, "kalo,"), "数据": (2, 2, "数据!")}


def test_word_batch_routes_document_counts(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "abcdef b\nb")], "doc_id bigint, text string")
    out = os.path.join(scratch_dir, "words")
    manifest = {r.output: r.rows for r in batch.run_word_batch(text_df(spark, ["a"]), out, documents=docs).collect()}
    assert manifest["document_word_count"] == 2
    assert read_text_folder(os.path.join(out, "document_word_count", "bucket=0")) == ["abcdef\t1"]
    assert read_text_folder(os.path.join(out, "document_word_count", "bucket=1")) == ["b\t2"]
