"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linewright import jobs
from linewright.__main__ import available_jobs, main
from linewright.plans import hotels
from tests.conftest import data_root


def test_every_job_is_listed():
    names = set(available_jobs())
    assert {"city_stats", "flow_totals", "word_count", "pair_sort", "hotel_batch_run"} <= names


def test_runs_a_job_as_parquet_and_text(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "stats")
    assert main(["city_stats", data_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == jobs.city_stats(spark, data_dir).count()
    text_out = os.path.join(scratch_dir, "stats_text")
    assert main(["city_stats_text", data_dir, text_out, "--format", "text"]) == 0
    assert spark.read.text(text_out).count() == written.count()
    with pytest.raises(Exception):
        main(["city_stats", data_dir, out])


def test_text_in_text_out(spark, scratch_dir):
    """Raw text files in, the job's own lines out, in the job's order."""

    def run(job, lines):
        source, out = os.path.join(scratch_dir, f"{job}.txt"), os.path.join(scratch_dir, job)
        with open(source, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        assert main([job, source, out, "--input", "text"]) == 0
        parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
        return "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts).splitlines()

    assert run("pair_sort", ["b\t007\tx", "a\t5", "b\t-1", "bad"]) == ["a\t5", "b\t-1", "b\t7"]
    flows = ["e\t2\tm\ti\th\tc\t1\t2\t3\t4", "e\t1\tm\ti\th\tc\t5\t6\t7\t8", "e\t2\tm\ti\th\tc\t1\t1\t1\t1"]
    assert run("flow_totals", flows) == ["1\t5\t6\t7\t8", "2\t2\t3\t4\t5"]
    hotels = ["b,x,x,p,c,x,x,五星,x,10,x,4.5,3,x,2", "a,x,x,p,b,x,x,三星,x,20,x,3,1,x,1", "a,,,,,x"]
    assert run("hotel_drop_sparse", hotels) == [hotels[1], hotels[0]]
    assert run("city_stats", hotels) == ["1,b,\t1,3.0,1", "2,c,\t2,4.5,3"]
    assert run("city_capacity_ranking", hotels[:2]) == ["p b,1,20", "p c,1,10"]
    with pytest.raises(SystemExit):
        main(["hotel_records", scratch_dir, os.path.join(scratch_dir, "none"), "--input", "text"])


LINES = {
    "pair": ["b\t007\tx", "a\t5", "b\t-1", "bad", "c\t1\r", "a\t5"],
    "flow": ["e\t2\tm\ti\th\tc\t1\t2\t3\t4\t200", "e\t1\tm\ti\th\tc\t5\t6\t7\t8\t200", "short\tline", ""],
    "hotel": ["b,x,x,p,c,x,x,五星,x,10,x,4.5,3,x,2", "a,x,x,p,b,x,x,三星,x,20,x,3,1,x,1", "a,,,,,x", "a,,,,,x"],
    "text": ["Some words  here", "", "here again\r"],
}
SAME_FROM_TEXT = {
    "pair_sort": "pair",
    "flow_totals": "flow",
    "flow_totals_text": "flow",
    "word_count": "text",
    "city_stats": "hotel",
    "city_extremes": "hotel",
    "city_capacity_text": "hotel",
    "province_reject_text": "hotel",
    "hotel_drop_sparse_records": "hotel",
    "hotel_validate": "hotel",
}


@pytest.fixture(scope="module")
def same_lines(spark, tmp_path_factory):
    """The same lines as text files and as tables."""
    root = str(tmp_path_factory.mktemp("lines"))
    for kind, lines in LINES.items():
        with open(os.path.join(root, f"{kind}.txt"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
        rows = [(i, dt.datetime(2026, 9, 1), "f", i, line) for i, line in enumerate(lines)]
        table = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, source string, line_no int, line string")
        table.withColumn("file", table["source"]).write.parquet(os.path.join(root, f"{kind}_lines.parquet"))
    return root


@pytest.mark.parametrize("job", sorted(SAME_FROM_TEXT))
def test_text_in_gives_the_rows_of_the_tables(spark, same_lines, scratch_dir, job):
    out = os.path.join(scratch_dir, job)
    assert main([job, os.path.join(same_lines, f"{SAME_FROM_TEXT[job]}.txt"), out, "--input", "text", "--format", "parquet"]) == 0
    got, expected = spark.read.parquet(out), getattr(jobs, job)(spark, same_lines)
    columns = [c for c in expected.columns if c not in ("line_id", "received_at")]
    assert got.columns == expected.columns and got.count() > 0
    assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, expected.select(columns).collect()))


@pytest.mark.parametrize("run, kind", [("traffic_batch_run", "flow"), ("word_batch_run", "text"), ("pair_batch_run", "pair"), ("hotel_batch_run", "hotel")])
def test_batch_runs_read_text_files(spark, same_lines, scratch_dir, run, kind):
    out, again = os.path.join(scratch_dir, "text"), os.path.join(scratch_dir, "tables")
    assert main([run, os.path.join(same_lines, f"{kind}.txt"), out, "--input", "text"]) == 0
    assert main([run, same_lines, again]) == 0
    rows = lambda folder: {r.output: r.rows for r in spark.read.json(os.path.join(folder, "manifest")).collect()}
    from_text, from_tables = rows(out), rows(again)
    assert {name: n for name, n in from_tables.items() if name in from_text} == from_text


def test_written_lines_are_ranked_from_their_files(spark, scratch_dir):
    written, ranked = os.path.join(scratch_dir, "written"), os.path.join(scratch_dir, "ranked")
    os.mkdir(written)
    lines = {"a": ["p b,1,20", "p \rc,1,100", "p d,3,"], "b": ["p a,2,20", "p a,2,20", "", "odd"]}
    for name, part in lines.items():
        with open(os.path.join(written, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(part) + "\n")
    assert main(["rank_capacity_lines", written, ranked]) == 0
    parts = sorted(p for p in os.listdir(ranked) if p.startswith("part-"))
    text = "".join(open(os.path.join(ranked, p), encoding="utf-8", newline="").read() for p in parts)
    assert text.split("\n") == ["p \rc,1,100", "p a,2,20", "p a,2,20", "p b,1,20", "", "odd", "p d,3,", ""]
    with pytest.raises(Exception, match="exist"):
        main(["rank_capacity_lines", written, ranked])
    by_hotels = hotels.rank_province_lines(spark.createDataFrame([("p,2,9.0",), ("q,10,1.0",), ("r,,3",)], "line string"))
    assert [(r.pos, r.line) for r in by_hotels.orderBy("pos").collect()] == [(1, "q,10,1.0"), (2, "p,2,9.0"), (3, "r,,3")]


def test_batch_run_writes_into_the_output_folder(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "run")
    assert main(["pair_batch_run", data_dir, out]) == 0
    assert sorted(os.listdir(out)) == ["manifest", "pair_rejects", "pair_sort"]
    window = os.path.join(scratch_dir, "window")
    assert main(["hotel_batch_run", data_dir, window, "--start", "2030-01-01T00:00:00"]) == 0
    assert spark.read.text(os.path.join(window, "drop_sparse")).count() == 0


def test_cleaning_job_prints_its_report(spark, scratch_dir, capsys):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert main(["hotel_drop_sparse", data_dir, os.path.join(scratch_dir, "kept")]) == 0
    printed = capsys.readouterr().out
    assert "rows_in" in printed and "rows_removed" in printed
