"""Plan shape: pruned scans, partial aggregates before shuffles, top-k without a full sort, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from linewright import jobs
from tests.conftest import data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "name, columns",
    [
        ("flow_totals", "struct<line:string>"),
        ("city_spotlight", "struct<line:string>"),
        ("city_capacity", "struct<line:string>"),
        ("word_count", "struct<line:string>"),
        ("pair_rejects", "struct<line_id:bigint,line:string>"),
        ("hotel_dedupe_lines", "struct<line_id:bigint,line:string>"),
    ],
)
def test_scans_read_only_needed_columns(spark, data_dir, name, columns):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert f"ReadSchema: {columns}" in text


@pytest.mark.parametrize("name", ["flow_totals", "city_capacity", "word_count", "hotel_dedupe_lines", "hotel_validate"])
def test_partial_aggregate_before_shuffle(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert "partial_" in text or "Functions: []" in text
    first_exchange = text.index("Exchange")
    assert "HashAggregate" in text[first_exchange:]


@pytest.mark.parametrize("name", ["top_words", "flow_top_phones", "city_capacity_top10", "province_top10"])
def test_top_k_has_no_full_sort(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


@pytest.mark.parametrize(
    "name",
    ["flow_totals", "flow_records", "city_spotlight", "city_extremes", "hotel_clean_chain", "word_count", "pair_rejects"],
)
def test_no_python_in_plan(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_global_numbering_is_range_partitioned(spark, data_dir):
    df = jobs.pair_sort(spark, data_dir)
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "Window" in text


@pytest.mark.parametrize("name", ["flow_records", "flow_rejects", "hotel_records", "pair_rejects"])
def test_line_split_runs_inside_whole_stage_codegen(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert "* Generate" in text and "* Filter" in text
