"""Incremental jobs that keep stored per-key tables current as line files arrive."""

from linewright.streaming.jobs import (
    city_stats_incremental,
    flow_hours_stream,
    flow_totals_stream,
    hotel_dedupe_stream,
    line_stream,
    rejects_path,
    start_upsert,
    stored_city_stats,
    stored_flow_hours,
    stored_flow_rejects,
    stored_flow_totals,
    stored_hotel_dedupe,
    stored_word_count,
    word_count_stream,
)
from linewright.streaming.stored import KeyedTable

__all__ = [
    "KeyedTable",
    "city_stats_incremental",
    "flow_hours_stream",
    "flow_totals_stream",
    "hotel_dedupe_stream",
    "line_stream",
    "rejects_path",
    "start_upsert",
    "stored_city_stats",
    "stored_flow_hours",
    "stored_flow_rejects",
    "stored_flow_totals",
    "stored_hotel_dedupe",
    "stored_word_count",
    "word_count_stream",
]
