"""Every job against its expected-result SQL, on the generated tables and on the odd (dirty) copy."""

from __future__ import annotations

import os

import pytest

from linewright import jobs
from linewright.plans import hotels_sql, pairs_sql, traffic_sql, words_sql
from tests.conftest import assert_same_rows, data_root, duck

CASES = {
    "flow_totals": (jobs.flow_totals, traffic_sql.FLOW_TOTALS_SQL),
    "flow_totals_text": (jobs.flow_totals_text, traffic_sql.FLOW_TOTALS_TEXT_SQL),
    "flow_records": (jobs.flow_records, traffic_sql.FLOW_RECORDS_SQL),
    "flow_rejects": (jobs.flow_rejects, traffic_sql.FLOW_REJECTS_SQL),
    "flow_top_phones": (jobs.flow_top_phones, traffic_sql.FLOW_TOP_PHONES_SQL),
    "flow_resend_audit": (jobs.flow_resend_audit, traffic_sql.FLOW_RESEND_AUDIT_SQL),
    "hotel_price_report": (jobs.hotel_price_report, hotels_sql.HOTEL_PRICE_REPORT_SQL),
    "word_phrases": (jobs.word_phrases, words_sql.WORD_PHRASES_SQL),
    "hotel_star_labels": (jobs.hotel_star_labels, hotels_sql.HOTEL_STAR_LABELS_SQL),
    "hotel_city_variants": (jobs.hotel_city_variants, hotels_sql.HOTEL_CITY_VARIANTS_SQL),
    "flow_arrival_delays": (jobs.flow_arrival_delays, traffic_sql.FLOW_ARRIVAL_DELAYS_SQL),
    "city_stats": (jobs.city_stats, hotels_sql.CITY_STATS_SQL),
    "city_stats_text": (jobs.city_stats_text, hotels_sql.CITY_STATS_TEXT_SQL),
    "city_spotlight": (jobs.city_spotlight, hotels_sql.CITY_SPOTLIGHT_SQL),
    "city_extremes": (jobs.city_extremes, hotels_sql.CITY_EXTREMES_SQL),
    "city_true_extremes": (jobs.city_true_extremes, hotels_sql.CITY_TRUE_EXTREMES_SQL),
    "city_capacity": (jobs.city_capacity, hotels_sql.CITY_CAPACITY_SQL),
    "city_capacity_text": (jobs.city_capacity_text, hotels_sql.CITY_CAPACITY_TEXT_SQL),
    "city_capacity_ranking": (jobs.city_capacity_ranking, hotels_sql.CITY_CAPACITY_RANKING_SQL),
    "city_capacity_top10": (jobs.city_capacity_top10, hotels_sql.CITY_CAPACITY_TOP10_SQL),
    "hotel_drop_sparse": (jobs.hotel_drop_sparse, hotels_sql.HOTEL_DROP_SPARSE_SQL),
    "hotel_sparse_audit": (jobs.hotel_sparse_audit, hotels_sql.HOTEL_SPARSE_AUDIT_SQL),
    "hotel_require_fields": (jobs.hotel_require_fields, hotels_sql.HOTEL_REQUIRE_FIELDS_SQL),
    "hotel_required_audit": (jobs.hotel_required_audit, hotels_sql.HOTEL_REQUIRED_AUDIT_SQL),
    "hotel_drop_headers": (jobs.hotel_drop_headers, hotels_sql.HOTEL_DROP_HEADERS_SQL),
    "hotel_dedupe_lines": (jobs.hotel_dedupe_lines, hotels_sql.HOTEL_DEDUPE_LINES_SQL),
    "hotel_keep_rated_stars": (jobs.hotel_keep_rated_stars, hotels_sql.HOTEL_KEEP_RATED_STARS_SQL),
    "hotel_validate": (jobs.hotel_validate, hotels_sql.HOTEL_VALIDATE_SQL),
    "hotel_validation_audit": (jobs.hotel_validation_audit, hotels_sql.HOTEL_VALIDATION_AUDIT_SQL),
    "hotel_validate_inclusive": (jobs.hotel_validate_inclusive, hotels_sql.HOTEL_VALIDATE_INCLUSIVE_SQL),
    "hotel_clean_chain": (jobs.hotel_clean_chain, hotels_sql.HOTEL_CLEAN_CHAIN_SQL),
    "hotel_clean_chain_audit": (jobs.hotel_clean_chain_audit, hotels_sql.HOTEL_CLEAN_CHAIN_AUDIT_SQL),
    "hotel_records": (jobs.hotel_records, hotels_sql.HOTEL_RECORDS_SQL),
    "hotel_parse_rejects": (jobs.hotel_parse_rejects, hotels_sql.HOTEL_PARSE_REJECTS_SQL),
    "hotel_fill_missing": (jobs.hotel_fill_missing, hotels_sql.HOTEL_FILL_MISSING_SQL),
    "clean_city_stats": (jobs.clean_city_stats, hotels_sql.CLEAN_CITY_STATS_SQL),
    "clean_capacity_ranking": (jobs.clean_capacity_ranking, hotels_sql.CLEAN_CAPACITY_RANKING_SQL),
    "province_reject_index": (jobs.province_reject_index, hotels_sql.PROVINCE_REJECT_INDEX_SQL),
    "province_reject_text": (jobs.province_reject_text, hotels_sql.PROVINCE_REJECT_TEXT_SQL),
    "province_ranking": (jobs.province_ranking, hotels_sql.PROVINCE_RANKING_SQL),
    "province_top10": (jobs.province_top10, hotels_sql.PROVINCE_TOP10_SQL),
    "province_ranking_by_index": (jobs.province_ranking_by_index, hotels_sql.PROVINCE_RANKING_BY_INDEX_SQL),
    "province_rejected_index": (jobs.province_rejected_index, hotels_sql.PROVINCE_REJECTED_INDEX_SQL),
    "hotel_batch_window": (jobs.hotel_batch_window, hotels_sql.HOTEL_BATCH_WINDOW_SQL),
    "word_count": (jobs.word_count, words_sql.WORD_COUNT_SQL),
    "word_tokens": (jobs.word_tokens, words_sql.WORD_TOKENS_SQL),
    "top_words": (jobs.top_words, words_sql.TOP_WORDS_SQL),
    "word_bucket_summary": (jobs.word_bucket_summary, words_sql.WORD_BUCKET_SUMMARY_SQL),
    "document_word_count": (jobs.document_word_count, words_sql.DOCUMENT_WORD_COUNT_SQL),
    "word_variants": (jobs.word_variants, words_sql.WORD_VARIANTS_SQL),
    "approx_top_words": (jobs.approx_top_words, words_sql.APPROX_TOP_WORDS_EXACT_SQL),
    "flow_category_days": (jobs.flow_category_days, traffic_sql.FLOW_CATEGORY_DAYS_SQL),
    "traffic_daily_load": (jobs.traffic_daily_load, traffic_sql.TRAFFIC_DAILY_LOAD_SQL),
    "flow_sessions": (jobs.flow_sessions, traffic_sql.FLOW_SESSIONS_SQL),
    "hotel_current_listings": (jobs.hotel_current_listings, hotels_sql.HOTEL_CURRENT_LISTINGS_SQL),
    "hotel_drop_sparse_records": (jobs.hotel_drop_sparse_records, hotels_sql.HOTEL_DROP_SPARSE_RECORDS_SQL),
    "city_top_hotels": (jobs.city_top_hotels, hotels_sql.CITY_TOP_HOTELS_SQL),
    "word_index": (jobs.word_index, words_sql.WORD_INDEX_SQL),
    "pair_sort": (jobs.pair_sort, pairs_sql.PAIR_SORT_SQL),
    "pair_rejects": (jobs.pair_rejects, pairs_sql.PAIR_REJECTS_SQL),
}

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    got = job(spark, data_dir)
    expected = duck(data_dir).execute(sql)
    expected_cols = [d[0] for d in expected.description]
    assert got.columns == expected_cols
    assert_same_rows(got.collect(), expected.fetchall(), f"{name}@{folder}")


@pytest.mark.parametrize(
    "name, sql, column",
    [
        ("approx_phone_count", traffic_sql.APPROX_PHONE_COUNT_EXACT_SQL, "distinct_phones"),
        ("approx_vocabulary_size", words_sql.APPROX_VOCABULARY_SIZE_EXACT_SQL, "distinct_words"),
    ],
)
@pytest.mark.parametrize("folder", FOLDERS)
def test_estimates_within_five_percent(spark, name, sql, column, folder):
    data_dir = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, data_dir).collect()
    exact = duck(data_dir).execute(sql).fetchone()[0]
    assert len(got) == 1 and got[0][column] is not None
    assert abs(got[0][column] - exact) <= 0.05 * exact
