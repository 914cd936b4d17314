"""Ready-to-run jobs over a data folder.

Each function takes a Spark session and the folder holding the raw tables
(``flow_lines.parquet``, ``hotel_lines.parquet``, ``text_lines.parquet``,
``pair_lines.parquet``, ``documents.parquet``), reads the table it needs and
returns the result as a lazy DataFrame.  The transformations themselves live in
:mod:`linewright.plans` and take DataFrames, so they run unchanged on any
source with the same columns.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from linewright.plans import batch, hotels, loads, pairs, segments, traffic, words
from linewright.session import require_checkpoint_dir
from linewright.sources import documents, flow_lines, hotel_lines, pair_lines, text_lines

# Traffic log


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: totals of the four traffic counters over the whole log."""
    return traffic.flow_totals(flow_lines(spark, data_dir))


def flow_totals_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals rendered as the traffic job's tab-separated lines."""
    return traffic.flow_totals_text(flow_lines(spark, data_dir))


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed traffic records; malformed lines are left to flow_rejects."""
    return traffic.flow_records(flow_lines(spark, data_dir))


def flow_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic lines that cannot be parsed."""
    return traffic.flow_rejects(flow_lines(spark, data_dir))


def flow_top_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten phones with the most bytes transferred."""
    return traffic.flow_top_phones(flow_lines(spark, data_dir))


def flow_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: lines, distinct lines and re-sent copies."""
    return traffic.flow_resend_audit(flow_lines(spark, data_dir))


def flow_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: lines, lines late by more than a day, largest delay."""
    return traffic.flow_arrival_delays(flow_lines(spark, data_dir))


def flow_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and site category: requests, phones, bytes and failures."""
    return traffic.flow_category_days(flow_lines(spark, data_dir))


def flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's sessions, separated by more than 30 minutes without a request."""
    return traffic.flow_sessions(flow_lines(spark, data_dir))


def phone_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Phones in five groups by how much they request, send and receive; stores the groups for later logs."""
    usage = segments.phone_usage(flow_lines(spark, data_dir))
    groups = _run_folder(spark, out_dir, "phone-groups")
    segments.learn_groups(usage).write.mode("errorifexists").parquet(groups)
    return segments.assign_groups(usage, spark.read.parquet(groups))


def approx_phone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct phones."""
    return traffic.approx_phone_count(flow_lines(spark, data_dir))


# Hotel exports


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: total bookings, mean grade and total reviews, numbered by city."""
    return hotels.city_stats(hotel_lines(spark, data_dir))


def city_stats_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """City statistics rendered as the city job's lines."""
    return hotels.city_stats_text(hotel_lines(spark, data_dir))


def city_spotlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of Beijing, Shanghai and Guangzhou, in that order."""
    return hotels.city_spotlight(hotel_lines(spark, data_dir))


def city_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city extremes clamped by the report's starting values."""
    return hotels.city_extremes(hotel_lines(spark, data_dir))


def city_true_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """True per-city extremes."""
    return hotels.city_true_extremes(hotel_lines(spark, data_dir))


def city_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel count and room total per province and city."""
    return hotels.city_capacity(hotel_lines(spark, data_dir))


def city_capacity_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity rows rendered as the capacity job's lines."""
    return hotels.city_capacity_text(hotel_lines(spark, data_dir))


def city_capacity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All province-city pairs ranked by total rooms."""
    return hotels.city_capacity_ranking(hotel_lines(spark, data_dir))


def city_capacity_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten province-city pairs with the most rooms."""
    return hotels.city_capacity_top10(hotel_lines(spark, data_dir))


def hotel_drop_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel lines with at most three empty fields."""
    return hotels.hotel_drop_sparse(hotel_lines(spark, data_dir))


def hotel_sparse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts read, kept and removed by the sparse-line rule."""
    return hotels.hotel_sparse_audit(hotel_lines(spark, data_dir))


def hotel_require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel lines whose star, grade and reviews are present."""
    return hotels.hotel_require_fields(hotel_lines(spark, data_dir))


def hotel_required_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts read, kept and removed by the required-fields rule."""
    return hotels.hotel_required_audit(hotel_lines(spark, data_dir))


def hotel_drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel lines without the header lines."""
    return hotels.hotel_drop_headers(hotel_lines(spark, data_dir))


def hotel_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hotel lines with copy counts and first ingestion ids."""
    return hotels.hotel_dedupe_lines(hotel_lines(spark, data_dir))


def hotel_keep_rated_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel lines whose star is one of the five star grades."""
    return hotels.hotel_keep_rated_stars(hotel_lines(spark, data_dir))


def hotel_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-header lines with a valid star and a grade below 5."""
    return hotels.hotel_validate(hotel_lines(spark, data_dir))


def hotel_validation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad grades, bad stars and duplicates as the validation job reports them."""
    return hotels.hotel_validation_audit(hotel_lines(spark, data_dir))


def hotel_validate_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation that also keeps a grade of exactly 5."""
    return hotels.hotel_validate_inclusive(hotel_lines(spark, data_dir))


def hotel_clean_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean lines after the whole cleaning sequence."""
    return hotels.hotel_clean_chain(hotel_lines(spark, data_dir))


def hotel_clean_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning stage removed or flagged."""
    return hotels.hotel_clean_chain_audit(hotel_lines(spark, data_dir))


def hotel_star_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star labels of the records with line counts and whether each is a rated grade."""
    return hotels.hotel_star_labels(hotel_lines(spark, data_dir))


def hotel_city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each city name and how many record lines use them."""
    return hotels.hotel_city_variants(hotel_lines(spark, data_dir))


def hotel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hotel records."""
    return hotels.hotel_records(hotel_lines(spark, data_dir))


def hotel_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel records with non-numeric text in number fields."""
    return hotels.hotel_parse_rejects(hotel_lines(spark, data_dir))


def hotel_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hotel records with missing numbers set to zero."""
    return hotels.hotel_fill_missing(hotel_lines(spark, data_dir))


def _run_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir``, or a new folder under the session's shared checkpoint folder."""
    return out_dir or f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def hotel_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Every hotel job over the files received in ``[start, end)`` (default: all), written under ``out_dir``."""
    folder = _run_folder(spark, out_dir, "hotel-batch")
    return batch.run_hotel_batch(hotel_lines(spark, data_dir), folder, start, end)


def hotel_batch_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hotel batch run for each arrival day by itself; what each day's run read, removed and wrote."""
    return batch.run_hotel_days(hotel_lines(spark, data_dir), _run_folder(spark, out_dir, "hotel-days"))


def traffic_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Traffic records, quarantined lines, totals lines and top phones; returns what was written."""
    manifest = batch.run_traffic_batch(flow_lines(spark, data_dir), _run_folder(spark, out_dir, "traffic-batch"))
    return manifest.select("output", "rows")


def word_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of the text corpus in two outputs by length, top words and bucket sizes; returns what was written."""
    manifest = batch.run_word_batch(text_lines(spark, data_dir), _run_folder(spark, out_dir, "word-batch"))
    return manifest.select("output", "rows")


def traffic_daily_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Load the arrival days ``first`` to ``last`` (default: all) into a table stored by event day; returns what each load did."""
    return loads.load_traffic_days(flow_lines(spark, data_dir), _run_folder(spark, out_dir, "traffic-table"), first, last)


def pair_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sorted pair lines and quarantined lines; returns what was written."""
    manifest = batch.run_pair_batch(pair_lines(spark, data_dir), _run_folder(spark, out_dir, "pair-batch"))
    return manifest.select("output", "rows")


def hotel_drop_sparse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hotel records that miss at most three of nine columns."""
    return hotels.hotel_drop_sparse_records(hotel_lines(spark, data_dir))


def hotel_sparse_records_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hotel records read, kept and removed by that rule."""
    return hotels.hotel_sparse_records_audit(hotel_lines(spark, data_dir))


def hotel_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: its latest line and its history in the exports."""
    return hotels.hotel_current_listings(hotel_lines(spark, data_dir))


def hotel_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels and price quartiles per province, city and star label, with subtotals at every level."""
    return hotels.hotel_price_report(hotel_lines(spark, data_dir))


def city_top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated hotels of every city, from clean lines."""
    return hotels.city_top_hotels(hotel_lines(spark, data_dir))


def clean_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """City statistics over the clean distinct lines."""
    return hotels.clean_city_stats(hotel_lines(spark, data_dir))


def clean_capacity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity ranking over the clean distinct lines."""
    return hotels.clean_capacity_ranking(hotel_lines(spark, data_dir))


def province_reject_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: hotel count and room total / 1000."""
    return hotels.province_reject_index(hotel_lines(spark, data_dir))


def province_reject_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province rows rendered as the province job's lines."""
    return hotels.province_reject_text(hotel_lines(spark, data_dir))


def province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces ranked by hotel count."""
    return hotels.province_ranking(hotel_lines(spark, data_dir))


def province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten provinces with the most hotel lines."""
    return hotels.province_top10(hotel_lines(spark, data_dir))


def province_ranking_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces ranked by their index value."""
    return hotels.province_ranking_by_index(hotel_lines(spark, data_dir))


def province_rejected_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: hotel count and rejected orders / 1000."""
    return hotels.province_rejected_index(hotel_lines(spark, data_dir))


# Text corpus


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts with length buckets."""
    return words.word_count(text_lines(spark, data_dir))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line."""
    return words.word_tokens(text_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tokens."""
    return words.top_words(text_lines(spark, data_dir))


def word_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words and occurrences per length bucket."""
    return words.word_bucket_summary(text_lines(spark, data_dir))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts with length buckets over the document corpus."""
    return words.document_word_count(documents(spark, data_dir))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each word (case and edge punctuation aside) and their occurrences."""
    return words.word_variants(text_lines(spark, data_dir))


def word_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that occur together more often than chance would have it."""
    return words.word_phrases(text_lines(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and source: occurrences, first line and weight."""
    return words.word_index(text_lines(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return words.approx_vocabulary_size(text_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens holding at least one percent of all occurrences."""
    return words.approx_top_words(text_lines(spark, data_dir))


# Pairs


def pair_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs sorted by key, then number."""
    return pairs.pair_sort(pair_lines(spark, data_dir))


def pair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair lines without a valid number."""
    return pairs.pair_rejects(pair_lines(spark, data_dir))
