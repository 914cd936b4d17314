"""Scheduled runs that write every output of one area: hotels, traffic, words or pairs.

A run writes, under ``out_dir``, one folder per output: text lines in the
jobs' formats, Parquet tables (typed records and quarantined lines), and
reports (JSON records of at most a few rows).  Outputs that rest on the same
totals share them: those small tables are computed once and kept in the shared
checkpoint folder.  Raw lines are never kept; each output of whole lines reads
its input for itself.  Independent outputs are written by concurrent Spark jobs.

``out_dir`` must not exist: a run never replaces an earlier run's results.  It
appears when everything is written, so a failed run can simply be repeated.  A
run stores and returns a manifest with one row per output (output, kind, path,
rows).  The hotel run can be limited to the export files received in
``[start, end)``, or done for every arrival day by itself.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.operators import removal_audit
from linewright.plans import hotels, pairs, traffic, words
from linewright.session import materialize
from linewright.sources import write_routed

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def arrival_window(hotel_lines: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows whose file arrived in ``[start, end)``; an open bound is unbounded, a time without a zone is UTC."""
    rows = hotel_lines
    if start is not None:
        rows = rows.filter(F.col("received_at") >= _instant(start))
    if end is not None:
        rows = rows.filter(F.col("received_at") < _instant(end))
    return rows


def _instant(time: dt.datetime) -> Column:
    time = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((time - EPOCH) // dt.timedelta(microseconds=1)))


def _run_outputs(spark, base: str, outputs, parallel_jobs: int) -> DataFrame:
    """Write every (name, kind, write) output and the manifest under ``base``; return the manifest.

    All is written to a new folder beside ``base`` and moved there at the end.
    If an output fails, that new folder is removed again.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    target, working = path_of(base), path_of(f"{base}.{uuid.uuid4().hex}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(f"{base} exists already")
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            for done in [pool.submit(write, f"{working}/{name}") for name, _, write in outputs]:
                done.result()
        counts = []
        for name, kind, _ in outputs:
            path = f"{working}/{name}"
            # A record ends at a line feed only; it may hold other control characters.
            written = spark.read.parquet(path) if kind == "table" else spark.read.text(path, lineSep="\n")
            counts.append(
                written.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("output"), F.lit(kind).alias("kind"), F.lit(f"{base}/{name}").alias("path"), "rows"
                )
            )
        manifest = reduce(DataFrame.unionByName, counts)
        manifest.coalesce(1).write.json(f"{working}/manifest")
        if files.exists(target) or not files.rename(working, target):
            raise FileExistsError(f"{base} was created by someone else during the run")
    except BaseException:
        files.delete(working, True)
        raise
    return spark.read.schema(manifest.schema).json(f"{base}/manifest")


def _lines(write, rows: DataFrame):
    return lambda path: write(rows, path)


def _report(rows: DataFrame):
    return lambda path: rows.coalesce(1).write.mode("errorifexists").json(path)


def _table(rows: DataFrame):
    return lambda path: rows.write.mode("errorifexists").parquet(path)


def run_hotel_batch(
    hotel_lines: DataFrame,
    out_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Run every hotel job over one arrival window, writing each output and report under ``out_dir``.

    The lines are read once for all audits, once for all city, capacity and
    province outputs, and once for the clean lines and their statistics.
    """
    lines = arrival_window(hotel_lines, start, end)
    rules = materialize(hotels.line_rules(lines))
    places = materialize(hotels.place_totals(hotels.records(lines)))
    clean = materialize(hotels.clean_lines(lines))
    clean_places = materialize(hotels.place_totals(hotels.with_fields(clean)))
    cities, capacity, provinces = hotels.cities_of(places), hotels.capacity_of(places), hotels.provinces_of(places)

    def kept(rule: str) -> DataFrame:
        return removal_audit(rules, F.col(rule), copies="copies")

    outputs = [
        ("drop_sparse", "lines", _lines(hotels.write_sorted_lines, hotels.hotel_drop_sparse(lines))),
        ("sparse_audit", "report", _report(kept("sparse_ok"))),
        ("require_fields", "lines", _lines(hotels.write_sorted_lines, hotels.hotel_require_fields(lines))),
        ("required_audit", "report", _report(kept("required_ok"))),
        ("validate", "lines", _lines(hotels.write_sorted_lines, hotels.hotel_validate(lines))),
        ("validation_audit", "report", _report(hotels.validation_counts(rules))),
        ("clean_chain", "lines", _lines(hotels.write_sorted_lines, clean)),
        ("clean_chain_audit", "report", _report(hotels.clean_chain_counts(rules))),
        ("records", "table", _table(hotels.hotel_records(lines))),
        ("parse_rejects", "table", _table(hotels.hotel_parse_rejects(lines))),
        ("city_stats", "lines", lambda path: hotels.write_city_stats(hotels.number_cities(cities), path)),
        ("city_spotlight", "report", _report(hotels.spotlight_cities(cities))),
        ("city_extremes", "report", _report(hotels.seeded_extremes(cities))),
        ("city_capacity", "lines", _lines(hotels.write_capacity, capacity)),
        ("city_capacity_ranking", "lines", lambda path: hotels.write_capacity(hotels.rank_capacity(capacity), path)),
        ("province_index", "lines", _lines(hotels.write_province_lines, provinces)),
        ("province_ranking", "lines", lambda path: hotels.write_province_lines(hotels.rank_provinces(provinces), path)),
        (
            "clean_city_stats",
            "lines",
            lambda path: hotels.write_city_stats(hotels.number_cities(hotels.cities_of(clean_places)), path),
        ),
        (
            "clean_capacity_ranking",
            "lines",
            lambda path: hotels.write_capacity(hotels.rank_capacity(hotels.capacity_of(clean_places)), path),
        ),
    ]
    return _run_outputs(hotel_lines.sparkSession, out_dir.rstrip("/"), outputs, parallel_jobs)


DAY = "arrival_day"


def run_hotel_days(hotel_lines: DataFrame, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Every hotel job for each arrival day (UTC) by itself, all days in one run.

    Writes ``<out_dir>/<output>/arrival_day=<date>/``.  The day is one more grouping key,
    so the input is read equally often for one day or a thousand;
    :func:`run_hotel_batch` runs a single window.  ``out_dir`` must not exist.

    Returns one row per day: what was read and removed, and how many rows the outputs have.
    """
    by = [DAY]
    lines = hotels.with_fields(
        hotel_lines.filter("received_at is not null").withColumn(DAY, traffic.utc_day(F.unix_millis("received_at")))
    )
    rules = materialize(hotels.line_rules(lines, by))
    places = materialize(hotels.place_totals(hotels.records(lines), by))
    clean = materialize(lines.filter(hotels.clean_ok()).select(DAY, "line").distinct())
    clean_places = materialize(hotels.place_totals(hotels.with_fields(clean), by))
    cities, capacity, provinces = hotels.cities_of(places, by), hotels.capacity_of(places, by), hotels.provinces_of(places, by)

    def numbered(per_city: DataFrame) -> DataFrame:
        # A day has one row per city, however many lines it has.
        return per_city.withColumn("seq", F.row_number().over(Window.partitionBy(DAY).orderBy("city")))

    def daily(rows: DataFrame, text: Column | str, *order: Column | str):
        return lambda path: write_routed(rows, path, DAY, text, order)

    def reports(rows: DataFrame):
        return lambda path: rows.repartition(DAY).write.partitionBy(DAY).mode("errorifexists").json(path)

    valid = ~hotels.is_header() & hotels.star_ok() & hotels.grade_ok()
    by_rooms = (F.desc_nulls_last("total_rooms"), "province", "city")
    sparse = removal_audit(rules, F.col("sparse_ok"), "copies", by)
    required = removal_audit(rules, F.col("required_ok"), "copies", by)
    validated, chain = hotels.validation_counts(rules, by), hotels.clean_chain_counts(rules, by)
    outputs = [
        ("drop_sparse", "lines", daily(lines.filter(hotels.sparse_ok()), "line", "line", "line_id")),
        ("sparse_audit", "report", reports(sparse)),
        ("require_fields", "lines", daily(lines.filter(hotels.required_ok()), "line", "line", "line_id")),
        ("required_audit", "report", reports(required)),
        ("validate", "lines", daily(lines.filter(valid).select(DAY, "line").distinct(), "line", "line")),
        ("validation_audit", "report", reports(validated)),
        ("clean_chain", "lines", daily(clean, "line", "line")),
        ("clean_chain_audit", "report", reports(chain)),
        ("city_stats", "lines", daily(numbered(cities), hotels.city_line(), "seq")),
        ("city_extremes", "report", reports(hotels.seeded_extremes(cities, by))),
        ("city_capacity", "lines", daily(capacity, hotels.capacity_text(), "province", "city")),
        ("city_capacity_ranking", "lines", daily(capacity, hotels.capacity_text(), *by_rooms)),
        ("province_index", "lines", daily(provinces, hotels.province_line(), "province")),
        ("province_ranking", "lines", daily(provinces, hotels.province_line(), F.desc("hotel_count"), "province")),
        ("clean_city_stats", "lines", daily(numbered(hotels.cities_of(clean_places, by)), hotels.city_line(), "seq")),
        ("clean_capacity_ranking", "lines", daily(hotels.capacity_of(clean_places, by), hotels.capacity_text(), *by_rooms)),
    ]
    _run_outputs(hotel_lines.sparkSession, out_dir.rstrip("/"), outputs, parallel_jobs)

    kept = ~F.col("header") & F.col("star_ok") & F.col("grade_ok")
    read = rules.groupBy(DAY).agg(
        F.sum("copies").alias("rows_in"),
        F.sum(F.when(~F.col("sparse_ok"), F.col("copies")).otherwise(0)).alias("removed_sparse"),
        F.sum(F.when(~F.col("required_ok"), F.col("copies")).otherwise(0)).alias("removed_required"),
        F.count_if(~F.col("header") & F.col("grade_bad")).alias("bad_grade"),
        F.count_if(~F.col("header") & ~F.col("star_ok")).alias("bad_star"),
        F.sum(F.when(~F.col("header"), F.col("copies") - 1).otherwise(0)).alias("duplicates"),
        F.count_if(kept).alias("valid_lines"),
        F.count_if(kept & F.col("sparse_ok") & F.col("required_ok")).alias("clean_lines"),
    )
    found = places.groupBy(DAY).agg(
        F.count_distinct(F.nullif("city", F.lit(""))).alias("cities"),
        F.count(F.lit(1)).alias("city_pairs"),
        F.count_distinct("province").alias("provinces"),
    )
    return read.join(found, DAY, "left").na.fill(0, ["cities", "city_pairs", "provinces"])


def run_traffic_batch(flow_lines: DataFrame, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Typed records, quarantined lines, per-phone totals lines and the top-phones report."""
    outputs = [
        ("flow_records", "table", _table(traffic.flow_records(flow_lines))),
        ("flow_rejects", "table", _table(traffic.flow_rejects(flow_lines))),
        ("flow_totals", "lines", _lines(traffic.write_flow_totals, traffic.flow_totals(flow_lines))),
        ("flow_top_phones", "report", _report(traffic.flow_top_phones(flow_lines))),
    ]
    return _run_outputs(flow_lines.sparkSession, out_dir.rstrip("/"), outputs, parallel_jobs)


def run_word_batch(
    text_lines: DataFrame, out_dir: str, parallel_jobs: int = 4, documents: DataFrame | None = None
) -> DataFrame:
    """Word counts in two outputs by word length, each sorted by word, the top words and bucket sizes.

    With ``documents``, the document corpus's word count is routed into
    ``bucket=0`` / ``bucket=1`` folders of ``document_word_count``.
    """
    counts = words.word_count(text_lines).persist(StorageLevel.MEMORY_AND_DISK)
    outputs = [
        ("bucket_0", "lines", _lines(words.write_words, counts.filter("bucket = 0"))),
        ("bucket_1", "lines", _lines(words.write_words, counts.filter("bucket = 1"))),
        ("top_words", "report", _report(words.top_of_counts(counts))),
        ("word_bucket_summary", "report", _report(words.bucket_sizes(counts))),
    ]
    if documents is not None:
        doc_counts = words.document_word_count(documents)
        outputs.append(("document_word_count", "lines", _lines(words.write_word_count, doc_counts)))
    try:
        return _run_outputs(text_lines.sparkSession, out_dir.rstrip("/"), outputs, parallel_jobs)
    finally:
        counts.unpersist()


def run_pair_batch(pair_lines: DataFrame, out_dir: str, parallel_jobs: int = 2) -> DataFrame:
    """Sorted pair lines and the quarantined lines without a valid number."""
    outputs = [
        ("pair_sort", "lines", _lines(pairs.write_pairs, pair_lines)),
        ("pair_rejects", "table", _table(pairs.pair_rejects(pair_lines))),
    ]
    return _run_outputs(pair_lines.sparkSession, out_dir.rstrip("/"), outputs, parallel_jobs)
