"""Run one job over a data folder and write its result.

    spark-submit --py-files linewright.zip linewright/__main__.py city_stats /data/raw /out/city_stats
    python -m linewright word_count /data/raw /out/words --format parquet

The data folder holds the raw tables (``flow_lines.parquet``, ``hotel_lines.parquet``,
...).  With ``--input text`` it is a text file, folder or glob of raw lines
instead, and the result is written as text unless ``--format parquet`` is given.
``rank_capacity_lines`` and ``rank_province_lines`` rank the text lines that
``city_capacity`` and ``province_reject_index`` wrote.  The output folder must not exist.
``--format parquet`` (the default) writes the result table; ``--format text``
writes the job's own line format in its own order, or else the result's ``text``
column, in ``pos`` order when it has one.  The batch runs
(``hotel_batch_run``, ``traffic_batch_run``, ...) write all their outputs into
the output folder and print the manifest; ``--start`` / ``--end`` (ISO times)
limit the hotel run to one arrival window.  ``city_stats`` and the hotel
cleaning jobs also print their report (spotlight cities, rows removed).  Jobs
that keep numbered rows need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from linewright import jobs
from linewright.plans import batch, hotels, loads, pairs, traffic, words
from linewright.sources import read_line_files, read_lines
from linewright.sources.tables import FLOW_LINES, HOTEL_LINES, PAIR_LINES, TEXT_LINES, read_table



def _written(compute, write):
    """Write what ``compute`` makes of the lines."""
    return lambda lines, path: write(compute(lines), path)


_sorted = hotels.write_sorted_lines
_city_lines = _written(hotels.city_stats, hotels.write_city_stats)
_capacity_lines = _written(hotels.city_capacity, hotels.write_capacity)
_province_lines = _written(hotels.province_reject_index, hotels.write_province_lines)
_flow_lines = _written(traffic.flow_totals, traffic.write_flow_totals)

# Jobs over raw lines: job -> (table of raw lines, result table, how to write its lines or None if it has no line format).
LINE_JOBS = {
    "word_count": (TEXT_LINES, words.word_count, _written(words.word_count, words.write_word_count)),
    "pair_sort": (PAIR_LINES, pairs.pair_sort, pairs.write_pairs),
    "flow_totals": (FLOW_LINES, traffic.flow_totals, _flow_lines),
    "flow_totals_text": (FLOW_LINES, traffic.flow_totals_text, _flow_lines),
    "hotel_drop_sparse": (HOTEL_LINES, hotels.hotel_drop_sparse, _written(hotels.hotel_drop_sparse, _sorted)),
    "hotel_drop_sparse_records": (HOTEL_LINES, hotels.hotel_drop_sparse_records, None),
    "hotel_require_fields": (HOTEL_LINES, hotels.hotel_require_fields, _written(hotels.hotel_require_fields, _sorted)),
    "hotel_validate": (HOTEL_LINES, hotels.hotel_validate, _written(hotels.hotel_validate, _sorted)),
    "hotel_clean_chain": (HOTEL_LINES, hotels.hotel_clean_chain, _written(hotels.hotel_clean_chain, _sorted)),
    "city_stats": (HOTEL_LINES, hotels.city_stats, _city_lines),
    "city_stats_text": (HOTEL_LINES, hotels.city_stats_text, _city_lines),
    "city_extremes": (HOTEL_LINES, hotels.city_extremes, _city_lines),
    "clean_city_stats": (HOTEL_LINES, hotels.clean_city_stats, _written(hotels.clean_city_stats, hotels.write_city_stats)),
    "city_capacity": (HOTEL_LINES, hotels.city_capacity, _capacity_lines),
    "city_capacity_text": (HOTEL_LINES, hotels.city_capacity_text, _capacity_lines),
    "city_capacity_ranking": (
        HOTEL_LINES,
        hotels.city_capacity_ranking,
        _written(hotels.city_capacity_ranking, hotels.write_capacity),
    ),
    "clean_capacity_ranking": (
        HOTEL_LINES,
        hotels.clean_capacity_ranking,
        _written(hotels.clean_capacity_ranking, hotels.write_capacity),
    ),
    "province_reject_index": (HOTEL_LINES, hotels.province_reject_index, _province_lines),
    "province_reject_text": (HOTEL_LINES, hotels.province_reject_text, _province_lines),
    "province_ranking": (HOTEL_LINES, hotels.province_ranking, _written(hotels.province_ranking, hotels.write_province_lines)),
}

# Jobs over lines that another job wrote; they read text only.
FILE_JOBS = {"rank_capacity_lines": hotels.rank_capacity_lines, "rank_province_lines": hotels.rank_province_lines}

# Runs over raw lines that write several outputs.
BATCH_RUNS = {
    "hotel_batch_run": batch.run_hotel_batch,
    "hotel_batch_window": batch.run_hotel_days,
    "traffic_batch_run": batch.run_traffic_batch,
    "traffic_daily_load": loads.load_traffic_days,
    "word_batch_run": batch.run_word_batch,
    "pair_batch_run": batch.run_pair_batch,
}

# Jobs whose run also prints a report to the console: job -> report over the same lines.
REPORTS = {
    "city_stats": hotels.city_spotlight,
    "city_extremes": hotels.city_extremes,
    "hotel_drop_sparse": hotels.hotel_sparse_audit,
    "hotel_drop_sparse_records": hotels.hotel_sparse_records_audit,
    "hotel_require_fields": hotels.hotel_required_audit,
    "hotel_validate": hotels.hotel_validation_audit,
    "hotel_clean_chain": hotels.hotel_clean_chain_audit,
}


def available_jobs() -> dict[str, object]:
    """Job name -> function taking (spark, data_dir)."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    names = sorted({*known, *FILE_JOBS})
    parser = argparse.ArgumentParser(prog="linewright", description="Run one job over a folder of raw line tables.")
    parser.add_argument("job", choices=names, metavar="job", help="one of: " + ", ".join(names))
    parser.add_argument("data_dir", help="folder holding the raw line tables, or text files of lines")
    parser.add_argument("out_dir", help="output folder (must not exist, except for traffic_daily_load, which adds to its table)")
    parser.add_argument("--input", choices=("tables", "text"), default="tables", help="what data_dir holds")
    parser.add_argument("--format", choices=("parquet", "text"), help="default: parquet for tables, text for text")
    parser.add_argument("--start", type=dt.datetime.fromisoformat, help="first arrival time (hotel batch run)")
    parser.add_argument("--end", type=dt.datetime.fromisoformat, help="arrival time bound, exclusive (hotel batch run)")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="load this arrival day only (traffic daily load)")
    args = parser.parse_args(argv)
    from_text = args.input == "text" or args.job in FILE_JOBS
    if from_text and args.job not in {*LINE_JOBS, *BATCH_RUNS, *FILE_JOBS}:
        parser.error(f"{args.job} reads tables; --input text is for: {', '.join(sorted({*LINE_JOBS, *BATCH_RUNS}))}")
    as_text = (args.format or ("text" if from_text else "parquet")) == "text"

    spark = SparkSession.builder.appName(f"linewright-{args.job}").getOrCreate()
    if args.job in FILE_JOBS:
        ranked = FILE_JOBS[args.job](read_lines(spark, args.data_dir))
        if as_text:
            hotels.write_ranked_lines(ranked, args.out_dir)
        else:
            ranked.write.mode("errorifexists").parquet(args.out_dir)
        return 0
    if args.job in LINE_JOBS:
        table, compute, write = LINE_JOBS[args.job]
        if as_text and write is None:
            parser.error(f"{args.job} has no line format; use --format parquet")
        lines = read_line_files(spark, args.data_dir) if from_text else read_table(spark, args.data_dir, table)
        if as_text:
            write(lines, args.out_dir)
        else:
            compute(lines).write.mode("errorifexists").parquet(args.out_dir)
        if args.job in REPORTS:
            REPORTS[args.job](lines).show(truncate=False)
        return 0
    job = known[args.job]
    if args.job in BATCH_RUNS:
        window = {k: v for k, v in (("start", args.start), ("end", args.end)) if args.job == "hotel_batch_run" and v is not None}
        if args.job == "traffic_daily_load" and args.day is not None:
            window = {"first": args.day, "last": args.day}
        if from_text:
            manifest = BATCH_RUNS[args.job](read_line_files(spark, args.data_dir), args.out_dir, **window)
        else:
            manifest = job(spark, args.data_dir, out_dir=args.out_dir, **window)
        manifest.show(1000, truncate=False)
        return 0
    result = job(spark, args.data_dir)
    if as_text:
        if "text" not in result.columns:
            parser.error(f"{args.job} has no text column; use --format parquet")
        ordered = result.orderBy("pos") if "pos" in result.columns else result
        ordered.select("text").write.mode("errorifexists").text(args.out_dir)
    else:
        result.write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
