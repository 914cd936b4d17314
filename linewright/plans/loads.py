"""Loading the traffic log into a table stored by the day of the event, one arrival day after the other.

Under the table's folder lie

* ``records/event_day=.../arrival_day=...``: the typed records, each line text once;
* ``rejects/arrival_day=...``: lines without a usable record or event time;
* ``loads/arrival_day=...``: what the load of that arrival day did.

A load replaces exactly the folders of its own arrival days, so one that failed
or is repeated leaves the same records behind.  Any range of arrival days is
one run: loading a single day or a whole history reads its input the same number
of times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.plans import traffic

REPORT = ("arrival_day", "lines_in", "rejected", "repeated", "loaded", "late", "days_changed")


def _replace_days(rows: DataFrame, folder: str, *days: str) -> None:
    """Write ``rows`` by the given day columns; folders of other days stay as they are."""
    balanced = rows.hint("rebalance", *days)
    balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*days).parquet(folder)


def _stored(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def load_traffic_days(
    flow_lines: DataFrame, table_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Load the lines that arrived from ``first`` to ``last`` (UTC days, both included; default: all).

    Lines with the same text are loaded once: by the first day that has them, or not at
    all if the load of another day stored them before.  Returns the report of these
    days: lines read, rejected, repeated and loaded, loaded records of earlier event
    days, and how many event days got new records.
    """
    spark = flow_lines.sparkSession
    arrival_day = traffic.utc_day(F.unix_millis("received_at"))
    lines = flow_lines.select("line_id", "received_at", "line", arrival_day.alias("arrival_day"))
    if first is not None:
        lines = lines.filter(F.col("arrival_day") >= F.lit(first))
    if last is not None:
        lines = lines.filter(F.col("arrival_day") <= F.lit(last))

    oldest, newest = lines.agg(F.min("arrival_day"), F.max("arrival_day")).first()
    if oldest is None:
        return spark.createDataFrame([], "arrival_day date, " + ", ".join(f"{name} bigint" for name in REPORT[1:]))
    these_days = F.col("arrival_day").between(F.lit(oldest), F.lit(newest))

    marked = traffic.with_event_day(lines)
    good = marked.filter(F.col("event_day").isNotNull())
    texts = good.groupBy("event_day", F.sha2("line", 256).alias("digest")).agg(
        F.min(F.struct("arrival_day", "line_id", "received_at", "line")).alias("row")
    )
    before = _stored(spark, f"{table_dir}/records")
    if before is not None:
        # Equal texts have equal event days, so only the days that this load touches are read.
        touched = [r.event_day for r in good.select("event_day").distinct().collect()]
        known = before.filter(~these_days & F.col("event_day").isin(touched)).select("event_day", "digest")
        texts = texts.join(known, ["event_day", "digest"], "left_anti")
    records = traffic.flow_records(texts.select("row.*", "event_day", "digest"), "digest", "event_day", "arrival_day")
    _replace_days(records, f"{table_dir}/records", "event_day", "arrival_day")
    _replace_days(marked.filter(F.col("event_day").isNull()).drop("event_day"), f"{table_dir}/rejects", "arrival_day")

    read = marked.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("lines_in"), F.count_if(F.col("event_day").isNull()).alias("rejected")
    )
    stored = _stored(spark, f"{table_dir}/records")
    per_day = (records.limit(0) if stored is None else stored.filter(these_days)).groupBy("arrival_day", "event_day").count()
    loaded = per_day.groupBy("arrival_day").agg(
        F.sum("count").alias("loaded"),
        F.sum(F.when(F.col("event_day") < F.col("arrival_day"), F.col("count"))).alias("late"),
        F.count(F.lit(1)).alias("days_changed"),
    )
    report = read.join(loaded, "arrival_day", "left").fillna(0, ["loaded", "late", "days_changed"])
    report = report.withColumn("repeated", F.col("lines_in") - F.col("rejected") - F.col("loaded"))
    _replace_days(report.select(*REPORT), f"{table_dir}/loads", "arrival_day")
    return spark.read.parquet(f"{table_dir}/loads").filter(these_days).select(*REPORT)
