"""Incremental jobs: keep per-key tables current as new line files arrive in a folder.

Each job reads arriving Parquet files of one raw table (same columns as the
batch table) with a file stream, aggregates them with a streaming ``groupBy``
whose running totals live in Spark's checkpointed state store, and stores
the updated keys of every batch in a :class:`~linewright.streaming.stored.KeyedTable`.
There is no watermark: late and re-sent lines always count.  By default a
job processes the files that have arrived and returns when they are stored
(``availableNow``); with ``processing_time`` (e.g. ``"5 minutes"``) it keeps
running on that trigger and returns at once, and the table can be read while
it runs (``spark.streams`` lists and stops the queries).  Because the
aggregation rules are the batch jobs' own functions, the stored table after
the whole stream equals the batch result, whatever the batch boundaries, and a
stopped job restarts from its checkpoint without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linewright.operators import length_bucket, tokenize
from linewright.plans import hotels, traffic, words
from linewright.sources.tables import FLOW_LINES, HOTEL_LINES, SCHEMAS, TEXT_LINES
from linewright.streaming.stored import BATCH, KeyedTable


# Files of one micro-batch, at most.
MAX_FILES = 1000
# Spark passes over files older than this behind the newest one; a hundred years means none.
MAX_FILE_AGE = "36500d"


def line_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Stream of rows from Parquet files arriving in ``source_dir``, oldest files first.

    The schema is declared, so a stream can start before the first file lands.
    A file counts however old it is: moving a finished export keeps its old time.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source_dir)
    )


def start_upsert(
    aggregated: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start writing a streaming aggregate into ``table`` with ``update`` output mode.

    ``available_now`` processes what has arrived and stops; otherwise the query
    keeps running with the given ``processing_time`` trigger.
    ``state_partitions`` fixes how many partitions hold the running totals on a
    query's first start (default: ``spark.sql.shuffle.partitions``); a restart
    keeps the count recorded in its checkpoint.

    Batch numbers and totals belong to the checkpoint, so a table that holds rows is
    refused when its checkpoint is missing.
    """
    if table.read() is not None and not _exists(table.spark, checkpoint):
        raise ValueError(f"{table.root} was written from another checkpoint than {checkpoint}; use that or a new table folder")
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(table.store)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return _start(writer, aggregated.sparkSession, state_partitions)


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query; the session's settings are copied into the query when it starts."""
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _start_table(
    aggregated: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    state_partitions: int | None,
    processing_time: str | None,
) -> StreamingQuery:
    return start_upsert(
        aggregated,
        table,
        checkpoint,
        available_now=processing_time is None,
        processing_time=processing_time,
        state_partitions=state_partitions,
    )


def _finish(processing_time: str | None, *queries: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to drain; a continuous run keeps going in the background."""
    if processing_time is None:
        for q in queries:
            q.awaitTermination()


# Traffic totals


def flow_totals_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int = MAX_FILES,
    schema: StructType | str | None = None,
    state_partitions: int | None = None,
    processing_time: str | None = None,
) -> KeyedTable:
    """Upsert per-phone traffic totals from arriving log files; set malformed lines aside.

    Malformed lines are appended to ``<table_root>/rejects`` by a file sink,
    which keeps its own exactly-once log.
    """
    lines = line_stream(spark, source_dir, schema or SCHEMAS[FLOW_LINES], max_files_per_trigger)
    table = KeyedTable(spark, f"{table_root}/totals", ["phone"])
    totals = traffic.totals_by_phone(traffic.phone_counters(lines))
    q_totals = start_upsert(
        totals,
        table,
        f"{checkpoint_root}/totals",
        available_now=processing_time is None,
        processing_time=processing_time,
        state_partitions=state_partitions,
    )
    rejects = (
        traffic.flow_rejects(lines)
        .writeStream.format("parquet")
        .option("path", rejects_path(table_root))
        .option("checkpointLocation", f"{checkpoint_root}/rejects")
    )
    if processing_time is None:
        rejects = rejects.trigger(availableNow=True)
    else:
        rejects = rejects.trigger(processingTime=processing_time)
    _finish(processing_time, q_totals, rejects.start())
    return table


def rejects_path(table_root: str) -> str:
    """Folder of the traffic lines a :func:`flow_totals_stream` set aside."""
    return f"{table_root.rstrip('/')}/rejects"


def stored_flow_rejects(spark: SparkSession, table_root: str) -> DataFrame:
    """line_id, line of every traffic line the stream could not parse (empty before any arrives)."""
    try:
        return spark.read.parquet(rejects_path(table_root)).select("line_id", "line")
    except AnalysisException:
        return spark.createDataFrame([], "line_id bigint, line string")


def _current(table: KeyedTable, empty_schema: str) -> DataFrame:
    """The stored rows, or an empty table with ``empty_schema`` while nothing is committed."""
    rows = table.read()
    return table.spark.createDataFrame([], empty_schema) if rows is None else rows


def stored_flow_totals(table: KeyedTable) -> DataFrame:
    """The current per-phone totals of a :func:`flow_totals_stream` table."""
    schema = "phone string, " + ", ".join(f"{name} bigint" for name in traffic.COUNTERS)
    return _current(table, schema).select("phone", *traffic.COUNTERS)


# Hourly traffic

# How long the stream remembers a line after its event time.  Lines count up to a day after it; the
# hour on top allows for arrival files that overlap a little.
REMEMBERED = "25 hours"
PHONE_HOURS = "phone string, hour timestamp, requests bigint, up_count_flow bigint, down_count_flow bigint"


def flow_hours_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int = MAX_FILES,
    schema: StructType | str | None = None,
    state_partitions: int | None = None,
    processing_time: str | None = None,
) -> KeyedTable:
    """Keep requests, phones and bytes per hour of event time current; set records late by more than a day aside.

    Files must arrive in the order of ``received_at``; within one micro-batch any order will do.
    Spark's state holds a digest of every counted line, to count re-sent lines once, and
    forgets it when the line could only come back late.  What is forgotten follows the
    collector's clock: the watermark is the smaller one of event and arrival times, so a
    record dated in the future takes no other record's place.

    Every batch stores its sums per phone and hour under ``<table_root>/phones``, by event day,
    and then adds up the hours of the days that it touched.  Late records are appended
    to ``<table_root>/late``.
    """
    lines = line_stream(spark, source_dir, schema or SCHEMAS[FLOW_LINES], max_files_per_trigger)
    events = traffic.dated_events(lines, "received_at").withColumn("event_time", F.timestamp_millis("millis"))
    counted = events.filter(~traffic.is_late()).withWatermark("event_time", REMEMBERED)
    # Gives no rows but those without an arrival time, which carry no digest and are left out below.
    clock = lines.select(F.col("received_at").alias("event_time")).withWatermark("event_time", REMEMBERED)
    clock = clock.filter(F.col("event_time").isNull())
    distinct = counted.unionByName(clock, allowMissingColumns=True).dropDuplicates(["digest", "event_time"])

    table = KeyedTable(spark, f"{table_root}/hours", ["hour"])
    phones = f"{table_root}/phones"

    def store(batch: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_millis(F.floor(F.col("millis") / traffic.HOUR_MILLIS) * traffic.HOUR_MILLIS)
        sums = (
            batch.filter(F.col("digest").isNotNull())
            .groupBy("phone", traffic.utc_day(F.col("millis")).alias("day"), hour.alias("hour"))
            .agg(
                F.count(F.lit(1)).alias("requests"),
                F.try_sum("up_count_flow").alias("up_count_flow"),
                F.try_sum("down_count_flow").alias("down_count_flow"),
            )
            .persist()
        )
        # Ranges of hours keep the files few, however many days a batch covers.
        by_hour = sums.repartitionByRange("hour", "phone")
        by_hour.write.mode("overwrite").partitionBy("day").parquet(f"{phones}/{BATCH}={batch_id}")
        days = [r.day for r in sums.select("day").distinct().collect()]
        sums.unpersist()
        stored = batch.sparkSession.read.schema(f"{PHONE_HOURS}, {BATCH} bigint, day date").parquet(phones)
        touched = stored.filter((F.col(BATCH) <= batch_id) & F.col("day").isin(days))
        table.store(traffic.hours_of_phones(touched), batch_id)

    hours = distinct.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoint_root}/hours")
    late = (
        events.filter(traffic.is_late())
        .drop("digest", "millis")
        .writeStream.format("parquet")
        .option("path", f"{table_root}/late")
        .option("checkpointLocation", f"{checkpoint_root}/late")
    )
    trigger = {"availableNow": True} if processing_time is None else {"processingTime": processing_time}
    _finish(processing_time, _start(hours.trigger(**trigger), spark, state_partitions), late.trigger(**trigger).start())
    return table


def stored_flow_hours(table: KeyedTable) -> DataFrame:
    """hour, requests, phones, up_count_flow, down_count_flow of every hour counted so far."""
    schema = "hour timestamp, requests bigint, phones bigint, up_count_flow bigint, down_count_flow bigint"
    return _current(table, schema).select("hour", "requests", "phones", "up_count_flow", "down_count_flow")


# Hotel lines


def hotel_dedupe_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int = MAX_FILES,
    schema: StructType | str | None = None,
    state_partitions: int | None = None,
    processing_time: str | None = None,
) -> KeyedTable:
    """Keep one row per distinct hotel line with its copies and smallest line_id."""
    lines = line_stream(spark, source_dir, schema or SCHEMAS[HOTEL_LINES], max_files_per_trigger)
    table = KeyedTable(spark, table_root, ["line"])
    dedupe = hotels.hotel_dedupe_lines(lines)
    _finish(processing_time, _start_table(dedupe, table, checkpoint_root, state_partitions, processing_time))
    return table


def stored_hotel_dedupe(table: KeyedTable) -> DataFrame:
    """line, copies, first_line_id of every distinct hotel line seen so far."""
    return _current(table, "line string, copies bigint, first_line_id bigint").select("line", "copies", "first_line_id")


def city_stats_incremental(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int = MAX_FILES,
    schema: StructType | str | None = None,
    state_partitions: int | None = None,
    processing_time: str | None = None,
) -> KeyedTable:
    """Merge arriving hotel export files into the stored per-city totals.

    The stored table keeps additive totals per city; late files simply add to
    the cities they touch.  Means and city numbers are derived when reading.
    """
    lines = line_stream(spark, source_dir, schema or SCHEMAS[HOTEL_LINES], max_files_per_trigger)
    sums = hotels.city_sums(hotels.city_values(hotels.records(lines)))
    table = KeyedTable(spark, table_root, ["city"])
    _finish(processing_time, _start_table(sums, table, checkpoint_root, state_partitions, processing_time))
    return table


def stored_city_stats(table: KeyedTable) -> DataFrame:
    """seq, city, total_bookings, avg_grade, total_reviews from the stored per-city totals."""
    schema = (
        "city string, total_bookings bigint, grade_sum decimal(38,12), long_grade_sum double, grade_rows bigint, "
        "any_nan boolean, total_reviews bigint"
    )
    return hotels.number_cities(hotels.city_from_sums(_current(table, schema)))


# Word counts


def word_count_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int = MAX_FILES,
    schema: StructType | str | None = None,
    state_partitions: int | None = None,
    processing_time: str | None = None,
) -> KeyedTable:
    """Upsert token counts from arriving text line files."""
    lines = line_stream(spark, source_dir, schema or SCHEMAS[TEXT_LINES], max_files_per_trigger)
    tokens = tokenize(lines, "line")
    counts = tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    table = KeyedTable(spark, table_root, ["word"])
    _finish(processing_time, _start_table(counts, table, checkpoint_root, state_partitions, processing_time))
    return table


def stored_word_count(table: KeyedTable) -> DataFrame:
    """word, n, bucket from the stored token counts."""
    counts = _current(table, "word string, n bigint")
    return counts.select("word", "n", length_bucket("word", words.BUCKET_THRESHOLD).alias("bucket"))
