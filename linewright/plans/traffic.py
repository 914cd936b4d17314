"""Phone traffic jobs: parse the traffic log and total the four counters per phone.

Input is the raw ``flow_lines`` table: one tab-separated log line per row.
Fields by position: 0 event time (epoch milliseconds), 1 phone, 2 MAC,
3 client IP, 4 host, 5 site category, 6 ``up_flow`` packets, 7 ``down_flow``
packets, 8 ``up_count_flow`` bytes, 9 ``down_count_flow`` bytes, 10 HTTP status.

Counters are summed as 64-bit integers, so a phone's totals never wrap even
when single counters come near 2^31.  A sum that leaves 64 bits is NULL and
touches no other phone.  Re-sent lines and late lines count every
time they appear.  One phone may hold a large share of the log; the grouped
sums are combined inside each task before the shuffle, so that phone moves as
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.functions import (
    empty_to_null,
    field,
    field_text,
    join_text,
    parse_integer,
)
from linewright.operators import summarize, top_k
from linewright.sources import with_fields as split_lines
from linewright.sources import write_delimited

SEP = "\t"

# Field positions (0-based) in a traffic log line.
EVENT_TIME = 0
PHONE = 1
MAC = 2
IP = 3
HOST = 4
CATEGORY = 5
COUNTERS = {"up_flow": 6, "down_flow": 7, "up_count_flow": 8, "down_count_flow": 9}
STATUS = 10
# A parseable record has at least this many fields.
MIN_FIELDS = 10
# Largest epoch-millisecond value that still converts to a timestamp (64-bit microseconds).
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000
# Event times from 1970 to 9999, the range that reports by day or session use.
REPORTED_MILLIS = (0, 253_402_300_799_999)
SESSION_GAP_MILLIS = 30 * 60 * 1000
HOUR_MILLIS = 60 * 60 * 1000


def with_fields(flow_lines: DataFrame) -> DataFrame:
    """Add ``fields``: the tab-split line with trailing empty fields dropped."""
    return split_lines(flow_lines, SEP)


def is_parseable(fields: Column | str = "fields") -> Column:
    """At least ten fields, a phone, and an integer in each of the four counters."""
    ok = (F.size(fields if isinstance(fields, Column) else F.col(fields)) >= MIN_FIELDS) & (
        F.length(field_text(fields, PHONE)) > 0
    )
    for pos in COUNTERS.values():
        ok = ok & parse_integer(field(fields, pos)).isNotNull()
    # Anything undecidable (a NULL line) is a reject, so records and rejects cover every line.
    return F.coalesce(ok, F.lit(False))


def _epoch_millis(text: Column) -> Column:
    millis = parse_integer(text)
    return F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def flow_records(flow_lines: DataFrame, *keep: str) -> DataFrame:
    """Typed traffic records, one per parseable line, and the columns to ``keep``; other lines go to :func:`flow_rejects`."""
    f = F.col("fields")
    counters = [parse_integer(field(f, pos)).alias(name) for name, pos in COUNTERS.items()]
    return (
        with_fields(flow_lines)
        .filter(is_parseable())
        .select(
            "line_id",
            "received_at",
            _epoch_millis(field(f, EVENT_TIME)).alias("event_time"),
            field(f, PHONE).alias("phone"),
            field(f, MAC).alias("mac"),
            field(f, IP).alias("ip"),
            empty_to_null(field(f, HOST)).alias("host"),
            empty_to_null(field(f, CATEGORY)).alias("category"),
            *counters,
            parse_integer(field(f, STATUS), "int").alias("status"),
            *keep,
        )
    )


def flow_rejects(flow_lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed: too short, no phone, or a counter that is not an integer."""
    return with_fields(flow_lines).filter(~is_parseable()).select("line_id", "line")


def phone_counters(flow_lines: DataFrame) -> DataFrame:
    """phone and the four counters of every line that has a phone; bad counters are NULL."""
    f = F.col("fields")
    counters = [parse_integer(field(f, pos)).alias(name) for name, pos in COUNTERS.items()]
    return (
        with_fields(flow_lines)
        .select(field_text(f, PHONE).alias("phone"), *counters)
        .filter(F.length("phone") > 0)
    )


def totals_by_phone(counters: DataFrame) -> DataFrame:
    """Per phone: 64-bit sums of each counter; NULL when a phone has no integer for it or the sum is out of range."""
    return summarize(counters, ["phone"], {name: F.try_sum(name) for name in COUNTERS})


def flow_totals(flow_lines: DataFrame) -> DataFrame:
    """phone, up_flow, down_flow, up_count_flow, down_count_flow over the whole log."""
    return totals_by_phone(phone_counters(flow_lines))


def totals_text() -> Column:
    """``phone<TAB>up<TAB>down<TAB>up_count<TAB>down_count``; a NULL total is empty text."""
    return join_text(SEP, F.col("phone"), *[F.col(name) for name in COUNTERS])


def flow_totals_text(flow_lines: DataFrame) -> DataFrame:
    """phone, text: the per-phone totals as the traffic job writes them."""
    return flow_totals(flow_lines).select("phone", totals_text().alias("text"))


def write_flow_totals(totals: DataFrame, path: str) -> None:
    """Write the totals lines sorted by phone; fails if ``path`` exists."""
    write_delimited(totals, path, ["phone", *COUNTERS], SEP, order_by=["phone"])


def flow_top_phones(flow_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phones with the most bytes (up plus down), pos 1..k, ties by phone."""
    totals = flow_totals(flow_lines)
    total_bytes = F.try_add(F.coalesce("up_count_flow", F.lit(0)), F.coalesce("down_count_flow", F.lit(0)))
    ranked = totals.withColumn("total_bytes", total_bytes)
    top = top_k(ranked, [F.col("total_bytes").desc(), F.col("phone")], k)
    return top.select("pos", "phone", "total_bytes", *COUNTERS)


def approx_phone_count(flow_lines: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated number of distinct non-empty phones, from a HyperLogLog++ sketch.

    Each task builds a fixed-size sketch and only the sketches are merged, so
    the cost does not grow with the number of phones.  ``rsd`` is the target
    relative standard deviation; at 0.015 a 5% error is more than three
    standard deviations away.
    """
    phones = with_fields(flow_lines).select(field_text("fields", PHONE).alias("phone"))
    phones = phones.filter(F.length("phone") > 0)
    return phones.agg(F.approx_count_distinct("phone", rsd).cast("double").alias("distinct_phones"))


def flow_resend_audit(flow_lines: DataFrame) -> DataFrame:
    """Per phone: lines, distinct line texts, and re-sent copies (lines minus distinct texts).

    The totals count a re-sent line every time it arrives; this report shows
    how much of each phone's log is such copies.  Copies are recognised by a
    digest of the line, so whole lines are not shuffled; lines without a phone
    are left out, as in the totals.
    """
    digest = F.unhex(F.sha2(F.col("line"), 256)).alias("digest")
    phones = with_fields(flow_lines).select(field_text("fields", PHONE).alias("phone"), digest).filter(F.length("phone") > 0)
    copies = phones.groupBy("phone", "digest").agg(F.count(F.lit(1)).alias("copies"))
    per_phone = copies.groupBy("phone").agg(
        F.sum("copies").cast("bigint").alias("lines"), F.count(F.lit(1)).cast("bigint").alias("distinct_lines")
    )
    return per_phone.withColumn("resent_lines", (F.col("lines") - F.col("distinct_lines")).cast("bigint"))


# A line counts as late when it reaches the collector more than this long after its event time.
LATE_AFTER_MICROS = 24 * 3_600_000_000
MICROS_PER_HOUR = 3_600_000_000.0


def utc_day(millis: Column) -> Column:
    """The UTC date of an epoch-millisecond value, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(millis / F.lit(24 * HOUR_MILLIS)).cast("int"))


def with_event_day(flow_lines: DataFrame) -> DataFrame:
    """Add the UTC day of the event; NULL where a line has no usable record or no event time from 1970 to 9999."""
    millis = parse_integer(field("fields", EVENT_TIME))
    day = F.when(is_parseable() & millis.between(*REPORTED_MILLIS), utc_day(millis))
    return with_fields(flow_lines).withColumn("event_day", day).drop("fields")


def dated_events(flow_lines: DataFrame, *line_columns: str) -> DataFrame:
    """Parseable records with an event time from 1970 to 9999, and a digest that re-sent lines share.

    ``line_columns`` are kept from the lines as they are.
    """
    f = F.col("fields")
    return (
        with_fields(flow_lines)
        .filter(is_parseable())
        .select(
            *line_columns,
            F.sha2(F.col("line"), 256).alias("digest"),
            parse_integer(field(f, EVENT_TIME)).alias("millis"),
            field(f, PHONE).alias("phone"),
            field_text(f, CATEGORY).alias("category"),
            *[parse_integer(field(f, COUNTERS[name])).alias(name) for name in ("up_count_flow", "down_count_flow")],
            parse_integer(field(f, STATUS), "int").alias("status"),
        )
        .filter(F.col("millis").between(*REPORTED_MILLIS))
    )


def distinct_events(flow_lines: DataFrame) -> DataFrame:
    """The dated events, re-sent lines counted once.

    Copies are recognised by a digest of the line, so whole lines are not shuffled.
    """
    return dated_events(flow_lines).dropDuplicates(["digest"])


def is_late() -> Column:
    """Whether a dated event reached the collector more than a day after it happened."""
    delay_micros = F.unix_micros("received_at") - F.col("millis") * 1000
    return F.coalesce(delay_micros > LATE_AFTER_MICROS, F.lit(False))


def flow_category_days(flow_lines: DataFrame) -> DataFrame:
    """Per UTC day of the event and site category: requests, distinct phones, bytes up and down, failed requests."""
    events = distinct_events(flow_lines).withColumn("event_day", utc_day(F.col("millis")))
    return summarize(
        events,
        ["event_day", "category"],
        {
            "requests": F.count(F.lit(1)).cast("bigint"),
            "phones": F.count_distinct("phone").cast("bigint"),
            "up_count_flow": F.try_sum("up_count_flow"),
            "down_count_flow": F.try_sum("down_count_flow"),
            "failed": F.count_if(F.col("status").between(400, 599)).cast("bigint"),
        },
    )


def hours_of_phones(phone_hours: DataFrame) -> DataFrame:
    """Per hour: requests, distinct phones and bytes, from sums per phone and hour that may come in several parts."""
    sums = {name: F.try_sum(name).alias(name) for name in ("requests", "up_count_flow", "down_count_flow")}
    per_phone = phone_hours.groupBy("hour", "phone").agg(*sums.values())
    phones = F.count(F.lit(1)).alias("phones")
    return per_phone.groupBy("hour").agg(sums["requests"], phones, sums["up_count_flow"], sums["down_count_flow"])


def flow_sessions(flow_lines: DataFrame) -> DataFrame:
    """Per phone, runs of requests at most 30 minutes apart: start, end, requests and bytes.

    Requests are ordered inside each (phone, hour), so a phone with a large share
    of the log is spread over its hours.  One summary row per phone and hour then
    tells each hour where the one before it ended and how many sessions came
    earlier.
    """
    events = distinct_events(flow_lines).select(
        "phone",
        "millis",
        F.floor(F.col("millis") / HOUR_MILLIS).alias("hour"),
        "up_count_flow",
        "down_count_flow",
    )
    inside = Window.partitionBy("phone", "hour").orderBy("millis")
    starts = F.coalesce((F.col("millis") - F.lag("millis").over(inside) > SESSION_GAP_MILLIS).cast("int"), F.lit(0))
    events = events.withColumn("starts", starts).withColumn("step", F.sum("starts").over(inside))

    hours = events.groupBy("phone", "hour").agg(
        F.min("millis").alias("first"), F.max("millis").alias("last"), F.sum("starts").alias("inner")
    )
    by_hour = Window.partitionBy("phone").orderBy("hour")
    opens = F.coalesce((F.col("first") - F.lag("last").over(by_hour) > SESSION_GAP_MILLIS).cast("int"), F.lit(0))
    earlier = F.coalesce(F.sum("inner").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumn("opens", opens).select(
        "phone", "hour", (earlier + F.sum("opens").over(by_hour)).alias("before")
    )
    numbered = events.join(hours, ["phone", "hour"]).withColumn("session", F.col("before") + F.col("step"))
    sessions = numbered.groupBy("phone", "session").agg(
        F.timestamp_millis(F.min("millis")).alias("started_at"),
        F.timestamp_millis(F.max("millis")).alias("ended_at"),
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.try_add(F.try_sum("up_count_flow"), F.try_sum("down_count_flow")).alias("total_bytes"),
    )
    return sessions.drop("session")


def flow_arrival_delays(flow_lines: DataFrame) -> DataFrame:
    """Per arrival day (UTC): parseable lines, lines late by more than a day, and the largest delay in hours.

    Lines are counted on the day they reached the collector.  Only parseable
    records with an event time take part.  The largest delay tells how long an
    event-time watermark would have to wait to keep every late line.
    """
    records = flow_records(flow_lines).filter(F.col("event_time").isNotNull())
    delay_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    per_day = records.select(
        utc_day(F.unix_millis("received_at")).alias("arrival_day"),
        (delay_micros > LATE_AFTER_MICROS).alias("late"),
        delay_micros.alias("delay"),
    )
    return summarize(
        per_day,
        ["arrival_day"],
        {
            "lines": F.count(F.lit(1)).cast("bigint"),
            "late_lines": F.count_if("late").cast("bigint"),
            "max_delay_hours": (F.max("delay") / F.lit(MICROS_PER_HOUR)).cast("double"),
        },
    )
