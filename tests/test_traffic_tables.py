"""The traffic table loaded by arrival day, the hourly stream and the usage groups of phones."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np

from linewright import streaming
from linewright.plans import loads, segments
from tests.conftest import normalize

FLOW_SCHEMA = "line_id bigint, received_at timestamp, line string"
DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 10, 1, 8, tzinfo=dt.timezone.utc)

# Every line below is made up for these tests, malformed ones on purpose.


def line(at: dt.datetime, phone: str = "100", up: object = 1, down: object = 2) -> str:
    return f"{int(at.timestamp() * 1000)}\t{phone}\tm\ti\th\tc\t1\t1\t{up}\t{down}\t200"


def table(spark, rows):
    return spark.createDataFrame([(i, at, text) for i, (at, text) in enumerate(rows, 1)], FLOW_SCHEMA)


LOG = [
    (T0, line(T0)),
    (T0, line(T0)),
    (T0, "short"),
    (T0, line(T0, up="-")),
    (T0 + DAY, line(T0)),
    (T0 + DAY, line(T0 - 3 * DAY, "101")),
    (T0 + DAY, line(T0 + DAY, "102")),
    (T0 + 2 * DAY, "x" + line(T0)),
    (T0 + 2 * DAY, None),
    (T0 + 3 * DAY, line(T0 + DAY, "102")),
    (T0 + 3 * DAY, line(T0 + 9 * DAY, "103")),
]
REPORT = {
    T0.date(): (4, 2, 1, 1, 0, 1),
    (T0 + DAY).date(): (3, 0, 1, 2, 1, 2),
    (T0 + 2 * DAY).date(): (2, 2, 0, 0, 0, 0),
    (T0 + 3 * DAY).date(): (2, 0, 1, 1, 0, 1),
}


def stored(spark, root, part):
    return normalize(spark.read.parquet(os.path.join(root, part)).collect())


def test_days_loaded_together_alone_and_again(spark, scratch_dir):
    log = table(spark, LOG)
    together, alone = os.path.join(scratch_dir, "together"), os.path.join(scratch_dir, "alone")
    assert {r[0]: tuple(r)[1:] for r in loads.load_traffic_days(log, together).collect()} == REPORT
    for day, expected in REPORT.items():
        assert [tuple(r) for r in loads.load_traffic_days(log, alone, day, day).collect()] == [(day, *expected)]
    for part in ("records", "rejects", "loads"):
        assert stored(spark, alone, part) == stored(spark, together, part)
    assert {name for name in os.listdir(f"{alone}/records") if name.startswith("event_day=")} == {
        f"event_day={(T0 + n * DAY).date()}" for n in (-3, 0, 1, 9)
    }

    before = stored(spark, alone, "records")
    again = (T0 + DAY).date()
    assert [tuple(r) for r in loads.load_traffic_days(log, alone, again, again).collect()] == [(again, *REPORT[again])]
    assert stored(spark, alone, "records") == before
    no_lines = dt.date(2020, 1, 1)
    assert loads.load_traffic_days(log, alone, no_lines, no_lines).count() == 0


def test_hours_of_a_restarted_stream(spark, scratch_dir):
    incoming, ckpt = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "ckpt")
    far = dt.datetime(2099, 1, 1, tzinfo=dt.timezone.utc)
    batches = [
        [(T0, line(T0)), (T0, line(T0)), (T0, line(T0, "101")), (T0, line(far, "102")), (T0, "short")],
        # The same line again, one that is a day late to the second, one later than that, and the far future again.
        [(T0 + DAY, line(T0)), (T0 + DAY, line(T0, "103")), (T0 + DAY, line(T0 - dt.timedelta(seconds=1))), (T0 + DAY, line(far, "102"))],
        [(T0 + 9 * DAY, line(T0 + 9 * DAY, "101", 2**62, 0)), (T0 + 9 * DAY, line(T0, "104"))],
        [(T0 + 20 * DAY, line(T0 + 20 * DAY)), (T0 + 20 * DAY, line(far, "102"))],
    ]
    for rows in batches:
        table(spark, rows).coalesce(1).write.mode("append").parquet(incoming)
        hours = streaming.flow_hours_stream(spark, incoming, os.path.join(scratch_dir, "t"), ckpt)
    got = {r.hour.astimezone(dt.timezone.utc): tuple(r)[1:] for r in streaming.stored_flow_hours(hours).collect()}
    assert got == {
        T0: (3, 3, 3, 6),
        T0 + 9 * DAY: (1, 1, 2**62, 0),
        T0 + 20 * DAY: (1, 1, 1, 2),
        far: (1, 1, 1, 2),
    }
    assert spark.read.parquet(os.path.join(scratch_dir, "t", "late")).count() == 2
    # Only lines that could still come again in time are remembered: the last one and that of the far future.
    assert spark.read.format("statestore").load(os.path.join(ckpt, "hours")).count() == 2


def usage(spark, rows):
    return spark.createDataFrame([(f"{i:03}", *row) for i, row in enumerate(rows)], "phone string, requests bigint, up_bytes bigint, down_bytes bigint")


def test_groups_are_close_and_serve_later_logs(spark, scratch_dir):
    rng = np.random.default_rng(5)
    rows = [tuple(int(v) for v in np.exp(rng.normal(mean, 0.4, 3))) for mean in (2, 4, 6, 9, 12) for _ in range(40)]
    phones = usage(spark, rows)
    path = os.path.join(scratch_dir, "groups")
    segments.learn_groups(phones).write.parquet(path)
    groups = spark.read.parquet(path)
    got = {r.phone: r.segment for r in segments.assign_groups(phones, groups).collect()}

    points = np.log1p(np.array(rows, dtype=float))
    points = (points - points.mean(0)) / points.std(0)
    own = np.array([got[f"{i:03}"] for i in range(len(rows))])
    assert sorted(set(own)) == [1, 2, 3, 4, 5]
    centers = np.array([points[own == s].mean(0) for s in range(1, 6)])
    distances = ((points[:, None] - centers) ** 2).sum(2)
    planted = sum(((points[i : i + 40] - points[i : i + 40].mean(0)) ** 2).sum() for i in range(0, 200, 40))
    assert distances[np.arange(200), own - 1].sum() <= 1.2 * planted
    assert (distances.argmin(1) + 1 != own).mean() <= 0.01
    total = np.array(rows)[:, 1:].sum(1)
    assert all(a < b for a, b in itertools.pairwise(total[own == s].mean() for s in range(1, 6)))

    later = segments.assign_groups(usage(spark, [rows[0], rows[-1]]), groups).collect()
    assert [r.segment for r in sorted(later)] == [own[0], own[-1]]


def test_few_positions_are_groups_of_their_own(spark):
    phones = usage(spark, [(1, 5, 5), (1, 5, 5), (1, -3, 0), (1, 0, 0), (1, 900, 1)])
    got = segments.assign_groups(phones, segments.learn_groups(phones)).collect()
    assert [r.segment for r in sorted(got)] == [2, 2, 1, 1, 3]
    same = usage(spark, [(1, 5, 5), (1, 5, 5)])
    assert [r.segment for r in segments.assign_groups(same, segments.learn_groups(same)).collect()] == [1, 1]
