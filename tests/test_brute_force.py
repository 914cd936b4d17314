"""Random dirty lines: the jobs against a plain-Python statement of the same rules."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linewright.plans import hotels, traffic

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Field values are made up for these tests; several are malformed on purpose.
HOTEL_VALUES = ["", " ", "x", "grade", "NaN", "4.5", "4.50", "5", "5.0", "-1", "+3", "7.25", "暂无", "约120",
                "n/a", "12", "0042", "9\r", "4.5\n", "五星", "五星 ", "三星", "经济型", "北京市", "北京", "上海市 "]
FLOW_VALUES = ["", "-", "x", "0", "7", "+12", "-3", "2147483647", "1788224341226", "138", "1.5", " 4", "5\r"]

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
STARS = {"一星", "二星", "三星", "四星", "五星"}


def split(line: str, sep: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def get(fields: list[str], i: int) -> str:
    return fields[i] if i < len(fields) else ""


def as_int(text: str) -> int | None:
    return int(text) if INT.fullmatch(text) else None


def as_grade(text: str) -> float | None:
    if text == "NaN":
        return math.nan
    return float(text) if DEC.fullmatch(text) else None


def hotel_line(values: list[str], trailing: int) -> str:
    return ",".join(values) + "," * trailing


hotel_lines_strategy = st.lists(
    st.builds(hotel_line, st.lists(st.sampled_from(HOTEL_VALUES), min_size=0, max_size=26), st.integers(0, 3)),
    min_size=1,
    max_size=40,
)


def hotel_frame(spark, lines):
    rows = [(i, "f", i + 1, None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no int, received_at timestamp, line string")


def is_record(line: str) -> bool:
    return line.strip(" \t\r\n\f\v") != "" and get(split(line, ","), 11) != "grade"


@SETTINGS
@given(hotel_lines_strategy)
def test_city_stats_match_brute_force(spark, lines):
    totals = defaultdict(lambda: [0, Fraction(0), 0, False, 0])
    for line in lines:
        if not is_record(line):
            continue
        f = split(line, ",")
        city = get(f, 4)
        if city == "":
            continue
        t = totals[city]
        t[0] += as_int(get(f, 14)) or 0
        grade_text = get(f, 11)
        t[1] += Fraction(grade_text) if DEC.fullmatch(grade_text) else 0
        t[2] += 1
        t[3] = t[3] or grade_text == "NaN"
        t[4] += as_int(get(f, 12)) or 0
    expected = {}
    for seq, city in enumerate(sorted(totals, key=lambda c: c.encode("utf-8")), start=1):
        b, g, n, nan, r = totals[city]
        expected[city] = (seq, b, "nan" if nan else float(g) / n, r)
    got = {
        row.city: (row.seq, row.total_bookings, "nan" if math.isnan(row.avg_grade) else row.avg_grade, row.total_reviews)
        for row in hotels.city_stats(hotel_frame(spark, lines)).collect()
    }
    assert got == expected


@SETTINGS
@given(hotel_lines_strategy)
def test_validation_and_chain_match_brute_force(spark, lines):
    def valid(line: str, inclusive: bool = False) -> bool:
        f = split(line, ",")
        g = as_grade(get(f, 11))
        ok_grade = g is not None and not math.isnan(g) and (g <= 5 if inclusive else g < 5)
        return get(f, 7) in STARS and ok_grade

    non_header = [line for line in lines if get(split(line, ","), 11) != "grade"]
    distinct = set(non_header)
    expected_valid = sorted(line for line in distinct if valid(line))
    assert sorted(r.line for r in hotels.hotel_validate(hotel_frame(spark, lines)).collect()) == expected_valid

    def bad_grade(line: str) -> bool:
        g = as_grade(get(split(line, ","), 11))
        return g is not None and not math.isnan(g) and g > 5

    audit = hotels.hotel_validation_audit(hotel_frame(spark, lines)).first().asDict()
    assert audit == {
        "bad_grade": sum(bad_grade(line) for line in distinct),
        "bad_star": sum(get(split(line, ","), 7) not in STARS for line in distinct),
        "duplicates": len(non_header) - len(distinct),
    }

    sparse_ok = [line for line in lines if sum(p == "" for p in split(line, ",")) <= 3]
    required = [line for line in sparse_ok if all(get(split(line, ","), i) != "" for i in (7, 11, 12))]
    chain = {line for line in required if get(split(line, ","), 11) != "grade" and valid(line)}
    assert sorted(r.line for r in hotels.hotel_clean_chain(hotel_frame(spark, lines)).collect()) == sorted(chain)


def flow_line(values: list[str], trailing: int) -> str:
    return "\t".join(values) + "\t" * trailing


flow_lines_strategy = st.lists(
    st.builds(flow_line, st.lists(st.sampled_from(FLOW_VALUES), min_size=0, max_size=12), st.integers(0, 2)),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(flow_lines_strategy)
def test_traffic_jobs_match_brute_force(spark, lines):
    rows = [(i, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")

    def parseable(line: str) -> bool:
        f = split(line, "\t")
        return len(f) >= 10 and get(f, 1) != "" and all(as_int(get(f, i)) is not None for i in range(6, 10))

    records = sorted(r.line_id for r in traffic.flow_records(df).collect())
    rejects = sorted(r.line_id for r in traffic.flow_rejects(df).collect())
    assert records == [i for i, line in enumerate(lines) if parseable(line)]
    assert rejects == [i for i, line in enumerate(lines) if not parseable(line)]

    sums: dict[str, list] = {}
    for line in lines:
        f = split(line, "\t")
        phone = get(f, 1)
        if phone == "":
            continue
        acc = sums.setdefault(phone, [None] * 4)
        for k, i in enumerate(range(6, 10)):
            v = as_int(get(f, i))
            if v is not None:
                acc[k] = v if acc[k] is None else acc[k] + v
    got = {r.phone: [r.up_flow, r.down_flow, r.up_count_flow, r.down_count_flow] for r in traffic.flow_totals(df).collect()}
    assert got == sums
