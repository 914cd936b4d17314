"""Expected-result SQL (DuckDB dialect) stating what each traffic job returns.

Each constant is a standalone query over a view named ``flow_lines`` with the
raw table's columns; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

INT = "[+-]?[0-9]+"


def _int(expr: str, type_name: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{INT}') THEN TRY_CAST({expr} AS {type_name}) END)"


SPLIT = """fs AS (
  SELECT line_id, received_at, line,
         CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM flow_lines
)"""

_PARSEABLE = (
    f"(len(f) >= 10 AND length(coalesce(f[2], '')) > 0 AND {_int('f[7]')} IS NOT NULL "
    f"AND {_int('f[8]')} IS NOT NULL AND {_int('f[9]')} IS NOT NULL AND {_int('f[10]')} IS NOT NULL)"
)

TOTALS = (
    SPLIT
    + f""",
tot AS (
  SELECT f[2] AS phone,
         CAST(sum({_int('f[7]')}) AS BIGINT) AS up_flow, CAST(sum({_int('f[8]')}) AS BIGINT) AS down_flow,
         CAST(sum({_int('f[9]')}) AS BIGINT) AS up_count_flow, CAST(sum({_int('f[10]')}) AS BIGINT) AS down_count_flow
  FROM fs WHERE length(coalesce(f[2], '')) > 0 GROUP BY 1
)"""
)

FLOW_TOTALS_SQL = "WITH " + TOTALS + "\nSELECT phone, up_flow, down_flow, up_count_flow, down_count_flow FROM tot"

FLOW_TOTALS_TEXT_SQL = (
    "WITH "
    + TOTALS
    + """
SELECT phone, concat_ws(chr(9), phone, coalesce(CAST(up_flow AS VARCHAR), ''), coalesce(CAST(down_flow AS VARCHAR), ''),
       coalesce(CAST(up_count_flow AS VARCHAR), ''), coalesce(CAST(down_count_flow AS VARCHAR), '')) AS text
FROM tot"""
)

FLOW_TOP_PHONES_SQL = (
    "WITH "
    + TOTALS
    + """,
ranked AS (
  SELECT *, CAST(coalesce(up_count_flow, 0) + coalesce(down_count_flow, 0) AS BIGINT) AS total_bytes FROM tot
)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, phone) AS INTEGER) AS pos, phone, total_bytes,
       up_flow, down_flow, up_count_flow, down_count_flow
FROM ranked ORDER BY pos LIMIT 10"""
)

FLOW_RECORDS_SQL = f"""WITH {SPLIT}
SELECT line_id, CAST(received_at AS TIMESTAMP) AS received_at,
       CASE WHEN abs({_int('f[1]')}) <= 9223372036854775 THEN make_timestamp({_int('f[1]')} * 1000) END AS event_time,
       f[2] AS phone, f[3] AS mac, f[4] AS ip, nullif(f[5], '') AS host, nullif(f[6], '') AS category,
       {_int('f[7]')} AS up_flow, {_int('f[8]')} AS down_flow, {_int('f[9]')} AS up_count_flow,
       {_int('f[10]')} AS down_count_flow, {_int('f[11]', 'INTEGER')} AS status
FROM fs WHERE {_PARSEABLE}"""

FLOW_REJECTS_SQL = f"WITH {SPLIT}\nSELECT line_id, line FROM fs WHERE NOT {_PARSEABLE}"

APPROX_PHONE_COUNT_EXACT_SQL = f"""WITH {SPLIT}
SELECT CAST(count(DISTINCT f[2]) AS DOUBLE) AS distinct_phones FROM fs WHERE length(coalesce(f[2], '')) > 0"""

FLOW_RESEND_AUDIT_SQL = f"""WITH {SPLIT}
SELECT f[2] AS phone, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT line) AS BIGINT) AS resent_lines
FROM fs WHERE length(coalesce(f[2], '')) > 0 GROUP BY 1"""

FLOW_ARRIVAL_DELAYS_SQL = f"""WITH {SPLIT},
rec AS (
  SELECT CAST(received_at AS TIMESTAMP) AS received_at, make_timestamp({_int('f[1]')} * 1000) AS event_time
  FROM fs WHERE {_PARSEABLE} AND abs({_int('f[1]')}) <= 9223372036854775
)
SELECT CAST(received_at AS DATE) AS arrival_day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(received_at > event_time + INTERVAL 1 DAY) AS BIGINT) AS late_lines,
       max(epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM rec GROUP BY 1"""

_EVENTS = f"""{SPLIT},
ev AS (
  SELECT DISTINCT line, {_int('f[1]')} AS millis, f[2] AS phone, coalesce(f[6], '') AS category,
         {_int('f[9]')} AS up_bytes, {_int('f[10]')} AS down_bytes, {_int('f[11]', 'INTEGER')} AS status
  FROM fs WHERE {_PARSEABLE} AND {_int('f[1]')} BETWEEN 0 AND 253402300799999
)"""

FLOW_CATEGORY_DAYS_SQL = f"""WITH {_EVENTS}
SELECT CAST(make_timestamp(millis * 1000) AS DATE) AS event_day, category, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT phone) AS BIGINT) AS phones, CAST(sum(up_bytes) AS BIGINT) AS up_count_flow,
       CAST(sum(down_bytes) AS BIGINT) AS down_count_flow,
       CAST(count_if(status BETWEEN 400 AND 599) AS BIGINT) AS failed
FROM ev GROUP BY 1, 2"""

FLOW_SESSIONS_SQL = f"""WITH {_EVENTS},
marked AS (
  SELECT *, CASE WHEN millis - lag(millis) OVER (PARTITION BY phone ORDER BY millis) <= 1800000 THEN 0 ELSE 1 END AS new
  FROM ev
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY phone ORDER BY millis ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT phone, make_timestamp(min(millis) * 1000) AS started_at, make_timestamp(max(millis) * 1000) AS ended_at,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(up_bytes + down_bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY phone, session"""

FLOW_HOURS_SQL = f"""WITH {SPLIT},
ev AS (
  SELECT DISTINCT line, {_int('f[1]')} AS millis, f[2] AS phone, {_int('f[9]')} AS up_bytes, {_int('f[10]')} AS down_bytes
  FROM fs
  WHERE {_PARSEABLE} AND {_int('f[1]')} BETWEEN 0 AND 253402300799999
    AND epoch_us(received_at) - {_int('f[1]')} * 1000 <= 86400000000
)
SELECT make_timestamp(millis // 3600000 * 3600000000) AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT phone) AS BIGINT) AS phones, CAST(sum(up_bytes) AS BIGINT) AS up_count_flow,
       CAST(sum(down_bytes) AS BIGINT) AS down_count_flow
FROM ev GROUP BY 1"""

TRAFFIC_DAILY_LOAD_SQL = f"""WITH {SPLIT},
dated AS (
  SELECT line, line_id, CAST(CAST(received_at AS TIMESTAMP) AS DATE) AS arrival_day, {_int('f[1]')} AS millis,
         coalesce({_PARSEABLE} AND {_int('f[1]')} BETWEEN 0 AND 253402300799999, false) AS good
  FROM fs
),
met AS (SELECT *, row_number() OVER (PARTITION BY good, line ORDER BY arrival_day, line_id) AS nth FROM dated),
marked AS (
  SELECT *, good AND nth = 1 AS loaded, CASE WHEN good THEN CAST(make_timestamp(millis * 1000) AS DATE) END AS event_day FROM met
)
SELECT arrival_day, CAST(count(*) AS BIGINT) AS lines_in, CAST(count_if(NOT good) AS BIGINT) AS rejected,
       CAST(count_if(good AND nth > 1) AS BIGINT) AS repeated, CAST(count_if(loaded) AS BIGINT) AS loaded,
       CAST(count_if(loaded AND event_day < arrival_day) AS BIGINT) AS late,
       CAST(count(DISTINCT CASE WHEN loaded THEN event_day END) AS BIGINT) AS days_changed
FROM marked GROUP BY 1"""
