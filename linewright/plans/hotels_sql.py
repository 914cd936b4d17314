"""Expected-result SQL (DuckDB dialect) stating what each hotel job returns.

Each constant is a standalone query over a view named ``hotel_lines`` with the
raw table's columns.  The tests run them next to the Spark jobs and compare the
rows.  The statements spell out the same rules as :mod:`linewright.plans.hotels`
in plain SQL: split on commas with trailing empty fields dropped, records are
non-blank non-header lines, numbers are decimal ASCII.
"""

from __future__ import annotations

INT = "[+-]?[0-9]+"
DEC = "[+-]?[0-9]+([.][0-9]+)?"


def _int(expr: str, type_name: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{INT}') THEN TRY_CAST({expr} AS {type_name}) END)"


def _grade(expr: str) -> str:
    return (
        f"(CASE WHEN {expr} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({expr}, '{DEC}') THEN TRY_CAST({expr} AS DOUBLE) END)"
    )


def _present(expr: str) -> str:
    return f"(length(coalesce({expr}, '')) > 0)"


STAR_LIST = "('一星', '二星', '三星', '四星', '五星')"

SPLIT = """hs AS (
  SELECT line_id, file, line_no, received_at, line,
         CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM hotel_lines
)"""

RECORDS = (
    SPLIT
    + """,
rec AS (
  SELECT * FROM hs
  WHERE regexp_matches(line, '\\S') AND NOT coalesce(f[12] = 'grade', false)
)"""
)

CITY_ROWS = (
    RECORDS
    + f""",
cv AS (
  SELECT coalesce(f[5], '') AS city,
         coalesce({_int('f[15]')}, 0) AS bookings,
         coalesce({_int('f[13]')}, 0) AS reviews,
         coalesce(CASE WHEN regexp_full_match(f[12], '{DEC}') THEN TRY_CAST(f[12] AS DECIMAL(38,12)) END, 0) AS grade,
         coalesce(f[12] = 'NaN', false) AS grade_nan
  FROM rec
),
cs AS (
  SELECT city, CAST(sum(bookings) AS BIGINT) AS total_bookings,
         CASE WHEN bool_or(grade_nan) THEN CAST('NaN' AS DOUBLE)
              ELSE CAST(sum(grade) AS DOUBLE) / count(*) END AS avg_grade,
         CAST(sum(reviews) AS BIGINT) AS total_reviews
  FROM cv WHERE city <> '' GROUP BY city
)"""
)

CITY_STATS_SQL = (
    "WITH "
    + CITY_ROWS
    + """
SELECT CAST(row_number() OVER (ORDER BY city) AS BIGINT) AS seq, city, total_bookings, avg_grade, total_reviews
FROM cs"""
)


def _java_double(expr: str) -> str:
    # Plain-range values only; the exponent form is covered by unit tests of the renderer.
    return (
        f"(CASE WHEN isnan({expr}) THEN 'NaN' "
        f"WHEN {expr} = floor({expr}) AND abs({expr}) < 1e7 THEN CAST(CAST({expr} AS BIGINT) AS VARCHAR) || '.0' "
        f"ELSE CAST({expr} AS VARCHAR) END)"
    )


CITY_STATS_TEXT_SQL = (
    "WITH "
    + CITY_ROWS
    + f""",
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY city) AS BIGINT) AS seq, * FROM cs
)
SELECT seq AS pos,
       CAST(seq AS VARCHAR) || ',' || city || ',' || chr(9) || CAST(total_bookings AS VARCHAR) || ','
         || {_java_double('avg_grade')} || ',' || CAST(total_reviews AS VARCHAR) AS text
FROM numbered"""
)

CITY_SPOTLIGHT_SQL = (
    "WITH "
    + CITY_ROWS
    + """
SELECT CAST(CASE city WHEN '北京市' THEN 1 WHEN '上海市' THEN 2 ELSE 3 END AS INTEGER) AS pos,
       city, total_bookings, avg_grade, total_reviews
FROM cs WHERE city IN ('北京市', '上海市', '广州市')"""
)

CITY_EXTREMES_SQL = (
    "WITH "
    + CITY_ROWS
    + """
SELECT greatest(0.0, max(CASE WHEN NOT isnan(avg_grade) THEN avg_grade END)) AS max_avg_grade,
       least(5.0, min(CASE WHEN NOT isnan(avg_grade) THEN avg_grade END)) AS min_avg_grade,
       CAST(greatest(0, max(total_bookings)) AS BIGINT) AS max_bookings,
       CAST(least(1000000, min(total_bookings)) AS BIGINT) AS min_bookings,
       CAST(greatest(0, max(total_reviews)) AS BIGINT) AS max_reviews,
       CAST(least(1000000, min(total_reviews)) AS BIGINT) AS min_reviews
FROM cs"""
)

CITY_TRUE_EXTREMES_SQL = (
    "WITH "
    + CITY_ROWS
    + """
SELECT max(CASE WHEN NOT isnan(avg_grade) THEN avg_grade END) AS max_avg_grade,
       min(CASE WHEN NOT isnan(avg_grade) THEN avg_grade END) AS min_avg_grade,
       CAST(max(total_bookings) AS BIGINT) AS max_bookings, CAST(min(total_bookings) AS BIGINT) AS min_bookings,
       CAST(max(total_reviews) AS BIGINT) AS max_reviews, CAST(min(total_reviews) AS BIGINT) AS min_reviews
FROM cs"""
)

CAPACITY = (
    RECORDS
    + f""",
cap AS (
  SELECT coalesce(f[4], '') AS province, coalesce(f[5], '') AS city,
         CAST(count(*) AS BIGINT) AS hotel_count, CAST(sum({_int('f[10]')}) AS BIGINT) AS total_rooms
  FROM rec GROUP BY 1, 2
)"""
)

CITY_CAPACITY_SQL = "WITH " + CAPACITY + "\nSELECT province, city, hotel_count, total_rooms FROM cap"

CITY_CAPACITY_TEXT_SQL = (
    "WITH "
    + CAPACITY
    + """
SELECT province, city,
       province || ' ' || city || ',' || CAST(hotel_count AS VARCHAR) || ',' || coalesce(CAST(total_rooms AS VARCHAR), '') AS text
FROM cap"""
)

CITY_CAPACITY_RANKING_SQL = (
    "WITH "
    + CAPACITY
    + """
SELECT CAST(row_number() OVER (ORDER BY total_rooms DESC NULLS LAST, province, city) AS BIGINT) AS pos,
       province, city, hotel_count, total_rooms
FROM cap"""
)

CITY_CAPACITY_TOP10_SQL = (
    "WITH "
    + CAPACITY
    + """
SELECT CAST(row_number() OVER (ORDER BY total_rooms DESC NULLS LAST, province, city) AS INTEGER) AS pos,
       province, city, hotel_count, total_rooms
FROM cap ORDER BY pos LIMIT 10"""
)

_SPARSE_OK = "(len(list_filter(f, lambda x: x = '')) <= 3)"
_REQUIRED_OK = f"({_present('f[8]')} AND {_present('f[12]')} AND {_present('f[13]')})"
_HEADER = "coalesce(f[12] = 'grade', false)"
_STAR_OK = f"coalesce(f[8] IN {STAR_LIST}, false)"

HOTEL_DROP_SPARSE_SQL = f"WITH {SPLIT}\nSELECT line_id, line FROM hs WHERE {_SPARSE_OK}"

HOTEL_SPARSE_AUDIT_SQL = f"""WITH {SPLIT}
SELECT CAST(count(*) AS BIGINT) AS rows_in, CAST(count_if({_SPARSE_OK}) AS BIGINT) AS rows_kept,
       CAST(count(*) - count_if({_SPARSE_OK}) AS BIGINT) AS rows_removed
FROM hs"""

HOTEL_REQUIRE_FIELDS_SQL = f"WITH {SPLIT}\nSELECT line_id, line FROM hs WHERE {_REQUIRED_OK}"

HOTEL_REQUIRED_AUDIT_SQL = f"""WITH {SPLIT}
SELECT CAST(count(*) AS BIGINT) AS rows_in, CAST(count_if({_REQUIRED_OK}) AS BIGINT) AS rows_kept,
       CAST(count(*) - count_if({_REQUIRED_OK}) AS BIGINT) AS rows_removed
FROM hs"""

HOTEL_DROP_HEADERS_SQL = f"WITH {SPLIT}\nSELECT line_id, line FROM hs WHERE NOT {_HEADER}"

HOTEL_DEDUPE_LINES_SQL = """SELECT line, CAST(count(*) AS BIGINT) AS copies, min(line_id) AS first_line_id
FROM hotel_lines GROUP BY line"""

HOTEL_KEEP_RATED_STARS_SQL = f"WITH {SPLIT}\nSELECT line_id, line, f[8] AS star FROM hs WHERE {_STAR_OK}"

DISTINCT = f"""dl AS (
  SELECT line, count(*) AS copies,
         CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM hotel_lines GROUP BY line
),
dg AS (SELECT *, {_grade('f[12]')} AS g FROM dl)"""


def _validate(op: str) -> str:
    return f"""WITH {DISTINCT}
SELECT line FROM dg
WHERE NOT {_HEADER} AND {_STAR_OK} AND g {op} 5 AND NOT isnan(g)"""


HOTEL_VALIDATE_SQL = _validate("<")
HOTEL_VALIDATE_INCLUSIVE_SQL = _validate("<=")

HOTEL_VALIDATION_AUDIT_SQL = f"""WITH {DISTINCT}
SELECT CAST(count_if(g > 5 AND NOT isnan(g)) AS BIGINT) AS bad_grade,
       CAST(count_if(NOT {_STAR_OK}) AS BIGINT) AS bad_star,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates
FROM dg WHERE NOT {_HEADER}"""

_CLEAN = f"""{DISTINCT},
chain AS (
  SELECT *, {_SPARSE_OK} AS sparse_ok, {_REQUIRED_OK} AS required_ok, {_HEADER} AS header,
         {_STAR_OK} AS star_ok, coalesce(g < 5 AND NOT isnan(g), false) AS grade_ok,
         coalesce(g > 5 AND NOT isnan(g), false) AS grade_bad
  FROM dg
),
clean AS (SELECT line, f FROM chain WHERE sparse_ok AND required_ok AND NOT header AND star_ok AND grade_ok)"""

HOTEL_CLEAN_CHAIN_SQL = f"WITH {_CLEAN}\nSELECT line FROM clean"

HOTEL_CLEAN_CHAIN_AUDIT_SQL = f"""WITH {_CLEAN}
SELECT CAST(sum(copies) AS BIGINT) AS rows_in,
       CAST(coalesce(sum(CASE WHEN NOT sparse_ok THEN copies END), 0) AS BIGINT) AS removed_sparse,
       CAST(coalesce(sum(CASE WHEN sparse_ok AND NOT required_ok THEN copies END), 0) AS BIGINT) AS removed_required,
       CAST(coalesce(sum(CASE WHEN sparse_ok AND required_ok AND NOT header THEN copies - 1 END), 0) AS BIGINT) AS duplicates,
       CAST(count_if(sparse_ok AND required_ok AND NOT header AND grade_bad) AS BIGINT) AS bad_grade,
       CAST(count_if(sparse_ok AND required_ok AND NOT header AND NOT star_ok) AS BIGINT) AS bad_star,
       CAST(count_if(sparse_ok AND required_ok AND NOT header AND star_ok AND grade_ok) AS BIGINT) AS rows_out
FROM chain"""

CLEAN_CITY_STATS_SQL = f"""WITH {_CLEAN},
cv AS (
  SELECT coalesce(f[5], '') AS city,
         coalesce({_int('f[15]')}, 0) AS bookings,
         coalesce({_int('f[13]')}, 0) AS reviews,
         coalesce(CASE WHEN regexp_full_match(f[12], '{DEC}') THEN TRY_CAST(f[12] AS DECIMAL(38,12)) END, 0) AS grade
  FROM clean
)
SELECT CAST(row_number() OVER (ORDER BY city) AS BIGINT) AS seq, city,
       CAST(sum(bookings) AS BIGINT) AS total_bookings, CAST(sum(grade) AS DOUBLE) / count(*) AS avg_grade,
       CAST(sum(reviews) AS BIGINT) AS total_reviews
FROM cv WHERE city <> '' GROUP BY city"""

CLEAN_CAPACITY_RANKING_SQL = f"""WITH {_CLEAN},
cap AS (
  SELECT coalesce(f[4], '') AS province, coalesce(f[5], '') AS city,
         CAST(count(*) AS BIGINT) AS hotel_count, CAST(sum({_int('f[10]')}) AS BIGINT) AS total_rooms
  FROM clean GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY total_rooms DESC NULLS LAST, province, city) AS BIGINT) AS pos,
       province, city, hotel_count, total_rooms
FROM cap"""

HOTEL_RECORDS_SQL = f"""WITH {RECORDS}
SELECT line_id, file, line_no,
       nullif(f[1], '') AS hotel_code, nullif(f[4], '') AS province, nullif(f[5], '') AS city, nullif(f[8], '') AS star,
       {_int('f[10]', 'INTEGER')} AS rooms, {_grade('f[12]')} AS grade, {_int('f[13]', 'INTEGER')} AS reviews,
       {_int('f[15]', 'INTEGER')} AS bookings, {_int('f[24]', 'INTEGER')} AS rejected,
       CAST(len(f) AS INTEGER) AS n_fields
FROM rec"""


def _bad_number(expr: str) -> str:
    return f"(length(coalesce({expr}, '')) > 0 AND NOT regexp_full_match({expr}, '{INT}'))"


HOTEL_PARSE_REJECTS_SQL = f"""WITH {RECORDS}
SELECT line_id, file, line_no, line FROM rec
WHERE {_bad_number('f[10]')} OR {_bad_number('f[13]')} OR {_bad_number('f[15]')} OR {_bad_number('f[24]')}
   OR (length(coalesce(f[12], '')) > 0 AND f[12] <> 'NaN' AND NOT regexp_full_match(f[12], '{DEC}'))"""

HOTEL_FILL_MISSING_SQL = f"""WITH {RECORDS}
SELECT line_id, nullif(f[5], '') AS city, coalesce({_grade('f[12]')}, 0.0) AS grade,
       coalesce({_int('f[13]', 'INTEGER')}, 0) AS reviews, coalesce({_int('f[15]', 'INTEGER')}, 0) AS bookings,
       coalesce({_int('f[24]', 'INTEGER')}, 0) AS rejected
FROM rec"""

PROVINCE = (
    RECORDS
    + f""",
prov AS (
  SELECT coalesce(f[4], '') AS province, CAST(count(*) AS BIGINT) AS hotel_count,
         CAST(sum({_int('f[10]')}) AS DOUBLE) / 1000 AS reject_index,
         CAST(sum(coalesce({_int('f[24]')}, 0)) AS DOUBLE) / 1000 AS rejected_index
  FROM rec GROUP BY 1
)"""
)

PROVINCE_REJECT_INDEX_SQL = "WITH " + PROVINCE + "\nSELECT province, hotel_count, reject_index FROM prov"

PROVINCE_REJECT_TEXT_SQL = (
    "WITH "
    + PROVINCE
    + f"""
SELECT province, province || ',' || CAST(hotel_count AS VARCHAR) || ','
       || coalesce({_java_double('reject_index')}, '') AS text
FROM prov"""
)

PROVINCE_RANKING_SQL = (
    "WITH "
    + PROVINCE
    + """
SELECT CAST(row_number() OVER (ORDER BY hotel_count DESC, province) AS BIGINT) AS pos, province, hotel_count, reject_index
FROM prov"""
)

PROVINCE_RANKING_BY_INDEX_SQL = (
    "WITH "
    + PROVINCE
    + """
SELECT CAST(row_number() OVER (ORDER BY reject_index DESC NULLS LAST, province) AS BIGINT) AS pos,
       province, hotel_count, reject_index
FROM prov"""
)

PROVINCE_TOP10_SQL = (
    "WITH "
    + PROVINCE
    + """
SELECT CAST(row_number() OVER (ORDER BY hotel_count DESC, province) AS INTEGER) AS pos, province, hotel_count, reject_index
FROM prov ORDER BY pos LIMIT 10"""
)

PROVINCE_REJECTED_INDEX_SQL = "WITH " + PROVINCE + "\nSELECT province, hotel_count, rejected_index FROM prov"

HOTEL_STAR_LABELS_SQL = f"""WITH {RECORDS}
SELECT coalesce(f[8], '') AS star, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines,
       coalesce(f[8], '') IN {STAR_LIST} AS rated
FROM rec GROUP BY 1"""

HOTEL_CITY_VARIANTS_SQL = f"""WITH {RECORDS},
sp AS (
  SELECT regexp_replace(trim(f[5], ' '), '市$', '') AS city_key, f[5] AS city, count(*) AS lines
  FROM rec WHERE length(coalesce(f[5], '')) > 0 GROUP BY 1, 2
)
SELECT city_key, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(lines) AS BIGINT) AS lines,
       arg_max(city, (lines, city)) AS main_spelling
FROM sp GROUP BY city_key"""

HOTEL_CURRENT_LISTINGS_SQL = f"""WITH {RECORDS}
SELECT f[1] AS hotel_code, arg_max(line_id, (received_at, line_id)) AS line_id,
       arg_max(line, (received_at, line_id)) AS line, CAST(min(received_at) AS TIMESTAMP) AS first_seen,
       CAST(max(received_at) AS TIMESTAMP) AS last_seen, CAST(count(*) AS BIGINT) AS exported,
       CAST(count(DISTINCT line) AS BIGINT) AS versions
FROM rec WHERE {_present('f[1]')} GROUP BY 1"""

HOTEL_DROP_SPARSE_RECORDS_SQL = f"""WITH typed AS ({HOTEL_RECORDS_SQL}),
counted AS (
  SELECT line_id, hotel_code, province, city, star, rooms, grade, reviews, bookings, rejected,
         CAST(9 - (count(hotel_code) + count(province) + count(city) + count(star) + count(rooms) + count(grade)
                   + count(reviews) + count(bookings) + count(rejected)) AS INTEGER) AS missing
  FROM typed GROUP BY ALL
)
SELECT * FROM counted WHERE missing <= 3"""

CITY_TOP_HOTELS_SQL = f"""WITH {_CLEAN},
fields AS (SELECT line, string_split(rtrim(line, ','), ',') AS f FROM clean),
rated AS (
  SELECT f[5] AS city, line, nullif(f[1], '') AS hotel_code, nullif(f[2], '') AS name, {_grade('f[12]')} AS grade,
         {_int('f[13]')} AS reviews
  FROM fields WHERE {_present('f[5]')}
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY grade DESC, reviews DESC NULLS LAST, line) AS pos FROM rated
)
SELECT city, CAST(pos AS INTEGER) AS pos, hotel_code, name, grade, reviews FROM placed WHERE pos <= 10"""

HOTEL_BATCH_WINDOW_SQL = f"""WITH {SPLIT},
dated AS (SELECT *, CAST(received_at AS DATE) AS arrival_day FROM hs),
per_day AS (
  SELECT arrival_day, count(*) AS rows_in, count_if(NOT {_SPARSE_OK}) AS removed_sparse,
         count_if(NOT {_REQUIRED_OK}) AS removed_required
  FROM dated GROUP BY arrival_day
),
lines AS (
  SELECT arrival_day, line, f, {_grade('f[12]')} AS g, {_HEADER} AS header, count(*) AS copies
  FROM dated GROUP BY arrival_day, line, f
),
distinct_per_day AS (
  SELECT arrival_day, count_if(NOT header AND g > 5 AND NOT isnan(g)) AS bad_grade,
         count_if(NOT header AND NOT {_STAR_OK}) AS bad_star,
         coalesce(sum(copies - 1) FILTER (NOT header), 0) AS duplicates,
         count_if(NOT header AND {_STAR_OK} AND g < 5 AND NOT isnan(g)) AS valid_lines,
         count_if(NOT header AND {_STAR_OK} AND g < 5 AND NOT isnan(g) AND {_SPARSE_OK} AND {_REQUIRED_OK}) AS clean_lines
  FROM lines GROUP BY arrival_day
),
places AS (
  SELECT arrival_day, count(DISTINCT nullif(coalesce(f[5], ''), '')) AS cities,
         count(DISTINCT (coalesce(f[4], ''), coalesce(f[5], ''))) AS city_pairs, count(DISTINCT coalesce(f[4], '')) AS provinces
  FROM lines WHERE NOT header AND regexp_matches(line, '\\S') GROUP BY arrival_day
)
SELECT arrival_day, CAST(rows_in AS BIGINT) AS rows_in, CAST(removed_sparse AS BIGINT) AS removed_sparse,
       CAST(removed_required AS BIGINT) AS removed_required, CAST(bad_grade AS BIGINT) AS bad_grade,
       CAST(bad_star AS BIGINT) AS bad_star, CAST(duplicates AS BIGINT) AS duplicates,
       CAST(valid_lines AS BIGINT) AS valid_lines, CAST(clean_lines AS BIGINT) AS clean_lines,
       CAST(coalesce(cities, 0) AS BIGINT) AS cities, CAST(coalesce(city_pairs, 0) AS BIGINT) AS city_pairs,
       CAST(coalesce(provinces, 0) AS BIGINT) AS provinces
FROM per_day JOIN distinct_per_day USING (arrival_day) LEFT JOIN places USING (arrival_day)"""

HOTEL_PRICE_REPORT_SQL = f"""WITH listed AS ({HOTEL_CURRENT_LISTINGS_SQL}),
fields AS (SELECT string_split(rtrim(line, ','), ',') AS f FROM listed),
typed AS (
  SELECT coalesce(f[4], '') AS province, coalesce(f[5], '') AS city, coalesce(f[8], '') AS star, {_int('f[11]')} AS price FROM fields
)
SELECT CAST(3 - bit_count(grouping(province, city, star)) AS INTEGER) AS level, province, city, star, count(*) AS hotels,
       count(price) AS priced, quantile_disc(price, 0.25) AS price_q1, quantile_disc(price, 0.5) AS price_median,
       quantile_disc(price, 0.75) AS price_q3
FROM typed GROUP BY ROLLUP (province, city, star) HAVING count(*) > 0"""
