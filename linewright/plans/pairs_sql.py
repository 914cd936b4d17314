"""Expected-result SQL (DuckDB dialect) stating what the pair jobs return.

Standalone queries over a view named ``pair_lines``; the tests compare the
Spark jobs with them.  Keys are ordered by their UTF-16 code units, spelled
out here as a list of code unit numbers.
"""

from __future__ import annotations

INT = "[+-]?[0-9]+"

PARSED = f"""ps AS (
  SELECT line_id, line,
         CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM pair_lines
),
pv AS (
  SELECT line_id, line, f[1] AS first,
         CASE WHEN regexp_full_match(f[2], '{INT}') THEN TRY_CAST(f[2] AS INTEGER) END AS second
  FROM ps
)"""

_UTF16_UNITS = """(CASE WHEN first = '' THEN CAST([] AS INTEGER[]) ELSE flatten(list_transform(string_split(first, ''),
    lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
              ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)) END)"""

PAIR_SORT_SQL = f"""WITH {PARSED}
SELECT CAST(row_number() OVER (ORDER BY {_UTF16_UNITS}, second) AS BIGINT) AS pos, first, second
FROM pv WHERE second IS NOT NULL"""

PAIR_REJECTS_SQL = f"WITH {PARSED}\nSELECT line_id, line FROM pv WHERE second IS NULL"
