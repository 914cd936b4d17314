"""Expected-result SQL (DuckDB dialect) stating what each word job returns.

Standalone queries over views named ``text_lines`` and ``documents``; the
tests compare the Spark jobs with them.
"""

from __future__ import annotations


def _tokens(line: str) -> str:
    return (
        f"(CASE WHEN {line} <> '' AND rtrim({line}, ' ') = '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE string_split(rtrim({line}, ' '), ' ') END)"
    )


# Length in UTF-16 code units: code points plus one per supplementary character.
_UTF16_LEN = "(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

TOKENS = f"""tok AS (SELECT unnest({_tokens('line')}) AS word FROM text_lines)"""

COUNTS = (
    TOKENS
    + f""",
wc AS (
  SELECT word, CAST(count(*) AS BIGINT) AS n, CAST(CASE WHEN {_UTF16_LEN} >= 5 THEN 0 ELSE 1 END AS INTEGER) AS bucket
  FROM tok GROUP BY word
)"""
)

WORD_COUNT_SQL = "WITH " + COUNTS + "\nSELECT word, n, bucket FROM wc"

WORD_TOKENS_SQL = f"""WITH t AS (SELECT line_id, {_tokens('line')} AS toks FROM text_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM t"""

TOP_WORDS_SQL = (
    "WITH "
    + COUNTS
    + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS pos, word, n FROM wc ORDER BY pos LIMIT 10"""
)

WORD_BUCKET_SUMMARY_SQL = (
    "WITH "
    + COUNTS
    + """
SELECT bucket, CAST(count(*) AS BIGINT) AS words, CAST(sum(n) AS BIGINT) AS tokens FROM wc GROUP BY bucket"""
)

DOCUMENT_WORD_COUNT_SQL = f"""WITH dl AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
tok AS (SELECT unnest({_tokens('line')}) AS word FROM dl)
SELECT word, CAST(count(*) AS BIGINT) AS n, CAST(CASE WHEN {_UTF16_LEN} >= 5 THEN 0 ELSE 1 END AS INTEGER) AS bucket
FROM tok GROUP BY word"""

APPROX_TOP_WORDS_EXACT_SQL = (
    "WITH "
    + COUNTS
    + """
SELECT word, n AS n_est FROM wc WHERE n >= 0.01 * (SELECT sum(n) FROM wc)"""
)

APPROX_VOCABULARY_SIZE_EXACT_SQL = (
    "WITH " + TOKENS + "\nSELECT CAST(count(DISTINCT word) AS DOUBLE) AS distinct_words FROM tok"
)

WORD_VARIANTS_SQL = (
    "WITH "
    + COUNTS
    + """,
keyed AS (SELECT word, n, lower(regexp_replace(word, '^[\\p{P}\\s]+|[\\p{P}\\s]+$', '', 'g')) AS word_key FROM wc)
SELECT word_key, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS n, arg_max(word, (n, word)) AS main_spelling
FROM keyed WHERE length(word_key) > 0 GROUP BY word_key"""
)

WORD_INDEX_SQL = f"""WITH tok AS (SELECT source, line_no, unnest({_tokens('line')}) AS word FROM text_lines),
places AS (
  SELECT word, source, CAST(count(*) AS BIGINT) AS n, min(line_no) AS first_line
  FROM tok WHERE word <> '' GROUP BY ALL
),
spread AS (SELECT *, count(*) OVER (PARTITION BY word) AS sources FROM places)
SELECT word, source, n, first_line, CAST(sources AS BIGINT) AS sources,
       n * ln((SELECT count(DISTINCT source) FROM text_lines) / sources) AS weight
FROM spread"""

WORD_PHRASES_SQL = f"""WITH t AS (SELECT [x FOR x IN {_tokens('line')} IF x <> ''] AS t FROM text_lines),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM t WHERE len(t) > 1),
c AS (SELECT p[1] AS first, p[2] AS second, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY first) AS n_first, sum(n) OVER (PARTITION BY second) AS n_second, sum(n) OVER () AS total FROM c)
SELECT first, second, n, CAST(n_first AS BIGINT) AS n_first, CAST(n_second AS BIGINT) AS n_second,
       ln(CAST(n * total AS DOUBLE) / CAST(n_first * n_second AS DOUBLE)) AS score
FROM s WHERE n >= 5 AND n * total > n_first * n_second"""
