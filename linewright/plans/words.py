"""Word jobs: tokenize text lines, count tokens, route words by length, and size the vocabulary.

A token is a piece of a line split on each single space, with trailing empty
pieces dropped (see :func:`linewright.operators.tokens_of`).  Tokens are
compared exactly: case, punctuation, tabs and carriage returns stay.  The
length bucket is 0 for words of at least five UTF-16 code units and 1 for
shorter ones, so an emoji counts two.

Counting is a grouped count, combined inside each task before the shuffle,
so a very frequent word, or a line of thousands of words, stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.functions import join_text
from linewright.operators import length_bucket, tokenize, tokens_of, top_k
from linewright.session import materialize
from linewright.sources import write_delimited, write_routed

# Words at least this many UTF-16 code units long go to bucket 0, shorter ones to bucket 1.
BUCKET_THRESHOLD = 5
# approx_top_words reports tokens holding at least this share of all token occurrences.
HEAVY_SHARE = 0.01
# Tokens that a sketch of frequent tokens follows.
TRACKED_WORDS = 20_000


def word_tokens(text_lines: DataFrame) -> DataFrame:
    """line_id, pos (0-based), token: one row per token, empty tokens kept."""
    return tokenize(text_lines, "line", keep=("line_id",), with_position=True).select(
        "line_id", F.col("pos").cast("int"), "token"
    )


def count_tokens(tokens: DataFrame, token: str = "token") -> DataFrame:
    """word, n, bucket: occurrences of each distinct token and its length bucket."""
    counts = tokens.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.withColumn("bucket", length_bucket("word", BUCKET_THRESHOLD))


def word_count(text_lines: DataFrame) -> DataFrame:
    """word, n, bucket over every line of the corpus."""
    return count_tokens(tokenize(text_lines, "line"))


def write_word_count(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>n`` lines into ``bucket=0`` and ``bucket=1`` folders, each sorted by word."""
    write_routed(counts, path, "bucket", text=join_text("\t", F.col("word"), F.col("n")), order_by=["word"])


def write_words(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>n`` lines sorted by word; fails if ``path`` exists."""
    write_delimited(counts, path, ["word", "n"], "\t", order_by=["word"])


def top_of_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of a word count, pos 1..k, ties by word."""
    return top_k(counts.select("word", "n"), [F.col("n").desc(), F.col("word")], k)


def top_words(text_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens, pos 1..k, ties by word."""
    return top_of_counts(word_count(text_lines), k)


def bucket_sizes(counts: DataFrame) -> DataFrame:
    """Per length bucket of a word count: distinct words and token occurrences."""
    return counts.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("words"), F.sum("n").cast("bigint").alias("tokens")
    )


def word_bucket_summary(text_lines: DataFrame) -> DataFrame:
    """Per length bucket: distinct words and token occurrences."""
    return bucket_sizes(word_count(text_lines))


def document_lines(documents: DataFrame) -> DataFrame:
    """One row per line of each document's text, split on line feeds; NULL text gives none."""
    return documents.select(F.explode(F.split(F.col("text"), "\n", -1)).alias("line"))


def document_word_count(documents: DataFrame) -> DataFrame:
    """word, n, bucket over every line of every document."""
    return count_tokens(tokenize(document_lines(documents), "line"))


def approx_vocabulary_size(text_lines: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated number of distinct tokens (the empty token included), from HyperLogLog++ sketches."""
    tokens = tokenize(text_lines, "line")
    return tokens.agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_words"))


def approx_top_words(text_lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Tokens holding at least ``share`` of all token occurrences, with estimated counts.

    Every task keeps a sketch of TRACKED_WORDS frequent tokens, and only the
    sketches are merged, so the vocabulary is never shuffled.  A count is never
    too low and at most about 0.02 % of all occurrences too high, so no token is
    missed and one that close below the share may be reported too.
    """
    most = 2 * int(1 / share)
    sketch = tokenize(text_lines, "line").agg(
        F.expr(f"approx_top_k(token, {most}, {TRACKED_WORDS})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    found = sketch.select("total", F.explode("top").alias("t"))
    # Compared in exact decimals: a word holding exactly the share must not be lost to rounding.
    heavy = found.filter(F.col("t.count") >= F.lit(str(share)).cast("decimal(18,12)") * F.col("total"))
    return heavy.select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("n_est"))


def word_index(text_lines: DataFrame) -> DataFrame:
    """Per word and source: occurrences, first line, sources holding the word, and the word's weight there.

    The weight is the occurrences times the logarithm of all sources over those
    holding the word, so a word found everywhere weighs nothing.
    """
    tokens = tokenize(text_lines, "line", keep=("source", "line_no")).filter(F.length("token") > 0)
    places = tokens.groupBy(F.col("token").alias("word"), "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.min("line_no").alias("first_line")
    )
    spread = places.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("sources"))
    everywhere = text_lines.select(F.count_distinct("source")).scalar()
    return places.join(spread, "word").withColumn("weight", F.col("n") * F.log(everywhere / F.col("sources")))


# Punctuation and white space stripped from both ends of a token before comparing spellings.
EDGE_NOISE = r"^[\p{P}\s]+|[\p{P}\s]+$"


def word_variants(text_lines: DataFrame) -> DataFrame:
    """Per word key (lower case, edge punctuation stripped): spellings, occurrences, commonest spelling.

    The word count compares tokens exactly, so 'Kalo', 'KALO' and 'kalo,' are
    three words there; this report shows how a word's count is split.
    Tokens that are nothing but punctuation or white space are left out.
    """
    counts = word_count(text_lines).select("word", "n")
    keyed = counts.withColumn("word_key", F.lower(F.regexp_replace("word", EDGE_NOISE, "")))
    keyed = keyed.filter(F.length("word_key") > 0)
    return keyed.groupBy("word_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("n").cast("bigint").alias("n"),
        F.max_by("word", F.struct(F.col("n"), F.col("word"))).alias("main_spelling"),
    )


def word_phrases(text_lines: DataFrame, least: int = 5) -> DataFrame:
    """Neighbouring words of a line that occur together more often than chance would have it.

    Empty tokens part no words.  ``n`` counts the pair, ``n_first`` and ``n_second`` all pairs
    with the same first or second word; ``score`` is the logarithm of how many times more
    often the pair occurs than if its words met at random.  Pairs are counted once, and that
    table is stored; only pairs with ``least`` occurrences are then joined with their words' totals.
    """
    tokens = F.filter(tokens_of("line"), lambda token: token != "")
    pairs = text_lines.select(tokens.alias("t")).filter(F.size("t") > 1).select(
        F.explode(F.arrays_zip(F.expr("slice(t, 1, size(t) - 1)").alias("first"), F.expr("slice(t, 2, size(t) - 1)").alias("second"))).alias("p")
    )
    counts = materialize(pairs.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts = counts.groupBy("first").agg(F.sum("n").alias("n_first"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("n_second"))
    found = counts.filter(F.col("n") >= least).join(firsts, "first").join(seconds, "second")
    # Products of counts can leave 64 bits.
    together = F.col("n").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)")
    apart = F.col("n_first").cast("decimal(19,0)") * F.col("n_second").cast("decimal(19,0)")
    score = F.log(together.cast("double") / apart.cast("double"))
    return found.filter(together > apart).select("first", "second", "n", "n_first", "n_second", score.alias("score"))
