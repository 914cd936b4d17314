"""From raw documents to training shards: language, near duplicates, benchmark leaks, source mix, shards.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read back as the next stage's ``docs``.  All stages but the
last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.llm.common import Scratch
from linewright.llm.decontaminate import benchmark_leaks, text_key
from linewright.llm.language import language_of, learn_languages
from linewright.llm.mixing import mix_sources
from linewright.llm.near_dedup import near_duplicates
from linewright.llm.sharding import balanced_shards
from linewright.sources import documents
from linewright.sources.tables import read_table

# Texts whose most likely language is less likely than this are rejected.
LEAST_CERTAIN = 0.4
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, hold no letter or fit no language that the labelled documents have."""
    found = language_of(learn_languages(docs), F.col("text"))
    return docs.filter(found["score"] >= LEAST_CERTAIN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near duplicates.

    Rows without an id are kept; rows repeated with the same id stay or go together.
    """
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(Scratch(spark).store(dropped), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage like an item of the benchmark table."""
    found = benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks = Scratch(spark).store(found.select("text_key").distinct())
    return docs.join(leaks, text_key("doc_id", "text") == leaks["text_key"], "left_anti")


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows, stored with a number of their own, and that column's name.

    The number tells rows apart whatever their columns hold, so each can be found
    again after its place was worked out without its text.
    """
    number = "row"
    while number in docs.columns:
        number += "_"
    return Scratch(spark).store(docs.withColumn(number, F.monotonically_increasing_id())), number


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its target share of the words.

    Every row is counted for itself, with or without an id.
    """
    rows, number = _numbered(spark, docs)
    mix = mix_sources(rows, SOURCE_WEIGHTS, keep_cols=[number]).filter("copies > 0")
    taken = mix.select(number, F.expr("sequence(1, copies)").alias("copies"))
    mixed = rows.join(taken.hint("merge"), number)
    return mixed.select(*(rows[c] for c in docs.columns), F.explode(taken["copies"])).select(*(rows[c] for c in docs.columns))


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add shard and slot to every row; repeated rows get a slot each.

    Columns called shard or slot are replaced.
    """
    rows, number = _numbered(spark, docs)
    places = balanced_shards(rows, SHARDS, keep_cols=[number]).select(number, "shard", "slot")
    others = [rows[c] for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(places.hint("merge"), number).select(*others, places["shard"], places["slot"])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the placed documents."""
    scratch = Scratch(spark)
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, data_dir))
    return docs
