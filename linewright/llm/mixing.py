"""Mixing the sources of a corpus to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.llm.common import WORD, Scratch, running_totals


def _odds(p: Column) -> Column:
    return p / (1 - p)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Target size per source: ``total * weight / all weights``, at most ``max_repeat`` times the source.

    ``sizes`` has one row per source: source, source_size.  The weights repeat
    over the sources in code-point order, null last.  What a source cannot take
    is shared again among the others by weight until nobody is above the limit.
    That is one common level per unit of weight: with the sources ordered by
    how soon they fill, it is the highest level that any tail of that order would
    need to take what the sources before it leave.
    """
    everywhere = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    table = F.array(*(F.lit(float(w)) for w in weights))
    weighed = sizes.withColumn(
        "weight", F.get(table, (F.row_number().over(everywhere) - 1) % len(weights))
    ).withColumn("limit", F.col("source_size") * float(max_repeat))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(whole) - full_before) / weight_left
    levelled = weighed.withColumn("level", level)
    # The level rises with every full source and falls after the first open one.
    target = F.least(F.col("limit"), F.max("level").over(whole) * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    max_repeat: float = 3.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    preference_col: str | None = None,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """How often to take every document so that each source reaches its target number of words.

    A source whose target is ``k + f`` times its size gives ``k`` whole copies of
    every document.  The remaining share ``f`` is a Pareto order sample: each
    document draws ``u`` from a hash of its id, and those with the smallest
    ``odds(u) / odds(inclusion)`` are taken until their words fill the target.
    Inclusion is ``f`` times the document's preference, at most 0.999.  That is
    ``preference_col``, a positive number around 1; without it, the square root of
    the document's size over the mean size in its source, so that long texts are
    rather taken than fragments.

    Returns id_col, source, size, source_size, target, copies and ``keep_cols``, one row per
    input row.  Null texts have size 0; null sources form one source; a null or
    non-positive preference counts as 1.  Repeated ids draw the same ``u`` and are
    ranked by text hash.  Running again gives the same mix.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(text).alias("_hash"),
        F.col(preference_col).cast("double").alias("_liked") if preference_col else F.lit(None).cast("double").alias("_liked"),
        F.struct(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep_cols)), F.lit(0).alias("k")).alias("_kept"),
    )
    scratch = Scratch(docs.sparkSession)
    rows = scratch.store(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    means = rows.groupBy(F.col("source").alias("_of")).agg(F.avg("size").alias("_mean"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = scratch.store(
        source_targets(sizes, weights, max_repeat)
        .join(means, F.col("source").eqNullSafe(F.col("_of")))
        .drop("_of")
        .withColumn("_whole", whole.cast("bigint"))
        .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
    )
    planned = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # 52 hash bits, moved off 0 and 1.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id"), 12) + F.lit(0.5)) / F.lit(float(2**52))
    preference = F.col("_liked") if preference_col else F.sqrt(F.col("size") / F.greatest("_mean", F.lit(1e-9)))
    liked = F.when(preference > 0, preference).otherwise(F.lit(1.0))
    share = F.col("_rest") / F.greatest(F.col("source_size"), F.lit(1))
    inclusion = F.least(F.greatest(share * liked, F.lit(1e-9)), F.lit(0.999))
    ranked = planned.withColumn("_rank", _odds(draw) / _odds(inclusion)).drop("_liked", "_mean")
    placed = running_totals(ranked, ["source", "_rank", "_hash"], {"_before": "size"})
    placed = scratch.store(placed)
    firsts = scratch.store(placed.groupBy(F.col("source").alias("_source")).agg(F.min("_before").alias("_first")))
    middle = F.col("_before") - F.col("_first") + F.col("size") / 2
    return placed.join(firsts, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("_id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        (F.col("_whole") + (middle < F.col("_rest")).cast("bigint")).alias("copies"),
        *(F.col(f"_kept.k{i}").alias(c) for i, c in enumerate(keep_cols)),
    )
