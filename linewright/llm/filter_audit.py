"""How text filters overlap: what each removes in every order, and what it removes alone."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.llm.common import Scratch

# Rows whose ids share one posting list, at most.
RANGE_BITS = 16


def mark_later_copies(docs: DataFrame, key_col: str, id_col: str, name: str) -> DataFrame:
    """Add ``name``: whether a row with a smaller id has the same key; false for rows without an id.

    ``key_col`` stands for the whole text, such as its SHA-256, and is never null.  The first
    id of each key is looked up by key and id together, so a text with very many
    copies puts no load on one task.
    """
    firsts = docs.filter(F.col(id_col).isNotNull()).groupBy(key_col).agg(F.min(id_col).alias(id_col), F.lit(True).alias("_first"))
    later = F.col(id_col).isNotNull() & F.col("_first").isNull()
    return docs.join(firsts, [key_col, id_col], "left").withColumn(name, later).drop("_first")


def outside(ids: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The ids of a sorted list that none of the other sorted lists holds.

    The shorter list gallops through the longer one: each search starts where the
    last one ended, so runs of ids that the other list lacks are skipped at once.
    """
    for other in others:
        if not len(ids) or not len(other):
            continue
        if len(ids) <= len(other):
            at = np.searchsorted(other, ids)
            ids = ids[other[np.minimum(at, len(other) - 1)] != ids]
        else:
            at = np.searchsorted(ids, other)
            found = ids[np.minimum(at, len(ids) - 1)] == other
            ids = np.delete(ids, at[found])
    return ids


def merged(*lists: np.ndarray) -> np.ndarray:
    """Union of sorted lists: new ids are put into the longest list in runs, at the places a search finds."""
    first, *rest = sorted(lists, key=len, reverse=True)
    for ids in rest:
        new = outside(ids, first)
        first = np.insert(first, np.searchsorted(first, new), new)
    return first


def posting_lists(docs: DataFrame, filters: Mapping[str, Column], marks: Mapping[str, Column], part: Column) -> DataFrame:
    """Which rows fail each filter, as sorted id lists per part and range of ids.

    ``filters`` and ``marks`` are conditions over ``docs``; null counts as false.  Rows are
    numbered, as ids can be missing or repeated.  Returns part, range, rows (how many
    rows the part has in the range) and one ``array<bigint>`` per filter and mark.
    """
    conditions = {**filters, **marks}
    flags = docs.select(part.alias("part"), *(F.coalesce(c, F.lit(False)).alias(f"f{i}") for i, c in enumerate(conditions.values())))
    # Numbers are given to stored rows, which a repeated task reads in the same order.
    numbered = Scratch(docs.sparkSession).store(flags).withColumn("row", F.monotonically_increasing_id())
    lists = (F.sort_array(F.collect_list(F.when(F.col(f"f{i}"), F.col("row")))).alias(name) for i, name in enumerate(conditions))
    return numbered.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).agg(F.count(F.lit(1)).alias("rows"), *lists)


def _sizes(filters: Sequence[str], marks: Sequence[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For every filter and every set of earlier filters, the sizes of what the filter removes after them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.to_dict("records"):
                unions = {0: np.zeros(0, np.int64)}
                for earlier in range(1 << len(filters)):
                    top = earlier.bit_length() - 1
                    if earlier:
                        unions[earlier] = merged(unions[earlier & ~(1 << top)], row[filters[top]])
                    for i, name in enumerate(filters):
                        if not earlier >> i & 1:
                            removed = outside(row[name], unions[earlier])
                            lost = (len(removed) - len(outside(removed, row[mark])) for mark in marks)
                            found.append((row["part"], i, earlier, row["rows"] - len(unions[earlier]), len(removed), *lost))
            yield pd.DataFrame(found, columns=["part", "filter", "earlier", "left", "removed", *marks])

    return count


def filter_interactions(postings: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """What every filter does at every place of every order of the filters, per part.

    ``postings`` comes from :func:`posting_lists`.  Unions and differences of the id lists
    are merged range by range, and only their sizes are added up.

    Returns part, filter_order (the filters' names joined), step (from 1; its filter has that place
    in the order), kept (rows left after the step), removed (rows removed by the
    step), redundant (rows that fail the filter but were removed before), unique_fails
    (rows that fail this filter alone), shapley (rows that the filter removes, summed
    over all orders) and, per mark, the removed rows that have it.  Every part has
    all orders and steps, with zeros where nothing is removed.
    """
    spark = postings.sparkSession
    totals = ", ".join(f"{mark} bigint" for mark in marks)
    sizes = postings.mapInPandas(_sizes(filters, marks), f"part string, filter int, earlier int, left bigint, removed bigint, {totals}")
    summed = Scratch(spark).store(
        sizes.groupBy("part", "filter", "earlier").agg(*(F.sum(c).alias(c) for c in ("left", "removed", *marks)))
    )
    steps = [
        ("".join(filters[i] for i in order), place + 1, i, sum(1 << earlier for earlier in order[:place]))
        for order in permutations(range(len(filters)))
        for place, i in enumerate(order)
    ]
    placed = summed.join(spark.createDataFrame(steps, "filter_order string, step int, filter int, earlier int"), ["filter", "earlier"])
    others = F.expr(f"{(1 << len(filters)) - 1} - shiftleft(1, filter)")
    of_filter = placed.groupBy("part", "filter").agg(
        F.max(F.when(F.col("earlier") == 0, F.col("removed"))).alias("fails"),
        F.max(F.when(F.col("earlier") == others, F.col("removed"))).alias("unique_fails"),
        F.sum("removed").alias("shapley"),
    )
    return placed.join(of_filter, ["part", "filter"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("left") - F.col("removed")).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        *marks,
        "shapley",
    )
