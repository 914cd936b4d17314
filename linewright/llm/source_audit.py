"""How the wording of every source differs from the rest of its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.llm.common import TERM_BYTES, Scratch

# Shares of the words of a source are whole numbers out of this many parts.
PARTS = 1_000_000_000
# Terms counted in a task before it passes its counts on.
HELD_TERMS = 1 << 20
# Counts, or sums over two sources, that a task holds as one table.
HELD_CELLS = 1 << 21
# Rows of one source that are checked for dominance at once.
BLOCK = 256

Slots = Mapping[str, Mapping[str, int]]


def _by_term(counts: Mapping[int, Counter], docs: Counter, lang: str) -> pa.Table:
    """One row per term: how many documents hold it, its total, and its count in each source."""
    held = [(slot, counter) for slot, counter in counts.items() if counter]
    terms = [term for _, counter in held for term in counter]
    table = pa.table(
        {
            "term": pa.array(terms, pa.binary()),
            "slot": pa.array(np.repeat([s for s, _ in held], [len(c) for _, c in held]), pa.int32()),
            "n": pa.array([n for _, counter in held for n in counter.values()], pa.int64()),
        }
    )
    grouped = table.group_by("term", use_threads=False).aggregate([("slot", "list"), ("n", "list"), ("n", "sum")])
    term = grouped["term"].combine_chunks()
    return pa.table(
        {
            "lang": pa.array([lang] * len(term), pa.string()),
            "term": term.cast(pa.string()),
            "docs": pa.array([docs[t] for t in term.to_pylist()], pa.int64()),
            "lang_n": grouped["n_sum"],
            "counts": pa.chunked_array(
                [pa.StructArray.from_arrays([grouped["slot_list"].combine_chunks(), grouped["n_list"].combine_chunks()], ["slot", "n"])]
            ),
        }
    )


_TERM_SCHEMA = "lang string, term string, docs bigint, lang_n bigint, counts struct<slot: array<int>, n: array<bigint>>"


def _term_counter(slots: Slots) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the terms of the texts of a task by language and source before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(lambda: defaultdict(Counter))
        docs: dict = defaultdict(Counter)

        def drain() -> Iterator[pa.RecordBatch]:
            for lang in list(counts):
                yield from _by_term(counts.pop(lang), docs.pop(lang), lang).to_batches(max_chunksize=50_000)

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(TERM_BYTES).split()
                counts[lang][slots[lang][source]].update(terms)
                docs[lang].update(set(terms))
            if sum(map(len, docs.values())) > HELD_TERMS:
                yield from drain()
        yield from drain()

    return count


def _parts(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(PARTS * count / whole)`` by long division, so that no step leaves 64 bits."""
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digit
    return share + 1


def _gap(p: Column | np.ndarray, q: Column | np.ndarray):
    return (p - q) * (p - q)


def _pair_gaps(wholes: Mapping[str, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums of the gaps between every two sources of a language over the terms of a task."""

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}

        def drain() -> Iterator[pd.DataFrame]:
            for lang, table in sums.items():
                for slot, gaps in enumerate(table):
                    yield pd.DataFrame({"lang": lang, "slot": slot, "other": np.arange(len(gaps)), "value": gaps})
            sums.clear()

        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                whole = wholes[lang]
                step = max(HELD_CELLS // len(whole), 1)
                for first in range(0, len(rows), step):
                    part = rows.iloc[first : first + step]
                    counts = np.zeros((len(part), len(whole)), np.int64)
                    counts[np.repeat(np.arange(len(part)), part["slots"].map(len)), np.concatenate(part["slots"].array)] = np.concatenate(part["ns"].array)
                    p = np.ascontiguousarray(_parts(counts + 1, whole).T)
                    gaps = np.stack([(_gap(own, p) // p).sum(axis=1) for own in p])
                    sums[lang] = sums[lang] + gaps if lang in sums else gaps
            if sum(table.size for table in sums.values()) > HELD_CELLS:
                yield from drain()
        yield from drain()

    return total


def skyband(n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Which rows are dominated by fewer than ``k`` others.

    A row dominates another with at most its ``n``, at least its ``lang_n`` and a
    later ``place``.  Rows come ordered by n (descending), lang_n and place, so
    whatever dominates a row stands before it.  Of the dominating rows, the first
    ``k`` are themselves dominated by fewer than ``k``: counting those that were
    kept, and those of the row's own block, is enough.
    """
    keep = np.zeros(len(n), bool)
    # Of rows with equal counts only the first k can stay.
    new = np.flatnonzero(np.r_[True, (n[1:] != n[:-1]) | (lang_n[1:] != lang_n[:-1])]) if len(n) else np.zeros(0, int)
    run = np.arange(len(n)) - np.repeat(new, np.diff(np.r_[new, len(n)]))
    open_rows = np.flatnonzero(run < k)
    held_n, held_place = np.zeros(0, lang_n.dtype), np.zeros(0, place.dtype)
    for first in range(0, len(open_rows), BLOCK):
        rows = open_rows[first : first + BLOCK]
        low, at = lang_n[rows], place[rows]
        above = ((held_n[:, None] <= low) & (held_place[:, None] < at)).sum(axis=0)
        inside = np.triu((low[:, None] <= low) & (at[:, None] < at), 1).sum(axis=0)
        kept = above + inside < k
        keep[rows[kept]] = True
        held_n, held_place = np.r_[held_n, low[kept]], np.r_[held_place, at[kept]]
    return keep


def _skybands(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Skyband of every (lang, slot) in a sorted partition; a group longer than a batch is reduced as it goes."""

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, fresh = None, 0
        for batch in batches:
            held, fresh = (batch if held is None else pd.concat((held, batch), ignore_index=True)), fresh + len(batch)
            if fresh >= HELD_CELLS // 16:
                held, fresh = _reduce(held, k), 0
                last = (held["lang"] == held["lang"].iloc[-1]) & (held["slot"] == held["slot"].iloc[-1])
                yield held[~last]
                held = held[last]
        if held is not None and len(held):
            yield _reduce(held, k)

    return reduced


def _reduce(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    new = (rows["lang"] != rows["lang"].shift()) | (rows["slot"] != rows["slot"].shift())
    starts = np.r_[np.flatnonzero(new), len(rows)]
    n, lang_n, place = (rows[c].to_numpy() for c in ("n", "lang_n", "place"))
    return rows[np.concatenate([skyband(n[a:b], lang_n[a:b], place[a:b], k) for a, b in zip(starts[:-1], starts[1:])])]


def source_divergence(
    docs: DataFrame,
    top: int = 200,
    min_docs: int = 3,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """How far the wording of each source is from the other sources, and its most telling terms.

    Terms are runs of ASCII letters (lower-cased) and characters beyond ASCII; a
    language keeps those in at least ``min_docs`` of its documents.  A source, and
    a language as a whole, gives every kept term the share
    ``p = 1 + floor(10**9 * (count + 1) / (all counts + kept terms))``.  The gap
    from p to another share q is ``floor((p - q)**2 / q)``, in whole numbers.

    Returns lang, source, part, item, value and rank.  Part ``pair``: for every other
    source of the language (item), the gaps to its shares summed over all kept terms; 0
    if no term is kept.  Part ``term``: the ``top`` terms that the source uses
    more than its language does, by their gap.  Ranks start at 1 in each part,
    values descending, then items in UTF-8 order.

    Terms of one source are ranked in two steps.  Where one term has a higher
    count in the source, a lower one in the language and an earlier name than
    another, it also ranks before it.  So every task first keeps the terms that
    fewer than ``top`` others dominate in this way; what is left of all tasks is
    ranked exactly.

    Null texts, languages and sources count as ''.  Repeated rows count each time.
    A source without any term has its pairs, and no term.  An empty table gives no
    rows.  Other columns of ``docs`` are not used.  The names of all sources are held in
    every task: two sources of a language give a row of the result, so they are far fewer
    than its rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))))
    names: dict[str, list[str]] = defaultdict(list)
    for lang, source in sorted(tuple(r) for r in rows.select("lang", "source").distinct().collect()):
        names[lang].append(source)
    slots = {lang: {source: slot for slot, source in enumerate(sources)} for lang, sources in names.items()}

    counted = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(_term_counter(slots), _TERM_SCHEMA)
    kept = (
        counted.repartition("lang", "term")
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("lang_n").alias("lang_n"), F.collect_list("counts").alias("counts"))
        .filter(F.col("docs") >= min_docs)
    )
    # The tasks' counts of one source are added up; all of a term is in one partition already.
    summed = (
        kept.select("lang", "term", "lang_n", F.explode("counts").alias("c"))
        .select("lang", "term", "lang_n", F.explode(F.arrays_zip("c.slot", "c.n")).alias("c"))
        .groupBy("lang", "term", "lang_n", F.col("c.slot").alias("slot"))
        .agg(F.sum("c.n").alias("n"))
    )
    terms = scratch.store(
        summed.groupBy("lang", "term", "lang_n").agg(F.collect_list(F.struct("slot", "n")).alias("c")).select("lang", "term", "lang_n", F.col("c.slot").alias("slots"), F.col("c.n").alias("ns"))
    )
    by_source = terms.select("lang", "term", "lang_n", F.explode(F.arrays_zip("slots", "ns")).alias("c")).select(
        "lang", F.col("c.slots").alias("slot"), "term", F.col("c.ns").alias("n"), "lang_n"
    )

    sizes = {lang: (kept_terms, n) for lang, kept_terms, n in terms.groupBy("lang").agg(F.count(F.lit(1)), F.sum("lang_n")).collect()}
    wholes = {lang: np.full(len(names[lang]), kept_terms, np.int64) for lang, (kept_terms, _) in sizes.items()}
    for lang, slot, n in by_source.groupBy("lang", "slot").agg(F.sum("n")).collect():
        wholes[lang][slot] += n
    named = spark.createDataFrame(
        [(lang, slot, source, int(wholes[lang][slot]) if lang in wholes else 0, sum(sizes.get(lang, ()))) for lang, sources in names.items() for slot, source in enumerate(sources)],
        "lang string, slot int, source string, whole bigint, lang_whole bigint",
    )

    gaps = terms.select("lang", "slots", "ns").mapInPandas(_pair_gaps(wholes), "lang string, slot int, other int, value bigint")
    others = named.select("lang", F.col("slot").alias("other"), F.col("source").alias("item"))
    pairs = (
        named.select("lang", "slot", "source")
        .join(others, "lang")
        .filter("slot != other")
        .join(gaps.groupBy("lang", "slot", "other").agg(F.sum("value").alias("value")), ["lang", "slot", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    def share(count: str, whole: str) -> Column:
        return F.expr(f"1 + cast({PARTS} * cast({count} + 1 as decimal(20, 0)) div {whole} as bigint)")

    # Terms are numbered in UTF-8 order within a partition, where they are compared.
    placed = by_source.sortWithinPartitions("term").withColumn("place", F.monotonically_increasing_id())
    candidates = placed.sortWithinPartitions("lang", "slot", F.desc("n"), "lang_n", "place").mapInPandas(_skybands(top), placed.schema)
    telling = (
        candidates.join(named, ["lang", "slot"])
        .withColumns({"p": share("n", "whole"), "q": share("lang_n", "lang_whole")})
        .filter("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    )

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = telling.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
