"""Finding benchmark passages inside documents by SimHash windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.llm.common import Scratch, ascii_lower, words_of

SHINGLE = 5
BLOCKS = 4
BLOCK_BITS = 16
# Most benchmark shingles (16 bytes each) sent to every executor at once; a larger benchmark is searched in blocks.
BROADCAST_SHINGLES = 1_000_000


def _shingle(words: str, at: str) -> str:
    return f"xxhash64({', '.join(f'get({words}, {at} + {k})' for k in range(SHINGLE))})"


def _weighted(shingles: str) -> str:
    """Shingles of an array with their weights: the k-th repeat of a shingle becomes an element of its own."""
    repeats = f"size(filter(slice({shingles}, 1, i), y -> y = x))"
    return (
        f"if(size(array_distinct({shingles})) = size({shingles}), {shingles}, "
        f"transform({shingles}, (x, i) -> if({repeats} = 0, x, xxhash64(x, {repeats}))))"
    )


def _simhash(elements: str) -> Column:
    """64 bits; a bit is set where more than half of the weighted shingles have it set."""
    ones = f"aggregate({elements}, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1 as int))"
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(if(2 * {ones} > size({elements}), 1L, 0L), b))"
    )


def _blocks(fingerprint: str) -> Column:
    """(block number, 16 bits) of every block of a fingerprint."""
    return F.expr(
        f"transform(sequence(0, {BLOCKS - 1}), b -> "
        f"struct(b as block, cast(shiftrightunsigned({fingerprint}, b * {BLOCK_BITS}) & 65535 as int) as bits))"
    )


def text_key(id_col: str, text_col: str) -> Column:
    """Number that tells rows apart by id and text; never null."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.75,
    radius: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a passage like a benchmark item.

    Wherever a run of five-word shingles is the same in a document and in an
    item, it proposes a window as long as the item, aligned with it; a window
    without any common shingle has similarity 0.  Each window is cut out of its
    text at once, so no row that is sorted or sent holds more than a window.  Windows and items
    get 64-bit SimHash fingerprints over their weighted shingles (a shingle
    weighs as often as it occurs).  Fingerprints are compared by blocks of 16
    bits: two that differ in at most ``radius`` bits differ in at most
    ``radius // 4`` bits of some block, and the items are indexed under all such
    variants of their blocks, so no pair within the radius is missed.  The
    weighted Jaccard similarity of the shingles then decides.

    Returns id_col, item_col, first_word (position of the window from 0), words,
    distance (in bits), similarity and text_key (of the document), one row per
    document and item, with the best window.  Rows with equal or null ids and
    different texts are different documents, or items.  Words are split at ASCII white space, A-Z lower-cased.  Null and
    short texts (under five words), on either side, match nothing.  Repeated rows
    give one result; ties go to the earliest window.
    """
    scratch = Scratch(docs.sparkSession)
    starts = f"sequence(0, size(words) - {SHINGLE})"
    items = scratch.store(
        benchmark.select(
            F.col(item_col).alias("_item"), text_key(item_col, item_text_col).alias("_item_key"), words_of(ascii_lower(F.col(item_text_col))).alias("words")
        )
        .filter(F.size("words") >= SHINGLE)
        .select("_item", "_item_key", F.expr(f"transform({starts}, i -> {_shingle('words', 'i')})").alias("shingles"))
        .select("_item", "_item_key", "shingles", F.expr(_weighted("shingles")).alias("elements"))
        .withColumn("fingerprint", _simhash("elements"))
    )
    anchors = (
        items.select("shingles", F.posexplode("shingles").alias("offset", "shingle"))
        .select(F.size("shingles").alias("length"), "offset", "shingle", F.expr("get(shingles, offset - 1)").alias("before"))
        .distinct()
    )
    parts = anchors.count() // BROADCAST_SHINGLES + 1

    positions = (
        docs.select(F.col(id_col).alias("_doc"), text_key(id_col, text_col).alias("_key"), words_of(ascii_lower(F.col(text_col))).alias("words"))
        .select("_doc", "_key", "words", F.explode(F.expr(f"if(size(words) < {SHINGLE}, array(), {starts})")).alias("at"))
        .withColumn("shingle", F.expr(_shingle("words", "at")))
    )
    starts_run = F.expr(f"at = 0 or before is null or before != {_shingle('words', 'at - 1')}")
    proposed = None
    for part in range(parts):
        block = anchors.filter(F.pmod("shingle", F.lit(parts)) == part)
        found = (
            positions.join(F.broadcast(block), "shingle")
            .filter(starts_run)
            .withColumn("first", F.greatest(F.col("at") - F.col("offset"), F.lit(0)))
            .withColumn("end", F.least(F.col("at") - F.col("offset") + F.col("length"), F.size("words") - SHINGLE + 1))
            .select("_doc", "_key", "first", "end", F.expr(f"slice(words, first + 1, end - first + {SHINGLE - 1})").alias("words"))
        )
        proposed = found if proposed is None else proposed.unionByName(found)
    windows = scratch.store(
        scratch.store(proposed)
        .withColumn("shingles", F.expr(f"transform({starts}, i -> {_shingle('words', 'i')})"))
        .withColumn("elements", F.expr(_weighted("shingles")))
        .withColumn("fingerprint", _simhash("elements"))
        .drop("words", "shingles")
    )

    variants = f"filter(sequence(0, 65535), m -> bit_count(m) <= {radius // BLOCKS})"
    index = (
        items.select("_item_key", F.col("elements").alias("item_elements"), F.col("fingerprint").alias("item_fingerprint"))
        .select("*", F.explode(_blocks("item_fingerprint")).alias("b"))
        .select("_item_key", "item_fingerprint", "b.block", "b.bits", F.explode(F.expr(variants)).alias("flip"))
        .select("_item_key", "item_fingerprint", "block", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits"))
    )
    # A passage that many documents share is looked up once.
    probes = (
        windows.select("fingerprint").distinct().select("fingerprint", F.explode(_blocks("fingerprint")).alias("b"))
    ).select("fingerprint", "b.block", "b.bits")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = (
        probes.join(index.hint("merge"), ["block", "bits"])
        .withColumn("distance", distance)
        .filter(F.col("distance") <= radius)
        .select("fingerprint", "_item_key", "distance")
        .distinct()
    )
    shared = "size(array_intersect(elements, item_elements))"
    exact = F.expr(f"{shared} / (size(elements) + size(item_elements) - {shared})")
    item_sets = items.select("_item", "_item_key", F.col("elements").alias("item_elements")).dropDuplicates(["_item_key"])
    checked = (
        windows.join(scratch.store(near), "fingerprint")
        .join(item_sets, "_item_key")
        .withColumn("similarity", exact)
        .filter(F.col("similarity") >= similarity)
    )
    best = F.max_by(F.struct("first", "end", "distance", "similarity"), F.struct("similarity", -F.col("first"), -F.col("end")))
    return checked.groupBy("_doc", "_key", "_item", "_item_key").agg(best.alias("w")).select(
        F.col("_doc").alias(id_col),
        F.col("_item").alias(item_col),
        F.col("w.first").alias("first_word"),
        (F.col("w.end") - F.col("w.first") + SHINGLE - 1).alias("words"),
        F.col("w.distance").alias("distance"),
        F.col("w.similarity").alias("similarity"),
        F.col("_key").alias("text_key"),
    )
