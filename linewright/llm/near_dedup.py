"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find grouping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.llm.common import Scratch

SHINGLE = 5
REGISTERS = 128
BANDS = 32
# Bytes of text hashed at once.
SEGMENT = 1 << 19
# Shingles that one signature pass holds in memory at once.
PASS_SHINGLES = 1 << 18
# Members of a bucket that all others are compared with in one round.
PIVOTS = 4
# Rounds of pivots go on while more than one of so many pairs is a link.
WORTHWHILE = 10
# Buckets of ids that are to be verified: at most this many 8-byte numbers are sent to every executor.
ID_BUCKETS = 1 << 20
# Slots in which the texts holding a shingle are counted; the counts are sent to every executor.
SLOTS = 1 << 18

# Blocks of sizes have 1 to 2 ** BLOCK_LEVELS bins.
BLOCK_LEVELS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_BASES = (int(_STEP), pow(int(_STEP), -1, 2**64))
_POWERS, _INVERSE = (_powers(base, SEGMENT) for base in _BASES)


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and starting byte of every word in an array of bytes.

    A running polynomial over all bytes gives each word's hash as a difference of
    two sums, brought back to the word's own start by the inverse base.
    """
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = _IS_SPACE[text]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        first = starts[word]
        last = max(np.searchsorted(ends, first + SEGMENT, "right"), word + 1)
        segment = text[first : ends[last - 1]]
        powers, inverse = (_POWERS, _INVERSE) if len(segment) < SEGMENT + 1 else (_powers(b, len(segment)) for b in _BASES)
        sums = np.zeros(len(segment) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[segment] * powers[: len(segment)], out=sums[1:])
        at, to = starts[word:last] - first, ends[word:last] - first
        hashes[word:last] = _mix((sums[to] - sums[at]) * inverse[at])
        word = last
    return hashes, starts


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its five-word shingles.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with one
    to four words is a single shingle; null and blank texts have none.
    """
    encoded = [(text or "").encode("utf-8", "replace").lower() for text in texts]
    start = 0
    while start < len(encoded):
        end, held = start, 0
        while end < len(encoded) and (end == start or held + len(encoded[end]) < SEGMENT):
            held += len(encoded[end]) + 1
            end += 1
        part = encoded[start:end]
        hashes, at = _word_hashes(np.frombuffer(b" ".join(part), np.uint8))
        limits = np.searchsorted(at, np.cumsum([0] + [len(t) + 1 for t in part]))
        whole = np.full(max(len(hashes) - SHINGLE + 1, 0), SHINGLE, np.uint64)
        for k in range(SHINGLE):
            whole = _mix(whole * _STEP + hashes[k : len(hashes) - SHINGLE + 1 + k])
        for low, high in zip(limits[:-1], limits[1:]):
            if high - low >= SHINGLE:
                yield np.unique(whole[low : high - SHINGLE + 1])
            else:
                short = np.full(min(high - low, 1), high - low, np.uint64)
                for k in range(low, high):
                    short = _mix(short * _STEP + hashes[k])
                yield short
        start = end


def super_minhash(elements: np.ndarray, owner: np.ndarray, sets: int, registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash signatures of many sets at once.

    ``elements[i]`` belongs to set ``owner[i]``.  Every element walks through the
    registers in a random order of its own and offers ``step + fraction`` to the
    register of each step; a register keeps the smallest offer.  A set stops
    early, once its largest register is below what any later step could offer.
    Offers are whole numbers, the step in the upper and the fraction in the lower 32 bits.
    """
    low, half = np.uint64(0xFFFFFFFF), np.uint64(32)
    held = np.full(sets * registers, np.iinfo(np.uint64).max, np.uint64)
    chosen: list[np.ndarray] = []
    for step in range(registers):
        draw = _mix(elements + np.uint64((step + 1) * int(_STEP) % 2**64))
        pick = step + (((draw & low) * np.uint64(registers - step)) >> half).astype(np.int64)
        # The register that earlier swaps of the shuffle moved to the picked place.
        place = pick.copy()
        for earlier in range(step - 1, -1, -1):
            place[place == chosen[earlier]] = earlier
        np.minimum.at(held, owner * registers + place, (np.uint64(step) << half) | (draw >> half))
        chosen.append(pick)
        open_sets = held.reshape(sets, registers).max(axis=1) >= np.uint64(step + 1) << half
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner, chosen = elements[going], owner[going], [c[going] for c in chosen]
    return held.reshape(sets, registers)


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per set and band; equal only if all registers of the band are equal."""
    sets, registers = signatures.shape
    rows = signatures.reshape(sets, bands, registers // bands)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (sets, bands))
    for k in range(registers // bands):
        keys = _mix(keys * _STEP + rows[:, :, k])
    return keys.view(np.int64)


def _passes(ids: Iterable, sets: Iterable[np.ndarray]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Runs of ids and their sets with at most PASS_SHINGLES shingles together (one set at least)."""
    part: tuple[list, list[np.ndarray]] = ([], [])
    held = 0
    for id_, shingles in zip(ids, sets):
        if part[0] and held + len(shingles) > PASS_SHINGLES:
            yield part
            part, held = ([], []), 0
        part[0].append(id_)
        part[1].append(shingles)
        held += len(shingles)
    if part[0]:
        yield part


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ids, sets in _passes(batch["id"], shingle_sets(batch["text"])):
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            keys = band_keys(super_minhash(np.concatenate(sets), owner, len(sets)))
            yield pd.DataFrame(
                {
                    "id": ids,
                    "n_shingles": [len(s) for s in sets],
                    "content": [xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets],
                    "bands": [k if len(s) else None for k, s in zip(keys, sets)],
                }
            )


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ids, sets in _passes(batch["id"], shingle_sets(batch["text"])):
            yield pd.DataFrame({"id": ids, "shingles": [s.view(np.int64) for s in sets]})


def connected(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Distributed union-find over links (a, b): (id, root) for every linked id but the roots themselves.

    The root is the smallest id reachable.  Each round hooks all larger neighbours
    of an id to its smallest neighbour, and then an id and its smaller neighbours
    to the smallest of them, until the links are stars around the roots.  No
    component is ever gathered.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return scratch.store(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))

    def hooked(edges: DataFrame) -> DataFrame:
        return scratch.store(edges.toDF("a", "b").filter("a != b").distinct())

    links = hooked(links.select(F.greatest("a", "b"), F.least("a", "b")))
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hooked(both.join(smallest(both), "a").filter("b > a").select("b", "m"))
        least = smallest(larger)
        links = hooked(larger.join(least, "a").select("b", "m").union(least))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.toDF("id", "root")
        seen = state


def _verified(scratch: Scratch, texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(bucket.alias("bucket")).distinct()
    id_type = texts.schema["id"].dataType.simpleString()
    sets = scratch.store(
        texts.withColumn("bucket", bucket)
        .join(F.broadcast(wanted), "bucket", "left_semi")
        .select("id", "text")
        .mapInPandas(_with_sets, f"id {id_type}, shingles array<bigint>")
    )
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    common = both.select("a", "b", (F.size("a_set") + F.size("b_set")).alias("sizes"), F.size(F.array_intersect("a_set", "b_set")).alias("shared"))
    similar = common.filter(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared")))
    links = scratch.store(similar.select("a", "b").distinct())
    scratch.drop(sets)
    return links


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def _slot_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, sets in _passes(batch["id"], shingle_sets(batch["text"])):
            counts += np.bincount(_slots(np.concatenate(sets)), minlength=SLOTS)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"slot": used, "n": counts[used]})


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a set, and their places in its order from rare to common.

    They are so many that any set with a similarity of ``percent`` has one of them
    among its own; those that no other set can have are left out.
    """
    known = counts[_slots(shingles)]
    order = np.lexsort((shingles, known))[: len(shingles) - -(-percent * len(shingles) // 100) + 1]
    places = np.flatnonzero(known[order] > 1)
    return shingles[order[places]], places


def _size_bin(size: Column) -> Column:
    """Sizes that differ by about one percent share a bin."""
    return F.floor(64 * F.log2(size)).cast("int")


# The blocks of 1, 2, 4, ... bins that hold a bin, and the largest such blocks that make up a range of bins.
_BLOCKS_OF_BIN = f"transform(sequence(0, {BLOCK_LEVELS}), w -> struct(w as width, shiftright(bin, w) as block))"
_WIDEST = (
    f"array_max(filter(sequence(0, {BLOCK_LEVELS}), w -> shiftleft(shiftright(b, w), w) >= low "
    "and shiftleft(shiftright(b, w) + 1, w) - 1 <= high))"
)
_BLOCKS_OF_RANGE = (
    f"if(low > high, array(), array_distinct(transform(transform(sequence(low, high), b -> struct(b, {_WIDEST} as w)), "
    "x -> struct(x.w as width, shiftright(x.b, x.w) as block))))"
)


def _rare_pairs(scratch: Scratch, texts: DataFrame, members: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of a candidate and a member of another group that can be similar enough.

    Shingles are put in one order, from rare to common.  The first shingle that two
    similar sets share stands early in both, so only sets that share an early one
    are paired, and only if enough shingles follow it.  The later it stands in a set, the
    smaller must the other set be, so a shingle is only looked up among sets of the
    sizes that fit.  What many texts have in common stands late and pairs nothing.
    """
    candidate = candidates.select("id").distinct().withColumn("open", F.lit(True))
    ids = scratch.store(
        members.select("id", "root", "n_shingles").distinct().join(candidate, "id", "left").withColumn("open", F.col("open").isNotNull())
    )
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS))
    wanted = ids.select(bucket.alias("bucket")).distinct()
    held = texts.withColumn("bucket", bucket).join(F.broadcast(wanted), "bucket", "left_semi").select("id", "text")
    found = held.mapInPandas(_slot_counts, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for passed, sets in _passes(batch["id"], shingle_sets(batch["text"])):
                rare = [rarest_shingles(s, counts, percent) for s in sets]
                yield pd.DataFrame({"id": passed, "shingle": [s.view(np.int64) for s, _ in rare], "place": [p for _, p in rare]})

    id_type = texts.schema["id"].dataType.simpleString()
    early = scratch.store(
        held.mapInPandas(rarest, f"id {id_type}, shingle array<bigint>, place array<int>")
        .join(ids, "id")
        .select("id", "root", "open", "n_shingles", F.explode(F.arrays_zip("shingle", "place")).alias("s"))
        .select("id", "root", "open", "s.shingle", "n_shingles", (F.col("n_shingles") - F.col("s.place")).alias("rest"))
    )
    # A partner has at least percent of the size, and no more than leaves the shared rest large enough.
    least = F.ceil(percent * F.col("n_shingles") / 100)
    most = F.floor((100 + percent) * F.col("rest") / percent) - F.col("n_shingles")
    blocks = F.expr(_BLOCKS_OF_RANGE)
    fitting = (
        early.filter("open")
        .withColumn("most", most)
        .filter(F.col("most") >= least)
        .withColumns({"low": _size_bin(least), "high": _size_bin(F.col("most"))})
    )
    one = fitting.select("shingle", F.explode(blocks).alias("at"), *(F.col(c).alias(f"{c}_1") for c in ("id", "root", "n_shingles", "rest")))
    others = early.withColumn("bin", _size_bin(F.col("n_shingles"))).select("*", F.explode(F.expr(_BLOCKS_OF_BIN)).alias("at"))
    similar = (100 + percent) * F.least("rest", "rest_1") >= percent * (F.col("n_shingles") + F.col("n_shingles_1"))
    once = ~F.col("open") | (F.col("id_1") < F.col("id"))
    pairs = one.join(others, ["shingle", "at"]).filter((F.col("root") != F.col("root_1")) & similar & once)
    pairs = scratch.store(pairs.select(F.least("id", "id_1").alias("a"), F.greatest("id", "id_1").alias("b")).distinct())
    scratch.drop(early)
    return pairs


def near_duplicates(
    docs: DataFrame, similarity_percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 75 % or more.

    Equal sets are first reduced to the smallest id.  Every other set gets a
    SuperMinHash signature of 128 registers, cut into 32 bands of 4; sets at the
    threshold miss each other in all bands about once in 200,000 times.  Within a
    bucket of equal bands, members are compared with the most central ones (those
    that share most buckets), so a bucket costs in proportion to its size.  Every
    link is confirmed on the full shingle sets.  Where a bucket still holds several
    groups, the members outside its largest group become central in turn, as long as
    that links many; those left then meet every member with which they share one of
    their rarest shingles, which no similar pair can lack.

    Returns id_col, n_shingles (size of the set), component_id (smallest id
    reachable over links) and kept (whether the row is that document), one row per
    input row.  Null, empty and blank texts have no shingles and are linked with
    nothing; a row with a null id is kept and has no component.  Repeated rows
    share one id and so one result.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = scratch.store(
        texts.filter("id is not null").mapInPandas(
            _sign, f"id {id_type}, n_shingles bigint, content string, bands array<bigint>"
        )
    )
    copies = scratch.store(
        signed.filter("content is not null").groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    )
    known = signed.join(copies.select("content", "first"), "content", "left").withColumn("first", F.coalesce("first", "id"))

    keys = known.filter("id = first").select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = scratch.store(keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"))
    shared_keys = scratch.store(keys.join(shared, "key"))
    central = scratch.store(shared_keys.groupBy("id").agg(F.sum("members").alias("reach")))
    members = scratch.store(shared_keys.join(central, "id").withColumns({"root": F.col("id"), "tried": F.lit(False)}))
    scratch.drop(shared_keys)

    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("reach"), "id"))
    close = 100 * F.least("n_shingles", "n_pivot") >= similarity_percent * F.greatest("n_shingles", "n_pivot")
    labels, compared, candidates = None, None, members
    while not candidates.isEmpty():
        pivots = scratch.store(
            candidates.withColumn("place", place)
            .filter(F.col("place") <= PIVOTS)
            .select("key", F.col("id").alias("pivot"), F.col("n_shingles").alias("n_pivot"), F.col("root").alias("pivot_root"))
        )
        pairs = members.join(pivots, "key").filter((F.col("root") != F.col("pivot_root")) & close)
        pairs = pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
        # Two members can meet again in another bucket; they are compared once.
        pairs = scratch.store(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"))
        compared = pairs if compared is None else compared.unionByName(pairs)
        links = _verified(scratch, texts, pairs, similarity_percent)
        rewarding = WORTHWHILE * links.count() > pairs.count()
        before = members
        if not links.isEmpty():
            labels = connected(scratch, links if labels is None else links.unionByName(labels.toDF("a", "b")))
            members = members.drop("root").join(labels, "id", "left").withColumn("root", F.coalesce("root", "id"))
        # Whoever is outside the largest group of a bucket and was no pivot yet may still have a link there.
        tried = pivots.select("key", F.col("pivot").alias("id")).distinct()
        members = scratch.store(
            members.join(tried.withColumn("now", F.lit(True)), ["key", "id"], "left")
            .withColumn("tried", F.col("tried") | F.col("now").isNotNull())
            .drop("now")
        )
        scratch.drop(before)
        groups = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
        largest = groups.groupBy("key").agg(F.max(F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        several = largest.filter("groups > 1").select("key", F.col("largest.root").alias("main"))
        candidates = scratch.store(members.filter(~F.col("tried")).join(several, "key").filter("root != main").drop("main"))
        marked = members
        members = scratch.store(marked.join(candidates.select("key").distinct(), "key", "left_semi"))
        scratch.drop(marked)
        if not rewarding:
            break
    if not candidates.isEmpty():
        pairs = _rare_pairs(scratch, texts, members, candidates, similarity_percent).join(compared, ["a", "b"], "left_anti")
        links = _verified(scratch, texts, scratch.store(pairs), similarity_percent)
        if not links.isEmpty():
            labels = connected(scratch, links if labels is None else links.unionByName(labels.toDF("a", "b")))

    named = known.select("id", "n_shingles", "first")
    if labels is not None:
        named = named.join(labels.toDF("first", "root"), "first", "left")
    else:
        named = named.withColumn("root", F.col("first"))
    component = F.coalesce("root", "first")
    unnamed = texts.filter("id is null").mapInPandas(_sign, signed.schema)
    return named.select("id", "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")).unionByName(
        unnamed.select("id", "n_shingles", F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    ).withColumnRenamed("id", id_col)
