"""Personal data in texts: addresses and numbers by pattern, and the words that give away whose they are."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.llm.common import TERM_BYTES, Scratch

# Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
# Words on either side of an address or number that count as standing near it.
NEAR = 5
# Bits of the filter that tells tasks which words to look at; its size is the same for any number of words.
FILTER_BITS = 24

# All patterns take whole runs at once, so a text without a match is still read only once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[a-z\x80-\U0010FFFF]+")
_NOT_DIGITS = str.maketrans("", "", " ().+-")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of the email and IP addresses, card and phone numbers of a text, in order.

    Matches of one kind are taken from the left and do not overlap.  A match that fails its
    test (an IP part above 255, a card's check digit, too few or many digits) is dropped.
    """
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    for m in _IP.finditer(text):
        if m[1] and all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[1].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 12:
            continue
        digits = m[0].translate(_NOT_DIGITS)
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(m[0].translate(_NOT_DIGITS)) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _free_terms(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Words of a text outside the spans, in order, with A-Z lower-cased."""
    at, covered = 0, 0
    for m in _TERM.finditer(text.encode().lower().decode()):
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][2])
            at += 1
        if covered <= m.start():
            yield m


def _neighbours(text: str, spans: list[Span]) -> dict[tuple[int, str], int]:
    """(entity, word near it) of a text, with a number for the wording around them.

    An entity is one address or number, however it is punctuated.  The wording is the
    smallest hash of the other words there, which a slightly edited copy mostly keeps.
    """
    terms = list(_free_terms(text, spans))
    starts = [m.start() for m in terms]
    found: dict[tuple[int, str], int] = {}
    for start, kind, end in spans:
        value = text[start:end].lower() if kind < 2 else text[start:end].translate(_NOT_DIGITS)
        entity = xxhash.xxh3_64_intdigest(f"{kind}:{value}") >> 1
        at = bisect_left(starts, start)
        words = {m[0] for m in terms[max(at - NEAR, 0) : at + NEAR]}
        marks = sorted((xxhash.xxh3_64_intdigest(word.encode()) >> 1, word) for word in words)
        for word in words:
            wording = next((mark for mark, other in marks if other != word), 0)
            found[entity, word] = min(wording, found.get((entity, word), wording))
    return found


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [base_spans(text) for text in batch["text"]]
        near = [_neighbours(text, found) if found else {} for text, found in zip(batch["text"], spans)]
        written = (",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found) for found in spans)
        yield pd.DataFrame(
            {
                "id": batch["id"],
                "hash": batch["hash"],
                "spans": [[{"start": s, "kind": k, "end": e} for s, k, e in found] for found in spans],
                "base_sha256": [sha256(w.encode()).hexdigest() for w in written],
                "near": [[{"entity": e, "term": t, "wording": w} for (e, t), w in found.items()] for found in near],
            }
        )


def _filter_of(terms: DataFrame) -> bytes:
    """One bit per slot, set if a term has that slot."""
    slot = F.shiftrightunsigned(F.crc32(F.col("term").cast("binary")), 32 - FILTER_BITS)
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[terms.select(slot.cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _hits(text: str, bits: bytes) -> list[str]:
    """Distinct words of a text whose slot is set."""
    shift = 32 - FILTER_BITS
    words = set(text.encode().translate(TERM_BYTES).split())
    return [word.decode() for word in words if bits[(slot := crc32(word) >> shift) >> 3] >> (slot & 7) & 1]


def _document_counts(bits: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(word for text in batch["text"] for word in _hits(text, bits))
            if counts:
                yield pd.DataFrame({"term": list(counts), "n": list(counts.values())})

    return count


def _places(bits: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, hash_, text in zip(batch["id"], batch["hash"], batch["text"]):
                if hits := set(_hits(text, bits)):
                    words = _free_terms(text, base_spans(text))
                    rows += [(id_, hash_, m[0], m.start(), m.end()) for m in words if m[0] in hits]
            if rows:
                yield pd.DataFrame(rows, columns=["id", "hash", "term", "start", "end"])

    return find


def revealing_terms(texts: DataFrame, near: DataFrame, threshold: float, support: int) -> DataFrame:
    """Words that give away an address or number: (term, disclosure).

    ``near`` has one row per document, entity and word near it, with the wording there.
    The disclosure is the share of the information needed to single out the entity
    that the word supplies: their pointwise mutual information over the entity's own
    information, both from counts of documents; 1 if the word occurs nowhere else.
    """
    scratch = Scratch(texts.sparkSession)
    pairs = (
        near.groupBy("entity", "term", "wording").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("wordings"))
    )
    pairs = scratch.store(pairs.filter(F.col("wordings") >= support))
    counts = texts.select("text").mapInPandas(_document_counts(_filter_of(pairs)), "term string, n bigint").groupBy("term").agg(F.sum("n").alias("term_docs"))
    entities = near.select("id", "hash", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("entity_docs"))
    needed = F.log(F.lit(float(texts.count())) / F.col("entity_docs"))
    missing = F.log(F.col("term_docs") / F.col("together"))
    shares = pairs.join(counts, "term").join(entities, "entity").filter(needed > 0).withColumn("disclosure", 1 - missing / needed)
    return scratch.store(shares.groupBy("term").agg(F.max("disclosure").alias("disclosure")).filter(F.col("disclosure") >= threshold))


def personal_data(
    docs: DataFrame, threshold: float = 0.9, support: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where every text holds personal data.

    Email addresses, IP addresses, card and phone numbers are found by pattern.  Each of
    them is then a protected entity, and the corpus shows which words give it away: words
    that stand near it in at least ``support`` different wordings, so that copies of a passage
    count once, and that supply at least ``threshold`` of the information that singles it
    out (see :func:`revealing_terms`).  Such words are found wherever they occur, as kind ``term``.

    Returns id_col, spans (start, kind, end, disclosure; in code points, end exclusive, in
    order; ``kind`` is a place in KINDS; disclosure is null but for terms), base_sha256 (SHA-256 of the spans found by
    pattern) and text_hash, one row per input row.  A null text counts as
    empty and has no spans.  Repeated rows have the same spans, and rows with equal or no
    ids are told apart by their text.
    """
    scratch = Scratch(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Ids pass through Python as text, which keeps large numbers beside missing ones exact.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    spans_type = "array<struct<start: int, kind: int, end: int>>"
    found = scratch.store(
        texts.mapInPandas(
            _searched,
            f"id string, hash bigint, spans {spans_type}, base_sha256 string, near array<struct<entity: bigint, term: string, wording: bigint>>",
        )
    )
    near = found.select("id", "hash", F.inline("near"))
    spans = F.expr("transform(spans, s -> struct(s.start, s.kind, s.end, cast(null as double) as disclosure))")
    based = found.select("id", "hash", spans.alias("spans"), "base_sha256")
    revealing = revealing_terms(texts, near, threshold, support)
    places = texts.mapInPandas(_places(_filter_of(revealing)), "id string, hash bigint, term string, start int, end int").distinct()
    place = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "disclosure")
    terms = places.join(revealing, "term").groupBy(F.col("id").alias("_id"), F.col("hash").alias("_hash")).agg(F.collect_list(place).alias("terms"))
    both = F.sort_array(F.concat("spans", F.coalesce("terms", F.array())))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))
    based = based.join(terms, same, "left").select("id", "hash", both.alias("spans"), "base_sha256")
    return based.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "spans", "base_sha256", F.col("hash").alias("text_hash"))


def _cleaned(texts: pd.Series, spans: pd.Series, remove_at: float) -> pd.Series:
    def clean(text: str, found: list[dict]) -> str:
        pieces, at = [], 0
        for span in found:
            if span["end"] <= at:
                continue
            pieces.append(text[at : max(span["start"], at)])
            if span["disclosure"] is None or span["disclosure"] < remove_at:
                pieces.append(f"[{KINDS[span['kind']]}]")
            at = span["end"]
        return "".join(pieces) + text[at:]

    return pd.Series([text if text is None or found is None else clean(text, found) for text, found in zip(texts, spans)])


def sanitise(docs: DataFrame, found: DataFrame, remove_at: float = 0.98, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the spans of :func:`personal_data` taken out of their texts.

    Addresses and numbers give way to their kind, such as ``[email]``.  Words with a
    disclosure of ``remove_at`` or more are removed, others generalised to ``[term]``.
    Columns, rows and null texts stay as they are.
    """
    text = F.col(text_col).cast("string")
    clean = F.pandas_udf(lambda texts, spans: _cleaned(texts, spans, remove_at), "string")
    spans = found.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).filter(F.size("_spans") > 0)
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_hash"))
    joined = docs.join(spans.dropDuplicates(["_id", "_hash"]), same, "left")
    return joined.withColumn(text_col, clean(text, F.col("_spans"))).select(docs.columns)
