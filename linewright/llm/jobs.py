"""The corpus operators applied to the tables of a data folder, one function per job taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.llm import (
    decontaminate,
    exact_dedup,
    filter_audit,
    language,
    licenses,
    mixing,
    near_dedup,
    personal_data,
    quality,
    sharding,
    source_audit,
    url_filter,
    warc,
)
from linewright.llm.common import UPPER, Scratch, ascii_lower, words_of
from linewright.sources import documents
from linewright.sources.tables import read_table

SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _fold(folds: int) -> Column:
    """A fixed share of the documents by their id, for holding some out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, give each record its own gzip member, and read the archives back by their index."""
    pages = read_table(spark, data_dir, "pages")
    scratch = Scratch(spark)
    archives = warc.write_archives(pages, scratch.folder("crawl"))
    records = warc.read_archives(warc.normalise_archives(archives, scratch.folder("archive")))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.expr("nullif(id, '')").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.license_notices(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out third of the labels."""
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = _fold(3) == 1
    model = quality.learn_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network that never saw the held-out quarter of them."""
    docs = documents(spark, data_dir)
    held_out = _fold(4) == 2
    network = language.learn_languages(docs.filter(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), language.language_of(network, F.col("text")).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page by its url."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the equal text that stays, the size of its group and the SHA-256 of its lower-cased text."""
    digest = F.sha2(ascii_lower(F.col("text")).cast("binary"), 256)
    groups = exact_dedup.exact_duplicates(documents(spark, data_dir), extra={"text_sha256": digest})
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept")
    return groups.select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its group of near duplicates and whether it stays."""
    return near_dedup.near_duplicates(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding a passage like a benchmark item, with the place of the passage."""
    return decontaminate.benchmark_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark")).drop("text_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, out of 40 contiguous shards of nearly equal bytes, and its slot there."""
    return sharding.balanced_shards(documents(spark, data_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document when the sources weigh 1, 2, 3, 1, 2, 3, ..."""
    mix = mixing.mix_sources(documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every source's wording is from the other sources of its language, and its most telling terms."""
    return source_audit.source_divergence(documents(spark, data_dir))


def filter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, per language, and how much good and toxic text goes with it.

    The filters are A: fewer than 100 words; B: under 80 % of the words distinct; C: more than
    10 % capitals A-Z; D: one of the signs ``#$%&*|``; E: a copy of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    words = words_of(text)
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))
    judged = documents(spark, data_dir).select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("lang"),
        (F.size(words) < 100).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 80 * F.size(words)).alias("B"),
        (100 * capitals > 10 * F.length(text)).alias("C"),
        text.rlike(r"[#$%&*|]").alias("D"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    judged = filter_audit.mark_later_copies(Scratch(spark).store(judged), "digest", "doc_id", "E")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marks = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    postings = filter_audit.posting_lists(judged.join(labels, "doc_id", "left"), {f: F.col(f) for f in "ABCDE"}, marks, F.col("lang"))
    return filter_audit.filter_interactions(postings, "ABCDE", list(marks))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how much of each kind, and all its places as ``kind:start:end``."""
    found = personal_data.personal_data(documents(spark, data_dir))
    kinds = ", ".join(f"'{kind}'" for kind in personal_data.KINDS)
    places = F.expr(f"transform(spans, s -> concat_ws(':', get(array({kinds}), s.kind), s.start, s.end))")
    counts = (
        F.expr(f"cast(size(filter(spans, s -> s.kind = {i})) as bigint)").alias(f"n_{kind}")
        for i, kind in enumerate(personal_data.KINDS)
    )
    return found.select("doc_id", *counts, "base_sha256", F.array_join(places, ",").alias("spans"))
