"""The corpus pipeline, stage by stage, on dirty and empty documents."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from tests.conftest import data_root


def test_stages_on_a_small_corpus(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    odd = spark.createDataFrame([(9001, None, "en", None, 0), (9002, "?!", None, "s", 2)], docs.schema)
    docs, counts = docs.unionByName(odd), []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns[: len(columns)] == columns
        counts.append(docs.count())
    assert 202 > counts[0] > 190 and counts[0] > counts[1] > counts[2] > 100
    assert counts[3] == counts[4]
    placed = docs.select("shard", "slot").collect()
    assert len(set(placed)) == len(placed)


def test_stages_on_no_documents(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_last_stages_carry_every_row(spark, tmp_path):
    """Rows without ids, repeated rows, rows that differ in one column only, and columns named like the stages' own."""
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(None, long, "en", "a"), (None, long, "de", "a"), (None, "short", "en", "a"), (5, long, "en", "a"), (5, long, "en", "a")]
    rows += [(i, f"{long} {i}", None, "b") for i in range(20, 60)] + [(7, None, "en", None)]
    schema = "doc_id bigint, text string, lang string, source string, _id int, _copies int, _key int, row int, size int"
    docs = spark.createDataFrame([(*r, i, i, i, i, i) for i, r in enumerate(rows)], schema).repartition(3)
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    copies = Counter(tuple(r) for r in mixed.collect())
    known = set(map(tuple, docs.collect()))
    assert set(copies) <= known and max(copies.values()) <= 3
    words = lambda source: sum(n * len((r[1] or "").split()) for r, n in copies.items() if r[3] == source)
    total = sum(len((r[1] or "").split()) for r in rows)
    assert abs(words("a") - total / 3) < 62 or words("a") == 3 * 161
    placed = corpus_pipeline.place_in_shards(spark, docs, "")
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert Counter(tuple(r)[:-2] for r in placed.collect()) == Counter(known)
    folder = os.path.join(data_root(), "sf0.001")
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).count() == len(rows)
