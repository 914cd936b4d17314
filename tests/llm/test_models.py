"""Learned operators by held-out accuracy; url rules, license notices and archives by worked examples."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewright.llm import jobs, licenses, url_filter, warc
from linewright.llm.language import language_of, learn_languages
from linewright.llm.quality import PENALTY, learn_quality, quality_score, text_features
from tests.conftest import data_root


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(data_root(), "sf0.01")


def test_quality_of_held_out_documents(spark, corpus):
    labels = spark.read.parquet(os.path.join(corpus, "labels.parquet")).filter("quality is not null")
    rows = jobs.document_quality(spark, corpus).filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 80 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.93
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Some words.", "x")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, 1), (3, None)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        model = learn_quality(docs, known)
        assert all(0 <= r[0] <= 1 for r in docs.select(quality_score(model, F.col("text"))).collect())


def test_every_quality_label_counts(spark):
    """One bad document among 20,000 good ones is learned, whichever it is."""
    for bad in (7, 11_000, 19_999):
        docs = spark.range(20_000).selectExpr("id as doc_id", f"if(id = {bad}, '$$$ ### $$$', concat('A plain sentence, number ', id)) as text")
        model = learn_quality(docs, docs.selectExpr("doc_id", f"int(doc_id <> {bad}) as quality"))
        scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
        assert [r.doc_id for r in scored.filter("score < 0.5").collect()] == [bad]


def test_quality_is_fitted_to_all_pairs(spark):
    """The loss over all pairs, formed one by one, is at its minimum; the threshold leaves the share of bad documents below it."""
    rng = random.Random(1)
    # Texts made up for this test: bad ones have more digits, but the kinds overlap.
    texts = ["".join(rng.choice("abcde fgh" + "0123" * (1 + i % 3 // 2)) for _ in range(60)) for i in range(240)]
    good = np.array([i % 3 < 2 for i in range(240)])
    docs = spark.createDataFrame([(i, t, int(g)) for i, (t, g) in enumerate(zip(texts, good))], "doc_id bigint, text string, quality int")
    model = learn_quality(docs, docs)
    features = np.stack([text_features(t) for t in texts]).astype(float)
    spread = features.std(axis=0) + 0.01
    z = (features - features.mean(axis=0)) / spread
    pairs = (z[good][:, None] - z[~good][None]).reshape(-1, z.shape[1])

    def loss(w):
        return np.logaddexp(0, -pairs @ w).mean() + PENALTY / 2 * w @ w

    w = model.weights * spread
    wrong = 1 / (1 + np.exp(pairs @ w))
    slope = PENALTY * w - wrong @ pairs / len(pairs)
    second = (pairs.T * (wrong * (1 - wrong))) @ pairs / len(pairs) + PENALTY * np.eye(len(w))
    assert loss(w) < 1.01 * loss(w - np.linalg.solve(second, slope)) < 0.6
    assert abs((model.score(features) < 0.5).sum() - (~good).sum()) <= 1


def test_language_of_held_out_documents(spark, corpus):
    truth = spark.read.parquet(os.path.join(corpus, "documents.parquet")).select("doc_id", "lang")
    rows = jobs.document_language(spark, corpus).filter("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200 and sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "12 + 3", "en"), (2, None, "en"), (3, "abc", "en"), (4, "xyz", None)], "doc_id bigint, text string, lang string")
    found = language_of(learn_languages(docs), F.col("text"))
    assert [tuple(r.f) for r in docs.orderBy("doc_id").select(found.alias("f")).collect()] == [("und", 0.0), ("und", 0.0), ("en", 1.0), ("en", 1.0)]
    nothing = language_of(learn_languages(docs.limit(0)), F.col("text"))
    assert {r[0].lang for r in docs.select(nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id = 7, 'καλημέρα κόσμε', 'good morning') as text", "if(id = 7, 'el', 'en') as lang")
    network = learn_languages(docs)
    assert network.languages == ["el", "en"]
    found = docs.filter("doc_id < 9").orderBy("doc_id").select(language_of(network, F.col("text")).alias("f")).collect()
    assert [r.f.lang for r in found] == ["en"] * 7 + ["el", "en"]


def test_url_rules_and_model(spark):
    urls = {
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/2?q=/x": ("a.example.com", "/en/2", "example.com/en/", "block"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://x.net/fr/#y": ("x.net", "/fr/", "net/fr/", "block"),
        "http://x.com?u=http://y.net/fr/": ("x.com", "", None, "allow"),
        "http://cheap-casino-pills.org/win": ("cheap-casino-pills.org", "/win", None, "block"),
        "http://quiet-village.org/en/school": ("quiet-village.org", "/en/school", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = url_filter.judge_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_url_model_is_not_trained_on_the_sites_of_the_data(spark, corpus):
    known = {url.split("://")[1].split(".example")[0].split(".")[-1] for url in url_filter.BLOCKED_URLS}
    hosts = spark.read.parquet(os.path.join(corpus, "pages.parquet")).select(url_filter.url_host(F.col("url"))).distinct().collect()
    assert known.isdisjoint(label for (host,) in hosts for label in host.split("."))


def test_license_notices(spark):
    texts = [
        "Text.\nReleased under the MIT License.\nMore text.",
        "released under the mit license",
        "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 2.",
        "x " * 500 + "Licensed under CC BY-NC 4.0." + " y" * 500,
        "Released under the Wombat License.",
        "She lost her driving license in spring.",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, license string")
    got = [(r.doc_id, r.line, r.license) for r in licenses.license_notices(docs).orderBy("doc_id").collect()]
    assert got == [(0, 1, "MIT"), (1, 0, "MIT"), (2, 0, "Apache-2.0"), (3, 0, "GPL-2.0"), (4, 0, "CC-BY-NC-4.0")]


def test_wrapped_and_neighbouring_notices(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the",
        "x\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
        "Released under the MIT License.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [(r.doc_id, r.line, r.license) for r in licenses.license_notices(docs).collect()]
    assert sorted(got) == [
        (0, 0, "MIT"), (1, 1, "BSD-2-Clause OR BSD-3-Clause"), (2, 0, "GPL-3.0"), (3, 0, "Apache-2.0"), (3, 0, "MIT"), (4, 0, "MIT"), (4, 1, "MIT"), (4, 2, "CC-BY-NC-4.0")
    ]


def test_every_known_notice_is_named(spark):
    """Each wording gets its own license, alone, between other words, indented deeply, and with one common word changed."""
    rng = random.Random(1)
    other = lambda: " ".join("".join(rng.choices("klmnopqr", k=5)) for _ in range(40))
    texts, expected = [], []
    for license_id, wordings in licenses.NOTICES.items():
        for wording in wordings:
            indented = wording.replace(", ", ",\n" + " " * 300)
            texts += [wording, f"{other()}\n{wording}\n{other()}", indented, wording.upper(), wording.replace(" the ", " our ", 1)]
            expected += [(license_id, 0), (license_id, 1), (license_id, 0), (license_id, 0), (license_id, 0)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [(r.doc_id, r.license, r.line) for r in licenses.license_notices(docs).collect()]
    assert sorted(got) == [(i, *e) for i, e in enumerate(expected)]


def test_notices_of_unknown_licenses_are_not_named_after_known_ones(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 1.",
        "This work is licensed under the GNU Lesser General Public License, version 9.",
        "Licensed under CC BY-ND 4.0.",
        "Licensed under CC BY-NC 2.5.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Released under the BSD 4-Clause License.",
        "license " * 30_000,
    ]
    docs = spark.createDataFrame([*enumerate(texts), (2**60 + 1, "Released under the MIT License."), (None, "Released under the MIT License.")], "doc_id bigint, text string")
    got = {(r.doc_id, r.license) for r in licenses.license_notices(docs.coalesce(1)).collect()}
    assert got == {(2**60 + 1, "MIT"), (None, "MIT")}
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = ["<p>ä</p>", "same", None, "same", "", "x\r\n\r\nWARC/1.1\r\n" * 3, "z" * 3_000_000, "same"]
    rows = [(i, f"http://a/{i}\n", p, "x") for i, p in enumerate(pages)] + [(None, None, "same", "x")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(3)
    archives = warc.write_archives(table, str(tmp_path / "a"), min_revisit_bytes=1)
    normal = warc.normalise_archives(archives, str(tmp_path / "b"))
    got = {r.id: r for r in warc.read_archives(normal).collect()}
    assert len(got) == len(rows) and sum(r.records for r in normal.collect()) == len(rows)
    for i, _, html, _ in rows:
        payload, record = (html or "").encode(), got["" if i is None else str(i)]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (record.record_type, record.refers_to) == (("revisit", "1") if i in (3, 7) else ("response", None))
    assert warc.read_archives(warc.normalise_archives(warc.write_archives(table.limit(0), str(tmp_path / "c")), str(tmp_path / "d"))).count() == 0


def test_members_can_be_read_alone():
    records = [b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in (b"one", b"", b"three" * 9)]
    target = io.BytesIO()
    index = list(warc.normalise_archive(io.BytesIO(gzip.compress(b"".join(records))), target))
    members = [gzip.decompress(target.getvalue()[e["offset"] : e["offset"] + e["length"]]) for e in index]
    assert members == records
    with pytest.raises(EOFError):
        list(warc.normalise_archive(io.BytesIO(gzip.compress(records[2][:70])), io.BytesIO()))
