"""Source wording, filter overlap and personal data against plain-Python statements of the rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewright.llm import jobs
from linewright.llm.filter_audit import merged, outside
from linewright.llm.personal_data import KINDS, base_spans, personal_data, sanitise
from linewright.llm.source_audit import skyband, source_divergence

# Extra columns have names that the operators use themselves.
DOCS = "doc_id bigint, text string, lang string, source string, term int, slot int, part string, hash int"


def docs_of(spark, rows):
    return spark.createDataFrame([(*row, 1, 2, "x", 3) for row in rows], DOCS).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def divergence_of(rows, top, min_docs):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [lower(t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    gap = lambda p, q: (p - q) ** 2 // q
    found = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = {source: counts[lang, source] for of, source in counts if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        shares = {source: share(c) for source, c in sources.items()}
        whole = share(sum(sources.values(), Counter()))
        for source, p in shares.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), other.encode(), other) for other, q in shares.items() if other != source]
            terms = [(-gap(p[t], whole[t]), t.encode(), t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("top", [3, 200])
def test_source_divergence(spark, top):
    rng = random.Random(top)
    words = ["The", "the", "É", "é", "x1y", "don't", "漢字", *("".join(rng.choices("abcdé", k=3)) for _ in range(60))]
    rows = [(i, " ".join(rng.choices(words, weights=range(67, 0, -1), k=rng.randint(0, 40))), rng.choice(["en", "de"]), rng.choice("abc")) for i in range(150)]
    rows += [(1, None, "en", "a"), (1, None, "en", "a"), (2, "the é", None, None), (3, "", "fr", "a"), (4, "only here", "fr", "b"), (5, "long " * 30_000, "de", "c")]
    got = source_divergence(docs_of(spark, rows), top=top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == divergence_of(rows, top, 3)


def test_source_divergence_of_nothing(spark):
    assert source_divergence(docs_of(spark, [(1, "a", "en", "s")]).limit(0)).count() == 0


@pytest.mark.parametrize("k", [1, 4, 30])
def test_skyband_keeps_what_few_dominate(k):
    rng = np.random.default_rng(k)
    for size in (0, 1, 700):
        n, lang_n, place = rng.integers(1, 8, size), rng.integers(1, 12, size), rng.permutation(size)
        order = np.lexsort((place, lang_n, -n))
        n, lang_n, place = n[order], lang_n[order], place[order]
        dominated = (n[:, None] >= n) & (lang_n[:, None] <= lang_n) & (place[:, None] < place)
        assert (skyband(n, lang_n, place, k) == (dominated.sum(axis=0) < k)).all()


def overlap_of(rows, labels):
    first = {}
    for id_, text, *_ in rows:
        if id_ is not None:
            first[text or ""] = min(first.get(text or "", id_), id_)
    judged = defaultdict(list)
    for id_, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": id_ is not None and first[text] < id_,
        }
        judged[lang or ""].append(({f for f in fails if fails[f]}, *labels.get(id_, (0, 0))))
    found = []
    for part, docs in judged.items():
        steps, all_removed = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for i, f in enumerate(order):
                removed, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                all_removed[f] += len(removed)
                failing = sum(f in d[0] for d in docs)
                alone = sum({f} == d[0] for d in docs)
                steps.append((f, (part, "".join(order), i + 1, len(left), len(removed), failing - len(removed), alone, sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed))))
        found += [(*row, all_removed[f]) for f, row in steps]
    return sorted(found)


def test_filter_overlap(spark, tmp_path):
    rng = random.Random(5)
    make = lambda: " ".join(rng.choices(["Word", "word", "A#", "x", *map(str, range(150))], k=rng.choice([5, 99, 100, 160])))
    texts = [make() for _ in range(40)] + [None, "", " \n", "WORDS " * 20_000, "É 100%"]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "s") for i in range(200)]
    rows += [(None, texts[0], "en", "s"), (7, texts[0], "en", "s"), (7, texts[0], "en", "s"), (900, "only one", "fr", "s")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)}
    docs_of(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = jobs.filter_overlap(spark, str(tmp_path)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
    assert sorted(tuple(r) for r in got.collect()) == overlap_of(rows, labels)


def test_sorted_lists_merge_like_sets():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lists = [np.flatnonzero(rng.random(60) < rng.random()) for _ in range(4)]
        sets = [set(ids.tolist()) for ids in lists]
        assert outside(*lists).tolist() == sorted(sets[0] - sets[1] - sets[2] - sets[3])
        assert merged(*lists).tolist() == sorted(set().union(*sets))


def spans_of(text):
    """The rules as plain patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return sorted((m.start(), kind, m.end()) for kind, (rule, ok) in enumerate(rules) for m in re.finditer(rule, text) if ok(m[0]))


def test_base_spans_follow_the_patterns():
    # Made-up strings of the signs that the patterns are about.
    rng = random.Random(3)
    for signs in ("a@.-1 ", "0123456789. ", "4 -1+()0", "ab@.com+1 é"):
        for _ in range(5_000):
            text = "".join(rng.choices(signs, k=rng.randint(0, 40)))
            assert base_spans(text) == spans_of(text)
    assert base_spans("4111 1111 1111 1111, a.b@c.de") == [(0, 2, 19), (21, 0, 29)]


@pytest.mark.parametrize("text", ["1" * 10**6, "a" * 10**6 + "@", "+1" + " " * 10**6, "1." * 500_000])
def test_long_runs_are_read_once(text):
    assert len(base_spans(text)) in (0, 125_000)


def test_words_that_give_an_address_away(spark):
    # A made-up person and address.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    some = lambda n: " ".join(word() for _ in range(n))
    texts = [f"{some(20)} Wexler {some(2)} j.w@example.org {some(20)}" for _ in range(12)]
    texts += [f"{some(30)} wexler."] + [some(40) for _ in range(300)]
    copied = f"{some(9)} Copied {word()} 10.0.0.1 {some(9)}"
    rows = [(i, text, "en", "s") for i, text in enumerate([*texts, *[copied] * 20])] + [(None, texts[0], None, None), (1, texts[1], None, None), (999, None, None, None)]
    docs = docs_of(spark, rows)
    found = personal_data(docs)
    got = found.collect()
    assert len(got) == len(rows)
    place = {id_: text for id_, text, *_ in rows if id_ is not None}
    for row in got:
        text = texts[0] if row.doc_id is None else place[row.doc_id] or ""
        base = [(s.start, s.kind, s.end) for s in row.spans if KINDS[s.kind] != "term"]
        assert base == base_spans(text)
        assert row.base_sha256 == sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in base).encode()).hexdigest()
        assert [text[s.start : s.end].lower() for s in row.spans if KINDS[s.kind] == "term"] == ["wexler"] * text.lower().count("wexler")
    clean = {r.doc_id: r.text for r in sanitise(docs, found).filter("doc_id is not null").collect()}
    assert clean[999] is None and "[email]" in clean[0] and "exler" not in "".join(t or "" for t in clean.values())
    assert clean[20] == texts[20] and "[ip]" in clean[320] and "Copied" in clean[320]
    assert sanitise(docs, found).columns == docs.columns and sanitise(docs, found).count() == len(rows)


def test_large_ids_beside_missing_ones(spark):
    docs = docs_of(spark, [(2**60 + 1, "a@b.cd", "en", "s"), (None, "a", "en", "s")]).coalesce(1)
    assert {r.doc_id for r in personal_data(docs).collect()} == {2**60 + 1, None}


def test_personal_data_of_nothing(spark):
    assert personal_data(docs_of(spark, [(1, "a", "en", "s")]).limit(0)).count() == 0
    assert personal_data(docs_of(spark, [(1, "a", "en", "s")])).select(F.size("spans")).first()[0] == 0
