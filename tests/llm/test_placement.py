"""Shards, source mix and benchmark leaks against plain-Python statements of the rules."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from linewright.llm.decontaminate import benchmark_leaks
from linewright.llm.mixing import mix_sources
from linewright.llm.sharding import balanced_shards

SCHEMA = "doc_id bigint, text string, source string, shard string, size int"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in rows], SCHEMA).repartition(4)


def made_up(seed: int, n: int = 400):
    rng = random.Random(seed)
    texts = [" ".join(["wört"] * rng.randint(0, 60)) if rng.random() < 0.5 else f"text {i} " * rng.randint(1, 30) for i in range(n)]
    texts[3], texts[5] = None, ""
    return [(i, t, rng.choice(["a", "b", "B", "é", "", None, "a", "a"])) for i, t in enumerate(texts)]


def test_shards_are_balanced_and_keep_copies_together(spark):
    rows = made_up(1)
    got = balanced_shards(docs_of(spark, rows), 5).collect()
    texts = {i: (t or "").encode() for i, t, _ in rows}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    shards, homes = defaultdict(list), defaultdict(set)
    for r in got:
        shards[r.shard].append(r)
        homes[texts[r.doc_id]].add(r.shard)
    assert sorted(shards) == list(range(5))
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert all(len(h) == 1 for h in homes.values())


def test_large_group_is_divided(spark):
    rows = [(i, "same text", "a") for i in range(300)] + [(None, "other", "a")] * 2
    got = balanced_shards(docs_of(spark, rows), 4).collect()
    counts = [sum(r.shard == k for r in got) for k in range(4)]
    assert sum(counts) == 302 and max(counts) - min(counts) <= 2
    assert balanced_shards(docs_of(spark, []), 4).count() == 0


def expected_targets(sizes: dict, weights: list[int], limit: int) -> dict:
    """Share by weight; cut at the limit; share the excess again, until nobody is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full: dict = {}
    while True:
        left, open_weight = sum(sizes.values()) - sum(full.values()), sum(w for s, w in weight.items() if s not in full)
        share = {s: left * w / open_weight for s, w in weight.items() if s not in full}
        above = {s: limit * sizes[s] for s in share if share[s] > limit * sizes[s]}
        if not above:
            return full | share
        full |= above


@pytest.mark.parametrize("preference", [None, "size"])
def test_mix_reaches_targets(spark, preference):
    rows = made_up(2, 800) + [(1000 + i, "few words", "tiny") for i in range(3)]
    sizes, words = defaultdict(int), {}
    for i, text, source in rows:
        words[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += words[i]
    got = mix_sources(docs_of(spark, rows), [1, 2, 9], preference_col=preference).collect()
    targets = expected_targets(sizes, [1, 2, 9], 3)
    taken = defaultdict(int)
    for r in got:
        assert r["size"] == words[r.doc_id] and 0 <= r.copies <= 3
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.copies * r["size"]
    assert len(got) == len(rows)
    assert all(abs(taken[s] - t) <= max(words.values()) for s, t in targets.items())
    again = mix_sources(docs_of(spark, rows[::-1]), [1, 2, 9], preference_col=preference).collect()
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in again}


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "one two three", "a" if i % 2 else "b") for i in range(2000)]
    docs = docs_of(spark, rows).selectExpr("doc_id", "text", "source", "if(doc_id % 4 < 2, 1.6, 0.4) as liked")
    got = mix_sources(docs, [1, 3], preference_col="liked").filter("source = 'a'").collect()
    often, seldom = (sum(r.copies for r in got if (r.doc_id % 4 < 2) == liked) for liked in (False, True))
    assert {True: often, False: seldom}[often > seldom] > 2 * min(often, seldom)
    assert mix_sources(docs.limit(0), [1, 2]).count() == 0


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("klmnopqr", k=4))
    items = [[word() for _ in range(n)] for n in (12, 20, 35, 50, 4)]
    noise = lambda n: [word() for _ in range(n)]
    changed = [*items[3][:20], "new", *items[3][21:]]
    texts = [
        noise(30) + items[0] + noise(9),
        items[1],
        [w.upper() for w in items[2]] + noise(400),
        noise(3) + changed,
        noise(50),
        items[3][:20] + noise(30),
        items[4],
        ["a", "b"],
    ]
    rows = [(i, "\n".join(t), "s") for i, t in enumerate(texts)] + [(8, None, "s"), (9, "", "s"), (1, " ".join(items[1]), "s")]
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(9, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs_of(spark, rows), bench).collect()}
    assert sorted(got) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert (got[0, 0].first_word, got[0, 0].words, got[0, 0].distance, got[0, 0].similarity) == (30, 12, 0, 1.0)
    assert got[3, 3].similarity == pytest.approx(41 / 51)
    assert benchmark_leaks(docs_of(spark, rows), bench.limit(0)).count() == 0
    assert benchmark_leaks(docs_of(spark, []), bench).count() == 0


def test_leaks_with_missing_and_repeated_ids(spark):
    passages = ["alpha beta gamma delta epsilon zeta eta", "one two three four five six seven", "red green blue white black grey pink"]
    ids = [None, None, 5, 5]
    docs = docs_of(spark, [(i, t, "s") for i, t in zip(ids, [*passages, "nothing of the kind is in this text"])])
    bench = spark.createDataFrame([(1, passages[0]), (1, passages[1]), (None, passages[2])], "item_id int, text string")
    got = [(r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()]
    assert sorted(got, key=str) == [(5, None), (None, 1), (None, 1)]


def test_leaks_match_a_search_over_all_windows(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("klmnopqr", k=3))
    items = [[word() for _ in range(rng.choice([8, 20, 45]))] for _ in range(12)]
    texts = []
    for _ in range(60):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, 3)):
            passage[rng.randrange(len(passage))] = word()
        texts.append([word() for _ in range(rng.randint(0, 30))] + passage + [word() for _ in range(rng.randint(0, 30))])
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    best = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            for at in range(-len(item), len(text)):
                window, wanted = shingles(text[max(at, 0) : max(at + len(item), 0)]), shingles(item)
                shared = (window & wanted).total()
                best[i, k] = max(best.get((i, k), 0), shared / ((window | wanted).total() or 1))
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(docs_of(spark, [(i, " ".join(t), "s") for i, t in enumerate(texts)]), bench).collect()}
    # Windows are aligned with the item, so another place can be a little more similar.
    assert all(0.75 <= got[pair] <= best[pair] + 1e-9 for pair in got)
    near = {pair for pair, similarity in best.items() if similarity >= 0.75}
    assert set(got) <= near and {pair for pair in near if best[pair] == 1} <= set(got) and len(got) > 0.8 * len(near)


def test_one_long_text_full_of_a_benchmark_phrase(spark):
    phrase = "what is the capital of the country where it rains most of the year"
    text = " ".join(f"{phrase} {i} and so on and on with other words that no question holds {i}" for i in range(8000))
    bench = spark.createDataFrame([(1, phrase)], "item_id int, text string")
    (row,) = benchmark_leaks(docs_of(spark, [(1, text, "s"), (2, "other", "s")]), bench).collect()
    assert (row.doc_id, row.first_word, row.similarity) == (1, 0, 1.0)
