"""Exact and near duplicates against plain-Python statements of the rules."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from linewright.llm.exact_dedup import exact_duplicates
from linewright.llm.near_dedup import near_duplicates, shingle_sets, super_minhash

SCHEMA = "doc_id bigint, text string, keep_id string, _text int"


def docs_of(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 7) for i, t in zip(ids, texts)], SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_exact_groups(spark):
    long = "Same beginning " * 900
    texts = ["a b", "A B", "É x", "é x", None, "", " ", long + "1", long + "2", long + "1", long, "x" * 64, "X" * 64, "x" * 65]
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        equal = [k for k, other in enumerate(texts) if lower(other) == lower(text)]
        assert got[i] == (max(equal), len(equal))


def test_exact_odd_rows(spark):
    rows = exact_duplicates(docs_of(spark, ["t", "t", "t", "u", "u"], ids=[1, 1, 2, None, None])).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size) for r in rows) == [(-1, -1, 1), (-1, -1, 1), (1, 2, 3), (1, 2, 3), (2, 2, 3)]
    assert exact_duplicates(docs_of(spark, [])).count() == 0


def test_rows_without_id_stay_beside_long_copies(spark):
    texts = ["same " * 40, "same " * 40, "same " * 40, "short"]
    rows = exact_duplicates(docs_of(spark, texts, ids=[1, 2, None, None])).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size) for r in rows) == [(-1, -1, 1), (-1, -1, 1), (1, 2, 2), (2, 2, 2)]


def edited_texts(seed: int) -> list[str]:
    """Made-up texts: unrelated ones, and families of edited copies that form chains."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(40)]
    for _ in range(6):
        base = [word() for _ in range(80)]
        for _ in range(12):
            base = list(base)
            for _ in range(rng.randint(0, 2)):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base).upper() if rng.random() < 0.2 else "\n".join(base))
    return texts


def outliers(seed: int) -> list[str]:
    """Made-up texts: a group of close copies, and texts that resemble only its outermost members."""
    rng = random.Random(seed)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    base = fresh(100)
    texts = [base, *([*base[:at], *fresh(1), *base[at + 1 :]] for at in range(5, 95, 2))]
    for _ in range(6):
        edge = base[:88] + fresh(12)
        texts += [edge, fresh(12) + edge[12:]]
    return [" ".join(t) for t in texts]


def shared_passage(seed: int) -> list[str]:
    """Made-up texts: all hold one long passage that is not quite enough, and two have a little more in common."""
    rng = random.Random(seed)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage = fresh(340)
    texts = [passage + fresh(60) for _ in range(300)]
    texts[250][340:350] = texts[150][340:350]
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("made", [edited_texts, outliers, shared_passage])
@pytest.mark.parametrize("seed", [1, 2])
def test_near_groups_match_all_pairs(spark, seed, made):
    texts = [*made(seed), None, "", " \t", "one", "One", "one two"]
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for k in range(i):
            both = len(sets[i] & sets[k])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[k]) - both):
                low, high = sorted((root[i], root[k]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_duplicates(docs_of(spark, texts)).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_odd_rows(spark):
    rows = near_duplicates(docs_of(spark, ["a b c d e f", "a b c d e f", "z", "z"], ids=[4, 4, 9, None])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in rows) == [(-1, -1, True), (4, 4, True), (4, 4, True), (9, 9, True)]
    assert near_duplicates(docs_of(spark, [])).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    common, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (600, 100, 100))
    owner = np.repeat([0, 1, 2], [700, 700, 1])
    first, second, single = super_minhash(np.concatenate((common, a, common, b, a[:1])), owner, 3, registers=512)
    assert abs((first == second).mean() - 0.75) < 0.06
    # One element walks through all registers, each step once.
    assert sorted(single >> np.uint64(32)) == list(range(512))


def test_long_words_and_texts_hash_like_short_pieces():
    long = "w" * 700_000 + " b c d e f"
    together = list(shingle_sets([long, "b c d e f", None]))
    assert [len(s) for s in together] == [2, 1, 0]
    assert together[1][0] in together[0]
