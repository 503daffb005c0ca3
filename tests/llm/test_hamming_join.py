"""Near-duplicate groups against a comparison of all pairs.  All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from hostscope.llm import hamming_join
from hostscope.llm.components import components

DOCS = "doc_id long, text string, component_id string, unit int"


def expected(texts, percent=85):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a | b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {(n, len(s), label[n], label[n] == n) for n, s in enumerate(sets)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    out = [None, "", " \t", "a", "A", "one two", "One\x0btwo", "one two", "É b c d e f", "é b c d e f", "x y z " * 3000] + base
    for t in base[:40]:
        for _ in range(4):
            w = t.split()
            for _ in range(rng.randint(1, 2)):
                w[rng.randrange(len(w))] = "new"
            out.append(" ".join(w).upper() if rng.random() < 0.3 else "  ".join(w))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("block", [2048, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(hamming_join, "BLOCK_DOCS", block)
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(texts)], DOCS)
    got = hamming_join.near_duplicates(docs)
    assert {tuple(r) for r in got.collect()} == expected(texts)


def test_chains_between_variants_of_one_text(spark):
    words = [f"w{n}" for n in range(300)]
    rows = [" ".join(words[:k] + [f"x{k}"] + words[k + 1:]) for k in range(0, 300, 3)]
    rows += [" ".join(words[4 * k:4 * k + 150]) for k in range(30)]  # each like the next ones only
    docs = spark.createDataFrame([(n, t, None, None) for n, t in enumerate(rows)], DOCS)
    assert {tuple(r) for r in hamming_join.near_duplicates(docs).collect()} == expected(rows)


def test_odd_rows(spark):
    text = " ".join(f"w{n}" for n in range(40))
    docs = spark.createDataFrame([(5, text), (5, text), (3, text + " end"), (None, text), (5, "other words"), (9, "other words")],
                                 "doc_id long, text string")
    got = sorted(tuple(r) for r in hamming_join.near_duplicates(docs).collect())
    assert got == [(3, 37, 3, True), (5, 1, 3, False), (5, 36, 3, False), (5, 36, 3, False), (9, 1, 3, False)]
    assert hamming_join.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(6)
    distance = hamming_join.distance_bound(0.85, 0.999999)
    assert 20 <= distance <= 30
    for errors in (0, 1, 2):
        a = rng.integers(0, 1 << 16, (50, 64), dtype=np.uint64)
        b = a.copy()
        for row in b:
            row[rng.choice(64, distance, replace=False)] += np.uint64(1)
        keys = [hamming_join.chunk_keys(x, distance, errors) for x in (a, b)]
        assert (keys[0] == keys[1]).any(axis=1).all()


def test_components_with_a_hub(spark):
    links = spark.createDataFrame([(n, 7) for n in range(8, 3000)] + [(n, n + 1) for n in range(5000, 5040)] + [(5000, 2999)],
                                  "a long, b long")
    got = {(r.node, r.component) for r in components(links).collect()}
    assert got == {(n, 7) for n in [*range(7, 3000), *range(5000, 5041)]}


def test_shared_counts_equal_a_product():
    rng = np.random.default_rng(2)
    share = np.concatenate([np.full(50, 0.02), np.full(50, 0.5), np.full(50, 0.97)])
    entries = rng.random((200, 150)) < share
    assert (hamming_join.shared_counts(*np.nonzero(entries), 200, 150) == entries.astype(int) @ entries.T).all()
