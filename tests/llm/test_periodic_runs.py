"""Periodic runs against a search over all periods.  All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from hostscope.llm import periodic_runs


def every_run(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i + q - start
                primitive = all(any(words[k] != words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
                if length >= max(6, 4 * q) and primitive:
                    out.append((start, length, q))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = every_run(words)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    out = [None, "", " \x0b\n", "a", "a a a a a", "a a a a a a", "a " * 400, "a b a b a b a b", "x a b a b a b a b a y", "A a A a A a A a",
           "z z    ", " lead  a\tb  "]
    for n in range(250):
        size, letters = rng.randint(1, 160), "abcdefghijkl"[:rng.choice([2, 3, 12])]
        words = rng.choices(letters, k=size)
        for _ in range(rng.randint(0, 3)):  # repeat some stretch a few times, the last time in part
            q, at = rng.randint(1, 30), rng.randint(0, len(words) - 1)
            words[at:at] = (words[at:at + q] * 9)[:rng.randint(1, 8 * q)]
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("tile", [periodic_runs.TILE_WORDS, 8])
def test_runs_equal_a_search_over_all_periods(spark, texts, tile):
    docs = spark.createDataFrame([(n, t, "x", 3) for n, t in enumerate(texts)], "doc_id long, text string, runs string, period int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.with_runs(docs, tile).collect()}
    assert len(got) == len(texts)
    for n, t in enumerate(texts):
        assert got[n] == expected(t), t


def test_long_periods_across_tiles(spark):
    rng = random.Random(1)
    unit = [f"w{rng.randrange(10 ** 6)}" for _ in range(5000)]
    words = unit[:700] + (unit * 6)[:27_001] + ["end"]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "a " * 100_000)], "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic_runs.with_runs(docs, 1024).collect()}
    assert got == {1: [(700, 27_001, 5000)], 2: [(0, 100_000, 1)]}


def test_odd_rows(spark):
    rows = [(1, "a " * 7), (1, "a " * 7), (1, "b"), (None, "c " * 6), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.collapsed, len(r.runs)) for r in periodic_runs.with_runs(docs).collect())
    assert got == [(0, "", 0), (0, "c", 1), (1, "a", 1), (1, "a", 1), (1, "b", 0)]
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0


def test_agreement_stops_at_the_first_difference():
    words = np.array([9, *[1, 2] * 400, 7], dtype=np.uint64)
    assert periodic_runs.agreement(words, 301, 2, True) == 498
    assert periodic_runs.agreement(words, 301, 2, False) == 300
