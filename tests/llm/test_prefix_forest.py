"""The forest of prefix tries against a comparison of all pairs.  All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hostscope.llm import near_duplicates
from hostscope.llm.prefix_forest import (
    DEPTH, ROW_NAMES, SHORT_SET, candidate_groups, link_neighbours, lowest_similarity, outermost, prefix_length, prefix_lengths,
)


def groups_of(ids, links):
    """The smallest id that each id is connected with."""
    label = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {i: low if x == high else x for i, x in label.items()}
    return label


def shared_values(a, b):
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), DEPTH)


@pytest.fixture
def places():
    """(path, prefix length) of texts whose paths often share their beginning."""
    rng = random.Random(9)
    return [([rng.choice([0, 0, 0, 0, 1, 40_000]) for _ in range(DEPTH)], rng.choice([5, 5, 5, 7, 8])) for _ in range(300)]


def packed(path):
    high, low = (sum(v << s for v, s in zip(path[k:k + 4], (48, 32, 16, 0))) for k in (0, 4))
    return np.array([high, low], dtype=np.uint64).view(np.int64).tolist()


def expected_groups(places):
    n = len(places)
    return groups_of(range(n), [(i, j) for i in range(n) for j in range(i)
                                if shared_values(places[i][0], places[j][0]) >= max(places[i][1], places[j][1])])


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_links_of_sorted_rows_join_what_shares_a_prefix(places, size):
    rows = sorted((*packed(path), length, n) for n, (path, length) in enumerate(places))
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[k:k + size])], names=ROW_NAMES)
               for k in range(0, len(rows), size)]
    links = [(r["a"], r["b"]) for b in link_neighbours(iter(batches)) for r in b.to_pylist() if r["a"] is not None]
    assert groups_of(range(len(places)), links) == expected_groups(places)


def test_groups_reach_across_partitions(spark, places):
    texts = spark.createDataFrame([(n, length, [tuple(packed(path))]) for n, (path, length) in enumerate(places)],
                                  "doc_id long, length int, paths array<struct<high:long,low:long>>")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all partitions of the sort
    try:
        got = {r.node: r.component for r in candidate_groups(texts).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {n: got.get(n, n) for n in range(len(places))} == expected_groups(places)
    assert candidate_groups(texts.where("false")).count() == 0


def test_outermost_rows_stand_for_every_depth():
    rows = np.array([[0] * 4, [0] * 4, [8, 5, 7, 8], [1, 2, 3, 4]])
    assert outermost(rows, last=False)[3].tolist() == [1, 2]
    assert outermost(rows, last=True)[3].tolist() == [2, 3, 4]


def test_prefixes_are_as_long_as_the_recall_allows():
    assert prefix_length(30, 0.8, 0.99999) == 5
    assert prefix_length(30, 0.8, 0.9999999999) < 5
    # Three word sequences: three of four are too few, so only equal sets are similar.
    assert lowest_similarity(3, 0.8) == 1
    assert lowest_similarity(7, 0.8) == pytest.approx(6 / 7)
    lengths = prefix_lengths(30, 0.8, 0.99999)
    assert len(lengths) == SHORT_SET + 1 and lengths[3] == DEPTH and 5 < lengths[7] < DEPTH and lengths[-1] == 5


def test_recall_of_links_between_edited_texts(spark):
    """Every link of several thousand near the threshold is found."""
    rng = random.Random(4)
    words = [f"w{n}" for n in range(3000)]
    texts = []
    for _ in range(400):
        base = rng.choices(words, k=rng.randint(5, 80))
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randint(0, 2)):
                edited[rng.choice([0, -1, rng.randrange(len(edited))])] = rng.choice(words)
            texts.append(" ".join(edited))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = [0] * len(texts)
    for start in range(0, len(texts), 6):
        group = {texts[i]: sets[i] for i in range(start, start + 6)}
        for i in range(start, start + 6):
            expected[i] = sum(t != texts[i] and len(s & sets[i]) >= 0.8 * len(s | sets[i]) for t, s in group.items())
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sum(expected) > 3000
    assert {r.doc_id: r.links for r in got.collect()} == dict(enumerate(expected))
