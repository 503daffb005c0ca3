"""Circles, regions, rings and suggestions against plain graph searches, and phases against all ways to cut."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hostscope.operators import link_structure, phases
from hostscope.schema import HOST_LINKS_SCHEMA
from hostscope.sources.tables import Tables


def edges_of(rows):
    graph = defaultdict(set)
    for crawl, a, b in rows:
        if a != b:
            graph[crawl].add((a.replace(".", ","), b.replace(".", ",")))
    return graph


def reached(edges, starts):
    following = defaultdict(set)
    for a, b in edges:
        following[a].add(b)
    seen, todo = set(starts), list(starts)
    while todo:
        new = following[todo.pop()] - seen
        seen |= new
        todo += new
    return seen


def plain_regions(rows):
    out = set()
    for crawl, edges in edges_of(rows).items():
        back, hosts, circle = {(b, a) for a, b in edges}, {h for e in edges for h in e}, {}
        for h in sorted(hosts):
            if h not in circle:
                for other in reached(edges, [h]) & reached(back, [h]):
                    circle[other] = h
        size = Counter(circle.values())
        core = min(size, key=lambda c: (-size[c], c))
        members = {h for h in hosts if circle[h] == core} if size[core] > 1 else set()
        after, before = reached(edges, members), reached(back, members)
        for h in hosts:
            region = "core" if h in members else "in" if h in before else "out" if h in after else "other"
            out.add((crawl, h, circle[h], size[circle[h]], region))
    return out


def plain_rings(rows):
    out = set()
    for crawl, edges in edges_of(rows).items():
        near = defaultdict(set)
        for a, b in edges:
            near[a].add(b)
            near[b].add(a)
        for h, others in near.items():
            n = sum(len(near[o] & others) for o in others) // 2
            pairs = len(others) * (len(others) - 1) // 2
            if n:
                out.add((crawl, h, len(others), n, (200 * n + pairs) // (2 * pairs)))
    return out


def links(spark, rows):
    return spark.createDataFrame(rows, HOST_LINKS_SCHEMA)


@pytest.fixture(scope="module")
def some_links():
    rng = random.Random(5)
    rows = [("C1", "a.x", f"a.{chr(98 + n)}") for n in range(3)]  # no circle at all
    for crawl, hosts, count in (("C2", 40, 60), ("C3", 60, 70), ("C4", 30, 90)):
        rows += [(crawl, f"com.h{rng.randrange(hosts)}", f"com.h{rng.randrange(hosts)}") for _ in range(count)]
    rows += [("C5", f"n.{a}", f"n.{b}") for a, b in ("ab", "ba", "cd", "dc", "bc", "de", "fa", "gh", "gg", "ab")]
    return rows


def test_regions_equal_a_plain_search(spark, some_links):
    got = {tuple(r) for r in link_structure.link_regions(links(spark, some_links)).collect()}
    assert got == plain_regions(some_links)
    assert {("C5", "n,c", "n,c", 2, "out"), ("C5", "n,f", "n,f", 1, "in"), ("C1", "a,x", "a,x", 1, "other")} <= got


def test_rings_equal_a_plain_count(spark, some_links, sf01):
    got = {tuple(r) for r in link_structure.link_rings(links(spark, some_links)).collect()}
    assert got == plain_rings(some_links) and got
    table = Tables(spark, sf01).host_links
    assert {tuple(r) for r in link_structure.link_rings(table).collect()} == plain_rings([tuple(r) for r in table.collect()])


def test_suggested_hosts(spark):
    rows = [("C1", f"gov.a{n}", d) for n in range(4) for d in ("com.near", "com.all", "gov.a1")] + \
        [("C2", "gov.a0", "com.near"), ("C2", "org.x", "com.all"), ("C2", "org.y", "com.all"), ("C1", "gov.a0", "com.once")]
    keys = spark.createDataFrame([("l", "gov,"), ("l", "gov,a1"), ("none", "de,"), ("x", "org,x")], "list_name string, key string")
    got = [tuple(r) for r in link_structure.suggest_list_hosts(links(spark, rows), keys, 2).orderBy("list_name", "position").collect()]
    assert got == [("l", 1, "com,near", 4, 4, 4.0), ("l", 2, "com,all", 4, 6, 16 / 6), ("x", 1, "com,all", 1, 6, 1 / 6)]


def test_phases_equal_all_ways_to_cut():
    rng = np.random.default_rng(4)
    for rows in (1, 2, 5, 7):
        shares = rng.choice([0, 10, 25, 60], (40, rows, 3))
        got = phases.cut_into_phases(shares, 50)
        for series, phase in zip(shares, got):
            def cost(cuts):
                parts = np.split(series, cuts)
                return (sum(50 + np.abs(p - np.median(p, axis=0)).sum() for p in parts), len(parts), cuts)
            best = min((cost(c) for k in range(rows) for c in combinations(range(1, rows), k)))
            assert tuple(np.flatnonzero(np.diff(phase)) + 1) == best[2]
