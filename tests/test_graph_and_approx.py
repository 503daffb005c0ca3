"""Iterative and approximate jobs against brute-force answers on small graphs and tables."""

from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from hostscope.operators import captures
from hostscope.operators.captures import ok_pages
from hostscope.functions.keys import key_tld, url_key
from hostscope.sources.tables import Tables

EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("d", "e"), ("f", "a"), ("e", "b"), ("g", "d")]


def brute_pagerank(edges, d=0.85):
    verts = sorted({v for e in edges for v in e})
    ix = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    p = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.zeros(n)
        dangling = sum(p[ix[v]] for v in verts if not out[v])
        for s, ts in out.items():
            for t in ts:
                new[ix[t]] += p[ix[s]] / len(ts)
        new = (1 - d) / n + d * (new + dangling / n)
        p = new
    return {v: p[ix[v]] for v in verts}


def brute_harmonic(edges):
    verts = sorted({v for e in edges for v in e})
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    h = defaultdict(float)
    for u in verts:
        dist = {u: 0}
        q = deque([u])
        while q:
            x = q.popleft()
            for y in out[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        for v, dv in dist.items():
            if v != u:
                h[v] += 1.0 / dv
    return {v: h[v] for v in verts}


# A hub with more out-links than one task's share of edges (split over
# several salted groups), and vertices without out-links.
HUB_EDGES = [("h", t) for t in "abcdefghij" if t != "h"] + [("a", "b"), ("b", "h"), ("c", "z"), ("d", "y")]


def test_approx_median_rank_bound(spark, sf01):
    caps = Tables(spark, sf01).capture_log
    approx = {(r.crawl, r.surt_host_name): (r.median_approx, r.n)
              for r in captures.approx_record_median(caps).collect()}
    values = defaultdict(list)
    for r in ok_pages(caps, "record_length").collect():
        values[(r.crawl, r.surt_host_name)].append(r.record_length)
    for k, vals in values.items():
        v, n = approx[k]
        assert n == len(vals)
        assert sum(x <= v for x in vals) >= (0.5 - 0.01) * n
        assert sum(x >= v for x in vals) >= (0.5 - 0.01) * n


def test_approx_distinct_hosts_within_five_percent(spark, sf01):
    caps = Tables(spark, sf01).capture_log
    exact = caps.select("crawl", key_tld(url_key("url")).alias("tld"), url_key("url").alias("k")) \
        .groupBy("crawl", "tld").agg(F.count_distinct("k").alias("n"))
    approx = captures.approx_distinct_hosts_per_tld(caps)
    for r in approx.join(exact, ["crawl", "tld"], "full").collect():
        assert abs(r.hosts_approx - r.n) <= 0.05 * r.n
