"""Redirect chains: hand-built cases and a brute-force walk over the sample capture log."""

import datetime as dt

from pyspark.sql import functions as F

from hostscope.operators import captures
from hostscope.schema import CAPTURE_LOG_SCHEMA
from hostscope.sources.tables import Tables

T0 = dt.datetime(2025, 11, 5, 12, 0, 0)


def capture(cid, crawl, url, status, redirect_url=None):
    return (cid, crawl, url, T0, status, "warc", None, None, None, "D", 1000, "f.warc.gz", redirect_url, None)


# Made-up capture rows for the test.
ROWS = [
    # a -> b -> c, c serves pages; a's first redirect is repeated whole.
    capture(1, "C1", "http://a.com/", 301, "https://b.com/"),
    capture(1, "C1", "http://a.com/", 301, "https://b.com/"),
    capture(2, "C1", "http://www.a.com/x", 302, "https://b.com/y"),
    capture(3, "C1", "https://b.com/", 301, "https://c.com/home"),
    capture(4, "C1", "https://c.com/home", 200),
    # x <-> y loop, and z leads into it.
    capture(5, "C1", "http://x.com/", 301, "http://y.com/"),
    capture(6, "C1", "http://y.com/", 301, "http://x.com/"),
    capture(7, "C1", "http://z.com/", 308, "http://x.com/"),
    # m also serves a page, so it is not redirect-only.
    capture(8, "C1", "http://m.com/", 301, "http://c.com/"),
    capture(9, "C1", "http://m.com/p", 200),
    # s only redirects within itself.
    capture(10, "C1", "http://s.com/", 301, "https://s.com/start"),
    # t goes mostly to u, which has no captures of its own.
    capture(11, "C1", "http://t.com/1", 301, "http://u.com/"),
    capture(12, "C1", "http://t.com/2", 301, "http://u.com/"),
    capture(13, "C1", "http://t.com/3", 301, "http://v.com/"),
    # 304 is not a redirect; robots.txt fetches are not pages.
    capture(14, "C1", "http://w.com/", 304, "http://c.com/"),
    capture(15, "C1", "http://r.com/robots.txt", 301, "http://c.com/robots.txt"),
    # q splits evenly between e and d: the smaller key wins.
    capture(16, "C1", "http://q.com/", 301, "http://e.com/"),
    capture(17, "C1", "http://q.com/2", 301, "http://d.com/"),
    # A redirect without a target, and a capture without a status.
    capture(18, "C1", "http://n.com/", 301, None),
    capture(19, "C1", "http://k.com/", None),
    capture(20, "C1", "http://k.com/go", 301, "http://c.com/"),
    # In another crawl b serves pages, so a stops at b.
    capture(21, "C2", "http://a.com/", 301, "http://b.com/"),
    capture(22, "C2", "http://b.com/", 200),
]


def test_hand_built_chains(spark):
    df = spark.createDataFrame(ROWS, CAPTURE_LOG_SCHEMA)
    got = {(r.crawl, r.surt_host_name): (r.next_host, r.final_host, r.hops, r.cycle)
           for r in captures.redirect_chains(df).collect()}
    assert got == {
        ("C1", "com,a"): ("com,b", "com,c", 2, False),
        ("C1", "com,b"): ("com,c", "com,c", 1, False),
        ("C1", "com,x"): ("com,y", None, None, True),
        ("C1", "com,y"): ("com,x", None, None, True),
        ("C1", "com,z"): ("com,x", None, None, True),
        ("C1", "com,t"): ("com,u", "com,u", 1, False),
        ("C1", "com,q"): ("com,d", "com,d", 1, False),
        ("C2", "com,a"): ("com,b", "com,b", 1, False),
    }


def walk(nxt):
    """Follow next-host pointers one hop at a time."""
    out = {}
    for (crawl, v), p in nxt.items():
        seen, hops = {v}, 1
        while (crawl, p) in nxt and p not in seen:
            seen.add(p)
            p, hops = nxt[(crawl, p)], hops + 1
        out[(crawl, v)] = (None, None, True) if (crawl, p) in nxt else (p, hops, False)
    return out


def test_sample_chains_match_walk(spark, sf01):
    caps = Tables(spark, sf01).capture_log
    nxt = {(r.crawl, r.surt_host_name): r.next_host
           for r in captures.redirect_next_hosts(caps).collect()}
    assert nxt
    got = {(r.crawl, r.surt_host_name): (r.final_host, r.hops, r.cycle)
           for r in captures.redirect_chains(caps).collect()}
    assert got == walk(nxt)
    # Every redirect-only host ends somewhere or in a loop; none is dropped.
    assert captures.redirect_chains(caps).where(F.col("final_host").isNull() & ~F.col("cycle")).count() == 0
