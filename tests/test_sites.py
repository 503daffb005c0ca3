"""What websites hold and how they are built: worked-out cases and plain versions over the tables."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostscope.functions.keys import url_key
from hostscope.operators import crawl_traps, page_letters
from hostscope.operators.captures import ok_pages
from hostscope.plans import site_queries
from hostscope.schema import CRAWLDB_SCHEMA, PAGES_SCHEMA
from hostscope.sources.tables import Tables


def test_letters_by_block(spark):
    pages = [
        (1, "http://www.a.example/1", "<p title='x>y'>Ab&eacute;&#x3b1; 1 &lt;i> 3 < 4</p><!-- no --><style>p{}</style>x<SCRIPT>no</SCRIPT >y"),
        (2, "https://a.example/2", "漢字 \U00020000 ﬁ <scripted>z<!-- never closed <p>no"), (3, "http://b.example/", "é 123 <script>no"),
        (4, None, "no"), (5, "http://c.example/", None), (6, "http://c.example/", "<p unclosed")]
    got = {tuple(r) for r in page_letters.host_unicode_blocks(spark.createDataFrame(pages, PAGES_SCHEMA)).collect()}
    a = "example,a"
    assert got == {(a, "Basic Latin", 6, 2, 50), (a, "Latin-1 Supplement", 1, 1, 8), (a, "Greek and Coptic", 1, 1, 8),
                   (a, "CJK Unified Ideographs", 2, 1, 17), (a, "CJK Unified Ideographs Extension B", 1, 1, 8),
                   (a, "Alphabetic Presentation Forms", 1, 1, 8), ("example,b", "Basic Latin", 1, 1, 100)}


def test_block_names(spark):
    block, names = page_letters.unicode_blocks(spark)
    at = lambda c: names[block[ord(c) >> 4]]
    assert [at(c) for c in "ĀƁⱠꭰঅᎠꡀߊɐⴀꬁꯀ𐀀𐘀ㄅ𝐀ⅎ"] == [
        "Latin Extended-A", "Latin Extended-B", "Latin Extended-C", "Cherokee Supplement", "Bengali", "Cherokee", "Phags-pa", "NKo",
        "IPA Extensions", "Georgian Supplement", "Ethiopic Extended-A", "Meetei Mayek", "Linear B Syllabary", "Linear A", "Bopomofo",
        "Mathematical Alphanumeric Symbols", "Letterlike Symbols"]


def test_percentiles_are_close_in_every_group(spark, sf01):
    got = {(r.crawl, r.group_type, r.group_name): r for r in site_queries.record_size_percentiles(spark, sf01).collect()}
    sizes = defaultdict(list)
    for r in ok_pages(Tables(spark, sf01).capture_log, "record_length").collect():
        sizes[r.crawl, "host", r.surt_host_name].append(r.record_length)
        sizes[r.crawl, "tld", r.surt_host_name.split(",")[0]].append(r.record_length)
    assert {k for k in got if k[1] in ("host", "tld")} == set(sizes)
    assert {k[1] for k in got} == {"host", "domain", "tld", "list"}
    for key, values in sizes.items():
        r, n = got[key], len(values)
        assert r.n == n and r.p10 <= r.p50 <= r.p90 <= r.p99
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (p - 0.01) * n - 1e-9 and sum(x >= v for x in values) >= (0.99 - p) * n - 1e-9


def test_percentiles_of_domains_are_those_of_their_hosts(spark, sf01):
    got = site_queries.record_size_percentiles(spark, sf01).where("group_type in ('tld', 'domain')")
    totals = {(r.crawl, r.group_type): r.n for r in got.groupBy("crawl", "group_type").agg(F.sum("n").alias("n")).collect()}
    assert all(totals[c, "tld"] == n for (c, _), n in totals.items())


def plain_traps(rows):
    """Every pattern and beginning of the ``(crawl, host, path, state)`` rows, longest first."""
    states, first, out = defaultdict(list), {}, set()
    for crawl, host, path, state in rows:
        states[crawl, host, path].append(state)
        first[host, path] = min(crawl, first.get((host, path), crawl))
    hosts = defaultdict(list)
    for (crawl, host, path), seen in states.items():
        pattern = re.sub("[0-9]+", "#", path.split("?")[0] or "/")
        hosts[crawl, host].append((pattern, first[host, path] == crawl, set(seen) == {"db_unfetched"}))
    for (crawl, host), urls in hosts.items():
        total = len(urls)
        names = {p for p, _, _ in urls} | {p[:k + 1] for p, _, _ in urls for k, c in enumerate(p) if c == "/"}
        for name in sorted(names - {"/"}, key=len, reverse=True):
            covered = [u for u in urls if u[0] == name or name.endswith("/") and u[0].startswith(name)]
            if len(covered) >= 20 and 10 * len(covered) >= total:
                out.add((crawl, host, name, len(covered), sum(u[1] for u in covered), sum(u[2] for u in covered)))
                urls = [u for u in urls if u not in covered]
    return out


def test_traps_equal_a_plain_search(spark):
    rng = random.Random(2)
    paths = lambda: "/".join(["", *rng.choices(["cal", "2024", "7", "a", "b1", ""], k=rng.randint(0, 4))]) + rng.choice(["", "?q=1", "?/x/", f"/{rng.randrange(500)}"])
    rows = [(f"C{rng.randint(1, 3)}", f"http://{rng.choice('abc')}.example{paths()}", rng.choice(["db_unfetched", "db_unfetched", "db_fetched"]))
            for _ in range(3000)]
    table = spark.createDataFrame([(c, u, s, 0, None, None, 0.0, None) for c, u, s in rows], CRAWLDB_SCHEMA)
    plain = [(c, "example," + u[7], u[16:] or "/", s) for c, u, s in rows]
    got = {tuple(r) for r in crawl_traps.crawl_traps(table).collect()}
    assert got == plain_traps(plain) and len(got) > 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traps_of_the_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = Tables(spark, root).crawldb_records.select("crawl", url_key("url"), F.regexp_extract("url", r"(?s)^(?:[a-z]+://)?[^/?#]*([^#]*)", 1), "state")
    got = {tuple(r) for r in site_queries.crawl_traps(spark, root).collect()}
    assert got == plain_traps([(c, h, p or "/", s) for c, h, p, s in rows.collect()])
