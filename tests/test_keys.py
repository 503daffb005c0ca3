"""Host keys, selector classification, status buckets and rounding on hand-built rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostscope.functions.keys import key_display, url_key, wildcard_prefixes
from hostscope.functions.metrics import pct_half_up, primary_language, status_bucket
from hostscope.operators.selectors import classify_selectors, load_host_list

SELECTOR_CASES = [
    ("va", "wildcard", "va,"),
    ("va,", "wildcard", "va,"),
    ("va,*", "wildcard", "va,"),
    ("https://example.com/", "exact", "com,example"),
    ("https://sub.example.com/", "exact", "com,example,sub"),
    ("https://*.example.com/", "wildcard", "com,example,"),
    ("*.example.com/", "wildcard", "com,example,"),
    ("sub.example.com", "exact", "com,example,sub"),
    ("*.sub.example.com", "wildcard", "com,example,sub,"),
    ("example.com/foo", "skipped", None),
    ("example.com,", "invalid", None),
    # Untidy lines.
    ("  WWW.Example.COM \r", "exact", "com,example"),
    ("", "skipped", None),
    ("   ", "skipped", None),
    ("de,*,x", "invalid", None),
    ("com,,x", "invalid", None),
    ("https://user:pw@Example.com:8443/", "exact", "com,example"),
    ("example.com/?q=1", "skipped", None),
    ("com,example", "exact", "com,example"),
]


def test_selector_cases(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(SELECTOR_CASES)]
    df = spark.createDataFrame(rows, "selector_id long, line string")
    got = {r.selector_id: (r.kind, r.key) for r in classify_selectors(df).collect()}
    for i, (line, kind, key) in enumerate(SELECTOR_CASES):
        assert got[i] == (kind, key), line


def test_load_host_list_counts_each_key_once(spark):
    lines = ["example.com", "https://example.com/", "EXAMPLE.COM\r", "", "a.com/path",
             "bad,,key", "*.example.com", "gov"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    keys, report = load_host_list(df)
    assert sorted(tuple(r) for r in keys.collect()) == [
        ("com,example", "exact"), ("com,example,", "wildcard"), ("gov,", "wildcard")]
    assert dict(tuple(r) for r in report.collect()) == {"exact": 3, "skipped": 2, "invalid": 1,
                                                         "wildcard": 2}


URL_CASES = [
    ("https://WWW.Quillnest.com:443/x", "com,quillnest"),
    ("http://blog.eu.maple7.co.uk./", "uk,co,maple7,eu,blog"),
    ("http://quillnest.com", "com,quillnest"),
    ("https://a.b.com?q=1", "com,b,a"),
    ("https://a.b.com#frag", "com,b,a"),
    ("https://u:p@host.org/x", "org,host"),
    ("https://bücher.de/x", "de,bücher"),
    ("https://www.www.example.com/", "com,example,www"),
]


def test_url_keys(spark):
    df = spark.createDataFrame(URL_CASES, "url string, expected string")
    for r in df.select(url_key("url").alias("k"), "expected").collect():
        assert r.k == r.expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.from_regex(r"[a-z0-9][a-z0-9-]{0,8}", fullmatch=True), min_size=1, max_size=5))
def test_display_inverts_key(spark, labels):
    host = ".".join(labels)
    if labels[0] == "www":
        return
    row = spark.createDataFrame([(f"https://{host}/",)], "u string").select(
        key_display(url_key("u")).alias("d")).first()
    assert row.d == host


def test_wildcard_prefixes(spark):
    df = spark.createDataFrame([("com,a,b",), ("com",), ("va,x",)], "k string")
    got = [r.p for r in df.select(wildcard_prefixes("k").alias("p")).collect()]
    assert got == [["com,", "com,a,"], [], ["va,"]]


STATUS_CASES = [(199, "other"), (200, "200"), (206, "other"), (300, "3xx"), (301, "redirPerm"),
                (302, "redirTemp"), (303, "3xx"), (304, "notModified"), (307, "redirTemp"),
                (308, "redirPerm"), (400, "4xx"), (404, "gone"), (410, "gone"), (499, "4xx"),
                (500, "5xx"), (599, "5xx"), (600, "other"), (None, "other"), (0, "other"), (-1, "other")]


def test_status_buckets(spark):
    df = spark.createDataFrame(STATUS_CASES, "s int, b string")
    for r in df.select(status_bucket("s").alias("got"), "b").collect():
        assert r.got == r.b


@pytest.mark.parametrize("n,d,expected", [(1, 8, 13), (1, 3, 33), (2, 3, 67), (0, 0, 0), (1, 2, 50),
                                          (5, 5, 100), (199, 200, 100), (1, 200, 1)])
def test_pct_half_up(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(pct_half_up(F.col("n"), F.col("d")).alias("p")).first().p == expected


def test_primary_language(spark):
    df = spark.createDataFrame([(" ENG ,fra",), ("",), (None,), ("fra,eng",)], "l string")
    assert [r.p for r in df.select(primary_language("l").alias("p")).collect()] == ["eng", None, None, "fra"]
