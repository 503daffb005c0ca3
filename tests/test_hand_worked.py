"""Small inputs with answers worked out by hand."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from hostscope.functions.keys import classify_selectors_df, url_key
from hostscope.functions.metrics import is_robots_url
from hostscope.operators import quality, ranking, selection, selectors, trends
from hostscope.operators.captures import duplicate_content_hosts, latest_copies, mirror_host_groups
from hostscope.operators.crawl_comparison import compare_crawls, store_by_host
from hostscope.operators.phases import host_phases
from hostscope.plans.index_queries import load_host_list
from hostscope.plans.reports import HOST_VIEW_NAMES, export_report, host_list_report, write_list_files_report, write_site_report
from hostscope.schema import CAPTURE_LOG_SCHEMA, CRAWL_CALENDAR_SCHEMA, HOST_SELECTORS_SCHEMA, INDEX_SCHEMA, KEY, ROBOTS_LOG_SCHEMA


def index(spark, *rows):
    """Index rows from the given columns; counts default to 0, everything else to null."""
    full = [tuple(r.get(f.name, 0 if f.dataType.typeName() == "integer" else None) for f in INDEX_SCHEMA) for r in rows]
    return spark.createDataFrame(full, INDEX_SCHEMA)


def test_line_breaks_in_a_url_keep_its_host(spark):
    urls = spark.createDataFrame([("https://A.example.com/x\ny",), ("https://a.example.com/ ",)], "url string")
    assert {r[0] for r in urls.select(url_key("url")).collect()} == {"com,example,a"}
    robots = spark.createDataFrame([("https://a.example.com/robots.txt?a\nb",)], "url string")
    assert robots.select(is_robots_url("url")).first()[0]


def test_selectors_with_unicode_space_and_www_wildcard(spark):
    lines = spark.createDataFrame([(" example.com　",), ("*.www.example.com",)], "line string")
    assert [(r.kind, r.key) for r in classify_selectors_df(lines).select("kind", "key").collect()] == [
        ("exact", "com,example"), ("wildcard", "com,example,www,")]


def test_rejected_lines_name_their_reason(spark):
    cases = {"  ": "blank", "statistics.gov/annual/2024": "path", "de,*,x": "star", "com,,a": "empty_label",
             "quillnest.com,": "comma", "example.com": None, "com,example,*": None}
    lines = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.reason for r in selectors.rejected_lines(selectors.classified_lines(lines)).collect()}
    assert got == {k: v for k, v in cases.items() if v}


def test_counts_above_half_the_integer_range(spark):
    big = 1_500_000_000
    idx = index(spark, {"crawl": "C", KEY: "com,a", "hcrank10": 5.0, "url_host_tld": "com", "fetch_200": big,
                        "fetch_200_lote": big, "nutch_numRecords": big, "nutch_unfetched": big})
    assert ranking.majority_lote_hosts(idx, "C").count() == 1
    assert ranking.unspent_budget_hosts(idx, "C").count() == 1
    assert trends.crawl_budget_trend(idx).first().exhausted_hosts == 1


def test_thin_popular_hosts_finds_the_thin_one(spark):
    idx = index(spark, *({"crawl": "C", KEY: k, "hcrank10": r, "warc_record_length_median": m, "fetch_200": n}
                         for k, r, m, n in [("com,thin", 8.0, 900, 5), ("com,fat", 9.0, 90_000, 5),
                                            ("com,none", 9.0, 0, 0), ("com,low", 0.1, 900, 5)]))
    assert [(r.position, r[KEY]) for r in ranking.thin_popular_hosts(idx, "C").collect()] == [(1, "com,thin")]


def test_phases_of_a_redesigned_site(spark):
    counts = [(90, 10), (88, 12), (20, 80), (5, 3), (22, 78)]
    idx = index(spark, *({"crawl": f"C{n}", KEY: "com,a", "fetch_200": a, "fetch_redirPerm": b} for n, (a, b) in enumerate(counts)))
    got = sorted(tuple(r) for r in host_phases(idx).collect())
    assert got == [("com,a", 1, "C0", "C1", 2, 200, 178, 22, 0), ("com,a", 2, "C2", "C4", 2, 200, 42, 158, 0)]


def test_phases_of_hosts_with_one_crawl(spark):
    idx = index(spark, *({"crawl": "C", KEY: k, "fetch_200": 30, "fetch_gone": n} for n, k in enumerate(("com,a", "com,b"))))
    assert sorted(tuple(r) for r in host_phases(idx.coalesce(1)).collect()) == [
        ("com,a", 1, "C", "C", 1, 30, 30, 0, 0), ("com,b", 1, "C", "C", 1, 31, 30, 0, 1)]


def test_dedupe_carries_only_the_named_columns(spark):
    rows = [{"crawl": "C", KEY: "com,a", "fetch_200": n, "hcrank10": r} for n, r in [(3, 1.0), (7, 2.0), (9, None)]]
    got = quality.dedupe_index(index(spark, *rows), ["fetch_200"])
    assert set(got.columns) == {"crawl", KEY, "fetch_200"}
    assert [r.fetch_200 for r in got.collect()] == [7]  # the row with 9 pages has one null more


def test_host_list_filter_is_a_range_and_a_semi_join(spark):
    idx = index(spark, *({"crawl": "C", KEY: k} for k in ("com,a", "com,b", "com,c", "org,a")))
    keys = spark.createDataFrame([("com,a",), ("com,c",), ("com,c",), (None,)], "key string")
    assert sorted(r[KEY] for r in selection.filter_host_list(idx, keys).collect()) == ["com,a", "com,c"]
    assert selection.filter_host_list(idx, keys.limit(0)).count() == 0


def test_rank_movers(spark):
    ranks = {"com,up": (1.0, 4.0), "com,down": (5.0, 4.5), "com,still": (2.0, 2.0), "com,new": (None, 9.0)}
    idx = index(spark, *({"crawl": c, KEY: k, "hcrank10": v, "hcrank": 1.0} for k, vs in ranks.items()
                         for c, v in zip(("C1", "C2"), vs) if v is not None))
    got = {(r.crawl, r.direction, r.position, r[KEY], r.change) for r in trends.host_rank_movers(idx).collect()}
    assert got == {("C2", "up", 1, "com,up", 3.0), ("C2", "down", 1, "com,down", -0.5)}


def test_quarantine_writes_both_tables_and_counts_every_reason(spark, workdir):
    day = lambda n: datetime(2025, 1, n)
    cases = [("u", "C", 5, 200, 1, None), ("", "C", 5, 200, 1, "bad_url"), ("u", "X", 5, 200, 1, "unknown_crawl"),
             ("u", "C", 25, 200, 1, "late"), ("u", "C", 1, 200, 1, "early"), ("u", "C", 5, None, 1, "no_status"),
             ("u", "C", 5, 999, 1, "bad_status"), ("u", "C", 5, 200, -1, "negative_length")]
    rows = [(n, c, f"https://{u}.com/" if u else "https:///x", day(d), s, size)
            for n, (u, c, d, s, size, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows + rows[:2], "capture_id long, crawl string, url string, fetch_time timestamp, "
                                                      "status int, record_length long")
    calendar = spark.createDataFrame([("C", day(2), day(20))], "crawl string, started_at timestamp, ended_at timestamp")
    clean, bad = os.path.join(workdir, "clean"), os.path.join(workdir, "bad")
    counts = quality.quarantine_captures(captures, calendar, clean, bad)
    assert counts == {c[-1]: 1 for c in cases if c[-1]}
    assert {(r.capture_id, r.reason) for r in spark.read.parquet(bad).collect()} == {
        (n, c[-1]) for n, c in enumerate(cases) if c[-1]}
    assert [r.capture_id for r in spark.read.parquet(clean).collect()] == [0]


def test_site_report_of_a_host_that_has_gone(spark, workdir):
    idx = index(spark, {"crawl": "CRAWL-2025-05", KEY: "com,a", "url_host_tld": "com", "fetch_200": 3})
    files = spark.read.option("basePath", workdir)
    write_site_report(idx, "com,a", "a.com", workdir)
    assert files.text(f"{workdir}/title=*/view=*").where(F.col("value").startswith("CRAWL-")).count() == len(HOST_VIEW_NAMES)
    write_site_report(idx.limit(0), "com,a", "a.com", workdir)
    lines = files.text(f"{workdir}/title=*/view=*").collect()
    assert len(lines) == len(HOST_VIEW_NAMES) and all(r.value.startswith("crawl") for r in lines)


def test_report_of_every_selector_of_a_list(spark, workdir):
    lines = [("l", "a.com"), ("l", "*.a.com"), ("l", "gone.com"), ("l", "a.com/path"), ("other", "b.com")]
    spark.createDataFrame([(n, *line) for n, line in enumerate(lines)], HOST_SELECTORS_SCHEMA).write.parquet(f"{workdir}/host_selectors.parquet")
    index(spark, *({"crawl": "C", KEY: k, "url_host_tld": "com", "fetch_200": n} for k, n in [
        ("com,a", 1), ("com,a,x", 2), ("com,a,y", 4), ("com,b", 8)])).write.parquet(f"{workdir}/host_index.parquet")
    rows = export_report(spark, workdir, "l").collect()
    assert {(r.title, r.view) for r in rows} == {("a.com", v) for v in HOST_VIEW_NAMES} | {("*.a.com", "domain_sum")}
    assert {(r.title, r.value) for r in rows if r.metric in ("fetch_200", "sum_fetch_200")} == {("a.com", 1), ("*.a.com", 6)}


def test_lists_count_a_host_once_however_many_lines_cover_it(spark, workdir):
    idx = index(spark, *({"crawl": "C", KEY: k, "fetch_200": n} for k, n in [
        ("com,a", 1), ("com,a,x", 2), ("com,a,x", 2), ("com,ab", 4), ("org,b", 8)]))
    for name, text in (("one.txt", "*.a.com\nx.a.com\r\n com,a,\nhttp://a.com/page\n"), ("two.txt", "com\nA.com\n\n")):
        with open(os.path.join(workdir, name), "w", newline="") as f:
            f.write(text)
    out = os.path.join(workdir, "out")
    sums = write_list_files_report(idx, f"{workdir}/*.txt", out)
    assert {(r.list_name, r.hosts, r.sum_fetch_200) for r in sums.collect()} == {("one.txt", 1, 4), ("two.txt", 3, 9)}
    rejected = spark.read.option("header", True).csv(f"{out}/rejected").collect()
    assert {(r.list_name, r.reason) for r in rejected} == {("one.txt", "path"), ("two.txt", "blank")}
    assert spark.read.text(f"{out}/sums/list_name=one.txt").count() == 2  # a header and one crawl


def test_latest_copy_of_a_page(spark):
    urls = [("http://a.com", 1), ("https://www.a.com:443/#top", 3), ("https://a.com/", 3), ("https://a.com/X?q=1#f\ng", 2),
            ("https://a.com/x", 1), ("https://b.com/", 9)]
    rows = captures(spark, [("a.com", "d")] * len(urls)).drop("url", "fetch_time").join(
        spark.createDataFrame([(n, u, datetime(2025, 1, d)) for n, (u, d) in enumerate(urls)],
                              "capture_id long, url string, fetch_time timestamp"), "capture_id")
    keys = spark.createDataFrame([("com,a",), ("com,a",), ("org,",)], "key string")
    got = {(r.page_path, r.capture_id) for r in latest_copies(rows, keys).collect()}
    assert got == {("/", 2), ("/X?q=1", 3), ("/x", 4)}


def test_repair_sets_aside_only_what_it_cannot_mend(spark):
    sound = {c: 0.0 for c in ("hcrank10", "prank10", "hcrank", "prank")} | {"crawl": "C", "url_host_tld": "wrong"}
    idx = index(spark, sound | {KEY: "uk,co,a,b", "fetch_200": 3, "fetch_200_lote": 1, "fetch_200_lote_pct": 90},
                sound | {KEY: "com,rank", "hcrank10": float("nan")}, sound | {KEY: "com,null", "fetch_gone": None},
                sound | {KEY: "com,over", "nutch_numRecords": 1, "nutch_gone": 2_000_000_000})
    suffixes = spark.createDataFrame([("co.uk",), ("uk",)], "suffix string")
    rows = {r[KEY]: r for r in quality.repair_index(idx, suffixes).collect()}
    assert {k: r.reason for k, r in rows.items()} == {"uk,co,a,b": None, "com,rank": "rank", "com,null": "null", "com,over": "pct"}
    mended = rows["uk,co,a,b"]
    assert (mended.url_host_tld, mended.url_host_registered_domain, mended.fetch_200_lote_pct) == ("uk", "a.co.uk", 33)


def captures(spark, pages):
    """Status-200 page captures from (host, digest) pairs."""
    rows = [(n, "C", f"https://{host}/{n}", datetime(2025, 1, 1), 200, "warc", None, None, None, digest, 5, "f", None, None)
            for n, (host, digest) in enumerate(pages)]
    return spark.createDataFrame(rows, CAPTURE_LOG_SCHEMA)


def test_hosts_that_share_pages(spark):
    common = [(f"h{n}.com", d) for n in range(30) for d in ("parked", "empty")]
    pages = common + [(h, d) for h in ("h1.com", "h2.com", "h3.com") for d in ("x", "x", "y")] + [("h3.com", "z"), ("h4.com", "z")]
    pairs = duplicate_content_hosts(captures(spark, pages)).collect()
    assert {(r.host_a, r.host_b): r.shared_digests for r in pairs} == {
        ("com,h1", "com,h2"): 4, ("com,h1", "com,h3"): 4, ("com,h2", "com,h3"): 4, ("com,h3", "com,h4"): 3}
    groups = {r.surt_host_name: (r.group_host, r.hosts, r.digests) for r in mirror_host_groups(captures(spark, pages)).collect()}
    assert groups.pop("com,h1") == groups.pop("com,h2") == ("com,h1", 2, 4)
    assert len(groups) == 26 and set(groups.values()) == {("com,h0", 26, 2)}


def test_hosts_that_block_the_crawler(spark):
    at = datetime(2025, 1, 1)
    calendar = spark.createDataFrame([(c, at, at, at) for c in ("C1", "C2", "C3", "C4")], CRAWL_CALENDAR_SCHEMA)
    log = [("C1", "a.com", 503), ("C2", "a.com", 500), ("C2", "a.com", None), ("C4", "a.com", 500),  # C4 stands alone
           ("C1", "b.com", 503), ("C2", "b.com", 503), ("C2", "b.com", 200),                         # answered in C2
           ("C1", "c.com", None), ("C2", "c.com", None),                                             # never answered
           ("C", "d.com", 503), ("C1", "d.com", 503)]                                                # C is not in the calendar
    attempts = spark.createDataFrame([(n, c, f"https://{h}/robots.txt", at, s, None, 1) for n, (c, h, s) in enumerate(log)],
                                     ROBOTS_LOG_SCHEMA)
    seen = captures(spark, [("d.com", "x")])
    rows = trends.robots_blocked_hosts(attempts.union(attempts), seen, calendar).collect()
    assert [tuple(r) for r in rows] == [("com,a", "C1", "C2", 2, 2, 1)]
    crawled = captures(spark, [("www.a.com", "x")]).withColumn("crawl", F.lit("C2"))
    assert trends.robots_blocked_hosts(attempts, crawled, calendar).isEmpty()


def test_unused_lines_are_reported(spark, workdir, caplog):
    lines = ["example.com", " ", "a.example/path", "com,,a", "com,*,a"]
    table = [(n, name, line) for n, (name, line) in enumerate((name, line) for name in ("l", "other") for line in lines)]
    spark.createDataFrame(table, HOST_SELECTORS_SCHEMA).write.parquet(f"{workdir}/host_selectors.parquet")
    index(spark, {"crawl": "C", KEY: "com,example", "url_host_tld": "com", "fetch_200": 3}).write.parquet(f"{workdir}/host_index.parquet")
    with caplog.at_level("WARNING"):
        assert [tuple(r) for r in load_host_list(spark, workdir, "l").collect()] == [("com,example", "exact")]
    assert [r.getMessage() for r in caplog.records if "lines" in r.getMessage()] == ["l: 2 invalid lines", "l: 2 skipped lines"]
    sums = host_list_report(spark, workdir, "l", f"{workdir}/report").where("metric = 'sum_fetch_200'").collect()
    assert {r.value for r in sums} == {3}
    rejected = spark.read.option("header", True).csv(f"{workdir}/report/rejected").collect()
    assert sorted((r.kind, r.reason) for r in rejected) == [("invalid", "empty_label"), ("invalid", "star"), ("skipped", "blank"), ("skipped", "path")]


def test_crawls_are_compared_without_a_shuffle_of_hosts(spark, workdir, capsys):
    idx = index(spark, *({"crawl": c, KEY: k, "fetch_200": n, "hcrank10": r} for c, k, n, r in [
        ("C1", "com,a", 5, 1.0), ("C1", "com,b", 5, None), ("C1", "com,c", 9, 2.0), ("C2", "com,a", 8, float("nan")), ("C2", "com,b", 2, 3.0),
        ("C3", "com,c", 9, 2.0), ("C3", "com,a", 8, 2.5)]))
    compared = compare_crawls(store_by_host(idx, f"{workdir}/by-host", 4))
    got = {(r.crawl, r.metric): tuple(r)[2:] for r in compared.collect()}
    assert len(got) == 2 * 39
    assert got["C2", "fetch_200"] == (2, 1, 1, 10.0, 10.0, "com,a", 3.0)
    assert got["C2", "hcrank10"] == (0, 0, 0, 0.0, 0.0, None, None) == got["C3", "hcrank10"]
    assert got["C3", "fetch_200"] == (1, 0, 0, 8.0, 8.0, None, None)
    compared.explain()
    assert f"hashpartitioning({KEY}" not in capsys.readouterr().out
