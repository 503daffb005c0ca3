"""The index builder on small hand-made inputs with known answers.

All capture, URL-state and score rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from hostscope.operators import build
from hostscope.operators.quality import breach_total, validate_index
from hostscope.schema import CAPTURE_LOG_SCHEMA, CRAWLDB_SCHEMA, GRAPH_RANKS_SCHEMA, INDEX_COLUMN_NAMES

T0 = dt.datetime(2025, 1, 1)


def captures(spark, rows):
    """rows: (capture_id, url, status, languages, record_length); crawl C1."""
    full = [(cid, "C1", url, T0, st, "warc", None, lang, None, "D", ln, "f", None, None)
            for cid, url, st, lang, ln in rows]
    return spark.createDataFrame(full, CAPTURE_LOG_SCHEMA)


def test_status_edges_fall_in_one_bucket(spark):
    statuses = [199, 200, 206, 300, 301, 302, 303, 304, 307, 308, 400, 404, 410, 499, 500, 599, 600, None]
    df = captures(spark, [(i, "https://a.com/p", s, "eng", 10) for i, s in enumerate(statuses)])
    row = build.fetch_counts(df).first().asDict()
    counts = {k: v for k, v in row.items() if k.startswith("fetch_")}
    assert sum(counts.values()) == len(statuses)
    assert counts == {"fetch_200": 1, "fetch_redirPerm": 2, "fetch_redirTemp": 2, "fetch_notModified": 1,
                      "fetch_3xx": 2, "fetch_gone": 2, "fetch_4xx": 2, "fetch_5xx": 2, "fetch_other": 4}


def test_repeated_capture_counts_once_and_robots_split(spark):
    df = captures(spark, [(1, "https://a.com/x", 200, "fra", 5), (1, "https://a.com/x", 200, "fra", 5),
                          (2, "https://a.com/robots.txt", 404, None, 3),
                          (3, "https://a.com/robots.txt?x=1", 200, None, 3),
                          (4, "https://a.com/robots.txt/more", 200, "eng", 9)])
    f = build.fetch_counts(df).first()
    r = build.robots_counts(df).first()
    assert (f.fetch_200, r.robots_200, r.robots_gone) == (2, 1, 1)


def test_lote_and_sizes_rounding(spark):
    rows = [(1, "https://a.com/1", 200, "fra", 1), (2, "https://a.com/2", 200, "eng,fra", 2),
            (3, "https://a.com/3", 200, "", 4), (4, "https://a.com/4", 200, None, 5),
            (5, "https://a.com/5", 200, "ENG", 6), (6, "https://a.com/6", 200, "deu", 6),
            (7, "https://a.com/7", 200, "eng", 6), (8, "https://a.com/8", 200, "eng", 6),
            (9, "https://a.com/9", 404, "fra", 1000)]
    df = captures(spark, rows)
    lote = build.lote_counts(df).first()
    assert (lote.fetch_200, lote.fetch_200_lote, lote.fetch_200_lote_pct) == (8, 2, 25)
    sizes = build.record_sizes(df).first()
    # Mean 36/8 = 4.5 rounds up; median of 1,2,4,5,6,6,6,6 is 5.5, rounds to 6.
    assert (sizes.warc_record_length_av, sizes.warc_record_length_median) == (5, 6)
    two = captures(spark, [(1, "https://b.com/1", 200, "eng", 1), (2, "https://b.com/2", 200, "eng", 2)])
    s2 = build.record_sizes(two).first()
    assert (s2.warc_record_length_av, s2.warc_record_length_median) == (2, 2)
    none = build.record_sizes(captures(spark, [(1, "https://c.com/1", 404, None, 7)])).first()
    assert (none.warc_record_length_av, none.warc_record_length_median) == (0, 0)


def test_crawler_counts(spark):
    rows = [("C1", "https://a.com/1", "db_fetched", 0, T0, None, 1.0, "s"),
            ("C1", "https://a.com/1", "db_fetched", 0, T0, None, 1.0, "s"),
            ("C1", "https://a.com/2", "db_unfetched", 0, T0, None, 1.0, None),
            ("C1", "https://a.com/3", "db_orphan", 0, T0, None, 1.0, None)]
    r = build.crawler_counts(spark.createDataFrame(rows, CRAWLDB_SCHEMA)).first()
    assert (r.nutch_numRecords, r.nutch_fetched, r.nutch_unfetched, r.nutch_fetched_pct) == (3, 1, 1, 33)


def test_rank10(spark):
    rows = [("C1", "com.a", 10.0, 1e-9), ("C1", "com.b", 20.0, 1e-7), ("C1", "com.c", 15.0, 0.0),
            ("C2", "com.a", 5.0, 1e-8)]
    got = {(r.crawl, r.surt_host_name): (r.hcrank10, r.prank10)
           for r in build.rank10(spark.createDataFrame(rows, GRAPH_RANKS_SCHEMA)).collect()}
    assert got[("C1", "com,a")] == (0.0, 0.0)
    assert got[("C1", "com,b")] == (10.0, 10.0)
    assert got[("C1", "com,c")] == (5.0, 0.0)
    assert got[("C2", "com,a")] == (0.0, 0.0)


def test_registered_domains(spark):
    keys = spark.createDataFrame([("uk,co,maple7,eu,blog",), ("com,quillnest,ada3",), ("com,quillnest",),
                                  ("com",), ("zz,foo,bar",), ("localhost",)], "surt_host_name string")
    sfx = spark.createDataFrame([("co.uk", "icann"), ("uk", "icann"), ("com", "icann"),
                                 ("quillnest.com", "private")], "suffix string, section string")
    got = {r.surt_host_name: (r.url_host_tld, r.url_host_registered_domain)
           for r in build.host_domains(keys, sfx).collect()}
    assert got == {"uk,co,maple7,eu,blog": ("uk", "maple7.co.uk"),
                   "com,quillnest,ada3": ("com", "ada3.quillnest.com"),
                   "com,quillnest": ("com", "quillnest.com"),
                   "com": ("com", "com"),
                   "zz,foo,bar": ("zz", "foo.zz"),
                   "localhost": ("localhost", "localhost")}


def test_build_index_keeps_uncrawled_hosts_with_zeros(spark):
    caps = captures(spark, [(1, "https://a.com/1", 200, "fra", 100)])
    states = spark.createDataFrame([("C1", "https://b.com/1", "db_fetched", 0, T0, None, 1.0, None)],
                                   CRAWLDB_SCHEMA)
    ranks = spark.createDataFrame([("C1", "com.a", 2.0, 1e-8), ("C1", "com.g", 1.0, 1e-9)],
                                  GRAPH_RANKS_SCHEMA)
    sfx = spark.createDataFrame([("com", "icann")], "suffix string, section string")
    idx = build.build_index(caps, states, ranks, sfx)
    assert tuple(idx.columns) == INDEX_COLUMN_NAMES
    rows = {r.surt_host_name: r for r in idx.collect()}
    assert set(rows) == {"com,a", "com,b", "com,g"}
    g = rows["com,g"].asDict()
    assert all(g[c] == 0 for c in INDEX_COLUMN_NAMES if c.startswith(("fetch_", "nutch_", "robots_")))
    assert rows["com,b"].hcrank10 == 0.0 and rows["com,b"].nutch_fetched_pct == 100
    assert rows["com,a"].fetch_200_lote_pct == 100 and rows["com,a"].hcrank10 == 10.0
    assert breach_total(validate_index(idx)) == 0


def test_rows_without_copies_stay_spread_over_all_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 500).alias("capture_id"), F.lit("C").alias("crawl"))
    kept = build.without_copies(rows).withColumn("part", F.spark_partition_id()).collect()
    assert len(kept) == 500
    assert len({r.part for r in kept}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
