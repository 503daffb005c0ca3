"""Index readers and writers on small index copies written by the tests."""

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostscope.schema import INDEX_COLUMN_NAMES, INDEX_COLUMNS
from hostscope.sources import index_store, sinks
from hostscope.sources.tables import Tables


@pytest.fixture(scope="module")
def idx(spark, sf01):
    return Tables(spark, sf01).host_index.cache()


def test_scan_index_reads_every_row_with_crawl_from_path(spark, idx, workdir):
    root = os.path.join(workdir, "idx")
    idx.write.partitionBy("crawl").parquet(root)
    got = index_store.scan_index(spark, root)
    assert tuple(got.columns) == INDEX_COLUMN_NAMES
    assert sorted(got.collect()) == sorted(idx.collect())


def test_scan_index_errors(spark, workdir, monkeypatch):
    monkeypatch.delenv("HOST_INDEX", raising=False)
    with pytest.raises(ValueError):
        index_store.scan_index(spark, None)
    with pytest.raises(ValueError):
        index_store.scan_index(spark, os.path.join(workdir, "missing"))
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    with pytest.raises(ValueError):
        index_store.scan_index(spark, empty)


def test_manifest_plain_and_gzipped(spark, idx, workdir):
    root = os.path.join(workdir, "idx")
    idx.write.partitionBy("crawl").parquet(root)
    files = [f.split("/idx/", 1)[1] for f in index_store.scan_index(spark, root).inputFiles()
             if "CRAWL-2024" in f]
    plain = os.path.join(workdir, "m.txt")
    with open(plain, "w") as fh:
        fh.write("\n".join(files[:1] + [""] + files[1:]) + "\n")
    zipped = os.path.join(workdir, "m.txt.gz")
    with gzip.open(zipped, "wt") as fh:
        fh.write("\n".join(files))
    expected = sorted(idx.where(F.col("crawl").startswith("CRAWL-2024")).collect())
    assert sorted(index_store.scan_manifest(spark, plain, root).collect()) == expected
    assert sorted(index_store.scan_manifest(spark, zipped, root).collect()) == expected
    blank = os.path.join(workdir, "blank.txt")
    with open(blank, "w") as fh:
        fh.write("\n\n")
    with pytest.raises(ValueError):
        index_store.scan_manifest(spark, blank, root)


def test_glob_and_path_filter_read_only_matching_files(spark, idx, workdir):
    root = os.path.join(workdir, "idx")
    idx.write.partitionBy("crawl").parquet(root)
    g = index_store.scan_glob(spark, f"{root}/crawl=CRAWL-2025-*/*.parquet")
    assert all("CRAWL-2025-" in f for f in g.inputFiles())
    assert g.count() == idx.where(F.col("crawl").startswith("CRAWL-2025-")).count()
    p = index_store.scan_path_filter(spark, root, "-2023-")
    assert p.count() == idx.where(F.col("crawl").contains("-2023-")).count()
    plan = p._jdf.queryExecution().executedPlan().toString()
    assert "file_path" in plan


def test_scan_drifted(spark, idx, workdir):
    root = os.path.join(workdir, "drift")
    crawls = sorted(r[0] for r in idx.select("crawl").distinct().collect())[:4]
    kinds = ["int", "long", "double", None]
    for crawl, kind in zip(crawls, kinds):
        part = idx.where(F.col("crawl") == crawl).drop("crawl")
        part = part.drop("fetch_200") if kind is None else part.withColumn("fetch_200", F.col("fetch_200").cast(kind))
        part.withColumnRenamed("warc_record_length_av", "warc_record_length_avg").write.parquet(
            f"{root}/crawl={crawl}")
    target = T.StructType([T.StructField(n, T.LongType() if n == "fetch_200" else t) for n, t in INDEX_COLUMNS])
    got = index_store.scan_drifted(spark, root, target)
    assert dict(got.dtypes)["fetch_200"] == "bigint"
    rows = {(r.surt_host_name, r.crawl): (r.fetch_200, r.warc_record_length_av) for r in got.collect()}
    for r in idx.where(F.col("crawl").isin(crawls)).collect():
        want = None if r.crawl == crawls[3] else r.fetch_200
        assert (r.surt_host_name, r.crawl) in rows
        assert rows[(r.surt_host_name, r.crawl)][1] is not None or r.warc_record_length_av is None
        if rows[(r.surt_host_name, r.crawl)][0] != want:
            # Conflicting published rows for one key may differ in fetch_200.
            assert idx.where((F.col("surt_host_name") == r.surt_host_name) & (F.col("crawl") == r.crawl)).count() > 1


def test_register_table_and_repair(spark, idx, workdir):
    root = os.path.join(workdir, "reg")
    crawls = sorted(r[0] for r in idx.select("crawl").distinct().collect())
    idx.where(F.col("crawl") != crawls[-1]).write.partitionBy("crawl").parquet(root)
    index_store.register_table(spark, "test_registered_index", root)
    assert spark.table("test_registered_index").count() == idx.where(F.col("crawl") != crawls[-1]).count()
    idx.where(F.col("crawl") == crawls[-1]).write.mode("append").partitionBy("crawl").parquet(root)
    index_store.recover_partitions(spark, "test_registered_index")
    spark.catalog.refreshTable("test_registered_index")
    assert spark.table("test_registered_index").count() == idx.count()


def test_export_csv_overwrites_and_quotes(spark, workdir):
    target = os.path.join(workdir, "csv")
    spark.range(3).write.csv(target)
    rows = [("C1", "com,a", 5, 1.5), ("C1", "com,b,x", None, None)]
    df = spark.createDataFrame(rows, "crawl string, surt_host_name string, fetch_200 int, hcrank10 double")
    sinks.export_csv(df, target)
    back = spark.read.schema(df.schema).option("header", True).csv(target)
    assert sorted(back.collect()) == sorted(df.collect())


def test_write_index_replaces_only_supplied_crawls(spark, idx, workdir):
    loc = os.path.join(workdir, "w")
    sinks.write_index(idx, loc)
    crawls = sorted(r[0] for r in idx.select("crawl").distinct().collect())
    batch = idx.where(F.col("crawl") == crawls[-1]).withColumn("fetch_200", F.col("fetch_200") + 1)
    sinks.write_index(batch, loc)
    sinks.write_index(batch, loc)
    back = index_store.scan_index(spark, loc)
    expected = idx.where(F.col("crawl") != crawls[-1]).unionByName(batch)
    key = ["crawl", "surt_host_name", "fetch_200"]
    assert sorted(back.select(*key).collect()) == sorted(expected.select(*key).collect())
    # Each file holds one ordered key range.
    files = [f for f in back.inputFiles() if crawls[0] in f]
    for f in files:
        keys = [r[0] for r in spark.read.parquet(f).select("surt_host_name").collect()]
        assert keys == sorted(keys)


def test_selector_report_writes_header_only_files_for_empty_views(spark, idx, workdir):
    from hostscope.plans import reports as report_jobs
    from hostscope.schema import HOST_VIEWS

    present = idx.where(F.col("crawl") == "CRAWL-2025-47").select("surt_host_name", "url_host_tld").first()
    assert present["surt_host_name"].startswith(present["url_host_tld"] + ",")
    # "com,absent-host-for-test" is made up for the test and matches no index row.
    keys = spark.createDataFrame([(present["surt_host_name"], "exact"), ("com,absent-host-for-test", "exact")],
                                 "key string, kind string")
    root = os.path.join(workdir, "report")
    report_jobs.write_selector_report(idx, keys, root)
    folder = os.path.join(root, "title=absent-host-for-test.com")
    views = sorted(os.listdir(folder))
    assert views == sorted(f"view={n}" for n in report_jobs.HOST_VIEW_NAMES)
    for name, v in report_jobs.HOST_VIEW_NAMES.items():
        files = [f for f in os.listdir(os.path.join(folder, f"view={name}")) if not f.startswith((".", "_"))]
        assert files
        lines = [ln for f in files for ln in open(os.path.join(folder, f"view={name}", f)).read().splitlines()]
        assert lines == [",".join(["crawl", *HOST_VIEWS[v]])]
    # The present host's files hold rows, and reading all views back is unchanged by the empty ones.
    back = spark.read.option("header", True).csv(os.path.join(root, "title=*", "view=host_rank"))
    assert back.count() > 0


def test_open_index_by_setting(spark, idx, workdir, monkeypatch):
    root = os.path.join(workdir, "idx")
    idx.write.partitionBy("crawl").parquet(root)
    manifest = os.path.join(workdir, "index.paths.gz")
    with gzip.open(manifest, "wt") as fh:
        fh.write("\n\n".join(f.split("/idx/", 1)[1] for f in index_store.scan_index(spark, root).inputFiles()))
    expected = sorted(idx.select("crawl", "surt_host_name").collect())
    monkeypatch.delenv("HOST_INDEX_BUCKET", raising=False)
    monkeypatch.setenv("HOST_INDEX", manifest)
    with pytest.raises(ValueError, match="HOST_INDEX_BUCKET"):
        index_store.open_index(spark)
    monkeypatch.setenv("HOST_INDEX_BUCKET", root + "/")
    for setting in (root, f"{root}/*/*.parquet", manifest):
        monkeypatch.setenv("HOST_INDEX", setting)
        assert sorted(index_store.open_index(spark).select("crawl", "surt_host_name").collect()) == expected
    one = index_store.open_index(spark, f"{root}/crawl=CRAWL-2025-47/*.parquet")
    assert one.count() == idx.where("crawl = 'CRAWL-2025-47'").count()
