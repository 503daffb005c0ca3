"""Streaming capture counts: restarts, repeats and late records on made-up capture files."""

import datetime as dt
import os

from hostscope.operators.build import fetch_counts
from hostscope.schema import CAPTURE_LOG_SCHEMA, CRAWL_CALENDAR_SCHEMA
from hostscope.streaming.capture_counts import read_capture_counts, run_capture_counts

END = dt.datetime(2025, 1, 10)


def rows(ids, days_after_end=-1, status=200, url="https://a.com/x"):
    t = END + dt.timedelta(days=days_after_end)
    return [(i, "C1", url, t, status, "warc", None, None, None, "D", 5, "f", None, None) for i in ids]


def test_restart_repeat_and_late(spark, workdir):
    cal = spark.createDataFrame([("C1", END - dt.timedelta(days=12), END, END)], CRAWL_CALENDAR_SCHEMA)
    src, table, late, ckpt = (os.path.join(workdir, x) for x in ("src", "table", "late", "ckpt"))
    batches = [
        rows([1, 2, 3]) + rows([10], status=404, url="https://b.com/"),
        rows([3, 4]) + rows([20], days_after_end=8),            # 3 repeats; 20 is too late
        rows([5], days_after_end=6) + rows([1]),                 # 5 is late but within grace
    ]
    args = (spark, src, cal, table, late, ckpt)
    for b in batches[:2]:
        spark.createDataFrame(b, CAPTURE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run_capture_counts(*args, max_files_per_trigger=1)
    spark.createDataFrame(batches[2], CAPTURE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run_capture_counts(*args, max_files_per_trigger=1)
    run_capture_counts(*args, max_files_per_trigger=1)
    got = {r.surt_host_name: (r.fetch_200, r.fetch_gone) for r in read_capture_counts(spark, table).collect()}
    assert got == {"com,a": (5, 0), "com,b": (0, 1)}
    assert [r.capture_id for r in spark.read.parquet(late).collect()] == [20]
    all_rows = spark.createDataFrame([r for b in batches for r in b], CAPTURE_LOG_SCHEMA)
    batch_counts = fetch_counts(all_rows.where("capture_id != 20"))
    assert sorted(tuple(r) for r in batch_counts.collect()) == sorted(
        tuple(r) for r in read_capture_counts(spark, table).collect())


def test_table_keeps_one_row_per_host(spark, workdir):
    cal = spark.createDataFrame([("C1", END - dt.timedelta(days=12), END, END)], CRAWL_CALENDAR_SCHEMA)
    src, table, late = (os.path.join(workdir, x) for x in ("src", "table", "late"))
    for ids in ([1, 2], [3], [3]):
        spark.createDataFrame(rows(ids), CAPTURE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    # The second pass starts from nothing, as after a lost checkpoint, and replaces the rows of the first.
    for checkpoint, watermark in (("first", None), ("second", "30 days")):
        run_capture_counts(spark, src, cal, table, late, os.path.join(workdir, checkpoint), dedupe_watermark=watermark,
                           max_files_per_trigger=1)
        assert [(r.surt_host_name, r.fetch_200) for r in spark.read.parquet(table).collect()] == [("com,a", 3)]


def test_only_changed_crawls_are_written_again(spark, workdir):
    cal = spark.createDataFrame([(c, END - dt.timedelta(days=12), END, END) for c in ("C1", "C2")], CRAWL_CALENDAR_SCHEMA)
    src, table, late, state = (os.path.join(workdir, x) for x in ("src", "table", "late", "state"))
    files = []
    for crawl, ids in (("C1", [1, 2]), ("C2", [3]), ("C2", [4])):
        batch = [(i, crawl, *rest) for i, _, *rest in rows(ids)]
        spark.createDataFrame(batch, CAPTURE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        run_capture_counts(spark, src, cal, table, late, state)
        files.append({c: sorted(os.listdir(f"{table}/crawl={c}")) for c in ("C1", "C2") if os.path.isdir(f"{table}/crawl={c}")})
    assert files[0]["C1"] == files[1]["C1"] == files[2]["C1"] and files[1]["C2"] != files[2]["C2"]
    assert {(r.crawl, r.fetch_200) for r in read_capture_counts(spark, table).collect()} == {("C1", 2), ("C2", 2)}
