"""Lookups by host and by rank find their rows in few of the files."""

import glob
import gzip

from pyspark.sql import functions as F

from hostscope.sources.lookup_layout import find_host, highest_ranked, interleaved, write_for_lookups


def test_interleaved_bits(spark):
    row = spark.range(1).select(interleaved(F.lit(0b101), F.lit(0b011))).first()
    assert row[0] == 0b011011


def test_both_lookups_read_few_files(spark, workdir):
    rows = spark.range(60_000).select(
        F.concat(F.lit("com,h"), F.lpad((F.col("id") % 30_000).cast("string"), 5, "0")).alias("surt_host_name"),
        F.round(F.pmod(F.xxhash64("id"), F.lit(10_001)) / 1000, 1).alias("hcrank10"),
        F.when(F.col("id") < 30_000, "C1").otherwise("C2").alias("crawl"))
    write_for_lookups(rows, workdir, files_per_crawl=64)
    files = {f.removeprefix(f"{workdir}/") for f in glob.glob(f"{workdir}/rows/*/*.parquet")}
    lines = [line for f in glob.glob(f"{workdir}/manifest/*.gz") for line in gzip.open(f, "rt").read().splitlines()]
    assert len(files) >= 100 and len(lines) == len(files) and set(lines) == files

    host = find_host(spark, workdir, rows.schema, "com,h12345")
    assert sorted(map(tuple, host.collect())) == sorted(map(tuple, rows.where("surt_host_name = 'com,h12345'").collect()))
    top = highest_ranked(spark, workdir, rows.schema, "C2", 20)
    expected = rows.where("crawl = 'C2'").orderBy(F.desc("hcrank10"), "surt_host_name").limit(20)
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in expected.collect()]
    assert len(host.inputFiles()) < len(files) / 4 and len(top.inputFiles()) < len(files) / 2 / 3

    assert find_host(spark, workdir, rows.schema, "zz").count() == 0
    assert highest_ranked(spark, workdir, rows.schema, "C9", 3).count() == 0
