"""An index that takes in captures which arrive after their crawl was closed.

The counts of an index row add up, so late captures only need to be counted
themselves.  Medians and means don't, so the record sizes of every host are
kept beside the index, counted by size.  With those, a merge reads the late
captures and the crawls that they belong to, but no capture counted before.

Every merge writes the crawls it changes as a new generation, checks them, and
then lists them in ``published``.  Readers take the latest listed generation of
each crawl.  A merge that fails leaves the old one in place; run again, it
starts anew.  The ids of merged captures are kept, so merging a capture twice
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.functions.metrics import bucket_counts, pct_half_up, round_half_up_int
from hostscope.operators import quality
from hostscope.operators.build import (
    CAPTURE_COLUMNS, ROBOTS_COLUMNS, build_index, keyed_captures, with_registered_domain,
)
from hostscope.functions.keys import key_tld
from hostscope.schema import CRAWL, INDEX_COLUMN_NAMES, INDEX_COLUMNS, INDEX_SCHEMA, KEY
from hostscope.session import checkpoint_root
from hostscope.sources.sinks import write_index

COUNTS = (*CAPTURE_COLUMNS, *ROBOTS_COLUMNS, "fetch_200_lote")
SIZES = f"{KEY} string, record_length long, records long, {CRAWL} string"
MERGED = f"{KEY} string, capture_id long, {CRAWL} string"


class MergeableIndex:
    """The index at ``root`` with what it needs to take in more captures."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def create(self, captures: DataFrame, url_states: DataFrame, graph_ranks: DataFrame, suffixes: DataFrame) -> None:
        """Build the first generation from raw inputs."""
        checkpoint_root(self.spark)
        idx = build_index(captures, url_states, graph_ranks, suffixes).checkpoint()
        self._publish(idx, record_counts(keyed_captures(captures)), None)

    def merge(self, captures: DataFrame, suffixes: DataFrame) -> None:
        """Count captures that are in neither the index nor an earlier merge."""
        checkpoint_root(self.spark)
        late = keyed_captures(captures).join(self.merged().select("capture_id"), "capture_id", "left_anti").checkpoint()
        crawls = [r[0] for r in late.select(CRAWL).distinct().collect()]
        if not crawls:
            return
        hosts = late.select(CRAWL, KEY).distinct()
        old_sizes = self.sizes().where(F.col(CRAWL).isin(crawls))
        sizes = old_sizes.unionByName(record_counts(late)).groupBy(CRAWL, KEY, "record_length").agg(F.sum("records").alias("records")).checkpoint()
        idx = self.index().where(F.col(CRAWL).isin(crawls))
        changed = updated_rows(idx, late, sizes.join(hosts, [CRAWL, KEY], "left_semi"), suffixes)
        rows = idx.join(hosts, [CRAWL, KEY], "left_anti").unionByName(changed)
        self._publish(rows.checkpoint(), sizes, late.select(CRAWL, KEY, "capture_id"))

    def index(self) -> DataFrame:
        return self._latest("index", INDEX_SCHEMA.simpleString()[7:-1].replace(":", " ")).select(*INDEX_COLUMN_NAMES)

    def sizes(self) -> DataFrame:
        """How many status-200 pages of each host have a record of each size."""
        return self._latest("sizes", SIZES)

    def merged(self) -> DataFrame:
        """The captures that merges have added."""
        generations = [r.generation for r in self._published().select("generation").distinct().collect()]
        return self._read("merged", MERGED).where(F.col("generation").isin(generations)).drop("generation")

    def _published(self) -> DataFrame:
        return self._read("published", f"{CRAWL} string, generation string", partitioned=False)

    def _read(self, table: str, columns: str, partitioned: bool = True) -> DataFrame:
        # The empty write makes a table that can be read before it has rows.
        schema = f"{columns}, generation string" if partitioned else columns
        path = f"{self.root}/{table}"
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def _latest(self, table: str, columns: str) -> DataFrame:
        # One row per crawl.
        latest = self._published().groupBy(CRAWL).agg(F.max("generation").alias("generation")).collect()
        chosen = F.concat_ws("/", "generation", CRAWL).isin([f"{r.generation}/{r[CRAWL]}" for r in latest])
        return self._read(table, columns).where(chosen).drop("generation")

    def _publish(self, idx: DataFrame, sizes: DataFrame, merged: DataFrame | None) -> None:
        report = quality.validate_index(idx)
        if bad := quality.breach_total(report):
            raise ValueError(f"merged index breaks its contract in {bad} places: {report.collect()}")
        count = self._published().select("generation").distinct().count()
        generation = f"{count:09d}-{uuid.uuid4().hex[:8]}"
        write_index(idx, f"{self.root}/index/generation={generation}")
        for name, rows in (("sizes", sizes), ("merged", merged)):
            if rows is not None:
                rows.write.partitionBy(CRAWL).parquet(f"{self.root}/{name}/generation={generation}")
        published = idx.select(CRAWL).distinct().withColumn("generation", F.lit(generation))
        published.coalesce(1).write.mode("append").parquet(f"{self.root}/published")


def record_counts(keyed: DataFrame) -> DataFrame:
    """Status-200 pages of ``keyed_captures`` per crawl, host and record size."""
    return (keyed.where((F.col("status") == 200) & ~F.col("is_robots")).groupBy(CRAWL, KEY, "record_length")
            .agg(F.count("*").alias("records")))


def updated_rows(idx: DataFrame, late: DataFrame, sizes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The index rows of the hosts of ``late``, its captures counted; hosts new to the index get a row."""
    page = ~F.col("is_robots")
    lote = page & (F.col("status") == 200) & F.col("lang").isNotNull() & (F.col("lang") != "eng")
    added = late.groupBy(CRAWL, KEY).agg(*bucket_counts(F.col("bucket"), "fetch", page), *bucket_counts(F.col("bucket"), "robots", ~page),
                                         F.count_if(lote).alias("fetch_200_lote"))
    added = added.select(CRAWL, KEY, *[F.col(c).alias(f"_{c}") for c in COUNTS])
    size = sizes.groupBy(CRAWL, KEY).agg(
        round_half_up_int(F.sum(F.col("record_length") * F.col("records")) / F.sum("records")).alias("warc_record_length_av"),
        round_half_up_int(F.percentile("record_length", F.lit(0.5), F.col("records"))).alias("warc_record_length_median"))
    replaced = ("warc_record_length_av", "warc_record_length_median", "url_host_registered_domain", "url_host_tld")
    rows = added.join(idx.drop(*replaced), [CRAWL, KEY], "left").join(size, [CRAWL, KEY], "left")
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0)) + F.col(f"_{c}") for c in COUNTS})
    rows = rows.withColumn("fetch_200_lote_pct", pct_half_up(F.col("fetch_200_lote"), F.col("fetch_200"))).withColumn("url_host_tld", key_tld(KEY))
    rows = with_registered_domain(rows, suffixes)
    texts = (CRAWL, KEY, "url_host_registered_domain", "url_host_tld")
    return rows.select(*[F.col(n) if n in texts else F.coalesce(F.col(n), F.lit(0)).cast(t).alias(n) for n, t in INDEX_COLUMNS])
