"""Per-host page-capture status counts, maintained as capture files stream in.

Two streaming queries share one file source:

* ``counts``: keeps captures fetched no later than their crawl's end plus
  a grace period, drops repeated ``capture_id``s, and keeps the nine
  status-bucket counts per (crawl, host) in Spark's state store.  The
  result table holds one current row per crawl and host.  Every micro-batch
  writes the crawls it changed again from the state, so a batch replayed
  after a failure also mends a table left half-written.  Writing costs the
  size of those crawls and reading the state that of all, so let a batch
  take many files (``max_files_per_trigger``).
* ``late``: captures past the grace period, written unchanged to a side
  folder by the exactly-once file sink.

Both queries keep their progress and state under a checkpoint folder, so
stopping and restarting them any number of times neither loses nor
double-counts a record.

De-duplication is exact by default: the state store remembers every
counted ``capture_id``, whatever order files arrive in (use the RocksDB
state store provider when that set is large).  With ``dedupe_watermark``
the remembered ids expire instead: a watermark on the crawl's counting
deadline lets the state of a crawl go once crawls ending that much later
have been seen, which bounds state but drops records of a crawl that
arrive after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostscope.functions.keys import url_key
from hostscope.functions.metrics import bucket_counts, is_robots_url, status_bucket
from hostscope.schema import CAPTURE_LOG_SCHEMA, CRAWL, KEY
from hostscope.operators.build import CAPTURE_COLUMNS

# When a host's counts last changed; kept in the state only.
CHANGED = "_changed_at"


def _source(spark: SparkSession, source_dir: str, calendar: DataFrame, grace: str,
            max_files_per_trigger: int) -> DataFrame:
    stream = (spark.readStream.schema(CAPTURE_LOG_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    cal = calendar.select(CRAWL, (F.col("ended_at") + F.expr(f"INTERVAL {grace}")).alias("_deadline"))
    return stream.join(cal, CRAWL, "left")


def _counted(df: DataFrame) -> F.Column:
    return F.col("_deadline").isNotNull() & (F.col("fetch_time") <= F.col("_deadline"))


def start_capture_counts(
    spark: SparkSession, source_dir: str, calendar: DataFrame, table_path: str, late_path: str,
    checkpoint_dir: str, grace: str = "7 days", dedupe_watermark: str | None = None,
    max_files_per_trigger: int = 1000, available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the counting and late-record queries; returns both handles."""
    src = _source(spark, source_dir, calendar, grace, max_files_per_trigger)
    kept = src.where(_counted(src))
    if dedupe_watermark is None:
        kept = kept.dropDuplicates(["capture_id"])
    else:
        kept = kept.withWatermark("_deadline", dedupe_watermark).dropDuplicatesWithinWatermark(["capture_id"])
    counted = (
        kept.where(~is_robots_url("url"))
        .select(CRAWL, url_key("url").alias(KEY), status_bucket("status").alias("bucket"), F.current_timestamp().alias(CHANGED))
        .groupBy(CRAWL, KEY)
        .agg(*bucket_counts(F.col("bucket"), "fetch"), F.max(CHANGED).alias(CHANGED))
    )

    def write_table(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        # The time is one and the same for a whole batch, also when it is replayed.
        crawls = batch.groupBy(CRAWL).agg(F.max(CHANGED).alias("at")).collect()
        latest = max((r["at"] for r in crawls), default=None)
        changed = batch.where(F.col(CRAWL).isin([r[CRAWL] for r in crawls if r["at"] == latest])).drop(CHANGED)
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(CRAWL).parquet(table_path))
        batch.unpersist()

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    counts_q = trig(
        counted.writeStream.outputMode("complete").foreachBatch(write_table)
        .option("checkpointLocation", f"{checkpoint_dir}/counts")
    ).start()
    late = src.where(~_counted(src)).drop("_deadline")
    late_q = trig(
        late.writeStream.format("parquet").option("path", late_path)
        .option("checkpointLocation", f"{checkpoint_dir}/late")
    ).start()
    return [counts_q, late_q]


def run_capture_counts(*args, **kwargs) -> None:
    """Run both queries until the files present now are consumed."""
    for q in start_capture_counts(*args, available_now=True, **kwargs):
        q.awaitTermination()


def read_capture_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current counts, one row per crawl and host."""
    schema = ", ".join(f"{c} bigint" for c in CAPTURE_COLUMNS)
    return spark.read.schema(f"{KEY} string, {schema}, {CRAWL} string").parquet(table_path).select(CRAWL, KEY, *CAPTURE_COLUMNS)
