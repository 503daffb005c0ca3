"""Pages fetched without a recent answer to a robots.txt request, found while both logs stream in.

Two streaming queries join page captures with the crawler's robots.txt
attempts of the same host in the hours before:

* ``unchecked``: a left outer join with the answered attempts.  A capture
  without any comes out once no earlier attempt can arrive any more.
* ``failures``: an inner join with the attempts that got no answer.

Both append to a table of their own through the exactly-once file sink, and
keep their progress and state under a checkpoint folder, so they can be stopped
and started at will.  Repeated log rows are told apart when the tables are
read.  State is bounded: a row is forgotten when the watermarks of both logs
have passed its time window.

Page captures of a host are dealt over ``SPLITS`` groups and each of its few
robots.txt attempts goes to all of them, so no host is one task's work.

Time only moves on with new rows.  A log that has ended is therefore closed
with rows far in the future; captures after that would be late.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostscope.functions.keys import url_key
from hostscope.functions.metrics import is_robots_url
from hostscope.schema import CAPTURE_LOG_SCHEMA, CRAWL, KEY, ROBOTS_LOG_SCHEMA

SPLITS = 8
END = datetime(2200, 1, 1)
END_URL = "http://end-of-log.invalid/"
UNCHECKED = f"capture_id long, {CRAWL} string, {KEY} string, fetch_time timestamp"
FAILURES = "capture_id long, attempt_id long"


def close_logs(spark: SparkSession, captures_dir: str, attempts_dir: str) -> None:
    """End both logs: their last captures are judged, and nothing later is taken."""
    row = lambda schema, **values: tuple(values.get(f.name) for f in schema)
    ends = [row(CAPTURE_LOG_SCHEMA, capture_id=-1, url=END_URL, fetch_time=END)]
    spark.createDataFrame(ends, CAPTURE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(captures_dir)
    ends = [row(ROBOTS_LOG_SCHEMA, attempt_id=-1, url=END_URL, attempt_time=END, status=status) for status in (0, None)]
    spark.createDataFrame(ends, ROBOTS_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(attempts_dir)


def start_robots_checks(
    spark: SparkSession, captures_dir: str, attempts_dir: str, output_dir: str, checkpoint_dir: str,
    hours: int = 24, delay: str = "1 day", max_files_per_trigger: int = 1000, available_now: bool = True,
) -> list[StreamingQuery]:
    """Start both queries; ``delay`` is how much later than others a row of a log may arrive."""
    def stream(schema, path: str, time: str) -> DataFrame:
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
        return rows.withWatermark(time, delay)

    def joined(answered: bool, how: str) -> DataFrame:
        pages = stream(CAPTURE_LOG_SCHEMA, captures_dir, "fetch_time").where(~is_robots_url("url")).select(
            "capture_id", CRAWL, url_key("url").alias(KEY), "fetch_time", F.pmod(F.xxhash64("capture_id"), F.lit(SPLITS)).alias("split"))
        attempts = stream(ROBOTS_LOG_SCHEMA, attempts_dir, "attempt_time")
        attempts = attempts.where(F.col("status").isNotNull() if answered else F.col("status").isNull()).select(
            "attempt_id", url_key("url").alias("host"), "attempt_time", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPLITS - 1).cast("long"))).alias("part"))
        recent = (F.col("attempt_time") <= F.col("fetch_time")) & (F.col("attempt_time") >= F.col("fetch_time") - F.expr(f"INTERVAL {hours} HOURS"))
        return pages.join(attempts, (F.col(KEY) == F.col("host")) & (F.col("split") == F.col("part")) & recent, how)

    def start(rows: DataFrame, name: str) -> StreamingQuery:
        writer = (rows.writeStream.format("parquet").outputMode("append").option("path", f"{output_dir}/{name}")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    unchecked = joined(True, "left_outer").where("attempt_id is null").select("capture_id", CRAWL, KEY, "fetch_time")
    return [start(unchecked, "unchecked"), start(joined(False, "inner").select("capture_id", "attempt_id"), "failures")]


def run_robots_checks(*args, **kwargs) -> None:
    """Run both queries until the files present now are consumed."""
    for query in start_robots_checks(*args, available_now=True, **kwargs):
        query.awaitTermination()


def read_unchecked(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every unchecked page capture so far, with the attempts in its window, all of which failed."""
    failed = (spark.read.schema(FAILURES).parquet(f"{output_dir}/failures").distinct()
              .groupBy("capture_id").agg(F.count("*").alias("failed_attempts")))
    pages = spark.read.schema(UNCHECKED).parquet(f"{output_dir}/unchecked").distinct()
    return pages.join(failed, "capture_id", "left").select(
        "capture_id", CRAWL, KEY, "fetch_time", F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"))
