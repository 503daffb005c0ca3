"""Data checks: contract breaches of the index, resolving its repeated rows,
and quarantining bad capture records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostscope.functions.keys import key_tld, url_key
from hostscope.functions.metrics import pct_half_up
from hostscope.operators.build import CAPTURE_COLUMNS, ROBOTS_COLUMNS, with_registered_domain
from hostscope.schema import CRAWL, INDEX_COLUMN_NAMES, KEY, PCT_COLUMNS, RANK10_COLUMNS


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def breach_flags(idx: DataFrame) -> DataFrame:
    """Add one boolean per row-level breach: nulls, percentages, ranks, TLD."""
    null_row = _any([F.col(c).isNull() for c in INDEX_COLUMN_NAMES])
    pct_bad = _any([F.coalesce(~F.col(c).between(0, 100), F.lit(False)) for c in PCT_COLUMNS])
    rank_bad = _any([F.coalesce(~F.col(c).between(0, 10), F.lit(False)) for c in RANK10_COLUMNS])
    tld_bad = F.coalesce(F.col("url_host_tld") != key_tld(F.col(KEY)), F.lit(False))
    return idx.select(
        "*",
        null_row.alias("_null_row"), pct_bad.alias("_pct_bad"),
        rank_bad.alias("_rank_bad"), tld_bad.alias("_tld_bad"),
    )


def validate_index(idx: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Per crawl: duplicated keys, rows with nulls, percentages outside 0-100,
    0-10 ranks outside their range, and TLDs that disagree with the key.

    Two aggregations: per (crawl, key), then per crawl; the second sees one
    row per host.  With ``quarantine_path``, offending rows are written
    there as Parquet, partitioned by crawl.
    """
    flagged = breach_flags(idx)
    per_key = flagged.groupBy(CRAWL, KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_null_row").alias("_nulls"),
        F.count_if("_pct_bad").alias("_pct"),
        F.count_if("_rank_bad").alias("_rank"),
        F.count_if("_tld_bad").alias("_tld"),
    )
    report = per_key.groupBy(CRAWL).agg(
        F.count_if(F.col("_n") > 1).alias("dup_keys"),
        F.sum("_nulls").alias("null_rows"),
        F.sum("_pct").alias("pct_out_of_range"),
        F.sum("_rank").alias("rank_out_of_range"),
        F.sum("_tld").alias("tld_mismatch"),
    ).orderBy(CRAWL)
    if quarantine_path is not None:
        dups = per_key.where(F.col("_n") > 1).select(CRAWL, KEY, F.lit(True).alias("_dup"))
        bad = (
            flagged.join(dups, [CRAWL, KEY], "left")
            .where(F.col("_null_row") | F.col("_pct_bad") | F.col("_rank_bad") | F.col("_tld_bad")
                   | F.coalesce(F.col("_dup"), F.lit(False)))
            .withColumn("reason", F.concat_ws(",",
                F.when(F.col("_dup"), F.lit("dup_key")), F.when(F.col("_null_row"), F.lit("null")),
                F.when(F.col("_pct_bad"), F.lit("pct")), F.when(F.col("_rank_bad"), F.lit("rank")),
                F.when(F.col("_tld_bad"), F.lit("tld"))))
            .drop("_dup", "_null_row", "_pct_bad", "_rank_bad", "_tld_bad")
        )
        bad.write.mode("overwrite").partitionBy(CRAWL).parquet(quarantine_path)
    return report


def breach_total(report: DataFrame) -> int:
    """Sum of every breach count of a ``validate_index`` report."""
    row = report.agg(*[F.sum(c).alias(c) for c in
                       ("dup_keys", "null_rows", "pct_out_of_range", "rank_out_of_range", "tld_mismatch")]).first()
    return sum(int(v or 0) for v in row)


def dedupe_index(idx: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (crawl, host): the row with fewest nulls, then most pages,
    then most URL records; any remaining tie picks one of the equal rows.

    A single ``max`` over a struct whose leading fields are the preference
    order, so it aggregates map-side with no per-host sort.  Only ``columns``
    (by default all) are carried through the shuffle.
    """
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in INDEX_COLUMN_NAMES])
    wanted = [c for c in INDEX_COLUMN_NAMES if c in (CRAWL, KEY) or columns is None or c in columns]
    pick = F.max(F.struct(
        (-nulls).alias("_nn"), F.col("fetch_200").alias("_f"), F.col("nutch_numRecords").alias("_n"),
        *[F.col(c) for c in wanted if c not in (CRAWL, KEY)],
    )).alias("_best")
    best = idx.groupBy(CRAWL, KEY).agg(pick)
    return best.select(*[F.col(c) if c in (CRAWL, KEY) else F.col(f"_best.{c}") for c in wanted])


def stored_share(count: Column, total: Column) -> Column:
    """``pct_half_up`` as a repair needs it: null when a count is null, and never beyond an integer."""
    share = F.floor((count.cast("double") * 200 + total) / F.when(total > 0, total.cast("double") * 2))
    bounded = F.greatest(F.least(share, F.lit(2**31 - 1)), F.lit(-2**31)).cast("int")
    return F.when(count.isNotNull() & total.isNotNull(), F.when(total > 0, bounded).otherwise(0))


def repair_index(idx: DataFrame, suffixes: DataFrame) -> DataFrame:
    """One repaired row per (crawl, host) with the ``reason`` it must be set aside for, or null.

    Repeated rows are resolved as in ``dedupe_index``; domains are derived
    again from the key and percentages from their counts.  A row that still
    has a null, a percentage outside 0-100 or a 0-10 rank outside its range
    cannot be repaired; ``reason`` names every such fault.
    """
    rows = with_registered_domain(dedupe_index(idx), suffixes).withColumn("url_host_tld", key_tld(F.col(KEY)))
    rows = rows.withColumns({c: stored_share(F.col(c.removesuffix("_pct")), F.col("fetch_200" if c.startswith("fetch") else "nutch_numRecords"))
                             for c in PCT_COLUMNS})
    reason = F.concat_ws(",", F.when(F.col("_null_row"), "null"), F.when(F.col("_pct_bad"), "pct"),
                         F.when(F.col("_rank_bad"), "rank"))
    return breach_flags(rows).select(*INDEX_COLUMN_NAMES, F.nullif(reason, F.lit("")).alias("reason"))


def upgrade_columns(idx: DataFrame) -> DataFrame:
    """The index columns of the next version: ``_avg`` for the mean size, and a percentage for every status count.

    A percentage is the count's share in the nine counts of its family, pages
    or robots.txt fetches; negative counts are taken as 0.
    """
    shares = {}
    for family in (CAPTURE_COLUMNS, ROBOTS_COLUMNS):
        counts = [F.greatest(F.col(c).cast("long"), F.lit(0)) for c in family]
        total = reduce(lambda a, b: a + b, counts)
        shares |= {f"{c}_pct": pct_half_up(n, total) for c, n in zip(family, counts)}
    return idx.withColumns(shares).withColumnRenamed("warc_record_length_av", "warc_record_length_avg")


def capture_reasons(captures: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct captures (by ``capture_id``) with the first rule each breaks, or null."""
    cal = calendar.select(CRAWL, "started_at", "ended_at", F.lit(True).alias("_known"))
    rows = captures.dropDuplicates(["capture_id"]).join(cal, CRAWL, "left")
    reason = (
        F.when(url_key("url") == "", F.lit("bad_url"))
        .when(F.col("_known").isNull(), F.lit("unknown_crawl"))
        .when(F.col("fetch_time") > F.col("ended_at"), F.lit("late"))
        .when(F.col("fetch_time") < F.col("started_at"), F.lit("early"))
        .when(F.col("status").isNull(), F.lit("no_status"))
        .when(~F.col("status").between(100, 599), F.lit("bad_status"))
        .when(F.col("record_length") < 0, F.lit("negative_length"))
    )
    return rows.withColumn("reason", reason).drop("started_at", "ended_at", "_known")


def quarantine_captures(captures: DataFrame, calendar: DataFrame, clean: str, quarantine: str) -> dict[str, int]:
    """Write clean rows to ``clean`` and bad rows to ``quarantine``, one folder per reason.

    Returns the number of bad captures by reason.
    """
    tagged = capture_reasons(captures, calendar).persist()
    try:
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean)
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").partitionBy("reason").parquet(quarantine)
        return {r.reason: r["count"] for r in tagged.where("reason is not null").groupBy("reason").count().collect()}
    finally:
        tagged.unpersist()
