"""Changes across crawls: hosts appearing, vanishing or missing, redirect
spikes, crawl-budget and language summaries per TLD, and reconciling the
published index with counts rebuilt from raw captures.

Crawl order is name order.  The list of crawls is tiny (one row per
crawl), so numbering it is a window over that list alone, and it is
broadcast wherever it is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostscope.functions.keys import url_key
from hostscope.functions.metrics import is_robots_url, pct_half_up
from hostscope.operators.build import fetch_counts
from hostscope.operators.quality import dedupe_index
from hostscope.schema import CRAWL, KEY


def crawl_ordinals(idx: DataFrame) -> DataFrame:
    """``crawl, ord``: each distinct crawl numbered 0, 1, ... in name order."""
    crawls = idx.select(CRAWL).distinct()
    return F.broadcast(crawls.select(CRAWL, (F.row_number().over(Window.orderBy(CRAWL)) - 1).alias("ord")))


def host_churn(idx: DataFrame) -> DataFrame:
    """Hosts present (``fetch_200 > 0``) in exactly one of two consecutive crawls.

    Each present (crawl, host) is emitted for its own crawl and for the
    next one; one aggregation then sees both sides of every pair.
    """
    ords = crawl_ordinals(idx)
    present = idx.where(F.coalesce("fetch_200", F.lit(0)) > 0).select(CRAWL, KEY).distinct().join(ords, CRAWL)
    both = present.select(KEY, "ord", F.lit(1).alias("cur"), F.lit(0).alias("prev")).unionByName(
        present.select(KEY, (F.col("ord") + 1).alias("ord"), F.lit(0).alias("cur"), F.lit(1).alias("prev")))
    flags = both.groupBy(KEY, "ord").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    changed = flags.where((F.col("ord") > 0) & (F.col("cur") != F.col("prev")))
    # The inner join with the crawl list also drops the "next crawl" after the last one.
    return changed.join(ords, "ord").select(
        CRAWL, KEY, F.when(F.col("cur") == 1, F.lit("new")).otherwise(F.lit("gone")).alias("change"))


def host_history_gaps(idx: DataFrame) -> DataFrame:
    """(host, crawl) pairs with no row, strictly between a host's first and last crawl.

    Each host's present crawls are ordered by a window over that host's
    rows (at most one per crawl); the gap after each is filled with a
    sequence of crawl numbers.
    """
    ords = crawl_ordinals(idx)
    present = idx.select(KEY, CRAWL).distinct().join(ords, CRAWL)
    prev = F.lag("ord").over(Window.partitionBy(KEY).orderBy("ord"))
    gaps = present.withColumn("_prev", prev).where(F.col("ord") - F.col("_prev") > 1)
    missing = gaps.select(KEY, F.explode(F.sequence(F.col("_prev") + 1, F.col("ord") - 1)).alias("ord"))
    return missing.join(ords, "ord").select(KEY, CRAWL)


def redirect_spike_hosts(idx: DataFrame, min_cur: int = 20, factor: int = 3, slack: int = 10) -> DataFrame:
    """Hosts whose permanent redirects jump between a crawl and the one right before it:
    ``cur >= min_cur`` and ``cur >= factor * prev + slack``."""
    ords = crawl_ordinals(idx)
    rows = dedupe_index(idx, ["fetch_redirPerm"]).select(KEY, CRAWL, F.coalesce("fetch_redirPerm", F.lit(0)).cast("long").alias("r")) \
        .join(ords, CRAWL)
    w = Window.partitionBy(KEY).orderBy("ord")
    with_prev = rows.select("*", F.lag("ord").over(w).alias("_po"), F.lag("r").over(w).alias("_pr"))
    hits = with_prev.where((F.col("_po") == F.col("ord") - 1) & (F.col("r") >= min_cur)
                           & (F.col("r") >= F.col("_pr") * factor + slack))
    return hits.select(CRAWL, KEY, F.col("_pr").alias("prev_redir_perm"), F.col("r").alias("cur_redir_perm"))


def crawl_budget(idx: DataFrame, level: str) -> DataFrame:
    """Per crawl and ``level`` value: hosts, URL records, unfetched records, and hosts with most unfetched.

    ``level`` is an index column that groups hosts, such as the top-level
    domain or the registered domain.  The aggregation combines map-side, so
    a domain holding many hosts reaches the reducer as one partial row per
    task.
    """
    rows = dedupe_index(idx, [level, "nutch_numRecords", "nutch_unfetched"])
    out = rows.groupBy(CRAWL, level).agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("nutch_numRecords").cast("long")).alias("records"),
        F.sum(F.col("nutch_unfetched").cast("long")).alias("unfetched"),
        F.count_if(F.col("nutch_unfetched").cast("long") * 2 > F.col("nutch_numRecords")).alias("exhausted_hosts"),
    )
    return out.select(CRAWL, level, "hosts", "records", "unfetched", "exhausted_hosts",
                      pct_half_up(F.coalesce("unfetched", F.lit(0)), F.coalesce("records", F.lit(0)))
                      .alias("unfetched_pct"))


def crawl_budget_trend(idx: DataFrame) -> DataFrame:
    """Per crawl and TLD: how much of the crawl budget was left unfetched."""
    return crawl_budget(idx, "url_host_tld")


def crawl_budget_by_domain(idx: DataFrame) -> DataFrame:
    """Per crawl and registered domain: how much of the crawl budget was left unfetched."""
    return crawl_budget(idx, "url_host_registered_domain")


def tld_crawl_summary(idx: DataFrame) -> DataFrame:
    """Per crawl and TLD: hosts, crawled hosts, pages, non-English pages and their share."""
    rows = dedupe_index(idx, ["url_host_tld", "fetch_200", "fetch_200_lote"])
    out = rows.groupBy(CRAWL, "url_host_tld").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count_if(F.col("fetch_200") > 0).alias("crawled_hosts"),
        F.sum(F.col("fetch_200").cast("long")).alias("pages"),
        F.sum(F.col("fetch_200_lote").cast("long")).alias("lote"),
    )
    return out.select(CRAWL, "url_host_tld", "hosts", "crawled_hosts", "pages", "lote",
                      pct_half_up(F.coalesce("lote", F.lit(0)), F.coalesce("pages", F.lit(0))).alias("lote_pct"))


def index_capture_reconciliation(idx: DataFrame, captures: DataFrame) -> DataFrame:
    """(crawl, host) pairs where the published ``fetch_200`` differs from the raw captures'."""
    rebuilt = fetch_counts(captures).select(CRAWL, KEY, F.col("fetch_200").alias("rebuilt"))
    published = dedupe_index(idx, ["fetch_200"]).select(CRAWL, KEY, F.col("fetch_200").cast("long").alias("published"))
    j = published.join(rebuilt, [CRAWL, KEY], "full")
    p = F.coalesce("published", F.lit(0)).cast("long")
    r = F.coalesce("rebuilt", F.lit(0)).cast("long")
    return j.where(p != r).select(CRAWL, KEY, p.alias("published"), r.alias("rebuilt"), (r - p).alias("diff"))


def host_rank_movers(idx: DataFrame, k: int = 10) -> DataFrame:
    """Per crawl, the ``k`` hosts whose harmonic-centrality rank rose and fell most since the crawl before it.

    Ranks that are missing, outside 0 to 10, or of hosts outside the web
    graph (raw score 0) are left out, and so are hosts that did not move.
    """
    ranked = (dedupe_index(idx, ["hcrank10", "hcrank"])
              .where(F.col("hcrank10").between(0, 10) & ~F.isnan("hcrank10") & (F.coalesce("hcrank", F.lit(1.0)) != 0))
              .join(crawl_ordinals(idx), CRAWL))
    before = ranked.select(KEY, (F.col("ord") + 1).alias("ord"), F.col("hcrank10").alias("prev_hcrank10"))
    moved = (ranked.join(before, [KEY, "ord"]).withColumn("change", F.round(F.col("hcrank10") - F.col("prev_hcrank10"), 3))
             .where("change <> 0").withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down")))
    order = Window.partitionBy(CRAWL, "direction").orderBy(F.desc(F.abs("change")), KEY)
    return (moved.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select(CRAWL, "direction", "position", KEY, "prev_hcrank10", "hcrank10", "change"))


def robots_blocked_hosts(attempts: DataFrame, captures: DataFrame, calendar: DataFrame, min_crawls: int = 2) -> DataFrame:
    """Runs of ``min_crawls`` or more consecutive crawls in which a host blocked the crawler.

    A host blocks a crawl when its robots.txt was answered only with server
    errors and none of its pages were captured.  Attempts without a response
    are counted but decide nothing.
    """
    status = F.col("status")
    failed = status.between(500, 599)
    tried = (attempts.select("attempt_id", CRAWL, url_key("url").alias(KEY), "status").distinct()
             .groupBy(CRAWL, KEY).agg(
                 F.count_if(failed).alias("server_errors"), F.count_if(status.isNull()).alias("no_response"),
                 F.count_if(status.isNotNull() & ~failed).alias("_answered")))
    # Distinct before the join, so a host with very many pages reaches it as one row.
    crawled = captures.where(~is_robots_url("url")).select(CRAWL, url_key("url").alias(KEY)).distinct()
    blocked = (tried.where("server_errors > 0 AND _answered = 0").join(crawled, [CRAWL, KEY], "left_anti")
               .join(crawl_ordinals(calendar), CRAWL))
    # Within a run, the crawl number and the row number rise together.
    run = F.col("ord") - F.row_number().over(Window.partitionBy(KEY).orderBy("ord"))
    runs = blocked.withColumn("_run", run).groupBy(KEY, "_run").agg(
        F.min(CRAWL).alias("first_crawl"), F.max(CRAWL).alias("last_crawl"), F.count(F.lit(1)).alias("crawls"),
        F.sum("server_errors").alias("server_errors"), F.sum("no_response").alias("no_response"))
    return runs.where(F.col("crawls") >= min_crawls).drop("_run")
