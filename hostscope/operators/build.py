"""Building the per-host, per-crawl index from raw inputs.

Three raw inputs feed it: the capture log (one row per HTTP response), the
crawler's URL database (one row per known URL) and host-graph scores.  Each
is reduced to one row per (crawl, host) on its own, the three are merged by
a single union and aggregation, and the suffix table then adds each host's
registered domain.

Scale notes:

* Repeated capture rows share a ``capture_id`` and are whole copies; they
  are removed by ``without_copies``, a hash aggregate shuffled on the
  capture id, which spreads evenly even when one host holds a third of all
  captures.  The per-host aggregation that follows combines
  map-side first, so a hot host reaches the reducer as one partial row per
  map task.
* The exact median is Spark's ``percentile`` aggregate, whose buffer is a
  histogram of distinct values, so a hot host costs memory in proportion to
  its distinct record sizes, not its captures.
* Per-crawl rank bounds are an aggregate with one row per crawl; that is
  the only side broadcast in the rank rescaling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostscope.functions.keys import (
    key_labels_suffix, key_tld, reversed_host_to_key, url_key,
)
from hostscope.functions.metrics import (
    bucket_counts, is_robots_url, pct_half_up, primary_language, round_half_up_int,
    status_bucket,
)
from hostscope.schema import CRAWL, CRAWLER_STATES, INDEX_COLUMNS, KEY

CAPTURE_COLUMNS = (
    "fetch_200", "fetch_redirPerm", "fetch_redirTemp", "fetch_notModified", "fetch_3xx",
    "fetch_gone", "fetch_4xx", "fetch_5xx", "fetch_other",
)
ROBOTS_COLUMNS = tuple(c.replace("fetch_", "robots_") for c in CAPTURE_COLUMNS)
NUTCH_COUNT_COLUMNS = (
    "nutch_numRecords", "nutch_fetched", "nutch_unfetched", "nutch_gone",
    "nutch_redirTemp", "nutch_redirPerm", "nutch_notModified",
)
NUTCH_PCT_COLUMNS = tuple(f"{c}_pct" for c in NUTCH_COUNT_COLUMNS[1:])
RANK_VALUE_COLUMNS = ("hcrank", "prank", "hcrank10", "prank10")


def distinct_rows(rows: DataFrame, id_col: str) -> DataFrame:
    """Distinct rows of a log in which few rows repeat; equal rows share ``id_col``.

    Such rows barely combine before a shuffle, so a task holds all that it
    reads.  They are dealt over a fixed number of partitions: adaptive
    execution would merge these by their compressed size, which says little of
    the memory that the rows take.
    """
    n_part = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_part, id_col).distinct()


def without_copies(rows: DataFrame) -> DataFrame:
    """Drop repeated captures from rows projected out of the capture log.

    Capture-log rows that share a ``capture_id`` are whole copies, so rows
    projected from them (the id plus values computed from the same row) are
    equal as well, and ``distinct()`` removes exactly the copies.  It plans
    as a hash aggregate; keeping one row per ``capture_id`` with
    ``dropDuplicates`` would carry the string columns through ``first()``,
    which Spark runs as a sort-based aggregate.
    """
    return distinct_rows(rows, "capture_id")


def keyed_captures(captures: DataFrame) -> DataFrame:
    """Distinct captures (by ``capture_id``) with host key, robots flag and status bucket.

    The key and flags are computed before the de-duplicating shuffle so the
    shuffle carries short columns instead of whole URLs.
    """
    return (
        captures.select(
            "capture_id", CRAWL,
            url_key("url").alias(KEY),
            is_robots_url("url").alias("is_robots"),
            "status",
            status_bucket("status").alias("bucket"),
            primary_language("content_languages").alias("lang"),
            "record_length",
        )
        .transform(without_copies)
    )


def _capture_aggs(is_capture: Column) -> list[Column]:
    """Aggregates of capture rows (those where ``is_capture`` holds) per (crawl, host)."""
    page = is_capture & ~F.col("is_robots")
    robots = is_capture & F.col("is_robots")
    ok_page = page & (F.col("status") == 200)
    lote = ok_page & F.col("lang").isNotNull() & (F.col("lang") != "eng")
    ok_length = F.when(ok_page, F.col("record_length"))
    return [
        *bucket_counts(F.col("bucket"), "fetch", page),
        *bucket_counts(F.col("bucket"), "robots", robots),
        F.count_if(lote).alias("fetch_200_lote"),
        F.avg(ok_length).alias("_av_raw"),
        F.median(ok_length).alias("_median_raw"),
        F.count_if(page).alias("pages"),
        F.count_if(robots).alias("robots"),
    ]


def capture_host_stats(captures: DataFrame) -> DataFrame:
    """One row per (crawl, host) with any capture: every capture-derived index column.

    Columns: the nine ``fetch_*`` and nine ``robots_*`` bucket counts,
    ``fetch_200_lote``, the mean and median status-200 record size (raw
    doubles, ``_av_raw`` / ``_median_raw``), ``pages`` and ``robots``.
    Callers select what they need; Spark prunes the rest of the aggregate.
    """
    return keyed_captures(captures).groupBy(CRAWL, KEY).agg(*_capture_aggs(F.lit(True)))


def fetch_counts(captures: DataFrame) -> DataFrame:
    """Page captures of each host per crawl in the nine status buckets."""
    return capture_host_stats(captures).where("pages > 0").select(CRAWL, KEY, *CAPTURE_COLUMNS)


def robots_counts(captures: DataFrame) -> DataFrame:
    """robots.txt fetches of each host per crawl in the nine status buckets."""
    return capture_host_stats(captures).where("robots > 0").select(CRAWL, KEY, *ROBOTS_COLUMNS)


def lote_counts(captures: DataFrame) -> DataFrame:
    """Status-200 pages, those not primarily in English, and their share."""
    return (
        capture_host_stats(captures).where("pages > 0")
        .select(CRAWL, KEY, "fetch_200", "fetch_200_lote",
                pct_half_up(F.col("fetch_200_lote"), F.col("fetch_200")).alias("fetch_200_lote_pct"))
    )


def record_sizes(captures: DataFrame) -> DataFrame:
    """Mean and median record size of status-200 pages, rounded half up; 0 with none."""
    return (
        capture_host_stats(captures).where("pages > 0")
        .select(CRAWL, KEY, *_size_columns())
    )


def _size_columns() -> list[Column]:
    return [
        F.coalesce(round_half_up_int(F.col("_av_raw")), F.lit(0)).alias("warc_record_length_av"),
        F.coalesce(round_half_up_int(F.col("_median_raw")), F.lit(0)).alias("warc_record_length_median"),
    ]


def crawler_counts(url_states: DataFrame) -> DataFrame:
    """URL records of each host per crawl by crawler state, with total and percentages.

    Rows repeated whole count once.  States outside the six named ones count
    only in ``nutch_numRecords``.
    """
    counts = _url_state_rows(url_states).groupBy(CRAWL, KEY).agg(*_crawler_aggs(F.lit(True)))
    return counts.select(CRAWL, KEY, *NUTCH_COUNT_COLUMNS, *_crawler_pcts())


def _url_state_rows(url_states: DataFrame) -> DataFrame:
    """Distinct URL records (rows repeated whole count once), keyed."""
    return distinct_rows(url_states, "url").select(CRAWL, url_key("url").alias(KEY), "state")


def _crawler_aggs(is_state: Column) -> list[Column]:
    return [
        F.count_if(is_state).alias("nutch_numRecords"),
        *[F.count_if(is_state & (F.col("state") == s)).alias(f"nutch_{c}") for s, c in CRAWLER_STATES.items()],
    ]


def _crawler_pcts() -> list[Column]:
    total = F.col("nutch_numRecords")
    return [pct_half_up(F.col(c[:-4]), total).alias(c) for c in NUTCH_PCT_COLUMNS]


def rank10(graph_ranks: DataFrame) -> DataFrame:
    """Graph scores keyed like the index and rescaled to 0-10 within each crawl.

    ``hcrank10`` is linear between the crawl's lowest and highest harmonic
    centrality; ``prank10`` is linear in ``log10`` between the crawl's lowest
    and highest positive PageRank.  Both round half up to three decimals and
    are 0 for a flat range; ``prank10`` is 0 for a score of 0 or less.
    """
    g = graph_ranks.select(
        CRAWL,
        reversed_host_to_key("host_rev").alias(KEY),
        F.col("hc_val").alias("hcrank"),
        F.col("pr_val").alias("prank"),
    )
    log_pr = F.when(F.col("prank") > 0, F.log10("prank"))
    # One row per crawl: the only broadcast side here.
    bounds = g.groupBy(CRAWL).agg(
        F.min("hcrank").alias("_hmin"), F.max("hcrank").alias("_hmax"),
        F.min(log_pr).alias("_pmin"), F.max(log_pr).alias("_pmax"),
    )
    j = g.join(F.broadcast(bounds), CRAWL)
    h_range = F.col("_hmax") - F.col("_hmin")
    p_range = F.col("_pmax") - F.col("_pmin")
    hc10 = F.when(h_range > 0, F.round(F.lit(10.0) * (F.col("hcrank") - F.col("_hmin")) / h_range, 3))
    pr10 = F.when((F.col("prank") > 0) & (p_range > 0),
                  F.round(F.lit(10.0) * (log_pr - F.col("_pmin")) / p_range, 3))
    return j.select(
        CRAWL, KEY, "hcrank", "prank",
        F.coalesce(hc10, F.lit(0.0)).alias("hcrank10"),
        F.coalesce(pr10, F.lit(0.0)).alias("prank10"),
    )


def with_registered_domain(df: DataFrame, suffixes: DataFrame,
                           out: str = "url_host_registered_domain") -> DataFrame:
    """Add the registered domain of ``df``'s host key from a public-suffix table.

    The longest suffix (any section) equal to the host's trailing whole
    labels, plus one more label; a host that is itself a suffix is its own
    registered domain; with no match, the last two labels.

    Each distinct suffix length is one equi-join on the host's last-n-labels
    string.  A suffix list is small enough for Spark to broadcast, so rows
    stream through without a shuffle.
    """
    sfx = suffixes.select(F.col("suffix").alias("_sfx")).distinct()
    sfx = sfx.withColumn("_sfx_len", F.size(F.split("_sfx", r"\.")))
    # Distinct label counts of the suffix list: a handful of small integers.
    lengths = sorted(r[0] for r in sfx.select("_sfx_len").distinct().collect())
    labels = F.size(F.split(F.col(KEY), ","))
    hits = []
    for n in lengths:
        side = sfx.where(F.col("_sfx_len") == n).select(F.col("_sfx").alias(f"_sfx{n}"), F.lit(n).alias(f"_hit{n}"))
        df = df.join(side, key_labels_suffix(F.col(KEY), n) == F.col(f"_sfx{n}"), "left")
        hits.append(F.when(labels >= n, F.col(f"_hit{n}")))
        df = df.drop(f"_sfx{n}")
    matched = F.greatest(*hits) if len(hits) > 1 else (hits[0] if hits else F.lit(None))
    reg_len = F.when(matched.isNull(), F.least(labels, F.lit(2))).otherwise(F.least(matched + 1, labels))
    registered = F.array_join(F.reverse(F.slice(F.split(F.col(KEY), ","), 1, reg_len)), ".")
    df = df.withColumn(out, registered)
    return df.drop(*[f"_hit{n}" for n in lengths])


def host_domains(keys: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Each distinct host key with its top-level and registered domain."""
    hosts = keys.select(KEY).distinct()
    return with_registered_domain(hosts, suffixes).select(
        KEY, key_tld(F.col(KEY)).alias("url_host_tld"), "url_host_registered_domain")


def build_index(captures: DataFrame, url_states: DataFrame, graph_ranks: DataFrame,
                suffixes: DataFrame) -> DataFrame:
    """The 43-column index: one row per (crawl, host) seen in any input.

    Distinct captures, distinct URL records and rescaled graph scores are
    unioned as rows tagged by source and reduced by a single aggregation
    on (crawl, host), so all three inputs share one shuffle, after map-side
    combining, instead of one aggregation each plus a merge.  Missing
    counts, sizes, percentages and ranks become 0.
    """
    cap = keyed_captures(captures).select(
        CRAWL, KEY, F.lit("c").alias("_src"), "is_robots", "status", "bucket", "lang", "record_length")
    nut = _url_state_rows(url_states).select(CRAWL, KEY, F.lit("n").alias("_src"), "state")
    rk = rank10(graph_ranks).select(CRAWL, KEY, F.lit("r").alias("_src"), *RANK_VALUE_COLUMNS)
    parts = [cap, nut, rk]
    cols = list(dict.fromkeys(c for p in parts for c in p.columns))
    aligned = [p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols]) for p in parts]
    src = F.col("_src")
    merged = reduce(DataFrame.unionByName, aligned).groupBy(CRAWL, KEY).agg(
        *_capture_aggs(src == "c"),
        *_crawler_aggs(src == "n"),
        *[F.max(c).alias(c) for c in RANK_VALUE_COLUMNS],
    ).select("*", *_crawler_pcts())

    lote_pct = F.when(F.col("pages") > 0, pct_half_up(F.col("fetch_200_lote"), F.col("fetch_200")))
    derived = {
        "url_host_tld": key_tld(F.col(KEY)),
        "fetch_200_lote_pct": lote_pct,
        "warc_record_length_av": round_half_up_int(F.col("_av_raw")),
        "warc_record_length_median": round_half_up_int(F.col("_median_raw")),
    }
    with_domain = with_registered_domain(merged, suffixes)
    out = []
    for name, dtype in INDEX_COLUMNS:
        if name in (CRAWL, KEY, "url_host_registered_domain"):
            out.append(F.col(name))
            continue
        expr = derived.get(name, F.col(name))
        if name != "url_host_tld":
            expr = F.coalesce(expr, F.lit(0))
        out.append(expr.cast(dtype).alias(name))
    return with_domain.select(*out)
