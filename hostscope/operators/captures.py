"""Analyses of the raw capture log beyond the index columns.

All of them key hosts and bucket statuses with the shared column
expressions.  Where a result depends on counting captures, repeated rows
(same ``capture_id``, whole copies) are removed first by ``without_copies``,
a hash aggregate whose shuffle includes ``capture_id`` and so stays even
under host skew; results that depend only on distinct
values or on existence skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from hostscope.functions.keys import key_tld, url_key, url_path
from hostscope.functions.metrics import has_language, is_robots_url, pct_half_up, primary_language
from hostscope.operators.build import without_copies
from hostscope.operators.selection import broadest_keys, covered_rows
from hostscope.schema import CRAWL, KEY

TRUNCATION_CAUSES = ("length", "time", "disconnect", "unspecified")


def ok_pages(captures: DataFrame, *extra: str) -> DataFrame:
    """Distinct status-200 page captures with host key and primary language."""
    return (
        captures.where((F.col("status") == 200) & ~is_robots_url("url"))
        .select("capture_id", CRAWL, url_key("url").alias(KEY),
                primary_language("content_languages").alias("lang"), *extra)
        .transform(without_copies)
    )


def tld_page_sums(captures: DataFrame, tld: str) -> DataFrame:
    """Per crawl: status-200 pages and non-English ones over all hosts of a TLD.

    The TLD test runs before de-duplication, so only that TLD's captures
    are shuffled.
    """
    key = url_key("url")
    rows = (
        captures.where(~is_robots_url("url") & key.startswith(f"{tld},"))
        .select("capture_id", CRAWL, "status", primary_language("content_languages").alias("lang"))
        .transform(without_copies)
    )
    ok = F.col("status") == 200
    return (
        rows.groupBy(CRAWL)
        .agg(F.count_if(ok).alias("sum_fetch_200"),
             F.count_if(ok & F.col("lang").isNotNull() & (F.col("lang") != "eng")).alias("sum_fetch_200_lote"))
        .orderBy(CRAWL)
    )


def truncation_counts(captures: DataFrame) -> DataFrame:
    """Truncated captures (pages and robots.txt) of each host per crawl, by cause."""
    rows = captures.select("capture_id", CRAWL, url_key("url").alias(KEY), "truncated") \
        .transform(without_copies)
    return rows.groupBy(CRAWL, KEY).agg(
        *[F.count_if(F.col("truncated") == c).alias(f"trunc_{c}") for c in TRUNCATION_CAUSES])


def robots_digest_summary(captures: DataFrame) -> DataFrame:
    """Distinct robots.txt bodies per host and crawl, and the digest when there is one.

    Counting distinct digests needs no de-duplication of captures; Spark
    aggregates (crawl, host, digest) first, so a hot host sends only its
    distinct digests to one task.
    """
    rows = captures.where(is_robots_url("url")).select(
        CRAWL, url_key("url").alias(KEY),
        F.when((F.col("status") == 200) & F.col("digest").isNotNull(), F.col("digest")).alias("d"))
    per_digest = rows.groupBy(CRAWL, KEY, "d").agg(F.lit(1).alias("_one"))
    out = per_digest.groupBy(CRAWL, KEY).agg(
        F.count("d").alias("robots_digest_count_distinct"), F.min("d").alias("_d"))
    return out.select(
        CRAWL, KEY, "robots_digest_count_distinct",
        F.when(F.col("robots_digest_count_distinct") == 1, F.col("_d")).alias("robots_digest"))


def canonical_url(url: F.Column) -> F.Column:
    """Host key plus path and query as written; scheme, port and fragment ignored."""
    return F.concat(url_key(url), F.lit(")"), url_path(url))


def redirect_targets(captures: DataFrame) -> DataFrame:
    """Redirects of each host per crawl by target: same URL, same host, or elsewhere."""
    rows = (
        captures.where(~is_robots_url("url") & F.col("status").between(300, 399)
                       & (F.col("status") != 304) & F.col("redirect_url").isNotNull())
        .select("capture_id", CRAWL, url_key("url").alias(KEY),
                canonical_url(F.col("url")).alias("_src"),
                canonical_url(F.col("redirect_url")).alias("_dst"),
                url_key("redirect_url").alias("_dst_key"))
        .transform(without_copies)
    )
    same_url = F.col("_src") == F.col("_dst")
    same_host = ~same_url & (F.col("_dst_key") == F.col(KEY))
    return rows.groupBy(CRAWL, KEY).agg(
        F.count_if(same_url).alias("redirect_same_url"),
        F.count_if(same_host).alias("redirect_same_host"),
        F.count_if(~same_url & ~same_host).alias("redirect_other"),
    )


def redirect_next_hosts(captures: DataFrame) -> DataFrame:
    """Hosts that only redirect elsewhere, per crawl, with the host they mostly send to.

    A host qualifies when it has page captures and every one (distinct by
    ``capture_id``) is a redirect (3xx other than 304, with a target) to a
    different host.  ``next_host`` is its most frequent target host, the
    smallest key on a tie.  Counting per (crawl, host, target) combines
    map-side, so a hot host reaches the reducer as a few partial rows.
    """
    dst = url_key("redirect_url")
    cross = (F.col("status").between(300, 399) & (F.col("status") != 304)
             & F.col("redirect_url").isNotNull() & (dst != "") & (dst != url_key("url")))
    pages = (captures.where(~is_robots_url("url"))
             .select("capture_id", CRAWL, url_key("url").alias(KEY), F.when(cross, dst).alias("_dst"))
             .transform(without_copies))
    per_target = pages.groupBy(CRAWL, KEY, "_dst").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_target.groupBy(CRAWL, KEY).agg(
        F.sum("n").alias("_pages"),
        F.sum(F.when(F.col("_dst").isNotNull(), F.col("n"))).alias("_cross"),
        F.min(F.when(F.col("_dst").isNotNull(), F.struct((-F.col("n")).alias("m"), F.col("_dst").alias("d"))))
        .alias("_top"))
    return (per_host.where((F.col(KEY) != "") & (F.col("_cross") == F.col("_pages")))
            .select(CRAWL, KEY, F.col("_top.d").alias("next_host")))


def redirect_chains(captures: DataFrame) -> DataFrame:
    """Where each redirect-only host's redirects lead in the end, per crawl.

    Starting from a host that only redirects, follow ``next_host`` while the
    host reached also only redirects.  ``final_host`` is the first host on
    the path that serves something else, ``hops`` the redirects followed to
    reach it.  A path that runs into a loop of redirect-only hosts has
    ``cycle`` true and no final host.

    Paths are resolved by pointer doubling: each step joins the state with
    itself on the host reached, so a row not yet resolved jumps twice as far
    as before, and every path (or loop) is resolved in about
    ``log2(redirect-only hosts)`` steps.  Each step's state is checkpointed
    to the shared folder, since it is read on both sides of the next join.
    """
    nxt = redirect_next_hosts(captures)
    redirecting = nxt.select(CRAWL, F.col(KEY).alias("next_host"), F.lit(True).alias("_redirects"))
    state = (nxt.join(redirecting, [CRAWL, "next_host"], "left")
             .select(CRAWL, KEY, "next_host", F.col("next_host").alias("p"), F.lit(1).cast("long").alias("d"),
                     F.col("_redirects").isNull().alias("done"))
             .checkpoint())
    n = state.count()
    reach = 1
    while reach <= n and state.where(~F.col("done")).limit(1).count():
        ahead = state.select(CRAWL, F.col(KEY).alias("p"), F.col("p").alias("_p2"),
                             F.col("d").alias("_d2"), F.col("done").alias("_done2"))
        # Finished rows stay out of the join: many of them end at the same popular host.
        jumped = state.where(~F.col("done")).join(ahead, [CRAWL, "p"]).select(
            CRAWL, KEY, "next_host", F.col("_p2").alias("p"), (F.col("d") + F.col("_d2")).alias("d"),
            F.col("_done2").alias("done"))
        state = state.where("done").unionByName(jumped).checkpoint()
        reach *= 2
    # A row still unresolved has walked more redirect-only hosts than exist: a loop.
    return state.select(
        CRAWL, KEY, "next_host",
        F.when(F.col("done"), F.col("p")).alias("final_host"),
        F.when(F.col("done"), F.col("d")).alias("hops"),
        (~F.col("done")).alias("cycle"))


def top_language_share(captures: DataFrame) -> DataFrame:
    """Each host's most common primary language per crawl and its integer share.

    Two aggregations: per (crawl, host, language), then per (crawl, host);
    the second sees one row per language, however many pages a host has.
    """
    per_lang = ok_pages(captures).groupBy(CRAWL, KEY, "lang").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("lang").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("lang"))))
    out = per_lang.groupBy(CRAWL, KEY).agg(F.sum("n").alias("total"), best.alias("_b"))
    top = F.col("_b.lang")
    return out.select(
        CRAWL, KEY, top.alias("content_language_top"),
        F.when(top.isNotNull(), pct_half_up(-F.col("_b.neg"), F.col("total"))).otherwise(F.lit(0))
        .cast("int").alias("content_language_top_pct"),
    )


def hosts_by_language(captures: DataFrame, language: str, crawl: str, min_pages: int) -> DataFrame:
    """Hosts of a crawl with at least ``min_pages`` status-200 pages in ``language``."""
    rows = ok_pages(captures.where(F.col(CRAWL) == crawl), "content_languages")
    in_lang = has_language("content_languages", language)
    out = rows.groupBy(KEY).agg(F.count_if(in_lang).alias("lang_pages"), F.count(F.lit(1)).alias("pages"))
    return out.where(F.col("lang_pages") >= min_pages).select(
        KEY, "lang_pages", "pages", pct_half_up(F.col("lang_pages"), F.col("pages")).alias("share_pct"))


def language_share_by_tld(captures: DataFrame) -> DataFrame:
    """Status-200 pages per (crawl, TLD, primary language) with their share of the TLD."""
    rows = ok_pages(captures).select(
        CRAWL, key_tld(F.col(KEY)).alias("tld"), F.coalesce("lang", F.lit("und")).alias("language"))
    per_lang = rows.groupBy(CRAWL, "tld", "language").agg(F.count(F.lit(1)).alias("pages"))
    totals = per_lang.groupBy(CRAWL, "tld").agg(F.sum("pages").alias("_total"))
    return per_lang.join(totals, [CRAWL, "tld"]).select(
        CRAWL, "tld", "language", "pages", pct_half_up(F.col("pages"), F.col("_total")).alias("share_pct"))


def host_language_profile(captures: DataFrame) -> DataFrame:
    """Status-200 pages per (crawl, host, primary language) with their share of the host.

    Pages without a detected language count as ``und``.  The share is a
    window over each host's language rows, which are already aggregated, so
    a host with millions of pages is a handful of rows by then.
    """
    rows = ok_pages(captures).select(CRAWL, KEY, F.coalesce("lang", F.lit("und")).alias("language"))
    per_lang = rows.groupBy(CRAWL, KEY, "language").agg(F.count(F.lit(1)).alias("pages"))
    total = F.sum("pages").over(Window.partitionBy(CRAWL, KEY))
    return per_lang.select(CRAWL, KEY, "language", "pages", pct_half_up(F.col("pages"), total).alias("share_pct"))


def crawl_daily_captures(captures: DataFrame) -> DataFrame:
    """Distinct captures and bytes per crawl, UTC day and subset."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetch_time") / F.lit(86_400_000_000)).cast("int"))
    rows = captures.select("capture_id", CRAWL, day.alias("day"), "subset", "record_length") \
        .transform(without_copies)
    return rows.groupBy(CRAWL, "day", "subset").agg(
        F.count(F.lit(1)).alias("captures"), F.sum("record_length").alias("bytes"))


def late_capture_report(captures: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar crawl: captures, those fetched after the crawl ended, and how late."""
    cal = calendar.select(CRAWL, "ended_at")
    rows = captures.select("capture_id", CRAWL, "fetch_time").transform(without_copies) \
        .join(cal, CRAWL)
    late = F.col("fetch_time") > F.col("ended_at")
    hours = F.floor((F.unix_micros("fetch_time") - F.unix_micros("ended_at")) / F.lit(3_600_000_000))
    agg = rows.groupBy(CRAWL).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(late).alias("late"),
        F.max(F.when(late, hours)).cast("long").alias("max_late_hours"))
    out = calendar.select(CRAWL).distinct().join(agg, CRAWL, "left")
    return out.select(
        CRAWL, F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"), "max_late_hours",
        pct_half_up(F.coalesce("late", F.lit(0)), F.coalesce("total", F.lit(0))).alias("late_pct"))


def latest_copies(captures: DataFrame, keys: DataFrame) -> DataFrame:
    """The latest status-200 capture of every page of the hosts that ``keys`` cover.

    A page is a host key with the path and query as written, whatever the
    scheme, port or fragment.  Of captures fetched at the same moment the one
    with the largest id counts.  Captures of other hosts are dropped before
    the one aggregation, which combines map-side.
    """
    pages = captures.where((F.col("status") == 200) & ~is_robots_url("url")).select(
        url_key("url").alias(KEY), F.coalesce(F.nullif(url_path("url"), F.lit("")), F.lit("/")).alias("page_path"),
        F.struct("fetch_time", "capture_id", CRAWL, "warc_filename", "record_length").alias("copy"))
    latest = covered_rows(pages, broadest_keys(keys)).groupBy(KEY, "page_path").agg(F.max("copy").alias("copy"))
    return latest.select(KEY, "page_path", "copy.capture_id", f"copy.{CRAWL}", "copy.fetch_time",
                         "copy.warc_filename", "copy.record_length")


def approx_record_median(captures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median record size of status-200 pages per host and crawl.

    ``percentile_approx`` keeps a bounded sketch per group, so a host with
    billions of pages costs the same memory as a small one; the rank error
    is at most ``1/accuracy`` of the count.
    """
    rows = ok_pages(captures, "record_length")
    return rows.groupBy(CRAWL, KEY).agg(
        F.percentile_approx("record_length", 0.5, accuracy).cast("long").alias("median_approx"),
        F.count(F.lit(1)).alias("n"))


def approx_distinct_hosts_per_tld(captures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct host keys per (crawl, TLD), from HyperLogLog++ sketches."""
    rows = captures.select(CRAWL, url_key("url").alias(KEY))
    return rows.groupBy(CRAWL, key_tld(F.col(KEY)).alias("tld")).agg(
        F.approx_count_distinct(KEY, rsd).cast("long").alias("hosts_approx"))


def page_digests(captures: DataFrame) -> DataFrame:
    """Distinct ``crawl, surt_host_name, digest`` of status-200 pages with a digest."""
    return (captures.where((F.col("status") == 200) & F.col("digest").isNotNull() & ~is_robots_url("url"))
            .select(CRAWL, url_key("url").alias(KEY), "digest").distinct())


def mirror_host_groups(captures: DataFrame) -> DataFrame:
    """Hosts whose distinct page digests in a crawl are exactly those of another host.

    A host's set of digests is reduced to its size and two independent 64-bit
    hashes that do not depend on order, so sets of any size are compared in
    constant memory.  ``group_host`` is the group's smallest host key.
    """
    same = ["digests", "_h1", "_h2"]
    sets = page_digests(captures).groupBy(CRAWL, KEY).agg(
        F.count(F.lit(1)).alias("digests"), F.bit_xor(F.xxhash64("digest")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), F.reverse("digest"))).alias("_h2"))
    groups = sets.groupBy(CRAWL, *same).agg(F.min(KEY).alias("group_host"), F.count(F.lit(1)).alias("hosts"))
    return (sets.join(groups.where("hosts > 1"), [CRAWL, *same])
            .select(CRAWL, KEY, "group_host", "hosts", "digests"))


def duplicate_content_hosts(captures: DataFrame, min_shared: int = 3) -> DataFrame:
    """Host pairs of a crawl that share at least ``min_shared`` distinct page digests.

    Joining every digest's hosts with each other would emit all pairs of a
    digest shared by millions of hosts (an empty page, a parking page).
    Instead this uses prefix filtering for set-overlap joins: order the
    digests globally from rarest to most common; a pair sharing
    ``min_shared`` digests must share one outside each host's
    ``min_shared - 1`` most common digests.  Candidate pairs come from
    joining those prefixes only, so common digests, which sit at the end of
    nearly every host's order, rarely produce candidates.  Each candidate's
    overlap is then counted exactly, expanding the host with fewer shared
    digests.  Every step is an aggregation or an equi-join on two
    checkpointed tables, so the captures are read once.
    """
    hd = page_digests(captures).checkpoint()
    freq = hd.groupBy(CRAWL, "digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    shared = hd.join(freq, [CRAWL, "digest"]).withColumn("_o", F.struct("n", "digest"))
    sizes = shared.groupBy(CRAWL, KEY).agg(F.count(F.lit(1)).alias("m")).where(F.col("m") >= min_shared)
    shared = shared.join(sizes, [CRAWL, KEY]).checkpoint()
    # Drop each host's (min_shared - 1) most common digests, one aggregation per step.
    prefix = shared
    for _ in range(min_shared - 1):
        top = prefix.groupBy(CRAWL, KEY).agg(F.max("_o").alias("_top"))
        prefix = prefix.join(top, [CRAWL, KEY]).where(F.col("_o") != F.col("_top")).drop("_top")
    a = prefix.select(CRAWL, "digest", F.col(KEY).alias("host_a"), F.col("m").alias("m_a"))
    b = prefix.select(CRAWL, "digest", F.col(KEY).alias("host_b"), F.col("m").alias("m_b"))
    cand = a.join(b, [CRAWL, "digest"]).where(F.col("host_a") < F.col("host_b")) \
        .select(CRAWL, "host_a", "host_b", "m_a", "m_b").distinct()
    small_a = F.col("m_a") <= F.col("m_b")
    cand = cand.select(CRAWL, "host_a", "host_b",
                       F.when(small_a, F.col("host_a")).otherwise(F.col("host_b")).alias("_s"),
                       F.when(small_a, F.col("host_b")).otherwise(F.col("host_a")).alias("_l"))
    s_side = shared.select(CRAWL, F.col(KEY).alias("_s"), "digest")
    l_side = shared.select(CRAWL, F.col(KEY).alias("_l"), "digest")
    overlap = cand.join(s_side, [CRAWL, "_s"]).join(l_side, [CRAWL, "_l", "digest"]) \
        .groupBy(CRAWL, "host_a", "host_b").agg(F.count(F.lit(1)).alias("shared_digests"))
    return overlap.where(F.col("shared_digests") >= min_shared)
