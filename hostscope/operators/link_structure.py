"""Structure of the host link graph: circles, the core, rings of neighbours, and hosts close to a list.

All crawls are worked on together; a vertex is a crawl and a host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostscope.functions.metrics import pct_half_up
from hostscope.operators.graph import _iterate, _own, _partitions, _spread_edges, _to_sources, host_edges
from hostscope.operators.selection import broadest_keys, covered_rows
from hostscope.schema import CRAWL, KEY


def smallest_connected(edges: DataFrame, labels: DataFrame | None = None, batch: int = 4, max_iter: int = 10_000) -> DataFrame:
    """(v, before, after): the smallest label among v and all that reach it, and among v and all it reaches.

    ``labels`` (v, label) defaults to each vertex's own name.  Labels travel
    one edge a step, and only those that the step before made smaller are
    sent.  Every edge is followed both ways at once, so that both answers
    take one iteration.
    """
    forward = edges.select("src", "dst", F.lit(False).alias("back"))
    both = forward.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("back")))
    spread, vertices = _spread_edges(both, _partitions(edges), "back")
    vertices = vertices.withColumn("label", F.col("v")) if labels is None else vertices.join(labels, "v")

    def step(state: DataFrame, _t: int) -> DataFrame:
        arriving = lambda c, back: F.min(F.when(F.col("own") | (F.col("back") == back), F.col(c))).alias(c)
        return (_to_sources(state, "buckets", "before", "after", "changed").join(spread, ["src", "salt"])
                .where(F.col("own") | F.col("changed")).groupBy(F.col("dst").alias("v"))
                .agg(arriving("before", False), arriving("after", True), _own("buckets").alias("buckets"),
                     _own("before").alias("_before"), _own("after").alias("_after"))
                .select("v", "buckets", "before", "after",
                        ((F.col("before") != F.col("_before")) | (F.col("after") != F.col("_after"))).alias("changed")))

    start = vertices.select("v", "buckets", F.col("label").alias("before"), F.col("label").alias("after"), F.lit(True).alias("changed"))
    done = lambda state: not state.where("changed").limit(1).count()
    return _iterate(start, step, done, batch, max_iter, "label propagation").select("v", "before", "after")


def circles(edges: DataFrame) -> DataFrame:
    """(v, circle) of every vertex that shares a circle with another: the strongly connected components.

    A vertex whose smallest predecessor is also its smallest successor is in
    the circle of that one.  Two vertices of one circle always agree on both,
    so all other edges are dropped, and what is left is searched again.
    """
    found = None
    while True:
        # An edge inside a circle leaves a vertex that is entered, and enters one that is left.
        edges = (edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                 .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").checkpoint())
        if edges.isEmpty():
            return found if found is not None else edges.select(F.col("src").alias("v"), F.col("src").alias("circle"))
        ends = smallest_connected(edges)
        named = ends.where("before = after").select("v", F.col("before").alias("circle"))
        found = named if found is None else found.unionByName(named)
        open_ends = ends.where("before <> after")
        side = lambda name: open_ends.select(F.col("v").alias(name), F.struct("before", "after").alias(f"{name}_ends"))
        edges = edges.join(side("src"), "src").join(side("dst"), "dst").where("src_ends = dst_ends").select("src", "dst")


def link_regions(links: DataFrame) -> DataFrame:
    """The circle of every linked host per crawl, and how it lies to the crawl's core, its largest circle.

    region is ``core``; ``in`` for hosts from which the core can be reached;
    ``out`` for those that can be reached from it; ``other`` for the rest.
    """
    edges = host_edges(links).select(F.struct(CRAWL, F.col("src").alias(KEY)).alias("src"),
                                     F.struct(CRAWL, F.col("dst").alias(KEY)).alias("dst")).checkpoint()
    hosts = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
    circle = hosts.join(circles(edges), "v", "left").select("v", F.coalesce("circle", "v").alias("circle")).checkpoint()
    sizes = circle.groupBy("circle").agg(F.count("*").alias("circle_hosts"))
    # One row per crawl; of equally large circles the one with the smallest name.
    most = sizes.where("circle_hosts > 1").groupBy(F.col(f"circle.{CRAWL}").alias("_crawl")).agg(F.max("circle_hosts").alias("most"))
    cores = (sizes.join(F.broadcast(most), (F.col(f"circle.{CRAWL}") == F.col("_crawl")) & (F.col("circle_hosts") == F.col("most")))
             .groupBy("_crawl").agg(F.min("circle").alias("core")))
    placed = (circle.join(sizes, "circle").join(F.broadcast(cores), F.col(f"v.{CRAWL}") == F.col("_crawl"), "left")
              .select("v", "circle", "circle_hosts", F.coalesce(F.col("circle") == F.col("core"), F.lit(False)).alias("in_core")).checkpoint())
    reach = smallest_connected(edges, placed.select("v", F.when(F.col("in_core"), 0).otherwise(1).alias("label")))
    region = (F.when(F.col("in_core"), "core").when(F.col("after") == 0, "in").when(F.col("before") == 0, "out").otherwise("other"))
    return placed.join(reach, "v").select(f"v.{CRAWL}", f"v.{KEY}", F.col(f"circle.{KEY}").alias("circle_host"), "circle_hosts",
                                          region.alias("region"))


def link_rings(links: DataFrame) -> DataFrame:
    """Hosts with neighbours that link to each other, and the share of neighbour pairs that do.

    Every pair of linked hosts is directed from the one with fewer neighbours
    to the one with more.  Then no host has more than ``sqrt(2 * pairs)``
    outgoing pairs, however many neighbours it has, and every triangle is
    found once, at the host with the fewest.
    """
    pairs = host_edges(links).select(CRAWL, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    ends = pairs.select(CRAWL, F.explode(F.array("a", "b")).alias(KEY))
    degrees = ends.groupBy(CRAWL, KEY).agg(F.count("*").alias("neighbours"))
    side = lambda name: degrees.select(CRAWL, F.col(KEY).alias(name), F.struct("neighbours", F.col(KEY).alias("host")).alias(f"{name}_order"))
    swap = F.col("a_order") > F.col("b_order")
    directed = (pairs.join(side("a"), [CRAWL, "a"]).join(side("b"), [CRAWL, "b"])
                .select(CRAWL, F.when(swap, F.col("b")).otherwise(F.col("a")).alias("low"),
                        F.when(swap, F.col("a")).otherwise(F.col("b")).alias("high")).checkpoint())
    corners = (directed.withColumnRenamed("high", "x").join(directed.withColumnRenamed("high", "y"), [CRAWL, "low"]).where("x < y"))
    triangles = corners.join(pairs.select(CRAWL, F.col("a").alias("x"), F.col("b").alias("y")), [CRAWL, "x", "y"])
    linked = triangles.select(CRAWL, F.explode(F.array("low", "x", "y")).alias(KEY)).groupBy(CRAWL, KEY).agg(F.count("*").alias("linked_pairs"))
    possible = F.expr("neighbours * (neighbours - 1) div 2")
    return linked.join(degrees, [CRAWL, KEY]).select(
        CRAWL, KEY, "neighbours", "linked_pairs", pct_half_up(F.col("linked_pairs"), possible).alias("linked_pct"))


def suggest_list_hosts(links: DataFrame, list_keys: DataFrame, count: int = 20) -> DataFrame:
    """For each list the hosts it lacks that many of its hosts, and few others, link to.

    ``list_keys`` holds ``list_name`` and ``key``.  The score is the number of
    listed hosts that link to the candidate, times their share of all that do.
    """
    edges = host_edges(links).select("src", "dst").distinct().checkpoint()
    keys = broadest_keys(list_keys, ["list_name"]).checkpoint()
    listed = (covered_rows(edges.select(F.col("src").alias(KEY), "dst"), keys)
              .groupBy("list_name", F.col("dst").alias(KEY)).agg(F.count("*").alias("listed")))
    covered = covered_rows(edges.select(F.col("dst").alias(KEY)).distinct(), keys).select("list_name", KEY)
    linking = edges.groupBy(F.col("dst").alias(KEY)).agg(F.count("*").alias("linking"))
    scored = (listed.join(covered, ["list_name", KEY], "left_anti").join(linking, KEY)
              .withColumn("score", F.col("listed").cast("double") * F.col("listed") / F.col("linking")))
    best = Window.partitionBy("list_name").orderBy(F.desc("score"), KEY)
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= count)
            .select("list_name", "position", KEY, "listed", "linking", "score"))
