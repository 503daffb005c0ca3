"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_neighbour(pairs: DataFrame, links: int) -> DataFrame:
    """Add ``low``: the smallest id among ``a`` and all its partners ``b``.

    Nodes with more than their share of the ``links`` are hubs.  There are
    fewer of them than tasks, so their ``low`` is broadcast, and their rows
    are dealt over all tasks instead of meeting in one.
    """
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"), F.count("*").alias("n"))
    is_hub = F.col("n") > max(2 * links // tasks, 100)
    hubs = low.where(is_hub).select("a", F.col("low").alias("hub_low"))
    # Never true, but not a constant: the join would drop a constant from its keys.
    not_dealt = (F.col("n") < 0).cast("long")
    deal = F.when(F.col("hub_low").isNotNull(), F.pmod(F.xxhash64("b"), F.lit(tasks)) + 1).otherwise(0)
    return (pairs.join(F.broadcast(hubs), "a", "left").withColumn("deal", deal)
            .join(low.where(~is_hub).select("a", "low", not_dealt.alias("deal")), ["a", "deal"], "left")
            .select("a", "b", F.coalesce("hub_low", "low").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    partners to its smallest one, then its smaller partners.  Links never
    multiply, and the number of rounds grows with the logarithm of the
    longest path.  Every round is checkpointed.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state, count = None, links.count()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest_neighbour(both, 2 * count).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        small = smallest_neighbour(large, 2 * count)
        links = (small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, count = now, now[0]
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
