"""Fingerprint texts by closed syncmers, with built-in column functions only.

A text is a sequence of words, each hashed.  Where a script puts no spaces
between words, and in words longer than ``WORD`` allows, every character counts
as a word.  A run of ``RUN`` words is an anchor when the smallest of its word
hashes is the first or the last one.
Whether a run is an anchor depends on nothing outside it, so an unchanged
passage keeps its anchors wherever it moves and whatever surrounds it.  The
fingerprint holds every anchor with its position.  Two fingerprints are
compared by the share of anchors that both texts have in the same order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostscope.llm.tables import documents

RUN = 8
# Thai to Lao, Burmese, Khmer, kana and Chinese characters with their marks: scripts without spaces between words.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF\x{20000}-\x{3FFFF}"
WORD = rf"[!-~]{{1,32}}+(?!\S)|[^\s{UNSPACED}]{{1,32}}+(?![^\s{UNSPACED}])|\S"
# Marks an anchor of the second text; positions are smaller.
SECOND = 1 << 31
# Rows per bucket when neighbours in id order are looked up, and segments of the id range.
BUCKET_ROWS = 2000
SEGMENTS = 64
# Stretches of buckets that are put in order on their own; so many rows at most are ordered in one task.
STRETCHES = 1024
# Up to this many buckets, the list of their first ids (16 bytes each) is broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """All anchors of a text in their order; none for a text without words.

    An anchor is one number: 32 bits of hash above 32 bits of position.
    Marks before the first word give the start of a text anchors too.
    """
    start = F.array(*[F.lit((1 << 63) - 1)] * (RUN - 1))
    hashes = F.concat(start, F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))

    def is_lowest(run: list[Column], at: int) -> Column:
        # Nested so that the first smaller hash ends the comparison.
        return reduce(lambda rest, other: (run[at] <= other) & rest, run[:at] + run[at + 1:], F.lit(True))

    def anchor_at(h: Column):
        def at(i: Column) -> Column:
            run = [F.get(h, i + k) for k in range(RUN)]
            return F.when(is_lowest(run, 0) | is_lowest(run, RUN - 1),
                          F.shiftleft(F.xxhash64(*run), 32).bitwiseOR(i.cast("long")))
        return at

    found = bind(hashes, lambda h: F.when(F.size(h) >= RUN, F.transform(F.sequence(F.lit(0), F.size(h) - RUN), anchor_at(h)))
                 .otherwise(F.array().cast("array<bigint>")))
    return F.array_compact(found)


def common_anchors(a: Column, b: Column) -> Column:
    """The positions of every common anchor, in the order of the first text: that in ``a`` above 32 bits of that in ``b``.

    An anchor that repeats is matched first with first, second with second.
    """
    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit(SECOND - 1))

    def second(x: Column) -> Column:
        return x.bitwiseAND(F.lit(SECOND)) != 0

    def pairs(both: Column) -> Column:
        # Equal hashes are neighbours, those of the first text before those of the second.
        new = F.filter(F.sequence(F.lit(0), F.size(both)), lambda i: F.coalesce(
            F.shiftright(F.get(both, i), 32) != F.shiftright(F.get(both, i - 1), 32), F.lit(True)))
        return bind(new, lambda starts: F.flatten(F.transform(starts, lambda at, n: matched(
            F.slice(both, at + 1, F.coalesce(F.get(starts, n + 1) - at, F.lit(0)))))))

    def matched(same: Column) -> Column:
        ours, theirs = F.filter(same, lambda x: ~second(x)), F.filter(same, second)
        return F.when(second(F.get(same, F.size(same) - 1)) & ~second(F.get(same, F.lit(0))), F.array_compact(F.zip_with(
            ours, theirs, lambda x, y: F.shiftleft(position(x), 32) + position(y)))).otherwise(F.array().cast("array<bigint>"))

    return F.sort_array(bind(F.sort_array(F.concat(a, F.transform(b, lambda x: x.bitwiseOR(F.lit(SECOND))))), pairs))


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors two texts have in common and in order, from 0 to 1; 1 for two texts without any.

    A common anchor is in order when it follows the common anchor before it in
    both texts, so a passage that moved loses one anchor and not all.
    """
    def in_order(common: Column) -> Column:
        def follows(x: Column, n: Column) -> Column:
            low = F.lit(SECOND - 1)
            return F.coalesce(x.bitwiseAND(low) > F.get(common, n - 1).bitwiseAND(low), F.lit(True))
        return F.size(F.filter(common, follows))

    def share(pair: Column) -> Column:
        total = F.size(pair.a) + F.size(pair.b)
        return F.when(total == 0, F.lit(1.0)).otherwise(2 * bind(common_anchors(pair.a, pair.b), in_order) / total)

    return bind(F.struct(a.alias("a"), b.alias("b")), share)


def label(found: Column) -> Column:
    """Anchors as one string: 8 hexadecimal digits of hash, then how many words after the anchor before it, for each."""
    def digits(x: Column, n: Column) -> Column:
        low = F.lit(SECOND - 1)
        gap = x.bitwiseAND(low) - F.coalesce(F.get(found, n - 1).bitwiseAND(low), F.lit(0))
        return F.concat(F.lpad(F.hex(F.shiftrightunsigned(x, 32)), 8, "0"), F.hex(gap))

    return F.array_join(F.transform(found, digits), " ")


def id_bucket(rows: DataFrame, key: str) -> tuple[Column, int]:
    """An expression that deals ids into buckets in their own order, and the number of buckets.

    Quantiles cut the id range into segments, and each segment is cut evenly.
    """
    steps = [k / SEGMENTS for k in range(SEGMENTS + 1)]
    found = rows.agg(F.percentile_approx(key, F.array(*map(F.lit, steps)), F.lit(10_000)).alias("edges"),
                     F.count("*").alias("n")).first()
    edges = sorted(set(found.edges or [0, 0]))
    per = max(1, -(-found.n // (SEGMENTS * BUCKET_ROWS)))
    starts = edges[:-1] or edges
    widths = [float(b - a) for a, b in zip(edges, edges[1:])] or [1.0]
    segment = reduce(Column.__add__, [(F.col(key) >= e).cast("int") for e in starts[1:]], F.lit(0))
    inside = (F.col(key) - F.get(F.array(*map(F.lit, starts)), segment)) / F.get(F.array(*map(F.lit, widths)), segment)
    within = F.floor(F.greatest(F.least(inside, F.lit(1.0)), F.lit(0.0)) * per)
    return (segment * per + F.least(within, F.lit(per - 1))).cast("long"), per * len(starts)


def followers(heads: DataFrame, key: str, width: int) -> DataFrame:
    """(bucket, key) of the largest key below every bucket; the lowest bucket gets the largest key of all.

    Buckets are ordered in stretches of ``width``; only one row per stretch is ordered in a single task.
    """
    heads = heads.withColumn("stretch", F.floor(F.col("bucket") / width))
    tops = heads.groupBy("stretch").agg(F.max(key).alias("top"))
    down = Window.orderBy(F.desc("stretch"))
    everything = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = tops.select("stretch", F.coalesce(F.lead("top").over(down), F.first("top").over(everything)).alias("below"))
    inside = Window.partitionBy("stretch").orderBy(F.desc("bucket"))
    return (heads.select("stretch", "bucket", F.lead(key).over(inside).alias("lead")).join(F.broadcast(below), "stretch")
            .select("bucket", F.coalesce("lead", "below").alias(key)))


def with_next(rows: DataFrame, key: str, columns: list[str], prepare=lambda df: df) -> DataFrame:
    """Add ``next_<column>``: the columns of the row with the next smaller ``key``.

    The row with the smallest key gets those of the largest.  ``prepare`` is
    applied once to every row and may add columns.  Rows move once: each
    bucket of neighbouring keys also gets a copy of the row that follows it.
    """
    bucket, buckets = id_bucket(rows, key)
    heads = rows.groupBy(bucket.alias("bucket")).agg(F.max(key).alias(key))
    guests = followers(heads, key, -(-buckets // STRETCHES))
    if buckets <= MAX_BROADCAST_ROWS:
        guests = F.broadcast(guests)
    both = (prepare(rows.withColumn("bucket", bucket).withColumn("guest", F.lit(False)))
            .unionByName(prepare(rows.join(guests, key).withColumn("guest", F.lit(True)))))
    order = Window.partitionBy("bucket").orderBy("guest", F.desc(key))
    return (both.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where("not guest").drop("bucket", "guest"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it.

    The edited text ends in the beginning of the next document, in descending
    order of doc_id, in place of its own second half.  Null texts are empty;
    rows without an id are left out; of rows that share an id each counts.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(rows, "doc_id", ["text", "found"], lambda df: df.withColumn("found", anchors(F.col("text"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    return (paired.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "found", "next_found",
                    anchors(F.col("edited")).alias("edited_found"))
            .select("doc_id", "n_chars", "edited_sha256", label(F.col("found")).alias("fingerprint"),
                    label(F.col("edited_found")).alias("edited_fingerprint"),
                    likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
                    likeness(F.col("found"), F.col("next_found")).alias("near_next")))


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return compare_edits(documents(spark, sf_dir))
