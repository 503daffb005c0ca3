"""Turn messages that quote each other into conversations without quotes.

Quoted lines start with one or more ``>``; their number is the quote level.
Every quoted passage is normalised and hashed, and joined to the latest earlier
message of the conversation that wrote it.  A message answers the earlier message
that most of its outermost quotes come from; a message without a recognised
quote answers the one before it.  A message's first answer continues its
branch and every further answer opens a new one, so each branch reads as a
dialogue in which every message answers the one before it.

Everything is built-in column functions and joins on unique keys, so a very
long conversation or a line that everybody quotes stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostscope.llm.tables import read
from hostscope.session import checkpoint_root

MARKS = r"^\s*>[\s>]*"
# Turns per bucket when the message before another is looked up.
BUCKET_TURNS = 1000


def quote_lines(text: Column) -> Column:
    """Every line as (level, body); level 0 is the author's own text."""
    return F.transform(F.split(text, "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("body")))


def own_text(lines: Column) -> Column:
    """The author's own lines, without the empty lines that quotes leave at either end."""
    kept = F.transform(F.filter(lines, lambda x: x.level == 0), lambda x: x.body)
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s*\n|\s+$", "")


def line_hash(body: Column) -> Column:
    """Hash of a line without regard to case, spacing and punctuation; null for a line without letters or digits."""
    plain = F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " ")
    return F.when(F.trim(plain) != "", F.xxhash64(F.trim(plain)))


def before(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, previous): the largest smaller turn of every message but the first.

    Turns are compared inside buckets; only each bucket's last turn is handed on.
    """
    rows = messages.select("conv_id", "turn", F.floor(F.col("turn") / BUCKET_TURNS).alias("bucket"))
    ends = rows.groupBy("conv_id", "bucket").agg(F.max("turn").alias("last"))
    handed = ends.select("conv_id", "bucket", F.lag("last").over(Window.partitionBy("conv_id").orderBy("bucket")).alias("handed"))
    inside = F.lag("turn").over(Window.partitionBy("conv_id", "bucket").orderBy("turn"))
    return (rows.withColumn("inside", inside).join(handed, ["conv_id", "bucket"])
            .select("conv_id", "turn", F.coalesce("inside", "handed").alias("previous")))


def passages(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, hash, n): every passage, and every line and pair of lines of it, that a message wrote or quoted.

    A passage is a stretch of lines of one level; ``n`` is how many lines the
    hash stands for.  Whole passages and pairs tell messages apart that share
    lines, and single lines find the source of a quote that leaves some out.
    """
    lines = messages.select("conv_id", "turn", F.posexplode("lines").alias("at", "line")).select(
        "conv_id", "turn", "at", "line.level", line_hash(F.col("line.body")).alias("hash")).where("hash is not null")
    in_order = Window.partitionBy("conv_id", "turn").orderBy("at")
    starts = F.coalesce(F.col("level") != F.lag("level").over(in_order), F.lit(True)).cast("int")
    lines = lines.withColumn("starts", starts).withColumn("passage", F.sum("starts").over(in_order))
    whole = (lines.groupBy("conv_id", "turn", "level", "passage").agg(F.sort_array(F.collect_list(F.struct("at", "hash"))).alias("all"))
             .select("conv_id", "turn", "level", F.xxhash64(F.lit("passage"), F.transform("all", lambda x: x.hash)).alias("hash"),
                     F.size("all").alias("n")))
    single = lines.select("conv_id", "turn", "level", "hash", F.lit(1).alias("n"))
    above = F.when(F.col("starts") == 0, F.lag("hash").over(in_order))
    pairs = lines.withColumn("above", above).where("above is not null").select(
        "conv_id", "turn", "level", F.xxhash64(F.lit("pair"), "above", "hash").alias("hash"), F.lit(1).alias("n"))
    return whole.unionByName(single).unionByName(pairs).groupBy("conv_id", "turn", "level", "hash").agg(F.sum("n").alias("n"))


def quoted_from(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, quoted): the earlier message that most of the outermost quotes come from.

    Of several earlier messages with the same passage the latest counts.  As
    in ``before``, turns are compared inside buckets, so a line that a very
    long conversation repeats all the time is no single task's work.
    """
    found = passages(messages).withColumn("bucket", F.floor(F.col("turn") / BUCKET_TURNS))
    wrote = F.when(F.col("level") == 0, F.col("turn"))
    key = ["conv_id", "hash"]
    earlier = Window.partitionBy(*key, "bucket").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    ends = found.groupBy(*key, "bucket").agg(F.max(wrote).alias("last"))
    buckets = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(*key, "bucket", F.max("last").over(buckets).alias("handed"))
    sources = (found.withColumn("inside", F.max(wrote).over(earlier)).where("level > 0").join(handed, [*key, "bucket"])
               .withColumn("quoted", F.coalesce("inside", "handed")).where("quoted is not null")
               .groupBy("conv_id", "turn", "level", "quoted").agg(F.sum("n").alias("n")))
    best = F.max_by("quoted", F.struct(-F.col("level"), F.col("n"), F.col("quoted")))
    return sources.groupBy("conv_id", "turn").agg(best.alias("quoted"))


def follow_branches(replies: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to, branch): the turn that starts the branch of every message.

    Every step doubles the distance followed, so a branch of n messages takes
    about log2(n) steps, and only messages that have not reached the start of
    their branch take part in the next one.
    """
    first = replies.where("reply_to is not null").groupBy("conv_id", "reply_to").agg(F.min("turn").alias("turn"))
    up = first.select("conv_id", "turn", F.col("reply_to").alias("up"))
    state = (replies.join(up, ["conv_id", "turn"], "left").withColumn("done", F.col("up").isNull())
             .withColumn("up", F.coalesce("up", "turn")).checkpoint())
    while not state.where("not done").isEmpty():
        above = state.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("higher"), F.col("done").alias("reached"))
        moved = (state.where("not done").join(above, ["conv_id", "up"])
                 .select("conv_id", "turn", "reply_to", F.col("higher").alias("up"), F.col("reached").alias("done")))
        state = state.where("done").unionByName(moved).checkpoint()
    return state.drop("done").withColumnRenamed("up", "branch")


def chat_format(role: Column, text: Column) -> Column:
    """One message in chat markup; a message without a role is a user's."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"), text, F.lit("\n<|end|>\n"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Conversations in reply order from ``messages`` (conv_id, turn, role, text).

    Columns: conv_id, branch, turn, reply_to, role, text without quotes, and
    the message in chat markup.  Read in the order of the first three, every
    branch is a dialogue.  Null texts are empty.  Rows without conv_id or turn
    are left out; of rows that repeat a turn, the one with the greatest text
    (then role) counts.
    """
    checkpoint_root(messages.sparkSession)
    single = (messages.where("conv_id is not null and turn is not null")
              .groupBy("conv_id", "turn").agg(F.max(F.struct(F.coalesce("text", F.lit("")).alias("text"), "role")).alias("m"))
              .select("conv_id", "turn", "m.role", quote_lines(F.col("m.text")).alias("lines")).checkpoint())
    replies = (before(single).join(quoted_from(single), ["conv_id", "turn"], "left")
               .select("conv_id", "turn", F.coalesce("quoted", "previous").alias("reply_to")))
    branches = follow_branches(replies.checkpoint())
    return (single.join(branches, ["conv_id", "turn"])
            .select("conv_id", "branch", "turn", "reply_to", "role", own_text(F.col("lines")).alias("text"))
            .withColumn("formatted", chat_format(F.col("role"), F.col("text"))))


def link_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored conversations in reply order."""
    return link_replies(read(spark, sf_dir, "conversations"))
