"""Report data: per-selector series, long chart series, and CSV view files.

A report for many selectors scans the index once: each index key is
expanded into itself and its comma-terminated prefixes, and one equi-join
against the selector keys finds every exact and wildcard match.  A prefix
test against many wildcards would otherwise be a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from hostscope.functions.keys import key_display, key_tld, wildcard_prefixes
from hostscope.operators.selection import broadest_keys, covered_rows
from hostscope.schema import CRAWL, KEY, metric_scale

WILDCARD_GROUPS = 32


def match_selectors(idx: DataFrame, selector_keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index rows matched to selectors: ``key``, ``kind``, then ``columns``.

    An exact key matches its own host; a wildcard key matches every host
    below it whose stored TLD is the key's first label.  One index row can
    match several selectors.  Rows below a wildcard are spread over
    ``WILDCARD_GROUPS`` groups, so that a wildcard over a third of all hosts
    is not one task's work when the selectors are too many to broadcast.
    """
    cand = F.concat(
        F.array(F.struct(F.col(KEY).alias("key"), F.lit("exact").alias("kind"))),
        F.transform(wildcard_prefixes(F.col(KEY)),
                    lambda p: F.struct(p.alias("key"), F.lit("wildcard").alias("kind"))),
    )
    is_wildcard = F.col("kind") == "wildcard"
    groups = F.when(is_wildcard, F.sequence(F.lit(0), F.lit(WILDCARD_GROUPS - 1))).otherwise(F.array(F.lit(0)))
    sel = selector_keys.select("key", "kind").distinct().select("*", F.explode(groups).alias("_group"))
    expanded = idx.select(*dict.fromkeys([CRAWL, KEY, "url_host_tld", *columns]), F.explode(cand).alias("_c")) \
        .select("*", F.col("_c.key").alias("key"), F.col("_c.kind").alias("kind")).drop("_c") \
        .withColumn("_group", F.when(is_wildcard, F.pmod(F.hash(KEY), F.lit(WILDCARD_GROUPS))).otherwise(0))
    matched = expanded.join(sel, ["key", "kind", "_group"]).drop("_group")
    return matched.where((F.col("kind") == "exact") | (F.col("url_host_tld") == key_tld(F.col("key"))))


def batch_report(idx: DataFrame, selector_keys: DataFrame,
                 columns: Sequence[str] = ("fetch_200", "fetch_200_lote")) -> DataFrame:
    """Every selector's own per-crawl series in one pass.

    Exact keys keep one row per index row, values as stored; wildcard keys
    get one row per crawl with 64-bit sums.  Both come out of a single
    aggregation on (selector, crawl): exact rows are carried as a short
    list of their values (one entry per repeated index row), wildcard rows
    as sums.
    """
    m = match_selectors(idx, selector_keys, columns)
    exact = F.col("kind") == "exact"
    grouped = m.groupBy("key", "kind", CRAWL).agg(
        *[F.sum(F.col(c).cast("long")).alias(f"_s_{c}") for c in columns],
        F.collect_list(F.when(exact, F.struct(*[F.col(c).cast("long").alias(c) for c in columns])))
        .alias("_rows"),
    )
    sums = F.array(F.struct(*[F.col(f"_s_{c}").alias(c) for c in columns]))
    rows = F.explode(F.when(exact, F.col("_rows")).otherwise(sums)).alias("_r")
    return grouped.select("key", "kind", CRAWL, rows).select(
        "key", "kind", CRAWL, *[F.col(f"_r.{c}").alias(c) for c in columns])


def list_sums(idx: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per (list_name, crawl): the hosts a list covers and the 64-bit sums of ``columns`` over them.

    ``keys`` holds ``list_name`` and ``key``.  Wildcards cover every host
    below them, and a host counts once per list.  Rows are summed per host
    first, so no task counts the distinct hosts of a whole list.
    """
    rows = covered_rows(idx.select(CRAWL, KEY, *columns), broadest_keys(keys, ["list_name"]))
    total = lambda source, c: F.sum(F.coalesce(F.col(source).cast("long"), F.lit(0))).alias(f"sum_{c}")
    hosts = rows.groupBy("list_name", CRAWL, KEY).agg(*[total(c, c) for c in columns])
    return hosts.groupBy("list_name", CRAWL).agg(F.count(F.lit(1)).alias("hosts"), *[total(f"sum_{c}", c) for c in columns])


def report_series(view: DataFrame, id_columns: Sequence[str] = (CRAWL,)) -> DataFrame:
    """A wide view in long form: ``label`` (crawl without ``CRAWL-``), ``metric``,
    ``scale`` and ``value`` as double, nulls kept."""
    metrics = [c for c in view.columns if c not in id_columns]
    wide = view.select(*id_columns, *[F.col(c).cast("double").alias(c) for c in metrics])
    long = wide.unpivot(list(id_columns), metrics, "metric", "value")
    scale = F.lit("count")
    for m in metrics:
        scale = F.when(F.col("metric") == m, F.lit(metric_scale(m))).otherwise(scale)
    return long.select(
        *id_columns,
        F.regexp_replace(F.col(CRAWL), r"^CRAWL-", "").alias("label"),
        "metric", scale.alias("scale"), "value",
    )


def drop_zero_series(series: DataFrame, series_key: Sequence[str] = ("metric",)) -> DataFrame:
    """Remove every series whose values (nulls skipped) sum to zero or are all null."""
    w = Window.partitionBy(*series_key)
    total = F.sum("value").over(w)
    return series.withColumn("_t", total).where(F.col("_t").isNotNull() & (F.col("_t") != 0)).drop("_t")


def write_views(views: Mapping[str, DataFrame], expected: DataFrame, root: str) -> None:
    """Write every view as CSV text with a header under ``root/title=<t>/view=<v>/``, in one job.

    Each view has a ``title`` column; ``expected`` holds the ``title, view``
    pairs of the report.  A pair without rows gets a file with only its
    header.  A file has one line per index row, ordered by crawl, so it is
    as long as there are crawls and is put together as one value.  Dynamic
    partition overwrite replaces earlier output of the same titles and views
    and nothing else.
    """
    columns = {name: [c for c in df.columns if c != "title"] for name, df in views.items()}
    lines = reduce(DataFrame.unionByName, [
        df.select("title", F.lit(name).alias("view"), F.to_csv(F.struct(*columns[name])).alias("line"))
        for name, df in views.items()])
    bodies = lines.groupBy("title", "view").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    headers = F.create_map(*[F.lit(x) for name, cols in columns.items() for x in (name, ",".join(cols))])
    text = F.concat_ws("\n", F.element_at(headers, F.col("view")), F.col("lines"))
    (expected.join(bodies, ["title", "view"], "left").select("title", "view", text.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("title", "view").text(root))


def read_views(spark: SparkSession, root: str, view_columns: Mapping[str, Sequence[str]],
               value_type: str = "double") -> DataFrame:
    """Read views written by ``write_views`` back in long form:
    ``title, view, crawl, metric, value``."""
    parts = []
    for name, cols in view_columns.items():
        schema = ", ".join([f"{CRAWL} string", *[f"`{c}` {value_type}" for c in cols],
                            "title string", "view string"])
        try:
            df = (spark.read.schema(schema).option("header", True).option("basePath", root)
                  .csv(f"{root}/title=*/view={name}"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # no selector of the report has this view
        parts.append(df.unpivot(["title", "view", CRAWL], list(cols), "metric", "value"))
    if not parts:
        return spark.createDataFrame(
            [], f"title string, view string, {CRAWL} string, metric string, value {value_type}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_title(df: DataFrame, key_col: str = "key") -> DataFrame:
    """Add ``title``, the display name of the selector key."""
    return df.withColumn("title", key_display(F.col(key_col)))
