"""Host lists: classifying uploaded lines, loading a list, keying URLs, display names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.functions.keys import classify_selectors_df, key_display, url_key
from hostscope.schema import KEY
from hostscope.session import checkpoint_root


def key_urls(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``surt_host_name``, the index key of each row's URL."""
    return df.withColumn(KEY, url_key(url_col))


def classify_selectors(selectors: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` (exact, wildcard, skipped, invalid) and ``key`` to each line."""
    return classify_selectors_df(selectors, line_col)


def classified_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``classify_selectors`` as stored rows.

    Filters and aggregates then start from the rows instead of deriving (and
    inlining) the classification again in every plan that reads the list.
    """
    checkpoint_root(lines.sparkSession)
    return classify_selectors(lines, line_col).checkpoint()


def load_host_list(selectors: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """The distinct keys of a list, and a side report of lines per kind.

    Skipped and invalid lines add no key; they are counted in the report
    instead of failing the job.
    """
    classified = classified_lines(selectors, line_col)
    keys = classified.where(F.col("key").isNotNull()).select("key", "kind").distinct()
    report = classified.groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))
    return keys, report


def read_host_lists(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the host-list files at ``path``, a file or a folder, one selector per line.

    ``list_name`` is the name of the file, or the value of a ``list_name=``
    folder that holds it.
    """
    lines = spark.read.text(path)
    name = F.col("list_name").cast("string") if "list_name" in lines.columns else F.col("_metadata.file_name")
    return lines.select(name.alias("list_name"), F.col("value").alias("line"))


def host_display_names(df: DataFrame) -> DataFrame:
    """Each distinct key with its dotted display name (wildcards as ``*.`` names)."""
    return df.select(KEY).distinct().select(KEY, key_display(F.col(KEY)).alias("display"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The ``classified_lines`` that are skipped or invalid, each with the first ``reason`` that applies.

    ``blank``; ``path`` for a URL with more than a lone ``/`` after its host;
    ``star`` and ``empty_label`` for a misplaced ``*`` and a ``,,`` in a line
    in key form; ``comma`` for a comma in a URL's host.
    """
    bare = F.regexp_replace("line", r"(?U)^\s+|\s+$", "")
    keyform = ~bare.contains("/") & ~bare.contains(".")
    reason = (F.when(bare == "", "blank")
              .when(F.col("kind") == "skipped", "path")
              .when(keyform & F.regexp_replace(bare, r",\*$", ",").contains("*"), "star")
              .when(keyform, "empty_label")
              .otherwise("comma"))
    return classified.where(F.col("kind").isin("skipped", "invalid")).withColumn("reason", reason)
