"""Readers of the text tables, and the split of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "labels")


def held_out(doc_id: str) -> Column:
    """True for the fifth of all ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(marked: DataFrame) -> DataFrame:
    """The labelled rows that models may learn from."""
    return marked.where(F.col("doc_id").isNotNull() & ~held_out("doc_id"))
