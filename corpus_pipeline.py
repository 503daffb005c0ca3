"""Clean a document table for training and pack it into sequences.

Every stage takes (spark, docs, sf_dir) and works on what the stage before it
kept.  ``sf_dir`` is the folder with the labels that the classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostscope.llm import near_duplicates, packing, quality, toxicity
from hostscope.llm.tables import documents
from hostscope.session import scratch_path


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_corpus(docs)


STAGES = [
    ("toxicity", toxicity.keep_harmless),
    ("quality", quality.keep_good),
    ("near_duplicates", near_duplicates.keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; every stage's result is written before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
