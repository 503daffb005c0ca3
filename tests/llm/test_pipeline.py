"""The whole corpus pipeline over documents made up for the test."""

import random

import pytest

import corpus_pipeline
from hostscope.llm import near_duplicates, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = ("blockhead", "nincompoop", "dunderhead")


def tables(spark, folder, other_labels):
    rng = random.Random(9)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    docs, labels = [], []
    for n in range(1, 401):
        toxic = n % 4 == 0
        text = rng.choices(words, k=60)
        if toxic:
            text[rng.randrange(60)] = rng.choice(INSULTS)
        docs.append((n, " ".join(text).capitalize() + ".", "en", "made", 0))
        labels.append((n, 1, int(toxic)))
    docs += [(5, docs[4][1], "en", "made", 0), (1000, docs[8][1], None, None, None)]  # a row repeated whole, a copy of 9
    labels += [(10_000 + n, n % 2, n % 2) for n in range(other_labels)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_labels_of_other_documents_do_not_switch_the_filter_off(spark, workdir):
    tables(spark, workdir, other_labels=20_000)
    packed = corpus_pipeline.run(spark, workdir)
    assert sorted(r.doc_id for r in packed.select("doc_id", "piece").collect()) == [n for n in range(1, 401) if n % 4]


def test_a_filter_that_cannot_work_is_an_error(spark, workdir):
    tables(spark, workdir, other_labels=10)
    docs = spark.read.parquet(f"{workdir}/documents.parquet").selectExpr("doc_id + 1000000 as doc_id", "text")
    with pytest.raises(ValueError, match="toxicity model"):
        toxicity.keep_harmless(spark, docs, workdir)
    assert toxicity.keep_harmless(spark, docs.limit(0), workdir).count() == 0


def test_columns_of_repeated_ids_stay_as_they_are(spark):
    rows = [(1, "a b c d e f g", 8), (1, "h i j k l m n", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key long")
    assert sorted(tuple(r) for r in near_duplicates.keep_one_of_each(spark, docs, "").collect()) == rows
