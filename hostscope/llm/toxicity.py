"""Find toxic documents with a string-kernel support vector machine.

Every word of a text is compared with landmark words by a kernel over gapped
letter subsequences, so inflected insults, insults with inserted characters
("idi-ot", "i d i o t") and insults nobody listed but that share a root with
a known one are found too.  Labels belong to whole texts; training finds the
words that carry them: it starts from words that only toxic texts have far
too often to be chance, then alternates between fitting and re-reading the
toxic texts for the words the model now recognises.

The model is fitted on a bounded sample (``toxic_texts`` and ``clean_texts``)
on the driver and collapses into one table of feature weights.  Scoring reads
every word of every text.  A text's score comes from its strongest word, so
one insult counts the same in a short text and in a very long one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.llm import string_kernel as sk
from hostscope.llm.tables import documents, held_out, labels, training_rows

THRESHOLD = 0.5
# Single characters set apart by spaces, as in "i d i o t".
SPACED = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")
# Scores kept per Python worker before the cache starts anew.
CACHE_WORDS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights per kernel feature, the bias, and the word score at which a text turns toxic."""
    weights: np.ndarray
    bias: float
    cut: float
    slope: float = 6.0


def tokens(text: str) -> set[str]:
    """The distinct space-separated tokens of a text, spaced-out words joined as well."""
    found = set(text.split())
    for m in SPACED.finditer(text):
        found.add("".join(m.group().split()))
    return found


def token_words(token: str) -> list[str]:
    """The letter strings of a token that are scored; fewer than three letters say nothing."""
    return [w for w in sk.windows(sk.letters(token)) if len(w) > 2]


def text_words(text: str) -> set[str]:
    return {w for t in tokens(text) for w in token_words(t)}


def garbled(words: list[str]) -> list[str]:
    """Each word with one letter doubled and with a foreign letter inserted."""
    out = []
    for n, w in enumerate(words):
        at = 1 + n % max(1, len(w) - 1)
        out += [w[:at] + w[at - 1] + w[at:], w[:at] + "xkzjq"[n % 5] + w[at:]]
    return [w[:sk.WIDTH] for w in out]


def fit_svm(positive: list[str], negative: list[str], landmarks: list[str], ridge: float = 1e-4,
            steps: int = 25) -> tuple[np.ndarray, float]:
    """Squared-hinge SVM on Nyström features of the landmarks, collapsed into feature weights."""
    x = sk.kernel(positive + negative, landmarks)
    y = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
    values, vectors = np.linalg.eigh(sk.kernel(landmarks, landmarks))
    keep = values > 1e-6
    root = vectors[:, keep] / np.sqrt(values[keep])
    z = np.concatenate([x @ root, np.ones((len(x), 1))], axis=1)
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        active = y * (z @ w) < 1
        za = z[active]
        new = np.linalg.solve(za.T @ za / len(positive) + ridge * np.eye(len(w)), za.T @ y[active] / len(positive))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    table = np.zeros(sk.TABLE)
    i, weight = sk.features(landmarks)
    np.add.at(table, i, weight * (root @ w[:-1])[:, None])
    return table, float(w[-1])


def train(toxic: list[str], clean: list[str], rounds: int = 4, insults: int = 300, others: int = 2000) -> ToxicityModel | None:
    """Fit the model on labelled texts; None when no word sets the toxic ones apart.

    The support vector machine starts from at most ``insults`` words of toxic
    texts and ``others`` words of clean ones.  Every round adds up to as many
    insults again, and the clean words that look most like them.
    """
    toxic_words, clean_words = [text_words(t) for t in toxic], [text_words(t) for t in clean]
    in_toxic, in_clean = Counter(w for s in toxic_words for w in s), Counter(w for s in clean_words for w in s)
    if not in_toxic or not in_clean:
        return None
    # A word seen in n toxic and no clean texts is chance with probability share ** n.
    share = len(toxic) / (len(toxic) + len(clean))
    enough = math.log(10 * len(in_toxic)) / -math.log(share)
    positive = sorted((w for w, n in in_toxic.items() if n >= enough and w not in in_clean),
                      key=lambda w: (-in_toxic[w], w))[:insults]
    if not positive:
        return None
    vocabulary = sorted(in_clean)
    rng = np.random.default_rng(7)
    negative = [vocabulary[k] for k in rng.permutation(len(vocabulary))[:others]]
    landmarks = positive[:100] + negative[:100]
    unknown = sorted({w for words in toxic_words for w in words if w not in in_clean})
    for _ in range(rounds):
        table, bias = fit_svm(positive + garbled(positive[:40]), negative, landmarks)
        clean_scores = sk.scores(vocabulary, table) + bias
        hard = [vocabulary[k] for k in np.argsort(-clean_scores)[:500]]
        found = {unknown[k] for k in np.flatnonzero(sk.scores(unknown, table) + bias > 0.6)}
        positive = positive + sorted(found - set(positive), key=lambda w: (-in_toxic[w], w))[:insults]
        negative = list(dict.fromkeys(hard + negative))
        landmarks = list(dict.fromkeys(landmarks + hard[:60] + positive[:100]))
    table, bias = fit_svm(positive + garbled(positive[:40]), negative, landmarks)

    every = unknown + vocabulary
    by_word = dict(zip(every, (sk.scores(every, table) + bias).tolist()))
    best = [np.array([max(map(by_word.__getitem__, g), default=-1.0) for g in groups])
            for groups in (toxic_words, clean_words)]
    cut = best_cut(*best)
    return ToxicityModel(table.astype(np.float32), bias, cut)


def best_cut(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the fewest errors; the middle of the gap when several are equally good."""
    edges = np.unique(np.concatenate([toxic, clean]))
    cuts = (edges[1:] + edges[:-1]) / 2 if len(edges) > 1 else edges
    errors = np.searchsorted(np.sort(toxic), cuts) + len(clean) - np.searchsorted(np.sort(clean), cuts)
    good = np.flatnonzero(errors == errors.min())
    return float((cuts[good[0]] + cuts[good[-1]]) / 2)


class WordScores(dict):
    """Token scores, worked out once per distinct token and worker."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.words: dict[str, float] = {}

    def learn(self, fresh: set[str]) -> None:
        words = {t: token_words(t) for t in fresh}
        unseen = list({w for ws in words.values() for w in ws if w not in self.words})
        self.words.update(zip(unseen, (sk.scores(unseen, self.model.weights) + self.model.bias).tolist()))
        self.update((t, max(map(self.words.__getitem__, ws), default=-math.inf)) for t, ws in words.items())


def score_texts(texts: list[str], cache: WordScores) -> np.ndarray:
    """One score from 0 to 1 per text: how certainly its strongest word is an insult."""
    best = []
    for start in range(0, len(texts), 256):
        found = [tokens(t) for t in texts[start:start + 256]]
        if len(cache) > CACHE_WORDS:
            cache.clear()
            cache.words.clear()
        cache.learn({t for some in found for t in some if t not in cache})
        best += [max(map(cache.__getitem__, some), default=-math.inf) for some in found]
    m = cache.model
    return 1 / (1 + np.exp(-np.clip(m.slope * (np.array(best) - m.cut), -50, 50)))


def sample_texts(docs: DataFrame, marked: DataFrame, count: int, max_chars: int) -> list[str]:
    """Up to ``count`` texts of ``docs`` among the marked ids, picked by a hash of the id.

    Texts over ``max_chars`` are passed over, so what reaches the driver is
    bounded by ``count * max_chars``.  Marks of other documents play no part.
    """
    short = docs.where(F.length("text") <= max_chars)
    ids = marked.select("doc_id").join(short.select("doc_id"), "doc_id", "left_semi").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    rows = short.join(F.broadcast(ids), "doc_id", "left_semi")
    return [r.text for r in rows.select("text", "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(count).collect()]


def fit(docs: DataFrame, marked: DataFrame, toxic_texts: int = 1000, clean_texts: int = 2000,
        max_chars: int = 20_000) -> ToxicityModel | None:
    """Fit on a bounded sample of ``docs`` labelled by ``marked`` (doc_id, toxic).

    None when there is nothing to learn from: no labelled texts of one kind,
    or no word that sets them apart.
    """
    toxic = sample_texts(docs, marked.where("toxic = 1"), toxic_texts, max_chars)
    clean = sample_texts(docs, marked.where("toxic = 0"), clean_texts, max_chars)
    return train(toxic, clean) if toxic and clean else None


def toxicity(model: ToxicityModel | None, text: Column, spark: SparkSession) -> Column:
    """Toxicity of a text column, 0 to 1.  Null and empty texts are harmless: 0.

    Without a model every text scores 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = WordScores(shared.value)
        for batch in batches:
            yield pd.Series(score_texts(batch.tolist(), cache))

    return score(F.coalesce(text, F.lit("")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside the held-out fifth."""
    docs = documents(spark, sf_dir)
    model = fit(docs, training_rows(labels(spark, sf_dir)))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(model, F.col("text"), spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not toxic, with their columns unchanged.

    Without toxic labels nothing is known to be toxic, and all documents stay.
    With such labels but no model, which is the case when none of them belongs
    to a document here, the filter cannot work, and that is an error.
    """
    marked = training_rows(labels(spark, sf_dir))
    model = fit(docs, marked)
    if model is None and not docs.isEmpty() and not marked.where("toxic = 1").isEmpty():
        raise ValueError("no toxicity model can be learnt: no labelled documents, or no word sets the toxic ones apart")
    return docs.where(toxicity(model, F.col("text"), spark) < THRESHOLD)
