"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples are confirmed; everything else is unlabelled and may be
toxic too. The classifier is a logistic model over words and word beginnings,
trained with the non-negative positive-unlabelled risk: the loss of unlabelled
text taken as harmless, less the share of it that the class prior puts down to
hidden toxic text, never below zero.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import CACHED_WORDS, Remembered, map_texts, sample_by_key
from sparkworks.sources.tables import read_table

#: Word beginnings of these lengths are features beside the whole word.
PREFIXES = (4, 5, 6)
#: Features are chosen by counts in this many buckets.
FEATURE_BUCKETS = 1 << 22
_LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The whole word, closed by a mark, and its beginnings."""
    return [word + "$", *[word[:n] for n in PREFIXES if len(word) >= n]]


def chunk_words(chunk: str) -> list[str]:
    return _LETTERS.findall(chunk.lower())


@dataclass
class ToxicityModel:
    """Weights of the features that tell toxic text apart, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def scorer(self):
        """A function from texts to their scores, one pass over each text's words."""
        weights = self.weights
        hits = Remembered(lambda chunk: frozenset(
            f for w in chunk_words(chunk) for f in word_features(w) if f in weights), CACHED_WORDS)

        def score(texts: list[str]) -> list[list]:
            out = []
            for text in texts:
                found = frozenset().union(*set(map(hits.__getitem__, set(text.split()))))
                z = self.intercept + math.fsum(weights[f] for f in found)
                out.append(1 / (1 + math.exp(-max(-40.0, min(40.0, z)))))
                hits.trim()
            return [out]

        return score


def _sample_words(few: DataFrame, text: str, key: str) -> list[str]:
    """The distinct words of each document, joined by spaces; repeated texts count once."""
    words = map_texts(few, text, [key], T.StructType([T.StructField("words", T.StringType())]),
                      lambda: lambda texts: [[" ".join(sorted({w for c in set(t.split()) for w in chunk_words(c)}))
                                              for t in texts]])
    return sorted({r[0] for r in words.select("words").collect()})


def fit_toxicity(confirmed: DataFrame, docs: DataFrame, class_prior: float, text: str = "text",
                 key: str = "doc_id", max_confirmed: int = 3000, max_unlabelled: int = 8000,
                 steps: int = 400) -> ToxicityModel:
    """Train on ``docs``, of which those with a ``key`` in ``confirmed`` are known to be
    toxic: at most ``max_confirmed`` of them and ``max_unlabelled`` of all, which bounds what the driver holds whatever the corpus size.

    Features kept are those much commoner in confirmed toxic documents (by four
    times and five standard errors). Without confirmed examples, or features
    that tell them apart, every text scores the class prior.
    """
    toxic = _sample_words(sample_by_key(docs, key, max_confirmed, among=confirmed), text, key)
    mixed = _sample_words(sample_by_key(docs, key, max_unlabelled), text, key)
    prior = min(max(class_prior, 1e-6), 1 - 1e-6)
    plain = ToxicityModel({}, math.log(prior / (1 - prior)))
    if not toxic or not mixed:
        return plain
    n, n_toxic, n_mixed = len(toxic) + len(mixed), len(toxic), len(mixed)
    in_toxic, in_mixed = _shares(toxic), _shares(mixed)
    share = (in_toxic * n_toxic + in_mixed * n_mixed) / n
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_mixed)) + 1e-9
    kept = (in_toxic > 4 * in_mixed) & (in_toxic - in_mixed > 5 * error)
    if not kept.any():
        return plain
    index: dict[str, int] = {}
    members = [sorted({index.setdefault(f, len(index)) for w in words.split(" ") for f in word_features(w)
                       if kept[_bucket(f)]}) for words in toxic + mixed]
    rows, cols = np.repeat(np.arange(n), [len(m) for m in members]), np.concatenate(members).astype(np.int64)
    weights, intercept = _descend(rows, cols, np.arange(n) < n_toxic, len(index), prior, steps)
    return ToxicityModel(dict(zip(index, map(float, weights))), intercept)


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) & FEATURE_BUCKETS - 1


def _shares(texts: list[str]) -> np.ndarray:
    """The share of texts with each feature, counted in buckets so that memory does
    not grow with the number of different words."""
    counts = np.zeros(FEATURE_BUCKETS)
    for words in texts:
        counts[list({_bucket(f) for w in words.split(" ") for f in word_features(w)})] += 1
    return counts / len(texts)


def _descend(rows, cols, is_toxic, width: int, prior: float, steps: int, rate: float = 0.05,
             decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Adam on the non-negative risk with the logistic loss."""
    n, n_toxic, n_mixed = len(is_toxic), is_toxic.sum(), (~is_toxic).sum()
    theta = np.zeros(width + 1)  # the last is the intercept
    theta[-1] = math.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(rows, theta[cols], n) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        as_harmless = np.logaddexp(0, z)
        hidden = as_harmless[~is_toxic].mean() - prior * as_harmless[is_toxic].mean()
        slope = np.empty(n)
        if hidden >= 0:
            slope[is_toxic], slope[~is_toxic] = -prior / n_toxic, p[~is_toxic] / n_mixed
        else:  # the estimate went below zero: undo the overfit before going on
            slope[is_toxic], slope[~is_toxic] = prior * p[is_toxic] / n_toxic, -p[~is_toxic] / n_mixed
        grad = np.append(np.bincount(cols, slope[rows], width) + decay * theta[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad * grad
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``row`` and ``score`` (0 to 1) for every row; null and empty texts score as
    a text without any telling word. Repeated rows are scored each."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, keep or docs.columns, T.StructType([T.StructField("score", T.DoubleType())]),
                     lambda: sent.value.scorer())


def _held_out(key: str):
    """One id in five, by checksum; a null id is held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the ids that are not held out: the labels give the confirmed
    toxic documents and the class prior, all other text is unlabelled. An id
    labelled more than once counts as toxic if any label says so."""
    train = docs.where(~_held_out("doc_id")).select("doc_id", "text")
    marks = (labels.where(F.col("toxic").isNotNull() & ~_held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    prior = marks.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(marks.where("toxic = 1"), train, prior)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the ids whose labels
    were held out of training marked, so that accuracy can be measured on them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_from_labels(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), _held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
