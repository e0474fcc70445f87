"""Toxic text: a linear classifier over character n-grams whose features are
scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.batches import filter_rows, labelled_texts, map_columns

NGRAMS = (4, 5, 6)
BITS = 20


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all character n-grams of the lower-cased text, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    found = []
    for n in NGRAMS:
        if len(codes) < n:
            continue
        h = np.full(len(codes) - n + 1, n, dtype=np.uint32)
        for i in range(n):
            h *= np.uint32(0x01000193)
            h ^= codes[i:len(codes) - n + 1 + i]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        found.append(h >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


@dataclass
class ToxicityModel:
    """``weights[b]`` is the logistic weight of n-gram bucket b times its log-count ratio."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic. NULL and empty texts get the score of no evidence."""
        buckets = ngram_buckets(text or "")
        found = np.unique(buckets[self.weights[buckets] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[found].sum(), -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, learn_from: str = "true", max_rows: int = 10_000,
        max_features: int = 4_000) -> ToxicityModel:
    """Learn from the texts of at most ``max_rows`` documents with a ``toxic`` label.

    The tasks count in how many toxic and clean documents each n-gram bucket
    occurs. The ``max_features`` buckets with the strongest evidence keep their
    log-count ratio, and a logistic regression over the scaled features is
    fitted on them. Without both labels in the sample every score is the share
    of toxic labels (0.5 pulls at it as two made-up rows would).
    """
    rows = labelled_texts(docs, labels, "toxic", learn_from, max_rows)

    def count(batches):
        with_label, of = np.zeros((2, 1 << BITS), dtype=np.int32), [0, 0]
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                with_label[int(label > 0), np.unique(ngram_buckets(text))] += 1
                of[int(label > 0)] += 1
        used = np.flatnonzero(with_label.sum(axis=0) > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(with_label[1, used], of[1]).astype(np.int64)),
             pa.array(np.append(with_label[0, used], of[0]).astype(np.int64))], names=["bucket", "toxic", "clean"])

    counts = (rows.mapInArrow(count, "bucket long, toxic long, clean long")
              .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    counts = counts.persist()
    try:
        total = counts.where("bucket = -1").first()
        toxic, clean = (total["toxic"], total["clean"]) if total else (0, 0)
        weights = np.zeros(1 << BITS, dtype=np.float32)
        prior = float(np.log((toxic + 1) / (clean + 1)))
        if not toxic or not clean:
            return ToxicityModel(weights, prior)
        ratio = F.log(((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
        best = (counts.where("bucket >= 0 AND toxic + clean >= 2").select("bucket", ratio.alias("ratio"), "toxic", "clean")
                .withColumn("evidence", F.abs("ratio") * F.sqrt(F.greatest(
                    F.col("toxic") / F.lit(toxic), F.col("clean") / F.lit(clean))))
                .orderBy(F.desc("evidence"), "bucket").limit(max_features).select("bucket", "ratio").toPandas())
    finally:
        counts.unpersist()
    bucket, scale = best["bucket"].to_numpy(), best["ratio"].to_numpy()
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[bucket] = np.arange(len(bucket))

    def present(texts):
        found = [place[np.unique(ngram_buckets(t))] for t in texts]
        return [[f[f >= 0] for f in found]]

    sample = map_columns(rows, ["text"], {"features": "array<int>"}, present, keep=["label"]).toPandas()
    theta, intercept = _logistic(sample["features"], (sample["label"] > 0).to_numpy(float), scale, prior)
    weights[bucket] = theta * scale
    return ToxicityModel(weights, intercept)


def _logistic(features, y: np.ndarray, scale: np.ndarray, prior: float, ridge: float = 3e-3,
              steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights of a ridge logistic regression on scaled presence features, by Adam on the whole sample."""
    lengths = np.array([len(f) for f in features])
    column = np.concatenate([np.asarray(f, dtype=np.int64) for f in features] or [np.zeros(0, np.int64)])
    row = np.repeat(np.arange(len(y)), lengths)
    value = scale[column]
    share = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))  # each label weighs one half
    theta = np.append(np.zeros(len(scale)), prior)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        margin = theta[-1] + np.bincount(row, weights=value * theta[column], minlength=len(y))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * share
        gradient = np.append(np.bincount(column, weights=value * error[row], minlength=len(scale))
                             + ridge * theta[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        theta -= 0.02 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return theta[:-1], float(theta[-1])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every document; predicted is 1 from a score of 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts):
        scores = [shared.value.score(t) for t in texts]
        return scores, [int(s >= 0.5) for s in scores]

    return map_columns(docs, ["text"], {"score": "double", "predicted": "int"}, run, keep=["doc_id"])


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents scored below 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_rows(docs, "text", lambda texts: [shared.value.score(t) < 0.5 for t in texts])
