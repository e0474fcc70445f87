"""Text quality: a factorisation machine over hashed words, structure
statistics and numeric metadata."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from wattline.llm.batches import ARROW_TYPES, labelled_texts, map_columns, stored

WORD_BITS = 14
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
PLAIN = LETTERS + b" ,.\n"

STATISTICS = ("length", "word_length", "upper", "symbols", "digits", "lone_symbols", "repeated_words",
              "most_upper_line", "most_symbols_line", "most_lone_symbols_line", "most_repeated_line", "one")


def _shares(text: bytes, words: list[bytes]) -> tuple[float, float, float, float]:
    """Shares of upper-case letters, of symbols, of words of one symbol, and of words equal to the one before."""
    size, n = max(len(text), 1), max(len(words), 1)
    lone = sum(len(w) == 1 and not w.isalnum() for w in words)
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return (1 - len(text.translate(None, UPPER)) / size, len(text.translate(None, PLAIN)) / size, lone / n, repeated / n)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word buckets, their weights, structure statistics) of a text.

    Words count by their share's square root, so the squared weights add up to
    1. Each share is also taken from the line where it is largest: text that
    turns to junk half-way stands out whatever its length.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    buckets, counts = np.unique(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) >> (32 - WORD_BITS),
                                return_counts=True)
    whole = _shares(raw, words)
    lines = [_shares(line, line.split()) for line in raw.split(b"\n") if len(line) >= 40]
    most = np.max(lines, axis=0) if lines else np.asarray(whole)
    digits = len(raw) - len(raw.translate(None, b"0123456789"))
    stats = np.array([np.log1p(len(raw)) / 12, min(len(raw) / (len(words) + 1), 40) / 40, whole[0], whole[1],
                      digits / max(len(raw), 1), whole[2], whole[3], *most, 1.0])
    return buckets, np.sqrt(counts / max(len(words), 1)), stats


@dataclass
class FactorisationMachine:
    """score = sigmoid(bias + w.x + sum over pairs i<j of <v_i, v_j> x_i x_j).

    The pair term is computed in linear time: half of the squared sum of v_i x_i
    minus the sum of their squares, per factor.
    """

    metadata: tuple[str, ...]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray) -> float:
        mixed = self.factors[index] * value[:, None]
        pairs = 0.5 * ((mixed.sum(axis=0) ** 2).sum() - (mixed ** 2).sum())
        return float(self.bias + self.weights[index] @ value + pairs)

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(index, value), -30, 30))))


def _features(text: str | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """One feature vector: hashed words, then statistics, then signed logarithms of the metadata (NULL or NaN: 0)."""
    buckets, weights, stats = text_features(text)
    extra = np.array([0.0 if m is None or m != m else np.sign(m) * np.log1p(min(abs(m), 1e15)) / 12 for m in metadata])
    start = 1 << WORD_BITS
    return (np.concatenate([buckets, np.arange(start, start + len(stats) + len(extra))]).astype(np.int64),
            np.concatenate([weights, stats, extra]))


def _per_row(columns: Sequence[list], rows: list) -> list[tuple]:
    """Metadata columns as one tuple per row, empty where there are none."""
    return list(zip(*columns)) if columns else [()] * len(rows)


def fit(docs: DataFrame, labels: DataFrame, learn_from: str = "true", metadata: Sequence[str] = ("n_chars",),
        max_rows: int = 8_000, rank: int = 4, epochs: int = 12, batch: int = 64) -> FactorisationMachine:
    """Learn from the whole texts of at most ``max_rows`` documents with a ``quality`` label.

    ``metadata`` names numeric columns of the documents. Tasks turn texts into features; the driver gets those of the bounded sample
    and fits weights and factors by Adam with squared penalties.
    """
    rows = labelled_texts(docs, labels, "quality", learn_from, max_rows, metadata)

    def run(texts, *extra):
        made = [_features(*row) for row in zip(texts, _per_row(extra, texts))]
        return [m[0].astype(np.int32) for m in made], [m[1].astype(np.float64) for m in made]

    sample = map_columns(rows, ["text", *metadata], {"index": "array<int>", "value": "array<double>"}, run,
                         keep=["label"]).toPandas()
    y = (sample["label"] > 0).to_numpy(float)
    size = (1 << WORD_BITS) + len(STATISTICS) + len(metadata)
    rng = np.random.default_rng(11)
    share = (y.sum() + 1) / (len(y) + 2)
    params = np.concatenate([np.zeros((size, 1)), rng.normal(0, 0.05, (size, rank))], axis=1)
    bias = float(np.log(share / (1 - share)))
    if 0 < y.sum() < len(y):
        first, second, steps = np.zeros_like(params), np.zeros_like(params), 0
        for _ in range(max(epochs, 600 * batch // len(y))):
            order = rng.permutation(len(y))
            for start in range(0, len(y), batch):
                take, steps = order[start:start + batch], steps + 1
                lengths = [len(sample["index"][i]) for i in take]
                index = np.concatenate([sample["index"][i] for i in take]).astype(np.int64)
                value = np.concatenate([sample["value"][i] for i in take])
                row, starts = np.repeat(np.arange(len(take)), lengths), np.cumsum([0, *lengths[:-1]])
                mixed = params[index, 1:] * value[:, None]
                sums = np.add.reduceat(mixed, starts, axis=0)
                margin = (bias + np.add.reduceat(params[index, 0] * value, starts)
                          + 0.5 * ((sums ** 2).sum(axis=1) - np.add.reduceat((mixed ** 2).sum(axis=1), starts)))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[take]) / len(take)
                slope = (error[row] * value)[:, None] * np.concatenate([np.ones((len(index), 1)), sums[row] - mixed], axis=1)
                gradient = 1e-5 * params
                for k in range(slope.shape[1]):
                    gradient[:, k] += np.bincount(index, weights=slope[:, k], minlength=size)
                first = 0.9 * first + 0.1 * gradient
                second = 0.99 * second + 0.01 * gradient ** 2
                params -= 0.02 * first / (1 - 0.9 ** steps) / (np.sqrt(second / (1 - 0.99 ** steps)) + 1e-8)
    return FactorisationMachine(tuple(metadata), bias, params[:, 0], params[:, 1:])


def score_documents(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) of every document; NULL and empty texts are scored by their statistics alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts, *extra):
        scores = [shared.value.score(*_features(*row)) for row in zip(texts, _per_row(extra, texts))]
        return scores, [int(s >= threshold) for s in scores]

    return map_columns(docs, ["text", *model.metadata], {"score": "double", "predicted": "int"}, run, keep=["doc_id"])
