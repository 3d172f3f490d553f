"""Text quality by a regularised quadratic discriminant over statistics of each whole text.

Each class has a mean and a covariance of its own over transformed document
statistics. Covariances are shrunk towards the pooled one and towards a
diagonal, and kept as Cholesky factors, so scoring a text is two triangular
solves. The score is the probability of the good class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.llm import words as W

FEATURES = ["words", "word_length", "upper", "signs", "distinct_words", "repeated_words", "distinct_pairs", "sign_words", "lines"]
"""Statistics of a text, each transformed to be closer to normal."""

POOLED, DIAGONAL = 0.1, 0.1
"""Weights of the pooled covariance and of its diagonal in each class's covariance."""


def _marks(codes: list[int]) -> np.ndarray:
    out = np.zeros(256, bool)
    out[codes] = True
    return out


_UPPER, _DIGIT = _marks([*range(65, 91)]), _marks([*range(48, 58)])
_LETTER = _UPPER | _marks([*range(97, 123), *range(128, 256)])
_SIGN = ~(_LETTER | _DIGIT | _marks([32, *range(9, 14)]) | _marks([ord(c) for c in ".,;:'\"-()?+=@/_"]))


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; null and empty texts have zeros."""
    out = [np.zeros((0, len(FEATURES)))]
    for _, data, offsets in W.slices(texts):
        def total(flags: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])

        starts, ends, before = W.spans(data, offsets, W.SPACES)
        n, size = np.diff(before), np.diff(offsets)
        doc = np.repeat(np.arange(len(n)), n).astype(np.uint64)
        h = W.hashes(W.LOWER[data], starts, ends) ^ W.mix(doc)
        first = lambda keys: ~pd.Series(keys).duplicated().to_numpy()
        same = np.zeros(len(h), bool)
        same[1:] = h[1:] == h[:-1]
        pairs = h.copy()
        pairs[1:] = W.mix(h[1:] + W.mix(h[:-1]))
        letters = np.concatenate([[0], np.cumsum(_LETTER[data] | _DIGIT[data], dtype=np.int64)])
        share = lambda a, b: a / np.maximum(b, 1)
        out.append(np.column_stack([
            np.log1p(n), np.log1p(share(total(W.SPACES[data]), n)), np.sqrt(share(total(_UPPER[data]), total(_LETTER[data]))),
            np.sqrt(share(total(_SIGN[data]), size)),
            share(np.log1p(total(first(h), before)), np.log1p(n) + (n == 0)), np.sqrt(share(total(same, before), n)),
            share(total(first(pairs), before), n), np.sqrt(share(total(letters[ends] == letters[starts], before), n)), np.sqrt(share(total(data == 10), n)),
        ]))
    return np.concatenate(out)


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and ``features`` (see ``FEATURES``) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = statistics(b.column("text"))
            flat = pa.array(x.reshape(-1))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, len(FEATURES)), pa.int32()), flat)], ["doc_id", "features"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, features array<double>")


@dataclass
class Discriminant:
    """Per class (0, 1): log prior, mean, and the inverse Cholesky factor of the covariance."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    @classmethod
    def from_moments(cls, count: np.ndarray, total: np.ndarray, products: np.ndarray) -> Discriminant:
        """From each class's row count, sum of features and sum of their outer products."""
        n = np.maximum(count, 1)[:, None]
        mean = total / n
        covariance = products / n[..., None] - mean[:, :, None] * mean[:, None, :]
        pooled = (covariance * count[:, None, None]).sum(0) / max(count.sum(), 1)
        diagonal = np.diag(np.maximum(np.diag(pooled), 1e-4))
        shrunk = (1 - POOLED - DIAGONAL) * covariance + POOLED * pooled + DIAGONAL * diagonal
        factor = np.linalg.cholesky(shrunk)
        prior = np.log((count + 1) / (count.sum() + 2))
        return cls(prior, mean, np.linalg.inv(factor), 2 * np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(1))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        density = [p - (((x - m) @ w.T) ** 2).sum(1) / 2 - d / 2 for p, m, w, d in zip(self.prior, self.mean, self.whiten, self.log_det)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(features: DataFrame, labels: DataFrame) -> Discriminant:
    """Learn from the rows of ``labels`` (doc_id, label 0 or 1) that have features.

    Only sums per class leave the cluster. Rows with other labels are ignored. A
    class without rows gets the pooled covariance and a low prior.
    """
    k = len(FEATURES)
    x = [F.get("features", F.lit(i)) for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    rows = features.join(known, "doc_id").groupBy("label").agg(
        F.count("*"), *[F.sum(a) for a in x], *[F.sum(x[i] * x[j]) for i, j in pairs],
    ).collect()
    count, total, products = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for r in rows:
        c, v = int(r[0]), np.array(r[2:], float)
        count[c], total[c] = r[1], v[:k]
        for (i, j), s in zip(pairs, v[k:]):
            products[c, i, j] = products[c, j, i] = s
    return Discriminant.from_moments(count, total, products)


def score(features: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id and score of each row of features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return features.mapInArrow(run, "doc_id long, score double")
