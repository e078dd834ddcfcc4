"""Grades texts by ordinal regression: one set of hashed-text weights, ordered thresholds between grades.

The chance of a grade above k is the logistic function of (weights . text) less
the k-th threshold, so all grades share what the weights learn.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.labels import descend, labelled_sample, sigmoid
from cohortcast.llm.names import U, slices, text_bytes, word_symbols

BITS = 10
#: Hashed byte triples, then: words equal to the last and to the last but one, and texts' logarithmic length.
WIDTH = (1 << BITS) + 3
_TRIPLE = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def _features(column: pa.Array, weights: np.ndarray | None = None) -> np.ndarray:
    """Shares of each text's features, or with `weights` their weighted sums."""
    data, offsets = text_bytes(column)
    n, size = len(column), np.maximum(np.diff(offsets), 1)
    out = np.zeros(n if weights is not None else (n, WIDTH))
    for i, j, start, stop in slices(offsets, 1 << 19, 2):
        b = data[start:stop].astype(np.uint32)
        if len(b) < 3:
            continue
        f = (b[:-2] * _TRIPLE[0] + b[1:-1] * _TRIPLE[1] + b[2:] * _TRIPLE[2]) >> np.uint32(32 - BITS)
        owner = np.repeat(np.arange(i, j), np.diff(np.clip(offsets[i : j + 1], start, stop)))
        f = f[owner[:-2] == owner[2:]]
        owner = owner[:-2][owner[:-2] == owner[2:]]
        if weights is not None:
            out += np.bincount(owner, weights=weights[f], minlength=n)
        else:
            out[i:j] += np.bincount((owner - i) * WIDTH + f, minlength=(j - i) * WIDTH).reshape(-1, WIDTH)
    names, first = word_symbols(data, offsets)
    text = np.repeat(np.arange(n), np.diff(first))
    extra = np.empty((n, 3))
    for back in (1, 2):
        same = (names[back:] == names[:-back]) & (text[back:] == text[:-back])
        extra[:, back - 1] = np.bincount(text[back:][same], minlength=n) / np.maximum(np.diff(first), 1)
    extra[:, 2] = np.log1p(np.diff(first)) / 10
    if weights is not None:
        return out / size + extra @ weights[-3:]
    out /= size[:, None]
    out[:, -3:] = extra
    return out


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Chances of a grade above each but the last."""
        return sigmoid(score[:, None] - self.thresholds)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> OrdinalModel:
    """Cumulative-link regression; the thresholds are kept in order by fitting their gaps' logarithms."""
    grades, y = np.unique(grade, return_inverse=True)
    k = len(grades) - 1
    if k < 1:
        return OrdinalModel(grades if len(grades) else np.zeros(1), np.zeros(x.shape[1]), np.empty(0))
    spread = np.maximum(x.std(0), 1e-4)
    z = ((x - x.mean(0)) / spread).astype(np.float32)
    above = (y[:, None] > np.arange(k)).astype(np.float64)
    odds = above.mean(0).clip(1e-3, 1 - 1e-3)
    first = np.sort(np.log1p(-odds) - np.log(odds))
    start = np.r_[np.zeros(x.shape[1]), first[0], np.log(np.maximum(np.diff(first), 1e-2))]

    def thresholds(t: np.ndarray) -> np.ndarray:
        return t[0] + np.r_[0, np.cumsum(np.exp(t[1:]))]

    def gradient(p: np.ndarray) -> np.ndarray:
        w, t = p[: x.shape[1]].astype(np.float32), p[x.shape[1] :]
        cut = np.r_[-np.inf, thresholds(t), np.inf]
        s = z @ w
        low, high = sigmoid(cut[y] - s), sigmoid(cut[y + 1] - s)
        chance = np.maximum(high - low, 1e-9)
        d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
        d_low[y == 0], d_high[y == k] = 0, 0
        to_cut = np.bincount(y, d_low, k + 2)[1 : k + 1] - np.bincount(y + 1, d_high, k + 2)[1 : k + 1]
        to_gaps = np.exp(t[1:]) * np.cumsum(to_cut[::-1])[::-1][1:]
        return np.r_[(d_high - d_low).astype(np.float32) @ z / len(y) + 10 * penalty * w, to_cut.sum() / len(y), to_gaps / len(y)]

    p = descend(gradient, start, steps, rate=0.02)
    weights = p[: x.shape[1]] / spread
    return OrdinalModel(grades, weights, thresholds(p[x.shape[1] :]) + x.mean(0) @ weights)


def grade_documents(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality", per_label: int = 3000, id_col: str = "doc_id", text_col: str = "text", into: str = "grade"
) -> DataFrame:
    """Documents plus a struct column `into`: expected (mean grade) and above, an array of tail chances.

    above[k] is the chance of a grade higher than the k-th lowest. The model is
    fitted on at most `per_label` labelled documents of each grade; with one
    grade or none, every text gets it (0 without labels) and `above` is empty.
    Null texts count as empty.
    """
    sample = labelled_sample(documents, labels, label_col, per_label, id_col, text_col)

    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        parts = [_features(column.slice(i, 500)).astype(np.float32) for i in range(0, len(column), 500)]
        return pa.array([row.tobytes() for part in parts for row in part], pa.binary())

    rows = sample.select("id", "label", features("text").alias("x")).toPandas().sort_values("id", kind="stable")
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, WIDTH)
    model = fit_ordinal(x, rows["label"].to_numpy(np.int64))

    @F.arrow_udf("expected double, above array<double>")
    def graded(column: pa.Array) -> pa.Array:
        parts = [_features(column.slice(i, 2000), model.weights) for i in range(0, len(column), 2000)]
        tails = model.tails(np.concatenate(parts) if parts else np.empty(0))
        expected = model.grades[0] + tails @ np.diff(model.grades)
        offsets = pa.array(np.arange(len(tails) + 1, dtype=np.int32) * tails.shape[1])
        return pa.StructArray.from_arrays([pa.array(expected.astype(np.float64)), pa.ListArray.from_arrays(offsets, pa.array(tails.ravel()))], ["expected", "above"])

    return documents.withColumn(into, graded(text_col))
