"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MOST_LABELS = 100


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id", text_col: str = "text", where: Column | None = None
) -> DataFrame:
    """(id, text, label) of at most `per_label` documents of each label, chosen by a hash of the id.

    The labels are few distinct integers. Rows without an id or label don't
    count. The chosen ids are broadcast, so texts aren't shuffled.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).dropna()
    if where is not None:
        known = known.where(where)
    values = sorted(r[0] for r in known.select("label").distinct().take(MOST_LABELS + 1))
    if len(values) > MOST_LABELS:
        raise ValueError(f"{label_col} has over {MOST_LABELS} different values: it is no grade")
    parts = [known.where(F.col("label") == v).orderBy(F.xxhash64("_id"), "_id").limit(per_label) for v in values]
    chosen = reduce(DataFrame.unionAll, parts) if parts else known.limit(0)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("id", "text", "label")


def descend(gradient, start: np.ndarray, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimises a smooth function from its gradient (Adam)."""
    x, m, v = start.astype(np.float64).copy(), 0.0, 0.0
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-9)
    return x


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
