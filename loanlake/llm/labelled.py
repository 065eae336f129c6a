"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer texts are left out of training samples, which bounds what reaches the driver; all are scored.
MAX_TRAINING_CHARS = 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> pd.DataFrame:
    """Texts and 0/1 labels of up to ``rows_per_class`` documents of each class, held-out ones excluded.

    The choice follows a hash of the id, so it is the same in every run.  Rows without an id, text
    or label are left out; of several labels of a document the largest counts.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    usable = docs.select("doc_id", "text").where(F.length("text").between(1, MAX_TRAINING_CHARS))
    usable = usable.select("doc_id", F.xxhash64(F.col("doc_id").cast("long")).alias("order")).join(known, "doc_id")
    chosen = [usable.where(F.col("label") == c).orderBy("order", "doc_id").limit(rows_per_class) for c in (0, 1)]
    ids = {row.doc_id: row.label for part in chosen for row in part.select("doc_id", "label").collect()}
    if not ids:
        return pd.DataFrame({"text": pd.Series(dtype=str), "label": pd.Series(dtype=int)})
    picked = docs.sparkSession.createDataFrame(list(ids.items()), "doc_id long, label int")
    rows = docs.select("doc_id", "text").where(F.length("text").between(1, MAX_TRAINING_CHARS)).join(F.broadcast(picked), "doc_id")
    found = rows.select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"])
    return found.drop_duplicates("doc_id")[["text", "label"]].reset_index(drop=True)


def fit_scale(logits: np.ndarray, labels: np.ndarray, share: float | None = None) -> tuple[float, float]:
    """Scale and shift that turn logits into probabilities (logistic regression, lightly held to 1 and 0).

    ``share`` is the true share of label 1, where that of ``labels`` differs.
    """
    mean = labels.mean()
    share = mean if share is None else share
    weight = np.where(labels == 1, share / max(mean, 1e-9), (1 - share) / max(1 - mean, 1e-9))
    spread = max(1e-6, float(logits.std()))
    x, centre, w = (logits - logits.mean()) / spread, float(logits.mean()), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(w[0] * x + w[1], -30, 30)))
        off, v = weight * (p - labels), weight * p * (1 - p)
        gradient = np.array([(off * x).sum() + 0.01 * w[0], off.sum() + 0.01 * w[1]])
        hessian = np.array([[(v * x * x).sum() + 0.01, (v * x).sum()], [(v * x).sum(), v.sum() + 0.01]])
        w = w - np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return w[0] / spread, w[1] - w[0] * centre / spread
