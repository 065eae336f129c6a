"""Toxicity scores from subword embeddings averaged into a linear softmax.

Every character n-gram has a small vector, so an unseen spelling shares most of its vectors with
known ones.  A text is read in overlapping windows; the vectors of a window's n-grams are averaged
and classified, and the most toxic window decides, so a long clean text can't dilute an insult.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.labelled import fit_scale, held_out, training_sample
from loanlake.session import table_path

NGRAMS = (4, 5, 6)
BUCKETS = 1 << 16
DIMENSIONS = 4
WINDOW, STRIDE = 400, 200
TRAINING_ROWS = 2_000  # of each class
TOXIC_SCORE = 0.3
# Likelihood ratio from which an n-gram counts as telling; chance alone reaches it once in 16,000 n-grams.
TELLING = 16.0

# ASCII other than letters and digits separates words.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def ngram_buckets(text: str) -> np.ndarray:
    """A row per position and a column per n-gram length; BUCKETS where an n-gram spans words.

    A word that repeats in place is read once, else a window could hold nothing but its n-grams.
    """
    words = text.encode("utf-8", "replace").lower().translate(_PLAIN).split()
    read = b" ".join([word for word, before in zip(words, [b"", *words]) if word != before])
    data = np.frombuffer(b" " + read + b" " * (1 + max(NGRAMS)), np.uint8)
    n = len(data) - max(NGRAMS)
    codes, space = data.astype(np.uint32), data == 32
    out = np.empty((n, len(NGRAMS)), np.uint32)
    mixed, inner, last = codes[:n] + np.uint32(1), np.zeros(n, bool), 0
    for k in range(1, max(NGRAMS)):
        mixed = (mixed * np.uint32(0x01000193)) ^ codes[k:k + n]
        if k > 1:
            inner |= space[k - 1:k - 1 + n]
        if k + 1 in NGRAMS:
            bucket = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(16)
            out[:, last] = np.where(inner, BUCKETS, bucket)
            last += 1
    return out


def window_starts(positions: int) -> np.ndarray:
    return np.arange(0, max(1, positions - WINDOW + STRIDE), STRIDE)


class ToxicityModel:
    """Per-bucket contributions to the toxic logit, with a calibrated scale for whole texts."""

    def __init__(self, weights: np.ndarray, bias: float, scale: float = 1.0, shift: float = 0.0):
        self.weights, self.bias, self.scale, self.shift = weights.astype(np.float32), bias, scale, shift

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        """The toxic logit of each window."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets].sum(axis=1, dtype=np.float64))])
        counts = np.concatenate([[0], np.cumsum((buckets < BUCKETS).sum(axis=1))])
        starts = window_starts(len(buckets))
        ends = np.minimum(starts + WINDOW, len(buckets))
        return (sums[ends] - sums[starts]) / np.maximum(1, counts[ends] - counts[starts]) + self.bias

    def score(self, text: str | None) -> float:
        logit = max((float(self.logits(ngram_buckets(part)).max()) for part in _parts(text or "")), default=self.bias)
        return float(1 / (1 + np.exp(-np.clip(self.scale * logit + self.shift, -30, 30))))


def _parts(text: str, size: int = 1 << 20) -> list[str]:
    """A very long text in pieces that overlap by a window."""
    return [text[i:i + size + WINDOW] for i in range(0, max(1, len(text)), size)]


def telling_ngrams(buckets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The buckets that occur in more toxic than clean texts beyond what chance gives (likelihood ratio).

    Most n-grams of a toxic text are harmless, and a small sample would tie the label to those.
    """
    seen = np.zeros((2, BUCKETS + 1))
    for found, label in zip(buckets, labels):
        seen[label, np.unique(found)] += 1
    texts = np.bincount(labels, minlength=2)[:, None]
    share = seen.sum(axis=0) / texts.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(seen * np.log(seen / (texts * share))) + np.nan_to_num((texts - seen) * np.log((texts - seen) / (texts * (1 - share))))
    telling = (2 * ratio.sum(axis=0) > TELLING) & (seen[1] / texts[1] > seen[0] / texts[0])
    return np.flatnonzero(telling[:BUCKETS])


def _fit_windows(
    windows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, ngrams: int, epochs: int = 30, seed: int = 3
) -> tuple[np.ndarray, float]:
    """Trains n-gram vectors and softmax weights together.

    ``windows`` numbers the n-grams of each window, ``ngrams`` standing for any without a vector;
    ``sizes`` counts all n-grams of a window.  Gives each n-gram's share of the toxic logit, and the bias.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (ngrams, DIMENSIONS))
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    state = [np.full(x.shape, 1e-8) for x in (vectors, softmax, bias)]
    balance = np.where(labels == 1, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 256):
            rows = order[at:at + 256]
            cells = windows[rows] + (ngrams + 1) * np.arange(len(rows))[:, None]
            bags = np.bincount(cells.ravel(), minlength=len(rows) * (ngrams + 1)).reshape(len(rows), -1)[:, :ngrams]
            bags = bags / np.maximum(1, sizes[rows])[:, None]
            mean = bags @ vectors
            scores = mean @ softmax + bias
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            p *= (balance[rows] / len(rows))[:, None]
            for value, gradient, seen, rate in zip((vectors, softmax, bias), (bags.T @ (p @ softmax.T), mean.T @ p, p.sum(axis=0)), state, (0.3, 0.1, 0.1)):
                seen += gradient * gradient
                value -= rate * gradient / np.sqrt(seen)
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def fit_toxicity(texts: list[str], labels: np.ndarray, share: float | None = None) -> ToxicityModel:
    """Fits on whole-text labels: of a toxic text only the worst window counts as toxic.

    A fifth of the texts is kept aside to calibrate the scores.  ``share`` is the true share of toxic
    texts, where the sample's differs.  Without both classes every text scores the share of toxic
    texts (0 without any labels).
    """
    labels = np.asarray(labels, np.int64)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 1e-6
        return ToxicityModel(np.zeros(BUCKETS + 1), float(np.log(share / (1 - share))))
    buckets = [ngram_buckets(t) for t in texts]
    aside = np.arange(len(texts)) % 5 == 4
    if len(set(labels[~aside].tolist())) < 2 or len(set(labels[aside].tolist())) < 2:
        aside[:] = False
    train = np.flatnonzero(~aside)
    telling = telling_ngrams([buckets[i] for i in train], labels[train])
    number = np.full(BUCKETS + 1, len(telling))
    number[telling] = np.arange(len(telling))
    # The first windows are those with most telling n-grams.
    model = ToxicityModel(number < len(telling), 0.0)
    for _ in range(3):
        rows, sizes, marks = [], [], []
        for i in train:
            starts = window_starts(len(buckets[i]))
            for start in starts[np.argsort(-model.logits(buckets[i]), kind="stable")[: 1 if labels[i] else 6]]:
                part = buckets[i][start:start + WINDOW]
                rows.append(np.pad(number[part], ((0, WINDOW - len(part)), (0, 0)), constant_values=len(telling)).ravel())
                sizes.append((part < BUCKETS).sum())
                marks.append(labels[i])
        weights = np.zeros(BUCKETS + 1)
        weights[telling], bias = _fit_windows(np.array(rows), np.array(sizes), np.array(marks), len(telling))
        model = ToxicityModel(weights, bias)
    use = np.flatnonzero(aside) if aside.any() else train
    logits = np.array([model.logits(buckets[i]).max() for i in use])
    model.scale, model.shift = fit_scale(logits, labels[use], share)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> ToxicityModel:
    sample = training_sample(docs, labels, "toxic", rows_per_class)
    # The sample's mix of classes depends on how many rows there are; a score has to mean the same at every size.
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    share = known.agg(F.avg("toxic")).first()[0]
    return fit_toxicity(sample.text.tolist(), sample.label.to_numpy(), share)


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """The score of ``text``, 0 to 1; null and empty texts score what no evidence gives."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score(docs["text"].cast("string"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below TOXIC_SCORE, with all their columns."""
    scored = docs.withColumn("__toxic", toxicity_score(docs, train_toxicity(docs, labels)))
    return scored.where(F.col("__toxic") < TOXIC_SCORE).select(*[F.col(f"`{name}`") for name in docs.columns])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a model fitted on labelled documents that aren't held out.

    Repeated rows are scored alike; a null id is scored and not held out; an empty table gives none.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
