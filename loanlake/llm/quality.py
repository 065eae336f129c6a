"""Quality scores by nearest-neighbour votes in a latent-semantic space.

A document has two kinds of terms: its words, and how they are written (the pattern of letters, digits
and marks of a word, and words that repeat the one before).  Term weights of a bounded labelled sample
are reduced to a few latent dimensions for each kind; every document is compared with all labelled
vectors, and its nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.labelled import held_out, training_sample
from loanlake.session import table_path

TRAINING_ROWS = 2_000  # of each class
TERMS = 4_096
LATENT = 48
NEIGHBOURS = 25
# Share of a cosine that words decide; the way they are written decides the rest.
WORD_SHARE = 0.2
GOOD_SCORE = 0.7

_KIND = bytearray(range(256))
for _c in range(256):
    _KIND[_c] = ord("0") if chr(_c).isdigit() and _c < 128 else ord("A") if 65 <= _c <= 90 else ord("a") if 97 <= _c <= 122 or _c > 127 else _c
_KIND = bytes(_KIND)


def term_counts(text: str | None) -> tuple[Counter, Counter]:
    """Counts of word patterns such as ``Aa``, ``a,`` or ``=`` (a repeated word), and of lower-cased words."""
    data = (text or "").encode("utf-8", "replace")
    kinds = np.frombuffer(data.translate(_KIND), np.uint8)
    letters = (kinds == 97) | (kinds == 65) | (kinds == 48)
    keep = np.ones(len(kinds), bool)
    keep[1:] = ~letters[1:] | (kinds[1:] != kinds[:-1])
    patterns, words = kinds[keep].tobytes().split(), data.split()
    written = Counter([b"=" if word == before else pattern for word, before, pattern in zip(words, [b"", *words], patterns)])
    return written, Counter(data.lower().split())


class LatentSpace:
    """The commonest terms of one kind and their projection to latent dimensions."""

    def __init__(self, frequency: Counter):
        common = sorted(frequency.items(), key=lambda x: (-x[1], x[0]))[:TERMS]
        self.terms = {term: i for i, (term, _) in enumerate(common)}
        self.frequency = np.array([n for _, n in common], np.float64)

    def encode(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms and the logarithms of their counts."""
        found = [(self.terms[t], n) for t, n in counts.items() if t in self.terms]
        at, n = np.array(found, np.int32).reshape(-1, 2).T
        return at, np.log1p(n).astype(np.float32)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], rounds: int = 20) -> None:
        """The leading right singular vectors of the weighted term matrix, by subspace iteration."""
        weight = (np.log((1 + len(rows)) / (1 + self.frequency)) + 0.1).astype(np.float32)
        matrix = np.zeros((len(rows), len(self.terms)), np.float32)
        for row, (at, n) in zip(matrix, rows):
            row[at] = n * weight[at]
        matrix /= np.maximum(1e-9, np.linalg.norm(matrix, axis=1, keepdims=True))
        basis = np.random.default_rng(3).normal(size=(len(self.terms), min(len(self.terms), LATENT + 16))).astype(np.float32)
        for _ in range(rounds if basis.size else 0):
            basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
        if basis.size:
            basis = basis @ np.linalg.svd(matrix @ basis, full_matrices=False)[2].T
        self.projection = basis[:, :LATENT] * weight[:, None]

    def vectors(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Unit vectors; zero for texts without a known term."""
        out = np.zeros((len(rows), self.projection.shape[1]), np.float32)
        for row, (at, n) in zip(out, rows):
            row[:] = n @ self.projection[at]
        return out / np.maximum(1e-9, np.linalg.norm(out, axis=1, keepdims=True))


class QualityModel:
    """Both latent spaces and the labelled vectors.  ``weights`` make up for classes sampled unequally."""

    def __init__(self, texts: list[str], labels: np.ndarray, weights: np.ndarray):
        frequencies = Counter(), Counter()
        for text in texts:
            for frequency, counts in zip(frequencies, term_counts(text)):
                frequency.update(counts.keys())
        self.spaces = [LatentSpace(f) for f in frequencies]
        self.labels, self.weights = labels, weights
        rows = self.encode(texts)
        for space, encoded in zip(self.spaces, rows):
            space.fit(encoded)
        self.vectors = self.latent(rows)

    def encode(self, texts: list[str | None]) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        rows = [[], []]
        for text in texts:
            for encoded, space, counts in zip(rows, self.spaces, term_counts(text)):
                encoded.append(space.encode(counts))
        return rows

    def latent(self, rows: list[list[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
        written, words = (space.vectors(encoded) for space, encoded in zip(self.spaces, rows))
        return np.hstack([written * np.sqrt(1 - WORD_SHARE), words * np.sqrt(WORD_SHARE)]).astype(np.float32)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of the neighbours' similarity that speaks for quality, in blocks of documents."""
        prior = float((self.weights * self.labels).sum() / max(1e-9, self.weights.sum())) if len(self.labels) else 0.5
        out = np.full(len(texts), prior)
        for at in range(0, len(texts) if len(self.labels) else 0, 512):
            cosines = self.latent(self.encode(texts[at:at + 512])) @ self.vectors.T
            k = min(NEIGHBOURS, cosines.shape[1])
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(0, np.take_along_axis(cosines, nearest, 1)) ** 4 * self.weights[nearest]
            total = votes.sum(axis=1)
            said = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(1e-12, total)
            out[at:at + 512] = np.where(total > 1e-9, said, prior)
        return np.clip(out, 0, 1)


def fit_quality(texts: list[str], labels: np.ndarray, share: float | None = None) -> QualityModel:
    """Latent vectors of labelled texts.  ``share`` is the true share of label 1, where the sample's differs."""
    labels = np.asarray(labels, np.float64)
    mean = labels.mean() if len(labels) else 0.5
    share = mean if share is None else share
    balance = np.where(labels == 1, share / max(mean, 1e-9), (1 - share) / max(1 - mean, 1e-9))
    return QualityModel(texts, labels, balance)


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> QualityModel:
    sample = training_sample(docs, labels, "quality", rows_per_class)
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    share = known.agg(F.avg("quality")).first()[0]
    return fit_quality(sample.text.tolist(), sample.label.to_numpy(), share)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document; null and empty texts get the share of good documents."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a model fitted on labelled documents that aren't held out.

    Repeated rows are scored alike; a null id is scored and not held out; an empty table gives none.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = quality_scores(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
