"""Classify texts by quality with learned vectors of hashed words and character n-grams.

Words, character n-grams and repeated runs of words hash to buckets, each with a
learned vector. A text is the sum of the mean vector of each kind, and a softmax
layer gives the probability of its label. Training is plain stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.tokens import hash_words, span_hasher, text_slices, windows
from gaugeflow.llm.training import bounded_sample, fold

BUCKETS = 1 << 17
WIDTHS = (2, 3, 4)
DIMENSIONS = 8
EPOCHS = 12
RATE = 0.5
MOST_TRAINING_ROWS = 3000
LEAST_SCORE = 0.3
#: Bucket of every run of three words that its text has had before.
REPEATED = 0


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (1 + hashes % np.uint64(BUCKETS - 1)).astype(np.int32)


def text_features(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature, and the text that each belongs to."""
    words = hash_words(data, at)
    owners = words.owners()
    yield _buckets(words.hashes), owners
    spans, text = span_hasher(data), np.repeat(np.arange(len(at) - 1), np.diff(at))
    for width in WIDTHS:
        starts = np.arange(max(0, len(data) - width + 1))
        starts = starts[text[starts] == text[starts + width - 1]] if len(starts) else starts
        yield _buckets(spans(starts, starts + width)), text[starts]
    runs = windows(words.hashes, range(3))
    whole = np.flatnonzero(owners[:len(runs)] == owners[len(owners) - len(runs):])
    runs, owners = runs[whole], owners[whole]
    order = np.lexsort((runs, owners))
    again = np.zeros(len(runs), bool)
    again[order[1:]] = (runs[order[1:]] == runs[order[:-1]]) & (owners[order[1:]] == owners[order[:-1]])
    yield np.where(again, REPEATED, _buckets(runs)), owners


def _collect_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets with their weight, the share of its kind."""
    for rows, data, at in text_slices(batches):
        parts = []
        for buckets, owners in text_features(data, at):
            n = np.bincount(owners, minlength=rows.num_rows)
            parts.append((owners.astype(np.int64) * BUCKETS + buckets, 1.0 / n[owners]))
        keys, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        weights = np.bincount(place, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.float32)
        cut = np.searchsorted(keys, np.arange(rows.num_rows + 1) * BUCKETS)
        buckets = (keys % BUCKETS).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows.column("label").cast(pa.int32()),
             pa.array([buckets[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
             pa.array([weights[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
            ["label", "buckets", "weights"])


def fit_vectors(texts: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS,
                rate: float = RATE) -> tuple[np.ndarray, float]:
    """Learn from (label, buckets, weights); returns each bucket's share of the log odds, and the bias.

    A softmax over two labels depends on the difference of their weights alone,
    so a bucket's vector acts on a score through one number.
    """
    draw = np.random.default_rng(1)
    vectors = draw.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(texts)):
            label, buckets, weights = texts[i]
            hidden = weights @ vectors[buckets]
            score = layer @ hidden + bias
            chance = np.exp(score - score.max())
            error = chance / chance.sum()
            error[label] -= 1
            back = error @ layer
            layer -= step * np.outer(error, hidden)
            bias -= step * 0.1 * error
            # Weights are small shares; without a larger step a rare bucket never moves.
            vectors[buckets] -= step * 10 * np.outer(weights, back)
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def _score(batches: Iterable[pa.RecordBatch], odds: np.ndarray, bias: float) -> Iterator[pa.RecordBatch]:
    for rows, data, at in text_slices(batches):
        total = np.full(rows.num_rows, bias)
        for buckets, owners in text_features(data, at):
            n = np.bincount(owners, minlength=rows.num_rows)
            total += np.bincount(owners, odds[buckets], rows.num_rows) / np.maximum(n, 1)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], ["doc_id", "score"])


def train_quality_model(labelled: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Learn from rows (doc_id, text, label 0 or 1); at most ``most_rows`` of them, null labels left out."""
    sample = bounded_sample(labelled.where("label IS NOT NULL"), most_rows).select("text", "label")
    rows = sample.mapInArrow(_collect_features, "label int, buckets binary, weights binary").toLocalIterator()
    return fit_vectors([(r["label"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["weights"], np.float32))
                        for r in rows])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Probability of label 1 for each row of ``docs`` (doc_id, text), from its whole text.

    A null or empty text gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score(batches, *shared.value), "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled = (docs.where(fold() != 0).select("doc_id", "text")
                .join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return score_quality(docs, train_quality_model(labelled)).select(
        "doc_id", (fold() == 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
