"""Score the quality of texts from trusted examples and unlabelled ones.

Only examples of good documents are labelled.  The model, a small neural network
on features of style and repetition, minimises the non-negative unbiased risk of
positive-unlabelled learning: the unlabelled texts count as poor, less what the
good ones among them would cost, and that difference may not fall below zero.  It
needs the share of good documents.  That is estimated first: a network tells
trusted from unlabelled texts, and the share is the least ratio of unlabelled to
trusted texts among those that it scores above any threshold.

Features are read from whole texts, in numpy over Arrow columns.  The network is
fitted on at most ``SAMPLE`` trusted and ``SAMPLE`` unlabelled documents, chosen by
a hash of their ids.  Without trusted documents, every score is the prior 0.5.

Null and empty texts have the features of a text without characters, and a score
like any other.  Equal texts have equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.llm.batches import held_out, read_table, slices, training_rows
from sirengrid.llm.shingles import column_bytes, distinct, hash_runs, not_space, shingles, word_bounds
from sirengrid.operators.joins import freeze

SAMPLE = 20_000
GOOD_FROM = 0.3
HIDDEN = 16
STEPS = 600
_SLICE = 1_000_000


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks each row has."""
    sums = np.append(0, np.cumsum(marks, dtype=np.int64))
    return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(np.float64)


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text: length, kinds of characters, and repetition."""
    raw, offsets = column_bytes(texts)
    rows = len(offsets) - 1
    starts, ends = word_bounds(not_space(raw), offsets) if len(raw) else (np.empty(0, np.int64),) * 2
    words = hash_runs(raw, starts, ends) if len(raw) else np.empty(0, np.uint64)
    row = np.searchsorted(offsets, starts, side="right") - 1
    chars, count = np.diff(offsets) + 1.0, np.bincount(row, minlength=rows) + 1.0

    lower = (raw >= 97) & (raw <= 122)
    upper = (raw >= 65) & (raw <= 90)
    digit = (raw >= 48) & (raw <= 57)
    stop = (raw == 44) | (raw == 46)
    symbol = (raw > 32) & (raw < 128) & ~(lower | upper | digit | stop)
    shares = [_per_row(mark, offsets) / chars for mark in (lower, upper, digit, stop, symbol, raw == 10, raw >= 128)]

    def different(width: int) -> np.ndarray:
        grams, own = shingles(words, row, width)
        return (np.bincount(distinct(grams, own)[1], minlength=rows) + 1) / (np.bincount(own, minlength=rows) + 1)

    again = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    repeats = np.bincount(row[1:][again], minlength=rows) / count if len(words) else np.zeros(rows)
    lone = np.bincount(row[ends - starts == 1], minlength=rows) / count
    ended = np.bincount(row[symbol[ends - 1]], minlength=rows) / count if len(words) else np.zeros(rows)
    columns = [np.log(count), np.log(chars / count), *shares, different(1), different(3), repeats, lone, ended]
    return np.column_stack(columns).astype(np.float32)


class Network:
    """One hidden layer on standardised features; gives log odds."""

    def __init__(self, features: np.ndarray, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
        width = features.shape[1]
        self.weights = [
            rng.normal(0, width**-0.5, (width, HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0, HIDDEN**-0.5, HIDDEN),
            np.zeros(1),
        ]

    def _hidden(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = np.clip((features - self.mean) / self.spread, -8, 8)
        return scaled, np.tanh(scaled @ self.weights[0] + self.weights[1])

    def odds(self, features: np.ndarray) -> np.ndarray:
        return self._hidden(features)[1] @ self.weights[2] + self.weights[3]

    def fit(self, features: np.ndarray, slopes: Callable[[np.ndarray], np.ndarray], steps: int = STEPS) -> Network:
        """Follow the risk's gradient; ``slopes`` gives it for the log odds of all rows."""
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        scaled = np.clip((features - self.mean) / self.spread, -8, 8)
        for step in range(1, steps + 1):
            hidden = np.tanh(scaled @ self.weights[0] + self.weights[1])
            slope = slopes(hidden @ self.weights[2] + self.weights[3])
            back = np.outer(slope, self.weights[2]) * (1 - hidden**2)
            gradients = [scaled.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
            for k, gradient in enumerate(gradients):
                gradient = gradient + 1e-4 * self.weights[k]
                mean, square = moments[k]
                moments[k] = mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
                rate = 0.02 * (1 - step / (steps + 1))
                self.weights[k] = self.weights[k] - rate * (mean / (1 - 0.9**step)) / (
                    np.sqrt(square / (1 - 0.99**step)) + 1e-8
                )
        return self


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    Half of the rows fit a network that tells the two sets apart, the others are
    scored.  Above a high enough threshold only good texts remain, and there the
    sets differ just by that share.  Thresholds keep at least half of the trusted
    texts, so that the ratios rest on enough rows.
    """
    features = np.concatenate([trusted[::2], unlabelled[::2]])
    labels = np.append(np.ones(len(trusted[::2])), np.zeros(len(unlabelled[::2])))
    scale = np.where(labels == 1, 1 / max(1, labels.sum()), 1 / max(1, (1 - labels).sum()))
    network = Network(features).fit(features, lambda odds: (sigmoid(odds) - labels) * scale)
    good, mixed = np.sort(network.odds(trusted[1::2])), np.sort(network.odds(unlabelled[1::2]))
    if not len(good) or not len(mixed):
        return 0.5
    cuts = np.quantile(good, np.linspace(0, 0.5, 51))
    above = lambda scores: (len(scores) - np.searchsorted(scores, cuts)) / len(scores)
    return float(np.clip((above(mixed) / above(good)).min(), 0.05, 0.98))


def fit_quality(trusted: np.ndarray, unlabelled: np.ndarray) -> Network:
    """Minimise the non-negative risk for the estimated share of good texts."""
    prior, n = estimate_prior(trusted, unlabelled), len(trusted)
    features = np.concatenate([trusted, unlabelled])

    def slopes(odds: np.ndarray) -> np.ndarray:
        score = sigmoid(odds)
        loss = np.logaddexp(0, odds)  # of calling a text poor
        poor_risk = loss[n:].mean() - prior * loss[:n].mean()
        # A negative risk of the poor means overfitting: its gradient is then undone.
        sign = 1.0 if poor_risk >= 0 else -1.0
        good_part = prior * ((score[:n] - 1) * (sign > 0) - sign * score[:n]) / n
        return np.append(good_part, sign * score[n:] / len(unlabelled))

    return Network(features).fit(features, slopes)


def read_features(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``features``) of every document."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            found = text_features(batch.column("text"))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, found.ravel())], ["doc_id", "features"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, features array<float>")


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(``doc_id``, ``score``): how likely each document is good, learnt from ``labels`` with quality 1."""
    features = freeze(read_features(docs))

    def some(rows: DataFrame) -> np.ndarray:
        chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("features").toPandas()
        return np.array(chosen["features"].tolist(), dtype=np.float32)

    good = training_rows(labels, "quality").where("quality = 1").select("doc_id").distinct()
    trusted, unlabelled = some(features.join(good, "doc_id", "left_semi")), some(features.where(~held_out(F.col("doc_id"))))
    network = fit_quality(trusted, unlabelled) if len(trusted) > 1 and len(unlabelled) > 1 else None

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = sigmoid(network.odds(rows)) if network else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(score, f"doc_id {kind}, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scores = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
