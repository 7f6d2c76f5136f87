"""Score the toxicity of texts with a bidirectional recurrent network.

A text is read in overlapping windows of words.  Each word enters with what
training texts say of it: the log odds of toxic texts for the word itself, and the
mean and highest log odds of its character trigrams, which also serve for words
never seen.  Two gated recurrent networks read a window from both sides,
attention weighs their states, and a logistic output scores the window.  A text's
score is that of its worst window.

The network is trained in numpy on at most ``SAMPLE`` labelled texts of each class
and ``SAMPLE_WORDS`` words of each, chosen by a hash of their ids.  As labels are
for whole texts, each pass learns from the windows that score worst in them.
Without toxic examples every score is 0.  All windows of all texts are scored, in
batches over Arrow columns.

Letters count regardless of case, and everything else separates words.  Null
texts, empty texts and texts without letters score as a window without words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.llm.batches import held_out, read_table, slices, training_rows
from sirengrid.llm.shingles import column_bytes, hash_runs, word_bounds
from sirengrid.llm.quality_model import sigmoid

SAMPLE = 3_000
SAMPLE_WORDS = 20_000
TOXIC_FROM = 0.5
WINDOW, STRIDE = 32, 24
HIDDEN = 8
PASSES, STEPS_PER_PASS = 6, 60
TOXIC_IN_BATCH = 96
READ_TEXTS = 200
WORD_BUCKETS, TRIGRAM_BUCKETS = 1 << 18, 1 << 16
_SLICE = 500_000


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words: their buckets and rows; the trigram bucket at each byte; and each word's start and end."""
    raw, offsets = column_bytes(texts)
    capital = (raw >= 65) & (raw <= 90)
    raw = np.where(capital, raw + 32, raw).astype(np.uint8)
    letter = ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    if not letter.any():
        none = np.empty(0, np.int64)
        return none, none, none, np.empty((2, 0), np.int64)
    starts, ends = word_bounds(letter, offsets)
    spelled = np.where(letter, raw, 0).astype(np.uint32)
    spelled = np.concatenate([[0], spelled, [0]]).astype(np.uint32)
    trigrams = (spelled[:-2] * np.uint32(65_599) + spelled[1:-1]) * np.uint32(65_599) + spelled[2:]
    trigrams = ((trigrams * np.uint32(2_654_435_761)) >> np.uint32(16)).astype(np.int64)
    words = (hash_runs(raw, starts, ends) >> np.uint64(46)).astype(np.int64)
    return words, np.searchsorted(offsets, starts, side="right") - 1, trigrams, np.stack([starts, ends])


def log_odds(counts: np.ndarray, shrink: float) -> np.ndarray:
    """How much likelier each bucket is in toxic texts, as log odds; rare buckets stay near 0.

    ``counts`` has a row for clean texts and one for toxic ones.
    """
    clean, toxic = counts
    expected = toxic.sum() / max(1, clean.sum())
    return np.log((toxic + shrink * expected) / (clean * expected + shrink * expected) + 1e-9).astype(np.float32)


@dataclass
class ToxicityModel:
    """Log odds of words and trigrams, and the network's weights."""

    words: np.ndarray
    trigrams: np.ndarray
    weights: dict[str, np.ndarray]
    scale: tuple[float, float] = (1.0, 0.0)

    def inputs(self, read) -> np.ndarray:
        words, _, trigrams, (starts, ends) = read
        if not len(words):
            return np.empty((0, 4), np.float32)
        odds = self.trigrams[trigrams]
        sums = np.append(0, np.cumsum(odds, dtype=np.float64))
        bounds = np.minimum(np.column_stack([starts, ends]).ravel(), len(odds) - 1)
        highest = np.maximum(np.maximum.reduceat(odds, bounds)[::2], odds[ends - 1])
        length = ends - starts
        columns = [self.words[words], (sums[ends] - sums[starts]) / length, highest, np.log(length) - 1.5]
        return np.column_stack(columns).astype(np.float32)


def new_weights(seed: int = 17) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = {}
    for side in "fb":
        weights[f"{side}x"] = rng.normal(0, 0.5, (4, 3 * HIDDEN))
        weights[f"{side}h"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN))
        weights[f"{side}0"] = np.zeros(3 * HIDDEN)
    weights |= {"look": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "out0": np.zeros(1)}
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _gate(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def run_side(windows: np.ndarray, weights: dict, side: str, trace: list | None = None) -> np.ndarray:
    """States (place, window, unit) of one gated network; ``trace`` gets what the way back needs."""
    hidden = np.zeros((len(windows), HIDDEN), np.float32)
    states = np.empty((WINDOW, len(windows), HIDDEN), np.float32)
    back, both = weights[f"{side}h"], 2 * HIDDEN
    for place in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
        now, old = windows[:, place] @ weights[f"{side}x"] + weights[f"{side}0"], hidden @ back
        gates = _gate(now[:, :both] + old[:, :both])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(now[:, both:] + reset * old[:, both:])
        if trace is not None:
            trace.append((place, hidden, keep, reset, new, old[:, both:]))
        hidden = new + keep * (hidden - new)
        states[place] = hidden
    return states


def score_windows(windows: np.ndarray, weights: dict, traces: dict | None = None) -> np.ndarray:
    """Log odds of each window; ``windows`` holds the inputs of their words (window, place, input)."""
    sides = [run_side(windows, weights, s, None if traces is None else traces.setdefault(s, [])) for s in "fb"]
    states = np.concatenate(sides, axis=2)
    look = np.exp(np.clip(states @ weights["look"], -20, 20))
    look /= look.sum(axis=0)
    seen = np.einsum("twh,tw->wh", states, look)
    if traces is not None:
        traces |= {"states": states, "look": look, "seen": seen}
    return seen @ weights["out"] + weights["out0"]


def gradients(windows: np.ndarray, toxic: np.ndarray, weights: dict) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss, by backpropagation through attention and time."""
    traces: dict = {}
    slope = ((sigmoid(score_windows(windows, weights, traces)) - toxic) / len(toxic)).astype(np.float32)
    states, look, seen = traces["states"], traces["look"], traces["seen"]
    found = {"out": seen.T @ slope, "out0": slope.sum(keepdims=True)}
    to_seen = np.outer(slope, weights["out"])
    to_look = look * np.einsum("twh,wh->tw", states - seen, to_seen)
    found["look"] = np.einsum("twh,tw->h", states, to_look)
    to_states = look[:, :, None] * to_seen + to_look[:, :, None] * weights["look"]
    for side, units in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
        back, both = weights[f"{side}h"], 2 * HIDDEN
        sums = {name: np.zeros_like(weights[side + name]) for name in "xh0"}
        later = np.zeros((len(windows), HIDDEN), np.float32)
        for place, hidden, keep, reset, new, old in reversed(traces[side]):
            total = to_states[place][:, units] + later
            to_new = total * (1 - keep) * (1 - new**2)
            to_keep = total * (hidden - new) * keep * (1 - keep)
            to_reset = to_new * old * reset * (1 - reset)
            to_ready = np.concatenate([to_keep, to_reset, to_new], axis=1)
            to_old = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
            sums["x"] += windows[:, place].T @ to_ready
            sums["0"] += to_ready.sum(axis=0)
            sums["h"] += hidden.T @ to_old
            later = total * keep + to_old @ back.T
        found |= {side + name: value for name, value in sums.items()}
    return found


def windows_of(rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that cover all words, and their rows.

    Places after a row's last word point at the empty word, the input after the last one.
    """
    sizes = np.bincount(rows, minlength=count)
    first = np.cumsum(sizes) - sizes
    number = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    row = np.repeat(np.arange(count), number)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    places = start[:, None] + np.arange(WINDOW)
    return np.where(places < sizes[row][:, None], first[row][:, None] + places, len(rows)), row


def _with_empty_word(inputs: np.ndarray) -> np.ndarray:
    return np.concatenate([inputs, np.zeros((1, 4), np.float32)])


def fit_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Learn from labelled texts; each pass takes their worst windows."""
    # Texts are read some at a time, for arrays with a place for every byte are large.
    parts = [slice(a, a + READ_TEXTS) for a in range(0, len(texts), READ_TEXTS)]
    word_counts, trigram_counts = np.zeros((2, 2, WORD_BUCKETS)), np.zeros((2, 2, TRIGRAM_BUCKETS))
    for part in parts:
        words, rows, trigrams, (starts, ends) = read_words(texts[part])
        length = ends - starts
        letters = np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())
        letter_rows = np.repeat(rows, length)
        for half in (0, 1):
            for label in (0, 1):
                mine = (np.arange(len(toxic))[part] % 2 == half) & (toxic[part] == label)
                word_counts[half, label] += np.bincount(words[mine[rows]], minlength=WORD_BUCKETS)
                trigram_counts[half, label] += np.bincount(
                    trigrams[letters[mine[letter_rows]]], minlength=TRIGRAM_BUCKETS
                )

    def learn(words: np.ndarray, trigrams: np.ndarray) -> ToxicityModel:
        return ToxicityModel(log_odds(words, 5.0), log_odds(trigrams, 50.0), new_weights())

    # The network sees each text by the log odds from the other half, as it will see new texts.
    model = learn(word_counts.sum(axis=0), trigram_counts.sum(axis=0))
    others = [learn(word_counts[half], trigram_counts[half]) for half in (1, 0)]
    found, places = [], []
    for part in parts:
        read = read_words(texts[part])
        own = read[1] + part.start
        found.append(np.where((own % 2 == 0)[:, None], *(other.inputs(read) for other in others)))
        places.append(own)
    inputs, rows = _with_empty_word(np.concatenate(found)), np.concatenate(places)
    windows, row = windows_of(rows, len(toxic))
    scores = inputs[:, 0][windows].max(axis=1)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in model.weights.items()}
    rng, step = np.random.default_rng(17), 0
    for turn in range(PASSES):
        order = np.lexsort((-scores, row))
        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        # One window speaks for a toxic text; clean texts have none, so more of theirs are learnt.
        worst = order[(rank == 0) & (toxic[row[order]] == 1)]
        clean = order[(rank < 3) & (toxic[row[order]] == 0)]
        for _ in range(STEPS_PER_PASS):
            part = np.append(rng.choice(worst, TOXIC_IN_BATCH), rng.choice(clean, 256 - TOXIC_IN_BATCH) if len(clean) else [])
            part = part.astype(np.int64)
            step += 1
            for name, slope in gradients(inputs[windows[part]], toxic[row[part]], model.weights).items():
                mean, square = moments[name]
                moments[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
                change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
                model.weights[name] = (model.weights[name] - 0.02 * (1 - turn / PASSES) * change).astype(np.float32)
        scores = score_all(inputs, windows, model.weights)
    model.scale = calibrate(worst_of(scores, row, len(toxic)), toxic)
    return model


def calibrate(odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn the odds of worst windows into those of whole texts, by logistic regression.

    Both labels count a little at every text, so that the slope stays finite.
    """
    x, wanted = np.column_stack([odds, np.ones(len(odds))]), 0.002 + 0.996 * toxic
    found = np.array([1.0, 0.0])
    for _ in range(30):
        score = sigmoid(x @ found)
        curve = (x * (score * (1 - score))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (score - wanted))
        found = found - step / max(1.0, np.abs(step).max())
    return max(0.05, float(found[0])), float(found[1])


def score_all(inputs: np.ndarray, windows: np.ndarray, weights: dict) -> np.ndarray:
    parts = range(0, len(windows), 2048)
    return np.concatenate([score_windows(inputs[windows[a : a + 2048]], weights) for a in parts])


def worst_of(scores: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """The highest score of each row's windows; every row has one."""
    return np.maximum.reduceat(scores, np.searchsorted(row, np.arange(count))).astype(np.float64)


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability of the worst window of each text."""
    read = read_words(texts)
    windows, row = windows_of(read[1], len(texts))
    scores = score_all(_with_empty_word(model.inputs(read)), windows, model.weights)
    slope, shift = model.scale
    return sigmoid(slope * worst_of(scores, row, len(texts)) + shift)


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(``text``, ``toxic``) of a bounded sample: some texts of each class, up to some words of each."""
    known = training_rows(labels, "toxic").select("doc_id", "toxic").distinct()
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*by_hash).limit(sample).union(
        known.where("toxic = 0").orderBy(*by_hash).limit(sample)
    )
    text = F.coalesce("text", F.lit(""))
    cut = F.when(F.length(text) > 8 * SAMPLE_WORDS, F.array_join(F.slice(F.split(text, " "), 1, SAMPLE_WORDS), " "))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.coalesce(cut, text).alias("text"), "toxic"
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``score``): how likely each document is toxic, learnt from ``labels``."""
    sample = labelled_texts(docs, labels).toPandas().sort_values(["doc_id", "toxic"])
    toxic = sample["toxic"].to_numpy(dtype=np.int64)
    model = fit_toxicity(pa.array(sample["text"], pa.string()), toxic) if toxic.any() else None

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            scores = score_texts(batch.column("text"), model) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scores = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
