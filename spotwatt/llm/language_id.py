"""Telling a text's language with a small convolutional network over its bytes.

The network looks at windows of fixed length: an embedding of each byte, filters
of several widths, the largest response of each filter, and a softmax over the
languages.  It is trained on the planning machine on a bounded number of windows;
tasks apply it to every window of every text and average what it says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.llm.storage import ragged, text_bytes, text_slices

UNKNOWN = "und"
WINDOW = 128  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
EMBEDDING = 8
# Windows classified at once.
BATCH = 256


def _folded() -> np.ndarray:
    """Byte values with A-Z as a-z."""
    table = np.arange(256)
    table[0x41:0x5B] += 0x20
    return table


def _columns(x: np.ndarray, width: int) -> np.ndarray:
    """Each run of ``width`` embedded bytes as one row: (windows, places, width * EMBEDDING)."""
    n, length, depth = x.shape
    step = x.strides
    return np.lib.stride_tricks.as_strided(x, (n, length - width + 1, width * depth), (step[0], step[1], step[2]), writeable=False)


@dataclass
class ByteNetwork:
    """Weights by name: ``embedding``, ``filter<width>``, ``bias<width>``, ``out``, ``out_bias``."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        weights = {"embedding": normal(256, EMBEDDING, scale=0.5)}
        for width in WIDTHS:
            weights[f"filter{width}"] = normal(width * EMBEDDING, FILTERS, scale=(width * EMBEDDING) ** -0.5)
            weights[f"bias{width}"] = np.zeros(FILTERS, np.float32)
        weights["out"] = normal(len(WIDTHS) * FILTERS, len(languages), scale=0.1)
        weights["out_bias"] = np.zeros(len(languages), np.float32)
        return cls(languages, weights)

    def _features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Embedded bytes, each filter's largest response, and the places of those."""
        x = self.weights["embedding"][windows]
        largest, places = [], []
        for width in WIDTHS:
            response = _columns(x, width).reshape(-1, width * EMBEDDING) @ self.weights[f"filter{width}"]
            response = response.reshape(len(windows), -1, FILTERS)
            largest.append(response.max(1) + self.weights[f"bias{width}"])
            places.append(response)
        return x, np.tanh(np.concatenate(largest, axis=1)), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for windows of byte values (rows)."""
        return self._softmax(self._features(windows)[1])

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights["out"] + self.weights["out_bias"]
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        x, features, responses = self._features(windows)
        error = self._softmax(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        out = {"out": features.T @ error, "out_bias": error.sum(0)}
        back = (error @ self.weights["out"].T) * (1 - features**2)
        of_x = np.zeros_like(x)
        rows = np.arange(len(windows))[:, None]
        for i, width in enumerate(WIDTHS):
            own = back[:, i * FILTERS: (i + 1) * FILTERS]
            at = responses[i].argmax(1)
            runs = _columns(x, width)[rows, at]  # (windows, filters, width * EMBEDDING)
            out[f"filter{width}"] = np.einsum("nf,nfk->kf", own, runs)
            out[f"bias{width}"] = own.sum(0)
            spread = own[:, :, None] * self.weights[f"filter{width}"].T[None]
            for k in range(width):
                np.add.at(of_x, (rows, at + k), spread[:, :, k * EMBEDDING: (k + 1) * EMBEDDING])
        out["embedding"] = np.zeros_like(self.weights["embedding"])
        np.add.at(out["embedding"], windows, of_x)
        return out


def fit(windows: np.ndarray, labels: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Train a network with Adam on byte windows (rows) and their languages, drawing languages evenly."""
    languages = sorted(set(labels))
    network, random = ByteNetwork.fresh(languages, seed), np.random.default_rng(seed)
    target = np.array([languages.index(x) for x in labels])
    share = 1 / np.bincount(target)[target]
    share /= share.sum()
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    steps = epochs * -(-len(target) // 64)
    for step in range(1, steps + 1):
        chosen = random.choice(len(target), 64, p=share)
        for name, gradient in network.gradients(windows[chosen], target[chosen]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient**2
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            network.weights[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return network


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded, with each window's text and its bytes of text."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    starts = ragged(np.zeros(len(sizes)), counts) * WINDOW
    lengths = np.minimum(WINDOW, sizes[text] - starts)
    windows = np.zeros((len(text), WINDOW), np.uint8)
    inside = np.arange(WINDOW) < lengths[:, None]
    windows[inside] = _folded().astype(np.uint8)[data]
    return windows, text, lengths


def train(labelled: DataFrame, texts_per_language: int = 400, sample_chars: int = 1024) -> ByteNetwork | None:
    """Train on ``labelled`` (key, text, lang); None if no row has both a text and a language.

    At most ``texts_per_language`` texts of each language are used, chosen by the
    hash of ``key``, and of each a stretch of ``sample_chars`` characters that
    starts at a place the hash decides.  ``lang`` is assumed to take few values.
    """
    draw = F.xxhash64("key", F.lit("sample"))
    known = labelled.where("lang IS NOT NULL AND length(text) > 0").select("key", "lang", "text", draw.alias("draw"))
    best = Window.partitionBy("lang").orderBy("draw", "key")
    keys = known.select("key", "lang", "draw").withColumn("place", F.row_number().over(best)).where(
        F.col("place") <= texts_per_language).select("key").distinct()
    first = F.pmod("draw", F.greatest(F.length("text") - sample_chars, F.lit(1))).cast("int") + 1
    rows = known.join(F.broadcast(keys), "key").select(
        "key", "lang", F.substring("text", first, F.lit(sample_chars)).alias("text")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["key", "text"])
    windows, text, lengths = cut_windows(pa.array(rows["text"], pa.string()))
    full = (lengths >= WINDOW // 2) | (np.bincount(text)[text] == 1)
    return fit(windows[full], rows["lang"].to_numpy()[text[full]].tolist())


def _identify(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    names = np.array(network.languages)
    for batch in text_slices(batches, max_bytes=1 << 20):
        windows, text, lengths = cut_windows(batch.column("text"))
        total = np.zeros((batch.num_rows, len(names)))
        for first in range(0, len(windows), BATCH):
            part = slice(first, first + BATCH)
            np.add.at(total, text[part], network.probabilities(windows[part]) * lengths[part, None])
        total /= np.maximum(total.sum(1, keepdims=True), 1e-12)
        yield pa.record_batch([batch.column("key"), pa.array(names[total.argmax(1)].tolist(), pa.string()),
                               pa.array(total.max(1)), batch.column("letters")], ["key", "lang_pred", "score", "letters"])


def identify(texts: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Predict the language of each row of ``texts`` (key, text) from all of its text.

    Returns ``key``, ``lang_pred`` and ``score``, the mean probability of that
    language over the text's bytes.  Null texts, texts without a letter, and all
    texts if there is no network are ``und`` with score 0.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return texts.select("key", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = texts.select("key", "text", letters.alias("letters")).mapInArrow(
        lambda b: _identify(b, network), "key BIGINT, lang_pred STRING, score DOUBLE, letters BOOLEAN")
    return found.select("key", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.least("score", F.lit(1.0))).otherwise(0.0).alias("score"))
