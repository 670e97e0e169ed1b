"""Text quality by a convolutional network over bytes, written in numpy.

Learned filters slide over the UTF-8 bytes of a whole document.  Their
strongest responses in each chunk of 512 bytes, with chunks overlapping by
half, go through a small hidden layer; its maxima and means over all chunks
give one probability.  Long documents are read in pieces, so memory does not
grow with their length.

The network learns on the driver from a bounded sample of labelled documents
(`MAX_ROWS_PER_CLASS` of each class), whose texts it reads whole, and only its weights, about 10 KB, travel to the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pooltrace.llm.common import balanced_sample, small_batches

WIDTH = 8  # bytes a filter sees
SHIFTS = range(0, WIDTH, 2)  # a filter looks at every second position
CODE = 4  # numbers that stand for a byte
FILTERS = 32
HIDDEN = 16
SEGMENT = 64  # responses are first pooled over so many bytes
CHUNK = 8  # segments in a chunk
STEP = 4  # segments from one chunk to the next
GAP = bytes(WIDTH - 1)
PIECE = 1 << 19  # bytes of text looked at together

MAX_ROWS_PER_CLASS = 3000
TRAINING_STEPS = 1000
BATCH = 24
LEARNING_RATE = 0.004
DECAY = 1e-4


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class ByteNetwork:
    """Weights of the network, with scoring and training."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "codes": normal(256, CODE, scale=0.5),
            "filters": normal(WIDTH * CODE, FILTERS, scale=(WIDTH * CODE) ** -0.5),
            "filter_bias": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS, HIDDEN, scale=(2 / FILTERS) ** 0.5),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": normal(2 * HIDDEN, scale=0.1),
            "out_bias": np.zeros(1, np.float32),
        }
        self.prior = 0.0

    def _layout(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Texts in one buffer, each between zeros and in whole segments, and their segments.

        The zeros before a text keep filters at the end of one from seeing the next.
        """
        segments = np.array([-(-(len(GAP) + len(t)) // SEGMENT) for t in texts])
        padded = [(GAP + t).ljust(n * SEGMENT, b"\0") for t, n in zip(texts, segments.tolist())]
        return np.frombuffer(b"".join(padded) + bytes(WIDTH), np.uint8), segments

    def _responses(self, codes: np.ndarray, first: int) -> np.ndarray:
        """Filter responses at every ``WIDTH``-th byte from ``first`` on, by segment."""
        n = len(codes) // WIDTH - 1
        windows = codes[first : first + n * WIDTH].reshape(n, WIDTH * CODE)
        return (windows @ self.weights["filters"]).reshape(-1, SEGMENT // WIDTH, FILTERS)

    def _pooled(self, data: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each segment."""
        codes = self.weights["codes"][data]
        best = self._responses(codes, SHIFTS[0]).max(axis=1)
        for first in SHIFTS[1:]:
            np.maximum(best, self._responses(codes, first).max(axis=1), out=best)
        return best

    @staticmethod
    def _chunks(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment numbers of every chunk, and how many chunks each text has."""
        counts = np.maximum(1, -(-(segments - CHUNK) // STEP) + 1)
        starts = np.cumsum(segments) - segments
        first = _ranges(np.zeros_like(counts), counts) * STEP
        last = np.repeat(segments, counts) - 1
        within = np.minimum(first[:, None] + np.arange(CHUNK), last[:, None])
        return within + np.repeat(starts, counts)[:, None], counts

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        w = self.weights
        seen = np.maximum(pooled + w["filter_bias"], 0)
        return np.maximum(seen @ w["hidden"] + w["hidden_bias"], 0)

    def _summaries(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximum and sum of the hidden layer over the chunks of each text, and their number."""
        data, segments = self._layout(texts)
        chunks, counts = self._chunks(segments)
        hidden = self._hidden(self._pooled(data)[chunks].max(axis=1))
        starts = np.cumsum(counts) - counts
        return np.maximum.reduceat(hidden, starts), np.add.reduceat(hidden, starts), counts

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of class 1 for each text; null counts as empty."""
        blobs = [(t or "").encode("utf-8", "replace") for t in texts]
        # Pieces of a long text start where one of its chunks would.
        stride = PIECE // (STEP * SEGMENT) * STEP * SEGMENT
        overlap = (CHUNK - STEP) * SEGMENT
        pieces = [
            (i, b[at : at + stride + overlap])
            for i, b in enumerate(blobs)
            for at in range(0, max(1, len(b) - overlap), stride)
        ]
        top = np.zeros((len(blobs), HIDDEN), np.float32)
        total, chunks = np.zeros((len(blobs), HIDDEN), np.float64), np.zeros(len(blobs))
        group: list[tuple[int, bytes]] = []
        size = 0
        for piece in [*pieces, None]:
            if group and (piece is None or size + len(piece[1]) > PIECE):
                owners = np.array([i for i, _ in group])
                most, sums, counts = self._summaries([b for _, b in group])
                np.maximum.at(top, owners, most)
                np.add.at(total, owners, sums)
                np.add.at(chunks, owners, counts)
                group, size = [], 0
            if piece is not None:
                group.append(piece)
                size += len(piece[1])
        features = np.concatenate([top, total / np.maximum(chunks, 1)[:, None]], axis=1)
        logit = features @ self.weights["out"] + self.weights["out_bias"] + self.prior
        return 1 / (1 + np.exp(-logit.astype(np.float64)))

    def _gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        data, segments = self._layout(texts)
        codes = w["codes"][data]
        responses = np.stack([self._responses(codes, first) for first in SHIFTS], axis=2)
        responses = responses.reshape(len(responses), -1, FILTERS)
        place = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, place[:, None], 1)[:, 0]
        chunks, counts = self._chunks(segments)
        choice = pooled[chunks].argmax(axis=1)
        segment = np.take_along_axis(chunks, choice, 1)
        filters = np.arange(FILTERS)
        raw = pooled[segment, filters] + w["filter_bias"]
        seen = np.maximum(raw, 0)
        before = seen @ w["hidden"] + w["hidden_bias"]
        hidden = np.maximum(before, 0)

        owner = np.repeat(np.arange(len(texts)), counts)
        starts = np.cumsum(counts) - counts
        most = np.maximum.reduceat(hidden, starts)
        mean = np.add.reduceat(hidden, starts) / counts[:, None]
        features = np.concatenate([most, mean], axis=1)
        error = 1 / (1 + np.exp(-(features @ w["out"] + w["out_bias"]))) - labels
        error = (error / len(texts)).astype(np.float32)

        from_max, from_mean = np.split(error[:, None] * w["out"], 2, axis=1)
        d_hidden = (from_mean / counts[:, None])[owner]
        best = [starts[i] + hidden[s : s + c].argmax(axis=0) for i, (s, c) in enumerate(zip(starts, counts))]
        np.add.at(d_hidden, (np.array(best), np.arange(HIDDEN)), from_max)
        d_hidden *= before > 0
        d_raw = (d_hidden @ w["hidden"].T) * (raw > 0)

        at = segment * SEGMENT + place[segment, filters] * SHIFTS.step
        window = data[at[..., None] + np.arange(WIDTH)]
        inputs = w["codes"][window].reshape(*at.shape, WIDTH * CODE)
        d_inputs = (d_raw[..., None] * w["filters"].T).reshape(-1, CODE)
        flat = window.reshape(-1)
        return {
            "codes": np.stack([np.bincount(flat, d_inputs[:, i], 256) for i in range(CODE)], axis=1),
            "filters": np.einsum("kfi,kf->if", inputs, d_raw),
            "filter_bias": d_raw.sum(axis=0),
            "hidden": seen.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "out": error @ features,
            "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0) -> None:
        """Train on batches holding as many texts of either class."""
        rng = np.random.default_rng(seed)
        classes = [np.flatnonzero(labels == value) for value in (0, 1)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        average = dict(self.weights)
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(c, BATCH // 2) for c in classes])
            gradients = self._gradients([texts[i] for i in chosen], labels[chosen])
            rate = LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, gradient in gradients.items():
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                square[name] = 0.99 * square[name] + 0.01 * gradient**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = self.weights[name] - np.float32(rate) * (change + DECAY * self.weights[name])
                average[name] = 0.98 * average[name] + 0.02 * self.weights[name]
        self.weights = {name: value.astype(np.float32) for name, value in average.items()}


def trained_network(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    learn: Column,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
) -> ByteNetwork | None:
    """Fit a network to ``labels(doc_id, <label>)`` of the rows that ``learn`` allows.

    Training sees both classes equally often; scores are then set right for
    how frequent they are.  None if there is no text of one class.
    """
    small_batches(docs.sparkSession)
    counts = {r[0]: r[1] for r in labels.filter(learn).groupBy(label).count().collect()}
    sample = balanced_sample(docs, labels, label, learn, max_rows_per_class)
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.label, r.text))
    truth = np.array([r.label for r in rows])
    if len(set(truth.tolist())) < 2:
        return None
    network = ByteNetwork()
    network.fit([r.text.encode("utf-8", "replace") for r in rows], truth)
    network.prior = float(np.log(counts[1] / counts[0]))
    return network


def quality_score(text: Column, network: ByteNetwork | None) -> Column:
    """Probability that a text is of class 1, from its bytes alone.

    Null and empty texts are scored as texts without bytes.  Without a
    network, for want of labels, every score is 0.5.
    """
    if network is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.score(texts.tolist()))

    return score(text)
