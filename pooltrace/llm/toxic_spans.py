"""Toxic passages by a linear-chain conditional random field over words.

Each word is tagged toxic or not.  A word speaks for either tag by its form
and its first and last letters, and neighbouring tags depend on each other.
Forward-backward gives the probability that a word is toxic; adjoining toxic
words form a span, and the probabilities of all words of a text add up to its
score.

Only whole documents carry labels, so the words to learn from are labelled
first: toxic are those whose form or first letters turn up in toxic documents
far too often for chance and hardly ever in clean ones.

Everything is learnt on the driver from a bounded sample of labelled documents
(`MAX_ROWS_PER_CLASS` of each class), whose texts it reads whole.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pooltrace.llm.common import balanced_sample, small_batches

WORD = re.compile(r"\w+")
FEATURES = 1 << 18
PREFIXES, SUFFIX = (4, 5, 6, 7, 8), 3
MAX_CLEAN_SHARE = 0.1
MIN_DOCUMENTS = 3

MAX_ROWS_PER_CLASS = 1200
TRAINING_STEPS = 40
LEARNING_RATE = 0.3
DECAY = 1e-3
MAX_REMEMBERED = 500_000

SPANS = "struct<score: double, spans: array<struct<start: bigint, stop: bigint>>>"


def _evidence(word: str) -> list[str]:
    """The word itself, and its beginnings if letters follow them."""
    return [f"={word}", *(word[:n] for n in PREFIXES if len(word) > n)]


def _features(word: str) -> list[int]:
    parts = [*_evidence(word), f"~{word[-SUFFIX:]}"]
    return [crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def _running(steps: np.ndarray) -> np.ndarray:
    """Row vectors after each of many 2x2 matrices, from (1, 1) on, scaled to sum 1.

    The sequence is cut into about as many blocks as each has steps.  The
    product of every block, found for all blocks at once, gives the vectors
    with which the blocks start.
    """
    n = len(steps)
    length = int(np.ceil(np.sqrt(n)))
    blocks = -(-n // length)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2), (blocks * length - n, 2, 2))])
    padded = np.ascontiguousarray(padded.reshape(blocks, length, 2, 2).swapaxes(0, 1))

    product = np.broadcast_to(np.eye(2), (blocks, 2, 2))
    for step in padded:
        product = product[:, :, :1] * step[:, None, 0] + product[:, :, 1:] * step[:, None, 1]
        product /= product.sum(axis=(1, 2), keepdims=True)
    vector, starts = np.full(2, 0.5), []
    for block in product:
        starts.append(vector)
        vector = vector @ block
        vector = vector / vector.sum()

    states, state = np.empty((length, blocks, 2)), np.array(starts)
    for i, step in enumerate(padded):
        state = state[:, :1] * step[:, 0] + state[:, 1:] * step[:, 1]
        state /= state.sum(axis=1, keepdims=True)
        states[i] = state
    return states.swapaxes(0, 1).reshape(-1, 2)[:n]


class SpanTagger:
    """Weights of the random field, with tagging and training."""

    def __init__(self):
        self.weights = np.zeros(FEATURES)
        self.change = np.zeros((2, 2))  # from tag, to tag
        self.start = np.zeros(2)
        self.calibration = np.array([1.0, 0.0, 0.0])
        self._remembered: dict[str, float] = {}
        self._listed: list[float] = []

    def __getstate__(self) -> dict:
        used = np.flatnonzero(self.weights)
        return self.__dict__ | {"weights": (used, self.weights[used]), "_remembered": {}, "_listed": []}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.weights = np.zeros(FEATURES)
        self.weights[state["weights"][0]] = state["weights"][1]

    def _for_toxic(self, words: list[str]) -> np.ndarray:
        """How much each word speaks for the toxic tag."""
        known = self._remembered
        if len(known) > MAX_REMEMBERED:
            known.clear()
        if unknown := set(words).difference(known):
            self._listed = self._listed or self.weights.tolist()
            for word in unknown:
                known[word] = sum(map(self._listed.__getitem__, _features(word)))
        return np.fromiter(map(known.__getitem__, words), float, len(words))

    def _marginals(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities of each word, and those of each pair of neighbours.

        ``starts`` marks the first word of each text, which has no neighbour
        before it.
        """
        own = np.exp(np.stack([np.zeros_like(scores), np.clip(scores, -15, 15)], axis=1))
        steps = np.where(starts[:, None, None], np.exp(self.start), np.exp(self.change)) * own[:, None]
        ahead = _running(steps)
        back = np.full_like(ahead, 0.5)
        back[:-1] = _running(steps[:0:-1].swapaxes(1, 2))[::-1] if len(steps) > 1 else 0.5
        tags = ahead * back
        before = np.concatenate([np.full((1, 2), 0.5), ahead[:-1]])
        pairs = before[:, :, None] * steps * back[:, None]
        return tags / tags.sum(axis=1, keepdims=True), pairs / pairs.sum(axis=(1, 2), keepdims=True)

    def _summary(self, toxic: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Per text: log odds of its most toxic word, and of any toxic word at all."""
        toxic = np.clip(toxic, 1e-9, 1 - 1e-9)
        most = np.maximum.reduceat(toxic, firsts)
        none = np.add.reduceat(np.log1p(-toxic), firsts)  # log probability of no toxic word
        any_odds = np.log(-np.expm1(none)) - none
        return np.stack([np.log(most / (1 - most)), any_odds, np.ones(len(firsts))], axis=1)

    def _probabilities(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Toxic probability of every word of texts that have words, and where texts start."""
        sizes = np.array([len(t) for t in texts])
        firsts = np.cumsum(sizes) - sizes
        starts = np.zeros(sizes.sum(), bool)
        starts[firsts] = True
        scores = self._for_toxic([w for t in texts for w in t])
        return self._marginals(scores, starts)[0][:, 1], firsts

    def tag(self, texts: list[str | None]) -> list[tuple[float, list[tuple[int, int]]]]:
        """Score of each text, and the offsets of its toxic spans in code points."""
        found = [WORD.findall((t or "").lower()) for t in texts]
        filled = [i for i, words in enumerate(found) if words]
        results: list[tuple[float, list[tuple[int, int]]]] = [(0.0, [])] * len(texts)
        if not filled:
            return results
        toxic, firsts = self._probabilities([found[i] for i in filled])
        logits = np.clip(self._summary(toxic, firsts) @ self.calibration, -500, 500)
        scores = 1 / (1 + np.exp(-logits))
        for i, first, score in zip(filled, firsts.tolist(), scores.tolist()):
            tagged = np.flatnonzero(toxic[first : first + len(found[i])] > 0.5)
            results[i] = (score, _spans(texts[i], tagged) if len(tagged) else [])
        return results

    def fit(self, texts: list[str], labels: np.ndarray, prior: float, steps: int = TRAINING_STEPS) -> None:
        """Learn from labelled texts; ``prior`` is the log odds of class 1 outside the sample."""
        found = [WORD.findall(t.lower()) for t in texts]
        kept = [i for i, words in enumerate(found) if words]
        found, labels = [found[i] for i in kept], labels[kept]
        signs = toxic_signs(found, labels)

        words = [w for t in found for w in t]
        numbers: dict[str, int] = {}
        word = np.array([numbers.setdefault(w, len(numbers)) for w in words])
        sizes = np.array([len(t) for t in found])
        starts = np.zeros(len(words), bool)
        starts[np.cumsum(sizes) - sizes] = True
        features = [_features(w) for w in numbers]
        owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
        feature = np.concatenate(features)
        sign = np.array([not signs.isdisjoint(_evidence(w)) for w in numbers])
        truth = sign[word] & np.repeat(labels == 1, sizes)
        pairs = (np.roll(truth, 1) * 2 + truth)[~starts]
        seen_pairs = np.bincount(pairs, minlength=4).reshape(2, 2)
        seen_starts = np.bincount(truth[starts].astype(int), minlength=2)

        size = FEATURES + 6
        values, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
        scale = max(1, truth.sum())
        for step in range(1, steps + 1):
            self.weights, self.change, self.start = values[:-6], values[-6:-2].reshape(2, 2), values[-2:]
            score = np.bincount(owner, self.weights[feature], len(features))[word]
            tags, both = self._marginals(score, starts)
            error = np.bincount(word, tags[:, 1] - truth, len(features))
            gradient = np.concatenate(
                [
                    np.bincount(feature, error[owner], FEATURES),
                    (both[~starts].sum(axis=0) - seen_pairs).ravel(),
                    tags[starts].sum(axis=0) - seen_starts,
                ]
            )
            gradient = gradient / scale + DECAY * values
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            values = values - LEARNING_RATE * change
        self.weights, self.change, self.start = values[:-6], values[-6:-2].reshape(2, 2), values[-2:]
        self.weights[np.abs(self.weights) < 1e-3] = 0
        self._remembered, self._listed = {}, []
        self._calibrate(found, labels, prior)

    def _calibrate(self, found: list[list[str]], labels: np.ndarray, prior: float) -> None:
        """Fit how the words' probabilities make a text's, by logistic regression."""
        x = self._summary(*self._probabilities(found))
        share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
        weights = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            gradient = x.T @ (share * (p - labels)) + 1e-3 * weights
            curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
            weights = weights - np.linalg.solve(curve, gradient)
        self.calibration = weights + np.array([0, 0, prior])


def _spans(text: str, tagged: np.ndarray) -> list[tuple[int, int]]:
    """Offsets of runs of tagged words in the text as it was written."""
    places = [m.span() for m in WORD.finditer(text.lower())]
    runs = np.split(tagged, np.flatnonzero(np.diff(tagged) > 1) + 1)
    spans = [(places[run[0]][0], places[run[-1]][1]) for run in runs]
    if len(text.lower()) == len(text):
        return spans
    # Lower-casing can lengthen a few letters; count the originals up to each offset.
    ends = np.cumsum([len(c.lower()) for c in text])
    return [(int(np.searchsorted(ends, a, "right")), int(np.searchsorted(ends, b - 1, "right")) + 1) for a, b in spans]


def toxic_signs(found: list[list[str]], labels: np.ndarray) -> set[str]:
    """Word forms and beginnings that mark toxic documents.

    Copies of a document are one piece of evidence: of documents that share
    the long word with the smallest hash, only one counts.
    """
    seen, in_toxic, in_clean, sizes = set(), Counter(), Counter(), [0, 0]
    for words, label in zip(found, labels.tolist()):
        forms = set(words)
        mark = min((crc32(w.encode("utf-8", "replace")) for w in forms if len(w) > 8), default=None)
        if mark is None or (mark, label) not in seen:
            seen.add((mark, label))
            sizes[label] += 1
            (in_toxic if label else in_clean).update({e for w in forms for e in _evidence(w)})
    candidates = {e: n for e, n in in_toxic.items() if n >= MIN_DOCUMENTS}
    if not candidates or not sizes[0]:
        return set()
    # Chance that n documents with a harmless sign all happen to be toxic: share ** n.
    share = sizes[1] / sum(sizes)
    needed = log(len(candidates)) / -log(share)
    return {e for e, n in candidates.items() if n >= needed and in_clean[e] <= MAX_CLEAN_SHARE * n}


def trained_tagger(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    learn: Column,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
) -> SpanTagger | None:
    """Fit a tagger to ``labels(doc_id, <label>)`` of the rows that ``learn`` allows.

    None if there is no text of one class.
    """
    small_batches(docs.sparkSession)
    counts = {r[0]: r[1] for r in labels.filter(learn).groupBy(label).count().collect()}
    sample = balanced_sample(docs, labels, label, learn, max_rows_per_class)
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.label, r.text))
    truth = np.array([r.label for r in rows])
    if len(set(truth.tolist())) < 2:
        return None
    tagger = SpanTagger()
    tagger.fit([r.text for r in rows], truth, log(counts[1] / counts[0]))
    return tagger


def toxicity(text: Column, tagger: SpanTagger | None) -> Column:
    """``score`` and ``spans`` of each text, as one struct.

    Texts that are null, empty or without words have score 0 and no spans, as
    do all texts without a tagger, for want of labels.
    """
    if tagger is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().alias("spans")).cast(SPANS)

    @F.pandas_udf(SPANS)
    def tag(texts: pd.Series) -> pd.DataFrame:
        results = tagger.tag(texts.tolist())
        spans = [[{"start": a, "stop": b} for a, b in spans] for _, spans in results]
        return pd.DataFrame({"score": [score for score, _ in results], "spans": spans})

    return tag(text)
