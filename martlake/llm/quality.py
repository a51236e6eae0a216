"""Text quality: random-indexing word vectors pooled per document, scored by a small calibrated network."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BUCKETS, WIDTH, MARKS = 1 << 15, 48, 4
HIDDEN = 32
FEATURES = 2 * WIDTH + 2
CACHED_WORDS = 500_000
MARKS_AROUND = ".,;:!?()[]\"'"
RUNS = re.compile(r"\d+|[^\W\d_]+")


class WordVectors:
    """A vector for every word: its random mark and the marks of the words found next to it.

    A word's spelling (capitals, digits, punctuation) counts as a second word beside it. Words share ``BUCKETS`` vectors by a hash, so the model's size doesn't depend on the texts.
    """

    def __init__(self, texts: list[str]):
        rng = np.random.default_rng(11)
        self.known: dict[str, int] = {}
        # Marks of one word may meet in one place and cancel each other out.
        places = rng.integers(WIDTH, size=(BUCKETS, MARKS))
        signs = rng.choice([-1.0, 1.0], size=(BUCKETS, MARKS))
        total = np.zeros(BUCKETS * WIDTH)
        for text in texts:
            words, spellings = self.buckets(text)
            np.add.at(total, (spellings[:, None] * WIDTH + places[words]).ravel(), signs[words].ravel())
            for step in (1, 2):
                for a, b in ((words[:-step], words[step:]), (words[step:], words[:-step])):
                    np.add.at(total, (a[:, None] * WIDTH + places[b]).ravel(), signs[b].ravel() / step)
        context = total.reshape(BUCKETS, WIDTH)
        context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
        own = np.zeros((BUCKETS, WIDTH))
        np.add.at(own, (np.arange(BUCKETS)[:, None], places), signs)
        own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
        vectors = own + 0.5 * context
        self.vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def buckets(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The vectors' numbers for the text's words and for their spellings."""
        words = (text or "").split()
        if new := {w for w in words if w not in self.known}:
            if len(self.known) > CACHED_WORDS:
                self.known, new = {}, set(words)
            self.known.update((w, _bucket(w.lower().strip(MARKS_AROUND)) * BUCKETS + _bucket(spelling(w))) for w in new)
        found = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return found // BUCKETS, found % BUCKETS

    def pooled(self, text: str | None) -> np.ndarray:
        """The mean word vector, its length, how alike neighbouring words are, and the mean vector of the spellings."""
        words, spellings = self.buckets(text)
        if not len(words):
            return np.zeros(FEATURES, np.float32)
        vectors = self.vectors[words]
        mean = vectors.mean(axis=0)
        alike = np.einsum("ij,ij->", vectors[1:], vectors[:-1]) / max(1, len(vectors) - 1)
        seen, counts = np.unique(spellings, return_counts=True)
        return np.concatenate([mean, [np.linalg.norm(mean), alike], counts @ self.vectors[seen] / len(words)]).astype(np.float32)


def spelling(word: str) -> str:
    """The word with A for runs of capitals, a for other letters and 0 for digits; punctuation stays."""
    return RUNS.sub(lambda run: "0" if run[0][0].isdigit() else "A" if run[0].isupper() else "a", word)


def _bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS


@dataclass
class QualityModel:
    """A fitted classifier; ``score`` is the calibrated probability that a text is good."""

    words: WordVectors
    shift: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def scores(self, texts) -> np.ndarray:
        pooled = np.array([self.words.pooled(t) for t in texts]).reshape(-1, FEATURES)
        return _probability(_logit((pooled - self.shift) / self.scale, self.weights) / self.temperature)


def _logit(x: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    w1, b1, w2, b2 = weights
    return np.maximum(x @ w1 + b1, 0) @ w2 + b2[0]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(texts: list[str], labels: list[int], epochs: int = 60) -> QualityModel:
    """Fit word vectors and the two-layer network; every fifth text calibrates the temperature.

    Without both labels there is nothing to tell apart: every score is then the smoothed
    share of good texts, a half where there are no texts.
    """
    words, y = WordVectors(texts), np.array(labels, float)
    x = np.array([words.pooled(t) for t in texts]).reshape(-1, FEATURES)
    rng = np.random.default_rng(5)
    weights = [rng.normal(0, (2 / FEATURES) ** 0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    if len(set(labels)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        weights[2], weights[3] = np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])
        return QualityModel(words, np.zeros(FEATURES), np.ones(FEATURES), weights, 1.0)
    shift, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - shift) / scale
    held = np.arange(len(y)) % 5 == 4
    held &= len(set(y[~held])) == 2
    train = np.flatnonzero(~held)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), -(-len(train) // 128)):
            hidden = np.maximum(x[part] @ weights[0] + weights[1], 0)
            error = (_probability(hidden @ weights[2] + weights[3][0]) - y[part]) / len(part)
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [x[part].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], np.array([error.sum()])]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    check = np.flatnonzero(held) if held.any() else train
    logit = _logit(x[check], weights)

    def loss(temperature: float) -> float:
        p = np.clip(_probability(logit / temperature), 1e-6, 1 - 1e-6)
        return -np.mean(y[check] * np.log(p) + (1 - y[check]) * np.log(1 - p))

    return QualityModel(words, shift, scale, weights, min(np.geomspace(0.5, 20, 60), key=loss))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 6000, most_chars: int = 20_000) -> QualityModel:
    """Fit on labelled documents outside the held-out quarter.

    The sample is bounded: the ``most_rows`` documents of the lowest hash among those of at
    most ``most_chars`` characters. Labels but 0 and 1 are ignored.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("good")).where(~held_out("labelled_id"))
    texts = docs.where(F.length("text") <= most_chars).select("doc_id", "text")
    picked = (known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "good").limit(most_rows))
    rows = texts.join(F.broadcast(picked), texts["doc_id"] == picked["labelled_id"]).select("labelled_id", "text", "good").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.labelled_id).encode()), r.labelled_id, r.text, r.good))
    return fit([r.text for r in rows], [r.good for r in rows])


def quality_score(model: QualityModel) -> Column:
    """The model's score of ``text`` as a column; null and empty texts are scored like any other."""

    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(model.scores(texts), dtype="float64")

    scores.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scores, "double")(F.col("text").cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from the threshold on) for every document."""
    model = fit_on_labels(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score at least the threshold, with all their columns."""
    return docs.where(quality_score(fit_on_labels(docs, labels)) >= threshold)
