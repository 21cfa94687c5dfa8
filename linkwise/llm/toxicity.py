"""Toxicity scores from a classifier that ignores which group a text mentions.

A logistic regression over the presence of words is trained on labelled texts.
Each training text that names a group ("women", "muslims") also stands there
with that name swapped for the other names of its set, and for a neutral word,
and the training penalises every change of score between the two.  So a group's name gains no
weight of its own from being frequent in toxic texts, and neutral mentions stay
clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.llm import words

#: Names that may replace each other without changing whether a sentence is toxic.
IDENTITY_TERMS = (
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"),
    ("woman", "man"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "natives", "citizens"),
    ("deaf", "blind", "disabled", "old", "young"),
    ("mujeres", "hombres"),
    ("femmes", "hommes"),
    ("frauen", "männer"),
)
#: Most labelled texts that the classifier is fitted on, and most words that it weighs.
TRAINING_ROWS = 8_000
FEATURES = 512
SWAP_PENALTY = 10.0
WEIGHT_PENALTY = 1e-4


def _split(texts: pa.Array) -> words.Words:
    return words.split(texts, words.NOT_ALPHANUMERIC, fold_case=True)


def _hash(terms: list[str]) -> np.ndarray:
    return _split(pa.array(terms, pa.large_string())).hashes


@dataclass
class Classifier:
    """``features`` are sorted word hashes; a text's score is the logistic of the weights of those in it."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def presence(self, w: words.Words) -> np.ndarray:
        """One row per text, one column per feature: 1 if the word stands in the text."""
        found = np.zeros((len(w.first) - 1, len(self.features)), np.float32)
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, w.hashes), len(self.features) - 1)
            hit = self.features[at] == w.hashes
            found[w.text_of[hit], at[hit]] = 1
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        logit = self.presence(_split(texts)) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -40, 40)))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for a, b in words.text_slices(texts):
            w = _split(texts.slice(a, b - a))
            hashes = [np.unique(w.hashes[i:j]).tobytes() for i, j in zip(w.first, w.first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(a, b - a), pa.array(hashes, pa.binary())], names=["toxic", "words"])


def fit(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    features: int = FEATURES,
    swap_penalty: float = SWAP_PENALTY,
) -> Classifier:
    """Train on every row of ``labelled``, which holds at most about ``TRAINING_ROWS`` texts (see ``training_sample``).

    Rows with a null label are left out; null texts count as empty.  Without
    rows of both labels every text scores the share of toxic rows, or 0.
    The distinct words of the sample are gathered as hashes and fitted at once.
    """
    rows = labelled.where(F.col(label_column).isNotNull()).select(F.col(label_column).cast("int").alias("toxic"), F.col(text_column).alias("text"))
    rows = rows.mapInArrow(_distinct_words, "toxic int, words binary").toArrow()
    y = rows["toxic"].to_numpy().astype(np.float32)
    if not len(y) or y.min() == y.max():
        rate = float(np.clip(y.mean() if len(y) else 0, 1e-6, 1 - 1e-6))
        return Classifier(np.zeros(0, np.uint64), np.zeros(0, np.float32), float(np.log(rate / (1 - rate))))
    found = [np.frombuffer(r.as_buffer(), np.uint64) for r in rows["words"]]
    names, column = np.unique(np.concatenate(found), return_inverse=True)
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    toxic = np.bincount(column, weights=y[row], minlength=len(names))
    total = np.bincount(column, minlength=len(names))
    # How far the toxic texts with a word are from what its frequency lets expect, in standard deviations.
    rate = y.mean()
    surprise = np.abs(toxic - total * rate) / np.sqrt(total * rate * (1 - rate) + 1)
    best = np.argsort(-surprise, kind="stable")[:features]
    groups = [_hash(list(group)) for group in identity_terms]
    chosen = np.unique(np.concatenate([names[best], *groups]))
    model = Classifier(chosen, np.zeros(len(chosen), np.float32), 0.0)
    x = np.zeros((len(y), len(chosen)), np.float32)
    at = np.minimum(np.searchsorted(chosen, names), len(chosen) - 1)
    kept = (chosen[at] == names)[column]
    x[row[kept], at[column[kept]]] = 1
    swaps = np.concatenate([_swaps(x, np.searchsorted(chosen, group)) for group in groups]) if groups else x[:0]
    # Both labels count the same, however rare toxic texts are.
    weight = np.where(y == 1, 0.5 / rate, 0.5 / (1 - rate)).astype(np.float32)
    model.weights, model.bias = _descend(x, y, weight, swaps, swap_penalty)
    return model


def _swaps(x: np.ndarray, group: np.ndarray) -> np.ndarray:
    """What changes in a text's features when each name of a group gives way to each other one, or to a neutral word."""
    changes = []
    for a in group:
        n = np.count_nonzero(x[:, a])
        for b in (None, *group[group != a]) if n else ():
            change = np.zeros((1, x.shape[1]), np.float32)
            change[0, a] = -1
            if b is not None:
                change[0, b] = 1
            changes.append(change * np.float32(np.sqrt(n / len(x))))  # once for all texts that name it
    return np.concatenate(changes) if changes else x[:0]


def _descend(x: np.ndarray, y: np.ndarray, weight: np.ndarray, swaps: np.ndarray, swap_penalty: float, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on the logistic loss and both penalties."""
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    # A bound of the curvature: largest squared row norms, by power iteration.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        u = x.T @ (x @ v * weight) / len(x) / 4 + swap_penalty * (swaps.T @ (swaps @ v)) + v / 4
        curve, v = float(np.linalg.norm(u)), u / np.linalg.norm(u)
    rate = np.float32(0.9 / (curve + 0.25 + WEIGHT_PENALTY))
    last_w, last_b = w, b
    for k in range(steps):
        ahead = np.float32(k / (k + 3))
        at_w, at_b = w + ahead * (w - last_w), b + ahead * (b - last_b)
        error = (1 / (1 + np.exp(-(x @ at_w + np.float32(at_b)))) - y) * weight
        last_w, last_b = w, b
        w = at_w - rate * (x.T @ error / len(x) + swap_penalty * (swaps.T @ (swaps @ at_w)) + WEIGHT_PENALTY * at_w)
        b = at_b - rate * float(error.mean())
    return w, float(b)


def training_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by the hash of their id.

    The chosen ids are few by construction, so they are broadcast and the texts are not shuffled.
    """
    known = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(label_column).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "toxic").limit(rows)
    return docs.select(F.col(id_column).alias("_id"), "text").join(F.broadcast(chosen), "_id").select("text", "toxic")


def score(docs: DataFrame, model: Classifier, text_column: str = "text", name: str = "toxicity") -> DataFrame:
    """Add column ``name``, 0 to 1 (likelier toxic); a null or empty text gets the score of no words.

    All columns and rows stay as they are; ``name`` must be new to ``docs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column)
            scores = [model.score(texts.slice(a, b - a)) for a, b in words.text_slices(texts)]
            yield batch.append_column(name, pa.array(np.concatenate(scores) if scores else np.zeros(0)))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))

