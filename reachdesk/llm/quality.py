"""Document quality by naive Bayes support vectors.

The features are indicators of a text's character n-grams.  Each is scaled by
its log-count ratio, the naive Bayes evidence for good over bad texts, and a
linear hinge-loss model is fitted on the scaled indicators by dual coordinate
descent.  The model is an array of fixed size, one weight per hashed n-gram.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachdesk.llm.labelled import labelled_sample, logistic_fit, probability
from reachdesk.llm.texts import text_blocks

GRAM_BYTES = 4
FEATURE_BITS = 18
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8_000
EPOCHS, PENALTY, SMOOTHING = 12, 1.0, 1.0


def indicators(data: np.ndarray) -> np.ndarray:
    """The distinct hashed n-grams of a text's bytes; a shorter text is one n-gram."""
    if len(data) < GRAM_BYTES:
        data = np.append(data, np.zeros(GRAM_BYTES - len(data), np.uint8))
    runs = len(data) - GRAM_BYTES + 1
    value = np.zeros(runs, np.uint32)
    for byte in range(GRAM_BYTES):
        value = value << np.uint32(8) | data[byte : byte + runs]
    return np.unique(value * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS))


class QualityModel:
    """Weights of the hashed n-grams and the calibration of their sum."""

    def __init__(self, features: list[np.ndarray], labels: np.ndarray):
        held = np.arange(len(labels)) % 5 == 4
        train = np.flatnonzero(~held) if held.any() else np.arange(len(labels))
        own = [features[i] for i in train]
        self.ratios = self._log_count_ratios(own, labels[train])
        self.weights = self._descend(own, 2 * labels[train] - 1)
        rest = np.flatnonzero(held)
        values = np.array([self.value(features[i]) for i in rest])
        self.slope, self.intercept = logistic_fit(values, labels[rest])

    @staticmethod
    def _log_count_ratios(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        counts = np.full((2, 1 << FEATURE_BITS), SMOOTHING)
        for own, label in zip(features, labels):
            counts[label, own] += 1
        shares = counts / counts.sum(axis=1, keepdims=True)
        return np.log(shares[1] / shares[0]).astype(np.float32)

    def _norm(self, own: np.ndarray) -> np.float32:
        values = self.ratios[own]
        return np.sqrt(values @ values) or np.float32(1)

    def _scaled(self, own: np.ndarray) -> np.ndarray:
        """The indicators' ratios, scaled to length 1, so that long and short texts compare."""
        return self.ratios[own] / self._norm(own)

    def _descend(self, features: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
        """Weights that minimise the hinge loss, by dual coordinate descent; the last is the bias."""
        weights, alphas = np.zeros((1 << FEATURE_BITS) + 1), np.zeros(len(signs))
        norms = [self._norm(own) for own in features]
        order = np.random.default_rng(0)
        for _ in range(EPOCHS):
            for i in order.permutation(len(signs)):
                own, sign = features[i], signs[i]
                values = self.ratios[own] / norms[i]  # computed anew, as keeping them takes as much room as the features
                slack = 1 - sign * (weights[own] @ values + weights[-1])
                alpha = min(max(alphas[i] + slack / 2, 0.0), PENALTY)  # 2: squared length, bias included
                if alpha != alphas[i]:
                    change = (alpha - alphas[i]) * sign
                    weights[own] += change * values
                    weights[-1] += change
                    alphas[i] = alpha
        return weights.astype(np.float32)

    def value(self, own: np.ndarray) -> float:
        return float(self.weights[own] @ self._scaled(own) + self.weights[-1])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality of every text."""
        values = [
            self.value(indicators(data[begin:end]))
            for data, offsets in text_blocks(texts)
            for begin, end in zip(offsets[:-1], offsets[1:])
        ]
        return probability(np.array(values), self.slope, self.intercept)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit the model on ``doc_id`` and ``text`` of ``docs`` and the 0 or 1 in ``labels``.

    At most ``TRAINING_ROWS`` labelled documents are used; null and empty
    texts and other label values are left out.  Without any labelled row all
    scores are 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                indicators(data[begin:end]).astype(np.int32).tobytes()
                for data, offsets in text_blocks(batch["text"])
                for begin, end in zip(offsets[:-1], offsets[1:])
            ]
            columns = [batch["label"], pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "features"])

    sample = labelled_sample(docs, labels, label, TRAINING_ROWS)
    rows = sample.mapInArrow(extract, "label int, features binary").toArrow()
    features = [np.frombuffer(own.as_buffer(), np.int32) for own in rows["features"]]  # views, not copies
    labels = rows["label"].to_numpy()
    # The order of rows must not depend on tasks; equal rows may swap.
    digests = [(hashlib.blake2b(own, digest_size=8).digest(), label) for own, label in zip(features, labels)]
    order = sorted(range(len(labels)), key=digests.__getitem__)
    return QualityModel([features[i] for i in order], labels[order].astype(np.int64))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a whole text is of good quality; null counts as the empty text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)
