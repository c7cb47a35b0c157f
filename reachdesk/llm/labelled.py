"""Bounded samples of labelled documents, and scores calibrated to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Distinct labelled texts, at most ``rows`` of them: ``text`` and ``label`` (0 or 1).

    The rows are those with the smallest hashes of their ids, so a sample is
    the same on every run.  Its ids are few enough to broadcast, hence the
    documents are filtered where they are read.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    return (
        texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
        .groupBy(F.xxhash64("text"), "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def logistic_fit(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope (at least 0) and intercept that turn values into probabilities of label 1.

    Targets are smoothed, so separable and one-sided samples have a finite fit.
    """
    if not len(values):
        return 1.0, 0.0
    positive = labels.sum()
    high, low = (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2)
    target = np.where(labels == 1, high, low)
    centre, spread = values.mean(), values.std() or 1.0
    scaled = (values - centre) / spread
    design = np.stack([scaled, np.ones_like(scaled)], axis=1)
    fit = np.zeros(2)
    for _ in range(50):
        chance = probability(design @ fit, 1.0, 0.0)
        weight = np.maximum(chance * (1 - chance), 1e-6)
        slope = design.T @ (target - chance) - 1e-3 * fit
        step = np.linalg.solve((design * weight[:, None]).T @ design + 1e-3 * np.eye(2), slope)
        fit += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    slope = max(0.0, fit[0]) / spread
    return float(slope), float(fit[1] - slope * centre)


def probability(values: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    """The logistic function of ``slope * value + intercept``."""
    return 1 / (1 + np.exp(-np.clip(slope * values + intercept, -500, 500)))
