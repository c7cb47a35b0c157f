"""Toxic passages by maximum-scoring segments.

Every word has a log-odds of toxic over clean text.  Its Dirichlet prior is
centred on the word's beginning, so inflected forms of a known word count,
and words never seen say nothing.  With a charge per word, a linear scan
finds all maximal segments of a text: the passages whose sum cannot be
raised by moving either end.

How high a segment scores by chance follows an extreme-value law in the
text's length.  Its two constants are fitted on clean texts; they turn each
segment into an expected number of chance occurrences.  The evidence of all
significant segments is summed and calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachdesk.llm.labelled import labelled_sample, logistic_fit, probability
from reachdesk.llm.storage import saved
from reachdesk.llm.texts import Words, text_blocks

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 30_000
WORD_BITS = 18
#: First bytes of a word that stand for its inflected forms.
BEGINNING = 5
#: Weight of the priors, in occurrences: a word's beginning, and all text.
BEGINNING_PRIOR, TEXT_PRIOR = 10.0, 100.0
#: Log-odds that a word needs to raise a segment.
WORD_CHARGE = 2.5


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, sum) of all maximal scoring segments, in time linear in the number of scores.

    A segment remembers the nearest one before it that starts from a lower sum.
    Looking back for such a one follows these memories, so each is followed once.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum with it, lower one
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, float(sums[at]), float(sums[at + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                found.append((start, end, low, high, lower))
                break
            start, _, low, _, before = found[lower]
            del found[lower:]
            lower = before
    return [(start, end, high - low) for start, end, low, high, _ in found]


class ToxicityModel:
    """Word and beginning counts in toxic and clean text, and the fitted constants."""

    def __init__(self, words: np.ndarray, beginnings: np.ndarray):
        #: Counts of clean (row 0) and toxic (row 1) words, by hashed word and hashed beginning.
        self.words, self.beginnings = words.astype(np.float32), beginnings.astype(np.float32)
        self.totals = np.maximum(words.sum(axis=1), 1.0)
        self.decay, self.chance = 1.0, 1.0
        self.slope, self.intercept = 1.0, 0.0

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-odds of every word of a block, less the charge."""
        word, begin = buckets(words)
        share = self.totals / self.totals.sum()
        prior = self.beginnings[:, begin] + TEXT_PRIOR * share[:, None].astype(np.float32)
        counts = self.words[:, word] + BEGINNING_PRIOR * prior / prior.sum(axis=0)
        return np.log(counts[1] / counts[0]) - np.log(self.totals[1] / self.totals[0]) - WORD_CHARGE

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of words and maximal segments of every text."""
        for data, offsets in text_blocks(texts):
            words = Words(data, offsets)
            scores = self.word_scores(words)
            for first, last in zip(words.first[:-1], words.first[1:]):
                yield int(last - first), maximal_segments(scores[first:last])

    def evidence(self, n_words: int, sums: list[float]) -> float:
        """Negative log of the expected chance occurrences, summed over significant segments."""
        if not n_words:
            return 0.0
        level = np.log(self.chance * n_words)
        return float(np.maximum(self.decay * np.array(sums, float) - level, 0).sum())

    def fit_extremes(self, clean: list[tuple[int, float]]) -> None:
        """Fit the extreme-value law to (words, highest segment) of clean texts.

        Maximum likelihood: the decay solves a one-dimensional equation, found
        by bisection, and the chance level follows from it.
        """
        rows = [(n, best) for n, best in clean if n]
        if len(rows) < 2:
            return
        n, best = np.array(rows, float).T

        def excess(decay: float) -> float:
            weight = n * np.exp(-decay * (best - best.min()))
            return 1 / decay - best.mean() + (best * weight).sum() / weight.sum()

        low, high = 0.05, 20.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if excess(middle) > 0 else (low, middle)
        self.decay = low
        self.chance = float(len(n) / (n * np.exp(-self.decay * best)).sum())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        found = [self.evidence(n, [s for _, _, s in own]) for n, own in self.segments(texts)]
        return probability(np.log1p(np.array(found)), self.slope, self.intercept)


def buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word and of its beginning."""
    shift = np.uint64(64 - WORD_BITS)
    both = words.hashes() >> shift, words.hashes(BEGINNING) >> shift
    return both[0].astype(np.int64), both[1].astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit the model on ``doc_id`` and ``text`` of ``docs`` and the 0 or 1 in ``labels``.

    At most ``TRAINING_ROWS`` labelled documents are used.  Words are counted
    on three quarters of them, the extreme-value law and the calibration are
    fitted on the rest.  Null and empty texts and other labels are left out.
    """
    sample = saved(
        labelled_sample(docs, labels, label, TRAINING_ROWS).withColumn(
            "counted", F.pmod(F.xxhash64("text"), F.lit(4)) > 0
        ),
        "labelled-texts",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2, 1 << WORD_BITS), np.int64)
        for batch in batches:
            row_labels, first = batch["label"].to_numpy(), 0
            for data, offsets in text_blocks(batch["text"]):
                words = Words(data, offsets)
                own = np.repeat(row_labels[first : first + len(offsets) - 1], np.diff(words.first))
                first += len(offsets) - 1
                for kind, bucket in enumerate(buckets(words)):
                    for value in (0, 1):
                        totals[kind, value] += np.bincount(bucket[own == value], minlength=1 << WORD_BITS)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "n"])

    counts = (
        sample.where("counted").select("text", "label")
        .mapInArrow(count, "place long, n long")
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(4 << WORD_BITS)
    totals[counts["place"].to_numpy()] = counts["n"].to_numpy()
    words, beginnings = totals.reshape(2, 2, -1)
    model = ToxicityModel(words, beginnings)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.segments(batch["text"]))
            sums = [[s for _, _, s in own] for _, own in found]
            columns = [batch["label"], pa.array([n for n, _ in found], pa.int64()), pa.array(sums, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "words", "sums"])

    rest = sample.where("not counted").select("text", "label")
    rows = rest.mapInArrow(scan, "label int, words long, sums array<double>").toArrow().to_pylist()
    model.fit_extremes([(r["words"], max(r["sums"], default=0.0)) for r in rows if not r["label"]])
    values = np.log1p([model.evidence(r["words"], r["sums"]) for r in rows])
    model.slope, model.intercept = logistic_fit(values, np.array([r["label"] for r in rows]))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; null counts as the empty text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """The significant segments of a whole text: first word, end word and evidence of each."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<start: long, end: long, evidence: double>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for n_words, own in shared.value.segments(texts):
            marked = [(start, end, shared.value.evidence(n_words, [s])) for start, end, s in own]
            rows.append([{"start": a, "end": b, "evidence": e} for a, b, e in marked if e > 0])
        fields = [("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return find(text)
