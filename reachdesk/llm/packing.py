"""Cost-balanced packing of documents into fixed-length training sequences.

Attention makes a document's training cost grow as ``linear * n + quadratic *
n**2`` in its tokens n.  Documents are taken by falling cost, and each goes to
the cheapest sequence that still has room for it, so sequences fill up with
about equal cost.  A document that fits nowhere whole is cut.

Groups of consecutive documents are packed independently, where they are
read: no shuffle, and memory is bounded by the group.  A group's tokens fill
its sequences exactly: all but the last few hundred or thousand go to full
sequences, the rest to sequences whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachdesk.llm.encoding import text_encoder

SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 1 << 22
#: Cost of a token by itself, and of each pair of tokens of one document.
LINEAR_COST, QUADRATIC_COST = 1.0, 1.0 / 1024
_PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def sequence_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Full sequences, then one of each power of two that the rest of the tokens adds up to."""
    full, rest = divmod(tokens, longest)
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.array([longest] * full + powers, np.int64)


def pack(sizes: np.ndarray, longest: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these token counts.

    Returns pieces (document, start in it, length, sequence, offset there).
    They cover every document once and fill every sequence from 0 without
    gaps.  Among equally cheap sequences the first one is taken.
    """
    room = sequence_lengths(int(sizes.sum()), longest)
    length, cost = room.copy(), np.zeros(len(room))
    pieces = []

    def put(document: int, start: int, tokens: int, sequence: int) -> None:
        pieces.append((document, start, tokens, sequence, int(length[sequence] - room[sequence])))
        room[sequence] -= tokens
        cost[sequence] += LINEAR_COST * tokens + QUADRATIC_COST * tokens * tokens
        if not room[sequence]:
            cost[sequence] = np.inf

    whole = 0
    starts = np.zeros(len(sizes), np.int64)
    for document in np.flatnonzero(sizes >= longest):
        while sizes[document] - starts[document] >= longest:
            put(int(document), int(starts[document]), longest, whole)
            starts[document] += longest
            whole += 1
    rest = sizes - starts
    for document in np.argsort(-rest, kind="stable"):
        start, left = int(starts[document]), int(rest[document])
        while left:
            sequence = int(np.argmin(np.where(room >= left, cost, np.inf)))
            if room[sequence] < left:
                sequence = int(np.argmax(room))
            tokens = min(left, int(room[sequence]))
            put(int(document), start, tokens, sequence)
            start, left = start + tokens, left - tokens
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, longest: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Encode every whole text and pack the ids into sequences of at most ``longest`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every
    document ends with ``end_id``; a null or empty text has only that.
    Repeated and null ``doc_id`` values are packed like any other row.

    Returns a row per piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), struct.pack("<I", end_id)
        context = TaskContext.get()
        sequences = (context.partitionId() if context else 0) << 33
        docs_here, ids_here, size = [], [], 0

        def group() -> pa.RecordBatch:
            nonlocal sequences
            sizes = np.array([len(ids) // 4 for ids in ids_here], np.int64)
            pieces = np.array(pack(sizes, longest), np.int64).reshape(-1, 5)
            owner, start, length, sequence, offset = pieces.T
            columns = {
                "doc_id": pa.array([docs_here[i] for i in owner], pa.int64()),
                "start": start,
                "length": length,
                "ids": [
                    ids_here[i][4 * s : 4 * (s + n)] for i, s, n in zip(owner, start, length)
                ],
                "doc_tokens": sizes[owner],
                "sequence_id": sequences + sequence,
                "offset": offset,
            }
            sequences += int(sequence.max()) + 1
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                docs_here.append(doc)
                ids_here.append(encoder.encode(text.as_py()) + end)
                size += len(ids_here[-1]) // 4
                if size >= GROUP_TOKENS:
                    yield group()
                    docs_here, ids_here, size = [], [], 0
        if ids_here:
            yield group()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(packed, _PIECES)
