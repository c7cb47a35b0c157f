"""Fill-in-the-middle training texts, arranged with a piece table.

A document's text and the sentinels are buffers that never change.  A piece is
a span of one of them; a text is a list of pieces.  Cutting a document splits
its piece in three (prefix, middle, suffix), and an arrangement permutes them
with sentinels between.  The inverse permutation restores the document.  Digests
and written texts stream over the pieces, so nothing is copied before that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentinels before the prefix, the middle and the suffix.
SENTINELS = ("<P>", "<M>", "<S>")
PLAIN = "plain"
#: Forms, as the order in which they list prefix (0), middle (1) and suffix (2).
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
BATCH_BYTES = 4 << 20

#: Buffer, begin and end.
Piece = tuple[memoryview, int, int]


def stream(pieces: Iterable[Piece]) -> Iterator[memoryview]:
    """The bytes of the pieces, in order and without copies."""
    return (buffer[begin:end] for buffer, begin, end in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the text that the pieces make, as lower-case hex."""
    found = hashlib.sha256()
    for part in stream(pieces):
        found.update(part)
    return found.hexdigest()


def cut(piece: Piece, *places: int) -> list[Piece]:
    """Split a piece at ascending offsets within it."""
    buffer, begin, end = piece
    borders = [begin, *(begin + place for place in places), end]
    return [(buffer, a, b) for a, b in zip(borders[:-1], borders[1:])]


def arrange(parts: list[Piece], form: str, sentinels: list[bytes]) -> list[Piece]:
    """Prefix, middle and suffix in the order of the form, each after its sentinel."""
    marks = [(memoryview(mark), 0, len(mark)) for mark in sentinels]
    return [piece for part in FORMS[form] for piece in (marks[part], parts[part])]


def restore(output: bytes, form: str, sentinels: list[bytes]) -> list[Piece]:
    """Pieces of an arranged text that make up the document it came from."""
    buffer, order = memoryview(output), FORMS.get(form)
    if order is None:
        return [(buffer, 0, len(buffer))]
    found, after = {}, 0
    for part in order:
        begin = output.index(sentinels[part], after)
        found[part] = (begin, after := begin + len(sentinels[part]))
    ends = [*(found[part][0] for part in order[1:]), len(output)]
    parts = {part: (buffer, found[part][1], end) for part, end in zip(order, ends)}
    return [parts[part] for part in sorted(parts)]


def line_ends(text: np.ndarray) -> np.ndarray:
    """Offsets after each line of a text, beginning with 0; a last line needs no line feed."""
    ends = np.flatnonzero(text == 10) + 1
    rest = [len(text)] if len(text) and text[-1] != 10 else []
    return np.concatenate(([0], ends, rest)).astype(np.int64)


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _check(sentinels: tuple[str, ...]) -> list[bytes]:
    """The sentinels in UTF-8, if none of them can be found across the border of another."""
    for one, other in [*permutations(sentinels, 2), *((s, s) for s in sentinels)]:
        overlaps = any(one.endswith(other[:n]) for n in range(1, len(other)))
        if not one or overlaps or (one is not other and other in one):
            raise ValueError(f"sentinels must not be empty or overlap: {one!r}, {other!r}")
    return [mark.encode() for mark in sentinels]


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches that hold about ``BATCH_BYTES`` of the column at index ``size``."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row[size])
        if weight >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """Rearrange documents so that a model learns to fill in their middle.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    cut between lines, at two places that depend on ``seed`` and ``doc_id`` only.
    ``percent`` of them are rearranged, ``suffix_first_percent`` of these as 'spm'
    and the others as 'psm'.  Empty texts, null included, and texts that contain a
    sentinel stay as they are ('plain').  A missing ``doc_id`` counts as an empty
    one; repeated rows are treated alike.

    Returns a row per row of ``docs``: ``doc_id``, ``lines``, ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``output`` and the
    SHA-256 of the output.
    """
    marks = _check(sentinels)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
         ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string())]
    )

    def arranged(doc_id: int | None, text: bytes) -> tuple:
        data, whole = np.frombuffer(text, np.uint8), (memoryview(text), 0, len(text))
        ends = line_ends(data)
        name = f"{seed}:{'' if doc_id is None else doc_id}"
        draws = np.frombuffer(hashlib.sha256(name.encode()).digest(), ">u4")[:4].tolist()
        if not text or draws[2] % 100 >= percent or any(mark in text for mark in marks):
            return doc_id, len(ends) - 1, PLAIN, None, None, text, digest([whole])
        first, last = sorted(int(ends[draw % len(ends)]) for draw in draws[:2])
        form = "spm" if draws[3] % 100 < suffix_first_percent else "psm"
        pieces = arrange(cut(whole, first, last), form, marks)
        sizes = _characters(data[:first]), _characters(data[first:last])
        return doc_id, len(ends) - 1, form, *sizes, b"".join(stream(pieces)), digest(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            arranged(doc_id.as_py(), text.as_py() or b"")
            for batch in batches
            for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.large_binary()))
        )
        yield from _batches(rows, schema, size=5)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run,
        "doc_id long, lines long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string",
    )


def restored(rows: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """The documents that ``output`` and ``form`` came from: all columns but ``output``, with ``text`` and its SHA-256."""
    marks = _check(sentinels)
    kept = [name for name in rows.columns if name not in ("output", "text", "text_sha256")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, digests = [], []
            for output, form in zip(batch["output"].cast(pa.large_binary()), batch["form"]):
                pieces = restore(output.as_py(), form.as_py(), marks)
                texts.append(b"".join(stream(pieces)))
                digests.append(digest(pieces))
            columns = [batch[name] for name in kept] + [pa.array(texts, pa.string()), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "text_sha256"])

    schema = rows.select(*kept).schema.add("text", "string").add("text_sha256", "string")
    return rows.mapInArrow(run, schema)
