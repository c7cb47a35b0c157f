"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers encode the text with a space before it.  Wherever a token of
each ends at the same byte, a group of aligned tokens ends.

Very long documents are cut into byte ranges that different tasks encode.  A
range may begin and end within a word, so it yields a fragment: an open head
(bytes up to its first word border), the groups closed between its borders, and
an open tail.  Joining two fragments encodes the bytes between them, which are
whole words then.  Joining is associative, so fragments are joined in a tree.

Closed groups are kept as their token ids alone: the ids' bytes tell where the
groups end.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reachdesk.llm.byte_level import PRE_TOKEN, entry_bytes, settled
from reachdesk.llm.storage import saved

#: Documents of at least so many bytes are cut into ranges of this size.
RANGE_BYTES = 1 << 16
#: Fragments that one step of the tree joins.
FAN_IN = 16
#: Tokens whose groups are worked out together; a longer text is worked out on its own.
BLOCK_TOKENS = 1 << 17
#: A space between words: neither tokenizer has a token across the end of a word.
_CUT = re.compile(rb"(?<=[!-~]) (?=[\s\S])")


class Encoded(NamedTuple):
    """Closed groups of a stretch of text: the ids of both tokenizers as little-endian 16-bit numbers.

    ``exact`` says whether both keep every byte.
    """

    first: bytes = b""
    second: bytes = b""
    exact: bool = True


def merged(parts: list[Encoded]) -> Encoded:
    """Consecutive stretches as one."""
    return Encoded(b"".join(p.first for p in parts), b"".join(p.second for p in parts), all(p.exact for p in parts))


class Fragment(NamedTuple):
    """A byte range: ``closed`` is None while no word border has been seen; ``head`` then holds all of it."""

    head: bytes
    closed: Encoded | None = None
    tail: bytes = b""


class Encoders:
    """A byte-level and a sentence-piece tokenizer, and the bytes of their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self._plain = Tokenizer.from_file(byte_level_path)
        self._plain.encode_special_tokens = True  # written out in a text, they are plain text
        vocabulary = self._plain.get_vocab(with_added_tokens=False)
        model = json.loads(self._plain.to_str())["model"]
        made = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError(f"ids do not follow the order of merges: {byte_level_path}")
        ranks = {entry_bytes(written): i for written, i in vocabulary.items()}
        #: Gives the same ids from the same vocabulary, several times faster.
        self._fast = tiktoken.Encoding("plain", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        self._pieces = SentencePieceProcessor(model_file=piece_path)
        self.first_bytes = {i: data for data, i in ranks.items()}
        self.second_bytes = {i: self._piece_bytes(i) for i in range(self._pieces.get_piece_size())}
        if max(*self.first_bytes, *self.second_bytes) >= 1 << 16:
            raise ValueError("vocabularies of more than 65,536 entries are not supported")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> Encoded:
        """Encode a text that a space goes before.  It must be whole words and not empty."""
        spaced = " " + text
        if settled(text):
            first = self._fast.encode_ordinary(spaced)
        else:
            first = self._plain.encode(spaced, add_special_tokens=False).ids
        second, whole = self._pieces.encode(text), spaced.encode()
        for ids, table in ((first, self.first_bytes), (second, self.second_bytes)):
            if b"".join(map(table.__getitem__, ids)) != whole:
                return Encoded(exact=False)
        return Encoded(np.array(first, "<u2").tobytes(), np.array(second, "<u2").tobytes())

    def fragment(self, data: bytes) -> Fragment:
        """The fragment of a byte range."""
        first = _CUT.search(data)
        if first is None:
            return Fragment(data)
        last = data.rfind(b" ", 0, len(data) - 1)
        while not _CUT.match(data, last):
            last = data.rfind(b" ", 0, last)
        begin = first.start()
        closed = self.encode(data[begin + 1 : last].decode()) if last > begin else Encoded()
        return Fragment(data[:begin], closed, data[last:])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges; associative."""
        if left.closed is None:
            return right._replace(head=left.head + right.head)
        if right.closed is None:
            return left._replace(tail=left.tail + right.head)
        between = self.encode((left.tail + right.head)[1:].decode())
        return Fragment(left.head, merged([left.closed, between, right.closed]), right.tail)

    def finish(self, fragment: Fragment) -> Encoded:
        """All groups of a document whose bytes, with the space before it, the fragment covers."""
        ends = [self.encode(part[1:].decode()) for part in (fragment.head, fragment.tail) if part]
        return merged([ends[0], fragment.closed, *ends[1:]] if fragment.closed else ends)


@lru_cache(maxsize=1)
def _encoders(byte_level_path: str, piece_path: str) -> Encoders:
    """One pair of tokenizers per Python worker."""
    return Encoders(byte_level_path, piece_path)


_ENCODED = pa.schema([("doc_id", pa.int64()), ("first", pa.binary()), ("second", pa.binary())])
_ENCODED_SQL = "doc_id long, first binary, second binary"
_FRAGMENT = pa.schema(
    [("document", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("head", pa.binary()), ("tail", pa.binary()),
     ("closed", pa.bool_()), ("first", pa.binary()), ("second", pa.binary()), ("exact", pa.bool_())]
)
_FRAGMENT_SQL = (
    "document long, doc_id long, part long, head binary, tail binary, "
    "closed boolean, first binary, second binary, exact boolean"
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _encoded_row(doc_id: int | None, found: Encoded) -> tuple:
    return (doc_id, found.first, found.second) if found.exact else (doc_id, b"", b"")


def _fragment_row(document: int, doc_id: int | None, part: int, found: Fragment) -> tuple:
    return document, doc_id, part, found.head, found.tail, found.closed is not None, *(found.closed or Encoded())


def _as_fragment(row: dict) -> Fragment:
    if not row["closed"]:
        return Fragment(row["head"])
    return Fragment(row["head"], Encoded(row["first"], row["second"], row["exact"]), row["tail"])


def _short(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Encode documents that one task can take whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*paths)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                found = [encoders.encode(t) if (t := text.as_py()) else Encoded() for text in part["text"]]
                yield _batch([_encoded_row(i.as_py(), one) for i, one in zip(part["doc_id"], found)], _ENCODED)

    return docs.mapInArrow(run, _ENCODED_SQL)


def _long(docs: DataFrame, paths: tuple[str, str], range_bytes: int) -> DataFrame:
    """Encode documents range by range, in as many tasks as they need."""
    schema = pa.schema([("document", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("data", pa.binary())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, doc_id, text in zip(batch["document"], batch["doc_id"], batch["text"]):
                data = b" " + text.as_py().encode()
                for part, begin in enumerate(range(0, len(data), range_bytes)):
                    yield _batch([(document.as_py(), doc_id.as_py(), part, data[begin : begin + range_bytes])], schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*paths)
        for batch in batches:
            for values in zip(*batch.columns):
                document, doc_id, part, data = (value.as_py() for value in values)
                yield _batch([_fragment_row(document, doc_id, part, encoders.fragment(data))], _FRAGMENT)

    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        found = reduce(_encoders(*paths).join, map(_as_fragment, rows))
        row = _fragment_row(rows[0]["document"], rows[0]["doc_id"], rows[0]["part"] // FAN_IN, found)
        return pa.Table.from_batches([_batch([row], _FRAGMENT)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*paths)
        for batch in batches:
            for row in batch.to_pylist():
                yield _batch([_encoded_row(row["doc_id"], encoders.finish(_as_fragment(row)))], _ENCODED)

    # Saved, so that the numbers given to documents stay the same if a task runs again.
    numbered = docs.withColumn("document", F.monotonically_increasing_id())
    ranges = saved(numbered.mapInArrow(split, "document long, doc_id long, part long, data binary"), "byte-ranges")
    most = ranges.agg(F.max("part")).first()[0]
    fragments = ranges.repartition("document", "part").mapInArrow(encode, _FRAGMENT_SQL)
    while most:  # None without long documents
        fragments = fragments.groupBy("document", F.floor(F.col("part") / FAN_IN)).applyInArrow(join, _FRAGMENT_SQL)
        most //= FAN_IN
    return fragments.mapInArrow(finish, _ENCODED_SQL)


def _lengths(tokens: dict[int, bytes]) -> np.ndarray:
    found = np.zeros(1 << 16, np.int64)
    for i, data in tokens.items():
        found[i] = len(data)
    return found


class Groups:
    """The groups of a block of encoded documents.

    ``links`` has the two tokens that end each group, as one number with the
    first tokenizer's id above 16 bits; those of document i are
    ``links[begins[i]:begins[i + 1]]``.
    """

    def __init__(self, first: list[bytes], second: list[bytes], lengths: tuple[np.ndarray, np.ndarray]):
        self._ids = [np.frombuffer(b"".join(ids), "<u2") for ids in (first, second)]
        self._counts = [np.array([len(ids) // 2 for ids in side], np.int64) for side in (first, second)]
        ends = [np.cumsum(table[ids]) for table, ids in zip(lengths, self._ids)]
        # Both tokenizers cover the same bytes of every document, so ends can be compared across a block.
        total = int(ends[0][-1]) if len(ends[0]) else 0
        marks = np.zeros((2, total + 1), bool)
        for mark, end in zip(marks, ends):
            mark[end] = True
        shared = marks[0] & marks[1]
        self._last = [shared[end] for end in ends]
        above, below = (ids[last].astype(np.int64) for ids, last in zip(self._ids, self._last))
        self.links = above << 16 | below
        self.begins = np.concatenate(([0], np.cumsum(self._last[0])))[np.concatenate(([0], np.cumsum(self._counts[0])))]

    def texts(self) -> list[str]:
        """Each document's groups, written as ``a1,a2|b1;a3|b2``."""
        closed = [np.concatenate(([0], np.flatnonzero(last) + 1)) for last in self._last]
        group = [np.cumsum(last) - last for last in self._last]
        size = sum(map(len, self._ids))
        ids, marks = np.zeros(size, np.int64), np.zeros(size, np.uint8)
        places = [np.arange(len(self._ids[0])) + closed[1][group[0]], np.arange(len(self._ids[1])) + closed[0][group[1] + 1]]
        for place, own, last, mark in zip(places, self._ids, self._last, b"|;"):
            ids[place], marks[place] = own, np.where(last, mark, ord(","))
        digits, widths = _decimals()
        written, width = digits[ids], widths[ids]
        written[np.arange(size), width] = marks
        letters = written[np.arange(written.shape[1]) <= width[:, None]].tobytes().decode()
        ends = np.concatenate(([0], np.cumsum(width + 1)))[np.concatenate(([0], np.cumsum(sum(self._counts))))].tolist()
        return [letters[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def _decimals() -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all 16-bit numbers, with room for a mark behind, and how many digits each has."""
    numbers = np.arange(1 << 16)
    texts = numbers.astype("S6")
    return texts.view(np.uint8).reshape(-1, 6), np.char.str_len(texts).astype(np.int64)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Encoded documents in runs of about ``BLOCK_TOKENS`` tokens."""
    sizes = np.cumsum([len(value.as_buffer()) // 2 for value in batch["first"]])
    first = 0
    while first < len(batch):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_TOKENS, side="right")))
        yield batch.slice(first, last - first)
        first = last


def encode_documents(
    docs: DataFrame, byte_level_path: str, piece_path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Encode documents with two tokenizer files: ``doc_id`` and both sides' ids, saved in the shared folder."""
    paths = byte_level_path, piece_path
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.octet_length("text") >= range_bytes, F.lit(False))
    return saved(_short(rows.where(~long), paths).union(_long(rows.where(long), paths, range_bytes)), "encoded")


def align_documents(
    docs: DataFrame, byte_level_path: str, piece_path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer file with those of a sentence-piece model.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row per row of ``docs``: ``doc_id``; the numbers of tokens, ``n_first`` and
    ``n_second``; ``groups``, written as ``a1,a2|b1;a3|b2``; and about its links,
    which are the pairs of tokens that end together: ``n_links``, ``n_best``
    (links that are the most common ones of their second token in all documents,
    ties included) and ``count_sum`` (how often the links occur in all
    documents, summed).  Texts that are null or empty, and those that a tokenizer
    changes, have no tokens.

    Of two tokens that end together, one's bytes are the end of the other's.  So
    there are no more different links than about twice the bytes of both
    vocabularies, however large the corpus is, and their counts are broadcast.
    """
    encoded = encode_documents(docs, byte_level_path, piece_path, range_bytes)
    encoders = Encoders(byte_level_path, piece_path)
    context = docs.sparkSession.sparkContext
    lengths = context.broadcast((_lengths(encoders.first_bytes), _lengths(encoders.second_bytes)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch):
                groups = Groups(part["first"].to_pylist(), part["second"].to_pylist(), lengths.value)
                found, numbers = np.unique(groups.links, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(numbers)], ["link", "n"])

    counts = encoded.mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts = counts.sort_by("link")
    links, numbers = counts["link"].to_numpy(), counts["n"].to_numpy()
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, links & 0xFFFF, numbers)
    known = context.broadcast((links, numbers, numbers == most[links & 0xFFFF]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, numbers, best = known.value
        for batch in batches:
            for part in _blocks(batch):
                first, second = part["first"].to_pylist(), part["second"].to_pylist()
                groups = Groups(first, second, lengths.value)
                at = np.searchsorted(links, groups.links)
                sums = [np.concatenate(([0], np.cumsum(values[at])))[groups.begins] for values in (best, numbers)]
                columns = [
                    part["doc_id"],
                    pa.array([len(ids) // 2 for ids in first], pa.int64()),
                    pa.array([len(ids) // 2 for ids in second], pa.int64()),
                    pa.array(groups.texts(), pa.string()),
                    *(pa.array(np.diff(values).astype(np.int64)) for values in (groups.begins, *sums)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = StructType().add("doc_id", "long").add("n_first", "long").add("n_second", "long").add("groups", "string")
    for name in ("n_links", "n_best", "count_sum"):
        schema.add(name, "long")
    names = schema.names
    return encoded.mapInArrow(align, schema)
