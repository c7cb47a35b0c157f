"""Token-id files: documents' ids in a compressed binary format that decodes in parallel.

A file holds, in ascending document order, blocks of whole documents coded
with one static frequency table (see ``rans``), then a directory with a
checkpoint for every block: its place, its first id's position in the file,
its number of ids and a checksum.  A reader opens the directory alone and
decodes any blocks it likes, each in its own task.

Layout: magic, blocks, directory (zlib-compressed), length of the directory,
magic.  A block is its coded ids followed by its documents' ids and lengths.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachdesk.llm.encoding import text_encoder
from reachdesk.llm.rans import IDS, Coder, frequency_table
from reachdesk.llm.storage import new_folder, saved

MAGIC = b"TOKRANS1"
BLOCK_IDS = 1 << 19
FILE_IDS = 1 << 24
_CHECKPOINT = np.dtype(
    [("place", "<i8"), ("size", "<i8"), ("first_id", "<i8"), ("n_ids", "<i8"),
     ("n_docs", "<i8"), ("crc32", "<u4")]
)
_FILES = "file string, first_doc long, n_ids long"
_BLOCKS = "file string, place long, size long, first_id long, n_ids long, n_docs long, crc32 long"
_DOCUMENTS = "doc_id long, start long, ids binary"


def file_bytes(documents: list[tuple[int, np.ndarray]]) -> bytes:
    """One file with these (document id, 16-bit token ids), in the order given."""
    counts = np.zeros(IDS, np.int64)
    for _, ids in documents:
        counts += np.bincount(ids, minlength=IDS) if len(ids) > 4096 else 0
    short = [ids for _, ids in documents if len(ids) <= 4096]
    if short:
        counts += np.bincount(np.concatenate(short), minlength=IDS)
    table = frequency_table(counts)
    coder = Coder(table)
    out, checkpoints, first = bytearray(MAGIC), [], 0
    for block in _blocks(documents):
        ids = np.concatenate([ids for _, ids in block])
        index = np.array([(doc, len(ids)) for doc, ids in block], "<i8")
        body = coder.encode(ids) + index.tobytes()
        checkpoints.append((len(out), len(body), first, len(ids), len(block), zlib.crc32(body)))
        out += body
        first += len(ids)
    directory = zlib.compress(
        table.astype("<u4").tobytes() + np.array(checkpoints, _CHECKPOINT).tobytes()
    )
    return bytes(out + directory + struct.pack("<q", len(directory)) + MAGIC)


def _blocks(documents: list[tuple[int, np.ndarray]]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Whole documents, about BLOCK_IDS ids at a time."""
    block, size = [], 0
    for document in documents:
        block.append(document)
        size += len(document[1])
        if size >= BLOCK_IDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def read_directory(source: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    """A file's frequency table and its blocks' checkpoints."""
    end = source.size()
    tail = source.read_at(16, end - 16)
    if tail[8:] != MAGIC:
        raise ValueError("not a complete token file")
    length = struct.unpack("<q", tail[:8])[0]
    directory = zlib.decompress(source.read_at(length, end - 16 - length))
    return np.frombuffer(directory, "<u4", IDS), np.frombuffer(directory, _CHECKPOINT, offset=4 * IDS)


def read_block(source: pa.NativeFile, coder: Coder, checkpoint: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's token ids and its (document id, number of ids) pairs; checks its checksum."""
    body = source.read_at(checkpoint["size"], checkpoint["place"])
    if zlib.crc32(body) != checkpoint["crc32"]:
        raise ValueError(f"damaged block at byte {checkpoint['place']}")
    index = 16 * checkpoint["n_docs"]
    ids = coder.decode(body[: len(body) - index], checkpoint["n_ids"])
    return ids, np.frombuffer(body, "<i8", offset=len(body) - index).reshape(-1, 2)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document's whole text and write token files in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has only ``end_id``, which follows every document.  Rows
    without a ``doc_id`` are left out.  Returns one row per file: ``file``,
    its ``first_doc`` and its number of ids.  Every attempt of a task writes
    files of its own; only those of the attempt that counts are listed.
    """
    folder = new_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encoder, end = text_encoder(tokenizer), np.array([end_id], np.uint16)
        waiting, size = [], 0

        def flushed() -> pa.RecordBatch:
            name = f"{root}/{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(name) as out:
                out.write(file_bytes(waiting))
            return pa.RecordBatch.from_pydict(
                {"file": [name], "first_doc": [waiting[0][0]], "n_ids": [size]}
            )

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(encoder.encode(text.as_py()), "<u4").astype(np.uint16)
                waiting.append((doc, np.append(ids, end)))
                size += len(ids) + 1
                if size >= FILE_IDS:
                    yield flushed()
                    waiting, size = [], 0
        if waiting:
            yield flushed()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return saved(ordered.mapInArrow(write, _FILES), "token-file-list").withColumn(
        "folder", F.lit(folder)
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """Read back the files that ``write_token_files`` listed.

    Returns a row per document: ``doc_id``, ``start`` (ids of all documents
    before it, over all files) and ``ids``, its ids as little-endian unsigned
    32-bit integers.
    """
    earlier = (
        "coalesce(sum(n_ids) over (order by first_doc, file"
        " rows between unbounded preceding and 1 preceding), 0)"
    )
    placed = files.select("folder", "file", F.expr(earlier).alias("before"))

    def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(row["folder"])
                with store.open_input_file(row["file"]) as source:
                    points = read_directory(source)[1]
                columns = {name: points[name].astype(np.int64) for name in points.dtype.names}
                columns["first_id"] += row["before"]
                yield pa.RecordBatch.from_pydict(
                    {"folder": [row["folder"]] * len(points), "file": [row["file"]] * len(points)}
                    | columns
                )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = coder = source = None
        for batch in batches:
            for point in batch.to_pylist():
                if point["file"] != opened:
                    store, _ = fs.FileSystem.from_uri(point["folder"])
                    source = store.open_input_file(point["file"])
                    opened, coder = point["file"], Coder(read_directory(source)[0])
                ids, index = read_block(source, coder, point)
                ends = np.cumsum(index[:, 1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(index[:, 0]),
                        pa.array(point["first_id"] + ends - index[:, 1]),
                        pa.Array.from_buffers(
                            pa.binary(),
                            len(index),
                            [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)),
                             pa.py_buffer(ids.astype("<u4"))],
                        ),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    blocks = placed.mapInArrow(list_blocks, "folder string, " + _BLOCKS)
    # The rows are small, but what they point to is not: as many tasks as files decode the blocks.
    return blocks.repartition(max(files.count(), 1), "file", "place").mapInArrow(decode, _DOCUMENTS)
