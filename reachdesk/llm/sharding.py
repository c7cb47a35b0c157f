"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has a preference order over the slots of a table of prime size.
The shards take turns, each claiming the next free slot of its order, until
the table is full: all shards hold the same number of slots, give or take
one, and few slots change hands when a shard joins or leaves.  A row's key
hashes to a slot, so placing it is one lookup in a broadcast table.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachdesk.llm.storage import new_folder

#: Prime number of slots, over a hundred times the number of shards.  It bounds the broadcast.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of every slot's owner.  ``slots`` must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be at least one shard and no more shards than slots")
    offsets = [zlib.crc32(f"offset {name}".encode()) % slots for name in shards]
    skips = [zlib.crc32(f"skip {name}".encode()) % (slots - 1) + 1 for name in shards]
    turns, owners, left = [0] * len(shards), [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while True:
                slot = (offsets[shard] + turns[shard] * skips[shard]) % slots
                turns[shard] += 1
                if owners[slot] < 0:
                    break
            owners[slot] = shard
        left -= min(len(shards), left)
    return owners


def place(rows: DataFrame, key: str, shards: list[str], shard_column: str = "shard") -> DataFrame:
    """Add the shard of every row, by the hash of its ``key``.

    Rows with equal keys share a shard; a null key has a fixed slot of its
    own.  Keys should be distinct values such as document ids: a key that many
    rows share would burden one shard.  An existing column of the name
    ``shard_column`` is replaced.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards))],
        "_slot int, _shard string",
    )
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(SLOTS)).cast("int")
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    record = rows.select(whole.alias("_row"), slot.alias("_slot"))
    kept = [F.col(f"_row.`{c}`").alias(c) for c in rows.columns if c != shard_column]
    return record.join(F.broadcast(table), "_slot").select(*kept, F.col("_shard").alias(shard_column))


def write_shards(
    spark: SparkSession, rows: DataFrame, key: str, shards: list[str], shard_column: str = "shard"
) -> str:
    """Write rows as Parquet, one folder per shard below a new shared folder; returns its path.

    Rows are gathered by shard in partitions of bounded size, so a large shard
    is written by many tasks and a small one gets few files.
    """
    folder = new_folder(spark, "shards")
    placed = place(rows, key, shards, shard_column)
    placed.hint("rebalance", F.col(shard_column)).write.partitionBy(shard_column).parquet(folder)
    return folder
