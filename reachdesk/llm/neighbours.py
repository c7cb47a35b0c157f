"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected on a number of random lines, and each line keeps
its projections in sorted order.  A query opens a window around its own
projection on every line and widens all windows step by step (virtual
rehashing): a vector inside many windows is likely to lie within the radius
that the windows stand for.  Vectors whose count of collisions passes a
threshold are verified by their exact distance, and a query ends once its k
best verified vectors lie within the radius searched.

The lines are kept per block of vectors.  Blocks of queries meet blocks of
vectors in separate tasks, so memory is bounded and no index is broadcast.
"""

from __future__ import annotations

from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
LINES = 96
#: Half the width of a window, in standard deviations of the gap between the
#: projections of two vectors that lie exactly the searched radius apart.
HALF_WIDTH = 1.1
#: Share of the vectors at exactly the searched radius that pass the collision threshold.
FOUND = 0.98
GROWTH = 1.1
LEVELS = 40


def collision_threshold(lines: int = LINES) -> int:
    """Collisions that a vector within the radius reaches with probability ``FOUND``."""
    chance = 2 * NormalDist().cdf(HALF_WIDTH) - 1
    slack = NormalDist().inv_cdf(FOUND) * sqrt(lines * chance * (1 - chance))
    return max(1, int(lines * chance - slack))


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """(query id, vector id, distance) of up to ``k`` near vectors of the block per query."""
    lines = np.random.default_rng(0).standard_normal((vectors.shape[1], LINES))
    places = np.ascontiguousarray((vectors @ lines).T)
    order = np.argsort(places, axis=1).astype(np.int32)
    places = np.take_along_axis(places, order, axis=1)
    centres = (queries @ lines).T
    widest = np.linalg.norm(vectors, axis=1).max() + np.linalg.norm(queries, axis=1).max()
    radii = widest * GROWTH ** np.arange(1.0 - LEVELS, 1.0)
    threshold, found = collision_threshold(), []
    for q in range(len(queries)):
        reach = HALF_WIDTH * radii
        lows = np.stack([np.searchsorted(p, c - reach) for p, c in zip(places, centres[:, q])])
        highs = np.stack(
            [np.searchsorted(p, c + reach, side="right") for p, c in zip(places, centres[:, q])]
        )
        counts = np.zeros(len(ids), np.int64)
        fresh = ids != query_ids[q]
        near, distances = np.zeros(0, np.int64), np.zeros(0)
        for level, radius in enumerate(radii):
            low, high = lows[:, level], highs[:, level]
            if level:
                inner_low, inner_high = lows[:, level - 1], highs[:, level - 1]
            else:
                inner_low = inner_high = low
            entered = [line[a:b] for line, a, b in zip(order, low, inner_low) if a < b]
            entered += [line[a:b] for line, a, b in zip(order, inner_high, high) if a < b]
            if entered:
                counts += np.bincount(np.concatenate(entered), minlength=len(ids))
            last = level == LEVELS - 1
            passed = np.flatnonzero(fresh & (counts >= (0 if last else threshold)))
            fresh[passed] = False
            gaps = vectors[passed] - queries[q]
            near = np.append(near, passed)
            distances = np.append(distances, np.sqrt((gaps * gaps).sum(axis=1)))
            if len(near) > k:
                best = np.lexsort((ids[near], distances))[:k]
                near, distances = near[best], distances[best]
            if len(near) == k and distances.max() <= radius:
                break
        found += zip([query_ids[q]] * len(near), ids[near], distances)
    return found


def usable_vectors(frame: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector is complete, finite and not zero."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return frame.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by Euclidean distance.

    Both inputs have ``id`` and ``vector`` as ``usable_vectors`` returns them.
    A query never finds the row that bears its own id; vectors of another
    length are no candidates.  Returns ``query_id``, ``rank`` from 1, ``id``
    and ``distance`` (double precision, on the vectors as given); equal
    distances rank by smaller id.  Empty inputs give no rows.
    """
    blocks = max(1, ceil(vectors.count() / BLOCK_VECTORS))
    query_blocks = max(1, ceil(queries.count() / BLOCK_QUERIES))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, others: int) -> DataFrame:
        """Each row to its own block, once for every block of the other side."""
        return frame.select(
            "id",
            "vector",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1))).alias(other),
        )

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = np.concatenate([c.flatten().to_numpy() for c in table["vector"].chunks])
        return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = search_block(*matrix(right), *matrix(left), k)
        query, vector, distance = zip(*found) if found else ((), (), ())
        return pa.table(
            {
                "query_id": pa.array(query, pa.int64()),
                "id": pa.array(vector, pa.int64()),
                "distance": pa.array(distance, pa.float64()),
            }
        )

    key = ["length", "block", "query_block"]
    met = (
        dealt(queries, "query_block", query_blocks, "block", blocks)
        .groupBy(*key)
        .cogroup(dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*key))
        .applyInArrow(search, "query_id long, id long, distance double")
    )
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
