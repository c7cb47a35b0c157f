"""Similarity join of texts on their word n-grams, by MinHash banding.

Texts with the same set of n-grams form one class from the start.  MinHash
signatures of the classes are cut into bands; classes that agree in a band
share a bucket.  The numbers of bands and of rows per band follow from the
wanted recall at the threshold.  Candidates are verified on their full
n-gram sets.

A bucket of many near copies would yield the square of its size in pairs.
Most of them say nothing new about the groups, as both texts are linked
through a third one.  So a few rounds compare every bucket's members with one leader.  Members that
are still in different groups afterwards meet through their rarest n-grams,
of which two sets above the threshold share at least one.  Every pair that
shares a bucket and reaches the threshold therefore ends in the same group.

Once the groups are known, every text is compared with all others of its group
to count its links.  Large groups are compared block by block, and only counts
leave a comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reachdesk.llm.components import components
from reachdesk.llm.storage import saved
from reachdesk.llm.texts import Words, mixed, text_blocks

GRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
#: Share of pairs of half the threshold's similarity that may share a bucket.
STRAY = 0.1
LEADER_ROUNDS = 2
#: Nodes up to which a list of them is broadcast (8 bytes each, about 30 MB as a hash table).
BROADCAST_NODES = 1_000_000
#: Cells in which grams are counted to tell common from rare ones; bounds what the driver gathers.
CELLS = 1 << 20
#: Texts and n-grams of a group that one block holds on average, at most.
BLOCK_TEXTS, BLOCK_GRAMS = 256, 1 << 18
#: N-grams that a comparison of two blocks looks at together; bounds its memory.
STEP_GRAMS = 4096


@lru_cache
def banding(threshold: float, recall: float) -> tuple[int, int]:
    """The fewest (bands, rows) that find pairs at the threshold with the wanted recall.

    Rows are added until at most ``STRAY`` of the pairs that are half as
    similar become candidates.
    """
    for rows in range(1, 33):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= STRAY:
            return bands, rows
    raise ValueError("no banding reaches this recall")


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of a block of texts, and where each text's begin.

    A text of fewer words has a single gram of all its words.
    """
    words = Words(data, offsets)
    hashes, counts = words.hashes(), np.diff(words.first)
    factors = [np.uint64(pow(0x9E3779B97F4A7C15, i, 1 << 64)) for i in range(1, GRAM_WORDS)]
    grams = hashes.copy()
    for ahead, factor in enumerate(factors, 1):
        grams[:-ahead] += hashes[ahead:] * factor
    last = np.repeat(words.first[1:] - GRAM_WORDS, counts)
    keep = np.arange(len(grams)) <= last
    brief = np.flatnonzero((counts > 0) & (counts < GRAM_WORDS))
    keep[words.first[brief]] = True
    for length in range(1, GRAM_WORDS):
        first = words.first[brief[counts[brief] == length]]
        grams[first] = hashes[first] + np.uint64(length)
        for ahead, factor in enumerate(factors[: length - 1], 1):
            grams[first] += hashes[first + ahead] * factor
    sizes = np.where(counts >= GRAM_WORDS, counts - GRAM_WORDS + 1, np.minimum(counts, 1))
    return mixed(grams[keep]), np.concatenate(([0], np.cumsum(sizes)))


def band_hashes(grams: np.ndarray, begins: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash per text and band, of the text's ``rows`` MinHash values of that band."""
    seeds = np.random.default_rng(1).integers(1, 1 << 32, (bands * rows, 2), np.uint64)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    found = np.zeros((len(begins), bands), np.uint64)
    for row, (flip, factor) in enumerate(seeds.astype(np.uint32)):
        least = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), begins)
        band = row // rows
        found[:, band] = mixed(found[:, band] + least + np.uint64(band + 1))
    return found.view(np.int64)


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, a digest of its set of n-grams and its band hashes; texts without words are left out."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = batch["doc_id"], 0
            for data, offsets in text_blocks(batch["text"]):
                grams, begins = text_grams(data, offsets)
                own = np.flatnonzero(np.diff(begins))
                here, first = first + own, first + len(offsets) - 1
                if not len(own):
                    continue
                sets = []
                for i in own:
                    distinct = np.unique(grams[begins[i] : begins[i + 1]])
                    digest = hashlib.blake2b(distinct, digest_size=16).digest()
                    sets.append((digest, len(distinct)))
                hashes = band_hashes(grams, begins[own], bands, rows)
                ends = np.arange(0, hashes.size + 1, bands, dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel()))
                columns = [ids.take(pa.array(here)), pa.array([s for s, _ in sets], pa.binary())]
                columns += [pa.array([n for _, n in sets], pa.int64()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "grams", "size", "bands"])

    rows_in = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows_in.where("doc_id is not null").mapInArrow(
        sign, "doc_id long, grams binary, size long, bands array<long>"
    )


def _gram_sets(texts: DataFrame) -> DataFrame:
    """``node`` and its sorted distinct n-gram hashes as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for data, offsets in text_blocks(batch["text"]):
                grams, begins = text_grams(data, offsets)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:])]
                own = batch["node"].slice(first, len(sets))
                first += len(sets)
                yield pa.RecordBatch.from_arrays([own, pa.array(sets, pa.binary())], ["node", "grams"])

    return texts.select("node", "text").mapInArrow(collect, "node long, grams binary")


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two sets given as sorted 64-bit hashes."""
    found = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(left, right)):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        both = np.concatenate((a, b))
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        found[i] = shared / max(len(both) - shared, 1)
    return pa.array(found)


def _sets_of(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``rows`` of the given distinct ``nodes``, or all rows where the nodes are many.

    Up to ``BROADCAST_NODES`` nodes are broadcast, so that only their rows
    reach the shuffle of the join that follows.
    """
    if nodes.count() > BROADCAST_NODES:
        return rows
    return rows.join(F.broadcast(nodes), "node", "left_semi")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose n-gram sets reach the threshold."""
    left = _sets_of(pairs.select(F.col("a").alias("node")).distinct(), sets)
    right = _sets_of(pairs.select(F.col("b").alias("node")).distinct(), sets)
    return (
        pairs.join(left.select(F.col("node").alias("a"), F.col("grams").alias("grams_a")), "a")
        .join(right.select(F.col("node").alias("b"), F.col("grams").alias("grams_b")), "b")
        .where(jaccard("grams_a", "grams_b") >= threshold)
        .select("a", "b")
    )


def _alike(threshold: float) -> Column:
    """Whether the sizes of two sets allow the threshold."""
    return F.least("size", "other_size") >= threshold * F.greatest("size", "other_size")


def _split_buckets(buckets: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Members, with their group, of the buckets that hold several groups; and each bucket's leader.

    The first leader is the member that meets most others in all its buckets:
    among edited copies of one text, that is the text with the fewest edits.
    """
    grouped = buckets.join(groups, "node", "left").select(
        "bucket", "node", "size", "reach", F.coalesce("component", "node").alias("component")
    )
    order = F.struct(-F.col("reach") if turn == 0 else F.xxhash64("node", F.lit(turn)), "node")
    split = grouped.groupBy("bucket").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.min_by("node", order).alias("leader"),
    )
    return grouped.join(split.where("low != high").select("bucket", "leader"), "bucket")


def _leader_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a bucket's leader with its members of other groups."""
    leaders = members.where("node = leader").select(
        "bucket", F.col("size").alias("other_size"), F.col("component").alias("other_component")
    )
    return (
        members.join(leaders, "bucket")
        .where((F.col("component") != F.col("other_component")) & _alike(threshold))
        .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
        .distinct()
    )


def _cell_counts(sets: DataFrame) -> np.ndarray:
    """How many grams of all sets fall in each of ``CELLS`` cells: high for the grams of common passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            grams = np.frombuffer(b"".join(batch["grams"].to_pylist()), np.uint64)
            counts += np.bincount((grams % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

    found = sets.select("grams").mapInArrow(count, "cell long, n long")
    table = found.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts


def _rare_grams(sets: DataFrame, counts: np.ndarray, threshold: float) -> DataFrame:
    """The rarest grams of every set: ``node``, ``gram`` and how many grams there are from it on (``rest``).

    All sets order their grams alike, rare ones first.  Two sets that reach the
    threshold have their first shared gram among those listed of both.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, sizes, rest = [np.empty(0, np.uint64)], [], [np.empty(0, np.int64)]
            for data in batch["grams"]:
                grams = np.frombuffer(data.as_buffer(), np.uint64)
                common = counts[(grams % np.uint64(CELLS)).astype(np.int64)]
                listed = len(grams) - int(np.ceil(threshold * len(grams) - 1e-6)) + 1
                chosen.append(grams[np.lexsort((grams, common))[:listed]])
                sizes.append(listed)
                rest.append(len(grams) - np.arange(listed))
            nodes = batch["node"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int64()))
            grams = pa.array(np.concatenate(chosen).view(np.int64))
            columns = [nodes, grams, pa.array(np.concatenate(rest))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "gram", "rest"])

    return sets.select("node", "grams").mapInArrow(pick, "node long, gram long, rest long")


def _remaining_pairs(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs of members of different groups that can still reach the threshold.

    Members of a bucket often share one common passage and nothing else.  They
    are joined on their rarest grams, so such members do not meet.  A pair's
    first shared gram must leave enough grams in both sets for the threshold.
    """
    share = threshold / (1 + threshold)
    members = saved(members.select("node", "size", "component").distinct(), "unlinked")
    own = _sets_of(members.select("node"), sets)
    rare = saved(_rare_grams(own, _cell_counts(own), threshold), "rare-grams").join(members, "node")
    others = rare.where(F.col("rest") >= 2 * share * F.col("size") - 1e-6).select(
        "gram",
        F.col("rest").alias("other_rest"),
        F.col("node").alias("other"),
        F.col("size").alias("other_size"),
        F.col("component").alias("other_component"),
    )
    return (
        rare.join(others, "gram")
        .where((F.col("component") != F.col("other_component")) & _alike(threshold))
        .where("other_size <= size")
        .where(F.least("rest", "other_rest") >= share * (F.col("size") + F.col("other_size")) - 1e-6)
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .distinct()
    )


def similar_sets(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], threshold: float
) -> np.ndarray:
    """Which sets of the left block reach the threshold with which of the right one.

    A block is the grams of its sets, one set after the other, and the sets' sizes.
    """
    common = np.intersect1d(left[0], right[0])
    sides = []
    for grams, sizes in (left, right):
        held = np.isin(grams, common)
        column, row = np.searchsorted(common, grams[held]), np.repeat(np.arange(len(sizes)), sizes)[held]
        order = np.argsort(column)
        sides.append((row[order], column[order], len(sizes)))
    shared = np.zeros((len(left[1]), len(right[1])))
    for first in range(0, len(common), STEP_GRAMS):
        tables = []
        for row, column, count in sides:
            a, b = np.searchsorted(column, (first, first + STEP_GRAMS))
            table = np.zeros((count, min(STEP_GRAMS, len(common) - first)), np.float32)
            table[row[a:b], column[a:b] - first] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared / (left[1][:, None] + right[1] - shared) >= threshold


def _link_counts(groups: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``links``: how many other sets of its group a node's set is similar to.

    Groups are dealt out to blocks of bounded size by a hash of the node.  Every
    two blocks of a group meet in a task of their own, whatever the group's size.
    """

    def block(sizes: pa.Scalar, grams: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(grams.as_buffer(), np.uint64), np.array(sizes.as_py(), np.int64)

    def pack(table: pa.Table) -> pa.Table:
        grams = b"".join(table["grams"].to_pylist())
        sizes = np.array([len(data.as_buffer()) // 8 for data in table["grams"]], np.int64)
        own = np.frombuffer(grams, np.uint64), sizes
        links = similar_sets(own, own, threshold).sum(axis=1) - 1
        alone = table["blocks"][0].as_py() == 1
        return pa.table(
            {
                "component": table["component"][:1],
                "blocks": table["blocks"][:1],
                "block": table["block"][:1],
                "nodes": pa.array([table["node"].to_pylist()], pa.list_(pa.int64())),
                "links": pa.array([links], pa.list_(pa.int64())),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "grams": pa.array([None if alone else grams], pa.binary()),
            }
        )

    def compare(table: pa.Table) -> pa.Table:
        nodes, links = [], []
        if len(table) == 2:  # else the other block is empty
            left, right = (block(table["sizes"][i], table["grams"][i]) for i in range(2))
            found = similar_sets(left, right, threshold)
            nodes = table["nodes"][0].as_py() + table["nodes"][1].as_py()
            links = np.concatenate((found.sum(axis=1), found.sum(axis=0)))
        return pa.table({"node": pa.array(nodes, pa.int64()), "links": pa.array(links, pa.int64())})

    extent = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_GRAMS)
    large = (
        groups.join(classes.select("node", "size"), "node")
        .groupBy("component")
        .agg(F.ceil(extent).alias("blocks"))
        .where("blocks > 1")
    )
    members = groups.join(F.broadcast(large), "component", "left").select(
        "node", "component", F.coalesce("blocks", F.lit(1).cast("long")).alias("blocks")
    )
    packed = (
        members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .join(sets, "node")
        .groupBy("component", "block")
        .applyInArrow(
            pack,
            "component long, blocks long, block long, nodes array<long>, links array<long>, "
            "sizes array<long>, grams binary",
        )
    )
    packed = saved(packed, "blocks")
    within = packed.select(F.explode(F.arrays_zip("nodes", "links")).alias("one")).select(
        F.col("one.nodes").alias("node"), F.col("one.links").alias("links")
    )
    between = (
        packed.where("blocks > 1")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .where("other != block")
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("component", "low", "high", "nodes", "sizes", "grams")
        .groupBy("component", "low", "high")
        .applyInArrow(compare, "node long, links long")
    )
    return within.union(between).groupBy("node").agg(F.sum("links").alias("links"))


def similarity_groups(
    docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, count_links: bool = True
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    a row per row of ``docs``: ``doc_id``, ``class_id`` (smallest id of its
    group), ``copies`` (rows with the same set of n-grams, itself included)
    and ``links`` (other n-gram sets of its group that are similar to its own).
    Without ``count_links`` that last column is null, which saves comparing all texts of a group.
    A text without words, null included, is alone in its group.
    Rows without a ``doc_id`` are left out.
    """
    spark = docs.sparkSession
    bands, rows = banding(threshold, recall)
    signed = saved(_signatures(docs, bands, rows), "signatures")
    classes = signed.groupBy("grams").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.min("size").alias("size"),
        F.min("bands").alias("bands"),
    )
    classes = saved(classes, "classes")
    members = classes.select("node", "size", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = saved(members.join(crowded, "bucket"), "buckets")
    reach = buckets.groupBy("node").agg(F.sum("n").alias("reach"))
    buckets = saved(buckets.drop("n").join(reach, "node"), "buckets")
    wanted = buckets.select("node").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    near = _sets_of(wanted, texts).join(wanted, "node", "left_semi").dropDuplicates(["node"])
    sets = saved(_gram_sets(near), "sets")

    links = tested = spark.createDataFrame([], "a long, b long")
    groups = buckets.select("node", F.col("node").alias("component")).distinct()
    for turn in range(LEADER_ROUNDS + 1):
        members = _split_buckets(buckets, groups, turn)
        if turn < LEADER_ROUNDS:
            pairs = _leader_pairs(members, threshold)
        else:
            pairs = _remaining_pairs(members, sets, threshold)
        pairs = saved(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        found = saved(_similar(pairs, sets, threshold), "similar")
        links, tested = links.union(found), tested.union(pairs)
        groups = components(links)

    if count_links:
        degree = _link_counts(groups, classes, sets, threshold)
    else:
        degree = groups.select("node", F.lit(None).cast("long").alias("links")).limit(0)
    named = (
        classes.select("grams", "node", "copies")
        .join(groups, "node", "left")
        .join(degree, "node", "left")
        .select(
            "grams",
            "copies",
            F.coalesce("component", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) if count_links else F.col("links")).alias("links"),
        )
    )
    found = signed.select("doc_id", "grams").join(named, "grams").select("doc_id", "class_id", "copies", "links")
    silent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        F.col("doc_id").isNotNull() & ~_has_words(F.col("text"))
    )
    return found.union(
        silent.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long"), F.lit(0).cast("long"))
    )


def _has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.lit(False))
