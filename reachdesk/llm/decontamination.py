"""Benchmark decontamination by winnowing.

A word sequence is fingerprinted by its smallest k-gram hash in every window
of consecutive k-grams.  Two texts that share ``SPAN`` words in a row share
such a window, hence its fingerprint at the same place of the span, so a join
of the fingerprints misses no shared span.  Every hit is then extended to the
whole span and compared word by word.

All of it is built-in SQL expressions.  Fingerprints of the documents are
joined where they arise, as long as the benchmark's are few enough to
broadcast; otherwise both sides are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.llm.storage import saved

#: Words in a row that make a leak.  A shorter benchmark item must occur whole.
SPAN = 10
#: Words of a fingerprinted k-gram; a span has SPAN - GRAM + 1 of them.
GRAM = 4
#: Benchmark windows up to which their table is broadcast (about 200 bytes each).
BROADCAST_WINDOWS = 250_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A fingerprint is a hash with its k-gram's position in the low bits.
_POSITION_BITS = 28


def words_of(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _grams(words: Column, length: int) -> Column:
    """Hash and position of every run of ``length`` words."""
    mask = F.lit(-1 << _POSITION_BITS)

    def gram(word: Column, at: Column) -> Column:
        rest = [F.get(words, at + i) for i in range(1, length)]
        return F.xxhash64(word, *rest).bitwiseAND(mask).bitwiseOR(at.cast("long"))

    runs = F.greatest(F.size(words) - (length - 1), F.lit(0))
    return F.transform(F.slice(words, 1, runs), gram)


def _winnowed(grams: Column) -> Column:
    """The smallest k-gram of every span, the first one among equals."""
    count = SPAN - GRAM + 1

    def smallest(gram: Column, at: Column) -> Column:
        return F.least(gram, *[F.get(grams, at + i) for i in range(1, count)])

    spans = F.greatest(F.size(grams) - (count - 1), F.lit(0))
    return F.transform(F.slice(grams, 1, spans), smallest)


def _hash(fingerprint: Column) -> Column:
    return F.shiftright(fingerprint, _POSITION_BITS)


def _position(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every distinct window of the benchmark with its fingerprint and the items that hold it.

    Columns: ``hash``, ``ahead`` (words of the window before the fingerprinted
    k-gram), ``window`` (its words), ``span`` (their number), ``items``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")
    )
    long = (
        items.where(F.size("words") >= SPAN)
        .withColumn("grams", _grams(F.col("words"), GRAM))
        .select("item", "words", F.posexplode(_winnowed(F.col("grams"))).alias("at", "print"))
        .select(
            "item",
            _hash(F.col("print")).alias("hash"),
            (_position(F.col("print")) - F.col("at")).alias("ahead"),
            F.slice("words", F.col("at") + 1, SPAN).alias("window"),
        )
    )
    short = items.where(F.size("words").between(1, SPAN - 1))
    whole = F.lit(None).cast("long")
    for length in range(1, SPAN):
        print_ = F.get(_grams(F.col("words"), length), F.lit(0))
        whole = F.when(F.size("words") == length, print_).otherwise(whole)
    short = short.select(
        "item", _hash(whole).alias("hash"), F.lit(0).alias("ahead"), F.col("words").alias("window")
    )
    return (
        long.unionByName(short)
        .groupBy("hash", "ahead", "window")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("span", F.size("window"))
    )


def _matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row per occurrence of a window, and a row of span 0 for every document.

    Every document carries one more fingerprint, a marker that the windows'
    side has as well, so documents without a hit come out of the same pass.
    """
    marker = docs.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("hash"),
        F.lit(0).alias("ahead"),
        F.array().cast("array<string>").alias("window"),
        F.array().cast("array<string>").alias("items"),
        F.lit(0).alias("span"),
    )
    windows = saved(benchmark_windows(benchmark).unionByName(marker), "benchmark-windows")
    sizes = {row["span"]: row["count"] for row in windows.groupBy("span").count().collect()}
    words, before = F.col("words"), SPAN - GRAM
    prints = [F.array(F.lit(0).cast("long"))]
    if SPAN in sizes:
        prints.append(F.array_distinct(_winnowed(F.col("grams"))))
    prints += [_grams(words, span) for span in sorted(sizes) if 0 < span < SPAN]
    # An outer explode: for the others Spark infers a filter that computes all fingerprints twice.
    found = (
        docs.select("doc_id", words_of(F.col("text")).alias("words"))
        .withColumn("grams", _grams(words, GRAM))
        .select("doc_id", "words", F.concat(*prints).alias("prints"))
        .select("doc_id", "words", F.explode_outer("prints").alias("print"))
        .withColumn("hash", _hash(F.col("print")))
        .withColumn("at", _position(F.col("print")))
        .withColumn("n_words", F.size("words"))
    )
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        near, first = "words", F.lit(0)
        found = found.join(F.broadcast(windows), "hash")
    else:  # the words around a fingerprint travel with it, not the whole text
        near, first = "near", F.greatest(F.col("at") - before, F.lit(0))
        around = F.slice("words", first + 1, before + SPAN)
        found = found.withColumn("near", around).drop("words").join(windows, "hash")
    start = F.col("at") - F.col("ahead")
    same = F.slice(near, F.greatest(start - first, F.lit(0)) + 1, F.col("span")) == F.col("window")
    return found.where((start >= 0) & same).select(
        "doc_id", "n_words", start.alias("start"), "span", "items"
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat windows of the benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  Returns a row per occurrence:
    ``doc_id``, ``start`` (word position), ``span`` (words) and ``items``.
    """
    return _matches(docs, benchmark).where("span > 0").drop("n_words")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document repeats the benchmark, and which items.

    Takes the same inputs as ``find_leaks``.  Returns a row per ``doc_id``:
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``item_ids`` (sorted strings) and ``contaminated``.  A null or empty text
    has no words and is clean, as is everything when the benchmark is empty.
    Rows that share a ``doc_id``, null included, count as copies of one
    document; items without an id count as hits but are not listed.
    """
    ends = F.col("start") + F.col("span")
    earlier = (
        Window.partitionBy("doc_id")
        .orderBy("start", "span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = F.coalesce(F.max(ends).over(earlier), F.lit(0))
    return (
        _matches(docs, benchmark)
        .withColumn("new", F.greatest(ends - F.greatest(F.col("start"), covered), F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sum("new").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
