"""Prepares a corpus for training: from raw documents to packed token sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
applies them in order and writes each result to the shared folder, so a later
stage starts from files and not from the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachdesk.llm import decontamination, language, packing, quality, similarity_join
from reachdesk.llm.encoding import tokenizer_path
from reachdesk.llm.queries import table
from reachdesk.llm.storage import saved

#: Phrases per character above which no sample explains a text.  This holds for texts of at least
#: ``JUDGED_CHARACTERS`` and samples of at least ``JUDGING_BYTES``; shorter ones vary too much.
MOST_PHRASES, JUDGED_CHARACTERS, JUDGING_BYTES = 0.29, 200, 24_000
#: Quality below which a document goes: it is then more likely poor than good.
LEAST_QUALITY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those in a language that no sample explains.

    Short texts with letters stay, and so do all texts with letters if no
    language has a sample or the nearest one's sample is small.
    """
    samples = language.language_samples(docs)
    lettered = docs.where(language.has_letters(F.col("text")))
    judging = [name for name, sample in samples.items() if len(sample) >= JUDGING_BYTES]
    if not judging:
        return lettered
    found = language.identify(F.col("text"), samples)
    characters = F.length(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " "))
    strange = (found["phrases"] > MOST_PHRASES) & found["lang"].isin(judging) & (characters >= JUDGED_CHARACTERS)
    return lettered.where(~strange)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of poor than of good quality."""
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: that of the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are versions of one document; the one whose
    text sorts last stands for it.  Rows without a ``doc_id`` all stay.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        row = F.struct("text", *(c for c in docs.columns if c not in ("doc_id", "text")))
        named = saved(named.groupBy("doc_id").agg(F.max(row).alias("row")).select("doc_id", "row.*"), "versions")
    first = similarity_join.similarity_groups(named, count_links=False).where("doc_id = class_id").select("doc_id")
    chosen = named.join(first, "doc_id", "left_semi").select(docs.columns)
    return chosen.union(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark.

    Rows without a ``doc_id`` cannot be told apart, so all of them stay.
    """
    found = decontamination.find_leaks(docs, table(spark, data_dir, "benchmark"))
    leaks = found.select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences; a row per piece, with its token ids."""
    return packing.pack_documents(docs, tokenizer_path(), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
