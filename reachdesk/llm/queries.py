"""The corpus operators applied to whole tables; each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachdesk.llm import (
    decontamination,
    fill_in_middle,
    language,
    neighbours,
    packing,
    quality,
    sharding,
    similarity_join,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
    web_archives,
)
from reachdesk.llm.encoding import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_path
from reachdesk.llm.labelled import fold

#: Scores from which a document counts as toxic or as good.
CERTAIN = 0.7
#: Tokens above which a document doesn't fit a short context.
CONTEXT_TOKENS = 512
SHARDS = [f"shard-{number:03d}" for number in range(64)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other rows of ``embeddings`` for every hundredth ``vec_id``."""
    rows = table(spark, data_dir, "embeddings")
    vectors = neighbours.usable_vectors(rows, "vec_id", "embedding")
    found = neighbours.nearest_neighbours(vectors.where("id % 100 = 0"), vectors)
    return found.select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files and describe every document as read back from them."""
    docs = table(spark, data_dir, "documents")
    files = token_files.write_token_files(docs, tokenizer_path(), end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id",
        "start",
        F.expr("cast(length(ids) / 4 as bigint)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as packaged WARC records and describe every record as read back."""
    packages = web_archives.write_packages(table(spark, data_dir, "pages"))
    return web_archives.read_packages(packages).drop("payload", "url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the ``benchmark`` items, and which ones."""
    found = decontamination.contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents`` into training sequences of 4096 tokens; a row per piece."""
    docs = table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_path(), end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    """Score every document and say whether its label was kept from the model."""
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= CERTAIN).cast("int"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return _scored(docs, toxicity.toxicity_score(F.col("text"), model), held_out)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three quarters of the ids."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = quality.fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return _scored(docs, quality.quality_score(F.col("text"), model), held_out)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies, number of exact copies and of links of every document."""
    return similarity_join.similarity_groups(table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` to shards and list every document with its shard as written."""
    docs = table(spark, data_dir, "documents")
    folder = sharding.write_shards(spark, docs, "doc_id", SHARDS)
    schema = docs.schema.add("shard", "string")
    return spark.read.schema(schema).parquet(folder).select("doc_id", "shard")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the ``lang`` of three quarters of the ids."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    found = language.identify(F.col("text"), language.language_samples(docs.where(~held_out)))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"))


def middle_filling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange ``documents`` for fill-in-the-middle training and restore them from the result."""
    arranged = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return fill_in_middle.restored(arranged).select(
        "doc_id",
        F.col("lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        F.col("text_sha256").alias("restored_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a short context."""
    docs = table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(docs, F.col("text"), tokenizer_path(name=BYTE_TOKENIZER)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    paths = tokenizer_path(name=BYTE_TOKENIZER), tokenizer_path(name=PIECE_TOKENIZER)
    aligned = token_alignment.align_documents(table(spark, data_dir, "documents"), *paths)
    return aligned.select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        F.col("n_links").alias("n_groups"),
        "n_links",
        "n_best",
        "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
