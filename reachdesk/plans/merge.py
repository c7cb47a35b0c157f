"""Upserts of landed exports into clean tables keyed by source row.

The clean tables are Parquet folders partitioned by business day and source
file.  Every source key contains the file, so a merge only rewrites the
partitions of the files that arrive; a resent export never touches the rows
of other exports, however large a business day grows:

1. the arriving files' partitions are read (partition pruning) and put beside
   the arriving rows;
2. of the rows with one key the arriving one stays;
3. the result replaces those partitions (dynamic partition overwrite).

Where stored rows are merged, the result is staged in a fresh folder first, so
no job overwrites the files that it reads.  Exports that arrive for the first
time are written straight into the table.

Rows are shuffled once, by file and block of row positions: an export of any
size is spread evenly, and a small one ends up in one file.  A merge is
idempotent: running it again with the same rows leaves the table as it was, so
a job that stops can simply repeat its last merge.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reachdesk.operators.cleaning import CALL_ROW_KEY, QUEUE_ROW_KEY

PARTITION_COLUMN = "batch_date"
PARTITION_COLUMNS = ["batch_date", "source_file"]
# Rows of a sheet whose positions fall in one block are merged by one task.
ROWS_PER_BLOCK = 250_000


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def merge_rows(existing: DataFrame | None, arriving: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: an arriving copy where a key arrives, else the existing row."""
    rows = arriving.withColumn("_arrives", F.lit(True))
    if existing is not None:
        rows = rows.unionByName(existing.withColumn("_arrives", F.lit(False)))
    rows = rows.withColumn("_block", F.floor(F.col("row_pos") / ROWS_PER_BLOCK)).repartition("source_file", "_block")
    newest = Window.partitionBy("_block", *keys).orderBy(F.desc("_arrives"))
    return rows.withColumn("_copy", F.row_number().over(newest)).where("_copy = 1").select(*arriving.columns)


def merge_into(
    spark: SparkSession,
    table_path: str,
    arriving: DataFrame,
    keys: list[str],
    staging_root: str,
) -> list:
    """Upsert ``arriving`` into the table at ``table_path``.

    The table keeps ``arriving``'s columns.  Returns the business days that
    were touched, the only thing collected: the calendar bounds their number.
    """
    columns = arriving.columns
    days = sorted(r[0] for r in arriving.select(PARTITION_COLUMN).distinct().collect())
    if not days:
        return []
    existing = None
    if table_exists(spark, table_path):
        exports = arriving.select(*PARTITION_COLUMNS).distinct()  # one row per file, so it can be broadcast
        stored = (
            read_table(spark, table_path, columns, arriving.schema)
            .where(F.col(PARTITION_COLUMN).isin(days))
            .join(F.broadcast(exports), PARTITION_COLUMNS, "left_semi")
        )
        existing = None if stored.isEmpty() else stored
    merged = merge_rows(existing, arriving, keys)
    if existing is not None:
        stage = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex}"
        merged.write.parquet(stage)
        merged = read_table(spark, stage, columns, arriving.schema)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(table_path)
    )
    return days


def read_table(
    spark: SparkSession, path: str, columns: list[str], schema: StructType | str | None = None
) -> DataFrame:
    """A merged table in its canonical column order.

    File names are partition values; with a schema they stay text even where
    they look like numbers.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
        schema = StructType(
            [StructField(f.name, StringType()) if f.name == "source_file" else f for f in schema]
        )
    return spark.read.schema(schema).parquet(path).select(*columns)


def merge_call_exports(spark: SparkSession, table_path: str, arrivals: list[DataFrame], staging_root: str) -> None:
    """Merge call-log arrivals, in order, into the clean call table."""
    for batch in arrivals:
        merge_into(spark, table_path, batch, CALL_ROW_KEY, staging_root)


def merge_queue_exports(spark: SparkSession, table_path: str, arrivals: list[DataFrame], staging_root: str) -> None:
    """Merge queue arrivals, in order, into the clean queue table."""
    for batch in arrivals:
        merge_into(spark, table_path, batch, QUEUE_ROW_KEY, staging_root)


def landing_ranges(times: DataFrame, groups: int) -> list[tuple[str, str] | None]:
    """First and last of each of ``groups`` equal-sized groups of landing times, as text; None for an empty group.

    ``times`` has one column.  One row per group reaches the driver.
    """
    column = times.columns[0]
    ranked = times.distinct().where(F.col(column).isNotNull()).withColumn(
        "_group", F.ntile(groups).over(Window.orderBy(column))
    )
    ends = ranked.groupBy("_group").agg(*(end(column).cast("string").alias(end.__name__) for end in (F.min, F.max)))
    found = {row["_group"]: (row["min"], row["max"]) for row in ends.collect()}
    return [found.get(group) for group in range(1, groups + 1)]


def landed_within(df: DataFrame, time_column: str, ends: tuple[str, str] | None) -> DataFrame:
    """The rows that landed in a range; the condition lets Spark skip files and row groups."""
    if ends is None:
        return df.limit(0)
    kind = df.schema[time_column].dataType
    return df.where(F.col(time_column).between(*(F.lit(end).cast(kind) for end in ends)))


def landing_groups(df: DataFrame, time_column: str, groups: int) -> list[DataFrame]:
    """Split rows into ``groups`` arrival groups by landing time, in landing order.

    The distinct landing times (one per landed file) are ranked into
    equal-sized groups; every row of one landing time falls in one group.
    """
    ranges = landing_ranges(df.select(time_column), groups)
    return [landed_within(df, time_column, ends) for ends in ranges]
