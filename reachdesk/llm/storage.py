"""Shared working folders for intermediate tables and files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reachdesk.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name that no earlier call returned, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new shared folder and read it from there.

    This cuts the lineage: whatever follows re-reads the files when an
    executor is lost, and Python steps above it run once.
    """
    spark = frame.sparkSession
    folder = new_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
