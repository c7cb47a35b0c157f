"""Sinks: report CSV folders and scrubbed tables.

Reports are written as CSV folders named ``{header}_{tail}`` with a header
row, keys first and measures in report order.  Text is written untrimmed,
dates as yyyy-MM-dd and rates at full precision.  A report with no rows
writes nothing.  Scrubbed tables are written as Parquet in the canonical
queue and call schemas, so the report jobs read them back unchanged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from reachdesk.session import checkpoint_dir
from reachdesk.sources.tables import CALL_SCHEMA, QUEUE_SCHEMA

# Report file tails, as in '{header}_RPC_Summary.csv'.
REPORT_TAILS = {"bucket": "RPC_Summary", "associate": "Queue_Summary", "agent": "Agent_Summary"}
DATE_FORMAT = "yyyy-MM-dd"


def default_header(today: dt.date | None = None) -> str:
    """The run date as yyyy_MM_dd."""
    return (today or dt.date.today()).strftime("%Y_%m_%d")


def report_folder(output_dir: str, header: str, tail: str) -> str:
    return f"{output_dir.rstrip('/')}/{header}_{tail}"


def write_report(report: DataFrame, output_dir: str, header: str | None, tail: str) -> str | None:
    """Write one report as a CSV folder; return its path, or None when the report is empty."""
    report = report.persist()  # a few aggregated rows, computed once for the test and the write
    try:
        if report.isEmpty():
            return None
        path = report_folder(output_dir, default_header() if header is None else header, tail)
        (
            report.write.mode("overwrite")
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", DATE_FORMAT)
            .csv(path)
        )
        return path
    finally:
        report.unpersist()


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report CSV folder back with its schema (values parsed, text untrimmed)."""
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .schema(schema)
        .csv(path)
    )


def write_scrubbed(queue: DataFrame, calls: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write the scrubbed queue and call tables as Parquet; return both paths."""
    base = output_dir.rstrip("/")
    queue_path, calls_path = f"{base}/queue_snapshot", f"{base}/call_log"
    queue.write.mode("overwrite").parquet(queue_path)
    calls.write.mode("overwrite").parquet(calls_path)
    return queue_path, calls_path


def read_scrubbed(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the scrubbed tables back with their canonical schemas."""
    base = output_dir.rstrip("/")
    queue = spark.read.schema(QUEUE_SCHEMA).parquet(f"{base}/queue_snapshot")
    calls = spark.read.schema(CALL_SCHEMA).parquet(f"{base}/call_log")
    return queue, calls


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for a job's own output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/reachdesk/{name}-{uuid.uuid4().hex}"
