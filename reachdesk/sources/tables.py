"""Readers for the desk's Parquet tables.

Each table lives at ``{data_dir}/{name}.parquet``.  The readers only declare
the scan; Catalyst prunes columns and pushes filters into it, so a query that
needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUEUE_SNAPSHOT = "queue_snapshot"
CALL_LOG = "call_log"
SHEET_CELLS = "sheet_cells"
LANDING_FILES = "landing_files"

# Column order of the cleaned queue and call tables.
QUEUE_COLUMNS = [
    "source_file", "sheet", "sheet_idx", "row_pos", "batch_date", "account_id",
    "days_delinquent", "snapshot_date", "associate", "balance_due", "last_payment_date",
]
CALL_COLUMNS = [
    "source_file", "row_pos", "batch_date", "loaded_at", "account_id", "call_ts",
    "agent", "action_code", "result_code", "duration_s",
]

QUEUE_SCHEMA = (
    "source_file string, sheet string, sheet_idx int, row_pos bigint, batch_date date, "
    "account_id string, days_delinquent int, snapshot_date date, associate string, "
    "balance_due double, last_payment_date date"
)
CALL_SCHEMA = (
    "source_file string, row_pos bigint, batch_date date, loaded_at timestamp_ntz, "
    "account_id string, call_ts timestamp_ntz, agent string, action_code string, "
    "result_code string, duration_s int"
)
CELLS_SCHEMA = (
    "path string, sheet string, sheet_idx int, row_idx bigint, col_idx int, value string"
)
LANDING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_queue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue rows: one per data row of a queue sheet, as exported."""
    return load_table(spark, data_dir, QUEUE_SNAPSHOT)


def load_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call rows: one per logged call, as exported (repeats included)."""
    return load_table(spark, data_dir, CALL_LOG)


def load_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded workbook cells: one row per non-empty cell plus one marker per sheet."""
    return load_table(spark, data_dir, SHEET_CELLS)


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the landing folder: path, size and modification time."""
    return load_table(spark, data_dir, LANDING_FILES)
