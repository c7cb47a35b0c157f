"""Loading workbooks from the landing folder into the call and queue tables.

Candidates are landing-folder files whose name marks their kind
(``contacts_…`` call logs, ``queues_…`` queues) and whose extension marks a
workbook (any case).  Binary ``xls``/``xlsb`` files are refused with advice
to convert them, never skipped silently, and so is a candidate that was not
decoded into cells.  The others are read from their cells; a call log
lacking a required header or a header row, and a queue workbook with a bad
sheet (missing header, blank sheet, unparseable date), are quarantined
whole with the reason recorded.  The business day comes from the file name
(``yyyyMMdd`` right after the prefix).

The load jobs append accepted rows and record every decision, so a rerun
or a restart after a stop skips workbooks that are already loaded.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachdesk.operators import quality, reports
from reachdesk.plans import merge
from reachdesk.sources import cells as W
from reachdesk.sources.read_gate import REFUSALS

log = logging.getLogger(__name__)

CALL_INGEST_COLUMNS = ["path", "row_idx", "batch_date", "account_id", "call_ts", "agent", "action_code", "result_code"]
QUEUE_INGEST_COLUMNS = [
    "path", "sheet", "sheet_idx", "row_idx", "batch_date", "account_id", "days_delinquent",
    "snapshot_date", "associate", "bucket",
]
DECISION_COLUMNS = ["path", "decision", "reason"]
CALL_INGEST_SCHEMA = (
    "path string, row_idx bigint, batch_date date, account_id string, call_ts timestamp_ntz, "
    "agent string, action_code string, result_code string"
)
QUEUE_INGEST_SCHEMA = (
    "path string, sheet string, sheet_idx int, row_idx bigint, batch_date date, account_id string, "
    "days_delinquent int, snapshot_date date, associate string, bucket string"
)


def file_batch_date(prefix: str) -> F.Column:
    """The business day written as yyyyMMdd right after ``prefix`` in the file name."""
    digits = F.substring(W.file_name("path"), len(prefix) + 1, 8)
    return F.try_to_date(digits, "yyyyMMdd")


def candidates(files: DataFrame, prefix: str) -> DataFrame:
    """Workbook files of one kind: (path, extension)."""
    return W.select_workbooks(files).where(W.file_name("path").startswith(prefix))


def refusals(files: DataFrame, cells: DataFrame, prefix: str) -> DataFrame:
    """Candidates that cannot be read: binary formats and files never decoded."""
    found = candidates(files, prefix)
    binary = found.where(F.col("extension").isin(W.BINARY_WORKBOOK_EXTENSIONS)).select(
        "path", F.lit("refused").alias("decision"), F.lit(REFUSALS["convert"]).alias("reason")
    )
    readable = found.where(~F.col("extension").isin(W.BINARY_WORKBOOK_EXTENSIONS))
    undecoded = readable.join(cells.select("path").distinct(), "path", "left_anti").select(
        "path", F.lit("refused").alias("decision"), F.lit("no decoded cells for this workbook").alias("reason")
    )
    return binary.unionByName(undecoded)


def _readable(files: DataFrame, cells: DataFrame, prefix: str) -> DataFrame:
    paths = candidates(files, prefix).where(~F.col("extension").isin(W.BINARY_WORKBOOK_EXTENSIONS)).select("path")
    return cells.join(paths, "path", "left_semi")


def ingest_call_log_workbooks(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Call rows of accepted call-log workbooks, with their business day."""
    rows = W.read_call_log(_readable(files, cells, W.CALL_LOG_FILE_PREFIX))
    return rows.withColumn("batch_date", file_batch_date(W.CALL_LOG_FILE_PREFIX)).select(*CALL_INGEST_COLUMNS)


def ingest_queue_workbooks(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Queue rows of accepted queue workbooks over all sheets, with their business day."""
    rows = W.read_queues(_readable(files, cells, W.QUEUE_FILE_PREFIX))
    return rows.withColumn("batch_date", file_batch_date(W.QUEUE_FILE_PREFIX)).select(*QUEUE_INGEST_COLUMNS)


def call_log_quarantine(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Readable call logs lacking a required header or a header row, with the reason."""
    readable = _readable(files, cells, W.CALL_LOG_FILE_PREFIX)
    missing = quality.missing_columns(readable).groupBy("path").agg(
        F.concat_ws(", ", F.array_sort(F.collect_set("missing_column"))).alias("headers")
    )
    return missing.select(
        "path", F.lit("quarantined").alias("decision"),
        F.concat(F.lit("missing required headers: "), F.col("headers")).alias("reason"),
    )


def queue_quarantine(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Readable queue workbooks with a failing sheet, with the reasons."""
    readable = _readable(files, cells, W.QUEUE_FILE_PREFIX)
    checks = W.queue_sheets(readable)
    failing = checks.where(~(F.col("headers_ok") & F.col("dates_ok"))).select(
        "path",
        F.concat(
            F.lit("sheet '"), F.col("sheet"), F.lit("': "),
            F.when(~F.col("headers_ok"), F.lit("missing required headers")).otherwise(F.lit("unparseable date")),
        ).alias("why"),
    )
    return failing.groupBy("path").agg(
        F.concat_ws("; ", F.array_sort(F.collect_list("why"))).alias("reason")
    ).select("path", F.lit("quarantined").alias("decision"), "reason")


def _accepted(files: DataFrame, cells: DataFrame, prefix: str, quarantine: DataFrame) -> DataFrame:
    """Decoded, readable candidates that are not quarantined (possibly with no data rows)."""
    readable = candidates(files, prefix).where(~F.col("extension").isin(W.BINARY_WORKBOOK_EXTENSIONS))
    decoded = readable.join(cells.select("path").distinct(), "path", "left_semi")
    return decoded.join(quarantine.select("path"), "path", "left_anti").select(
        "path", F.lit("loaded").alias("decision"), F.lit(None).cast("string").alias("reason")
    )


def run_ingest(
    spark: SparkSession,
    files: DataFrame,
    cells: DataFrame,
    table_dir: str,
    kind: str,
) -> DataFrame:
    """Load the new workbooks of one kind ('calls' or 'queues') into ``table_dir``.

    Loaded workbooks are skipped, others until they change.  Accepted rows are
    written below ``{table_dir}/rows`` (by run, then business day) and every
    decision, tagged with this run's id, appended to ``{table_dir}/decisions``;
    recording the decisions commits the run.  Returns this run's decisions.
    """
    prefix = W.CALL_LOG_FILE_PREFIX if kind == "calls" else W.QUEUE_FILE_PREFIX
    rows_path, decisions_path = f"{table_dir.rstrip('/')}/rows", f"{table_dir.rstrip('/')}/decisions"
    run_id = uuid.uuid4().hex
    if merge.table_exists(spark, decisions_path):
        decided = spark.read.parquet(decisions_path)
        loaded = decided.where(F.col("decision") == "loaded").select("path")
        # A workbook that was refused before it was decoded gets another try, as does a changed one.
        decoded = decided.where(F.col("decision") == "refused").join(cells, "path", "left_semi")
        same = decided.join(decoded.select("path"), "path", "left_anti").select("path", "modified_at")
        files = files.join(loaded, "path", "left_anti").join(same, ["path", "modified_at"], "left_anti")
    cells = cells.join(files.select("path"), "path", "left_semi")
    if kind == "calls":
        rows, quarantine = ingest_call_log_workbooks(files, cells), call_log_quarantine(files, cells)
    else:
        rows, quarantine = ingest_queue_workbooks(files, cells), queue_quarantine(files, cells)
        for what, sheets in (("unknown", quality.unknown_sheets(cells)), ("empty", quality.empty_sheets(cells))):
            for row in sheets.toLocalIterator():
                log.warning("%s: sheet '%s' is %s", row.path, row.sheet, what)
    decisions = (
        refusals(files, cells, prefix)
        .unionByName(quarantine)
        .unionByName(_accepted(files, cells, prefix, quarantine))
        .join(files.select("path", "modified_at"), "path", "left")
        .withColumn("run_id", F.lit(run_id))
    )
    # Rows land in this run's own folder and only count once the run's
    # decisions are recorded, so a run that stops half-way leaves nothing
    # behind that a rerun could load twice.
    decisions.write.mode("overwrite").parquet(f"{decisions_path}/_pending/{run_id}")
    rows.write.mode("overwrite").partitionBy("batch_date").parquet(f"{rows_path}/run_id={run_id}")
    spark.read.parquet(f"{decisions_path}/_pending/{run_id}").write.mode("append").parquet(decisions_path)
    this_run = spark.read.parquet(decisions_path).where(F.col("run_id") == run_id).select(*DECISION_COLUMNS)
    for row in this_run.where(F.col("decision") != "loaded").toLocalIterator():
        log.error("%s %s: %s", row.decision, row.path, row.reason)
    return this_run


def read_loaded_rows(spark: SparkSession, table_dir: str, kind: str) -> DataFrame:
    """Rows loaded so far by ``run_ingest`` (an empty table when every workbook was
    refused or quarantined), in their column order."""
    columns, schema = (
        (CALL_INGEST_COLUMNS, CALL_INGEST_SCHEMA) if kind == "calls" else (QUEUE_INGEST_COLUMNS, QUEUE_INGEST_SCHEMA)
    )
    path, decisions = f"{table_dir.rstrip('/')}/rows", f"{table_dir.rstrip('/')}/decisions"
    if merge.table_exists(spark, path) and merge.table_exists(spark, decisions):
        committed = spark.read.parquet(decisions).select("run_id").distinct()
        return spark.read.parquet(path).join(committed, "run_id", "left_semi").select(*columns)
    return spark.createDataFrame([], schema)


def as_queue_table(rows: DataFrame) -> DataFrame:
    """Ingested queue rows in the queue table's vocabulary (path as source file,
    row index as row position, bucket as sheet)."""
    return rows.select(
        F.col("path").alias("source_file"), F.col("bucket").alias("sheet"), "sheet_idx",
        F.col("row_idx").alias("row_pos"), "batch_date", "account_id", "days_delinquent",
        "snapshot_date", "associate",
    )


def as_call_table(rows: DataFrame) -> DataFrame:
    """Ingested call rows in the call table's vocabulary."""
    return rows.select(
        F.col("path").alias("source_file"), F.col("row_idx").alias("row_pos"), "batch_date",
        "account_id", "call_ts", "agent", "action_code", "result_code",
    )


def workbook_daily_reports(files: DataFrame, cells: DataFrame) -> dict[str, DataFrame]:
    """The three reports computed from the accepted workbooks of the landing folder."""
    queue = as_queue_table(ingest_queue_workbooks(files, cells))
    calls = as_call_table(ingest_call_log_workbooks(files, cells))
    return {
        "bucket": reports.bucket_summary(queue, calls),
        "associate": reports.associate_summary(queue, calls),
        "agent": reports.agent_summary(queue, calls),
    }


def run_workbook_daily_reports(
    spark: SparkSession, files: DataFrame, cells: DataFrame, output_dir: str
) -> dict[str, str | None]:
    """Ingest both kinds of workbook, then write the three reports and the run's
    quality findings below ``output_dir``."""
    base = output_dir.rstrip("/")
    run_ingest(spark, files, cells, f"{base}/ingest/calls", "calls")
    run_ingest(spark, files, cells, f"{base}/ingest/queues", "queues")
    queue = as_queue_table(read_loaded_rows(spark, f"{base}/ingest/queues", "queues"))
    calls = as_call_table(read_loaded_rows(spark, f"{base}/ingest/calls", "calls"))
    written: dict[str, str | None] = {}
    built = {
        "bucket": reports.bucket_summary(queue, calls),
        "associate": reports.associate_summary(queue, calls),
        "agent": reports.agent_summary(queue, calls),
    }
    for name, report in built.items():
        if report.isEmpty():
            written[name] = None
            continue
        path = f"{base}/reports/{name}"
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "Batch_Date"
        ).parquet(path)
        written[name] = path
    findings = quality.quality_findings(cells, files, queue, calls)
    findings.write.mode("overwrite").parquet(f"{base}/findings")
    written["findings"] = f"{base}/findings"
    return written
