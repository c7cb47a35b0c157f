"""Keep the daily report table current as exports keep landing.

Queue exports land with their business day; call-log exports land at their
``loaded_at`` time, and a resent call file lands days after its business
day.  Arrivals are processed in landing order.  Each arrival

1. is merged into the clean queue and call tables (one row per source row,
   so a repeated or re-delivered row never counts twice);
2. names the business days it touches; only those days' reports are
   recomputed, from the clean tables read with partition pruning;
3. replaces those days' rows in the long-form report table (dynamic
   partition overwrite by business day);
4. is recorded in a progress table, so a restarted job skips it.

Every step is idempotent, so a job that stops anywhere resumes from its
recorded progress and ends with the same table as an uninterrupted run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachdesk.operators.cleaning import CALL_ROW_KEY, QUEUE_ROW_KEY
from reachdesk.plans import daily, merge
from reachdesk.session import use_checkpoint_dir
from reachdesk.sources.tables import CALL_COLUMNS, CALL_SCHEMA, QUEUE_COLUMNS, QUEUE_SCHEMA

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = "kind string, source_file string, landed string"


def arrivals_by_landing(queue: DataFrame, calls: DataFrame, groups: int) -> list[tuple[int, DataFrame, DataFrame]]:
    """Split both inputs into ``groups`` arrivals in landing order.

    A queue export lands on its business day, a call export at ``loaded_at``.
    The distinct landing days (a few per calendar day) are ranked into
    equal-sized groups; each arrival holds the rows that landed in its group.
    """
    landings = queue.select(F.col("batch_date").alias("_landed")).unionByName(
        calls.select(F.to_date("loaded_at").alias("_landed"))
    )
    out = []
    for g, days in enumerate(merge.landing_ranges(landings, groups), 1):
        q = merge.landed_within(queue, "batch_date", days)
        c = merge.landed_within(calls, "loaded_at", days and (days[0], f"{days[1]} 23:59:59.999999"))
        out.append((g, q.select(*QUEUE_COLUMNS), c.select(*CALL_COLUMNS)))
    return out


def _paths(state_dir: str) -> dict[str, str]:
    base = state_dir.rstrip("/")
    return {
        "queue": f"{base}/queue",
        "calls": f"{base}/calls",
        "report": f"{base}/report",
        "progress": f"{base}/progress",
        "staging": f"{base}/_staging",
    }


def _exports(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """The landed exports that the rows belong to: kind, file and landing time."""
    landed = queue.select(F.lit("queue").alias("kind"), "source_file", F.col("batch_date").cast("string").alias("landed"))
    return landed.union(
        calls.select(F.lit("calls"), "source_file", F.col("loaded_at").cast("string"))
    ).distinct()


def _new_rows(
    spark: SparkSession, path: str, queue: DataFrame, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows whose exports are not recorded as applied yet."""
    if not merge.table_exists(spark, path):
        return queue, calls
    done = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    left = []
    for kind, rows, time in (("queue", queue, "batch_date"), ("calls", calls, "loaded_at")):
        own = done.where(F.col("kind") == kind).select(F.col("source_file").alias("_file"), "landed")
        same = (F.col("source_file") == F.col("_file")) & (F.col(time).cast("string") == F.col("landed"))
        left.append(rows.join(own, same, "left_anti"))
    return left[0], left[1]


def process_arrivals(
    spark: SparkSession,
    arrivals: list[tuple[int, DataFrame, DataFrame]],
    state_dir: str,
    stop_after: int | None = None,
) -> int:
    """Apply the exports not yet recorded, arrival by arrival; return how many arrivals had any.

    Progress is kept per landed export, so exports that land after a run are
    picked up by the next one however the arrivals are grouped.

    ``stop_after`` stops the job after that many arrivals, as an outage would.
    """
    paths = _paths(state_dir)
    applied = 0
    for arrival, queue_rows, call_rows in arrivals:
        queue_rows, call_rows = _new_rows(spark, paths["progress"], queue_rows, call_rows)
        exports = _exports(queue_rows, call_rows)
        if exports.isEmpty():
            continue
        if stop_after is not None and applied >= stop_after:
            break
        touched = set(merge.merge_into(spark, paths["queue"], queue_rows, QUEUE_ROW_KEY, paths["staging"]))
        touched |= set(merge.merge_into(spark, paths["calls"], call_rows, CALL_ROW_KEY, paths["staging"]))
        if touched:
            days = sorted(touched)
            queue_t = _table_or_empty(spark, paths["queue"], QUEUE_COLUMNS, QUEUE_SCHEMA).where(
                F.col("batch_date").isin(days)
            )
            calls_t = _table_or_empty(spark, paths["calls"], CALL_COLUMNS, CALL_SCHEMA).where(
                F.col("batch_date").isin(days)
            )
            use_checkpoint_dir(spark)
            daily.replace_report_days(daily.daily_reports(queue_t, calls_t).checkpoint(), paths["report"], days)
        exports.write.mode("append").parquet(paths["progress"])
        log.info("arrival %s applied; business days recomputed: %d", arrival, len(touched))
        applied += 1
    return applied


def _table_or_empty(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    if merge.table_exists(spark, path):
        return merge.read_table(spark, path, columns)
    return spark.createDataFrame([], schema)


def read_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    """The long-form report table in its column order."""
    return spark.read.parquet(_paths(state_dir)["report"]).select(*daily.LONG_COLUMNS)


def incremental_daily_reports(
    spark: SparkSession, queue: DataFrame, calls: DataFrame, state_dir: str, groups: int = 4
) -> DataFrame:
    """Process both inputs as ``groups`` landing-ordered arrivals and return the
    resulting report table."""
    process_arrivals(spark, arrivals_by_landing(queue, calls, groups), state_dir)
    return read_reports(spark, state_dir)
