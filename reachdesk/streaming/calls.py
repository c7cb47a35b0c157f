"""Structured Streaming jobs over call-log exports as they land.

Call-log exports land as Parquet files in a folder; the file source reads
them with the fixed call-log schema in landing order.  Three jobs build on
that stream:

* **ingest**: classify every call and append it to a table.  Repeats of a
  source row (same file and row position) are dropped across micro-batches,
  however late an export lands.  The Parquet file sink and the checkpoint
  make the output exactly-once across stops and restarts.
* **hourly call volume**: calls, outbound calls and promises per hour of
  call time and team.  The aggregation state holds one row per hour and
  team, so it keeps every window open and late calls still count.
* **report streams**: the bucket or agent report kept current.  Each
  micro-batch is merged into a clean call table (idempotent, keyed by
  source row) and only the business days it touches are recomputed against
  the static queue and rewritten in the report table.  A replayed
  micro-batch after a restart changes nothing, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachdesk.functions import calls as C
from reachdesk.operators import reports
from reachdesk.operators.classify import classify_calls
from reachdesk.operators.cleaning import CALL_ROW_KEY
from reachdesk.plans import merge
from reachdesk.sources.tables import CALL_COLUMNS, CALL_SCHEMA, QUEUE_SCHEMA

CLASSIFIED_COLUMNS = CALL_COLUMNS + [
    "direction", "result_prefix", "is_promise", "is_gc", "is_cr", "is_hd",
]
HOURLY_COLUMNS = ["window_start", "team", "calls", "outbound", "promises"]


def read_call_exports(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of call-log rows from export files landing in ``landing_dir``."""
    return (
        spark.readStream.schema(CALL_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def distinct_source_rows(stream: DataFrame) -> DataFrame:
    """Each source row once, however its copies are spread over micro-batches.

    There is no watermark: exports may land in any order and weeks late, and a
    watermark would drop their rows.  The state holds the key of every row
    seen, so long-lived streams should keep it in the RocksDB state store.
    """
    return stream.dropDuplicates(CALL_ROW_KEY)


def classified_call_stream(stream: DataFrame) -> DataFrame:
    """Classified calls, each source row once."""
    return classify_calls(distinct_source_rows(stream)).select(*CLASSIFIED_COLUMNS)


def start_call_ingest(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Append classified calls to a Parquet table; processes what has landed, then stops."""
    return (
        classified_call_stream(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start(table_path)
    )


def hourly_call_volume(stream: DataFrame) -> DataFrame:
    """Calls, outbound calls and promises per hour of call time and team."""
    calls = distinct_source_rows(stream).where(F.col("call_ts").isNotNull())
    # date_trunc would pass the time through the session's time zone.
    past_hour = F.expr("make_dt_interval(0, 0, minute(call_ts), extract(second from call_ts))")
    return calls.groupBy(
        (F.col("call_ts") - past_hour).alias("window_start"),
        C.agent_team("agent").alias("team"),
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(C.call_direction("action_code") == F.lit(C.OUTBOUND)).alias("outbound"),
        F.count_if(C.is_promise("result_code")).alias("promises"),
    )


def start_hourly_call_volume(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep the hourly table equal to the current counts (one small row per hour and team)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*HOURLY_COLUMNS).write.mode("overwrite").parquet(table_path)

    return (
        hourly_call_volume(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


_REPORTS = {
    "bucket": (reports.bucket_summary, reports.BUCKET_KEYS + reports.BUCKET_MEASURES),
    "agent": (reports.agent_summary, reports.AGENT_KEYS + reports.AGENT_MEASURES),
}


def _report_paths(state_dir: str) -> dict[str, str]:
    base = state_dir.rstrip("/")
    return {"calls": f"{base}/calls", "report": f"{base}/report", "staging": f"{base}/_staging"}


def _write_days(report: DataFrame, path: str) -> None:
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Batch_Date")
        .parquet(path)
    )


def start_report_stream(
    stream: DataFrame, queue: DataFrame, name: str, state_dir: str, checkpoint_path: str
) -> StreamingQuery:
    """Keep the bucket or agent report current as calls stream in.

    Before the first call arrives the report holds every queued group with
    zero counts; afterwards each micro-batch recomputes only its days.
    """
    build, _ = _REPORTS[name]
    spark = queue.sparkSession
    paths = _report_paths(state_dir)
    if not merge.table_exists(spark, paths["report"]):
        # Without calls, agents have no rows whatever is queued.
        queued = queue.limit(0) if name == "agent" else queue
        initial = build(queued, spark.createDataFrame([], CALL_SCHEMA))
        _write_days(initial, paths["report"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = merge.merge_into(spark, paths["calls"], batch.select(*CALL_COLUMNS), CALL_ROW_KEY, paths["staging"])
        if not days:
            return
        day_calls = merge.read_table(spark, paths["calls"], CALL_COLUMNS).where(F.col("batch_date").isin(days))
        day_queue = queue.where(F.col("batch_date").isin(days))
        _write_days(build(day_queue, day_calls), paths["report"])

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_report(spark: SparkSession, name: str, state_dir: str) -> DataFrame:
    """The streamed report table in its column order; without rows if no group was reported yet."""
    build, columns = _REPORTS[name]
    empty = build(spark.createDataFrame([], QUEUE_SCHEMA), spark.createDataFrame([], CALL_SCHEMA))
    path = _report_paths(state_dir)["report"]
    return spark.read.schema(empty.schema).parquet(path).select(*columns)
