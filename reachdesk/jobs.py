"""Runnable jobs: each takes a Spark session and the folder holding the desk's
tables (``queue_snapshot``, ``call_log``, ``sheet_cells``, ``landing_files``
as Parquet) and returns the job's result as a DataFrame.

They are thin: each loads the tables it needs and hands them to the
operators, which do all the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachdesk.operators import (
    activity,
    approx,
    calling,
    classify,
    cleaning,
    disclosure,
    forecast,
    joins,
    lifecycle,
    propensity,
    quality,
    reports,
    scrub,
    summaries,
    trends,
)
from reachdesk.plans import daily, incremental, ingest, merge, resends, scrubbing
from reachdesk.sources import cells, read_gate, sinks
from reachdesk.sources.tables import (
    CALL_COLUMNS,
    CALL_SCHEMA,
    QUEUE_COLUMNS,
    QUEUE_SCHEMA,
    load_call_log,
    load_landing_files,
    load_queue_snapshot,
    load_sheet_cells,
)


def _queue_calls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_queue_snapshot(spark, data_dir), load_call_log(spark, data_dir)


# Call classification -------------------------------------------------------

def fill_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_blank_text(load_call_log(spark, data_dir))


def call_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.call_direction(load_call_log(spark, data_dir))


def result_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.result_prefix(load_call_log(spark, data_dir))


def agent_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.agent_team(load_call_log(spark, data_dir))


def classify_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classify_calls(load_call_log(spark, data_dir))


def drop_null_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_null_accounts(load_queue_snapshot(spark, data_dir))


# Reports -------------------------------------------------------------------

def bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bucket_summary(*_queue_calls(spark, data_dir))


def associate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.associate_summary(*_queue_calls(spark, data_dir))


def agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agent_summary(*_queue_calls(spark, data_dir))


def queue_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.queue_size(load_queue_snapshot(spark, data_dir))


def contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.contact_counts(*_queue_calls(spark, data_dir))


def promise_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promise_counts(*_queue_calls(spark, data_dir))


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.direction_counts(*_queue_calls(spark, data_dir))


def team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_counts(*_queue_calls(spark, data_dir))


def penetration_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.penetration_rates(*_queue_calls(spark, data_dir))


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_report(bucket_summary(spark, data_dir), reports.BUCKET_KEYS)


# Row-level joins and roster -------------------------------------------------

def join_queue_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_queue_calls(*_queue_calls(spark, data_dir))


def fill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    queue, calls = _queue_calls(spark, data_dir)
    return joins.fill_flags(joins.join_queue_calls(queue, calls, fill=False))


def roster_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.roster_calls(*_queue_calls(spark, data_dir))


def associate_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.associate_roster(load_queue_snapshot(spark, data_dir))


# Activity and work lists ----------------------------------------------------

def unqueued_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unqueued_calls(*_queue_calls(spark, data_dir))


def uncalled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.uncalled_accounts(*_queue_calls(spark, data_dir))


def late_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_calls(load_call_log(spark, data_dir))


def repeat_contact_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repeat_contact_accounts(*_queue_calls(spark, data_dir))


def agent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.agent_activity(*_queue_calls(spark, data_dir))


def off_roster_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.off_roster_agents(*_queue_calls(spark, data_dir))


def roster_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.roster_name_mismatches(*_queue_calls(spark, data_dir))


# Trends --------------------------------------------------------------------

def bucket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.bucket_trend(*_queue_calls(spark, data_dir))


def bucket_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.bucket_roll_rates(load_queue_snapshot(spark, data_dir))


def days_delinquent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.days_delinquent_profile(load_queue_snapshot(spark, data_dir))


def queue_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken stay of an account in the queues, to spot accounts that never leave."""
    return lifecycle.queue_ageing(load_queue_snapshot(spark, data_dir))


def promise_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether promises were paid, their accounts left, or they are still open."""
    return lifecycle.promise_outcomes(*_queue_calls(spark, data_dir))


def queue_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly queued accounts, followed from business day to business day."""
    return lifecycle.queue_vintages(*_queue_calls(spark, data_dir))


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each bucket's outstanding balance between neighbouring business days."""
    return lifecycle.balance_rollforward(load_queue_snapshot(spark, data_dir))


# Calling -------------------------------------------------------------------

def call_frequency_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts called more often than the law usually allows."""
    return calling.call_frequency_breaches(load_call_log(spark, data_dir))


def concurrent_call_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most calls in progress at once per clock hour, for planning staff and lines."""
    return calling.concurrent_call_peaks(load_call_log(spark, data_dir))


def inbound_promise_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who had called the customers that called back and promised to pay."""
    return calling.inbound_promise_credit(load_call_log(spark, data_dir))


def attempts_to_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """After how many outbound calls promises stop coming."""
    return calling.attempts_to_promise(*_queue_calls(spark, data_dir))


def call_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many calls each team can expect per hour of the coming business week."""
    return forecast.call_volume_forecast(load_call_log(spark, data_dir))


# Quality -------------------------------------------------------------------

def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_accounts(load_queue_snapshot(spark, data_dir))


def roster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.roster_overlap(*_queue_calls(spark, data_dir))


def unknown_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_sheets(load_sheet_cells(spark, data_dir))


def empty_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.empty_sheets(load_sheet_cells(spark, data_dir))


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_columns(load_sheet_cells(spark, data_dir))


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    queue, calls = _queue_calls(spark, data_dir)
    return quality.quality_findings(
        load_sheet_cells(spark, data_dir), load_landing_files(spark, data_dir), queue, calls
    )


# Workbook cells --------------------------------------------------------------

def workbook_read_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed files can be read, by the type they are asked for with."""
    return read_gate.workbook_read_gate(load_landing_files(spark, data_dir), ["", "excel", " Excel ", "csv"])


def select_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.select_workbooks(load_landing_files(spark, data_dir))


def slice_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.slice_cells(load_sheet_cells(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.drop_empty_columns(load_sheet_cells(spark, data_dir))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.promote_header(load_sheet_cells(spark, data_dir))


def read_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.read_call_log(load_sheet_cells(spark, data_dir))


def resolve_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.resolve_sheet_layout(load_sheet_cells(spark, data_dir))


def normalize_queue_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.normalize_queue_sheet(load_sheet_cells(spark, data_dir))


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.union_sheets(load_sheet_cells(spark, data_dir))


def read_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.read_queues(load_sheet_cells(spark, data_dir))


def parse_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.parse_snapshot_date(load_sheet_cells(spark, data_dir))


def account_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.account_as_text(load_sheet_cells(spark, data_dir))


# Pseudonymisation -----------------------------------------------------------

def identifier_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrub.identifier_domain(*_queue_calls(spark, data_dir))


def first_seen_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrub.first_seen_ordinal(*_queue_calls(spark, data_dir))


def account_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrub.account_pseudonyms(first_seen_ordinal(spark, data_dir))


def agent_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrub.agent_pseudonyms(first_seen_ordinal(spark, data_dir))


def apply_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    queue, calls = _queue_calls(spark, data_dir)
    accounts, staff = scrub.lookups(queue, calls)
    return scrub.apply_pseudonyms(queue, accounts, staff)


def scrub_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both scrubbed tables and return them as written, tagged by source."""
    return write_scrubbed(spark, data_dir)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that could still be recognised in the scrubbed queues, to check before sharing them."""
    return disclosure.reidentification_risk(load_queue_snapshot(spark, data_dir))


# Whole jobs ----------------------------------------------------------------

def daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three report tables and return them as written, in long form."""
    written = daily.run_daily_reports(
        *_queue_calls(spark, data_dir), sinks.scratch_folder(spark, "daily")
    )
    return daily.all_to_long(
        {name: daily.read_daily_report(spark, path, name) for name, path in written.items()}
    )


def resend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much resent call files changed each business day's reports."""
    return resends.resend_impact(*_queue_calls(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three report CSV folders, then read the bucket folder back."""
    queue, calls = _queue_calls(spark, data_dir)
    folder = sinks.scratch_folder(spark, "reports")
    written = daily.write_report_files(queue, calls, folder, header="reports")
    schema = ", ".join(
        [f"{k} {'string' if k == 'Bucket' else 'date'}" for k in reports.BUCKET_KEYS]
        + [f"{m} {'double' if m.startswith('U_') else 'bigint'}" for m in reports.BUCKET_MEASURES]
    )
    if written["bucket"] is None:
        return spark.createDataFrame([], schema)
    return sinks.read_report(spark, written["bucket"], schema)


def write_scrubbed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both scrubbed tables, read them back and tag them by source."""
    folder = sinks.scratch_folder(spark, "scrubbed")
    scrubbing.run_scrub_dataset(*_queue_calls(spark, data_dir), folder)
    return scrubbing.read_scrub_dataset(spark, folder)


def scrubbed_associate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The associate report as seen by an analyst who only receives scrubbed tables."""
    queue, calls = _queue_calls(spark, data_dir)
    # Scrubbing shuffles whole rows, so columns that the report never reads stay out of it.
    queue = queue.select(*dict.fromkeys([*cleaning.QUEUE_ROW_KEY, "sheet_idx", *reports.QUEUE_FIELDS]))
    calls = calls.select(*cleaning.CALL_ROW_KEY, *reports.CALL_FIELDS)
    return reports.associate_summary(*scrub.scrub_tables(queue, calls))


# Approximate views ---------------------------------------------------------

def approx_bucket_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_bucket_reach(*_queue_calls(spark, data_dir))


def approx_days_delinquent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_days_delinquent_quantiles(load_queue_snapshot(spark, data_dir))


def approx_agent_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_agent_heavy_hitters(load_call_log(spark, data_dir))


def _stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summaries of all queues, and read them from there."""
    folder = sinks.scratch_folder(spark, "daily-summaries")
    summaries.daily_bucket_summaries(load_queue_snapshot(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def weekly_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts kept, lost and won by each bucket between any two weeks, from stored summaries."""
    return summaries.weekly_account_flows(_stored_summaries(spark, data_dir))


def rolling_days_delinquent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How overdue each bucket's accounts were over the last 5 and 20 business days, from stored summaries."""
    return summaries.rolling_days_delinquent_quantiles(_stored_summaries(spark, data_dir))


# Merges and incremental reports ------------------------------------------------

MERGE_ARRIVAL_GROUPS = 3


def merge_call_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the call log into a clean table in landing order, then merge the
    last arrival once more (a rerun must change nothing)."""
    calls = load_call_log(spark, data_dir)
    folder = sinks.scratch_folder(spark, "calls-merge")
    arrivals = merge.landing_groups(calls, "loaded_at", MERGE_ARRIVAL_GROUPS)
    table = f"{folder}/call_log"
    merge.merge_call_exports(spark, table, arrivals + arrivals[-1:], f"{folder}/_staging")
    return merge.read_table(spark, table, CALL_COLUMNS)


def merge_queue_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the queue exports into a clean table day group by day group, then
    merge the last group once more (a rerun must change nothing)."""
    queue = load_queue_snapshot(spark, data_dir)
    folder = sinks.scratch_folder(spark, "queue-merge")
    arrivals = merge.landing_groups(queue, "batch_date", MERGE_ARRIVAL_GROUPS)
    table = f"{folder}/queue_snapshot"
    merge.merge_queue_exports(spark, table, arrivals + arrivals[-1:], f"{folder}/_staging")
    return merge.read_table(spark, table, QUEUE_COLUMNS)


def incremental_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    queue, calls = _queue_calls(spark, data_dir)
    return incremental.incremental_daily_reports(spark, queue, calls, sinks.scratch_folder(spark, "incremental"))


# Landing-folder ingestion ---------------------------------------------------

def _ingest_twice(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Run the load job, then run it again as a restart would (it must skip
    every workbook already decided); return the table folder."""
    files, cells_df = load_landing_files(spark, data_dir), load_sheet_cells(spark, data_dir)
    folder = sinks.scratch_folder(spark, f"ingest-{kind}")
    ingest.run_ingest(spark, files, cells_df, folder, kind)
    ingest.run_ingest(spark, files, cells_df, folder, kind)
    return folder


def ingest_call_log_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_loaded_rows(spark, _ingest_twice(spark, data_dir, "calls"), "calls")


def ingest_queue_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_loaded_rows(spark, _ingest_twice(spark, data_dir, "queues"), "queues")


def workbook_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both kinds of workbook, write the three reports and the findings,
    and read the bucket report back."""
    folder = sinks.scratch_folder(spark, "workbook-reports")
    written = ingest.run_workbook_daily_reports(
        spark, load_landing_files(spark, data_dir), load_sheet_cells(spark, data_dir), folder
    )
    if written["bucket"] is None:
        return reports.bucket_summary(
            spark.createDataFrame([], QUEUE_SCHEMA), spark.createDataFrame([], CALL_SCHEMA)
        )
    return spark.read.parquet(written["bucket"]).select(*reports.BUCKET_KEYS, *reports.BUCKET_MEASURES)


# Propensity ----------------------------------------------------------------

def promise_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propensity per queued account and day from a model trained on earlier days."""
    return propensity.promise_propensity(*_queue_calls(spark, data_dir)).scored


def weekly_bucket_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts queued, reached and promised per week and bucket."""
    return approx.weekly_bucket_reach(*_queue_calls(spark, data_dir))


def agent_promise_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promise rate per day and calling agent, next to the agent's team rate."""
    return activity.agent_promise_rate(*_queue_calls(spark, data_dir))
