"""Plan shape: the reports aggregate without Python and without expanding rows."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from reachdesk import jobs
from reachdesk.operators import cleaning
from reachdesk.plans import merge
from reachdesk.sources.tables import load_queue_snapshot


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_bucket_report_has_no_expand_and_no_python(spark, data_root):
    plan = _plan(jobs.bucket_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "Expand" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.queue_size(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema" in plan
    assert "balance_due" not in plan and "last_payment_date" not in plan


def test_queue_readers_pass_over_the_cells_twice(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (jobs.normalize_queue_sheet, jobs.union_sheets, jobs.read_queues):
        tree = _plan(job(spark, data_dir)).split("\n\n")[0]
        assert 1 <= tree.count("Scan parquet") <= 2


def test_roll_rates_broadcast_the_calendar(spark, data_root):
    plan = _plan(jobs.bucket_roll_rates(spark, os.path.join(data_root, "sf0.001")))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") >= 2


def _aggregated_where_read(df, column: str = "account_id", step_name: str = "Aggregate") -> list[str]:
    """Steps of that name between scans of a column (account numbers by default) and their first shuffle."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines, found = out.getvalue().splitlines(), []
    for at, line in enumerate(lines):
        if "FileScan" in line and column in line:
            above = next(k for k in range(at, -1, -1) if "Exchange" in lines[k])
            found += [line for step in lines[above:at] if step_name in step]
    return found


@pytest.mark.parametrize("name", ["duplicate_accounts", "balance_rollforward", "queue_ageing"])
def test_queue_rows_are_dealt_out_before_they_are_compared(spark, data_root, name):
    assert _aggregated_where_read(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))) == []


def test_uncalled_accounts_keep_their_partitions(spark, data_root):
    assert "REPARTITION_BY_NUM" in _plan(jobs.uncalled_accounts(spark, os.path.join(data_root, "sf0.001")))


def test_the_telling_column_is_not_expanded(spark, data_root):
    plan = _plan(jobs.reidentification_risk(spark, os.path.join(data_root, "sf0.001")))
    expands = [part for part in plan.split("\n\n") if re.match(r"\(\d+\) Expand", part)]
    assert expands and not any("balance_due" in part for part in expands)


def test_propensity_reads_stored_account_days(spark, data_root):
    plan = _plan(jobs.promise_propensity(spark, os.path.join(data_root, "sf0.001")))
    assert "account-days" in plan and "call_log" not in plan


@pytest.mark.parametrize("name", ["join_queue_calls", "fill_flags"])
def test_queue_rows_and_calls_are_shuffled_once_for_their_join(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "REPARTITION_BY_NUM" in plan and "hashpartitioning" in plan
    assert "ENSURE_REQUIREMENTS" not in plan


@pytest.mark.parametrize("name", ["bucket_summary", "associate_summary", "resend_impact"])
def test_reports_shuffle_accounts_once(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    again = [line for line in plan.splitlines() if "ENSURE_REQUIREMENTS" in line and "account_id" in line and "agent" not in line]
    assert "REPARTITION_BY_NUM" in plan and len(again) <= (name == "resend_impact")  # calls per agent meet their day's roster first


def test_scrubbed_report_reads_only_its_columns(spark, data_root):
    plan = _plan(jobs.scrubbed_associate_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "balance_due" not in plan and "call_ts" not in plan


def test_rows_are_dealt_out_finer_than_the_session_sets(spark):
    dealt = cleaning.deal_out(spark.range(10), "id")
    assert dealt.rdd.getNumPartitions() == 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_resent_calls_need_each_report_once(spark, data_root):
    tree = _plan(jobs.resend_impact(spark, os.path.join(data_root, "sf0.001"))).split("\n\n")[0]
    assert tree.count("Scan parquet") <= 10


@pytest.mark.parametrize("name", ["read_call_log", "read_queues"])
def test_cells_are_dealt_out_before_rows_are_gathered(spark, data_root, name):
    cells = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert _aggregated_where_read(cells, "value", "collect_list") == []


def test_arrivals_are_read_by_their_landing_time(spark, data_root):
    queue = load_queue_snapshot(spark, os.path.join(data_root, "sf0.001"))
    for arrival in merge.landing_groups(queue, "batch_date", 3):
        assert "GreaterThanOrEqual(batch_date" in _plan(arrival)
