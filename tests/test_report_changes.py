"""Report tables after reruns and resent calls, and the order of report rows, on a made-up day."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import CALLS, DAY, LOADED, calls_frame, queue_frame

from reachdesk.operators import reports
from reachdesk.plans import resends

LATER = DAY + dt.timedelta(days=1)


def test_resent_calls_change_and_add_values(spark):
    queue = queue_frame(spark).union(queue_frame(spark, day=LATER, source_file="later"))
    resent = calls_frame(spark, [("A3", "MR-Bo", "CC", "CB"), ("A9", "x", "CC", "CB")], source_file="again", loaded=LOADED + dt.timedelta(days=2))
    found = {row["batch_date"]: row for row in resends.resend_impact(queue, calls_frame(spark).union(resent).union(resent)).collect()}
    first, second = found[DAY], found[LATER]
    # 2 bucket rows and 2 associate rows; one agent row more than before, in the bucket 'Mid In'.
    before = reports.agent_summary(queue, calls_frame(spark)).count()
    assert first["resent_calls"] == 2 and first["report_values"] == 4 * 29 + 6 * reports.agent_summary(queue, calls_frame(spark).union(resent)).count()
    # A3 is reached for the first time: total, unique, rate, inbound, HD and HD inbound contacts change for
    # the bucket and for its associate, and total and inbound contacts of the agent who had reached A1.
    assert (first["changed_values"], first["added_values"]) == (6 + 6 + 2, 0) and before == 5
    assert tuple(second)[1:] == (0, 4 * 29, 0, 0)


def test_an_agent_seen_only_in_resent_calls_adds_values(spark):
    resent = calls_frame(spark, [("A3", "CR-Di", "CC", "CB")], source_file="again", loaded=LOADED + dt.timedelta(days=2))
    punctual = calls_frame(spark, [("A3", "GC-Ann", "CC", "CB")])
    # The same call may be sent again later; it stays an earlier call.
    copy = calls_frame(spark, [("A3", "GC-Ann", "CC", "CB")], loaded=LOADED + dt.timedelta(days=2))
    (found,) = resends.resend_impact(queue_frame(spark), punctual.union(copy).union(resent)).collect()
    assert found["added_values"] == len(reports.AGENT_MEASURES)
    # Total, inbound, HD or CR and its inbound contacts, for the bucket and the associate.
    assert found["changed_values"] == 8


def test_report_rows_come_in_key_order(spark):
    queue = queue_frame(spark).union(queue_frame(spark, day=LATER, source_file="later")).repartition(7, "account_id")
    ordered = reports.order_report(reports.bucket_summary(queue, calls_frame(spark, CALLS)), reports.BUCKET_KEYS)
    # Compared by position: neither rows nor columns may be sorted first.
    assert [tuple(row)[:4] for row in ordered.collect()] == [
        (DAY, "GC-P30", DAY, 2), (DAY, "Mid In", DAY, 4), (LATER, "GC-P30", LATER - dt.timedelta(days=1), 2), (LATER, "Mid In", LATER - dt.timedelta(days=1), 4),
    ]
    assert ordered.columns == reports.BUCKET_KEYS + reports.BUCKET_MEASURES
