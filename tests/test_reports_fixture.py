"""Report values on the hand-built day, worked out by hand from the rules."""

from __future__ import annotations

import pytest

from fixtures import DAY, calls_frame, queue_frame
from reachdesk.operators import joins, reports
from reachdesk.operators.classify import classify_calls


@pytest.fixture(scope="module")
def day(spark):
    return queue_frame(spark), calls_frame(spark)


def _by_key(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_bucket_report(day):
    out = _by_key(reports.bucket_summary(*day), ["Bucket"])
    assert set(out) == {("GC-P30",), ("Mid In",)}
    gc = out[("GC-P30",)]
    assert (gc["Queue_total"], gc["Total_RPC"], gc["Total_PTP"], gc["Unique_RPC"], gc["Unique_PTP"]) == (2, 4, 4, 2, 2)
    assert (gc["U_RPC_Q"], gc["U_PTP_Q"]) == (1.0, 1.0)
    assert (gc["Outbound_RPC"], gc["Outbound_PTP"], gc["Inbound_RPC"], gc["Inbound_PTP"]) == (3, 3, 1, 1)
    assert (gc["HD_RPC"], gc["HD_PTP"], gc["GC_RPC"], gc["GC_PTP"], gc["CR_RPC"], gc["CR_PTP"]) == (1, 1, 1, 1, 2, 2)
    mid = out[("Mid In",)]
    assert (mid["Queue_total"], mid["Total_RPC"], mid["Total_PTP"], mid["Unique_RPC"], mid["Unique_PTP"]) == (4, 5, 2, 3, 1)
    assert (mid["U_RPC_Q"], mid["U_PTP_Q"]) == (0.75, 0.25)
    assert (mid["Outbound_RPC"], mid["Outbound_PTP"], mid["Inbound_RPC"], mid["Inbound_PTP"]) == (2, 1, 3, 1)
    assert (mid["HD_RPC"], mid["HD_PTP"], mid["GC_RPC"], mid["GC_PTP"], mid["CR_RPC"], mid["CR_PTP"]) == (3, 1, 1, 1, 1, 0)
    assert (mid["HD_OB_RPC"], mid["HD_IB_RPC"], mid["HD_IB_PTP"], mid["CR_OB_RPC"], mid["CR_OB_PTP"]) == (0, 3, 1, 1, 0)
    assert all(r["Date"] == DAY and r["Batch_Date"] == DAY for r in out.values())


def test_associate_report(day):
    out = _by_key(reports.associate_summary(*day), ["Bucket", "Associate"])
    assert set(out) == {("Mid In", "GC-Ann"), ("Mid In", "MR-Bo")}
    ann = out[("Mid In", "GC-Ann")]
    assert (ann["Queue"], ann["Total_RPC"], ann["Total_PTP"], ann["Unique_RPC"], ann["Unique_PTP"]) == (2, 4, 2, 2, 1)
    assert (ann["U_RPC_Q"], ann["U_PTP_Q"]) == (1.0, 0.5)
    assert (ann["Outbound_RPC"], ann["Outbound_PTP"], ann["Inbound_RPC"], ann["Inbound_PTP"]) == (2, 1, 2, 1)
    assert (ann["HD_RPC"], ann["HD_PTP"], ann["GC_RPC"], ann["GC_PTP"], ann["CR_RPC"], ann["CR_PTP"]) == (2, 1, 1, 1, 1, 0)
    bo = out[("Mid In", "MR-Bo")]
    assert bo["Queue"] == 1
    assert all(bo[k] == 0 for k in reports.ASSOCIATE_MEASURES[1:] if not k.startswith("U_"))
    assert (bo["U_RPC_Q"], bo["U_PTP_Q"]) == (0.0, 0.0)


def test_agent_report(day):
    out = _by_key(reports.agent_summary(*day), ["Bucket", "Agent"])
    expected = {
        ("GC-P30", "CR-Di"): (1, 1, 2, 2, 0, 0),
        ("GC-P30", "GC-Ann"): (1, 1, 1, 1, 0, 0),
        ("GC-P30", "MR-Bo"): (1, 1, 0, 0, 1, 1),
        ("Mid In", "GC-Ann"): (1, 1, 1, 1, 0, 0),
        ("Mid In", "MR-Bo"): (1, 1, 0, 0, 1, 1),
    }
    assert set(out) == set(expected)
    for key, values in expected.items():
        assert tuple(out[key][m] for m in reports.AGENT_MEASURES) == values


def test_full_outer_join_shape(day):
    joined = joins.join_queue_calls(*day)
    rows = joined.collect()
    assert len(rows) == 13
    queue_only = [r for r in rows if r.call_file is None]
    call_only = [r for r in rows if r.queue_file is None]
    assert [r.account_id for r in queue_only] == ["A3"]
    assert sorted(r.call_account_id for r in call_only) == ["", "A9"]
    assert all(r.is_gc is not None for r in rows)
    assert not any(r.is_gc or r.is_cr or r.is_hd for r in queue_only)


def test_classification_rules(spark):
    from fixtures import CALLS

    rows = {r.row_pos: r for r in classify_calls(calls_frame(spark)).collect()}
    expected = {
        0: ("OB", True, "GC"),
        1: ("IB", True, "HD"),
        2: ("OB", False, "CR"),
        3: ("IB", False, "HD"),
        4: ("OB", True, "CR"),
        7: ("IB", False, "HD"),
    }
    for pos, (direction, promise, team) in expected.items():
        r = rows[pos]
        assert r.direction == direction, CALLS[pos]
        assert r.is_promise == promise, CALLS[pos]
        flags = {"GC": r.is_gc, "CR": r.is_cr, "HD": r.is_hd}
        assert [t for t, f in flags.items() if f] == [team], CALLS[pos]
    assert rows[3].agent == "" and rows[3].action_code == "" and rows[3].result_code == ""


def test_whitespace_variants_classify(spark):
    # Made-up codes with tab, no-break space and ideographic space padding.
    rows = [
        ("A1", " gc-X", "\tTWC", "PPA"),
        ("A1", "　CR-Y\t", " thc ", "pp"),
        ("A1", "\tmr-Z", " cc", " PP"),
    ]
    out = classify_calls(calls_frame(spark, rows=rows)).orderBy("row_pos").collect()
    assert [(r.direction, r.is_gc, r.is_cr, r.is_hd, r.is_promise) for r in out] == [
        ("OB", True, False, False, True),
        ("OB", False, True, False, False),
        ("IB", False, False, True, False),
    ]
