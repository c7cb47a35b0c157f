"""Rules for workbook cells, with rows worked out by hand (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from reachdesk.operators import scrub
from reachdesk.sources import cells as W
from reachdesk.sources.tables import CALL_SCHEMA, CELLS_SCHEMA, QUEUE_SCHEMA
from reachdesk.streaming import calls as S


def _sheet(path, sheet, idx, rows):
    """Cells of a sheet given as a list of rows, and its marker row."""
    found = [(path, sheet, idx, None, None, None)]
    for r, row in enumerate(rows):
        found += [(path, sheet, idx, r, c, value) for c, value in enumerate(row) if value is not None]
    return found


HEADER = ["Acct Number", "Days Delinquent", "Current Date"]


@pytest.fixture()
def workbooks(spark):
    good = "in/queues_1.xlsx"
    mixed = "in/queues_2.xlsx"
    rows = _sheet(good, "60 Day", 0, [[*HEADER, "Associate"], ["41.0", "61", "4/1/26", "GC-Ann"], [None, "x"]])
    rows += _sheet(good, "GC-P30", 1, [["Acct Id Acc", "Days Dlq Acf", "Current Date"], ["0042", "3", "2026-04-01"]])
    rows += _sheet(mixed, "Mid In", 0, [HEADER, ["7", "12", "4/1/2026"]])
    rows += _sheet(mixed, "Mid GC", 1, [HEADER, ["8", "12", "4/31/26"]])
    rows += _sheet(mixed, "EPD 31+", 2, [])
    return spark.createDataFrame(rows, CELLS_SCHEMA)


DAY = dt.date(2026, 4, 1)
GOOD_ROWS = [
    ("in/queues_1.xlsx", "60 Day", 0, 1, "41", 61, DAY, "GC-Ann", "60 Day"),
    ("in/queues_1.xlsx", "60 Day", 0, 2, None, None, None, None, "60 Day"),
    ("in/queues_1.xlsx", "GC-P30", 1, 1, "0042", 3, DAY, None, "GC-P30"),
]


def test_sheets_with_bad_dates_or_headers_give_no_rows(workbooks):
    mid_in = ("in/queues_2.xlsx", "Mid In", 0, 1, "7", 12, DAY, None, "Mid In")
    got = sorted((tuple(r) for r in W.normalize_queue_sheet(workbooks).collect()), key=str)
    assert got == sorted([*GOOD_ROWS, mid_in], key=str)
    checks = {r.sheet: (r.headers_ok, r.dates_ok) for r in W.queue_sheets(workbooks).collect()}
    assert checks["Mid GC"] == (True, False) and checks["EPD 31+"] == (False, True)


def test_one_bad_sheet_removes_its_workbook(workbooks):
    got = sorted((tuple(r) for r in W.read_queues(workbooks).collect()), key=str)
    assert got == sorted(GOOD_ROWS, key=str)


def test_rows_without_an_associate_keep_null_pseudonyms(spark):
    rows = [("q", "60 Day", 0, i, DAY, f"{i}", 1, DAY, name, 1.0, None) for i, name in enumerate(["GC-Ann", None, ""])]
    queue = spark.createDataFrame(rows, QUEUE_SCHEMA)
    accounts, staff = scrub.lookups(queue, spark.createDataFrame([], CALL_SCHEMA))
    got = {r.row_pos: (r.account_id, r.associate) for r in scrub.apply_pseudonyms(queue, accounts, staff).collect()}
    assert got == {0: ("Acct 0", "GC-Agent 0"), 1: ("Acct 1", None), 2: ("Acct 2", None)}


def test_agent_stream_without_roster_agents_has_no_rows(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    calls = [("f", 1, DAY, dt.datetime(2026, 4, 1, 21), "1", None, "GC-A", "T", "PP", 1)]
    spark.createDataFrame(calls, CALL_SCHEMA).write.parquet(landing)
    queue = spark.createDataFrame([("q", "60 Day", 0, 1, DAY, "1", 1, DAY, None, 1.0, None)], QUEUE_SCHEMA)
    stream = S.read_call_exports(spark, landing)
    S.start_report_stream(stream, queue, "agent", f"{scratch_dir}/state", f"{scratch_dir}/ckpt").awaitTermination()
    assert S.read_report(spark, "agent", f"{scratch_dir}/state").count() == 0
