"""Sheet checks, rosters and identifiers on a few made-up rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from fixtures import DAY, calls_frame, queue_frame

from reachdesk.operators import joins, scrub
from reachdesk.sources import cells, sinks

CELLS = "path string, sheet string, sheet_idx int, row_idx long, col_idx int, value string"


def sheet(path, name, index, lines):
    """A sheet's marker row and its cells; None stands for an empty cell."""
    found = [(path, name, index, None, None, None)]
    return found + [(path, name, index, r, c, v) for r, line in enumerate(lines) for c, v in enumerate(line) if v is not None]


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_slicing_keeps_markers_and_numbers(spark):
    frame = spark.createDataFrame(sheet("p", "s", 0, [["a", "b", "c"], ["d", None, "f"]]) + sheet("p", "t", 1, []), CELLS)
    assert rows(cells.slice_cells(frame, skip_rows=1, last_col=1)) == [
        ("p", "s", 0, 1, 0, "d"), ("p", "s", 0, None, None, None), ("p", "t", 1, None, None, None),
    ]


def test_roster_names_are_exact_and_need_an_account(spark):
    assert rows(joins.associate_roster(queue_frame(spark))) == [(DAY, "CR-Di"), (DAY, "GC-Ann"), (DAY, "MR-Bo")]


def test_only_calls_of_the_roster_stay(spark):
    # The last two calls meet no queue row, but their agents are associates.
    found = joins.roster_calls(queue_frame(spark), calls_frame(spark)).select("account_id", "agent", "bucket")
    assert rows(found) == [
        ("A1", "GC-Ann", "GC-P30"), ("A1", "GC-Ann", "Mid In"), ("A1", "MR-Bo", "GC-P30"), ("A1", "MR-Bo", "Mid In"),
        ("A5", "CR-Di", "GC-P30"), ("A5", "CR-Di", "GC-P30"), ("A6", "GC-Ann", "Mid In"), (None, "GC-Ann", None), (None, "MR-Bo", None),
    ]


def test_identifiers_come_from_both_inputs_once(spark):
    queue = queue_frame(spark, [("A1", DAY, "GC-Ann", "X"), ("A1", DAY, "", "X"), (None, DAY, "GC-No", "X"), (" A1", DAY, None, "X")])
    calls = calls_frame(spark, [("A2", "GC-Ann", "", ""), ("A1", "cr-ed", "", ""), ("", None, "", "")])
    found = rows(scrub.identifier_domain(queue, calls).select("kind", "value"))
    assert found == [("account", " A1"), ("account", "A1"), ("account", "A2"), ("staff", "GC-Ann"), ("staff", "cr-ed")]


def test_scrubbed_tables_are_read_back_as_written(spark, scratch_dir):
    queue, calls = scrub.scrub_tables(queue_frame(spark), calls_frame(spark))
    sinks.write_scrubbed(queue, calls, scratch_dir)
    read_queue, read_calls = sinks.read_scrubbed(spark, scratch_dir)
    assert (rows(read_queue), rows(read_calls)) == (rows(queue), rows(calls))
    # A1 is the first account of the queue, GC-Ann the first name; A9 appears in the calls only.
    names = {row["account_id"] for row in read_queue.where("row_pos = 0").collect()} | {row["associate"] for row in read_queue.where("row_pos = 0").collect()}
    assert names == {"Acct 0", "GC-Agent 0"}
    assert read_calls.where("account_id in ('A1', 'A9') or agent = 'GC-Ann'").isEmpty()
    assert read_calls.first()["loaded_at"] == dt.datetime(2018, 2, 1, 21)
