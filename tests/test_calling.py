"""Call limits, calls in progress, and which calls win promises, on made-up calls with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from reachdesk.operators import calling
from reachdesk.sources.tables import CALL_SCHEMA, QUEUE_SCHEMA

DAY = dt.date(2026, 3, 6)


def at(hour, minute=0, second=0, day=0):
    return dt.datetime(2026, 3, 6, hour, minute, second) + dt.timedelta(days=day)


def calls_of(spark, rows):
    """Calls from (account, time, action code, result code, agent, seconds)."""
    data = [
        ("c", pos, DAY, at(22), account, time, agent, action, result, seconds)
        for pos, (account, time, action, result, agent, seconds) in enumerate(rows)
    ]
    return spark.createDataFrame(data, CALL_SCHEMA)


def rows(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_eight_outbound_calls_in_seven_dates_are_a_breach(spark):
    made = [("A", at(9, day=day), "THC", "", "", 1) for day in (0, 1, 2, 3, 4, 5, 6, 6, 7, 13, 13)]
    made += [("B", at(9, day=day), "THC", "", "", 1) for day in range(7)] + [("B", at(10), "CC", "", "", 1), ("B", None, "THC", "", "", 1)]
    made += [("", at(9), "THC", "", "", 1)] * 9
    calls = calls_of(spark, made)
    found = rows(calling.call_frequency_breaches(calls.union(calls)))
    # On the date after the eighth call, the first one has dropped out and another has come in.
    assert found == [("A", DAY + dt.timedelta(days=6), 2, 8), ("A", DAY + dt.timedelta(days=7), 1, 8)]


def test_peaks_count_calls_that_run_past_the_hour(spark):
    calls = calls_of(spark, [
        ("A", at(9, 0), "", "", "", 600), ("B", at(9, 5), "", "", "", 300), ("C", at(9, 10), "", "", "", 60),
        ("D", at(9, 59), "", "", "", 60), ("E", at(9, 59, 30), "", "", "", 4 * 3600), ("F", at(10, 0), "", "", "", 1),
        ("G", at(10, 0), "", "", "", 1), ("H", at(10, 0, 1), "", "", "", 1), ("I", at(12), "", "", "", 0), ("J", None, "", "", "", 9),
    ])
    assert rows(calling.concurrent_call_peaks(calls)) == [
        (at(9), 5, 2), (at(10), 4, 3), (at(11), 1, 1), (at(12), 1, 1), (at(13), 1, 1),
    ]


def test_inbound_promises_credit_the_last_outbound_caller(spark):
    calls = calls_of(spark, [
        ("A", at(9), "THC", "LM", "GC-Old", 1), ("A", at(9, 30), "THC", "LM", "", 1), ("A", at(9, 30), "CC", "PP", "X", 1),
        ("A", at(9, 40), "THC", "LM", "GC-One", 1), ("A", at(9, 40), "THC", "LM", "GC-Two", 1),
        ("A", at(9, 40), "CC", "PP", "X", 1), ("A", at(15), "OC", "PPX", "Y", 1), ("B", at(9), "CC", "PP", "Y", 1),
        ("", at(9), "CC", "PP", "Y", 1), (None, None, "CC", "PP", "Y", 1), ("A", None, "CC", "PP", "Y", 1), ("A", at(16), "THC", "PP", "Z", 1),
    ])
    found = {row["row_pos"]: (row["credited_agent"], row["credited_ts"]) for row in calling.inbound_promise_credit(calls).collect()}
    nobody = (None, None)
    assert found == {
        2: ("GC-Old", at(9)), 5: ("GC-Old", at(9)), 6: ("GC-Two", at(9, 40)), 7: nobody, 8: nobody, 9: nobody, 10: nobody,
    }


def test_attempts_end_with_the_first_promise(spark):
    queue = spark.createDataFrame(
        [("q", bucket, 0, pos, DAY, account, 1, DAY, None, 1.0, None) for pos, (account, bucket) in enumerate([("A", "X"), ("A", "X"), ("A", "Y"), ("B", "X"), ("C", "X")])],
        QUEUE_SCHEMA,
    )
    calls = calls_of(spark, [
        ("A", at(9), "THC", "LM", "", 1), ("A", at(11), "THC", "PP", "", 1), ("A", at(12), "THC", "PP", "", 1),
        ("B", at(9), "THC", "LM", "", 1), ("B", at(9, 1), "CC", "PP", "", 1), ("B", at(9, 2), "THC", "LM", "", 1),
        ("C", at(9), "THC", "PP", "", 1), ("D", at(9), "THC", "PP", "", 1),
    ])
    assert rows(calling.attempts_to_promise(queue, calls)) == [
        ("X", 1, 3, 1, 1 / 3), ("X", 2, 1, 1, 1.0), ("Y", 1, 1, 0, 0.0), ("Y", 2, 1, 1, 1.0),
    ]
