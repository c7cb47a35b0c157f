"""A hand-built day of queue rows and calls with known report values.

The names and accounts are made up for the tests.  The rows cover blank
and padded codes, lower-case prefixes, duplicate accounts within and
across buckets, an unqueued call, a call without account and a queue row
without date.
"""

from __future__ import annotations

import datetime as dt

from reachdesk.sources.tables import CALL_SCHEMA, QUEUE_SCHEMA

DAY = dt.date(2018, 2, 1)
LOADED = dt.datetime(2018, 2, 1, 21, 0)

# (account, snapshot_date, associate, bucket)
QUEUE = [
    ("A1", DAY, "GC-Ann", "Mid In"),
    ("A2", DAY, "GC-Ann", "Mid In"),
    ("A3", DAY, "MR-Bo", "Mid In"),
    ("A4", DAY, None, "Mid In"),
    ("A1", DAY, None, "GC-P30"),
    ("A5", DAY, None, "GC-P30"),
    ("A5", DAY, None, "GC-P30"),
    (None, None, "ZZ-Cy", "GC-P30"),
    ("A6", None, "CR-Di", "Mid In"),
]

# (account, agent, action_code, result_code)
CALLS = [
    ("A1", "GC-Ann", "THC", "PP"),
    ("A1", "MR-Bo", "CC", "PPX"),
    ("A2", " cr-Ed", " tO", "pp"),
    ("A4", None, None, None),
    ("A5", "CR-Di", "TWC", "PP"),
    ("A9", "GC-Ann", "THC", "PP"),
    (None, "MR-Bo", "CC", "CB"),
    ("A2", "ZZ-Cy", "OC", " PP"),
    ("A6", "GC-Ann", "THC", "PP"),
]


def queue_frame(spark, rows=QUEUE, day=DAY, source_file="queues.xlsx"):
    data = [
        (source_file, bucket, 0, pos, day, acct, 30, snap, assoc, 100.0, None)
        for pos, (acct, snap, assoc, bucket) in enumerate(rows)
    ]
    return spark.createDataFrame(data, QUEUE_SCHEMA)


def calls_frame(spark, rows=CALLS, day=DAY, source_file="contacts.xlsx", loaded=LOADED):
    data = [
        (source_file, pos, day, loaded, acct, None, agent, action, result, 60)
        for pos, (acct, agent, action, result) in enumerate(rows)
    ]
    return spark.createDataFrame(data, CALL_SCHEMA)
