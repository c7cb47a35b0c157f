"""Stored daily summaries against exact counts, on made-up queues."""

from __future__ import annotations

import datetime as dt
import random

from reachdesk.operators import summaries
from reachdesk.sources.tables import QUEUE_SCHEMA

MONDAY = dt.date(2026, 3, 2)


def stored(spark, rows, folder):
    """Summaries of queue rows (day number, bucket, account, days delinquent), written and read back."""
    data = [
        ("q", bucket, 0, pos, MONDAY + dt.timedelta(days=day), account, overdue, MONDAY, None, 1.0, None)
        for pos, (day, bucket, account, overdue) in enumerate(rows)
    ]
    queue = spark.createDataFrame(data, QUEUE_SCHEMA)
    summaries.daily_bucket_summaries(queue.union(queue.limit(5))).write.parquet(f"{folder}/summaries")
    return spark.read.parquet(f"{folder}/summaries")


def test_small_weeks_are_compared_exactly(spark, scratch_dir):
    rows = [(0, "X", "A", 1), (1, "X", "B", 1), (1, "X", "A", 1), (2, "Y", "C", 1), (0, "Z", "", 1), (0, "Z", None, 1)]
    rows += [(7, "X", "B", 1), (7, "X", "C", 1), (8, "Y", "A", 1), (21, "X", "D", 1)]
    weeks = [MONDAY + dt.timedelta(days=day) for day in (0, 7, 21)]
    found = {tuple(row)[:3]: tuple(row)[3:] for row in summaries.weekly_account_flows(stored(spark, rows, scratch_dir)).collect()}
    assert found == {
        ("X", weeks[0], weeks[1]): (1, 1, 1), ("X", weeks[0], weeks[2]): (0, 2, 1), ("X", weeks[1], weeks[2]): (0, 2, 1),
        ("Y", weeks[0], weeks[1]): (0, 1, 1), ("Y", weeks[0], weeks[2]): (0, 1, 0), ("Y", weeks[1], weeks[2]): (0, 1, 0),
        (None, weeks[0], weeks[1]): (3, 0, 0), (None, weeks[0], weeks[2]): (0, 3, 1), (None, weeks[1], weeks[2]): (0, 3, 1),
    }


def test_large_weeks_are_estimated_within_five_percent(spark, scratch_dir):
    rows = [(0, "X", f"A{i}", 1) for i in range(60_000)] + [(7, "X", f"A{i}", 1) for i in range(40_000, 70_000)]
    for row in summaries.weekly_account_flows(stored(spark, rows, scratch_dir)).collect():
        for estimate, exact in zip((row["kept"], row["lost"], row["won"]), (20_000, 40_000, 10_000)):
            assert abs(estimate - exact) <= 0.05 * 70_000


def test_merged_quantiles_keep_their_rank(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(day, "X", f"A{i}", int(rng.gauss(30 * day, 200))) for day in range(7) for i in range(3000)]
    rows += [(day, "Y", "B", None if day else 4) for day in range(7)] + [(3, "X", "", 9999)]
    found = summaries.rolling_days_delinquent_quantiles(stored(spark, rows, scratch_dir), (2, 5)).collect()
    assert len([row for row in found if row["bucket"] == "X"]) == 6 + 3
    assert sorted((row["end_date"].day, row["days"], row["n"], row["p50"], row["p90"]) for row in found if row["bucket"] == "Y") == [
        (3, 2, 1, 4, 4), (6, 5, 1, 4, 4),
    ]
    for row in found:
        last = (row["end_date"] - MONDAY).days
        values = [v for day, bucket, account, v in rows if bucket == row["bucket"] and last - row["days"] < day <= last and account and v is not None]
        assert row["n"] == len(values)
        for name, share in (("p50", 0.5), ("p90", 0.9)):
            below, upto = sum(v < row[name] for v in values), sum(v <= row[name] for v in values)
            assert below <= (share + 0.01) * len(values) and upto >= (share - 0.01) * len(values)


def test_no_queues_give_no_summaries(spark, scratch_dir):
    empty = stored(spark, [(0, "X", "A", 1)], scratch_dir).limit(0)
    assert summaries.weekly_account_flows(empty).isEmpty() and summaries.rolling_days_delinquent_quantiles(empty).isEmpty()
