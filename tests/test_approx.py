"""Approximate views stay within their stated error of the exact values."""

from __future__ import annotations

import os

import pytest

from reachdesk.operators import approx, reports
from reachdesk.operators.cleaning import clean_queue, distinct_call_rows
from reachdesk.sources.tables import load_call_log, load_queue_snapshot


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return load_queue_snapshot(spark, d), load_call_log(spark, d)


def test_reach_within_five_percent(tables):
    exact = {
        (r.Batch_Date, r.Bucket, r.Date): r
        for r in reports.penetration_rates(*tables).collect()
    }
    got = {(r.Batch_Date, r.Bucket, r.Date): r for r in approx.approx_bucket_reach(*tables).collect()}
    assert set(got) == set(exact)
    for key, r in got.items():
        e = exact[key]
        for est, true in (
            (r.approx_accounts, e.Queue_total),
            (r.approx_reached, e.Unique_RPC),
            (r.approx_promised, e.Unique_PTP),
        ):
            if true == 0:
                assert est == 0
            else:
                assert abs(est - true) <= 0.05 * true


def test_quantiles_within_rank_error(tables):
    queue = tables[0]
    values = {}
    for r in clean_queue(queue).where("days_delinquent IS NOT NULL").select("batch_date", "sheet", "days_delinquent").collect():
        values.setdefault((r.batch_date, r.sheet), []).append(r.days_delinquent)
    for r in approx.approx_days_delinquent_quantiles(queue).collect():
        v = values[(r.batch_date, r.bucket)]
        n = len(v)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(x < est for x in v) <= q * n + 0.01 * n
            assert sum(x <= est for x in v) >= q * n - 0.01 * n


def test_heavy_hitters_bounds(tables):
    calls = tables[1]
    counts, totals = {}, {}
    for r in distinct_call_rows(calls).select("batch_date", "agent").collect():
        key = (r.batch_date, r.agent or "")
        counts[key] = counts.get(key, 0) + 1
        totals[r.batch_date] = totals.get(r.batch_date, 0) + 1
    got = {(r.batch_date, r.agent): r for r in approx.approx_agent_heavy_hitters(calls).collect()}
    for key, n in counts.items():
        share = n / totals[key[0]]
        if share >= 0.02:
            assert key in got
        if share < 0.01:
            assert key not in got
    for key, r in got.items():
        assert abs(r.approx_calls - counts[key]) <= 0.005 * totals[key[0]]


def test_weekly_reach_within_five_percent(tables):
    from pyspark.sql import functions as F

    from reachdesk.functions.text import non_empty

    queue, calls = tables
    got = {(r.week_start, r.bucket): r for r in approx.weekly_bucket_reach(queue, calls).collect()}
    week = F.to_date(F.date_trunc("week", "batch_date")).alias("week_start")
    queued = queue.where(non_empty("account_id") & F.col("snapshot_date").isNotNull()).select(
        week, F.col("sheet").alias("bucket"), "batch_date", "account_id"
    )
    reached = calls.where(non_empty("account_id")).select("batch_date", "account_id").distinct().withColumn("hit", F.lit(1))
    exact = (
        queued.join(reached, ["batch_date", "account_id"], "left")
        .groupBy("week_start", "bucket")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct(F.when(F.col("hit") == 1, F.col("account_id"))).alias("reached"),
        )
        .collect()
    )
    assert len(exact) == len(got)
    for e in exact:
        r = got[(e.week_start, e.bucket)]
        assert abs(r.approx_accounts - e.accounts) <= 0.05 * e.accounts
        assert abs(r.approx_reached - e.reached) <= 0.05 * max(e.reached, 1)
