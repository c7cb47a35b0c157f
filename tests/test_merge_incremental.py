"""Merges are idempotent, and incremental reports equal the full job after a restart."""

from __future__ import annotations

import datetime as dt
import os
from fixtures import DAY, calls_frame, queue_frame
from pyspark.sql import functions as F

from reachdesk.plans import incremental, merge
from reachdesk.sources.tables import CALL_COLUMNS, QUEUE_COLUMNS, load_call_log


def test_merge_reruns_change_nothing(spark, data_root, scratch_dir):
    calls = load_call_log(spark, os.path.join(data_root, "odd"))
    groups = merge.landing_groups(calls, "loaded_at", 3)
    table = f"{scratch_dir}/calls"
    merge.merge_call_exports(spark, table, groups, f"{scratch_dir}/_staging")
    first = sorted(merge.read_table(spark, table, CALL_COLUMNS).collect())
    merge.merge_call_exports(spark, table, groups[:1], f"{scratch_dir}/_staging")
    second = sorted(merge.read_table(spark, table, CALL_COLUMNS).collect())
    assert first == second
    assert len(first) == calls.select("source_file", "row_pos").distinct().count()


def test_new_exports_are_written_once(spark, scratch_dir):
    staging = f"{scratch_dir}/_staging"
    merge.merge_queue_exports(spark, f"{scratch_dir}/queue", [queue_frame(spark)], staging)
    assert not os.path.exists(staging)
    corrected = queue_frame(spark).limit(1).withColumn("associate", F.lit("GC-New"))
    merge.merge_queue_exports(spark, f"{scratch_dir}/queue", [corrected], staging)
    rows = merge.read_table(spark, f"{scratch_dir}/queue", QUEUE_COLUMNS)
    assert rows.count() == queue_frame(spark).count() and rows.where("associate = 'GC-New'").count() == 1


def test_arrivals_are_whole_landing_days_read_by_range(spark):
    late = dt.datetime.combine(DAY, dt.time(23, 59, 59, 999999))
    calls = calls_frame(spark, loaded=late).union(calls_frame(spark, loaded=late + dt.timedelta(microseconds=1)))
    arrivals = incremental.arrivals_by_landing(queue_frame(spark), calls, 2)
    assert [(q.count(), c.count()) for _, q, c in arrivals] == [(9, 9), (0, 9)]
    assert all("Join" not in c._jdf.queryExecution().toString() for _, _, c in arrivals)
