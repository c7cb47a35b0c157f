"""Pseudonyms on the hand-built day, and numbering that ignores partitioning."""

from __future__ import annotations

import os

from fixtures import calls_frame, queue_frame
from reachdesk.operators import scrub
from reachdesk.sources.tables import load_call_log, load_queue_snapshot


def test_ordinals_are_first_positions(spark):
    ordinals = {
        (r.kind, r.value): r.ordinal
        for r in scrub.first_seen_ordinal(queue_frame(spark), calls_frame(spark)).collect()
    }
    accounts = {k[1]: v for k, v in ordinals.items() if k[0] == "account"}
    assert accounts == {"A1": 0, "A2": 1, "A3": 2, "A4": 3, "A5": 5, "A6": 7, "A9": 13}
    staff = {k[1]: v for k, v in ordinals.items() if k[0] == "staff"}
    assert staff == {"GC-Ann": 0, "MR-Bo": 2, "CR-Di": 7, " cr-Ed": 10, "ZZ-Cy": 15}


def test_pseudonym_formats(spark):
    accounts, staff = scrub.lookups(queue_frame(spark), calls_frame(spark))
    a = {r.account_id: r.pseudonym for r in accounts.collect()}
    s = {r.name: r.pseudonym for r in staff.collect()}
    assert a["A9"] == "Acct 13"
    assert s["GC-Ann"] == "GC-Agent 0"
    assert s[" cr-Ed"] == " c-Agent 10"
    assert s["ZZ-Cy"] == "ZZ-Agent 15"


def test_scrubbed_tables_keep_blanks_null(spark):
    queue, calls = scrub.scrub_tables(queue_frame(spark), calls_frame(spark))
    rows = {r.row_pos: r for r in calls.collect()}
    assert rows[6].account_id is None
    assert rows[3].agent is None
    assert queue.count() == 8


def test_numbering_does_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    queue, calls = load_queue_snapshot(spark, data_dir), load_call_log(spark, data_dir)
    a = scrub.first_seen_ordinal(queue.repartition(3), calls.repartition(5))
    b = scrub.first_seen_ordinal(queue.repartition(7), calls.coalesce(1))
    assert sorted(a.collect()) == sorted(b.collect())


def test_number_rows_is_dense(spark):
    df = spark.range(0, 1000).selectExpr("id * 7 % 1000 AS k")
    numbered = scrub.number_rows(df, ["k"], partitions=6)
    assert sorted((r.k, r.position) for r in numbered.collect()) == [(i, i) for i in range(1000)]


def test_copies_are_numbered_once(spark):
    df = spark.range(0, 100).selectExpr("id % 50 AS k")
    assert sorted(tuple(r) for r in scrub.number_rows(df, ["k"], partitions=3).collect()) == [(i, i) for i in range(50)]


def test_numbering_stores_only_the_asked_columns(spark):
    df = spark.range(0, 20).selectExpr("id AS k", "id * 2 AS v")
    numbered = scrub.number_rows(df, ["k"], partitions=3, columns=["v"])
    assert numbered.columns == ["v", "position"]
    assert sorted(tuple(r) for r in numbered.collect()) == [(2 * i, i) for i in range(20)]
