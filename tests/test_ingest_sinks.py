"""Landing-folder ingestion decisions and reruns; report CSV folders."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from reachdesk.plans import ingest
from reachdesk.sources.tables import CELLS_SCHEMA, LANDING_SCHEMA, load_landing_files, load_sheet_cells


def _landing(spark, paths):
    stamp = dt.datetime(2026, 4, 1, 20, 0)
    return spark.createDataFrame([(p, 100, stamp) for p in paths], LANDING_SCHEMA)


def _call_cells(path, headers, rows):
    cells = [(path, "Contacts", 0, None, None, None), (path, "Contacts", 0, 0, 0, "Export banner")]
    for c, h in enumerate(headers):
        cells.append((path, "Contacts", 0, 1, c, h))
    for r, row in enumerate(rows, start=2):
        for c, v in enumerate(row):
            if v is not None:
                cells.append((path, "Contacts", 0, r, c, v))
    return cells


def test_call_log_ingest_decisions(spark):
    headers = ["Acct Id Acc", "Call Start Qcc", "Created By Qcc", "Call Action Type Qcc", "Call Result Type Qcc"]
    good = "in/contacts_20260401.XLSX"
    bad = "in/contacts_20260402.xlsx"
    cells = _call_cells(good, headers, [["4100001234.0", "4/1/2026 9:05", "GC-A 1", "THC", "PP"]])
    cells += _call_cells(bad, ["Acct Id Acc", "Call Start Qcc", "Created By", "Call Action Type Qcc", "Call Result Type Qcc"],
                         [["41", "4/2/2026 9:05", "GC-A 1", "THC", "PP"]])
    cells_df = spark.createDataFrame(cells, CELLS_SCHEMA)
    files = _landing(spark, [good, bad, "in/contacts_20260403.xls", "in/contacts_20260404.xlsx", "in/contacts_20260401.csv"])
    rows = ingest.ingest_call_log_workbooks(files, cells_df).collect()
    assert [(r.path, r.account_id, r.batch_date, r.call_ts) for r in rows] == [
        (good, "4100001234", dt.date(2026, 4, 1), dt.datetime(2026, 4, 1, 9, 5))
    ]
    refused = {r.path: r.reason for r in ingest.refusals(files, cells_df, "contacts_").collect()}
    assert set(refused) == {"in/contacts_20260403.xls", "in/contacts_20260404.xlsx"}
    assert "convert" in refused["in/contacts_20260403.xls"]
    quarantined = {r.path: r.reason for r in ingest.call_log_quarantine(files, cells_df).collect()}
    assert list(quarantined) == [bad] and "Created By Qcc" in quarantined[bad]


def test_ingest_rerun_skips_loaded_workbooks(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    files, cells = load_landing_files(spark, d), load_sheet_cells(spark, d)
    first = ingest.run_ingest(spark, files, cells, scratch_dir, "queues")
    loaded = ingest.read_loaded_rows(spark, scratch_dir, "queues").count()
    assert loaded == ingest.ingest_queue_workbooks(files, cells).count()
    assert first.where(F.col("decision") == "refused").count() > 0
    assert first.where(F.col("decision") == "loaded").count() > 0
    second = ingest.run_ingest(spark, files, cells, scratch_dir, "queues")
    assert second.count() == 0
    assert ingest.read_loaded_rows(spark, scratch_dir, "queues").count() == loaded
