"""Exports that land late or corrected, and cells that are empty or end in a line break."""

import datetime as dt

from fixtures import calls_frame
from pyspark.sql import functions as F
from reachdesk.plans import ingest, merge
from reachdesk.sources.tables import CALL_COLUMNS


def test_a_file_named_like_a_number_stays_text(spark, scratch_dir):
    calls = calls_frame(spark, source_file="00123")
    merge.merge_call_exports(spark, f"{scratch_dir}/t", [calls], f"{scratch_dir}/s")
    rows = merge.read_table(spark, f"{scratch_dir}/t", CALL_COLUMNS).collect()
    assert {r.source_file for r in rows} == {"00123"}


def test_a_corrected_workbook_loads(spark, scratch_dir):
    """Made-up workbook whose header is wrong at first."""
    path, cells = "in/contacts_20260402.xlsx", "path string, sheet string, sheet_idx int, row_idx long, col_idx int, value string"

    def landed(header, hour):
        names = ["Acct Id Acc", "Call Start Qcc", header, "Call Action Type Qcc", "Call Result Type Qcc"]
        row = ["41", "4/2/2026 9:05", "GC-A 1", "THC", "PP"]
        rows = [(path, "Contacts", 0, r, c, v) for r, line in enumerate([names, row]) for c, v in enumerate(line)]
        files = spark.createDataFrame([(path, 1, dt.datetime(2026, 4, 2, hour))], "path string, size_bytes long, modified_at timestamp_ntz")
        return files, spark.createDataFrame(rows, cells)

    assert ingest.run_ingest(spark, *landed("Agent", 9), scratch_dir, "calls").first().decision == "quarantined"
    assert ingest.run_ingest(spark, *landed("Agent", 9), scratch_dir, "calls").count() == 0
    assert ingest.run_ingest(spark, *landed("Created By Qcc", 10), scratch_dir, "calls").first().decision == "loaded"
    assert ingest.read_loaded_rows(spark, scratch_dir, "calls").count() == 1
