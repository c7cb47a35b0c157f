"""Workbook decoding, call streams with repeats across micro-batches, and the model."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fixtures import DAY, calls_frame, queue_frame
from reachdesk.operators import propensity, reports
from reachdesk.sources.tables import CALL_COLUMNS
from reachdesk.streaming import calls as S

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _write_xlsx(path):
    """A two-sheet workbook with shared, inline and numeric cells (made up for the test)."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = (
        f'<workbook {_NS} xmlns:r="{rel}"><sheets>'
        '<sheet name="Mid In" sheetId="1" r:id="rId1"/><sheet name="Blank" sheetId="2" r:id="rId2"/>'
        "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="x" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    shared = f'<sst {_NS}><si><t>Acct Number</t></si><si><r><t>Current </t></r><r><t>Date</t></r></si></sst>'
    sheet1 = (
        f"<worksheet {_NS}><sheetData>"
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3"><v>4100001234</v></c><c r="C3" t="inlineStr"><is><t xml:space="preserve"> 4/1/26</t></is></c></row>'
        "</sheetData></worksheet>"
    )
    sheet2 = f"<worksheet {_NS}><sheetData/></worksheet>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)


def _land(folder, frames):
    os.makedirs(folder, exist_ok=True)
    for i, pdf in enumerate(frames):
        path = f"{folder}/export-{i:04d}.parquet"
        pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _call_pdf(spark, rows, source_file, loaded):
    return calls_frame(spark, rows=rows, source_file=source_file, loaded=loaded).toPandas()


def test_stream_drops_repeats_across_batches_and_restarts(spark, scratch_dir):
    first = _call_pdf(spark, [("A1", "GC-Ann", "THC", "PP"), ("A2", "MR-Bo", "CC", "CB")], "f1", dt.datetime(2018, 2, 1, 21))
    # The same export delivered again in a later micro-batch.
    again = first.copy()
    later = _call_pdf(spark, [("A5", "CR-Di", "TWC", "PP")], "f2", dt.datetime(2018, 2, 2, 21))
    landing = f"{scratch_dir}/landing"
    _land(landing, [first])
    for frames in ([], [again, later]):
        if frames:
            for i, pdf in enumerate(frames, start=1):
                path = f"{landing}/export-{i:04d}.parquet"
                pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        stream = S.read_call_exports(spark, landing, 1)
        S.start_call_ingest(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert sorted((r.source_file, r.row_pos) for r in out.collect()) == [("f1", 0), ("f1", 1), ("f2", 0)]


def test_report_stream_equals_batch_report(spark, scratch_dir):
    queue = queue_frame(spark)
    calls = calls_frame(spark)
    pdf = calls.toPandas()
    landing = f"{scratch_dir}/landing"
    _land(landing, [pdf.iloc[:4], pdf.iloc[3:], pdf.iloc[:2]])
    stream = S.read_call_exports(spark, landing, 1)
    S.start_report_stream(stream, queue, "bucket", f"{scratch_dir}/state", f"{scratch_dir}/ckpt").awaitTermination()
    got = S.read_report(spark, "bucket", f"{scratch_dir}/state")
    assert sorted(got.collect()) == sorted(reports.bucket_summary(queue, calls).collect())


def test_propensity_learns_a_real_signal(spark):
    # Made-up history: accounts in 'Hot' promise when reached, accounts in 'Cold' never do.
    import random

    rng = random.Random(7)
    queue_rows, call_rows = [], []
    days = [DAY + dt.timedelta(days=i) for i in range(8)]
    for d_i, day in enumerate(days):
        for a in range(60):
            bucket = "Hot" if a % 2 == 0 else "Cold"
            queue_rows.append(("q", bucket, 0, d_i * 1000 + a, day, f"A{a}", 10 + a, day, None, 100.0 + a, None))
            if rng.random() < 0.7:
                promise = bucket == "Hot" and rng.random() < 0.9
                call_rows.append(("c", d_i * 1000 + a, day, dt.datetime(2018, 3, 1), f"A{a}", None, "GC-A", "THC",
                                  "PP" if promise else "CB", 30))
    from reachdesk.sources.tables import CALL_SCHEMA, QUEUE_SCHEMA

    model = propensity.promise_propensity(
        spark.createDataFrame(queue_rows, QUEUE_SCHEMA), spark.createDataFrame(call_rows, CALL_SCHEMA)
    )
    assert model.holdout_auc is not None and model.holdout_auc > 0.8
    means = {r.bucket: r.p for r in model.scored.groupBy("bucket").agg(F.avg("propensity").alias("p")).collect()}
    assert means["Hot"] > 0.6 > 0.2 > means["Cold"]
