"""Which named files are read; the paths are made up."""

from __future__ import annotations

import logging

import pytest

from reachdesk.sources import cells


def test_selection_can_heed_the_case(spark):
    files = spark.createDataFrame([("a.xlsx",), ("b.XLSX",), ("c.Xls",), ("d.csv",), ("e",)], "path string")
    names = {flag: {row["path"] for row in cells.select_workbooks(files, case_sensitive=flag).collect()} for flag in (True, False)}
    assert names == {True: {"a.xlsx"}, False: {"a.xlsx", "b.XLSX", "c.Xls"}}
    assert [row["path"] for row in cells.select_workbooks(files, ["XLSX"], case_sensitive=True).collect()] == ["b.XLSX"]
