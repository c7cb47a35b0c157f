"""Helpers to compare a Spark result with a DuckDB result or with expected rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "queue_snapshot", "call_log", "sheet_cells", "landing_files",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the Parquet tables of ``data_dir``.

    The rows keep DuckDB's Python values (dates stay dates) in an object frame.
    """
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return pd.DataFrame(rows, columns=columns, dtype=object)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, bool):
        return value
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(sdf, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    columns = columns or sdf.columns
    rows = [tuple(_norm(v) for v in r) for r in sdf.select(*columns).collect()]
    return columns, rows


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(spark_df.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    _, got = spark_rows(spark_df, columns)
    want = rows_of(expected, columns)
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    if got_sorted != want_sorted:
        extra = [r for r in got_sorted if r not in set(want_sorted)][:5]
        lost = [r for r in want_sorted if r not in set(got_sorted)][:5]
        raise AssertionError(
            f"rows differ: got {len(got)} want {len(want)}\n"
            f"only in result: {extra}\nonly in expected: {lost}"
        )
