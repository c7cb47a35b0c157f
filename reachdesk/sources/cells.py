"""Readers that turn decoded workbook cells into call and queue rows.

Input is the long ``cells`` table: one row per non-empty cell (``path``,
``sheet``, ``sheet_idx``, ``row_idx``, ``col_idx``, ``value``) plus one marker
row per sheet with null ``row_idx``/``col_idx``, so blank sheets stay visible.
Everything here is plain DataFrame work (filters, small aggregates, joins
on (file, sheet, column) and conditional aggregation to pivot cells into
rows), so it runs over any number of workbooks at once.

Workbook kinds are told apart by file name: call-log exports start with
``contacts_`` and queue exports with ``queues_``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions.cells import account_text, cell_integer, parse_call_start, parse_cell_date
from reachdesk.operators.cleaning import deal_out

CALL_LOG_FILE_PREFIX = "contacts_"
QUEUE_FILE_PREFIX = "queues_"

# Workbook extensions; xls and xlsb are binary formats that must be converted first.
WORKBOOK_EXTENSIONS = ["xls", "xlsx", "xlsb", "xlsm"]
BINARY_WORKBOOK_EXTENSIONS = ["xls", "xlsb"]
DECODABLE_EXTENSIONS = ["xlsx", "xlsm"]

# Call-log headers.
ACCOUNT_HEADER = "Acct Id Acc"
CALL_START_HEADER = "Call Start Qcc"
AGENT_HEADER = "Created By Qcc"
ACTION_HEADER = "Call Action Type Qcc"
RESULT_HEADER = "Call Result Type Qcc"
REQUIRED_CALL_HEADERS = [ACCOUNT_HEADER, AGENT_HEADER, ACTION_HEADER, RESULT_HEADER]
CALL_FIELDS = {
    "account_id": ACCOUNT_HEADER,
    "call_ts": CALL_START_HEADER,
    "agent": AGENT_HEADER,
    "action_code": ACTION_HEADER,
    "result_code": RESULT_HEADER,
}

# Queue sheets with a known layout.  GC-P30 and GC-EPD use the GC headers,
# every other sheet (unknown names included) the standard headers.
KNOWN_SHEETS = [
    "60 Day", "Mid GC", "Mid In", "EPD 31+", "FPD 2-30", "Can 2-30", "Can 31+", "GC-P30", "GC-EPD",
]
GC_SHEETS = ["GC-P30", "GC-EPD"]
STANDARD_LAYOUT = ("standard", "Acct Number", "Days Delinquent", "Current Date")
GC_LAYOUT = ("gc", "Acct Id Acc", "Days Dlq Acf", "Current Date")
DATE_HEADER = "Current Date"
ASSOCIATE_HEADER = "Associate"

SHEET_KEY = ["path", "sheet", "sheet_idx"]


# File selection ------------------------------------------------------------

def file_name(path: Column | str) -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def written_extension(path: Column | str) -> Column:
    """Text after the last '.' of the file name, its case kept; '' when there is none."""
    return F.regexp_extract(file_name(path), r"\.([^.]*)$", 1)


def file_extension(path: Column | str) -> Column:
    """The extension in lower case."""
    return F.lower(written_extension(path))


def is_call_log_file(path: Column | str) -> Column:
    return file_name(path).startswith(CALL_LOG_FILE_PREFIX)


def is_queue_file(path: Column | str) -> Column:
    return file_name(path).startswith(QUEUE_FILE_PREFIX)


def select_workbooks(
    files: DataFrame, extensions: list[str] | None = None, case_sensitive: bool = False
) -> DataFrame:
    """Files whose extension marks a spreadsheet workbook, in any case unless ``case_sensitive``."""
    extensions = WORKBOOK_EXTENSIONS if extensions is None else extensions
    if case_sensitive:
        found = written_extension("path")
    else:
        found, extensions = file_extension("path"), [e.lower() for e in extensions]
    return files.select("path", found.alias("extension")).where(F.col("extension").isin(extensions))


# Grid operations -----------------------------------------------------------

def slice_cells(cells: DataFrame, skip_rows: int = 3, last_col: int = 2) -> DataFrame:
    """Cells with the first ``skip_rows`` rows skipped and columns up to ``last_col``
    kept; marker rows stay so every sheet remains visible.  Nothing is renumbered."""
    return cells.where(
        F.col("row_idx").isNull()
        | ((F.col("row_idx") >= skip_rows) & (F.col("col_idx") <= last_col))
    )


def drop_empty_columns(cells: DataFrame) -> DataFrame:
    """(path, sheet, col_idx) of columns holding at least one cell, with their cell count."""
    return (
        cells.where(F.col("col_idx").isNotNull())
        .groupBy("path", "sheet", "col_idx")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def promote_header(cells: DataFrame) -> DataFrame:
    """Each sheet's header: the first row whose cells cover every non-empty column.

    Banner rows above it and blank rows are skipped; a sheet where no row
    covers all columns has no header.  Cells are unique per position, so a
    row's cell count equals the number of columns it covers.
    """
    data = cells.where(F.col("col_idx").isNotNull())
    width = drop_empty_columns(cells).groupBy("path", "sheet").agg(F.count(F.lit(1)).alias("width"))
    row_key = ["path", "sheet", "row_idx"]
    row_width = deal_out(data.select(*row_key), *row_key).groupBy(*row_key).agg(F.count(F.lit(1)).alias("filled"))
    header_rows = (
        row_width.join(width, ["path", "sheet"])
        .where(F.col("filled") == F.col("width"))
        .groupBy("path", "sheet")
        .agg(F.min("row_idx").alias("header_row"))
    )
    return data.join(
        header_rows.withColumn("row_idx", F.col("header_row")), ["path", "sheet", "row_idx"]
    ).select("path", "sheet", "header_row", "col_idx", F.col("value").alias("header"))


def _first_column_per_header(headers: DataFrame, keys: list[str]) -> DataFrame:
    """One column per header text (the leftmost when a header repeats)."""
    return headers.groupBy(*keys, "header").agg(F.min("col_idx").alias("col_idx"))


def _pivot_fields(cells: DataFrame, fields: dict[str, str], keys: list[str]) -> DataFrame:
    """One row per key with one column per field, from cells tagged with their header.

    The tagged cells of a row are gathered into a header -> value map (a
    hash-based object aggregation; each header names one column, so keys
    are unique) and the fields are looked up in it.  Rows whose cells all
    lie in other columns get null fields.  Cells are dealt out by row first, so
    a task never holds the maps of a whole split of the table.
    """
    wanted = F.col("header").isin(list(fields.values()))
    entry = F.when(wanted, F.struct(F.col("header").alias("key"), F.col("value").alias("value")))
    dealt = deal_out(cells.select(*keys, entry.alias("_entry")), *keys)
    rows = dealt.groupBy(*keys).agg(F.map_from_entries(F.collect_list("_entry")).alias("_fields"))
    return rows.select(*keys, *[F.col("_fields")[h].alias(f) for f, h in fields.items()])


# Call-log workbooks --------------------------------------------------------

def call_log_cells(cells: DataFrame) -> DataFrame:
    """Cells of the first sheet of call-log workbooks."""
    return cells.where(is_call_log_file("path") & (F.col("sheet_idx") == 0))


def call_log_headers(cells: DataFrame) -> DataFrame:
    """Header cells of call-log workbooks (path, sheet, header_row, col_idx, header)."""
    return promote_header(call_log_cells(cells))


def call_log_workbooks_complete(headers: DataFrame) -> DataFrame:
    """(path, sheet) of call-log sheets whose header row holds every required header."""
    return (
        headers.where(F.col("header").isin(REQUIRED_CALL_HEADERS))
        .groupBy("path", "sheet")
        .agg(F.count_distinct("header").alias("found"))
        .where(F.col("found") == len(REQUIRED_CALL_HEADERS))
        .select("path", "sheet")
    )


def read_call_log(cells: DataFrame) -> DataFrame:
    """Call rows from call-log workbook cells.

    The header is found as in ``promote_header``; a workbook lacking a required
    header, or without a header row, gives no rows.  Every later row holding
    at least one cell becomes a call; the account is read as text and the call
    start parsed, other fields are copied unchanged.
    """
    sheet_cells = call_log_cells(cells).where(F.col("col_idx").isNotNull())
    headers = call_log_headers(cells)
    complete = call_log_workbooks_complete(headers)
    header_row = headers.select("path", "sheet", "header_row").distinct().join(complete, ["path", "sheet"])
    columns = _first_column_per_header(
        headers.where(F.col("header").isin(list(CALL_FIELDS.values()))), ["path", "sheet"]
    )
    body = sheet_cells.join(header_row, ["path", "sheet"]).where(F.col("row_idx") > F.col("header_row"))
    tagged = body.join(columns, ["path", "sheet", "col_idx"], "left")
    rows = _pivot_fields(tagged, CALL_FIELDS, ["path", "row_idx"])
    return rows.select(
        "path", "row_idx",
        account_text("account_id").alias("account_id"),
        parse_call_start("call_ts").alias("call_ts"),
        "agent", "action_code", "result_code",
    )


# Queue workbooks -----------------------------------------------------------

def queue_cells(cells: DataFrame) -> DataFrame:
    """Cells (and sheet markers) of queue workbooks."""
    return cells.where(is_queue_file("path"))


def layout_columns(sheet: Column | str) -> dict[str, Column]:
    """Layout name and its account, days and date headers for a sheet name."""
    s = _col(sheet)
    is_gc = s.isin(GC_SHEETS)
    out = {}
    for i, name in enumerate(["layout", "account_header", "days_header", "date_header"]):
        out[name] = F.when(is_gc, F.lit(GC_LAYOUT[i])).otherwise(F.lit(STANDARD_LAYOUT[i]))
    out["known_sheet"] = s.isin(KNOWN_SHEETS)
    return out


def resolve_sheet_layout(cells: DataFrame) -> DataFrame:
    """One row per queue sheet with the headers its layout expects (blank sheets too)."""
    sheets = queue_cells(cells).select("path", "sheet", "sheet_idx").distinct()
    return sheets.withColumns(layout_columns("sheet")).select(
        "path", "sheet", "sheet_idx", "layout", "account_header", "days_header", "date_header", "known_sheet"
    )


def queue_headers(cells: DataFrame) -> DataFrame:
    """Row-0 cells of queue sheets: (path, sheet, col_idx, header)."""
    return (
        queue_cells(cells)
        .where(F.col("row_idx") == 0)
        .select("path", "sheet", "col_idx", F.col("value").alias("header"))
    )


def queue_sheets(cells: DataFrame) -> DataFrame:
    """One row per queue sheet: the columns of its fields and the outcome of its checks.

    ``account_col``, ``days_col``, ``date_col`` and ``associate_col`` are null
    where row 0 lacks the header; the leftmost column counts when a header
    repeats.  ``headers_ok`` says whether the layout's three headers are there,
    ``dates_ok`` whether every non-empty date cell parses.  Columns are
    summarised before their headers are matched, so one pass over the cells
    answers both.
    """
    layout = layout_columns("sheet")
    headers = {
        "account": layout["account_header"],
        "days": layout["days_header"],
        "date": layout["date_header"],
        "associate": F.lit(ASSOCIATE_HEADER),
    }
    unreadable = (F.col("row_idx") >= 1) & (F.col("value") != "") & parse_cell_date("value").isNull()
    columns = queue_cells(cells).groupBy(*SHEET_KEY, "col_idx").agg(
        *[F.max((F.col("row_idx") == 0) & (F.col("value") == h)).alias(f) for f, h in headers.items()],
        F.count_if(unreadable).alias("unreadable"),
    )
    sheets = columns.groupBy(*SHEET_KEY).agg(
        *[F.min(F.when(F.col(f), F.col("col_idx"))).alias(f"{f}_col") for f in headers],
        F.coalesce(F.sum(F.when(F.col("date"), F.col("unreadable"))), F.lit(0)).alias("bad_dates"),
    )
    found = [F.col(f"{f}_col").isNotNull() for f in ("account", "days", "date")]
    return sheets.select(
        *SHEET_KEY, *[f"{f}_col" for f in headers],
        (found[0] & found[1] & found[2]).alias("headers_ok"),
        (F.col("bad_dates") == 0).alias("dates_ok"),
    )


def _queue_rows(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Canonical rows of the given queue sheets."""
    places = {f: F.col(f"{f}_col") for f in ("account", "days", "date", "associate")}
    field = F.coalesce(*[F.when(F.col("col_idx") == place, F.lit(f)) for f, place in places.items()])
    body = queue_cells(cells).where(F.col("row_idx") >= 1).join(sheets, SHEET_KEY)
    rows = _pivot_fields(body.withColumn("header", field), {f: f for f in places}, [*SHEET_KEY, "row_idx"])
    return rows.select(
        *SHEET_KEY, "row_idx",
        account_text("account").alias("account_id"),
        cell_integer("days").alias("days_delinquent"),
        parse_cell_date("date").alias("snapshot_date"),
        "associate",
        F.col("sheet").alias("bucket"),
    )


def normalize_queue_sheet(cells: DataFrame) -> DataFrame:
    """Canonical queue rows of every queue sheet that passes its checks.

    A sheet lacking one of its layout's headers, or holding a non-empty date
    cell that parses in no format, gives no rows.  Rows without an account
    are kept; a sheet without an Associate column gives null associates.
    """
    return _queue_rows(cells, queue_sheets(cells).where("headers_ok and dates_ok"))


def union_sheets(cells: DataFrame) -> DataFrame:
    """All sheets' rows in one table, with null associates where a sheet has none.

    Every sheet is normalised to the same columns in one pass, which is
    already the union of the sheets.
    """
    return normalize_queue_sheet(cells)


def read_queues(cells: DataFrame) -> DataFrame:
    """Queue rows of every queue workbook none of whose sheets fails its checks.

    One failing sheet (missing header, blank sheet, unparseable date) removes
    the whole workbook.  A sheet with headers and no data adds nothing.
    """
    workbook = Window.partitionBy("path")
    sheets = queue_sheets(cells).withColumn(
        "workbook_ok", F.min(F.col("headers_ok") & F.col("dates_ok")).over(workbook)
    )
    return _queue_rows(cells, sheets.where("workbook_ok"))


def parse_snapshot_date(cells: DataFrame) -> DataFrame:
    """Date cells (row >= 1 under a 'Current Date' header) with their parsed date."""
    date_cols = queue_headers(cells).where(F.col("header") == DATE_HEADER).select("path", "sheet", "col_idx")
    values = queue_cells(cells).where(F.col("row_idx") >= 1).join(date_cols, ["path", "sheet", "col_idx"])
    parsed = parse_cell_date("value")
    return values.select(
        "path", "sheet", "row_idx", "value",
        parsed.alias("snapshot_date"),
        parsed.isNotNull().alias("valid"),
    )


def account_as_text(cells: DataFrame) -> DataFrame:
    """Non-empty account cells of both workbook kinds with the account read as text."""
    call_headers = call_log_headers(cells).where(F.col("header") == ACCOUNT_HEADER)
    call_cols = _first_column_per_header(call_headers.drop("header_row"), ["path", "sheet"]).join(
        call_headers.select("path", "sheet", "header_row").distinct(), ["path", "sheet"]
    )
    call_values = (
        call_log_cells(cells)
        .join(call_cols.drop("header"), ["path", "sheet", "col_idx"])
        .where(F.col("row_idx") > F.col("header_row"))
        .select("path", "sheet", "row_idx", "value")
    )
    queue_cols = queue_sheets(cells).select(*SHEET_KEY, F.col("account_col").alias("col_idx"))
    queue_values = (
        queue_cells(cells)
        .where(F.col("row_idx") >= 1)
        .join(queue_cols, [*SHEET_KEY, "col_idx"])
        .select("path", "sheet", "row_idx", "value")
    )
    values = call_values.unionByName(queue_values).where(F.col("value") != "")
    return values.withColumn("account_id", account_text("value"))


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
