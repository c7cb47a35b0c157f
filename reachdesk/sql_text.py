"""Access to the DuckDB check queries kept beside the operators.

Some operators carry a plain-SQL statement of what they compute, written
row by row in the most direct form (``{name}.sql`` beside the operator's
module).  Tests run it in DuckDB over the same tables and compare it with
the Spark plan, which is shaped quite differently for scale.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["reachdesk.operators", "reachdesk.sources", "reachdesk.plans", "reachdesk.streaming"]

# Reports that keep a subset of the bucket report's columns.
_BUCKET_SUBSETS = {
    "queue_size": ["Queue_total"],
    "contact_counts": ["Total_RPC", "Unique_RPC"],
    "promise_counts": ["Total_PTP", "Unique_PTP"],
    "direction_counts": ["Outbound_RPC", "Outbound_PTP", "Inbound_RPC", "Inbound_PTP"],
    "team_counts": [
        f"{team}_{part}"
        for team in ("HD", "GC", "CR")
        for part in ("RPC", "PTP", "OB_RPC", "OB_PTP", "IB_RPC", "IB_PTP")
    ],
    "penetration_rates": ["Queue_total", "Unique_RPC", "Unique_PTP", "U_RPC_Q", "U_PTP_Q"],
}


def load_sql(package: str, name: str) -> str:
    """Text of ``{name}.sql`` in the given package folder."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def operator_sql(name: str) -> str:
    return load_sql("reachdesk.operators", name)


def _long_form(report: str, sql: str, keys: list[str], person: str | None) -> str:
    person_col = person if person else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{report}' AS report, Batch_Date, Bucket, {person_col} AS Person, Date, measure, value\n"
        f"FROM (UNPIVOT (SELECT {', '.join(keys)}, COLUMNS(* EXCLUDE ({', '.join(keys)}))::DOUBLE\n"
        f"              FROM ({sql}) AS r)\n"
        f"      ON COLUMNS(* EXCLUDE ({', '.join(keys)})) INTO NAME measure VALUE value)"
    )


def _daily_reports_sql() -> str:
    parts = [
        _long_form("bucket", operator_sql("bucket_summary"), ["Batch_Date", "Bucket", "Date"], None),
        _long_form(
            "associate", operator_sql("associate_summary"),
            ["Batch_Date", "Bucket", "Associate", "Date"], "Associate",
        ),
        _long_form("agent", operator_sql("agent_summary"), ["Batch_Date", "Bucket", "Agent", "Date"], "Agent"),
    ]
    return "-- The three reports in long form.\n" + "\nUNION ALL\n".join(parts)


_FILE_NAME = "regexp_extract(path, '[^/]*$')"


def _accepted_paths(prefix: str) -> str:
    return (
        f"SELECT path FROM landing_files WHERE starts_with({_FILE_NAME}, '{prefix}') "
        f"AND lower(regexp_extract({_FILE_NAME}, '\\.([^.]*)$', 1)) IN ('xlsx', 'xlsm')"
    )


def _file_day(prefix: str) -> str:
    start = len(prefix) + 1
    return f"CAST(try_strptime(substring({_FILE_NAME}, {start}, 8), '%Y%m%d') AS DATE)"


def _ingest_calls_sql() -> str:
    return (
        "-- Call rows of accepted call-log workbooks with the business day from the file name.\n"
        f"SELECT path, row_idx, {_file_day('contacts_')} AS batch_date, account_id, call_ts, agent, "
        "action_code, result_code\n"
        f"FROM (\n{load_sql('reachdesk.sources', 'read_call_log')}\n) AS rc\n"
        f"WHERE path IN ({_accepted_paths('contacts_')})"
    )


def _ingest_queues_sql() -> str:
    return (
        "-- Queue rows of accepted queue workbooks with the business day from the file name.\n"
        f"SELECT path, sheet, sheet_idx, row_idx, {_file_day('queues_')} AS batch_date, account_id, "
        "days_delinquent, snapshot_date, associate, bucket\n"
        f"FROM (\n{load_sql('reachdesk.sources', 'read_queues')}\n) AS rq\n"
        f"WHERE path IN ({_accepted_paths('queues_')})"
    )


def _workbook_reports_sql() -> str:
    report = operator_sql("bucket_summary")
    report = report.replace("FROM queue_snapshot", "FROM ingested_queue").replace("FROM call_log", "FROM ingested_calls")
    return (
        "-- The bucket report over the rows of accepted workbooks.\n"
        "WITH ingested_queue AS (\n"
        "  SELECT path AS source_file, bucket AS sheet, sheet_idx, row_idx AS row_pos, batch_date, account_id,\n"
        f"         days_delinquent, snapshot_date, associate FROM (\n{_ingest_queues_sql()}\n)),\n"
        "ingested_calls AS (\n"
        "  SELECT path AS source_file, row_idx AS row_pos, batch_date, account_id, call_ts, agent, action_code,\n"
        f"         result_code FROM (\n{_ingest_calls_sql()}\n))\n"
        f"SELECT * FROM (\n{report}\n) AS report"
    )


def _quality_findings_sql() -> str:
    def part(finding, severity, path, sheet, day, subject, source, where="TRUE"):
        return (
            f"SELECT '{finding}' AS finding, '{severity}' AS severity, {path} AS path, {sheet} AS sheet, "
            f"{day} AS batch_date, {subject} AS subject FROM (\n{source}\n) AS f WHERE {where}"
        )

    null_s, null_d = "CAST(NULL AS VARCHAR)", "CAST(NULL AS DATE)"
    parts = [
        part("missing_column", "error", "path", "sheet", null_d, "missing_column", operator_sql("missing_columns")),
        part("bad_date", "error", "path", "sheet", null_d, "value",
             load_sql("reachdesk.sources", "parse_snapshot_date"), "NOT valid"),
        part("refused_format", "error", "path", null_s, null_d, "extension",
             load_sql("reachdesk.sources", "select_workbooks"), "extension IN ('xls', 'xlsb')"),
        part("unknown_sheet", "warning", "path", "sheet", null_d, null_s, operator_sql("unknown_sheets")),
        part("empty_sheet", "warning", "path", "sheet", null_d, null_s, operator_sql("empty_sheets")),
        part("duplicate_account", "warning", null_s, null_s, "batch_date", "account_id",
             operator_sql("duplicate_accounts")),
        part("no_roster_overlap", "error", null_s, null_s, "batch_date", null_s,
             operator_sql("roster_overlap"), "NOT overlap"),
    ]
    return "-- All findings of a run in one table.\n" + "\nUNION\n".join(parts)


def _resend_impact_sql() -> str:
    punctual = "(SELECT * FROM call_log WHERE CAST(loaded_at AS DATE) <= batch_date)"
    after = _daily_reports_sql()
    before = after.replace("FROM call_log", f"FROM {punctual} AS punctual")
    return (
        "-- The three reports without and with resent calls, compared value by value.\n"
        f"WITH old_values AS (\n{before}\n),\nnew_values AS (\n{after}\n),\n"
        "compared AS (\n"
        "  SELECT n.Batch_Date, n.value AS new, o.value AS old, o.report IS NULL AS added\n"
        "  FROM new_values n LEFT JOIN old_values o ON o.report = n.report AND o.Batch_Date = n.Batch_Date\n"
        "    AND o.Bucket = n.Bucket AND o.Person IS NOT DISTINCT FROM n.Person AND o.Date = n.Date AND o.measure = n.measure\n"
        "),\n"
        "days AS (SELECT batch_date FROM queue_snapshot UNION SELECT batch_date FROM call_log)\n"
        "SELECT batch_date,\n"
        "  (SELECT count(DISTINCT (source_file, row_pos)) FROM call_log c\n"
        "   WHERE c.batch_date = d.batch_date AND CAST(loaded_at AS DATE) > c.batch_date) AS resent_calls,\n"
        "  (SELECT count(*) FROM compared v WHERE v.Batch_Date = d.batch_date) AS report_values,\n"
        "  (SELECT count(*) FROM compared v WHERE v.Batch_Date = d.batch_date AND NOT added\n"
        "   AND new IS DISTINCT FROM old) AS changed_values,\n"
        "  (SELECT count(*) FROM compared v WHERE v.Batch_Date = d.batch_date AND added) AS added_values\n"
        "FROM days d"
    )


_COMPOSED = {
    "resend_impact": _resend_impact_sql,
    "quality_findings": _quality_findings_sql,
    "order_report": lambda: "-- The bucket report in key order.\nSELECT * FROM (\n"
    + operator_sql("bucket_summary")
    + "\n) AS report ORDER BY Batch_Date, Bucket, Date",
    "ingest_call_log_workbooks": _ingest_calls_sql,
    "ingest_queue_workbooks": _ingest_queues_sql,
    "workbook_daily_reports": _workbook_reports_sql,
    "daily_reports": _daily_reports_sql,
    "write_report": lambda: operator_sql("bucket_summary"),
    "write_scrubbed": lambda: operator_sql("scrub_dataset"),
    "incremental_daily_reports": _daily_reports_sql,
    "streaming_bucket_summary": lambda: operator_sql("bucket_summary"),
    "streaming_agent_summary": lambda: operator_sql("agent_summary"),
    "streaming_call_ingest": lambda: "-- Classified calls, each source row once.\nSELECT DISTINCT * FROM (\n"
    + operator_sql("classify_calls")
    + ") AS calls",
}


def check_sql(name: str) -> str | None:
    """The check query for an operator or job name, or None when it has none."""
    if name in _COMPOSED:
        return _COMPOSED[name]()
    if name in _BUCKET_SUBSETS:
        cols = ", ".join(["Batch_Date", "Bucket", "Date"] + _BUCKET_SUBSETS[name])
        return f"SELECT {cols} FROM (\n{operator_sql('bucket_summary')}\n) AS report"
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None


def check_sql_names() -> list[str]:
    """Every name that has a check query."""
    names = set(_BUCKET_SUBSETS) | set(_COMPOSED)
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.add(entry.name[: -len(".sql")])
    return sorted(names)
