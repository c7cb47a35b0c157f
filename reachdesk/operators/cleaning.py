"""Row-level cleaning of the queue and call tables.

Exports can arrive more than once, so the same source row may appear twice.
Copies share their source key and are identical, so keeping one copy per
key is a ``distinct`` over the key and the columns a job needs.  Projecting
first lets Catalyst prune the scan, and a ``distinct`` runs as a hash
aggregation (a ``dropDuplicates`` on a key would keep the other columns
with ``first``, which Spark plans as a sort-based aggregation).  The key is
high-cardinality (file, sheet, row), so the shuffle is even whatever the
accounts or staff look like.

Hardly any row is a copy, so looking for copies before the shuffle would hold
a whole split of the table in memory and save nothing.  Rows are therefore
dealt out first and compared afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from reachdesk.functions.text import blank_if_null, empty_as_null, non_empty

QUEUE_ROW_KEY = ["source_file", "sheet", "row_pos"]
CALL_ROW_KEY = ["source_file", "row_pos"]
# Copies of a queue row share these too, and few rows of a day's queues have the same account.
ACCOUNT_DAY = ["batch_date", "account_id"]
CALL_TEXT_COLUMNS = ["account_id", "agent", "action_code", "result_code"]


def fill_blank_text(calls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls in the call log's text columns with '' (white space kept)."""
    columns = CALL_TEXT_COLUMNS if columns is None else columns
    return calls.withColumns({c: blank_if_null(c) for c in columns})


def drop_null_accounts(queue: DataFrame) -> DataFrame:
    """Queue rows that carry an account number (neither null nor empty)."""
    return queue.where(non_empty("account_id"))


def deal_out(df: DataFrame, *columns: str) -> DataFrame:
    """Shuffle rows by ``columns`` into twice as many partitions as the session sets.

    Adaptive execution merges partitions by their compressed size, but
    aggregates and sorts hold rows at many times that size.  It leaves
    partitions alone whose number is given.  Several such steps follow in one
    task, so its share of the rows is half the usual one.
    """
    return df.repartition(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def _distinct_rows(
    df: DataFrame, key: list[str], columns: list[str] | None, together: list[str] | None = None
) -> DataFrame:
    if columns is not None:
        df = df.select(*dict.fromkeys(key + list(columns)))
    return deal_out(df, *(together or key)).distinct()


def distinct_queue_rows(
    queue: DataFrame, columns: list[str] | None = None, together: list[str] | None = None
) -> DataFrame:
    """One copy of each queue source row (file, sheet, row position).

    With ``columns`` only those columns (and the key) are kept.  Rows that agree
    in ``together`` end up in one partition, which spares later steps on these
    columns a shuffle.
    """
    return _distinct_rows(queue, QUEUE_ROW_KEY, columns, together)


def distinct_call_rows(
    calls: DataFrame, columns: list[str] | None = None, together: list[str] | None = None
) -> DataFrame:
    """One copy of each call source row (file, row position).

    ``columns`` and ``together`` work as for queue rows.
    """
    return _distinct_rows(calls, CALL_ROW_KEY, columns, together)


def clean_queue(
    queue: DataFrame, columns: list[str] | None = None, together: list[str] | None = None
) -> DataFrame:
    """Queue rows with an account, each source row once, empty associate as null."""
    rows = distinct_queue_rows(drop_null_accounts(queue), columns, together)
    if "associate" in rows.columns:
        rows = rows.withColumn("associate", empty_as_null("associate"))
    return rows


def matchable_calls(
    calls: DataFrame, columns: list[str] | None = None, together: list[str] | None = None
) -> DataFrame:
    """Calls whose account can meet a queue row: non-empty account, each source row once.

    Queue rows never carry an empty account, so blank calls match nothing;
    filtering them before the shuffle keeps them off a single hot key.
    """
    return distinct_call_rows(calls.where(non_empty("account_id")), columns, together)


def roster(queue: DataFrame) -> DataFrame:
    """Distinct (batch_date, associate) of queue rows with an account.

    Bucket and snapshot date do not matter, and names are exact text.
    """
    return (
        queue.where(non_empty("account_id") & non_empty("associate"))
        .select("batch_date", "associate")
        .distinct()
    )


