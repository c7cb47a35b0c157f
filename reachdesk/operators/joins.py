"""Row-level joins of queue rows and classified calls.

Calls meet queue rows on equal business day and equal account text.  The
full outer join keeps queue rows nobody called and calls to accounts that
are not queued.

Every row is shuffled once: both sides are dealt out by business day and account,
which brings copies of a row together as well as the rows that match.  A busy
account (a house account, say) is spread over its business days.  Rows without an
account or business day match nothing, so they are kept out of the join and never
meet in one task.  The full outer join of the others is written as

    calls LEFT JOIN queue            -- matched pairs and call-only rows
    UNION ALL
    queue LEFT ANTI JOIN call keys   -- queue rows nobody called

because a full outer join would hold all calls of an account and day in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachdesk.functions.text import non_empty
from reachdesk.operators.classify import classify_calls
from reachdesk.operators.cleaning import ACCOUNT_DAY, clean_queue, distinct_call_rows, roster

JOINED_COLUMNS = [
    "batch_date", "queue_file", "queue_sheet", "queue_row_pos", "call_file", "call_row_pos",
    "account_id", "days_delinquent", "snapshot_date", "associate", "bucket",
    "call_account_id", "agent", "direction", "result_prefix", "is_gc", "is_cr", "is_hd",
]
FLAG_COLUMNS = ["is_gc", "is_cr", "is_hd"]


def _queue_side(queue: DataFrame) -> DataFrame:
    needed = ["batch_date", "account_id", "days_delinquent", "snapshot_date", "associate"]
    return clean_queue(queue, needed, together=ACCOUNT_DAY).select(
        "batch_date",
        F.col("source_file").alias("queue_file"),
        F.col("sheet").alias("queue_sheet"),
        F.col("row_pos").alias("queue_row_pos"),
        "account_id", "days_delinquent", "snapshot_date", "associate",
        F.col("sheet").alias("bucket"),
    )


def _call_side(calls: DataFrame, together: list[str] | None = None) -> DataFrame:
    needed = ["batch_date", "account_id", "agent", "action_code", "result_code"]
    rows = distinct_call_rows(calls, needed, together).withColumn("match_account", F.col("account_id"))
    return classify_calls(rows).select(
        "batch_date", "match_account",
        F.col("source_file").alias("call_file"),
        F.col("row_pos").alias("call_row_pos"),
        F.col("account_id").alias("call_account_id"),
        "agent", "direction", "result_prefix", *FLAG_COLUMNS,
    )


def join_queue_calls(queue: DataFrame, calls: DataFrame, fill: bool = True) -> DataFrame:
    """Full outer join of the day's queue rows and classified calls on account text.

    With ``fill`` (the default) the team flags of queue rows nobody called
    are false rather than null.
    """
    matchable = F.col("batch_date").isNotNull() & non_empty("account_id")
    q = _queue_side(queue.where(matchable))
    c = _call_side(calls.where(matchable), together=ACCOUNT_DAY)
    matched_or_call_only = c.join(
        q,
        (c.batch_date == q.batch_date) & (c.match_account == q.account_id),
        "left",
    ).select(c.batch_date, *[col for col in JOINED_COLUMNS if col != "batch_date"])
    call_keys = c.select("batch_date", F.col("match_account").alias("account_id")).distinct()
    uncalled = q.join(call_keys, ["batch_date", "account_id"], "left_anti")
    queue_only = uncalled.unionByName(_queue_side(queue.where("batch_date is null"))).select(
        "batch_date", "queue_file", "queue_sheet", "queue_row_pos",
        F.lit(None).cast("string").alias("call_file"),
        F.lit(None).cast("bigint").alias("call_row_pos"),
        "account_id", "days_delinquent", "snapshot_date", "associate", "bucket",
        F.lit(None).cast("string").alias("call_account_id"),
        F.lit(None).cast("string").alias("agent"),
        F.lit(None).cast("string").alias("direction"),
        F.lit(None).cast("string").alias("result_prefix"),
        *[F.lit(None).cast("boolean").alias(f) for f in FLAG_COLUMNS],
    )
    unmatchable = _call_side(calls.where(~matchable)).drop("match_account")
    joined = matched_or_call_only.unionByName(queue_only).unionByName(unmatchable, allowMissingColumns=True)
    return fill_flags(joined) if fill else joined


def fill_flags(joined: DataFrame, columns: list[str] | None = None, default: bool = False) -> DataFrame:
    """Set missing team flags (rows without a call) to ``default``."""
    return joined.na.fill(default, subset=columns or FLAG_COLUMNS)


def associate_roster(queue: DataFrame) -> DataFrame:
    """Distinct assigned associates per business day (exact text)."""
    return roster(queue)


def roster_calls(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Joined rows whose calling agent is an associate of the same business day.

    The roster holds one row per day and associate, so it is small; the
    semi join lets adaptive execution broadcast it when its measured size
    allows, and split a hot agent's partition otherwise.
    """
    names = roster(queue).withColumnRenamed("associate", "agent")
    return (
        join_queue_calls(queue, calls)
        .join(names, ["batch_date", "agent"], "left_semi")
        .select(*JOINED_COLUMNS)
    )
