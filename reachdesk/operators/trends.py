"""Views across business days: reach trend, bucket roll rates, delinquency profile.

Windows run only over already aggregated rows (one per bucket and day, or
one per day), never over row-level data, so no window partition grows with
the number of accounts or calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions import calls as C
from reachdesk.functions.text import non_empty
from reachdesk.operators.cleaning import clean_queue, drop_null_accounts

EXITED = "exited"
ENTERED = "entered"


def bucket_trend(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Reach and promise rates per bucket and business day, with the change in
    reach rate from the bucket's previous business day."""
    accounts = drop_null_accounts(queue).select("batch_date", "sheet", "account_id").distinct()
    reached = (
        calls.where(non_empty("account_id"))
        .groupBy("batch_date", "account_id")
        .agg(F.max(C.is_promise("result_code").cast("int")).alias("promised"))
    )
    per_day = (
        accounts.join(reached, ["batch_date", "account_id"], "left")
        .groupBy(F.col("sheet").alias("bucket"), "batch_date")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count("promised").alias("reached"),
            F.count_if(F.col("promised") == 1).alias("promised"),
        )
        .withColumns(
            {
                "reach_rate": F.col("reached") / F.col("accounts"),
                "promise_rate": F.col("promised") / F.col("accounts"),
            }
        )
    )
    by_bucket = Window.partitionBy("bucket").orderBy("batch_date")
    return per_day.withColumn("prev_reach_rate", F.lag("reach_rate").over(by_bucket)).withColumn(
        "reach_change", F.col("reach_rate") - F.col("prev_reach_rate")
    ).select(
        "bucket", "batch_date", "accounts", "reached", "promised",
        "reach_rate", "promise_rate", "prev_reach_rate", "reach_change",
    )


def next_business_day(queue: DataFrame) -> DataFrame:
    """(batch_date, next_date) for every day present in the queue, next_date null on the last.

    One row per calendar day, so the single window partition stays small.
    """
    days = queue.select("batch_date").distinct()
    return days.withColumn("next_date", F.lead("batch_date").over(Window.orderBy("batch_date")))


def bucket_roll_rates(queue: DataFrame) -> DataFrame:
    """How accounts move between buckets from one business day to the next.

    An account in bucket b on day d counts under (b, c) for every bucket c it
    has on the next day, under (b, 'exited') when it has none, and accounts
    new on the next day count under ('entered', c).
    """
    holdings = drop_null_accounts(queue).select("batch_date", "account_id", "sheet").distinct()
    steps = next_business_day(queue).where(F.col("next_date").isNotNull())
    # The calendar has one row per business day, so it is broadcast; accounts are not shuffled by day.
    before = holdings.join(F.broadcast(steps), "batch_date").select(
        F.col("batch_date").alias("from_date"),
        F.col("next_date").alias("to_date"),
        "account_id",
        F.col("sheet").alias("from_bucket"),
    )
    arrivals = steps.select(F.col("batch_date").alias("from_date"), F.col("next_date").alias("batch_date"))
    after = holdings.join(F.broadcast(arrivals), "batch_date").select(
        "from_date",
        F.col("batch_date").alias("to_date"),
        "account_id",
        F.col("sheet").alias("to_bucket"),
    )
    moves = before.join(after, ["from_date", "to_date", "account_id"], "full")
    return (
        moves.select(
            "from_date", "to_date", "account_id",
            F.coalesce("from_bucket", F.lit(ENTERED)).alias("from_bucket"),
            F.coalesce("to_bucket", F.lit(EXITED)).alias("to_bucket"),
        )
        .groupBy("from_date", "to_date", "from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def days_delinquent_profile(queue: DataFrame) -> DataFrame:
    """Queue size and spread of days delinquent per business day and bucket."""
    days = F.col("days_delinquent")
    rows = clean_queue(queue, ["batch_date", "sheet", "account_id", "days_delinquent"])
    return rows.groupBy("batch_date", F.col("sheet").alias("bucket")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("account_id").alias("accounts"),
        F.count_if(days.isNull()).alias("null_days"),
        F.count_if(days < 0).alias("negative_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        F.avg(days).alias("avg_days"),
    )
