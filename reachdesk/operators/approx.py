"""Approximate views for dashboards over many days.

* Reach: distinct queued, reached and promised accounts per business day,
  bucket and snapshot date, from mergeable HLL sketches.  The per-group
  sketches can be kept and unioned for any range of days without touching
  row data again (``hll_union_agg``); this view returns their estimates.
  With ``lg_config_k = 14`` the relative standard error is about 0.8%, and
  small groups are counted exactly by the sketch's list mode.
* Days-delinquent quantiles: ``percentile_approx`` with accuracy 10000, a
  rank error of at most 0.01% of the group size.
* Agent heavy hitters: the agents handling at least a given share of a
  day's calls.  Per-agent counts are combined map-side, and the number of
  agents per day is bounded by the staff size, so the exact count costs
  less than a sketch; it trivially meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions import calls as C
from reachdesk.functions.text import blank_if_null, non_empty
from reachdesk.operators.cleaning import clean_queue, distinct_call_rows

HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10000
# Agents at or above this share of a day's calls are reported.
HEAVY_HITTER_SHARE = 0.015


def daily_sketches(queue: DataFrame, calls: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """HLL sketches of queued, reached and promised accounts per day, bucket and date.

    Repeated rows do not change distinct counts, so the queue needs no
    de-duplication; calls are reduced to one row per day and account first.
    """
    queued = queue.where(non_empty("account_id") & F.col("snapshot_date").isNotNull()).select(
        "batch_date", "sheet", "snapshot_date", "account_id"
    )
    reached = (
        calls.where(non_empty("account_id"))
        .groupBy("batch_date", "account_id")
        .agg(F.max(C.is_promise("result_code")).alias("promised"))
    )
    joined = queued.join(reached, ["batch_date", "account_id"], "left")
    return joined.groupBy(
        F.col("batch_date").alias("Batch_Date"), F.col("sheet").alias("Bucket"), F.col("snapshot_date").alias("Date")
    ).agg(
        F.hll_sketch_agg("account_id", lg_config_k).alias("queued_sketch"),
        F.hll_sketch_agg(F.when(F.col("promised").isNotNull(), F.col("account_id")), lg_config_k).alias(
            "reached_sketch"
        ),
        F.hll_sketch_agg(F.when(F.col("promised"), F.col("account_id")), lg_config_k).alias("promised_sketch"),
    )


def approx_bucket_reach(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Estimated distinct queued, reached and promised accounts per day, bucket and date."""
    return daily_sketches(queue, calls).select(
        "Batch_Date", "Bucket", "Date",
        F.hll_sketch_estimate("queued_sketch").cast("double").alias("approx_accounts"),
        F.hll_sketch_estimate("reached_sketch").cast("double").alias("approx_reached"),
        F.hll_sketch_estimate("promised_sketch").cast("double").alias("approx_promised"),
    )


def approx_days_delinquent_quantiles(queue: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days delinquent per day and bucket."""
    days = F.col("days_delinquent")
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (
        clean_queue(queue, ["batch_date", "sheet", "days_delinquent"])
        .where(days.isNotNull())
        .groupBy("batch_date", F.col("sheet").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("batch_date", "bucket", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_agent_heavy_hitters(calls: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Agents handling at least ``min_share`` of a business day's calls."""
    per_agent = (
        distinct_call_rows(calls, ["batch_date", "agent"])
        .withColumn("agent", blank_if_null("agent"))
        .groupBy("batch_date", "agent")
        .agg(F.count(F.lit(1)).alias("approx_calls"))
    )
    day_total = F.sum("approx_calls").over(Window.partitionBy("batch_date"))
    return (
        per_agent.withColumn("share", F.col("approx_calls") / day_total)
        .where(F.col("share") >= min_share)
        .select("batch_date", "agent", "approx_calls", "share")
    )


def weekly_bucket_reach(queue: DataFrame, calls: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Distinct queued, reached and promised accounts per week and bucket.

    The daily sketches are unioned (``hll_union_agg``), so an account queued
    on several days of a week counts once, and no row data is read again
    beyond the daily sketches.  Like the daily view, it leaves out queue rows
    without a snapshot date.  week_start is the Monday of the week.
    """
    daily = daily_sketches(queue, calls, lg_config_k).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col("Batch_Date")))
    )
    weekly = daily.groupBy("week_start", "Bucket").agg(
        F.hll_union_agg("queued_sketch").alias("queued"),
        F.hll_union_agg("reached_sketch").alias("reached"),
        F.hll_union_agg("promised_sketch").alias("promised"),
        F.count_distinct("Batch_Date").alias("days"),
    )
    accounts = F.hll_sketch_estimate("queued")
    return weekly.select(
        "week_start", F.col("Bucket").alias("bucket"), "days",
        accounts.alias("approx_accounts"),
        F.hll_sketch_estimate("reached").alias("approx_reached"),
        F.hll_sketch_estimate("promised").alias("approx_promised"),
        F.try_divide(F.hll_sketch_estimate("reached").cast("double"), accounts.cast("double")).alias("reach_rate"),
    )
