"""Small daily summaries that answer questions about any range of days.

Each business day and bucket leaves one row with a theta sketch of its accounts
and a KLL sketch of its days delinquent.  Sketches merge, so a range of days is
answered from these rows alone, without reading old queues again.  A sketch has
a fixed largest size, whatever the number of accounts.

* Theta sketches support intersection and difference besides union.  With 2^14
  entries an estimate is off by about 0.8 % of the accounts compared (standard
  error).  Smaller sets are counted exactly, and disjoint sets share exactly 0.
* KLL sketches with k = 1600 keep a quantile's rank within about 0.2 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions.text import non_empty
from reachdesk.operators.cleaning import distinct_queue_rows

THETA_LG_ENTRIES = 14
KLL_K = 1600
ROLLING_DAYS = (5, 20)
QUANTILES = {"p50": 0.5, "p90": 0.9}


def daily_bucket_summaries(queue: DataFrame) -> DataFrame:
    """The summaries to store: ``batch_date``, ``bucket``, ``accounts``, ``n`` and ``days_delinquent``.

    ``n`` counts the rows behind the KLL sketch.  Days whose rows carry no
    account are kept, with empty sketches, as they are business days too.
    """
    listed = non_empty("account_id")
    account = F.when(listed, F.col("account_id"))
    overdue = F.when(listed, F.col("days_delinquent")).cast("long")
    rows = distinct_queue_rows(queue, ["batch_date", "account_id", "days_delinquent"])
    return rows.groupBy("batch_date", F.col("sheet").alias("bucket")).agg(
        F.count(account).alias("account_rows"),
        F.theta_sketch_agg(account, THETA_LG_ENTRIES).alias("accounts"),
        F.count(overdue).alias("n"),
        F.kll_sketch_agg_bigint(overdue, KLL_K).alias("days_delinquent"),
    )


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def account_flows(before: Column, after: Column) -> list[Column]:
    """Estimated accounts kept, lost and won between two theta sketches; null stands for no accounts."""
    return [
        F.when(before.isNull() | after.isNull(), 0.0).otherwise(_estimate(F.theta_intersection(before, after))).alias("kept"),
        F.when(after.isNull(), _estimate(before)).otherwise(_estimate(F.theta_difference(before, after))).alias("lost"),
        F.when(before.isNull(), _estimate(after)).otherwise(_estimate(F.theta_difference(after, before))).alias("won"),
    ]


def weekly_account_flows(summaries: DataFrame) -> DataFrame:
    """Accounts that each bucket kept, lost and won between any two weeks; a null bucket takes all together.

    Weeks are named by their Monday.
    """
    weekly = (
        summaries.where("account_rows > 0")
        .groupBy("bucket", F.to_date(F.date_trunc("week", "batch_date")).alias("week"))
        .agg(F.theta_union_agg("accounts", THETA_LG_ENTRIES).alias("accounts"))
    )
    whole = weekly.groupBy("week").agg(F.theta_union_agg("accounts", THETA_LG_ENTRIES).alias("accounts"))
    # The calendar bounds the number of weeks.
    weeks = sorted(row["week"] for row in whole.select("week").collect())
    both = weekly.union(whole.select(F.lit(None).cast("string").alias("bucket"), "week", "accounts"))
    # Every week meets each other one as the earlier or the later of the two.
    pairs = both.withColumn("other", F.explode(F.lit(weeks) if weeks else F.array().cast("array<date>"))).where("other != week")
    return (
        pairs.groupBy("bucket", F.least("week", "other").alias("from_week"), F.greatest("week", "other").alias("to_week"))
        .agg(
            F.first(F.when(F.col("week") < F.col("other"), F.col("accounts")), ignorenulls=True).alias("before"),
            F.first(F.when(F.col("week") > F.col("other"), F.col("accounts")), ignorenulls=True).alias("after"),
        )
        .select("bucket", "from_week", "to_week", *account_flows(F.col("before"), F.col("after")))
    )


def rolling_days_delinquent_quantiles(summaries: DataFrame, lengths: tuple[int, ...] = ROLLING_DAYS) -> DataFrame:
    """Median and 90th percentile of days delinquent per bucket over the last business days.

    Each day's summary goes to the ranges that it belongs to, and a range merges
    what it gets.
    """
    in_order = Window.orderBy("batch_date")  # one row per business day
    calendar = summaries.select("batch_date").distinct().withColumn("day", F.row_number().over(in_order))
    ends = calendar.select(F.col("day").alias("end"), F.col("batch_date").alias("end_date"))
    ranges = (
        summaries.where("n > 0")
        .join(F.broadcast(calendar), "batch_date")
        .withColumn("days", F.explode(F.lit(list(lengths))))
        .withColumn("end", F.explode(F.sequence("day", F.col("day") + F.col("days") - 1)))
        .where("end >= days")
    )
    merged = (
        ranges.join(F.broadcast(ends), "end")
        .groupBy("bucket", "end_date", "days")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("days_delinquent", KLL_K).alias("sketch"))
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int").alias(name) for name, share in QUANTILES.items()
    )
    return merged.select("bucket", "end_date", "days", "n", *quantiles)
