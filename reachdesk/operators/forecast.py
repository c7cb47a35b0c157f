"""Expected call volumes, for planning staff a business week ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions import calls as C
from reachdesk.operators.cleaning import distinct_call_rows

#: Business days forecast ahead, and as many past ones forecast again for comparison.
WEEK = 5
#: A business day counts half as much as one this many business days later.
HALF_LIFE = 20
#: A day of the same weekday counts this many times as much as another.
SAME_WEEKDAY = 3
#: Weight of the latest day.  Weights are whole numbers, as sums of fractions depend on the order in which Spark adds them.
FULL_WEIGHT = 2**50


def _calendar(calls: DataFrame) -> DataFrame:
    """Business days and the weekdays that follow them, numbered backwards: 1 is the last business day.

    One row per calendar day, so its windows stay small.
    """
    days = calls.select(F.col("batch_date").alias("target_date")).distinct()
    known = days.withColumn("back", F.row_number().over(Window.orderBy(F.desc("target_date"))))
    # Any seven days in a row hold five weekdays.
    ahead = days.agg(F.max("target_date").alias("last")).select(F.explode(F.expr("sequence(last + 1, last + 7)")).alias("target_date"))
    coming = ahead.where(F.weekday("target_date") < 5)
    return known.union(coming.withColumn("back", 1 - F.row_number().over(Window.orderBy("target_date"))))


def _each(values, name: str) -> Column:
    return F.explode(F.array(*(F.lit(value) for value in values))).alias(name)


def call_volume_forecast(calls: DataFrame) -> DataFrame:
    """Calls expected per date, clock hour and team, beside those made on past dates.

    Covers the last five business days and the five weekdays after them.  The
    forecast is a weighted mean of the calls in the same hour on earlier business
    days; recent days and days of the same weekday weigh more.  All five past
    dates are forecast from the days before the first of them, as they would have
    been then.  Without earlier days the forecast is 0.

    Calls are counted once per date, hour and team; everything after that has a
    size that only the calendar sets.
    """
    counts = (
        distinct_call_rows(calls, ["call_ts", "agent"])
        .where("call_ts is not null")
        .groupBy(F.to_date("call_ts").alias("target_date"), F.hour("call_ts").alias("hour"), C.agent_team("agent").alias("team"))
        .agg(F.count("*").alias("calls"))
    )
    slots = _calendar(calls).select("*", _each(range(24), "hour")).select("*", _each(C.TEAMS, "team"))
    volumes = slots.join(counts, ["target_date", "hour", "team"], "left").withColumns(
        {"calls": F.coalesce("calls", F.lit(0)), "weekday": F.weekday("target_date")}
    )
    # ``since`` is the last day that a forecast may look at.
    history = volumes.select("*", _each((1, WEEK + 1), "since")).where("back >= since")
    weight = F.round(FULL_WEIGHT * F.pow(F.lit(0.5), (F.col("back") - F.col("since")) / HALF_LIFE)).cast("decimal(16,0)")
    by_weekday = history.groupBy("since", "hour", "team", F.col("weekday").alias("earlier_weekday")).agg(
        F.sum(weight * F.col("calls")).alias("weighted_calls"), F.sum(weight).alias("weight")
    )
    targets = volumes.where(F.col("back") <= WEEK).withColumn("since", F.when(F.col("back") > 0, WEEK + 1).otherwise(1))
    times = F.when(F.col("weekday") == F.col("earlier_weekday"), SAME_WEEKDAY).otherwise(1)
    weighted_calls, total = (F.sum(times * F.col(name)).cast("double") for name in ("weighted_calls", "weight"))
    expected = weighted_calls / total
    return (
        targets.join(by_weekday, ["since", "hour", "team"], "left")
        .groupBy("target_date", "hour", "team", "back", "calls")
        .agg(F.coalesce(expected, F.lit(0.0)).alias("forecast"))
        .select("target_date", "hour", "team", "forecast", F.when(F.col("back") > 0, F.col("calls")).alias("actual"))
    )
