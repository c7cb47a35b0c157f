"""How the desks call: too frequent calls, calls in progress at once, and which calls win promises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions import calls as C
from reachdesk.functions.text import non_empty
from reachdesk.operators.cleaning import CALL_ROW_KEY, distinct_call_rows, drop_null_accounts, matchable_calls

#: More outbound calls to an account than this, within so many consecutive days, are a breach.
CALL_LIMIT, LIMIT_DAYS = 7, 7


def call_frequency_breaches(calls: DataFrame, limit: int = CALL_LIMIT, days: int = LIMIT_DAYS) -> DataFrame:
    """Accounts called outbound more than ``limit`` times within ``days`` consecutive calendar days.

    A call counts on the date it was made, whenever it was logged.  Calls are
    counted per account and date first, so the window over an account's dates
    stays small for the busiest account.
    """
    outbound = matchable_calls(calls, ["account_id", "call_ts", "action_code"]).where(
        F.col("call_ts").isNotNull() & (C.call_direction("action_code") == C.OUTBOUND)
    )
    daily = outbound.groupBy("account_id", F.to_date("call_ts").alias("call_date")).agg(
        F.count("*").alias("calls_on_date")
    )
    recent = Window.partitionBy("account_id").orderBy(F.unix_date("call_date")).rangeBetween(1 - days, 0)
    return daily.withColumn(f"calls_in_{days}_days", F.sum("calls_on_date").over(recent)).where(
        F.col(f"calls_in_{days}_days") > limit
    )


def _minute(time: Column) -> Column:
    """Minutes since 1970 of a time as written, whatever the session's time zone."""
    return F.unix_date(F.to_date(time)).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)


def concurrent_call_peaks(calls: DataFrame) -> DataFrame:
    """Per clock hour, the calls in progress and the most at one moment.

    Starts add one and ends take one away.  These changes are summed per moment,
    then swept in order within each minute, each hour and finally over the
    hours.  Every level hands on only its net change and its highest running
    sum, so no window runs over calls: the last has a row per clock hour.
    """
    begin, end = F.col("call_ts"), F.expr("call_ts + make_dt_interval(0, 0, 0, duration_s)")
    # An end on a full minute belongs to the minute before it, so it frees its line in time.
    before_end = F.expr("call_ts + make_dt_interval(0, 0, 0, duration_s - 0.000001)")
    changes = F.array(
        F.struct(_minute(begin).alias("minute"), begin.alias("moment"), F.lit(1).alias("change")),
        F.struct(_minute(before_end).alias("minute"), end.alias("moment"), F.lit(-1).alias("change")),
    )
    moments = (
        distinct_call_rows(calls, ["call_ts", "duration_s"])
        .where("call_ts is not null and duration_s > 0")
        .select(F.inline(changes))
        .groupBy("minute", "moment")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
    )
    minutes = _swept(moments.withColumn("peak", F.greatest("change", F.lit(0))), "minute", "moment")
    hours = _swept(minutes.withColumn("hour", F.floor(F.col("minute") / 60)), "hour", "minute")
    in_order = Window.orderBy("hour")
    open_after = F.sum("change").over(in_order)
    lines = hours.select(
        "hour",
        "begun",
        "peak",
        (open_after - F.col("change")).alias("open_before"),
        open_after.alias("open_after"),
        F.lead("hour").over(in_order).alias("next_hour"),
    )
    # Hours in which no call begins or ends have as many calls in progress as the hour before left.
    quiet = lines.where("open_after > 0 and next_hour > hour + 1").select(
        F.explode(F.expr("sequence(hour + 1, next_hour - 1)")).alias("hour"),
        F.col("open_after").alias("calls"),
        F.col("open_after").alias("peak_calls"),
    )
    busy = lines.select(
        "hour", (F.col("open_before") + F.col("begun")).alias("calls"), (F.col("open_before") + F.col("peak")).alias("peak_calls")
    )
    start = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(cast(hour div 24 as int), cast(hour % 24 as int))")
    return busy.where("calls > 0").union(quiet).select(start.alias("hour_start"), "calls", "peak_calls")


def _swept(steps: DataFrame, span: str, order: str) -> DataFrame:
    """Per ``span``: net change, calls begun, and the highest running sum reached in any of its steps."""
    own = Window.partitionBy(span).orderBy(order)
    reached = F.sum("change").over(own) - F.col("change") + F.col("peak")
    return (
        steps.withColumn("reached", reached)
        .groupBy(span)
        .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"), F.greatest(F.max("reached"), F.lit(0)).alias("peak"))
    )


def _micros(name: str) -> Column:
    """Microseconds since 1970 of a time as written, whatever the session's time zone."""
    second = F.expr(f"cast(extract(second from {name}) * 1000000 as bigint)")
    return _minute(F.col(name)) * 60_000_000 + second


def inbound_promise_credit(calls: DataFrame) -> DataFrame:
    """Every promise made on an inbound call, and the agent who last called that account before.

    The latest earlier call is looked for within the hour first, then among the
    last calls of the account's earlier hours.  So the calls of a busy account
    are spread over its hours.  Promises that can have no such call are kept out.
    """
    rows = distinct_call_rows(
        calls, ["batch_date", "account_id", "call_ts", "agent", "action_code", "result_code"]
    ).withColumn("outbound", C.call_direction("action_code") == C.OUTBOUND)
    rows = rows.withColumn("promise", ~F.col("outbound") & C.is_promise("result_code"))
    traceable = non_empty("account_id") & F.col("call_ts").isNotNull()
    call = F.when(F.col("outbound"), F.struct("call_ts", "source_file", "row_pos", "agent"))
    relevant = rows.where(traceable & (F.col("promise") | (F.col("outbound") & non_empty("agent")))).withColumns(
        {"call": call, "hour": F.floor(_minute(F.col("call_ts")) / 60)}
    )
    hour_so_far = Window.partitionBy("account_id", "hour").orderBy(_micros("call_ts"))
    promises = relevant.withColumn(
        "same_hour", F.max("call").over(hour_so_far.rangeBetween(Window.unboundedPreceding, -1))
    ).where("promise")
    earlier_hours = Window.partitionBy("account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        relevant.groupBy("account_id", "hour")
        .agg(F.max("call").alias("last"))
        .select("account_id", "hour", F.max("last").over(earlier_hours).alias("carried"))
    )
    kept = [*CALL_ROW_KEY, "batch_date", "account_id", "call_ts", "agent"]
    credited = (
        promises.join(carried, ["account_id", "hour"])
        .withColumn("credit", F.coalesce("same_hour", "carried"))
        .select(*kept, F.col("credit.agent").alias("credited_agent"), F.col("credit.call_ts").alias("credited_ts"))
    )
    others = rows.where(F.col("promise") & ~F.coalesce(traceable, F.lit(False))).select(*kept)
    return credited.unionByName(others, allowMissingColumns=True)


def attempts_to_promise(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Per bucket and number of outbound attempt: accounts called, and how many then made their first promise.

    An account's attempts end with its first promise.  Each belongs to the
    buckets that hold the account on the business day of the call.  Attempts are
    numbered within the hour, after those of earlier hours, so the calls of a
    busy account are spread over its hours.
    """
    rows = matchable_calls(calls, ["batch_date", "account_id", "call_ts", "action_code", "result_code"]).where(
        "call_ts is not null"
    )
    rows = rows.select(
        "batch_date", "account_id", "call_ts", *CALL_ROW_KEY,
        (C.call_direction("action_code") == C.OUTBOUND).alias("outbound"),
        C.is_promise("result_code").alias("promise"),
        F.floor(_minute(F.col("call_ts")) / 60).alias("hour"),
    )
    order = F.struct("call_ts", *CALL_ROW_KEY)
    first = rows.where("promise").groupBy("account_id").agg(F.min(order).alias("first_promise"))
    attempts = rows.join(first, "account_id", "left").where(
        F.col("outbound") & (F.col("first_promise").isNull() | (order <= F.col("first_promise")))
    )
    earlier_hours = Window.partitionBy("account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        attempts.groupBy("account_id", "hour")
        .agg(F.count("*").alias("n"))
        .select("account_id", "hour", F.coalesce(F.sum("n").over(earlier_hours), F.lit(0)).alias("before"))
    )
    in_hour = Window.partitionBy("account_id", "hour").orderBy("call_ts", *CALL_ROW_KEY)
    numbered = (
        attempts.withColumn("place", F.row_number().over(in_hour))
        .join(before, ["account_id", "hour"])
        .withColumn("attempt", F.col("before") + F.col("place"))
    )
    held = drop_null_accounts(queue).select("batch_date", "account_id", F.col("sheet").alias("bucket")).distinct()
    return (
        numbered.join(held, ["batch_date", "account_id"])
        .groupBy("bucket", "attempt")
        .agg(F.count("*").alias("accounts"), F.count_if("promise").alias("promised"))
        .withColumn("promise_rate", F.col("promised") / F.col("accounts"))
    )
