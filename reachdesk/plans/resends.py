"""How much the daily reports changed once resent call files had landed.

Each report is computed once.  Beside every measure it holds the same measure
without the resent calls, so both versions are compared row by row without a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachdesk.operators import reports
from reachdesk.operators.cleaning import distinct_call_rows
from reachdesk.plans.daily import three_reports

_KEYS = {"bucket": reports.BUCKET_KEYS, "associate": reports.ASSOCIATE_KEYS, "agent": reports.AGENT_KEYS}


def resent_calls(calls: DataFrame) -> DataFrame:
    """Calls whose file landed on a calendar date after their business day."""
    return calls.where(F.to_date("loaded_at") > F.col("batch_date"))


def _value_counts(report: DataFrame, keys: list[str]) -> DataFrame:
    """Per business day: values of the report, and how many changed or are new.

    An agent's row is new if it has no earlier call.  The other reports' rows
    come from the queues, so they were there before.
    """
    measures = [name for name in report.columns if name not in keys and reports.earlier(name) in report.columns]
    changes = [F.when(F.equal_null(F.col(name), F.col(reports.earlier(name))), 0).otherwise(1) for name in measures]
    known = F.lit(True)
    if "Agent" in keys:
        known = F.col(reports.earlier("Outbound_RPC")) + F.col(reports.earlier("Inbound_RPC")) > 0
    return report.groupBy(F.col("Batch_Date").alias("batch_date")).agg(
        (F.count("*") * len(measures)).alias("report_values"),
        F.sum(F.when(known, reduce(lambda a, b: a + b, changes)).otherwise(0)).alias("changed_values"),
        (F.count_if(~known) * len(measures)).alias("added_values"),
    )


def resend_impact(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Per business day: resent calls, values of the three reports, and how many of them the resends changed or added."""
    resent = (
        distinct_call_rows(resent_calls(calls), ["batch_date", "loaded_at"])
        .groupBy("batch_date")
        .agg(F.count("*").alias("resent_calls"))
    )
    punctual = F.coalesce(F.to_date("loaded_at") <= F.col("batch_date"), F.lit(False))
    both = three_reports(queue, calls.withColumn("punctual", punctual), earlier_calls="punctual")
    counts = [_value_counts(both[name], keys) for name, keys in _KEYS.items()]
    sums = reduce(DataFrame.union, counts).groupBy("batch_date").agg(
        *(F.sum(name).alias(name) for name in ("report_values", "changed_values", "added_values"))
    )
    days = queue.select("batch_date").union(calls.select("batch_date")).distinct()
    touched = F.col("resent_calls").isNotNull()  # other days can't have changed
    counts = {name: F.col(name) for name in ("resent_calls", "report_values")}
    counts |= {name: F.when(touched, F.col(name)) for name in ("changed_values", "added_values")}
    return (
        days.join(resent, "batch_date", "left")
        .join(sums, "batch_date", "left")
        .select("batch_date", *(F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in counts.items()))
    )
