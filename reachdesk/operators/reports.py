"""The bucket, associate and agent reports.

A report groups the day's queued accounts and counts the calls that reached
them.  A *pair* is one queue row plus one call on the same business day and
the same account text; an account listed twice in a group doubles its pairs
but not its distinct counts.

Plan
----
A direct join of queue rows to calls fans out on busy accounts, and three
distinct counts per group make Spark expand every joined row.  Both are
avoided by aggregating to account grain *before* the join:

1. calls are reduced to one row per (batch_date, account_id[, agent]) holding
   conditional counts ``n``;
2. the queue is reduced to one row per (report keys, account) holding its
   multiplicity ``m``;
3. the two are joined on (batch_date, account_id).  Pair counts are then
   ``sum(m * n)``, distinct accounts are ``count_if(n > 0)`` and the queue
   size is ``count(*)``; no distinct aggregate remains and nothing fans out.

Queue rows and calls are dealt out by business day and account when copies are
removed, so none of these steps shuffles them again.

The final aggregation has few groups (days x buckets x dates), so its
shuffle after partial aggregation is tiny whatever the bucket skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachdesk.functions import calls as C
from reachdesk.functions.text import non_empty
from reachdesk.operators.classify import call_classes
from reachdesk.operators.cleaning import ACCOUNT_DAY, CALL_ROW_KEY, clean_queue, deal_out, matchable_calls, roster

# Measure columns of the bucket report, in the report's column order.
BUCKET_MEASURES = [
    "Queue_total", "Total_RPC", "Unique_RPC", "Total_PTP", "Unique_PTP", "U_RPC_Q", "U_PTP_Q",
    "Outbound_RPC", "Outbound_PTP", "Inbound_RPC", "Inbound_PTP",
    "HD_RPC", "HD_PTP", "HD_OB_RPC", "HD_OB_PTP", "HD_IB_RPC", "HD_IB_PTP",
    "GC_RPC", "GC_PTP", "GC_OB_RPC", "GC_OB_PTP", "GC_IB_RPC", "GC_IB_PTP",
    "CR_RPC", "CR_PTP", "CR_OB_RPC", "CR_OB_PTP", "CR_IB_RPC", "CR_IB_PTP",
]
# The associate report has the same measures, with the queue size named 'Queue'.
ASSOCIATE_MEASURES = ["Queue"] + BUCKET_MEASURES[1:]
# Measure columns of the agent report, in order.
AGENT_MEASURES = [
    "Unique_RPC", "Unique_PTP", "Outbound_RPC", "Outbound_PTP", "Inbound_RPC", "Inbound_PTP",
]

BUCKET_KEYS = ["Batch_Date", "Bucket", "Date"]
ASSOCIATE_KEYS = ["Batch_Date", "Bucket", "Associate", "Date"]
AGENT_KEYS = ["Batch_Date", "Bucket", "Agent", "Date"]

# Report key -> source column.
_KEY_SOURCES = {
    "Batch_Date": "batch_date",
    "Bucket": "sheet",
    "Date": "snapshot_date",
    "Associate": "associate",
    "Agent": "agent",
}

MATCH_KEYS = ACCOUNT_DAY
# Queue columns the reports read.  All reports de-duplicate the same
# projection, so a job building several reports shares one exchange.
QUEUE_FIELDS = ["batch_date", "sheet", "snapshot_date", "associate", "account_id"]
# Call columns the reports read.
CALL_FIELDS = ["batch_date", "account_id", "agent", "action_code", "result_code"]


@dataclass(frozen=True)
class Measure:
    """What a report column counts.

    kind is 'queue' (distinct queued accounts), 'pairs' (queue row x call
    pairs), 'accounts' (distinct accounts with at least one pair) or 'rate'
    (accounts measure over queue size).  direction, promise and team narrow
    the calls that count.
    """

    name: str
    kind: str
    direction: str | None = None
    promise: bool = False
    team: str | None = None
    numerator: str | None = None

    @property
    def call_filter(self) -> tuple[str | None, bool, str | None]:
        return (self.direction, self.promise, self.team)


def measure(name: str) -> Measure:
    """Decode a report column name into what it counts.

    Names follow one rule: ``Queue``/``Queue_total`` is the queue size,
    ``U_X_Q`` a rate, ``Unique_X`` distinct accounts, and ``Total_X``,
    ``Outbound_X``, ``Inbound_X``, ``T_X``, ``T_OB_X``, ``T_IB_X`` pair counts,
    where X is RPC (any call) or PTP (promise calls) and T a team.
    """
    if name in ("Queue", "Queue_total"):
        return Measure(name, "queue")
    parts = name.split("_")
    promise = parts[-1] == "PTP"
    if parts[-1] not in ("RPC", "PTP"):
        if parts[0] == "U" and parts[-1] == "Q":
            return Measure(name, "rate", promise=parts[1] == "PTP", numerator=f"Unique_{parts[1]}")
        raise ValueError(f"unknown measure {name!r}")
    head = parts[:-1]
    if head == ["Unique"]:
        return Measure(name, "accounts", promise=promise)
    if head == ["Total"]:
        return Measure(name, "pairs", promise=promise)
    if head == ["Outbound"]:
        return Measure(name, "pairs", direction=C.OUTBOUND, promise=promise)
    if head == ["Inbound"]:
        return Measure(name, "pairs", direction=C.INBOUND, promise=promise)
    if head[0] in C.TEAMS and len(head) <= 2:
        direction = head[1] if len(head) == 2 else None
        if direction not in (None, C.OUTBOUND, C.INBOUND):
            raise ValueError(f"unknown measure {name!r}")
        return Measure(name, "pairs", direction=direction, promise=promise, team=head[0])
    raise ValueError(f"unknown measure {name!r}")


def earlier(name: str) -> str:
    """The column that holds a measure over the earlier calls only."""
    return f"earlier_{name}"


def _filter_name(f: tuple[str | None, bool, str | None]) -> str:
    direction, promise, team = f
    return f"n_{direction or 'all'}_{'pp' if promise else 'any'}_{team or 'all'}"


def _filter_condition(f: tuple[str | None, bool, str | None]) -> Column:
    direction, promise, team = f
    cond = F.lit(True)
    if direction is not None:
        cond = cond & (F.col("direction") == F.lit(direction))
    if promise:
        cond = cond & F.col("is_promise")
    if team is not None:
        cond = cond & (F.col("team") == F.lit(team))
    return cond


def _needed_filters(measures: list[Measure]) -> list[tuple[str | None, bool, str | None]]:
    out: list[tuple[str | None, bool, str | None]] = []
    for m in measures:
        if m.kind == "rate":
            f = (None, m.promise, None)
        elif m.kind in ("pairs", "accounts"):
            f = m.call_filter
        else:
            continue
        if f not in out:
            out.append(f)
    return out


def call_counts(calls: DataFrame, keys: list[str], filters, earlier_calls: str | None = None) -> DataFrame:
    """Conditional call counts per key, one column per call filter.

    ``earlier_calls`` names a boolean column; calls for which it is true are counted a second time by themselves.
    """
    counts = [F.count_if(_filter_condition(f)).alias(_filter_name(f)) for f in filters]
    if earlier_calls is None:
        rows = matchable_calls(calls, CALL_FIELDS, together=MATCH_KEYS)
    else:
        # A call that was sent twice is an earlier call if one of its copies is.
        columns = CALL_ROW_KEY + CALL_FIELDS
        rows = (
            deal_out(calls.where(non_empty("account_id")).select(*columns, earlier_calls), *MATCH_KEYS)
            .groupBy(*columns)
            .agg(F.bool_or(earlier_calls).alias(earlier_calls))
        )
        counts += [
            F.count_if(_filter_condition(f) & F.col(earlier_calls)).alias(earlier(_filter_name(f))) for f in filters
        ]
    return call_classes(rows).groupBy(*keys).agg(*counts)


def summarize(
    queue: DataFrame,
    calls: DataFrame | None,
    report_keys: list[str],
    measures: list[str],
    *,
    caller_grain: bool = False,
    roster_only: bool = False,
    earlier_calls: str | None = None,
) -> DataFrame:
    """Aggregate queue accounts and their matching calls into one report.

    ``report_keys`` are report key names (``Batch_Date``, ``Bucket``,
    ``Associate``/``Agent``, ``Date``).  Rows with a null key are left out.
    With ``caller_grain`` the calls are kept per calling agent (the agent
    report); ``roster_only`` keeps only calls by that day's associates.
    With ``earlier_calls``, a boolean column of the calls, each measure comes
    a second time (named by ``earlier``), as it is without the other calls.
    """
    specs = [measure(name) for name in measures]
    filters = _needed_filters(specs)
    queue_keys = [_KEY_SOURCES[k] for k in report_keys if k != "Agent"]
    grain = list(dict.fromkeys(queue_keys + ["account_id"]))

    cleaned = clean_queue(queue, QUEUE_FIELDS, together=MATCH_KEYS)
    for key in queue_keys:
        cleaned = cleaned.where(F.col(key).isNotNull())
    queue_grain = cleaned.groupBy(*grain).agg(F.count(F.lit(1)).alias("m"))

    if filters:
        if calls is None:
            raise ValueError("these measures need the call log")
        call_keys = MATCH_KEYS + (["agent"] if caller_grain else [])
        counts = call_counts(calls, call_keys, filters, earlier_calls)
        if roster_only:
            names = roster(queue).withColumnRenamed("associate", "agent")
            counts = counts.join(names, ["batch_date", "agent"], "left_semi")
        how = "inner" if caller_grain else "left"
        joined = queue_grain.join(counts, MATCH_KEYS, how)
    else:
        joined = queue_grain

    group_cols = [F.col(_KEY_SOURCES[k]).alias(k) for k in report_keys]
    versions = [str, earlier] if earlier_calls else [str]
    rates = [spec for spec in specs if spec.kind == "rate"]
    parts = [name for spec in rates for name in (spec.numerator, _queue_measure(specs))]
    counted = dict.fromkeys([spec.name for spec in specs if spec.kind != "rate"] + parts)
    out = joined.groupBy(*group_cols).agg(
        *(_aggregate(measure(name), version).alias(version(name)) for version in versions for name in counted)
    )
    if rates:
        out = out.withColumns(
            {
                version(spec.name): F.try_divide(
                    *(F.col(version(part)).cast("double") for part in (spec.numerator, _queue_measure(specs)))
                )
                for version in versions
                for spec in rates
            }
        )
    return out.select(*report_keys, *(version(name) for version in versions for name in measures))


def _queue_measure(specs: list[Measure]) -> str:
    for s in specs:
        if s.kind == "queue":
            return s.name
    return "Queue_total"


def _aggregate(spec: Measure, version: Callable[[str], str] = str) -> Column:
    if spec.kind == "queue":
        return F.count(F.lit(1))
    n = F.coalesce(F.col(version(_filter_name(spec.call_filter))), F.lit(0))
    if spec.kind == "pairs":
        return F.coalesce(F.sum(F.col("m") * n), F.lit(0)).cast("bigint")
    if spec.kind == "accounts":
        return F.count_if(n > 0)
    raise ValueError(spec.kind)


def bucket_summary(
    queue: DataFrame, calls: DataFrame, measures: list[str] | None = None, earlier_calls: str | None = None
) -> DataFrame:
    """Per business day, bucket and snapshot date: queue size, contacts, promises,
    reach and promise rates, split by direction and team."""
    return summarize(queue, calls, BUCKET_KEYS, measures or BUCKET_MEASURES, earlier_calls=earlier_calls)


def associate_summary(queue: DataFrame, calls: DataFrame, earlier_calls: str | None = None) -> DataFrame:
    """The bucket report's measures per assigned associate, crediting the account's
    owner whoever made the call.  Unassigned accounts are left out."""
    return summarize(queue, calls, ASSOCIATE_KEYS, ASSOCIATE_MEASURES, earlier_calls=earlier_calls)


def agent_summary(queue: DataFrame, calls: DataFrame, earlier_calls: str | None = None) -> DataFrame:
    """Accounts reached and promises per calling agent, for agents who are also
    associates somewhere in that day's queue."""
    return summarize(
        queue, calls, AGENT_KEYS, AGENT_MEASURES, caller_grain=True, roster_only=True, earlier_calls=earlier_calls
    )


def queue_size(queue: DataFrame) -> DataFrame:
    """Distinct queued accounts per business day, bucket and snapshot date."""
    return summarize(queue, None, BUCKET_KEYS, ["Queue_total"])


def contact_counts(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Pairs and distinct accounts reached per business day, bucket and date."""
    return bucket_summary(queue, calls, ["Total_RPC", "Unique_RPC"])


def promise_counts(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Promise pairs and distinct accounts that promised."""
    return bucket_summary(queue, calls, ["Total_PTP", "Unique_PTP"])


def direction_counts(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Pairs and promise pairs split into outbound and inbound calls."""
    return bucket_summary(queue, calls, ["Outbound_RPC", "Outbound_PTP", "Inbound_RPC", "Inbound_PTP"])


def team_counts(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Pairs and promise pairs per team, overall, outbound and inbound."""
    return bucket_summary(queue, calls, [m for m in BUCKET_MEASURES if m.split("_")[0] in C.TEAMS])


def penetration_rates(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Share of queued accounts reached and share that promised, unrounded."""
    return bucket_summary(
        queue, calls, ["Queue_total", "Unique_RPC", "Unique_PTP", "U_RPC_Q", "U_PTP_Q"]
    )


def order_report(report: DataFrame, keys: list[str]) -> DataFrame:
    """Rows ascending by the report keys (text by code point), columns unchanged.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point, so 'Can 2-30' sorts before 'GC-EPD' and 'Mid GC'.
    """
    return report.orderBy(*keys)
