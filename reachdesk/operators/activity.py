"""Work lists and activity views around the daily match of calls to queues.

Each view answers one operational question: which calls reach no report,
which accounts nobody reached, who called how much, and whose calls fall
out of the agent report.  All counts treat a repeated source row once.

Hot keys (a house account taking many calls, a pool owner holding many
accounts) only ever meet aggregations with map-side partial aggregation or
joins against de-duplicated key sets, so no single task receives all of a
hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions import calls as C
from reachdesk.functions.text import blank_if_null, non_empty, normalised_name
from reachdesk.operators.cleaning import ACCOUNT_DAY, deal_out, distinct_call_rows, matchable_calls, roster


def queue_keys(queue: DataFrame) -> DataFrame:
    """Distinct (batch_date, account_id) of queue rows with an account."""
    return queue.where(non_empty("account_id")).select("batch_date", "account_id").distinct()


def call_keys(calls: DataFrame) -> DataFrame:
    """Distinct (batch_date, account_id) of calls with an account."""
    return calls.where(non_empty("account_id")).select("batch_date", "account_id").distinct()


def unqueued_calls(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls whose account is in no queue that business day (blank accounts included)."""
    return (
        distinct_call_rows(calls, ["batch_date", "account_id", "agent"])
        .join(queue_keys(queue), ["batch_date", "account_id"], "left_anti")
        .select("source_file", "row_pos", "batch_date", "account_id", "agent")
    )


def uncalled_accounts(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Queued accounts no call reached that business day, per bucket.

    days_delinquent is the largest value over the account's rows in the bucket.
    """
    queued = queue.where(non_empty("account_id")).select("batch_date", "sheet", "account_id", "days_delinquent")
    return (
        deal_out(queued, *ACCOUNT_DAY)
        .join(call_keys(calls), ["batch_date", "account_id"], "left_anti")
        .groupBy("batch_date", F.col("sheet").alias("bucket"), "account_id")
        .agg(F.max("days_delinquent").alias("days_delinquent"))
    )


def late_calls(calls: DataFrame) -> DataFrame:
    """Calls that happened on a calendar day before their export's business day."""
    call_day = F.to_date("call_ts")
    return (
        distinct_call_rows(calls, ["batch_date", "call_ts", "loaded_at"])
        .where(F.col("call_ts").isNotNull() & (call_day < F.col("batch_date")))
        .select(
            "source_file", "row_pos", "batch_date", "call_ts", "loaded_at",
            F.datediff("batch_date", call_day).alias("days_late"),
        )
    )


def repeat_contact_accounts(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Accounts called at least twice on a business day, with agents and promises."""
    per_account = (
        matchable_calls(calls, ["batch_date", "account_id", "agent", "result_code"])
        .groupBy("batch_date", "account_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct(F.when(non_empty("agent"), F.col("agent"))).alias("agents"),
            F.count_if(C.is_promise("result_code")).alias("promises"),
        )
        .where(F.col("calls") >= 2)
    )
    queued = queue_keys(queue).withColumn("queued", F.lit(True))
    return per_account.join(queued, ["batch_date", "account_id"], "left").select(
        "batch_date", "account_id", "calls", "agents", "promises",
        F.coalesce("queued", F.lit(False)).alias("queued"),
    )


def agent_activity(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Per business day and agent as logged: calls by direction, promises, accounts
    touched, team, and whether the agent is on that day's roster."""
    direction = C.call_direction("action_code")
    per_agent = (
        distinct_call_rows(calls, ["batch_date", "agent", "account_id", "action_code", "result_code"])
        .withColumn("agent", blank_if_null("agent"))
        .groupBy("batch_date", "agent")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(direction == F.lit(C.OUTBOUND)).alias("outbound"),
            F.count_if(direction == F.lit(C.INBOUND)).alias("inbound"),
            F.count_if(C.is_promise("result_code")).alias("promises"),
            F.count_distinct(F.when(non_empty("account_id"), F.col("account_id"))).alias("accounts"),
        )
    )
    names = roster(queue).select("batch_date", F.col("associate").alias("agent"), F.lit(True).alias("on_roster"))
    return per_agent.join(names, ["batch_date", "agent"], "left").select(
        "batch_date", "agent", C.agent_team("agent").alias("team"),
        "calls", "outbound", "inbound", "promises", "accounts",
        F.coalesce("on_roster", F.lit(False)).alias("on_roster"),
    )


def off_roster_agents(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Agents whose calls on queued accounts miss the agent report because they
    are not on that day's roster; each matched call counted once."""
    matched = distinct_call_rows(calls, ["batch_date", "account_id", "agent"]).join(
        queue_keys(queue), ["batch_date", "account_id"], "left_semi"
    )
    names = roster(queue).withColumnRenamed("associate", "agent")
    per_agent = (
        matched.groupBy("batch_date", blank_if_null("agent").alias("agent"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    return per_agent.join(names, ["batch_date", "agent"], "left_anti")


def roster_name_mismatches(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Calling agents that miss the roster only by case or surrounding white space."""
    names = roster(queue)
    per_agent = (
        distinct_call_rows(calls, ["batch_date", "agent"])
        .where(non_empty("agent"))
        .groupBy("batch_date", "agent")
        .agg(F.count(F.lit(1)).alias("calls"))
        .join(names.withColumnRenamed("associate", "agent"), ["batch_date", "agent"], "left_anti")
        .withColumn("name_key", normalised_name("agent"))
    )
    roster_keys = names.withColumn("name_key", normalised_name("associate"))
    return per_agent.join(roster_keys, ["batch_date", "name_key"]).select(
        "batch_date", "agent", "associate", "calls"
    )


def agent_promise_rate(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Per business day and calling agent: queued accounts reached, how many of them
    promised to pay, the agent's promise rate and the rate of the agent's team.

    The team's rate is over its agents' contacts: an account that two members
    reached counts for both.

    Calls are reduced to one row per (day, agent, account) before anything
    else, so an agent's busy accounts are combined map-side; the team rate is
    a window over agent rows only (one row per agent and day).
    """
    matched = distinct_call_rows(calls, ["batch_date", "account_id", "agent", "result_code"]).join(
        queue_keys(queue), ["batch_date", "account_id"], "left_semi"
    )
    per_account = (
        matched.withColumn("agent", blank_if_null("agent"))
        .groupBy("batch_date", "agent", "account_id")
        .agg(F.max(C.is_promise("result_code")).alias("promised"))
    )
    per_agent = per_account.groupBy("batch_date", "agent").agg(
        F.count(F.lit(1)).alias("reached"),
        F.count_if(F.col("promised")).alias("promised"),
    ).withColumn("team", C.agent_team("agent"))
    team = Window.partitionBy("batch_date", "team")
    return per_agent.select(
        "batch_date", "agent", "team", "reached", "promised",
        (F.col("promised") / F.col("reached")).alias("promise_rate"),
        (F.sum("promised").over(team) / F.sum("reached").over(team)).alias("team_promise_rate"),
    )
