"""Call classification operators.

``classify_calls`` keeps every call-log row and adds its direction, result
prefix, promise flag and team flags.  The narrower operators expose a single
rule each, which is how the rules are checked one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachdesk.functions import calls as C
from reachdesk.operators.cleaning import fill_blank_text


def call_direction(calls: DataFrame) -> DataFrame:
    """source_file, row_pos, action_code and 'OB'/'IB' for every call row."""
    return calls.select(
        "source_file", "row_pos", "action_code",
        C.call_direction("action_code").alias("direction"),
    )


def result_prefix(calls: DataFrame) -> DataFrame:
    """source_file, row_pos, result_code, its two-character prefix and the promise flag."""
    return calls.select(
        "source_file", "row_pos", "result_code",
        C.result_prefix("result_code").alias("result_prefix"),
        C.is_promise("result_code").alias("is_promise"),
    )


def agent_team(calls: DataFrame) -> DataFrame:
    """source_file, row_pos, agent and the three team flags for every call row."""
    return calls.select(
        "source_file", "row_pos", "agent",
        C.team_flag("agent", "GC").alias("is_gc"),
        C.team_flag("agent", "CR").alias("is_cr"),
        C.team_flag("agent", "HD").alias("is_hd"),
    )


def classify_calls(calls: DataFrame) -> DataFrame:
    """Every call row with blanks filled and its classes added.

    The classes are computed from the original values (a null reads as '');
    the text columns are then filled with '' as the reports expect.
    """
    classes = {
        "direction": C.call_direction("action_code"),
        "result_prefix": C.result_prefix("result_code"),
        "is_promise": C.is_promise("result_code"),
        "is_gc": C.team_flag("agent", "GC"),
        "is_cr": C.team_flag("agent", "CR"),
        "is_hd": C.team_flag("agent", "HD"),
    }
    return fill_blank_text(calls).withColumns(classes)


def call_classes(calls: DataFrame) -> DataFrame:
    """Calls with the compact classes the reports group on: direction, promise, team."""
    return calls.withColumns(
        {
            "direction": C.call_direction("action_code"),
            "is_promise": C.is_promise("result_code"),
            "team": C.agent_team("agent"),
        }
    )
