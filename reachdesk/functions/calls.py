"""Call classification expressions: direction, result prefix, promise flag, team.

The rules, with the desk's defaults as parameters:

* direction is outbound when the action code, stripped and upper-cased,
  starts with ``T`` (``THC``, ``THL``, ``TWC``, ``TWL``, ``TP``, ``TO``);
  everything else, blanks included, is inbound;
* the result prefix is the first two characters of the result code, taken
  as is; a promise to pay is a prefix of exactly ``PP`` (``PPX`` counts,
  ``pp`` and `` PP`` do not);
* the team is GC or CR when the agent name, stripped and lower-cased,
  starts with ``gc`` or ``cr``; everyone else is HD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachdesk.functions.text import blank_if_null, stripped_prefix_test

OUTBOUND = "OB"
INBOUND = "IB"
# Action codes of outbound calls start with this letter.
OUTBOUND_ACTION_PREFIX = "T"
# Result codes of promises to pay start with these two characters.
PROMISE_PREFIX = "PP"
# Team codes and the agent-name prefixes that select them; HD is everyone else.
TEAM_PREFIXES = {"GC": "gc", "CR": "cr"}
DEFAULT_TEAM = "HD"
# Team order used by the report columns.
TEAMS = ("HD", "GC", "CR")


def call_direction(action_code: Column | str, outbound_prefix: str = OUTBOUND_ACTION_PREFIX) -> Column:
    """'OB' or 'IB' from the action code."""
    return F.when(stripped_prefix_test(action_code, outbound_prefix), F.lit(OUTBOUND)).otherwise(
        F.lit(INBOUND)
    )


def result_prefix(result_code: Column | str, length: int = len(PROMISE_PREFIX)) -> Column:
    """First characters (code points) of the result code, null read as ''."""
    return F.substring(blank_if_null(result_code), 1, length)


def is_promise(result_code: Column | str, promise_prefix: str = PROMISE_PREFIX) -> Column:
    """True exactly when the untrimmed result code starts with the promise prefix."""
    return blank_if_null(result_code).startswith(promise_prefix)


def team_flag(agent: Column | str, team: str, prefixes: dict[str, str] | None = None) -> Column:
    """Boolean flag of one team for the handling agent."""
    prefixes = TEAM_PREFIXES if prefixes is None else prefixes
    if team in prefixes:
        return stripped_prefix_test(agent, prefixes[team])
    flags = [stripped_prefix_test(agent, p) for p in prefixes.values()]
    any_named = flags[0]
    for flag in flags[1:]:
        any_named = any_named | flag
    return ~any_named


def agent_team(agent: Column | str, prefixes: dict[str, str] | None = None) -> Column:
    """'GC', 'CR' or 'HD' for the handling agent; exactly one applies."""
    prefixes = TEAM_PREFIXES if prefixes is None else prefixes
    expr = None
    for team, prefix in prefixes.items():
        cond = stripped_prefix_test(agent, prefix)
        expr = F.when(cond, F.lit(team)) if expr is None else expr.when(cond, F.lit(team))
    return expr.otherwise(F.lit(DEFAULT_TEAM))
