"""Call forecasts and re-identification counts, on made-up rows with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reachdesk.operators.disclosure import reidentification_risk
from reachdesk.operators.forecast import call_volume_forecast
from reachdesk.sources.tables import CALL_SCHEMA, QUEUE_SCHEMA, load_call_log

MONDAY = dt.date(2026, 3, 2)
DAYS = [MONDAY + dt.timedelta(days=7 * week + day) for week in range(2) for day in range(5)]


def calls_per_day(spark, numbers):
    """So many calls by one agent at nine on each business day."""
    data = [
        (f"{day}", pos, day, None, "A", dt.datetime.combine(day, dt.time(9, pos % 60)), " gc-Ann", "THC", "", 60)
        for day, number in zip(DAYS, numbers)
        for pos in range(number)
    ]
    return spark.createDataFrame(data, CALL_SCHEMA)


def at_nine(calls):
    found = call_volume_forecast(calls).collect()
    assert len(found) == 10 * 24 * 3 and all(row["forecast"] >= 0 for row in found)
    assert all(row["forecast"] == 0 for row in found if (row["hour"], row["team"]) != (9, "GC"))
    return {row["target_date"]: (row["forecast"], row["actual"]) for row in found if (row["hour"], row["team"]) == (9, "GC")}


def test_forecasts_weigh_recent_days_and_the_same_weekday(spark):
    calls = calls_per_day(spark, [10, 2, 2, 2, 2, 9, 1, 1, 1, 1])
    found = at_nine(calls.union(calls))
    weights = [0.5 ** (back / 20) for back in (4, 3, 2, 1, 0)]
    monday = (3 * weights[0] * 10 + 2 * sum(weights[1:])) / (3 * weights[0] + sum(weights[1:]))
    assert found[DAYS[5]] == (pytest.approx(monday), 9)
    assert found[DAYS[6]][0] < monday and found[DAYS[6]][1] == 1
    coming = [MONDAY + dt.timedelta(days=14 + day) for day in range(5)]
    assert sorted(found) == DAYS[5:] + coming
    assert all(found[day][1] is None for day in coming) and found[coming[0]][0] > found[coming[1]][0]


def test_past_forecasts_ignore_later_calls(spark):
    quiet = at_nine(calls_per_day(spark, [5, 4, 3, 4, 5, 1, 1, 1, 1, 1]))
    busy = at_nine(calls_per_day(spark, [5, 4, 3, 4, 5, 50, 40, 30, 20, 10]))
    assert [quiet[day][0] for day in DAYS[5:]] == [busy[day][0] for day in DAYS[5:]]


def test_forecast_of_a_short_and_an_empty_log(spark):
    found = {row["target_date"]: row["forecast"] for row in call_volume_forecast(calls_per_day(spark, [3])).where("hour = 9 and team = 'GC'").collect()}
    assert found.pop(MONDAY) == 0
    assert list(found.values()) == [pytest.approx(3)] * 5
    assert call_volume_forecast(spark.createDataFrame([], CALL_SCHEMA)).count() == 0


def test_accounts_are_singled_out_by_what_only_they_have(spark):
    paid = dt.date(2026, 2, 1)
    listed = [
        ("A", "X", 10, 5.0, None), ("A", "X", 10, 5.0, None), ("B", "X", 10, 7.0, None), ("C", "Y", 10, 7.0, None),
        ("D", "Y", 20, 7.0, None), ("D", "X", 10, 7.0, None), ("E", "Y", None, 7.0, paid), (None, "Z", 1, 1.0, None), ("", "Z", 1, 1.0, None),
    ]
    queue = spark.createDataFrame(
        [("q", sheet, 0, pos, MONDAY, account, days, None, None, balance, payment) for pos, (account, sheet, days, balance, payment) in enumerate(listed)],
        QUEUE_SCHEMA,
    )
    rows = reidentification_risk(queue).collect()
    assert len(rows) == 15 and {row["accounts"] for row in rows} == {5}
    found = {row["known"]: row["singled_out"] for row in rows}
    assert found["sheet"] == 0
    assert found["days_delinquent"] == 2  # D by 20, E by its missing value
    assert found["balance_due"] == 1  # A, though it is listed twice
    assert found["last_payment_date"] == 1
    assert found["sheet+days_delinquent"] == 3  # C, D and E
    assert found["sheet+days_delinquent+balance_due+last_payment_date"] == 4  # all but B, which looks like D
    assert reidentification_risk(queue.where("account_id = ''")).count() == 0


def test_forecast_beats_repeating_last_week(spark, data_root):
    calls = load_call_log(spark, os.path.join(data_root, "sf0.01"))
    found = {(row["target_date"], row["hour"], row["team"]): row for row in call_volume_forecast(calls).where("actual is not null").collect()}
    team = F.expr("case when agent rlike '(?i)^\\\\s*gc' then 'GC' when agent rlike '(?i)^\\\\s*cr' then 'CR' else 'HD' end")
    made = calls.dropDuplicates(["source_file", "row_pos"]).groupBy(F.to_date("call_ts").alias("day"), F.hour("call_ts").alias("hour"), team.alias("team")).count()
    before = {(row["day"], row["hour"], row["team"]): row["count"] for row in made.collect()}
    repeated = sum(abs(before.get((day - dt.timedelta(days=7), hour, name), 0) - row["actual"]) for (day, hour, name), row in found.items())
    assert sum(abs(row["forecast"] - row["actual"]) for row in found.values()) < 0.85 * repeated
