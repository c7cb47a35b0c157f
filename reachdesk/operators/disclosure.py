"""What scrubbed queues still give away about single accounts."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachdesk.operators.cleaning import deal_out, drop_null_accounts

#: What scrubbing keeps of a queue row and an outsider may know about an account.
KNOWN_COLUMNS = ("sheet", "days_delinquent", "balance_due", "last_payment_date")
#: The known column with most different values; nearly every row differs by it.
TELLING_COLUMN = "balance_due"


def _owners(first: str, last: str) -> dict[str, Column]:
    return {"first_account": F.min(first), "last_account": F.max(last)}


def _singled_out_with(rows: DataFrame, telling: str, choices: dict[tuple[str, ...], int]) -> DataFrame:
    """Accounts singled out by choices that all contain ``telling``.

    Rows that look alike then share its value, so they are dealt out by it once
    and compared for every choice where they are.
    """
    others = [name for name in rows.columns if name not in ("batch_date", "account_id", telling)]
    views = F.array(
        *(
            F.struct(F.lit(bit).alias("choice"), *(F.when(F.lit(name in names), F.col(name)).alias(f"known_{name}") for name in others))
            for names, bit in choices.items()
        )
    )
    return (
        deal_out(rows, "batch_date", telling)
        .select("batch_date", "account_id", telling, F.inline(views))
        .groupBy("batch_date", telling, "choice", *(f"known_{name}" for name in others))
        .agg(*(owner.alias(name) for name, owner in _owners("account_id", "account_id").items()))
    )


def _singled_out_without(rows: DataFrame, columns: list[str], choices: dict[tuple[str, ...], int]) -> DataFrame:
    """Accounts singled out by choices of ``columns``, which have few different combinations.

    Rows are first reduced to these combinations; every choice is grouped from them.
    """
    finest = rows.groupBy("batch_date", *columns).agg(
        *(owner.alias(name) for name, owner in _owners("account_id", "account_id").items())
    )
    # grouping_id has a bit for each column left out of the choice, the last column's bit being the lowest.
    left_out = {sum(1 << place for place, name in enumerate(reversed(columns)) if name not in names): bit for names, bit in choices.items()}
    bits = F.create_map(*(F.lit(value).cast("long") if k == 0 else F.lit(value) for pair in left_out.items() for k, value in enumerate(pair)))
    return (
        finest.groupingSets([["batch_date", *names] for names in choices], "batch_date", *columns)
        .agg(F.grouping_id().alias("left_out"), *(owner.alias(name) for name, owner in _owners("first_account", "last_account").items()))
        .withColumn("choice", bits[F.col("left_out")])
    )


def reidentification_risk(
    queue: DataFrame, columns: tuple[str, ...] = KNOWN_COLUMNS, telling: str = TELLING_COLUMN
) -> DataFrame:
    """Per business day and choice of ``columns``: accounts that those values alone single out.

    An account is singled out if one of its rows has values that no other
    account has on that day; null is a value like any other.

    Values are alike if the first and the last account that has them are the
    same.  Each account gathers the choices that single it out as bits of one
    number, so no choice needs a distinct count of its own.  ``telling`` names the
    column with most different values: choices with it are told apart in one
    shuffle of the rows, and the others have few combinations of values.
    """
    subsets = [names for size in range(1, len(columns) + 1) for names in combinations(columns, size)]
    bit = {names: place for place, names in enumerate(subsets)}
    rows = drop_null_accounts(queue).select("batch_date", "account_id", *columns)
    everyone = rows.select("batch_date", "account_id", F.lit(0).cast("long").alias("choices"))
    found = [everyone]
    with_it = {names: place for names, place in bit.items() if telling in names}
    without = {names: place for names, place in bit.items() if telling not in names}
    groups = [_singled_out_with(rows, telling, with_it)] if with_it else []
    if without:
        groups.append(_singled_out_without(rows, [name for name in columns if name != telling], without))
    for alike in groups:
        single = alike.where("first_account = last_account")
        found.append(
            single.select(
                "batch_date", F.col("first_account").alias("account_id"), F.expr("shiftleft(1L, choice)").alias("choices")
            )
        )
    accounts = reduce(DataFrame.union, found).groupBy("batch_date", "account_id").agg(F.bit_or("choices").alias("choices"))
    counts = accounts.groupBy("batch_date").agg(
        F.count("*").alias("accounts"),
        F.array(
            *(
                F.struct(F.lit("+".join(names)).alias("known"), F.count_if(F.getbit("choices", F.lit(place)) == 1).alias("singled_out"))
                for names, place in bit.items()
            )
        ).alias("risks"),
    )
    return counts.select("batch_date", "accounts", F.inline("risks")).select("batch_date", "known", "accounts", "singled_out")
