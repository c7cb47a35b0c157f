"""Consistent pseudonyms for account numbers and staff names across both inputs.

Every account number becomes ``Acct n`` and every staff name (associates
and calling agents share one numbering) becomes ``<first two characters>-Agent n``,
where ``n`` is the position of the value's first occurrence in one row
sequence: the queue rows in source order, then the call rows in source order.
Positions count every row, so numbers have gaps; they are positions, not
ranks.  Two characters of each name survive, so this hides identities from
casual readers but is not anonymisation.

Numbering rows without a global sort on one task
------------------------------------------------
The sequence order key is unique per source row, so range partitioning on
it splits the rows evenly whatever the accounts look like.  Copies of a row
meet in one range and are dropped there.  Each range
partition is sorted locally and numbered with a per-partition counter, and
the numbered rows are checkpointed to the cluster's shared checkpoint
folder: the partition row counts and the rows must come from one and the
same partitioning, and a reliable checkpoint also keeps the numbering
stable if an executor is lost later.  The row counts (one row per
partition) are prefix-summed and added back through a broadcast join whose
size is bounded by the partition count.  The result does not depend on how
the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions.text import non_empty
from reachdesk.session import use_checkpoint_dir
from reachdesk.operators.cleaning import distinct_call_rows, distinct_queue_rows, drop_null_accounts

ACCOUNT = "account"
STAFF = "staff"
# Pseudonym formats: 'Acct <n>' for accounts, '<first two characters>-Agent <n>' for staff.
ACCOUNT_FORMAT = "Acct %d"
STAFF_FORMAT = "%s-Agent %d"
STAFF_PREFIX_LENGTH = 2

SEQUENCE_ORDER = ["part", "batch_date", "source_file", "sheet_idx", "row_pos", "sheet"]
SCRUBBED_COLUMNS = [
    "source", "source_file", "sheet", "row_pos", "batch_date", "account_id", "staff",
    "days_delinquent", "snapshot_date", "balance_due", "last_payment_date",
    "loaded_at", "call_ts", "action_code", "result_code", "duration_s",
]
_LOCAL_BITS = 33


def number_rows(
    df: DataFrame, order: list[str], partitions: int | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Add ``position``: the 0-based index of each row in ``order`` (a unique key).

    Copies of a row are numbered once.  Range partitioning spreads the rows evenly, a local counter numbers each
    sorted partition, and partition offsets come from the per-partition row
    counts (as many rows as partitions, so their broadcast is bounded).  Only
    ``columns`` are stored and returned, if given.
    """
    spark = df.sparkSession
    use_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).distinct().sortWithinPartitions(*order)
    part = F.spark_partition_id().cast("long")
    local = ranged.select(
        *(columns or ["*"]),
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part, _LOCAL_BITS)).alias("_local"),
    ).checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("position", F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def row_sequence(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """The identifiers of queue rows with an account, then of call rows, each source row
    once, with their global position."""
    q = drop_null_accounts(queue).select(
        F.lit(0).alias("part"), "batch_date", "source_file", "sheet_idx", "row_pos", "sheet",
        "account_id", F.col("associate").alias("staff"),
    )
    c = calls.select(
        F.lit(1).alias("part"), "batch_date", "source_file", F.lit(0).alias("sheet_idx"), "row_pos",
        F.lit("").alias("sheet"), "account_id", F.col("agent").alias("staff"),
    )
    return number_rows(q.unionByName(c), SEQUENCE_ORDER, columns=["account_id", "staff"])


def identifier_domain(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct non-empty account numbers and staff names found in either input (exact text)."""
    q = drop_null_accounts(queue)
    c = calls
    accounts = q.select(F.col("account_id").alias("value")).unionByName(
        c.select(F.col("account_id").alias("value"))
    )
    staff = q.select(F.col("associate").alias("value")).unionByName(c.select(F.col("agent").alias("value")))
    return (
        accounts.where(non_empty("value")).select(F.lit(ACCOUNT).alias("kind"), "value")
        .unionByName(staff.where(non_empty("value")).select(F.lit(STAFF).alias("kind"), "value"))
        .distinct()
    )


def first_seen_ordinal(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """For each account and staff name, the position of its first occurrence."""
    seq = row_sequence(queue, calls)
    values = seq.select(
        "position",
        F.explode(
            F.array(
                F.struct(F.lit(ACCOUNT).alias("kind"), F.col("account_id").alias("value")),
                F.struct(F.lit(STAFF).alias("kind"), F.col("staff").alias("value")),
            )
        ).alias("id"),
    ).select("id.kind", "id.value", "position")
    return (
        values.where(non_empty("value"))
        .groupBy("kind", "value")
        .agg(F.min("position").alias("ordinal"))
    )


def account_pseudonyms(ordinals: DataFrame) -> DataFrame:
    """account_id -> 'Acct n' from the first-seen ordinals."""
    return ordinals.where(F.col("kind") == ACCOUNT).select(
        F.col("value").alias("account_id"),
        F.format_string(ACCOUNT_FORMAT, F.col("ordinal")).alias("pseudonym"),
    )


def agent_pseudonyms(ordinals: DataFrame) -> DataFrame:
    """name -> '<first two characters>-Agent n' (characters untrimmed, case kept)."""
    return ordinals.where(F.col("kind") == STAFF).select(
        F.col("value").alias("name"),
        F.format_string(
            STAFF_FORMAT, F.substring("value", 1, STAFF_PREFIX_LENGTH), F.col("ordinal")
        ).alias("pseudonym"),
    )


def _replace(df: DataFrame, column: str, lookup: DataFrame, key: str) -> DataFrame:
    """Replace ``column`` through ``lookup`` (key -> pseudonym); null or empty stays null.

    Most queue rows name no associate.  Rows without a value are spread by
    their position, so they don't meet in one partition of the join.
    """
    renamed = lookup.select(F.col(key).alias("_key"), F.col("pseudonym").alias("_pseudonym"))
    named = non_empty(column)
    spread = F.when(named, F.col(column)).otherwise(F.concat(F.lit("\0"), F.col("row_pos").cast("string")))
    return (
        df.withColumn("_wanted", spread)
        .join(renamed, F.col("_wanted") == F.col("_key"), "left")
        .withColumn(column, F.when(named, F.col("_pseudonym")))
        .drop("_wanted", "_key", "_pseudonym")
    )


def lookups(queue: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The account and staff lookups of one numbering."""
    ordinals = first_seen_ordinal(queue, calls)
    return account_pseudonyms(ordinals), agent_pseudonyms(ordinals)


def apply_pseudonyms(queue: DataFrame, accounts: DataFrame, staff: DataFrame) -> DataFrame:
    """Sequence queue rows with account and associate replaced through the lookups.

    There is one row per staff name, so that lookup can be broadcast.
    """
    rows = distinct_queue_rows(drop_null_accounts(queue), together=["account_id"])
    cols = rows.columns
    renamed = accounts.withColumnRenamed("account_id", "_key")
    out = (
        rows.join(renamed, F.col("account_id") == F.col("_key"), "left")
        .withColumn("account_id", F.col("pseudonym"))
        .drop("_key", "pseudonym")
    )
    out = _replace(out, "associate", F.broadcast(staff), "name")
    return out.select(*cols)


def scrub_calls(calls: DataFrame, accounts: DataFrame, staff: DataFrame) -> DataFrame:
    """Sequence call rows with account and agent replaced through the lookups."""
    rows = distinct_call_rows(calls)
    cols = rows.columns
    out = _replace(rows, "account_id", accounts, "account_id")
    out = _replace(out, "agent", F.broadcast(staff), "name")
    return out.select(*cols)


def scrub_tables(queue: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both inputs pseudonymised with one shared numbering, in their own schemas."""
    accounts, staff = lookups(queue, calls)
    return apply_pseudonyms(queue, accounts, staff), scrub_calls(calls, accounts, staff)


def combine_scrubbed(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """The scrubbed queue and call tables as one table tagged by source."""
    q = queue.select(
        F.lit("queue").alias("source"), "source_file", "sheet", "row_pos", "batch_date", "account_id",
        F.col("associate").alias("staff"), "days_delinquent", "snapshot_date", "balance_due",
        "last_payment_date",
    )
    c = calls.select(
        F.lit("calls").alias("source"), "source_file", "row_pos", "batch_date", "account_id",
        F.col("agent").alias("staff"), "loaded_at", "call_ts", "action_code", "result_code", "duration_s",
    )
    return q.unionByName(c, allowMissingColumns=True).select(*SCRUBBED_COLUMNS)


def scrub_dataset(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Whole scrubbing result: both pseudonymised tables unioned with a source tag."""
    return combine_scrubbed(*scrub_tables(queue, calls))
