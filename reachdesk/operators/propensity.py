"""Promise-to-pay propensity per queued account and business day.

The question: if the desk reaches this account today, how likely is a
promise to pay?  Features per (business day, account):

* bucket (one-hot) and the account's days delinquent and balance due;
* past contact: calls and promise calls on the account on earlier business
  days, the days since it was last reached (0 if never) and whether it never was.

Labels exist for accounts that were reached that day (promised or not).  A
logistic regression (Spark ML, trained distributed) is fit on the earlier
business days and evaluated on the later ones, so the reported quality is
out of time.  Every queued account-day gets a propensity, reached or not.

History is computed from per-(account, day) aggregates, so the window that
accumulates it holds at most one row per business day for an account,
however many calls a hot account receives.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.functions import calls as C
from reachdesk.operators.cleaning import ACCOUNT_DAY, clean_queue, matchable_calls
from reachdesk.sources.sinks import scratch_folder

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ["days_delinquent", "log_balance", "past_calls", "past_promises", "days_since_contact", "never_contacted"]
# Share of business days (the earliest ones) used for training.
TRAIN_SHARE = 0.75
PROPENSITY_COLUMNS = [
    "batch_date", "account_id", "bucket", "days_delinquent", "balance_due", "past_calls",
    "past_promises", "days_since_contact", "reached", "promised", "split", "propensity",
]


@dataclass
class PropensityModel:
    scored: DataFrame
    holdout_auc: float | None


def account_days(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per queued (business day, account) with features and outcome."""
    queued = clean_queue(queue, ["batch_date", "account_id", "sheet", "days_delinquent", "balance_due"], together=ACCOUNT_DAY)
    queued = queued.groupBy("batch_date", "account_id").agg(
        F.min("sheet").alias("bucket"),
        F.max("days_delinquent").alias("days_delinquent"),
        F.max("balance_due").alias("balance_due"),
    )
    daily_calls = (
        matchable_calls(calls, ["batch_date", "account_id", "result_code"])
        .groupBy("batch_date", "account_id")
        .agg(
            F.count(F.lit(1)).alias("calls_today"),
            F.count_if(C.is_promise("result_code")).alias("promises_today"),
        )
    )
    earlier = Window.partitionBy("account_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    days = queued.join(daily_calls, ["batch_date", "account_id"], "full").withColumns(
        {
            "calls_today": F.coalesce("calls_today", F.lit(0)),
            "promises_today": F.coalesce("promises_today", F.lit(0)),
        }
    )
    with_history = days.withColumns(
        {
            "past_calls": F.coalesce(F.sum("calls_today").over(earlier), F.lit(0)),
            "past_promises": F.coalesce(F.sum("promises_today").over(earlier), F.lit(0)),
            "last_contact": F.max(F.when(F.col("calls_today") > 0, F.col("batch_date"))).over(earlier),
        }
    )
    return with_history.where(F.col("bucket").isNotNull()).select(
        "batch_date", "account_id", "bucket", "days_delinquent", "balance_due",
        F.col("past_calls").cast("double").alias("past_calls"),
        F.col("past_promises").cast("double").alias("past_promises"),
        F.coalesce(F.datediff("batch_date", "last_contact"), F.lit(0)).cast("double").alias("days_since_contact"),
        (F.col("calls_today") > 0).alias("reached"),
        (F.col("promises_today") > 0).alias("promised"),
    )


def _with_split(rows: DataFrame, train_share: float) -> DataFrame:
    days = rows.select("batch_date").distinct()
    ranked = days.withColumn("_rank", F.percent_rank().over(Window.orderBy("batch_date")))
    # One row per business day: small enough to broadcast at any data size.
    return rows.join(F.broadcast(ranked), "batch_date").withColumn(
        "split", F.when(F.col("_rank") < train_share, F.lit("train")).otherwise(F.lit("holdout"))
    ).drop("_rank")


def promise_propensity(queue: DataFrame, calls: DataFrame, train_share: float = TRAIN_SHARE) -> PropensityModel:
    """Fit on reached accounts of the earlier days; score every queued account-day.

    The account-days are written to the shared checkpoint folder first, since
    the model's stages, its evaluation and the scoring all read them.
    """
    spark = queue.sparkSession
    folder = scratch_folder(spark, "account-days")
    account_days(queue, calls).write.parquet(folder)
    rows = _with_split(spark.read.parquet(folder), train_share).withColumns(
        {
            "days_delinquent": F.coalesce(F.col("days_delinquent").cast("double"), F.lit(0.0)),
            "log_balance": F.log1p(F.greatest(F.coalesce("balance_due", F.lit(0.0)), F.lit(0.0))),
            "never_contacted": (F.col("past_calls") == 0).cast("double"),
            "label": F.col("promised").cast("double"),
        }
    )
    stages = [
        StringIndexer(inputCol="bucket", outputCol="bucket_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["bucket_idx"], outputCols=["bucket_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["bucket_vec", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    reached = rows.where(F.col("reached"))
    model = Pipeline(stages=stages).fit(reached.where(F.col("split") == "train"))
    scored = model.transform(rows).withColumn("propensity", vector_to_array("probability")[1])
    holdout = scored.where(F.col("reached") & (F.col("split") == "holdout"))
    auc = None
    if holdout.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(holdout)
    log.info("held-out AUC of the promise model: %s", auc)
    return PropensityModel(scored.select(*PROPENSITY_COLUMNS), auc)
