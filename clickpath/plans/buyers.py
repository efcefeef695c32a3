"""Which users are likely to order in the coming week.

How often a user will order follows from how often they act and order.  With that rate, the chance
of at least one order in a week is 1 - exp(-rate), which is what a binomial regression with a
complementary log-log link learns from the logarithms of a user's daily rates.  It is fitted on
the last whole week before the cutoff, whose outcome is known, with the rates before that week.
"""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.actions import ORDER, classify_actions
from clickpath.plans.common import load_actions
from clickpath.session import scratch_path

RATES = ["actions", "orders"]


def activity_before(at: datetime.datetime, horizon_days: int, prefix: str) -> list:
    """Per user: their actions and orders before ``at``, and whether they order within the horizon after it."""
    moment = lambda t: F.lit(str(t)).cast("timestamp_ntz")
    ordered, earlier = F.col("action_kind") == ORDER, F.col("action_ts") < moment(at)
    in_horizon = ~earlier & (F.col("action_ts") < moment(at + datetime.timedelta(days=horizon_days)))
    return [F.count_if(earlier).alias(f"{prefix}_actions"), F.count_if(earlier & ordered).alias(f"{prefix}_orders"),
            F.bool_or(ordered & in_horizon).alias(f"{prefix}_ordered")]


def likely_buyers(actions: DataFrame, cutoff: str, horizon_days: int = 7) -> DataFrame:
    """user_id, score and ordered for every user with an action before ``cutoff`` (a date, at 00:00).

    ``score`` estimates the probability of an order within ``horizon_days`` after the cutoff and
    is learned and computed from actions before it only; ``ordered`` tells what then happened.
    Where the week before has no user with an order, or none without, every score is that week's share.
    """
    spark, at = actions.sparkSession, datetime.datetime.fromisoformat(cutoff)
    before = at - datetime.timedelta(days=horizon_days)
    path = scratch_path(spark, "user-activity")
    classify_actions(actions).groupBy("user_id").agg(
        F.min("action_ts").alias("first"), *activity_before(before, horizon_days, "then"), *activity_before(at, horizon_days, "now")).write.parquet(path)
    users = spark.read.parquet(path)
    first = users.agg(F.min("first")).first()[0] or at

    def features(prefix: str, until: datetime.datetime) -> DataFrame:
        days = max(1.0, (until - first).total_seconds() / 86_400)  # that the log covers
        rates = [F.log((F.col(f"{prefix}_{name}") + 0.5) / days).alias(name) for name in RATES]
        rows = users.where(f"{prefix}_actions > 0").select("user_id", F.col(f"{prefix}_ordered").alias("ordered"), *rates)
        return VectorAssembler(inputCols=RATES, outputCol="features").transform(rows)

    known, rated = features("then", before).withColumn("label", F.col("ordered").cast("double")), features("now", at)
    share = known.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return rated.select("user_id", F.lit(share).alias("score"), "ordered")
    model = GeneralizedLinearRegression(family="binomial", link="cloglog", regParam=1e-6, predictionCol="score").fit(known)
    return model.transform(rated).select("user_id", "score", "ordered")


def next_week_buyers_job(spark: SparkSession, base: str, cutoff: str = "2026-03-24", horizon_days: int = 7) -> DataFrame:
    """Every user of the stored log with the chance that they order in the week from ``cutoff``."""
    return likely_buyers(load_actions(spark, base), cutoff, horizon_days)
