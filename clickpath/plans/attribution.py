"""Which ads bring orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.times import ntz_millis
from clickpath.operators.actions import ORDER, action_kind
from clickpath.operators.clicks import valid_clicks
from clickpath.plans.common import load_actions
from clickpath.sources import read_ad_feed

HOUR_MS = 3_600_000


def ad_order_attribution(actions: DataFrame, clicks: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Credit each order to the user's last ad click at most ``lookback_hours`` before it.

    Time is cut into blocks of the lookback's length, and a click stands in its
    own block and the next, so a window holds two blocks of one user's clicks
    and not the whole history.  Action times are read as UTC.
    """
    length = lookback_hours * HOUR_MS
    block = F.floor(F.col("ms") / length)
    clicked = (clicks.groupBy(F.col("userid").alias("user"), F.col("epoch_ms").alias("ms")).agg(F.min("adid").alias("adid"))
               .select("user", F.explode(F.array(block, block + 1)).alias("block"), "ms", "adid", F.lit(0).cast("long").alias("orders")))
    ordered = (actions.filter(action_kind() == ORDER)
               .groupBy(F.col("user_id").cast("string").alias("user"), ntz_millis("action_ts").alias("ms")).agg(F.count("*").alias("orders"))
               .select("user", block.alias("block"), "ms", F.lit(None).cast("string").alias("adid"), "orders"))
    latest = F.max(F.when(F.col("adid").isNotNull(), F.struct("ms", "adid"))).over(Window.partitionBy("user", "block").orderBy("ms"))
    credited = (clicked.union(ordered).withColumn("click", latest)
                .filter((F.col("orders") > 0) & (F.col("ms") - F.col("click.ms") <= length))
                .groupBy("click.adid").agg(F.sum("orders").alias("order_count")))
    return (clicks.groupBy("adid").agg(F.count("*").alias("click_count")).join(credited, "adid", "left")
            .select("adid", "click_count", F.coalesce("order_count", F.lit(0)).alias("order_count"))
            .withColumn("orders_per_click", F.col("order_count") / F.col("click_count")))


def ad_order_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_order_attribution(load_actions(spark, base), valid_clicks(read_ad_feed(spark, base), keep_epoch=True))
