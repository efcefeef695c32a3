"""What visitors come back for, search for and look at together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickpath.functions import millis_between
from clickpath.operators.actions import KIND_COLUMNS, ORDER, action_kind, filter_clicks, is_click, session_actions
from clickpath.operators.ranking import top_n_per_group
from clickpath.operators.sessions import by_session_day, session_moments
from clickpath.plans.common import load_actions
from clickpath.sources import read_actions, read_cities


def user_retention_by_cohort(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    days = actions.select("user_id", F.to_date("action_ts").alias("day")).distinct()
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = (first.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no"))
              .agg(F.count("*").alias("active_users")))
    # Everyone in a cohort is active on its first day.
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "day_no", cohort.alias("cohort_users"), "active_users",
                         (F.col("active_users") / cohort).alias("retention"))


def also_viewed_products(actions: DataFrame, k: int = 10, part_size: int = 500) -> DataFrame:
    """For each product, the k others clicked in the most sessions that also clicked it.

    A session holds each product once; each pair is counted one way round and then
    listed both ways.  A session with more than ``part_size`` products, such as a
    crawler's, is paired in several parts, so that no task holds all its pairs.
    """
    views = (filter_clicks(actions).filter(F.col("click_product_id").isNotNull())
             .select("session_id", F.col("click_product_id").alias("a")).distinct())
    views = views.withColumn("parts", F.ceil(F.count("*").over(Window.partitionBy("session_id")) / part_size))
    firsts = views.select("session_id", "a", F.pmod(F.xxhash64("a"), "parts").alias("part"))
    others = views.select("session_id", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = firsts.join(others, ["session_id", "part"]).filter("a < b").groupBy("a", "b").agg(F.count("*").alias("shared_sessions"))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("also_product_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("also_product_id")))
    ranked = top_n_per_group(pairs.select(F.inline(both), "shared_sessions"), ["product_id"],
                             [F.desc("shared_sessions"), F.asc("also_product_id")], k)
    return ranked.select("product_id", "rank", "also_product_id", "shared_sessions")


def daily_traffic_report(site: DataFrame, app: DataFrame, cities: DataFrame) -> DataFrame:
    """Per day, channel and area: actions, visitors, sessions, orders and buyers, with totals named 'all'.

    Each session first shrinks to a row per day and area, and only these rows are
    repeated for the totals.  Actions of unknown cities count in the totals alone.
    """
    def visits_of(actions, channel):
        days = actions if "day" in actions.columns else actions.withColumn("day", F.to_date("action_ts"))
        return days.groupBy("session_id", "day", "city_id", "user_id").agg(
            F.count("*").alias("actions"), F.count_if(action_kind() == ORDER).alias("orders")).withColumn("channel", F.lit(channel))

    visits = visits_of(site, "site").unionByName(visits_of(app, "app")).join(cities.select("city_id", "area"), "city_id", "left")
    levels = (visits.withColumn("channel", F.explode(F.array("channel", F.lit("all"))))
              .withColumn("area", F.explode(F.array("area", F.lit("all")))).filter("area IS NOT NULL"))
    buyer = F.when(F.col("orders") > 0, F.col("user_id"))
    report = levels.groupBy("day", "channel", "area").agg(
        F.sum("actions").alias("actions"), F.count_distinct("user_id").alias("visitors"),
        F.count_distinct("session_id").alias("sessions"), F.sum("orders").alias("orders"), F.count_distinct(buyer).alias("buyers"))
    return report.withColumn("conversion", F.col("buyers") / F.col("visitors"))


@F.pandas_udf(StringType())
def plain_keyword(text: pd.Series) -> pd.Series:
    """Unicode form NFKC, lower case, single spaces; Spark has no function for the first."""
    return text.map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFKC", t).lower().split()))


def search_keyword_report(actions: DataFrame) -> DataFrame:
    """Per keyword: searches, users, and searches followed by a click before the session's next search.

    Sessions are ordered by second, one day at a time.  Clicks before a day's first
    search follow the last search of an earlier day; a small table of days tells which.
    """
    if "keyword" not in actions.columns:
        actions = actions.withColumn("keyword", plain_keyword("search_keyword"))
    day = Window.partitionBy("session_id", "day")
    searched = F.when(F.col("keyword") != "", F.col("action_ts"))
    events = by_session_day(actions, "user_id", "keyword", "click_category_id").select(
        "session_id", "day", "action_ts", "user_id", "keyword", is_click().alias("click"),
        F.max(searched).over(day.orderBy("action_ts")).alias("latest"))
    early = F.max(F.col("click") & F.col("latest").isNull())
    days = events.groupBy("session_id", "day").agg(early.alias("early"), F.max("latest").alias("last"))
    later = Window.partitionBy("session_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    next_is_click = F.when(F.col("early"), True).when(F.col("last").isNotNull(), False)
    days = days.select("session_id", "day", "last", F.last(next_is_click, ignorenulls=True).over(later).alias("clicked_later"))
    same_day = F.max("click").over(Window.partitionBy("session_id", "day", "latest"))
    searches = events.withColumn("clicked", same_day).filter("keyword != ''").join(days, ["session_id", "day"])
    clicked = F.col("clicked") | ((F.col("latest") == F.col("last")) & F.coalesce("clicked_later", F.lit(False)))
    return (searches.groupBy("keyword")
            .agg(F.count("*").alias("search_count"), F.count_distinct("user_id").alias("user_count"),
                 F.count_if(clicked).alias("clicked_count"))
            .withColumn("click_rate", F.col("clicked_count") / F.col("search_count")))


def session_gap_split(actions: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Every action with its visit: a session is cut wherever ``gap`` or more passes without an action.

    Windows run per session and day; a table of each day's visit ends carries
    visits over midnight.
    """
    idle = F.col("next_action_ts") >= F.col("action_ts") + F.expr(f"INTERVAL {gap}")
    moments = session_moments(actions).withColumn("end", F.col("before") + F.col("n")).withColumn("last", F.coalesce(idle, F.lit(True)))
    ends = F.when(F.col("last"), F.col("end"))
    earlier = Window.partitionBy("session_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("session_id", "day").agg(F.count(ends).alias("visits"), F.max(ends).alias("end")).select(
        "session_id", "day", F.coalesce(F.sum("visits").over(earlier), F.lit(0)).alias("visits_before"),
        F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("ended_before"))
    same_day = Window.partitionBy("session_id", "day").orderBy("action_ts", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = moments.withColumns({"visits": F.count(ends).over(same_day), "start": F.max(ends).over(same_day)}).join(
        days, ["session_id", "day"])
    dwell = F.when(F.col("i") < F.col("n"), F.lit(0)).when(~F.col("last"), millis_between("action_ts", "next_action_ts"))
    seq = F.col("before") - F.coalesce("start", "ended_before") + F.col("i")
    return placed.withColumn("i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))).select(
        "session_id", (F.col("visits_before") + F.col("visits") + 1).cast("int").alias("visit_no"), seq.cast("int").alias("seq"),
        "page_id", "action_ts", dwell.cast("long").alias("dwell_ms"))


# ---------------------------------------------------------------- jobs

def user_retention_by_cohort_job(spark: SparkSession, base: str) -> DataFrame:
    return user_retention_by_cohort(load_actions(spark, base))


def also_viewed_products_job(spark: SparkSession, base: str) -> DataFrame:
    return also_viewed_products(load_actions(spark, base))


def search_keyword_report_job(spark: SparkSession, base: str) -> DataFrame:
    raw = read_actions(spark, base).withColumn("keyword", plain_keyword("search_keyword"))
    return search_keyword_report(session_actions(raw, "user_id", "keyword", "click_category_id"))


def session_gap_split_job(spark: SparkSession, base: str) -> DataFrame:
    """Visits over the actions of the site and the app together."""
    both = read_actions(spark, base).union(read_actions(spark, base, "app_visit_action"))
    return session_gap_split(session_actions(both))


def daily_traffic_report_job(spark: SparkSession, base: str) -> DataFrame:
    site, app = (session_actions(read_actions(spark, base, log), "user_id", "city_id", *KIND_COLUMNS)
                 for log in ("user_visit_action", "app_visit_action"))
    return daily_traffic_report(site, app, read_cities(spark, base))
