"""Category analyses: hot categories, their top sessions, and breakdowns.

A category is *touched* once by a click on it and once per item of an order
or payment list (repeats count each time).  Category ids are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.actions import (
    CLICK,
    ORDER,
    PAY,
    action_kind,
    classify_actions,
    explode_categories,
    filter_clicks,
    filter_time_range,
    touched_products,
)
from clickpath.operators.ranking import top_k, top_n_per_group
from clickpath.plans.common import DEFAULT_DATABASE, UNNAMED_TASK, job_database, keep_result, load_actions
from clickpath.sources import read_cities, read_products, read_users



def hot_category_order():
    """Hot-category order: clicks, orders, payments descending, then id as text."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Touches per (category, action kind)."""
    return (explode_categories(actions, keep=())
            .groupBy("category_id", "action_kind")
            .agg(F.count(F.lit(1)).alias("action_count")))


def category_funnel_counts(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Click, order and payment touches side by side per category, 0 where absent."""
    touches = explode_categories(actions, keep=by)
    kind = F.col("action_kind")
    return touches.groupBy(*by, "category_id").agg(
        F.count_if(kind == CLICK).alias("click_count"),
        F.count_if(kind == ORDER).alias("order_count"),
        F.count_if(kind == PAY).alias("pay_count"),
    )


def category_conversion_rates(actions: DataFrame) -> DataFrame:
    """Funnel counts with orders per click and payments per order (null on a zero divisor)."""
    counts = category_funnel_counts(actions)
    return counts.withColumns({
        "order_per_click": F.try_divide(F.col("order_count").cast("double"), F.col("click_count").cast("double")),
        "pay_per_order": F.try_divide(F.col("pay_count").cast("double"), F.col("order_count").cast("double")),
    })


def category_session_clicks(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clicks per (category, session)."""
    return (filter_clicks(actions)
            .select(*by, F.col("click_category_id").cast("string").alias("category_id"), "session_id")
            .groupBy(*by, "category_id", "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def category_top10(actions: DataFrame, start: str | None = None, end: str | None = None,
                   k: int = 10, task_id: str = UNNAMED_TASK) -> DataFrame:
    """The k hottest categories in a time range: clicks, then orders, then
    payments (all descending), then category id as text."""
    counts = category_funnel_counts(filter_time_range(actions, start, end))
    ranked = top_k(counts, hot_category_order(), k)
    return ranked.select(F.lit(task_id).alias("task_id"), "rank", "category_id",
                         "click_count", "order_count", "pay_count")


def category_top10_sessions(actions: DataFrame, start: str | None = None, end: str | None = None,
                            k: int = 10, n: int = 10, task_id: str = UNNAMED_TASK) -> DataFrame:
    """For each of the k top categories, the n sessions with most clicks on it.

    One aggregate per (category, session) with its click, order and payment
    touches feeds both the category ranking and the session ranking, so the
    log is deduplicated once; the top list (k rows) is broadcast into a semi
    join ahead of the per-category session ranking.
    """
    touches = explode_categories(filter_time_range(actions, start, end), keep=("session_id",))
    kind = F.col("action_kind")
    per_session = touches.groupBy("category_id", "session_id").agg(
        F.count_if(kind == CLICK).alias("click_count"),
        F.count_if(kind == ORDER).alias("order_count"),
        F.count_if(kind == PAY).alias("pay_count"))
    totals = per_session.groupBy("category_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("click_count", "order_count", "pay_count")])
    top = top_k(totals, hot_category_order(), k).select("category_id")
    clicked = (per_session.filter(F.col("click_count") > 0)
               .select("category_id", "session_id", "click_count")
               .join(F.broadcast(top), "category_id", "left_semi"))
    ranked = top_n_per_group(clicked, ["category_id"], [F.desc("click_count"), F.asc("session_id")], n)
    return ranked.select(F.lit(task_id).alias("task_id"), "category_id", "rank", "session_id", "click_count")


def top_category_click_total(actions: DataFrame, start: str | None = None, end: str | None = None,
                             k: int = 10) -> DataFrame:
    """Number of in-range clicks on the k top categories: the sum of their click counts."""
    top = category_top10(actions, start, end, k)
    return top.agg(F.coalesce(F.sum("click_count"), F.lit(0)).cast("long").alias("click_count"))


def daily_category_top10(actions: DataFrame, k: int = 10) -> DataFrame:
    """For each day of action time, the k hottest categories."""
    dated = actions.withColumn("day", F.to_date("action_ts"))
    counts = category_funnel_counts(dated, by=("day",))
    ranked = top_n_per_group(counts, ["day"], hot_category_order(), k)
    return ranked.select("day", "rank", "category_id", "click_count", "order_count", "pay_count")


def product_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, ordered items and paid items per product id (text)."""
    touches = actions.select(action_kind().alias("action_kind"),
                             F.explode(touched_products()).alias("product_id"))
    kind = F.col("action_kind")
    return touches.groupBy("product_id").agg(
        F.count_if(kind == CLICK).alias("click_count"),
        F.count_if(kind == ORDER).alias("order_count"),
        F.count_if(kind == PAY).alias("pay_count"),
    )


def category_distinct_users_approx(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clicking users per category (HyperLogLog++, mergeable map-side)."""
    return (filter_clicks(actions)
            .groupBy(F.col("click_category_id").cast("string").alias("category_id"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("distinct_users")))


def age_band(age) -> "F.Column":
    """'10-19' .. '50-59' by age; 'unknown' when null or outside 10 to 59."""
    decade = F.floor(age / F.lit(10)).cast("int")
    label = F.concat(decade.cast("string"), F.lit("0-"), decade.cast("string"), F.lit("9"))
    return F.when(age.isNotNull() & (age >= 10) & (age <= 59), label).otherwise(F.lit("unknown"))


def category_clicks_by_age_band(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks per category and the clicking user's age band.

    Clicks are first counted per (category, user), so a user with a huge
    share of all clicks reaches the join as a handful of rows.
    """
    per_user = (filter_clicks(actions)
                .groupBy(F.col("click_category_id").cast("string").alias("category_id"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    ages = users.select("user_id", "age").dropDuplicates(["user_id"])
    joined = per_user.join(ages, "user_id", "left")
    return (joined.groupBy("category_id", age_band(F.col("age")).alias("age_band"))
            .agg(F.sum("n").cast("long").alias("click_count")))


def area_product_top3(actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """In each area, the k most-clicked products with name and stock status."""
    clicks = filter_clicks(actions).filter(F.col("click_product_id").isNotNull())
    per_city = clicks.groupBy("city_id", F.col("click_product_id").alias("product_id")) \
        .agg(F.count(F.lit(1)).alias("n"))
    per_area = (per_city.join(cities.select("city_id", "area"), "city_id")
                .groupBy("area", "product_id").agg(F.sum("n").cast("long").alias("click_count")))
    ranked = top_n_per_group(per_area, ["area"], [F.desc("click_count"), F.asc("product_id")], k)
    status = F.get_json_object("extend_info", "$.product_status")
    named = products.select("product_id", "product_name",
                            F.when(status == "0", "own").when(status == "1", "third_party")
                            .alias("product_status"))
    return (ranked.join(named, "product_id", "left")
            .select("area", "rank", "product_id", "product_name", "product_status", "click_count"))


# ---------------------------------------------------------------- jobs

def category_top10_job(spark: SparkSession, base: str, start: str | None = None,
                       end: str | None = None, k: int = 10, task_id: str = UNNAMED_TASK,
                       database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rank the categories and append the run's rows to ``category_top10``."""
    result = category_top10(load_actions(spark, base), start, end, k, task_id)
    return keep_result(result, "category_top10", job_database(spark, database))


def category_top10_sessions_job(spark: SparkSession, base: str, start: str | None = None,
                                end: str | None = None, k: int = 10, n: int = 10,
                                task_id: str = UNNAMED_TASK, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rank the sessions and append the run's rows to ``category_top10_session_count``."""
    result = category_top10_sessions(load_actions(spark, base), start, end, k, n, task_id)
    return keep_result(result, "category_top10_session_count", job_database(spark, database))


def category_action_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return category_action_counts(load_actions(spark, base))


def category_funnel_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return category_funnel_counts(load_actions(spark, base))


def category_session_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    return category_session_clicks(load_actions(spark, base))


def category_conversion_rates_job(spark: SparkSession, base: str) -> DataFrame:
    return category_conversion_rates(load_actions(spark, base))


def top_category_click_total_job(spark: SparkSession, base: str, start: str | None = None,
                                 end: str | None = None) -> DataFrame:
    return top_category_click_total(load_actions(spark, base), start, end)


def daily_category_top10_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_category_top10(load_actions(spark, base))


def product_action_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return product_action_counts(load_actions(spark, base))


def category_distinct_users_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return category_distinct_users_approx(load_actions(spark, base))


def category_clicks_by_age_band_job(spark: SparkSession, base: str) -> DataFrame:
    return category_clicks_by_age_band(load_actions(spark, base), read_users(spark, base))


def area_product_top3_job(spark: SparkSession, base: str) -> DataFrame:
    return area_product_top3(load_actions(spark, base), read_cities(spark, base),
                             read_products(spark, base))


def classify_actions_job(spark: SparkSession, base: str) -> DataFrame:
    actions = load_actions(spark, base)
    return classify_actions(actions).drop("action_ts")


def explode_categories_job(spark: SparkSession, base: str) -> DataFrame:
    return explode_categories(load_actions(spark, base))
