"""Ingestion of the raw log and the dimension tables into managed tables.

The cleaned log is partitioned by day, so analyses bounded in time read only
the days they need; rows with an unusable action time are kept beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions import nullif_sentinel, parse_strict_time, split_ids
from clickpath.operators.actions import rejected_actions, valid_actions, valid_actions_by_day
from clickpath.plans.common import DEFAULT_DATABASE, job_database
from clickpath.schemas import LIST_COLUMNS
from clickpath.sinks import replace_table
from clickpath.sources import read_actions, read_cities, read_products, read_users


def clean_actions(raw: DataFrame) -> DataFrame:
    """Valid actions typed for analysis: day as a date, parsed time, -1 ids as
    null and the four comma lists as arrays of trimmed, non-empty items."""
    valid = valid_actions_by_day(raw)
    return valid.select(
        F.try_to_date("date", "yyyy-MM-dd").alias("day"),
        "user_id", "session_id", "page_id", "action_ts", "search_keyword",
        nullif_sentinel("click_category_id").alias("click_category_id"),
        nullif_sentinel("click_product_id").alias("click_product_id"),
        *[split_ids(c).alias(c) for c in LIST_COLUMNS],
        "city_id",
    )


def ingest_action_log(raw: DataFrame, database: str = DEFAULT_DATABASE,
                      table: str = "user_visit_action_clean",
                      rejects_table: str = "user_visit_action_rejects") -> DataFrame:
    """Write the cleaned log partitioned by day, and its rejects beside it."""
    replace_table(rejected_actions(raw), rejects_table, database)
    return replace_table(clean_actions(raw), table, database, partition_by=["day"], gathered=True)


def action_log_quality_by_day(raw: DataFrame) -> DataFrame:
    """Per stored date text: all rows, distinct rows, bad-time and null-click-id rows."""
    cols = raw.columns
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    bad_time = parse_strict_time("action_time").isNull()
    null_ids = F.col("click_category_id").isNull() | F.col("click_product_id").isNull()
    return distinct.groupBy("date").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(bad_time).alias("bad_time_rows"),
        F.count_if(null_ids).alias("null_click_id_rows"),
    )


# ---------------------------------------------------------------- jobs

def ingest_action_log_job(spark: SparkSession, base: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return ingest_action_log(read_actions(spark, base), job_database(spark, database)).select(
        "day", "user_id", "session_id", "page_id", "action_ts", "search_keyword", "click_category_id",
        "click_product_id", *LIST_COLUMNS, "city_id")


def action_log_rejects_job(spark: SparkSession, base: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The rows that ingestion wrote beside the clean log."""
    database = job_database(spark, database)
    ingest_action_log(read_actions(spark, base), database)
    return spark.table(f"{database}.user_visit_action_rejects")


def action_log_quality_by_day_job(spark: SparkSession, base: str) -> DataFrame:
    return action_log_quality_by_day(read_actions(spark, base))


def replace_user_info_job(spark: SparkSession, base: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return replace_table(read_users(spark, base).distinct(), "user_info", job_database(spark, database))


def replace_product_info_job(spark: SparkSession, base: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return replace_table(read_products(spark, base).distinct(), "product_info", job_database(spark, database))


def replace_city_info_job(spark: SparkSession, base: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return replace_table(read_cities(spark, base).distinct(), "city_info", job_database(spark, database))


def filter_time_range_job(spark: SparkSession, base: str, start: str | None = "2026-03-08",
                          end: str | None = "2026-03-14") -> DataFrame:
    from clickpath.operators.actions import filter_time_range
    return filter_time_range(valid_actions(read_actions(spark, base)), start, end).drop("action_ts")


def filter_time_range_exclusive_end_job(spark: SparkSession, base: str, start: str | None = "2026-03-08",
                                        end: str | None = "2026-03-14") -> DataFrame:
    from clickpath.operators.actions import filter_time_range
    return filter_time_range(valid_actions(read_actions(spark, base)), start, end,
                             whole_end_day=False).drop("action_ts")


def filter_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    from clickpath.operators.actions import filter_clicks
    return filter_clicks(valid_actions(read_actions(spark, base))).select(
        "session_id", "user_id", "page_id", "action_ts", "click_category_id", "click_product_id")
