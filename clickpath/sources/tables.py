"""Batch readers.  Each binds a stored table to its declared schema, so a
job never depends on schema inference and Parquet scans prune to the
columns a plan uses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def _read(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_actions(spark: SparkSession, base: str, name: str = "user_visit_action") -> DataFrame:
    """The raw user action log with its 13 declared columns."""
    return _read(spark, base, name, schemas.ACTIONS)


def read_users(spark: SparkSession, base: str, name: str = "user_info") -> DataFrame:
    return _read(spark, base, name, schemas.USERS)


def read_products(spark: SparkSession, base: str, name: str = "product_info") -> DataFrame:
    return _read(spark, base, name, schemas.PRODUCTS)


def read_cities(spark: SparkSession, base: str, name: str = "city_info") -> DataFrame:
    return _read(spark, base, name, schemas.CITIES)


def read_ad_feed(spark: SparkSession, base: str, name: str = "ad_click_log") -> DataFrame:
    """Stored records of the ad-click feed: line, arrival time and feed position."""
    return _read(spark, base, name, schemas.AD_FEED)


def read_blocklist(spark: SparkSession, base: str, name: str = "blocked_users_manual") -> DataFrame:
    """The hand-kept list of users blocked from the ad feed."""
    return _read(spark, base, name, schemas.BLOCKLIST)


def read_tasks(spark: SparkSession, base: str, name: str = "analysis_tasks") -> DataFrame:
    """Submitted analysis runs with their JSON conditions."""
    return _read(spark, base, name, schemas.TASKS)


def scan_actions(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Valid actions from the cleaned log in the catalog, in the form that every analysis takes."""
    lists = [F.array_join(c, ",").alias(c) for c in schemas.LIST_COLUMNS]
    return spark.table(f"{database}.{table}" if database else table).select(
        "session_id", "user_id", "page_id", "action_ts", "search_keyword", "click_category_id", "click_product_id", *lists, "city_id")
