"""Inputs shared by the action-log analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators.actions import filter_time_range, session_actions, valid_actions
from clickpath.session import scratch_path
from clickpath.sinks import append_table, ensure_database
from clickpath.sources import read_actions

DEFAULT_DATABASE = "clickpath"

# Task id stamped on results of a run that was not given one.
UNNAMED_TASK = "00000000-0000-0000-0000-000000000000"


def load_actions(spark: SparkSession, base: str) -> DataFrame:
    """Valid actions of the stored log."""
    return valid_actions(read_actions(spark, base))


def load_session_actions(spark: SparkSession, base: str, *more: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Valid actions of the stored log for analyses of sessions; the optional time bounds reach the scan."""
    return session_actions(filter_time_range(read_actions(spark, base), start, end), *more)


def job_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """The database for a job's tables, created if it is missing."""
    ensure_database(spark, database, scratch_path(spark, f"{database}-tables"))
    return database


def keep_result(result: DataFrame, table: str, database: str) -> DataFrame:
    """Append a run's rows to its result table and return those rows alone, computed once."""
    spark = result.sparkSession
    path = scratch_path(spark, table)
    result.write.parquet(path)
    rows = spark.read.schema(result.schema).parquet(path)
    append_table(rows, table, database)
    return rows
