"""The action log is shuffled once, in few columns, and exact repeats still count once."""

import re

import pytest
from fixtures import action_frame
from pyspark.sql import functions as F

from clickpath.operators.actions import session_actions, valid_actions, valid_actions_by_day
from clickpath.sources import table_path


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    for name in ("user_visit_action", "app_visit_action"):
        action_frame(spark).write.parquet(table_path(folder, name))
    spark.createDataFrame([(1, "a", "b")], "city_id bigint, city_name string, area string").write.parquet(table_path(folder, "city_info"))
    spark.createDataFrame([("t", "{\"targetPageFlow\": \"1,2\"}")], "task_id string, condition string").write.parquet(table_path(folder, "analysis_tasks"))
    return folder


def test_only_exact_repeats_are_one(spark):
    """Made-up clicks of one second and page: a repeat, and two that differ only in which id is missing."""
    row = ("2026-03-01", 1, "s", 5, "2026-03-01 10:00:00", None, 7, None, None, None, None, None, 1)
    other = row[:6] + (None, 7) + row[8:]
    raw = spark.createDataFrame([row, row, other], action_frame(spark).schema)
    assert session_actions(raw).count() == valid_actions(raw).count() == valid_actions_by_day(raw).count() == 2


def test_a_day_is_written_from_few_places(spark):
    rows = valid_actions_by_day(action_frame(spark), parts=1).select("date", F.spark_partition_id().alias("place")).distinct().collect()
    assert len(rows) == len({r["date"] for r in rows}) == 2


def test_an_hour_of_a_session_stays_together(spark):
    """Made-up actions of one session, one in each minute of two hours."""
    row = ("2026-03-01", 1, "s", 5, None, None, 7, 7, None, None, None, None, 1)
    times = [f"2026-03-01 {h}:{m:02}:00" for h in (10, 11) for m in range(60)]
    raw = spark.createDataFrame([row[:4] + (t,) + row[5:] for t in times], action_frame(spark).schema)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        places = valid_actions_by_day(raw).select(F.hour("action_ts").alias("hour"), F.spark_partition_id().alias("place")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(places) == 2
