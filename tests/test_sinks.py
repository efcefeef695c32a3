"""Batch sinks: managed-table replace, JDBC append and text publishing round trips."""

import os

import pytest

from clickpath.functions import with_task_id
from clickpath.sinks import append_jdbc, append_table, publish_lines, replace_table
from clickpath.sinks.batch_stores import MemberSet


def test_replace_and_append_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert replace_table(df, "sink_test", "clickpath_test").count() == 2
    assert replace_table(df.limit(1), "sink_test", "clickpath_test").count() == 1
    assert append_table(df, "sink_test", "clickpath_test").count() == 3


def test_failed_replace_leaves_the_old_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id long, v string")
    replace_table(df, "kept", "clickpath_test", ["v"])
    with pytest.raises(Exception, match="made to fail"):
        replace_table(df.selectExpr("id", "IF(id = 3, raise_error('made to fail'), v) AS v"), "kept", "clickpath_test")
    assert sorted(map(tuple, spark.table("clickpath_test.kept").select("id", "v").collect())) == [(1, "a"), (2, "b"), (3, "b")]
    assert replace_table(df.where("id = 2"), "kept", "clickpath_test", ["v"]).collect() == [(2, "b")]
    assert [t.name for t in spark.catalog.listTables("clickpath_test") if "kept" in t.name] == ["kept"]


def test_jdbc_append_round_trip(spark, scratch):
    # An in-process Derby database that only this JVM sees.
    url = f"jdbc:derby:{os.path.join(scratch, 'derby')};create=true"
    rows = with_task_id(spark.createDataFrame([("1", 5), ("2", 3)], "category_id string, click_count long"), "t1")
    append_jdbc(rows, url, "category_top10", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, num_partitions=2)
    append_jdbc(rows, url, "category_top10", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = spark.read.jdbc(url, "category_top10", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.count() == 4 and {r[-1] for r in back.select(*[c for c in back.columns if c.lower() == "task_id"]).collect()} == {"t1"}


def test_publish_lines_round_trip(spark, scratch):
    path = os.path.join(scratch, "lines")
    publish_lines(spark.createDataFrame([("1 a b 3 4",)], "line string"), path=path)
    assert [r[0] for r in spark.read.text(path).collect()] == ["1 a b 3 4"]


def test_member_set_adds_idempotently(spark, scratch):
    members = MemberSet(spark, os.path.join(scratch, "set"), "userid string")
    members.add(spark.createDataFrame([("a",), ("b",)], "userid string"), "userid", 0)
    members.add(spark.createDataFrame([("b",), ("c",)], "userid string"), "userid", 1)
    members.add(spark.createDataFrame([("b",), ("c",)], "userid string"), "userid", 1)
    assert sorted(r[0] for r in members.members().select("userid").collect()) == ["a", "b", "c"]
