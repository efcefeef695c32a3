"""A key that very many rows share can be split over tasks."""

from pyspark.sql import functions as F

from clickpath.llm.frames import join_groups


def test_hot_key_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(200_000, numPartitions=8).select("id", F.when(F.col("id") % 20 != 0, 7).otherwise(F.col("id")).alias("key"))
        groups = rows.groupBy("key").agg(F.min("id").alias("first"))
        joined = join_groups(rows, groups, ["key"])
        assert joined.columns == ["id", "key", "first"]
        found = joined.collect()
        assert len(found) == 200_000 and all(r["first"] == (1 if r["key"] == 7 else r["id"]) for r in found)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
