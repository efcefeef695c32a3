import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath.operators.actions import valid_actions
from clickpath.plans.buyers import likely_buyers, next_week_buyers_job
from clickpath.plans.common import load_actions
from clickpath.schemas import ACTIONS


def auc(rows, value):
    """The chance that a user who ordered has a higher ``value`` than one who did not; ties count half."""
    rank = F.avg("row").over(Window.partitionBy(value))
    ranked = rows.withColumn("row", F.row_number().over(Window.orderBy(value))).withColumn("rank", rank)
    total, n, m = ranked.agg(F.sum(F.when(F.col("ordered"), F.col("rank"))), F.count_if("ordered"), F.count_if(~F.col("ordered"))).first()
    return (total - n * (n + 1) / 2) / (n * m)


def test_ranks_no_worse_than_activity_and_meets_the_share(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")  # smaller tables have too few users who order
    scored = next_week_buyers_job(spark, base).cache()
    before = load_actions(spark, base).where("action_ts < timestamp_ntz'2026-03-24'").groupBy("user_id").agg(F.count("*").alias("n"))
    assert scored.count() == before.count() == scored.select("user_id").distinct().count()
    mean, share, least, most = scored.agg(F.avg("score"), F.avg(F.col("ordered").cast("int")), F.min("score"), F.max("score")).first()
    by_score, by_activity = auc(scored, "score"), auc(scored.join(before, "user_id"), "n")
    assert 0 <= least and most <= 1 and abs(mean / share - 1) < 0.25
    assert by_score >= by_activity - 0.02


def made_up(spark, rows):
    """Made-up actions of (user, time, ordered categories)."""
    full = [(t[:10], u, "s", 1, t, None, None, None, o, None, None, None, 1) for u, t, o in rows]
    return valid_actions(spark.createDataFrame(full, ACTIONS))


def test_outcomes_at_the_edges(spark):
    rows = [(1, "2026-03-23 23:59:59", None), (1, "2026-03-24 00:00:00", "5"), (2, "2026-03-02 10:00:00", "5"), (2, "2026-03-31 00:00:00", "5"),
            (3, "2026-03-20 10:00:00", None), (3, "2026-03-30 23:59:59", ""), (4, "2026-03-24 00:00:00", "5")]
    scored = likely_buyers(made_up(spark, rows), "2026-03-24").collect()
    assert {r.user_id: r.ordered for r in scored} == {1: True, 2: False, 3: True}
    assert likely_buyers(made_up(spark, []), "2026-03-24").count() == 0


@pytest.mark.parametrize("later", ["9", None])
def test_scores_use_nothing_after_the_cutoff(spark, data_dir, later):
    actions = load_actions(spark, os.path.join(data_dir, "sf0.001"))
    past = actions.where("action_ts < timestamp_ntz'2026-03-24'")
    future = actions.where("action_ts >= timestamp_ntz'2026-03-24'").withColumn("order_category_ids", F.lit(later))
    scores = lambda rows: {r.user_id: round(r.score, 9) for r in likely_buyers(rows, "2026-03-24").collect()}
    assert scores(past) == scores(past.unionByName(future))
