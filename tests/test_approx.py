"""Approximate queries against exact brute-force answers."""

import math
import os

from pyspark.sql import functions as F

from clickpath.operators.actions import filter_clicks
from clickpath.plans import ads, categories, pages
from clickpath.plans.common import load_actions
from clickpath.operators.clicks import valid_clicks
from clickpath.sources import read_ad_feed


def test_category_distinct_users_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    actions = load_actions(spark, base)
    approx = {r["category_id"]: r["distinct_users"] for r in categories.category_distinct_users_approx(actions).collect()}
    exact = {r[0]: r[1] for r in filter_clicks(actions).groupBy(F.col("click_category_id").cast("string"))
             .agg(F.countDistinct("user_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_area_distinct_users_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    clicks = valid_clicks(read_ad_feed(spark, base))
    approx = {(r["day"], r["area"]): r["distinct_users"]
              for r in ads.ad_distinct_users_by_area_approx(clicks).collect()}
    exact = {(r[0], r[1]): r[2] for r in clicks.groupBy("day", "area").agg(F.countDistinct("userid")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_median_dwell_rank_within_one_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    actions = load_actions(spark, base)
    medians = {r["page_id"]: (r["samples"], r["median_dwell_ms"])
               for r in pages.page_dwell_median_approx(actions).collect()}
    samples = {}
    for r in pages.page_dwell_times(actions).select("page_id", "dwell_ms").collect():
        samples.setdefault(r[0], []).append(r[1])
    assert medians.keys() == samples.keys()
    for page, values in samples.items():
        values.sort()
        n, med = medians[page]
        assert n == len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == med]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
