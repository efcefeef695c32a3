"""Options of the click parser and counters, and the small feed helpers."""

import datetime

import pytest
from pyspark.sql import functions as F

from clickpath.functions.ids import is_present
from clickpath.operators.blacklist import drop_blacklisted
from clickpath.operators.clicks import parse_ad_clicks
from clickpath.plans import ads
from clickpath.schemas import AD_FEED
from clickpath.sinks import preview
from clickpath.streaming.jobs import sort_trend


def feed(spark, lines):
    """Made-up feed records."""
    return spark.createDataFrame([(line, datetime.datetime(2026, 3, 1), 0, i) for i, line in enumerate(lines)], AD_FEED)


GOOD = ["1772323200100 north a 1 9", "1772323200900 north a 1 9", "1772323201000 north a 1 9", "1772323201000 north b 2 9"]


def test_counts_by_second(spark):
    clicks = parse_ad_clicks(feed(spark, GOOD))
    found = {(r.second.second, r.city): r.click_count for r in ads.ad_daily_city_counts(clicks, "second").collect()}
    assert found == {(0, "a"): 2, (1, "a"): 1, (1, "b"): 1}
    assert [r.userid for r in ads.ad_blacklist_running(clicks, 1, "second").collect()] == ["1"]
    assert [r.userid for r in ads.ad_blacklist_running(clicks, 2).collect()] == ["1"]
    assert ads.ad_blacklist_running(clicks, 2, "second").count() == 0
    with pytest.raises(ValueError):
        ads.ad_daily_city_counts(clicks, "hour")


@pytest.mark.parametrize("line", ["1772323200100 north a 1", "soon north a 1 9", None])
def test_strict_parsing_fails_on_a_bad_line(spark, line):
    assert parse_ad_clicks(feed(spark, GOOD), strict=True).count() == 4
    assert parse_ad_clicks(feed(spark, [*GOOD, line])).count() == 4
    with pytest.raises(Exception, match="not a click"):
        parse_ad_clicks(feed(spark, [*GOOD, line]), strict=True).collect()


def test_small_helpers(spark, capsys):
    clicks = parse_ad_clicks(feed(spark, GOOD))
    assert [r.userid for r in drop_blacklisted(clicks, spark.createDataFrame([("1",), ("1",)], "userid string")).collect()] == ["2"]
    texts = spark.createDataFrame([("x",), ("  ",), ("",), (None,)], "v string")
    assert [r[0] for r in texts.select(is_present("v")).collect()] == [True, False, False, False]
    trend = spark.range(4).select((F.col("id") % 2).alias("window_end"), F.col("id").alias("bucket_start"))
    assert [r.bucket_start for r in sort_trend(trend).collect()] == [3, 1, 2, 0]
    preview(trend, 2)
    assert "window_end" in capsys.readouterr().out
