"""Declared schemas of the stored tables and of the typed results."""

from pyspark.sql import types as T

# Raw action log: one row per user action, as the site logger wrote it.
ACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])
ACTION_COLUMNS = [f.name for f in ACTIONS.fields]
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

# Raw ad-click feed records: the text line plus its position in the feed.
AD_FEED = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
])

# What the till reports about an order: placed, paid or cancelled.
ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("amount_cents", T.LongType()),
])

BLOCKLIST = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("added_by", T.StringType()),
    T.StructField("note", T.StringType()),
])

TASKS = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("condition", T.StringType()),
])

# A parsed, valid ad click.
CLICK_COLUMNS = ["src_partition", "src_offset", "arrival_ts", "click_ts", "day",
                 "area", "city", "userid", "adid"]
