"""Small hand-built inputs with answers worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt

from clickpath.schemas import ACTIONS, AD_FEED

# seq, session, action_time, page, click category, order ids, pay ids
ACTION_ROWS = [
    (1, "s1", "2018-01-01 10:00:00", 1, 1, None, None),
    (2, "s1", "2018-01-01 10:00:10", 2, 1, None, None),
    (3, "s1", "2018-01-01 10:00:40", 3, -1, "1,2", None),
    (4, "s1", "2018-01-01 10:01:00", 1, -1, None, "2"),
    (5, "s2", "2018-01-01 11:00:00", 1, 2, "3", None),
    (6, "s2", "2018-01-01 11:00:05", 2, -1, "2,2", None),
    (7, "s2", "2018-01-01 11:00:06", 9, -1, None, None),
    (8, "s2", "2018-01-01 11:00:09", 3, 1, None, None),
    (9, "s3", "2018-01-02 09:00:00", 2, 3, None, None),
    (10, "s3", "2018-01-02 09:00:04", 1, -1, None, "3,1"),
    (11, "s4", "2018-01-02 12:00:00", 2, 2, None, None),
    (12, "s4", "2018-01-02 12:00:00", 3, -1, None, None),
]


def action_frame(spark, extra=()):
    rows = []
    for seq, session, time, page, cat, orders, pays in list(ACTION_ROWS) + list(extra):
        click = cat if cat != -1 else -1
        product = 100 + seq if cat != -1 else -1
        rows.append((time[:10], 7, session, page, time, None, click, product,
                     orders, orders, pays, pays, 1))
    return spark.createDataFrame(rows, ACTIONS)


# Three feed batches (5 s apart by arrival), threshold 3.
FEED_BATCHES = [
    ["1514764801000 north a 1 1", "1514764802000 north a 1 1",
     "1514764803000 north b 2 1", "1514764804000 north b 2 2"],
    ["1514764811000 north a 1 1", "1514764812000 north a 1 1",
     "1514764813000 south c 3 3", "1514764814000 north b 2 1"],
    ["1514764821000 north a 1 2", "1514764822000 north b 2 3",
     "1514764823000 north b 2 4", "1514851200000 north b 2 1"],
]


def feed_rows(batches=FEED_BATCHES):
    base = dt.datetime(2018, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc)
    rows, offset = [], 0
    for b, lines in enumerate(batches):
        arrival = base + dt.timedelta(seconds=10 * b)
        for line in lines:
            rows.append((line, arrival, 0, offset))
            offset += 1
    return rows


def feed_frame(spark, batches=FEED_BATCHES):
    return spark.createDataFrame(feed_rows(batches), AD_FEED)
