"""Time order within sessions, safe against huge sessions.

Session order is action time, then page id.  Actions of one session at one
time on one page are interchangeable, so they first collapse into a *moment*
with a count, which takes the bulk out of a crawler's bursts.  The log is shuffled
once, by session and day; counting and windows follow where the rows lie, never
over a whole session: a window holds at most one row for each second and page of
a day, however many actions there are.  A small table of each day's first moment
and size joins the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = ["session_id", "day"]


def by_session_day(actions: DataFrame, *columns: str) -> DataFrame:
    """Actions of known sessions with their ``day``, each day of a session in one place.

    Actions that carry their day already lie so (see ``session_actions``); of others,
    session, time and the named columns are brought together.
    """
    if "day" not in actions.columns:
        actions = actions.select("session_id", F.to_date("action_ts").alias("day"), "action_ts", *columns).repartition(*_DAY)
    # A join by these columns asks for the same; said here, it holds for both of its sides, and they share one shuffle.
    return actions.filter(F.col("session_id").isNotNull() & F.col("day").isNotNull())


def session_moments(actions: DataFrame) -> DataFrame:
    """One row per session, time and page, with its ``day``.

    ``n`` actions share it, ``before`` actions of the session precede them, and
    ``next_page_id`` and ``next_action_ts`` name the following moment (null at
    the session's end).
    """
    moments = by_session_day(actions, "page_id").groupBy(*_DAY, "action_ts", "page_id").agg(F.count("*").alias("n"))
    # Asking for the size keeps both uses of the moments alike where only the first one of a day is wanted.
    days = moments.groupBy(*_DAY).agg(F.min(F.struct("action_ts", "page_id")).alias("head"), F.sum("n").alias("size")) \
        .where("size > 0")
    by_day = Window.partitionBy("session_id").orderBy("day")
    edges = days.select(*_DAY, F.lead("head").over(by_day).alias("next_day"),
                        (F.sum("size").over(by_day) - F.col("size")).alias("earlier"))
    in_day = Window.partitionBy(*_DAY).orderBy("action_ts", "page_id")
    placed = moments.select(
        "*", F.lead(F.struct("action_ts", "page_id")).over(in_day).alias("next"),
        (F.sum("n").over(in_day.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("in_day"))
    following = F.coalesce("next", "next_day")
    return placed.join(edges, _DAY).select(
        *_DAY, "action_ts", "page_id", "n", (F.col("earlier") + F.col("in_day")).alias("before"),
        following["page_id"].alias("next_page_id"), following["action_ts"].alias("next_action_ts"))


def session_moves(actions: DataFrame) -> DataFrame:
    """Each action with its session's next one, equal rows as one with their number in ``times``.

    Of the actions that share a moment, all but one are followed by another of
    them.  The last action of a session has nulls for its next.
    """
    stay = F.struct((F.col("n") - 1).alias("times"), F.col("page_id").alias("next_page_id"),
                    F.col("action_ts").alias("next_action_ts"))
    leave = F.struct(F.lit(1).cast("long").alias("times"), "next_page_id", "next_action_ts")
    moves = F.when(F.col("n") > 1, F.array(stay, leave)).otherwise(F.array(leave))
    return session_moments(actions).select("session_id", "page_id", "action_ts", F.inline(moves))


def repeated(rows: DataFrame, times: str = "times") -> DataFrame:
    """Each row as often as its count says, without that column."""
    columns = [c for c in rows.columns if c != times]
    return rows.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col(times).cast("int"))).alias(times)).drop(times)


def with_session_seq(actions: DataFrame) -> DataFrame:
    """session_id, seq (from 1 in the session's order), action_ts and page_id of every action."""
    first, last = F.col("before") + 1, F.col("before") + F.col("n")
    return session_moments(actions).select(
        "session_id", F.explode(F.sequence(first, last)).alias("seq"), "action_ts", "page_id")
