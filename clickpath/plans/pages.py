"""Page analyses: moves between pages, conversion, dwell time and funnels.

All of them order a session's actions by time, then page id, through
``operators.sessions`` so that huge sessions are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions import millis_between, percent
from clickpath.operators.actions import KIND_COLUMNS, filter_pages, filter_time_range, parse_page_list
from clickpath.operators.ranking import top_k
from clickpath.operators.sessions import repeated, session_moves, with_session_seq
from clickpath.plans.common import DEFAULT_DATABASE, UNNAMED_TASK, job_database, keep_result, load_actions, load_session_actions

def page_visits(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Actions of every kind per page, including each session's last."""
    return actions.groupBy(*by, "page_id").agg(F.count(F.lit(1)).alias("visits"))


def page_transitions(actions: DataFrame) -> DataFrame:
    """Each action that has a next action in its session, with both pages and times."""
    moves = repeated(session_moves(actions).filter(F.col("next_page_id").isNotNull()))
    return moves.select("session_id", F.col("page_id").alias("from_page"), F.col("action_ts").alias("from_ts"),
                        F.col("next_page_id").alias("to_page"), F.col("next_action_ts").alias("to_ts"))


def page_transition_counts(actions: DataFrame) -> DataFrame:
    """Moves per (from page, to page); self-moves count, a detour breaks a pair."""
    return (session_moves(actions).filter(F.col("next_page_id").isNotNull())
            .groupBy(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))
            .agg(F.sum("times").alias("transitions")))


def top_page_transitions(actions: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent moves, ties by from page then to page."""
    ranked = top_k(page_transition_counts(actions), [F.desc("transitions"), F.asc("from_page"), F.asc("to_page")], k)
    return ranked.select("rank", "from_page", "to_page", "transitions")


def dwell_times(actions: DataFrame) -> DataFrame:
    """Milliseconds from each action to its session's next one; equal rows as one, with their number in ``times``."""
    return session_moves(actions).filter(F.col("next_action_ts").isNotNull()).select(
        "session_id", "page_id", "action_ts", "next_action_ts",
        millis_between("action_ts", "next_action_ts").alias("dwell_ms"), "times")


def page_dwell_times(actions: DataFrame) -> DataFrame:
    """Milliseconds from each action to its session's next one (no row for the last)."""
    return repeated(dwell_times(actions).drop("next_action_ts"))


def integer_mean(df: DataFrame, keys: list[str], col: str, name: str, times: str = "times") -> DataFrame:
    """The mean per key, truncated to an integer, and the number of samples; each row counts ``times``."""
    return df.groupBy(*keys).agg(F.expr(f"sum({col} * {times}) div sum({times})").cast("long").alias(name),
                                 F.sum(times).alias("samples"))


def page_avg_dwell(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Mean dwell per page in whole milliseconds, over a time range cut first."""
    return integer_mean(dwell_times(filter_time_range(actions, start, end)), ["page_id"], "dwell_ms", "avg_dwell_ms")


def page_dwell_median_approx(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median dwell per page; rank error at most samples / accuracy."""
    return page_dwell_times(actions).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("dwell_ms", 0.5, accuracy).cast("long").alias("median_dwell_ms"))


def flow_steps(spark: SparkSession, flow) -> DataFrame:
    """Distinct adjacent page pairs of a flow, as a small table."""
    pages = parse_page_list(flow)
    pairs = sorted(set(zip(pages, pages[1:])))
    return spark.createDataFrame(pairs, "from_page bigint, to_page bigint")


def step_conversion(moves: DataFrame, steps: DataFrame, by: tuple[str, ...] = (), reverse: bool = False) -> DataFrame:
    """Transitions and visits of each step, from actions that carry their next page.

    One aggregate over (page, next page) yields both counts, so the log is
    scanned, deduplicated and ordered once.  With ``reverse`` a move a -> b
    counts an action on a whose previous action was on b, i.e. the forward
    move b -> a.
    """
    counts = moves.groupBy(*by, "page_id", "next_page_id").agg(F.sum("times").alias("n"))
    page, after = F.col("page_id"), F.col("next_page_id")
    visit = F.struct(page.alias("from_page"), F.lit(None).cast("long").alias("to_page"), "n")
    move = F.struct((after if reverse else page).alias("from_page"), (page if reverse else after).alias("to_page"), "n")
    records = F.when(after.isNull(), F.array(visit)).otherwise(F.array(visit, move))
    totals = counts.select(*by, F.inline(records)).groupBy(*by, "from_page", "to_page").agg(F.sum("n").alias("n"))
    visits = F.max(F.when(F.col("to_page").isNull(), F.col("n"))).over(Window.partitionBy(*by, "from_page"))
    return (totals.withColumn("visits", visits).filter(F.col("to_page").isNotNull())
            .join(F.broadcast(steps), ["from_page", "to_page"], "left_semi")
            .select(*by, "from_page", "to_page", F.col("n").alias("transitions"), "visits",
                    percent("n", "visits").alias("rate_pct")))


def page_flow_conversion(actions: DataFrame, flow="1,2,3,4,5,6,7", start: str | None = None,
                         end: str | None = None, reverse: bool = False, task_id: str = UNNAMED_TASK) -> DataFrame:
    """Single-step conversion of each adjacent flow pair (a, b).

    transitions: actions on a whose next action in the session is on b;
    visits: all actions on a in range; rate_pct = 100 * transitions / visits.
    With ``reverse=True`` sessions are ordered newest first, so the move
    a -> b counts actions on a preceded (in time order) by an action on b;
    that is the forward count of b -> a and needs no second sort.
    """
    moves = session_moves(filter_time_range(actions, start, end))
    out = step_conversion(moves, flow_steps(actions.sparkSession, flow), reverse=reverse)
    return out.select(F.lit(task_id).alias("task_id"), "from_page", "to_page", "transitions", "visits", "rate_pct")


def page_flow_conversion_by_day(actions: DataFrame, flow="1,2,3,4,5,6,7") -> DataFrame:
    """Single-step conversion of each adjacent flow pair, per day of the earlier action.

    Moves still follow sessions across midnight; a move and a visit count on
    the day of the action they start from.
    """
    moves = session_moves(actions).withColumn("day", F.to_date("action_ts"))
    return step_conversion(moves, flow_steps(actions.sparkSession, flow), by=("day",))


def session_action_order(actions: DataFrame) -> DataFrame:
    """1-based position of every action in its session."""
    return with_session_seq(actions).withColumn("seq", F.col("seq").cast("int"))


def page_flow_funnel(actions: DataFrame, flow="1,2,3,4,5,6,7") -> DataFrame:
    """Sessions whose page sequence holds the flow's first k pages as k consecutive actions.

    Each action on the flow's i-th page votes for a walk that starts i positions
    earlier; a walk follows the flow as far as its votes run from 0 without a gap.
    Votes group by (session, start), so no group exceeds the flow's length,
    however long the session.
    """
    spark = actions.sparkSession
    pages = list(enumerate(parse_page_list(flow)))
    if not pages:
        raise ValueError("the flow names no page")
    places = spark.createDataFrame(pages, "i int, page_id bigint")
    votes = with_session_seq(actions).join(F.broadcast(places), "page_id")
    walks = (votes.groupBy("session_id", (F.col("seq") - F.col("i")).alias("start"))
             .agg(F.sort_array(F.collect_set("i")).alias("found")))
    depth = F.size(F.filter("found", lambda i, at: i == at))
    best = walks.groupBy("session_id").agg(F.max(depth).alias("depth")).groupBy("depth").agg(F.count("*").alias("sessions"))
    return (places.join(F.broadcast(best), F.col("depth") > F.col("i"), "left").groupBy((F.col("i") + 1).alias("step"), "page_id")
            .agg(F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions")))


# ---------------------------------------------------------------- jobs

def page_visits_job(spark: SparkSession, base: str) -> DataFrame:
    return page_visits(load_actions(spark, base))


def page_transitions_job(spark: SparkSession, base: str) -> DataFrame:
    return page_transitions(load_session_actions(spark, base))


def page_transition_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return page_transition_counts(load_session_actions(spark, base))


def top_page_transitions_job(spark: SparkSession, base: str) -> DataFrame:
    return top_page_transitions(load_session_actions(spark, base))


def page_dwell_times_job(spark: SparkSession, base: str) -> DataFrame:
    return page_dwell_times(load_session_actions(spark, base))


def page_avg_dwell_job(spark: SparkSession, base: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    return page_avg_dwell(load_session_actions(spark, base, start=start, end=end))


def page_dwell_median_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return page_dwell_median_approx(load_session_actions(spark, base))


def page_flow_conversion_job(spark: SparkSession, base: str, flow="1,2,3,4,5,6,7",
                             start: str | None = None, end: str | None = None,
                             task_id: str = UNNAMED_TASK, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Measure the flow and append the run's rows to ``page_flow_conversion``."""
    result = page_flow_conversion(load_session_actions(spark, base, start=start, end=end), flow, task_id=task_id)
    return keep_result(result, "page_flow_conversion", job_database(spark, database))


def page_flow_conversion_reversed_job(spark: SparkSession, base: str, flow="1,2,3,4,5,6,7",
                                      start: str | None = None, end: str | None = None,
                                      task_id: str = UNNAMED_TASK) -> DataFrame:
    return page_flow_conversion(load_session_actions(spark, base, start=start, end=end), flow, reverse=True, task_id=task_id)


def page_flow_conversion_by_day_job(spark: SparkSession, base: str, flow="1,2,3,4,5,6,7") -> DataFrame:
    return page_flow_conversion_by_day(load_session_actions(spark, base), flow)


def session_action_order_job(spark: SparkSession, base: str) -> DataFrame:
    return session_action_order(load_session_actions(spark, base))


def page_flow_funnel_job(spark: SparkSession, base: str, flow="1,2,3,4,5,6,7") -> DataFrame:
    return page_flow_funnel(load_session_actions(spark, base), flow)


def filter_pages_job(spark: SparkSession, base: str, pages="1,2,3,4,5,6,7") -> DataFrame:
    return filter_pages(load_actions(spark, base), pages).drop("action_ts")


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, first and last time, length, actions, distinct pages and kinds.

    Each day of a session shrinks to one row with the set of its pages before
    sessions are put together, so a huge session is not counted in one task.
    """
    from clickpath.operators.actions import CLICK, ORDER, PAY, action_kind
    kind = action_kind()
    days = actions.groupBy("session_id", *(["day"] if "day" in actions.columns else [F.to_date("action_ts").alias("day")])).agg(
        F.min("user_id").alias("user_id"), F.min("action_ts").alias("first_ts"), F.max("action_ts").alias("last_ts"),
        F.count("*").alias("actions"), F.collect_set("page_id").alias("pages"),
        *[F.count_if(kind == k).alias(f"{name}_count") for k, name in ((CLICK, "click"), (ORDER, "order"), (PAY, "pay"))])
    totals = days.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("long").alias("distinct_pages"),
        *[F.sum(c).alias(c) for c in ("actions", "click_count", "order_count", "pay_count")])
    return totals.select("session_id", "user_id", "first_ts", "last_ts",
                         millis_between("first_ts", "last_ts").alias("duration_ms"),
                         "actions", "distinct_pages", "click_count", "order_count", "pay_count")


def session_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return session_summary(load_session_actions(spark, base, "user_id", *KIND_COLUMNS))
