"""The nightly run: clean the log, analyse it for every submitted task, and keep all results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.plans import tasks as by_task
from clickpath.plans.common import DEFAULT_DATABASE, job_database, keep_result
from clickpath.plans.ingest import ingest_action_log
from clickpath.sources import read_actions, read_tasks, scan_actions

#: Each analysis with the table its rows are appended to.
ANALYSES = {
    "category_top10": (by_task.category_top10_by_task, "category_top10"),
    "category_top10_sessions": (by_task.category_top10_sessions_by_task, "category_top10_session_count"),
    "page_flow_conversion": (by_task.page_flow_conversion_by_task, "page_flow_conversion"),
    "page_avg_dwell": (by_task.page_avg_dwell_by_task, "page_avg_dwell"),
}


def nightly_analysis_run(raw: DataFrame, tasks: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """One row per task and analysis: whether it ran, and how many result rows this run appended.

    A task whose condition cannot be used is skipped and holds up no other.
    """
    spark = raw.sparkSession
    ingest_action_log(raw, database)
    actions = scan_actions(spark, "user_visit_action_clean", database)
    parsed = by_task.parse_analysis_tasks(tasks)
    # Sessions are ordered once, for both page analyses.
    totals = by_task.move_totals(actions, by_task.task_bounds(parsed)).persist()
    reports = []
    for name, (analysis, table) in ANALYSES.items():
        shared = {"totals": totals} if name.startswith("page_") else {}
        rows = keep_result(analysis(actions, tasks, **shared), table, database)
        runnable = by_task.task_bounds(parsed, need_flow=name == "page_flow_conversion").select("task_id", F.lit("done").alias("status"))
        written = rows.groupBy("task_id").agg(F.count("*").alias("rows_written"))
        reports.append(tasks.select("task_id").join(runnable, "task_id", "left").join(written, "task_id", "left").select(
            "task_id", F.lit(name).alias("analysis"), F.coalesce("status", F.lit("skipped")).alias("status"),
            F.coalesce("rows_written", F.lit(0)).alias("rows_written")))
    totals.unpersist()
    return reduce(DataFrame.union, reports)


def nightly_analysis_run_job(spark: SparkSession, base: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return nightly_analysis_run(read_actions(spark, base), read_tasks(spark, base), job_database(spark, database))
