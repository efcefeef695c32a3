"""Clickstream and ad-click analytics on Spark DataFrames.

The package answers the questions an e-commerce analytics team asks of its
action log (hot categories and their sessions, page conversion, dwell time)
and of its ad-click feed (abuse blacklist, daily area/city/ad counts,
per-area top ads, click trends).  Every job is a DataFrame plan that Spark
optimises and distributes; Python runs on executors only where a job is
inherently sequential per key.

Layout:
    functions/   column expressions (id lists, strict time parsing, epoch helpers)
    sources/     typed readers for the log, the dimensions, the feed and the tasks
    sinks/       table writers: replace, append, per-batch counters, keyed snapshots, sets
    operators/   reusable DataFrame operators (validation, sessions, ranking, parsing)
    plans/       the end-to-end analyses
    streaming/   Structured Streaming forms of the ad-feed analyses
"""

from clickpath.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
