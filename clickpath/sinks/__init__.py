"""Writers for results: managed tables, JDBC, text feeds and the per-batch
stores that streaming jobs keep their counters, snapshots and sets in."""

from clickpath.sinks.tables import (
    append_jdbc,
    append_table,
    ensure_database,
    preview,
    publish_lines,
    replace_table,
)
from clickpath.sinks.batch_stores import BatchDeltas, KeyedSnapshots, MemberSet
from clickpath.sinks.day_store import DayStore

__all__ = ["ensure_database", "replace_table", "append_table", "append_jdbc", "publish_lines", "preview",
           "BatchDeltas", "KeyedSnapshots", "MemberSet", "DayStore"]
