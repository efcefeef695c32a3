"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from clickpath.functions.ids import is_present, nullif_sentinel, split_ids
from clickpath.functions.times import (
    date_only,
    epoch_ms_to_ts,
    floor_ms,
    millis_between,
    mmss_label,
    ntz_millis,
    parse_bound,
    parse_strict_time,
    utc_day_of_ms,
)
from clickpath.functions.export import percent, ranking_to_json, to_key_value, with_task_id

__all__ = [
    "split_ids", "is_present", "nullif_sentinel",
    "parse_strict_time", "parse_bound", "date_only", "ntz_millis",
    "epoch_ms_to_ts", "utc_day_of_ms", "floor_ms", "mmss_label", "millis_between",
    "percent", "to_key_value", "ranking_to_json", "with_task_id",
]
