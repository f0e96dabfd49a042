"""Reusable DataFrame operators of the chat metrics."""

from chatpulse.operators.changelog import running_count
from chatpulse.operators.compaction import compact_metrics, latest_per_key, parse_count, parse_record_key, resend_summary, upsert
from chatpulse.operators.lateness import closing_thresholds, with_entry_mask
from chatpulse.operators.repeats import flag_repeats, flag_repeats_for, split_duration
from chatpulse.operators.windows import count_windows, explode_windows, pane_of

__all__ = [
    "closing_thresholds",
    "compact_metrics",
    "count_windows",
    "explode_windows",
    "flag_repeats",
    "flag_repeats_for",
    "latest_per_key",
    "pane_of",
    "parse_count",
    "parse_record_key",
    "resend_summary",
    "running_count",
    "split_duration",
    "upsert",
    "with_entry_mask",
]
