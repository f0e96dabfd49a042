"""Readers for topic records, message history and metric topics."""

from chatpulse.sources.records import (
    arrival,
    broker_ms,
    one_per_record,
    read_chat_records,
    read_message_log,
    read_metric_records,
    table_path,
)

__all__ = [
    "arrival",
    "broker_ms",
    "one_per_record",
    "read_chat_records",
    "read_message_log",
    "read_metric_records",
    "table_path",
]
