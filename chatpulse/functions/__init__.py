"""Column-level helpers: payload decode/encode, event time, record keys."""

from chatpulse.functions.messages import decode_payload, decoded_fields, encode_frame, encode_message, exact_parse, parse_payload, with_decoded
from chatpulse.functions.records import console_line, event_time, record_key, to_output_records, with_event_time

__all__ = [
    "console_line",
    "decode_payload",
    "decoded_fields",
    "encode_frame",
    "encode_message",
    "event_time",
    "exact_parse",
    "parse_payload",
    "record_key",
    "to_output_records",
    "with_decoded",
    "with_event_time",
]
