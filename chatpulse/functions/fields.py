"""The fields of JSON payloads and their kinds, without a fixed schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from chatpulse.config import MESSAGE_FIELDS

JSON_SPACE = " \t\n\r"
KINDS = {str: "string", int: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
FIELDS = "array<struct<field: string, kind: string>>"


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _number(_: str) -> int:
    return 0  # only the kind matters, and a number may have any length


# Spark's own readers either need the fields' names or refuse a repeated name, so payloads are read here.
_DECODER = json.JSONDecoder(parse_int=_number, parse_float=_number, parse_constant=_reject)


def object_fields(value: bytes | None) -> list[tuple[str, str]] | None:
    """(field, kind) pairs of the object that a payload begins with, or None if it does not begin with one.

    Text after the object is ignored, and of a repeated field the last value counts.  Fields of the message
    format that are absent have the kind ``missing``.  An object nested too deeply to be read counts as none.
    """
    try:
        text = (value or b"").decode().lstrip(JSON_SPACE)
        found = _DECODER.raw_decode(text)[0] if text.startswith("{") else None
    except (ValueError, RecursionError):
        return None
    if found is None:
        return None
    kinds = [(field.encode("utf-8", "replace").decode(), KINDS[type(content)]) for field, content in found.items()]
    return kinds + [(field, "missing") for field in MESSAGE_FIELDS if field not in found]


def field_kinds(records: DataFrame) -> DataFrame:
    """``partition, offset, timestamp`` of every record that begins with a JSON object, and its ``fields``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [object_fields(value.as_py()) for value in batch.column("value")]
            pairs = [found and [{"field": field, "kind": kind} for field, kind in found] for found in fields]
            column = pa.array(pairs, pa.list_(pa.struct([("field", pa.string()), ("kind", pa.string())])))
            yield batch.drop_columns(["value"]).append_column("fields", column).filter(column.is_valid())

    return records.select("partition", "offset", "timestamp", "value").mapInArrow(profile, f"partition int, offset long, timestamp timestamp, fields {FIELDS}")
