"""Validation, decoding and encoding of chat message payloads.

A payload is accepted when its UTF-8 text starts with one JSON object (text
after the closing brace is ignored), with double-quoted names and strings,
whose fields are all among ``sender, content, timestamp, topics, topic``:

- ``sender``, ``content``, ``topic``: a string as written, a number (or
  boolean) as its text, missing or null as null; an object or array rejects.
- ``timestamp``: a number or numeric string truncated toward zero; missing or
  null gives 0; anything else rejects.
- ``topics``: an array whose elements are kept in order, strings as written,
  numbers as text and nulls kept; missing or null gives null; a non-array,
  or an object or array element, rejects.

Every payload is parsed once by Spark's JSON reader with text-typed fields
(the fast parse) plus a key scan that finds unknown fields.  Only payloads
whose fast parse is corrupt, or that hold a value starting with ``{`` or
``[`` (an object, an array, or a string that merely starts like one), are
parsed again with VARIANT-typed fields so that each field's JSON kind is
known exactly (``schema_of_variant``).  All of it is built-in expressions,
so decoding stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.config import MESSAGE_FIELDS

_CORRUPT = "_corrupt"
# Fast parse: every field as text (numbers keep their written text, objects and arrays become JSON text).
_FAST_SCHEMA = "sender string, content string, timestamp string, topics array<string>, topic string, " + f"{_CORRUPT} string"
# Exact parse, for the few rows the fast parse cannot judge: every field as VARIANT, so its JSON kind is known.
_EXACT_SCHEMA = ", ".join(f"{name} variant" for name in MESSAGE_FIELDS) + f", {_CORRUPT} string"
_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
    "mode": "PERMISSIVE",
}
_ALLOWED_KEYS = "array(" + ", ".join(f"'{name}'" for name in MESSAGE_FIELDS) + ")"

UNKNOWN_FIELD = "unknown field"

MESSAGE_COLUMNS = ("sender", "content", "timestamp", "topics", "topic")


class StrictDecodingError(RuntimeError):
    """A strict run met a record that it may not pass over."""


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _looks_nested(text: Column) -> Column:
    return F.coalesce(text.startswith("{") | text.startswith("["), F.lit(False))


def _truncated_long(text: Column) -> Column:
    """Numeric text truncated toward zero, or null if it is not a number in range."""
    return F.trim(text).try_cast("decimal(38,18)").try_cast("bigint")


def parse_payload(value: Column) -> Column:
    """The fast parse of a payload: ``value``, the text-typed fields and the object's keys.

    With every field read as text, a string and a number keep the text
    written in the payload, and only an object or array can produce a value
    starting with ``{`` or ``[`` -- as can a string that starts with one.
    Those rows, and rows the text-typed read could not parse, are the only
    ones that need :func:`exact_parse`.
    """
    text = value.cast("string")
    return F.struct(
        value.alias("value"),
        F.from_json(text, _FAST_SCHEMA, _PARSE_OPTIONS).alias("fast"),
        F.json_object_keys(text).alias("keys"),
    )


def needs_exact_parse(raw: Column) -> Column:
    """Whether the fast parse leaves a field's JSON kind in doubt."""
    fast = raw["fast"]
    nested = (
        _looks_nested(fast["sender"])
        | _looks_nested(fast["content"])
        | _looks_nested(fast["topic"])
        | F.coalesce(F.exists(fast["topics"], _looks_nested), F.lit(False))
    )
    return raw["value"].isNotNull() & fast.isNotNull() & (fast[_CORRUPT].isNotNull() | nested)


def exact_parse(raw: Column) -> Column:
    """VARIANT-typed parse of the rows :func:`needs_exact_parse` selects; null for the others."""
    return F.when(needs_exact_parse(raw), F.from_json(raw["value"].cast("string"), _EXACT_SCHEMA, _PARSE_OPTIONS))


def decoded_fields(raw: Column, exact: Column, extra_fields: bool = False) -> Column:
    """The outcome of decoding, from the fast parse and (where taken) the exact parse.

    A struct with the five message fields plus ``reason``: null when the
    payload is accepted, else a short text naming the first rule it breaks.
    Values always come from the fast parse, which succeeds for every
    acceptable payload.  With ``extra_fields``, unknown fields are left out
    instead of rejecting the payload.
    """
    value, fast, keys = raw["value"], raw["fast"], raw["keys"]
    checked = exact.isNotNull()
    kinds = {name: F.schema_of_variant(exact[name]) for name in MESSAGE_FIELDS}

    exact_ts, ts_kind = exact["timestamp"], kinds["timestamp"]
    exact_ts_value = (
        F.when(exact_ts.isNull() | (ts_kind == "VOID"), F.lit(0).cast("long"))
        .when(~(ts_kind.isin("BOOLEAN", "VOID") | _is_container(ts_kind)), _truncated_long(exact_ts.cast("string")))
    )
    fast_ts_value = F.when(fast["timestamp"].isNull(), F.lit(0).cast("long")).otherwise(_truncated_long(fast["timestamp"]))
    ts_value = F.when(checked, exact_ts_value).otherwise(fast_ts_value)

    topics_var, topics_kind = exact["topics"], kinds["topics"]
    elements = F.try_variant_get(topics_var, "$", "array<variant>")
    bad_element = F.coalesce(F.exists(elements, lambda e: _is_container(F.schema_of_variant(e))), F.lit(False))

    reason = (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.length(value) == 0, F.lit("empty value"))
        .when(~F.is_valid_utf8(value), F.lit("invalid utf-8"))
        .when(fast.isNull(), F.lit("blank payload"))
        .when(keys.isNull() | (checked & exact[_CORRUPT].isNotNull()), F.lit("not a json object"))
        .when(F.lit(not extra_fields) & F.exists(keys, lambda k: ~F.array_contains(F.expr(_ALLOWED_KEYS), k)), F.lit(UNKNOWN_FIELD))
        .when(checked & _is_container(kinds["sender"]), F.lit("sender is not a scalar"))
        .when(checked & _is_container(kinds["content"]), F.lit("content is not a scalar"))
        .when(checked & _is_container(kinds["topic"]), F.lit("topic is not a scalar"))
        .when(ts_value.isNull(), F.lit("timestamp is not a number"))
        .when(checked & topics_var.isNotNull() & (topics_kind != "VOID") & ~topics_kind.startswith("ARRAY"), F.lit("topics is not an array"))
        .when(checked & bad_element, F.lit("topics element is not a scalar"))
    )
    return F.struct(
        fast["sender"].alias("sender"),
        fast["content"].alias("content"),
        ts_value.alias("timestamp"),
        fast["topics"].alias("topics"),
        fast["topic"].alias("topic"),
        reason.alias("reason"),
    )


def with_decoded(records: DataFrame, value_col: str = "value", into: str = "msg", extra_fields: bool = False) -> DataFrame:
    """Add the decoded struct of ``value_col`` as column ``into``, parsing each payload once.

    Both parses run inside one-element ``inline`` calls (Generate nodes).
    The optimizer does not push filters on generated columns below a
    Generate, so a later ``where(msg.reason IS NULL)`` cannot be inlined next
    to the projection and make a parse run twice per row; and the exact
    parse, under its condition, runs only for the rows that need it.
    """
    parsed = records.select("*", F.inline(F.array(F.struct(parse_payload(F.col(value_col)).alias("_raw")))))
    checked = parsed.select("*", F.inline(F.array(F.struct(exact_parse(F.col("_raw")).alias("_exact")))))
    return checked.withColumn(into, decoded_fields(F.col("_raw"), F.col("_exact"), extra_fields)).drop("_raw", "_exact")


def decode_payload(value: Column) -> Column:
    """Decode one binary payload column into the outcome struct of :func:`decoded_fields`.

    Convenient for single expressions on small frames; to decode a table
    use :func:`with_decoded`, which guarantees each parse runs once per row.
    """
    raw = parse_payload(value)
    return decoded_fields(raw, exact_parse(raw))


def encode_message(sender: Column, content: Column, timestamp: Column, topics: Column, topic: Column) -> Column:
    """JSON text of a message with all five fields; nulls written as JSON null."""
    return F.to_json(
        F.struct(sender.alias("sender"), content.alias("content"), timestamp.alias("timestamp"), topics.alias("topics"), topic.alias("topic")),
        {"ignoreNullFields": "false"},
    )


def encode_frame(df: DataFrame) -> DataFrame:
    """Replace the five message columns of ``df`` by one ``json`` column."""
    others = [c for c in df.columns if c not in MESSAGE_COLUMNS]
    return df.select(*others, encode_message(*(F.col(c) for c in MESSAGE_COLUMNS)).alias("json"))


def rejection() -> tuple[Column, Column]:
    """``value`` (kept only for rejected payloads) and ``reason`` of decoded records."""
    reason = F.col("msg.reason")
    return F.when(reason.isNotNull(), F.col("value")).alias("value"), reason.alias("reason")
