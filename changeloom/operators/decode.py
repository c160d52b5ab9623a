"""Decode wire records into log events: validate each record and extract its metadata to columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    json_object_keys,
    struct,
    when,
)

from changeloom.entities import ID, OPERATIONS
from changeloom.frames import computed_once, ensure_parallelism
from changeloom.functions.clock import from_micros
from changeloom.functions.conversions import try_convert, key_id
from changeloom.functions.documents import parse_envelope, is_integer_or_null, is_json
from changeloom.schemas import IDENTITY, POSITION_COLUMNS

# Reasons for rejecting a record, in priority order. The first match is reported.
REJECTION_REASONS = (
    "no_topic",
    "no_partition",
    "no_offset",
    "key_not_json",
    "key_not_object",
    "key_no_payload",
    "key_payload_not_object",
    "value_not_json",
    "value_not_object",
    "value_no_payload",
    "value_payload_not_object",
    "unsupported_op",
    "bad_source",
    "bad_source_ts",
    "bad_processed_ts",
)

_KEY_PAYLOAD_SCHEMA = "struct<id string>"
_VALUE_PAYLOAD_SCHEMA = (
    "struct<op string, ts_us bigint,"
    " source struct<db string, schema string, table string, lsn string, txId string, ts_us bigint>>"
)
_SOURCE_FIELDS = ("db", "schema", "table")


def decode_events(records: DataFrame) -> DataFrame:
    """Return one log event per valid wire record. Supports streaming DataFrames."""
    return select_valid_events(inspect_records(records))


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the topic, partition, offset and first rejection reason of each invalid record."""
    return (
        inspect_records(records)
        .filter("reason IS NOT NULL")
        .select(*IDENTITY, "reason")
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Add a decoded `header` and a rejection `reason`, which is null for valid wire records.

    The result is the input to `select_valid_events`, so a job that needs both valid and invalid
    records can cache it and parse each record once.
    """
    source_paths = [f"source.{name}" for name in _SOURCE_FIELDS]
    checked_df = (
        ensure_parallelism(records)
        .withColumn("key_text", expr("try_validate_utf8(string(record_key))"))
        .withColumn("value_text", expr("try_validate_utf8(string(record_value))"))
        .withColumn("key", parse_envelope("key_text", _KEY_PAYLOAD_SCHEMA))
        .withColumn(
            "value",
            parse_envelope("value_text", _VALUE_PAYLOAD_SCHEMA, verbatim=source_paths),
        )
        .transform(computed_once, "reason", _first_rejection_reason())
    )
    header = struct(
        "value.payload.op",
        *(
            col(f"value.payload.source.{name}").alias(f"source_{name}")
            for name in _SOURCE_FIELDS
        ),
        try_convert("value.payload.source.lsn", ID).alias("source_lsn"),
        try_convert("value.payload.source.txId", ID).alias("source_tx_id"),
        from_micros("value.payload.source.ts_us").alias("source_ts"),
        from_micros("value.payload.ts_us").alias("processed_ts"),
    )
    return checked_df.select(*records.columns, "reason", header.alias("header"))


def select_valid_events(inspected_df: DataFrame) -> DataFrame:
    """Return the records that passed `inspect_records` as log events with their `key_id`.

    A record with a null value is a tombstone: it keeps only its topic, partition, offset and key.
    """
    event_key = expr("get_json_object(string(record_key), '$.payload')")
    valid_df = inspected_df.filter("reason IS NULL").withColumn("event_key", event_key)
    return valid_df.select(
        *IDENTITY,
        "event_key",
        key_id().alias("key_id"),
        expr("string(record_value) AS event_payload"),
        "header.op",
        expr("record_value IS NULL AS is_tombstone"),
        *(f"header.source_{name}" for name in _SOURCE_FIELDS),
        *(f"header.{name}" for name in POSITION_COLUMNS),
        "header.processed_ts",
    )


def _first_rejection_reason() -> Column:
    rules = {
        "no_topic": isnull("kafka_topic"),
        "no_partition": isnull("kafka_partition"),
        "no_offset": isnull("kafka_offset"),
        **_envelope_rules("key"),
        **_envelope_rules("value"),
        **_payload_rules(),
    }
    return coalesce(*(when(rules[reason], reason) for reason in REJECTION_REASONS))


def _envelope_rules(envelope_col: str) -> dict[str, Column]:
    """Build rules requiring a non-null `key` or `value` to be a JSON object with a `payload` object.

    Each rule first checks whether parsing found a payload, so valid records are never reparsed.
    """
    text_col = f"{envelope_col}_text"
    json_keys = json_object_keys(text_col)
    is_payload_missing = expr(
        f"record_{envelope_col} IS NOT NULL AND {envelope_col}.payload IS NULL"
    )
    return {
        f"{envelope_col}_not_json": is_payload_missing & ~is_json(text_col),
        f"{envelope_col}_not_object": is_payload_missing & json_keys.isNull(),
        f"{envelope_col}_no_payload": is_payload_missing
        & ~array_contains(json_keys, "payload"),
        f"{envelope_col}_payload_not_object": is_payload_missing,
    }


def _payload_rules() -> dict[str, Column]:
    """Build rejection rules for the value payload. Tombstones have no payload and pass."""
    has_value = isnotnull("value")
    has_type_mismatch = col("value.has_misfit")
    is_supported = col("value.payload.op").isin(*OPERATIONS).eqNullSafe(True)
    return {
        "unsupported_op": has_value & ~is_supported,
        "bad_source": has_value & isnull("value.payload.source"),
        "bad_source_ts": has_type_mismatch
        & ~is_integer_or_null("value_text", "payload.source.ts_us"),
        "bad_processed_ts": has_type_mismatch
        & ~is_integer_or_null("value_text", "payload.ts_us"),
    }
