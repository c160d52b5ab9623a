"""Match the log against a table of expected changes.

An expectation specifies a topic, an operation and a key, and optionally an after-image field and
its value. All comparisons are exact string matches. A hot key can have many events and many
expectations, so one side is always deduplicated before the join. Payloads are parsed only for keys
with an expected value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, explode, isnull, lit

from changeloom.frames import computed_once, allow_skew_join_split
from changeloom.functions.conversions import key_text
from changeloom.functions.documents import restore_number_literal, parse_envelope
from changeloom.schemas import IDENTITY

_CHANGE_KEYS = ["key_text", "kafka_topic", "op"]
_CONTENT_KEYS = [*_CHANGE_KEYS, "after_field", "after_value"]


def find_events(log: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the id and identity columns of each log row that matches at least one search."""
    columns = ["id", *IDENTITY, "op", "key_text"]
    keyed_log = _with_key_text(log)
    search_keys = searches.groupBy(*_CHANGE_KEYS).agg(
        bool_or(isnull("after_field")).alias("any_content")
    )
    key_matches = keyed_log.join(
        allow_skew_join_split(search_keys.filter("any_content")),
        _CHANGE_KEYS,
        "left_semi",
    )
    candidates = keyed_log.join(
        allow_skew_join_split(search_keys.filter("NOT any_content")),
        _CHANGE_KEYS,
        "left_semi",
    )
    content_matches = _semi_join_expected(
        _explode_after_fields(candidates), searches, _CONTENT_KEYS
    )
    return key_matches.select(*columns).unionByName(
        content_matches.select(*columns).distinct()
    )


def check_event_arrivals(expected: DataFrame, log: DataFrame) -> DataFrame:
    """Report whether and when each expected event arrived, and whether its content matches."""
    first_ingested_at = F.min("ingested_at").alias("first_ingested_at")
    arrivals = (
        _semi_join_expected(_with_key_text(log), expected, _CHANGE_KEYS)
        .groupBy(*_CHANGE_KEYS)
        .agg(first_ingested_at)
    )
    candidates = _semi_join_expected(
        _with_key_text(log), expected.filter("after_field IS NOT NULL"), _CHANGE_KEYS
    )
    content_matches = _select_distinct(
        _semi_join_expected(_explode_after_fields(candidates), expected, _CONTENT_KEYS),
        _CONTENT_KEYS,
    )
    return (
        expected.join(allow_skew_join_split(arrivals), _CHANGE_KEYS, "left")
        .join(
            content_matches.withColumn("is_confirmed", lit(True)), _CONTENT_KEYS, "left"
        )
        .selectExpr(
            "check_id",
            "kafka_topic",
            "op",
            "key_text",
            "first_ingested_at IS NOT NULL AS arrived",
            "first_ingested_at",
            "IF(after_field IS NULL, NULL, is_confirmed IS TRUE) AS content_matches",
        )
    )


def missing_events(expected: DataFrame, log: DataFrame) -> DataFrame:
    """Return expectations with no log match on topic, operation and key. No payload is read."""
    matched_keys = _select_distinct(
        _semi_join_expected(_with_key_text(log), expected, _CHANGE_KEYS), _CHANGE_KEYS
    )
    return expected.join(matched_keys, _CHANGE_KEYS, "left_anti")


def _with_key_text(log: DataFrame) -> DataFrame:
    return computed_once(log, "key_text", key_text())


def _select_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    return allow_skew_join_split(df.select(*columns).distinct())


def _semi_join_expected(
    df: DataFrame, expected: DataFrame, join_keys: list[str]
) -> DataFrame:
    return allow_skew_join_split(
        df.join(_select_distinct(expected, join_keys), join_keys, "left_semi")
    )


def _explode_after_fields(events: DataFrame) -> DataFrame:
    """Explode each event's after image into one row per top-level field."""
    after_image = parse_envelope(
        "event_payload", "struct<after map<string,string>>"
    ).payload.after
    parsed = computed_once(events, "image", after_image)
    exploded = parsed.select("*", explode("image").alias("after_field", "as_read"))
    original_value = restore_number_literal(
        "as_read", "event_payload", "payload.after", "after_field"
    )
    return computed_once(exploded, "after_value", original_value)
