"""Row image diagnostics: schema drift, stale update timestamps and missing change events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnull,
    posexplode_outer,
    when,
)

from changeloom.entities import ENTITIES, TEXT, TIME, Entity
from changeloom.frames import computed_once, get_latest_per_key, ensure_parallelism
from changeloom.functions.conversions import try_convert, key_id
from changeloom.functions.documents import parse_envelope
from changeloom.operators.sequences import SlicedWindow
from changeloom.operators.staging import IMAGE_SIDES, images, typed_member, with_images
from changeloom.schemas import IDENTITY
from changeloom.topics import value_by_topic, filter_by_topics

_CHAIN_BREAK_SQL = """
    CASE WHEN op IN ('u', 'd') THEN
        CASE WHEN previous IS NULL THEN 'no_predecessor'
             WHEN array_max(before_values) IS NULL THEN 'no_before_image'
             WHEN before_values != previous.after_values THEN 'image_differs'
        END
    END"""


def detect_schema_drift(log: DataFrame) -> DataFrame:
    """Profile each image field per topic: whether it is declared, and how often and when seen."""
    before, after = (
        parse_envelope("event_payload", f"struct<{side} map<string,string>>").payload[
            side
        ]
        for side in IMAGE_SIDES
    )
    image = when(col("op") == "d", before).otherwise(after)
    field_stats_df = (
        filter_by_topics(ensure_parallelism(log))
        .filter("NOT is_tombstone")
        .transform(computed_once, "image", image)
        .filter("image IS NOT NULL")
        .select("*", posexplode_outer("image").alias("place", "field_name", "value"))
        .groupBy("kafka_topic", "field_name")
        .agg(
            # Count each image once: at its first field, or at the null position if it is empty.
            expr("count_if(coalesce(place, 0) = 0) AS images_begun"),
            count("*").alias("present_rows"),
            count_if(isnull("value")).alias("null_rows"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn(
            "images", F.sum("images_begun").over(Window.partitionBy("kafka_topic"))
        )
    )
    field = col("field_name")
    is_known = value_by_topic(
        log.sparkSession, lambda entity: field.isin("id", *entity.columns)
    )
    return field_stats_df.filter(field.isNotNull()).select(
        "kafka_topic",
        "field_name",
        is_known.alias("is_known"),
        "present_rows",
        "null_rows",
        expr("images - present_rows AS absent_rows"),
        "first_seen",
        "last_seen",
    )


def audit_updated_at(log: DataFrame) -> DataFrame:
    """Return updates that did not advance `updated_at`, which the source trigger should always do.

    A second change in the same transaction shares the first one's timestamp and is also reported.
    """
    updated_at_cols = (
        try_convert(f"images.{side}.updated_at", TIME).alias(f"{side}_updated_at")
        for side in IMAGE_SIDES
    )
    return (
        filter_by_topics(
            ensure_parallelism(log),
            [entity for entity in ENTITIES if entity.is_timestamped],
        )
        .filter("op = 'u'")
        .transform(computed_once, "images", images({"updated_at": TIME}))
        .select(*IDENTITY, key_id().alias("entity_id"), *updated_at_cols)
        .filter("after_updated_at <= before_updated_at")
    )


def before_image_breaks(log: DataFrame) -> DataFrame:
    """Return updates and deletes whose before image does not match the row's previous after image.

    Images contain full rows, so a mismatch means an intermediate change never reached the log.
    Timestamps are not compared, and redelivered changes are deduplicated.
    """
    arrival_order = ["kafka_offset", "kafka_partition"]
    events_df = (
        filter_by_topics(log)
        .filter("NOT is_tombstone AND source_lsn IS NOT NULL")
        .withColumn("entity_id", key_id())
    )
    sliced_window = SlicedWindow.fitted(
        events_df, ["entity_id", "kafka_topic"], ["source_lsn", *arrival_order]
    )
    changes_df = with_images(
        ensure_parallelism(events_df), [entity.without(TIME) for entity in ENTITIES]
    )
    for side in IMAGE_SIDES:
        values = value_by_topic(
            log.sparkSession, partial(_comparable_image_values, side)
        )
        changes_df = computed_once(changes_df, f"{side}_values", values)
    keyed_df = sliced_window.gathered(changes_df.filter("entity_id IS NOT NULL"))
    deduped_df = get_latest_per_key(
        keyed_df, ["source_lsn", *sliced_window.keys], arrival_order
    )
    invalid_df = sliced_window.with_previous(
        deduped_df,
        "previous",
        ["source_lsn", "after_values"],
        keep=f"{_CHAIN_BREAK_SQL} IS NOT NULL",
    )
    return invalid_df.select(
        *IDENTITY,
        "entity_id",
        "op",
        "source_lsn",
        col("previous.source_lsn").alias("previous_lsn"),
        expr(_CHAIN_BREAK_SQL).alias("problem"),
    )


def _comparable_image_values(side: str, entity: Entity) -> Column:
    """Return an image's typed non-timestamp fields as strings, so all entities share one column."""
    field_names = entity.without(TIME).columns
    return array(*(typed_member(entity, side, name).cast(TEXT) for name in field_names))
