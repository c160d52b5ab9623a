"""Typed views of the log: each record's before and after images, or its effective image."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from changeloom.entities import MONEY, TEXT, Entity
from changeloom.functions.conversions import try_convert, key_id
from changeloom.functions.documents import parse_envelope
from changeloom.schemas import LINEAGE, ddl
from changeloom.topics import filter_by_topics, topics_of

IMAGE_SIDES = ("before", "after")
# Columns copied from the log to each staged record.
RECORD_COLUMNS = ("op", "is_tombstone", *LINEAGE)

_IS_DELETED = "op = 'd' AS is_deleted"


def images(columns: Mapping[str, str], sides: Sequence[str] = IMAGE_SIDES) -> Column:
    """Parse a log row's images into one struct per side, with `columns` as raw strings."""
    image_schema = f"struct<{ddl(dict.fromkeys(columns, TEXT))}>"
    text_paths, amount_paths = (
        [
            f"{side}.{name}"
            for side in sides
            for name in columns
            if columns[name] == data_type
        ]
        for data_type in (TEXT, MONEY)
    )
    payload_schema = f"struct<{ddl(dict.fromkeys(sides, image_schema))}>"
    return parse_envelope("event_payload", payload_schema, text_paths, amount_paths)[
        "payload"
    ]


def effective_image(entity: Entity) -> Column:
    """Return the before image for a delete and the after image otherwise.

    The image is selected by operation and never coalesced with the other one, which would restore a
    value that an update set to null. The unused image is not parsed.
    """
    before, after = (images(entity.columns, [side])[side] for side in IMAGE_SIDES)
    return when(expr("op = 'd'"), before).otherwise(after)


def with_images(log: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Filter the log to `entities` and parse their `images` in a single pass.

    Each entity gets a column named after its table, which is null for other entities' rows.
    """
    topic = col("kafka_topic")
    image_columns = {
        entity.table: when(topic == entity_topic, images(entity.columns))
        for entity, entity_topic in zip(entities, topics_of(log.sparkSession, entities))
    }
    return filter_by_topics(log, entities).withColumns(image_columns)


def typed_member(entity: Entity, side: str, name: str) -> Column:
    """Cast one image field from `with_images`, returning null if it is missing or invalid."""
    return try_convert(f"{entity.table}.{side}.{name}", entity.columns[name])


def typed_image_fields(entity: Entity) -> list[Column]:
    """Return the entity's typed image fields, aliased as `before_<column>` and `after_<column>`."""
    return [
        typed_member(entity, side, name).alias(f"{side}_{name}")
        for side in IMAGE_SIDES
        for name in entity.columns
    ]


def stage(log: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's records, including tombstones, with both images as typed columns.

    The id comes from the record's key rather than from an image, so tombstones keep it.
    """
    parsed = with_images(log, [entity])
    return parsed.select(
        key_id().alias(entity.key), *typed_image_fields(entity), *RECORD_COLUMNS
    )


def get_keyed_changes(log: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's non-tombstone log rows with their id, leaving the payload unparsed."""
    return (
        filter_by_topics(log, [entity])
        .filter("NOT is_tombstone")
        .withColumn(entity.key, key_id())
    )


def extract_entity_events(log: DataFrame, entity: Entity) -> DataFrame:
    """Return one typed row per change event of the entity. Deletes keep the row's last values."""
    changes = get_keyed_changes(log, entity).withColumn(
        "image", effective_image(entity)
    )
    return to_typed_events(changes, entity)


def to_typed_events(
    changes: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Build typed events from `get_keyed_changes` rows with their `effective_image` in `image`."""
    typed_columns = (
        try_convert(f"image.{name}", data_type).alias(name)
        for name, data_type in entity.columns.items()
    )
    return changes.select(
        entity.key, *typed_columns, "op", expr(_IS_DELETED), *LINEAGE, *keep
    )


def events_from_staged(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the same rows as `extract_entity_events`, from already staged records."""
    return staged.filter("NOT is_tombstone").selectExpr(*event_columns(entity))


def event_columns(entity: Entity) -> list[str]:
    """Return the SQL select expressions used by `events_from_staged`."""
    value_exprs = (
        f"IF(op = 'd', before_{name}, after_{name}) AS {name}"
        for name in entity.columns
    )
    return [entity.key, *value_exprs, "op", _IS_DELETED, *LINEAGE]
