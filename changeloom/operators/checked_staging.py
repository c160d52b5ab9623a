"""Stage all five topics in a single pass over the log and record conversion errors.

A conversion error is a row image field that is present but cannot be cast to its declared type, so
staging sets it to null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    nullif,
    split,
    struct,
    substring_index,
    when,
)

from changeloom.entities import ENTITIES, TEXT, Entity
from changeloom.frames import ensure_parallelism
from changeloom.functions.conversions import key_id
from changeloom.functions.documents import get_raw_json_field
from changeloom.operators.staging import (
    RECORD_COLUMNS,
    IMAGE_SIDES,
    typed_member,
    typed_image_fields,
    with_images,
)
from changeloom.topics import filter_by_topics


def unconvertible_values(log: DataFrame) -> DataFrame:
    """Return conversion errors for all five topics. Text fields cannot fail and are not parsed."""
    parsed_df = with_images(
        ensure_parallelism(log), [entity.without(TEXT) for entity in ENTITIES]
    )
    return list_conversion_errors(_with_conversion_errors(parsed_df, typed_member))


def stage_all(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage the log with one typed struct per entity.

    The result is the input to `select_staged_entity` and `list_conversion_errors`.
    """
    typed_cols = {
        entity.staged: when(isnotnull(entity.table), struct(typed_image_fields(entity)))
        for entity in ENTITIES
    }
    checked_df = _with_conversion_errors(
        with_images(ensure_parallelism(log), ENTITIES).withColumns(typed_cols),
        lambda entity, side, name: col(f"{entity.staged}.{side}_{name}"),
    )
    key = key_id().alias("key_id")
    return checked_df.select(
        "id", key, *typed_cols, *RECORD_COLUMNS, "misfit_paths", "misfit_payload", *keep
    )


def select_staged_entity(staged: DataFrame, entity: Entity) -> DataFrame:
    """Select one entity's rows from `stage_all` output, matching the output of `staging.stage`."""
    return filter_by_topics(staged, [entity]).selectExpr(*staged_columns(entity))


def staged_columns(entity: Entity) -> list[str]:
    """Return the SQL select expressions used by `select_staged_entity`."""
    return [f"key_id AS {entity.key}", f"{entity.staged}.*", *RECORD_COLUMNS]


def list_conversion_errors(checked_df: DataFrame) -> DataFrame:
    """Return one row per log row, image and field that failed conversion, with its `raw_value`."""
    errors_df = checked_df.withColumn("path", explode(split("misfit_paths", ",")))
    return errors_df.select(
        "id",
        substring_index("path", ".", 1).alias("image"),
        substring_index("path", ".", -1).alias("field_name"),
        "kafka_topic",
        get_raw_json_field("misfit_payload", concat(lit("payload."), "path")).alias(
            "raw_value"
        ),
    )


def _with_conversion_errors(
    parsed_df: DataFrame, value: Callable[[Entity, str, str], Column]
) -> DataFrame:
    """Record non-null fields whose typed `value` is null, keeping the payload of only those rows."""

    def get_error_path(entity: Entity, side: str, name: str) -> Column:
        is_present = isnotnull(f"{entity.table}.{side}.{name}")
        return when(is_present & value(entity, side, name).isNull(), f"{side}.{name}")

    error_paths = (
        get_error_path(entity, side, name)
        for entity in ENTITIES
        for side in IMAGE_SIDES
        for name in entity.without(TEXT).columns
    )
    checked_df = parsed_df.withColumn(
        "misfit_paths", nullif(concat_ws(",", *error_paths), lit(""))
    )
    return checked_df.selectExpr(
        "*", "IF(misfit_paths IS NULL, NULL, event_payload) AS misfit_payload"
    )
