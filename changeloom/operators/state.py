"""Reconstruct the current or point-in-time state of each row from its change events.

Images contain the full row, so a row's state is its latest change in log order. Deleted ids are
kept as soft deletes, with their last values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, struct, when

from changeloom.entities import Entity
from changeloom.frames import computed_once, get_latest_per_key
from changeloom.functions.clock import timestamp_literal
from changeloom.operators.staging import (
    get_keyed_changes,
    effective_image,
    to_typed_events,
)
from changeloom.schemas import LOG_ORDER


def current_state(log: DataFrame, entity: Entity, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest state per id, optionally also grouped by the log columns in `per`.

    Parsing a payload costs several times as much as shuffling it, so the latest change is selected
    first and only its payload is parsed.
    """
    latest_changes = get_latest_per_key(
        get_keyed_changes(log, entity), [entity.key, *per], LOG_ORDER
    )
    parsed = computed_once(latest_changes, "image", effective_image(entity))
    return to_typed_events(parsed, entity, keep=per).drop("op")


def get_latest_state(df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate typed events or state rows to the latest state per id."""
    return get_latest_per_key(df.drop("op"), [entity.key], LOG_ORDER)


def apply_events(state: DataFrame, events: DataFrame, entity: Entity) -> DataFrame:
    """Upsert `events` into `state`. Stale and duplicate events have no effect."""
    return get_latest_state(state.unionByName(events.drop("op")), entity)


def filter_non_deleted_rows(state: DataFrame, entity: Entity) -> DataFrame:
    """Return the non-deleted rows with the source table's schema."""
    return state.filter("NOT is_deleted").select(
        col(entity.key).alias("id"), *entity.columns
    )


def filter_live_rows(state: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows from `filter_non_deleted_rows` that contain no nulls."""
    return filter_non_deleted_rows(state, entity).dropna()


def state_as_of(log: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Return each id's actual and ingested state from the changes committed before `as_of`.

    The `known` struct is the state from only the changes that were also ingested by then, or null
    if there were none. `was_up_to_date` is true when both states come from the same record.
    """
    cutoff = timestamp_literal(as_of)
    committed = log.filter(col("source_ts") < cutoff)
    flagged = committed.withColumn("was_stored", col("ingested_at") < cutoff)
    # At most two rows per id remain: its latest ingested change and its latest in-flight change.
    candidates = current_state(flagged, entity, per=["was_stored"]).dropna(
        subset=entity.key
    )
    ingested_state = when(
        col("was_stored"), struct(*entity.columns, "is_deleted", "source_lsn")
    )
    known_state = first(ingested_state, ignorenulls=True).over(
        Window.partitionBy(entity.key)
    )
    actual_state = get_latest_state(candidates.withColumn("known", known_state), entity)
    return actual_state.withColumnRenamed("was_stored", "was_up_to_date")
