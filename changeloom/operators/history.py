"""SCD Type 2 history: one row per version of an entity, valid from one change until the next.

Step order matters. Transactions are collapsed first, so a change reverted within a transaction
creates no version. Events that change no tracked column are dropped next, and validity intervals
are computed last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, md5

from changeloom.entities import Entity
from changeloom.frames import get_latest_per_key
from changeloom.operators.sequences import SlicedWindow
from changeloom.schemas import IDENTITY, LOG_ORDER

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")
VERSION_START = "IF(op = 'r', created_at, source_ts)"


def dimension(events: DataFrame, entity: Entity) -> DataFrame:
    """Build the entity's SCD Type 2 dimension, with tracked columns and a surrogate key."""
    return to_dimension(versions(events, entity), entity)


def to_dimension(history: DataFrame, entity: Entity) -> DataFrame:
    """Project the output of `versions` to the dimension schema."""
    return history.select(
        entity.surrogate_key,
        entity.key,
        *entity.tracked,
        col("created_at").alias(f"{entity.singular}_created_at"),
        "is_deleted",
        *VALIDITY_COLUMNS,
    )


def versions(events: DataFrame, entity: Entity) -> DataFrame:
    """Return the events that start a version, with their surrogate key and `VALIDITY_COLUMNS`.

    Deletes also create versions. Intervals follow log order and are not repaired, so equal commit
    times or a second snapshot leave empty, inverted or overlapping ones for the checks to report.
    """
    committed_df, sliced_window = _get_committed_sequences(events, entity)
    versions_df = add_validity(
        drop_unchanged(committed_df, entity, sliced_window), sliced_window
    )
    return add_surrogate_key(versions_df, entity)


def collapse_transactions(events: DataFrame, entity: Entity) -> DataFrame:
    """Keep the latest event per id and transaction, the only state visible to other sessions."""
    return get_latest_per_key(events, ["source_tx_id", entity.key], LOG_ORDER)


def drop_unchanged(
    events: DataFrame, entity: Entity, sliced_window: SlicedWindow
) -> DataFrame:
    """Keep each id's first event and any event that changes a tracked column or `is_deleted`."""
    changed_df = sliced_window.with_previous(
        events,
        "previous",
        _change_detection_columns(entity),
        keep=_has_changed_sql(entity),
    )
    return changed_df.drop("previous")


def add_validity(events: DataFrame, sliced_window: SlicedWindow) -> DataFrame:
    """Add a validity interval from each event's timestamp to that of the id's next event.

    A snapshot row existed before capture began, so it is backdated to `created_at` to let older
    facts join to it.
    """
    with_start_df = events.withColumn("valid_from", expr(VERSION_START))
    return sliced_window.with_next(
        with_start_df, "following", ["valid_from"]
    ).selectExpr(
        "* EXCEPT (following)",
        "following.valid_from AS valid_to",
        "following.valid_from IS NULL AS is_current",
    )


def add_surrogate_key(events: DataFrame, entity: Entity) -> DataFrame:
    """Add a surrogate key hashed from the id and LSN, so it is stable across rebuilds."""
    return events.withColumn(
        entity.surrogate_key, md5(concat_ws("|", entity.key, "source_lsn"))
    )


def classify_version_events(events: DataFrame, entity: Entity) -> DataFrame:
    """Classify each event by its effect on the history: `version`, `unchanged` or `superseded`."""
    committed_df, sliced_window = _get_committed_sequences(events, entity)
    with_previous_df = sliced_window.with_previous(
        committed_df, "previous", _change_detection_columns(entity)
    )
    change_flags_df = with_previous_df.select(
        *IDENTITY, expr(_has_changed_sql(entity)).alias("differs")
    )
    return events.join(change_flags_df, list(reversed(IDENTITY)), "left").selectExpr(
        *IDENTITY,
        f"{entity.key} AS entity_id",
        "source_lsn",
        "source_tx_id",
        "CASE differs WHEN true THEN 'version' WHEN false THEN 'unchanged' ELSE 'superseded' END"
        " AS decision",
    )


def compare_versions_to_current(history: DataFrame, entity: Entity) -> DataFrame:
    """Join each past dimension version to its id's current version, excluding deleted versions."""
    version_cols = [entity.surrogate_key, *entity.tracked]
    past_df = history.filter("NOT is_current AND NOT is_deleted").select(
        entity.key,
        *(col(name).alias(f"old_{name}") for name in [*version_cols, "valid_to"]),
    )
    current_df = history.filter("is_current AND NOT is_deleted").select(
        entity.key,
        *(col(name).alias(f"new_{name}") for name in [*version_cols, "valid_from"]),
    )
    return past_df.join(current_df, entity.key)


def _get_committed_sequences(
    events: DataFrame, entity: Entity
) -> tuple[DataFrame, SlicedWindow]:
    sliced_window = SlicedWindow.fitted(events, [entity.key], LOG_ORDER)
    return collapse_transactions(sliced_window.gathered(events), entity), sliced_window


def _change_detection_columns(entity: Entity) -> list[str]:
    return [*entity.tracked, "is_deleted"]


def _has_changed_sql(entity: Entity) -> str:
    return f"NOT (previous <=> struct({', '.join(_change_detection_columns(entity))}))"
