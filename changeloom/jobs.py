"""Pipeline jobs: initial load, refresh, backfill, single-table rebuild and edit publishing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from changeloom.entities import Entity
from changeloom.frames import union_all
from changeloom.operators.calendar import DateRange
from changeloom.operators.compare import corrections, reconcile
from changeloom.operators.encode import (
    SnapshotPoint,
    encode_corrections,
    encode_edits,
    encode_snapshot,
)
from changeloom.operators.state import current_state
from changeloom.plans.intake import append_encoded_records
from changeloom.plans.models import DIMENSIONS, Build
from changeloom.plans.rejects import Reject
from changeloom.plans.warehouse import Verdict, Warehouse
from changeloom.schemas import WIRE_COLUMNS
from changeloom.session import run_together
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.folders import Folder, materialize, scratch_scope
from changeloom.sources.tables import Table
from changeloom.streaming.ingest import Ingestion


def load_snapshot(
    tables: Mapping[Entity, DataFrame], snapshot_point: SnapshotPoint, log: ChangeLog
) -> None:
    """Append one snapshot record per source row. Reloading the same snapshot is idempotent."""
    records_df = union_all(
        encode_snapshot(source_df, entity, snapshot_point).select(*WIRE_COLUMNS)
        for entity, source_df in tables.items()
    )
    append_encoded_records(records_df, log)


def bootstrap(
    tables: Mapping[Entity, DataFrame],
    snapshot_point: SnapshotPoint,
    log: ChangeLog,
    warehouse: Warehouse,
    date_range: DateRange = DateRange(),
) -> Verdict:
    """Run the initial load: snapshot the source tables into the log and build the warehouse."""
    load_snapshot(tables, snapshot_point, log)
    return warehouse.rebuild(log, date_range)


def refresh(
    ingestion: Ingestion, warehouse: Warehouse, date_range: DateRange = DateRange()
) -> tuple[list[Reject], Verdict]:
    """Ingest all pending records, then rebuild the warehouse from the full change log.

    The full rebuild applies late-arriving changes in source order, regardless of delay. Stopped
    partitions and failed tests are returned and do not block the rest of the job.
    """
    ingestion.drain()
    return ingestion.stops, warehouse.rebuild(ingestion.log, date_range)


def backfill(
    tables: Mapping[Entity, DataFrame],
    corrected_at: datetime,
    log: ChangeLog,
    warehouse: Warehouse,
    date_range: DateRange = DateRange(),
) -> DataFrame:
    """Backfill lost changes: append a correction per row that differs from the source, and rebuild.

    The corrections form one transaction ordered after all existing events. Returns each correction
    with its key's rebuilt state and a `repaired` flag. A key cannot be repaired if it has an event
    with a null LSN, because that event always sorts as the latest.
    """
    log_df = log.read()
    next_position_exprs = (
        f"coalesce(max({name}), 0) + 1" for name in ("source_lsn", "source_tx_id")
    )
    snapshot_point = SnapshotPoint(
        *log_df.selectExpr(*next_position_exprs).first(), corrected_at
    )
    diff_tasks = (
        partial(
            materialize, corrections(source_df, current_state(log_df, entity), entity)
        )
        for entity, source_df in tables.items()
    )
    corrections_by_entity = dict(zip(tables, run_together(log.spark, *diff_tasks)))
    encoded_dfs = (
        encode_corrections(changes_df, entity, snapshot_point)
        for entity, changes_df in corrections_by_entity.items()
    )
    append_encoded_records(
        union_all(df.select(*WIRE_COLUMNS) for df in encoded_dfs), log
    )
    warehouse.rebuild(log, date_range)
    release = warehouse.published()

    def build_repair_report(entity: Entity) -> DataFrame:
        state_df = release.table(entity.current)
        unresolved_df = reconcile(tables[entity], state_df, entity).selectExpr(
            "entity_id", "1 AS remains"
        )
        corrected_df = (
            corrections_by_entity[entity]
            .join(state_df, entity.key, "left")
            .selectExpr(
                f"'{entity.table}' AS entity",
                f"{entity.key} AS entity_id",
                "problem",
                "op",
                "is_deleted",
                "source_lsn",
                f"{entity.money_column or 'NULL'} AS amount",
            )
        )
        joined_df = corrected_df.join(unresolved_df, "entity_id", "left")
        return joined_df.selectExpr(
            *corrected_df.columns, "remains IS NULL AS repaired"
        )

    return union_all(map(build_repair_report, tables))


def rebuild_table(
    log_df: DataFrame, name: str, path: str, date_range: DateRange = DateRange()
) -> DataFrame:
    """Rebuild only the relation `name` and overwrite the table at `path`.

    Among its upstream dependencies, only dimensions are materialized, in a temporary directory.
    """
    spark = log_df.sparkSession
    with scratch_scope():
        build = Build(
            log_df,
            Folder.scratch(spark, name).path,
            date_range,
            set(DIMENSIONS) - {name},
        )
        return Table(spark, path).replace(build[name])


def publish_edits(edits_df: DataFrame, entity: Entity, outbox: str) -> DataFrame:
    """Write typed edits as wire-format records to a new `outbox` subdirectory and read them back.

    The outbox can be used as an ingestion source. Each record includes its `edit_id` and entity key.
    """
    records_df = encode_edits(edits_df, entity).select(
        *WIRE_COLUMNS, "edit_id", entity.key
    )
    return (
        Folder(edits_df.sparkSession, outbox).next_numbered("edits").store(records_df)
    )
