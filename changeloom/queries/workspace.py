"""Shared helpers for resolving query inputs and creating scratch logs and builds."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changeloom.entities import ENTITIES, Entity
from changeloom.plans.intake import BatchResult, store_batch
from changeloom.plans.models import DIMENSIONS, Build
from changeloom.plans.rejects import Quarantine, RejectPolicy
from changeloom.plans.warehouse import PublishedBuild, Release, Warehouse
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.dataset import Dataset
from changeloom.sources.folders import Folder
from changeloom.streaming.ingest import Ingestion
from changeloom.topics import filter_by_topics


@dataclass(frozen=True)
class Locations:
    """Input paths for a query. Only the paths that the query reads are required.

    `log` overrides the data folder's `cdc_events`. A published `warehouse` is read as is, along
    with its own log, instead of being rebuilt.
    """

    data: str | None = None
    log: str | None = None
    archive: str | None = None
    warehouse: str | None = None


# A plain string is shorthand for `Locations(data=path)`.
Inputs = str | Locations


def dataset(spark: SparkSession, inputs: Inputs) -> Dataset:
    if (path := _resolve_locations(inputs).data) is None:
        raise ValueError("this query needs a data folder")
    return Dataset(spark, path)


def get_input_release(spark: SparkSession, inputs: Inputs) -> Release | None:
    path = _resolve_locations(inputs).warehouse
    return Warehouse(spark, path).published() if path else None


def read_stored_log(spark: SparkSession, inputs: Inputs) -> DataFrame:
    if (locations := _resolve_locations(inputs)).log:
        return ChangeLog(spark, locations.log, locations.archive).read()
    return (get_input_release(spark, inputs) or dataset(spark, inputs)).log()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    return Folder.scratch(spark, prefix).path


def scratch_build(spark: SparkSession, inputs: Inputs, *to_materialize: str) -> Build:
    """Return the published warehouse build if one is given, otherwise a build from the stored log.

    Only the dimensions and the relations in `to_materialize` are materialized on use. Callers
    should list any relation that they read more than once.
    """
    path = scratch_path(spark, "warehouse")
    if release := get_input_release(spark, inputs):
        return PublishedBuild(release, path)
    return Build(
        read_stored_log(spark, inputs), path, to_store=[*DIMENSIONS, *to_materialize]
    )


def scratch_log(spark: SparkSession, inputs: Inputs) -> ChangeLog:
    """Create a writable scratch log that extends the data folder's log."""
    if _resolve_locations(inputs).log or _resolve_locations(inputs).warehouse:
        raise ValueError(
            "this query rehearses a job on a data folder and takes nothing else"
        )
    return dataset(spark, inputs).continued_log(scratch_path(spark, "log"))


def scratch_quarantine(spark: SparkSession) -> Quarantine:
    return Quarantine(spark, scratch_path(spark, "quarantine"))


def scratch_ingestion(
    spark: SparkSession, inputs: Inputs, policy: RejectPolicy | None = None
) -> Ingestion:
    """Set up streaming ingestion of the pending records into a scratch log."""
    data = dataset(spark, inputs)
    log = scratch_log(spark, inputs)
    checkpoint_path = scratch_path(spark, "progress")
    return Ingestion(
        data.record_stream(),
        log,
        checkpoint_path,
        policy,
        in_order=data.streams_in_order(),
    )


def store_waiting(
    spark: SparkSession, inputs: Inputs, entities: Iterable[Entity] = ENTITIES
) -> BatchResult:
    """Append the valid pending records for `entities` to a scratch log in a single batch."""
    records = filter_by_topics(dataset(spark, inputs).records(), entities)
    return store_batch(records, scratch_log(spark, inputs))


def _resolve_locations(inputs: Inputs) -> Locations:
    return inputs if isinstance(inputs, Locations) else Locations(data=inputs)
