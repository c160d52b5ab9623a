"""A data folder: one Parquet file or folder per input table, each read with its declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changeloom.entities import ENTITIES, Entity
from changeloom.schemas import (
    EXPECTATION_COLUMNS,
    LOG_COLUMNS,
    ddl,
    dimension_columns,
    edit_columns,
    source_columns,
)
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.folders import Folder
from changeloom.sources.records import read_records, stream_files


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the input tables under `path`, each named `<table>.parquet`."""

    spark: SparkSession
    path: str

    def log(self) -> DataFrame:
        """Read `cdc_events`, the existing change log."""
        return self._read("cdc_events", LOG_COLUMNS)

    def continued_log(self, path: str) -> ChangeLog:
        """Return a log that uses `cdc_events` as its archive and appends new rows at `path`."""
        return ChangeLog(self.spark, path, archive=self._locate("cdc_events"))

    def records(self) -> DataFrame:
        """Read `wire_records`, the raw records pending ingestion, across all topics."""
        return read_records(self.spark, self._locate("wire_records"))

    def record_stream(self) -> DataFrame:
        """Stream `wire_records`, filtered to the subscribed topics."""
        return stream_files(self.spark, self._locate("wire_records"))

    def streams_in_order(self) -> bool:
        """Return whether `wire_records` is a single file, and so streams as one micro-batch."""
        return Folder(self.spark, self._locate("wire_records")).is_file()

    def stored_dimension(self, entity: Entity) -> DataFrame:
        """Read `stored_dim_<table>`, a dimension maintained by an external loader."""
        return self._read(f"stored_{entity.dimension}", dimension_columns(entity))

    def source(self, entity: Entity) -> DataFrame:
        """Read `src_<table>`, an export of the entity's table in the shop database."""
        return self._read(entity.source, source_columns(entity))

    def sources(self) -> dict[Entity, DataFrame]:
        return {entity: self.source(entity) for entity in ENTITIES}

    def expectations(self) -> DataFrame:
        """Read `expected_events`, the changes reported by the application."""
        return self._read("expected_events", EXPECTATION_COLUMNS)

    def edits(self, entity: Entity) -> DataFrame:
        """Read `<entity>_edits`, the typed changes that are not yet published."""
        return self._read(f"{entity.singular}_edits", edit_columns(entity))

    def _locate(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def _read(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(ddl(columns)).parquet(self._locate(table))
