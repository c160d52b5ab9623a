"""Policies for records that fail validation: skip them, stop the partition, or quarantine them."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unix_micros

from changeloom.frames import create_literal_df
from changeloom.schemas import WIRE_COLUMNS
from changeloom.sources.folders import Folder
from changeloom.sources.tables import Table

logger = logging.getLogger(__name__)

QUARANTINE_COLUMNS = {**WIRE_COLUMNS, "reason": "string"}


class Reject(NamedTuple):
    """A rejected record's topic, partition and offset, where known, and its rejection reason."""

    topic: str | None
    partition: int | None
    offset: int | None
    reason: str


class RejectPolicy:
    """The default policy: rejected records are counted and skipped."""

    @property
    def stops(self) -> list[Reject]:
        """The rejected records that block further ingestion from their partitions."""
        return []

    def handle(self, rejected_df: DataFrame, first_rejects: Sequence[Reject]) -> None:
        """Handle a batch's rejected records before any of its valid records are stored.

        `first_rejects` holds the earliest rejected record in each partition.
        """


class StopAtReject(RejectPolicy):
    """Stops a partition before its first rejected record, while other partitions continue.

    Stops are persisted at `path` and survive restarts. They are tied to one checkpoint: after
    fixing the cause, ingest again with new folders for both to store the held-back records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        stop_files = self._folder.numbered()
        saved_stops = (
            json.loads(self._folder.read_text(stop_files[-1].name))
            if stop_files
            else []
        )
        self._stops = {
            (stop.topic, stop.partition): stop
            for stop in map(Reject._make, saved_stops)
        }

    @property
    def stops(self) -> list[Reject]:
        return sorted(self._stops.values())

    def handle(self, rejected_df: DataFrame, first_rejects: Sequence[Reject]) -> None:
        new_stops = {
            (stop.topic, stop.partition): stop
            for stop in first_rejects
            if self._is_new_stop(stop)
        }
        if not new_stops:
            return
        stops = self._stops | new_stops
        file_name = self._folder.next_numbered("stops.json").name
        self._folder.write_text(file_name, json.dumps(list(stops.values())))
        self._stops = stops
        for stop in new_stops.values():
            logger.warning("%s partition %d stopped at offset %d: %s", *stop)

    def _is_new_stop(self, reject: Reject) -> bool:
        existing_stop = self._stops.get((reject.topic, reject.partition))
        return None not in reject and (
            existing_stop is None or reject.offset < existing_stop.offset
        )


class Quarantine(RejectPolicy):
    """Stores each rejected record once at `path`, with raw bytes and reason, without stopping."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, max_patches=64)

    def read(self) -> DataFrame:
        if not self._table.exists():
            return create_literal_df(self._table.spark, [], QUARANTINE_COLUMNS)
        return self._table.read().select(*QUARANTINE_COLUMNS)

    def handle(self, rejected_df: DataFrame, first_rejects: Sequence[Reject]) -> None:
        if not first_rejects:
            return
        # A rejected record may lack its topic, partition or offset, so deduplicate by content hash.
        content = struct(*WIRE_COLUMNS).withField("kafka_ts", unix_micros("kafka_ts"))
        distinct_df = rejected_df.select(*QUARANTINE_COLUMNS).distinct()
        new_rejects_df = distinct_df.withColumn(
            "fingerprint", sha2(to_json(content), 256)
        )
        if self._table.exists():
            new_rejects_df = new_rejects_df.join(
                self._table.read(), "fingerprint", "left_anti"
            )
        self._table.patch(new_rejects_df)
