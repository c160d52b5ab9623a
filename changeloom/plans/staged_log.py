"""Incremental staging of the change log, persisted across builds to avoid reparsing records.

Parsing is the most expensive build step and the log is append-only, so each build writes only the
new rows to a Parquet directory (a part). Existing parts are validated first: if their checksums do
not match the current log, including payloads, the entire log is restaged.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from changeloom import entities
from changeloom.frames import fingerprint, union_all
from changeloom.functions import conversions, documents
from changeloom.operators import checked_staging, staging
from changeloom.schemas import LOG_COLUMNS
from changeloom.sources.folders import Folder
from changeloom.topics import filter_by_topics

# Compaction threshold: each part adds a scan to every plan that reads the staged log.
MAX_PARTS = 8

# Include the staging code in the checksum, since code changes may alter columns or values.
_RULES = "".join(
    map(inspect.getsource, (entities, conversions, documents, staging, checked_staging))
)


class StagedLog:
    """The output of `checked_staging.stage_all`, stored across the `parts` directories.

    `catch_up` writes only to the new `target` directory, so existing readers are unaffected.
    """

    def __init__(self, parts: Sequence[Folder], target: Folder) -> None:
        self.spark = target.spark
        self.parts = list(parts)
        self.target = target

    def catch_up(self, log: DataFrame) -> DataFrame:
        """Synchronize `parts` with `log` and return all staged rows."""
        source_df = filter_by_topics(log).withColumn("checksum", _checksum(self.spark))
        if (last_id := self._staged_up_to(source_df)) is None:
            reused_parts = []
        else:
            reused_parts = self.parts
            source_df = source_df.filter(col("id") > last_id)
        staged_df = checked_staging.stage_all(source_df, keep=["checksum"])
        if len(reused_parts) >= MAX_PARTS:
            reused_parts, staged_df = [], staged_df.unionByName(
                self._read(reused_parts, staged_df.schema)
            )

        stored_df = self.target.store(staged_df, ["kafka_topic"])
        if stored_df.inputFiles():
            self.parts = [*reused_parts, self.target]
        elif not reused_parts:
            # An empty partitioned write creates no files, so write one for schema inference.
            stored_df.write.parquet(self.target.path, mode="append")
            self.parts = [self.target]
        return self._read(self.parts, staged_df.schema)

    def _staged_up_to(self, rows: DataFrame) -> int | None:
        """Return the highest staged id if the parts match `rows` up to that id, else `None`."""
        if not self.parts or not all(part.exists() for part in self.parts):
            return None
        totals = _totals(self._read(self.parts, rows.select("id", "checksum").schema))
        is_new = (col("id") > totals.last_id).eqNullSafe(True)
        return totals.last_id if _totals(rows.filter(~is_new)) == totals else None

    def _read(self, parts: Sequence[Folder], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return union_all(
            reader.parquet(part.path).select(*schema.names) for part in parts
        )


def _checksum(spark: SparkSession) -> Column:
    """Hash a log row together with the Spark version, record columns and staging code."""
    signature = f"{spark.version} {staging.RECORD_COLUMNS} {_RULES}"
    return xxhash64(lit(hashlib.sha256(signature.encode()).hexdigest()), *LOG_COLUMNS)


def _totals(rows: DataFrame) -> Row:
    return rows.select(
        F.max("id").alias("last_id"), fingerprint(col("checksum"))
    ).first()
