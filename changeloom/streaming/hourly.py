"""Change counts per topic and commit hour, from a stream with at-least-once delivery.

A watermark would drop late records and evict old identities, and deduplicating without one keeps
every identity in the state store. Instead, each record sets the bit for its offset in a persisted
bitmap. Setting a bit is idempotent, so bit counts stay exact under any redelivery, and each bitmap
word covers up to 64 records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, timestamp_seconds, when

from changeloom.frames import create_literal_df
from changeloom.functions.clock import epoch_hour
from changeloom.operators.decode import decode_events
from changeloom.operators.offsets import pack_offsets
from changeloom.sources.tables import Table
from changeloom.streaming.runner import StreamJob

_HOUR = ["hour", "kafka_topic"]
_BIT_SET = [*_HOUR, "kafka_partition", "op"]
_COUNTS = {"snapshots": "r", "creates": "c", "updates": "u", "deletes": "d"}


class HourlyChangeCounts:
    """Hourly counts stored at `path`. Records with no commit time share a null hour per topic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._seen = Table(
            spark, f"{path}/seen", order=_HOUR, max_patches=64, bucket_bits=8
        )
        self._counts = Table(spark, f"{path}/counts", _HOUR)

    def follow(
        self, records: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamJob:
        """Start a streaming job that adds each micro-batch of wire records to the counts."""
        return StreamJob(records, self.add, checkpoint, interval)

    def add(self, records: DataFrame) -> None:
        """Add a batch of wire records to the offset bitmaps and recount the affected hours."""
        changes = decode_events(records).filter("NOT is_tombstone")
        changes_with_hour = changes.withColumn("hour", epoch_hour("source_ts"))
        bitmaps = self._seen.patch(pack_offsets(changes_with_hour, _BIT_SET))
        count_exprs = (
            F.sum(when(col("op") == op, col("records")).otherwise(0)).alias(name)
            for name, op in _COUNTS.items()
        )
        self._counts.patch(
            self._seen.matching(bitmaps, _HOUR)
            .groupBy(*_BIT_SET, "word")
            .agg(bit_count(bit_or("bits")).alias("records"))
            .groupBy(*_HOUR)
            .agg(*count_exprs)
        )

    def read(self) -> DataFrame:
        """Return one row per topic and `hour_start` that has changes, with counts by operation."""
        if self._counts.exists():
            counts = self._counts.read()
        else:
            schema = {"kafka_topic": "string"} | dict.fromkeys(
                ["hour", *_COUNTS], "bigint"
            )
            counts = create_literal_df(self._counts.spark, [], schema)
        hour_start = timestamp_seconds(col("hour") * 3600).alias("hour_start")
        return counts.select("kafka_topic", hour_start, *_COUNTS)
