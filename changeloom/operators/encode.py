"""Encode typed row changes as wire records. All values round-trip losslessly through decoding."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from changeloom.entities import MONEY, TIME, Entity
from changeloom.functions.clock import timestamp_literal, format_utc_timestamp
from changeloom.schemas import ddl
from changeloom.settings import DATABASE, SCHEMA
from changeloom.topics import topic_of

# Snapshot offsets are interleaved across this many hash buckets, so no single task numbers all rows.
_SNAPSHOT_LANES = 8192

# Broker partitions are never negative, so each synthetic record source gets its own negative range.
SNAPSHOT_PARTITIONS = range(-1, -1 - 2**30, -1)
CORRECTION_PARTITIONS = range(-1 - 2**30, -1 - 3 * 2**29, -1)
EDIT_PARTITIONS = range(-1 - 3 * 2**29, -1 - 2**31, -1)


@dataclass(frozen=True)
class SnapshotPoint:
    """Position in the source database's log at which a snapshot was taken."""

    lsn: int
    tx_id: int
    taken_at: datetime

    def position(self) -> dict[str, Column]:
        """Return the `source_` columns for a change at this position."""
        return {
            "source_lsn": lit(self.lsn).cast("bigint"),
            "source_tx_id": lit(self.tx_id).cast("bigint"),
            "source_ts": timestamp_literal(self.taken_at),
        }


def to_wire_value(column: str, data_type: str) -> Column:
    """Convert a column to wire format. Money and timestamps become strings to keep precision."""
    if data_type == TIME:
        return format_utc_timestamp(column)
    return col(column).cast("string") if data_type == MONEY else col(column)


def to_snapshot_changes(
    source_df: DataFrame, entity: Entity, point: SnapshotPoint
) -> DataFrame:
    """Convert each source row to a change with operation `r` and only an after image."""
    return source_df.select(
        col("id").alias(entity.key),
        lit("r").alias("op"),
        lit(None).cast(f"struct<{ddl(entity.columns)}>").alias("before_row"),
        struct(*entity.columns).alias("after_row"),
    ).withColumns(point.position())


def encode_changes(
    changes: DataFrame, entity: Entity, is_snapshot: bool = False
) -> DataFrame:
    """Add `kafka_topic` and the JSON strings `record_key` and `record_value` to typed changes.

    Each delete emits a second row with `is_tombstone` true and a null value, so that log compaction
    can remove the key.
    """
    spark = changes.sparkSession
    topic = topic_of(spark, entity)
    source = _named_struct(
        db=lit(DATABASE.get(spark)),
        schema=lit(SCHEMA.get(spark)),
        table=lit(entity.table),
        snapshot=lit("true" if is_snapshot else "false"),
        lsn=col("source_lsn"),
        txId=col("source_tx_id"),
        ts_us=unix_micros("source_ts"),
    )
    payload = _named_struct(
        before=_build_row_image("before_row", entity),
        after=_build_row_image("after_row", entity),
        source=source,
        op=col("op"),
    )
    is_tombstone = expr("explode(IF(op = 'd', array(false, true), array(false)))")
    return changes.withColumn("is_tombstone", is_tombstone).withColumns(
        {
            "kafka_topic": lit(topic),
            "record_key": _to_json_envelope(
                f"{topic}.Key", _named_struct(id=col(entity.key))
            ),
            "record_value": when(
                ~col("is_tombstone"), _to_json_envelope(f"{topic}.Envelope", payload)
            ),
        }
    )


def encode_snapshot(
    source_df: DataFrame, entity: Entity, point: SnapshotPoint
) -> DataFrame:
    """Encode a source table as wire records, ready for ingestion.

    Offsets depend only on the table's ids, so reloading a snapshot gives each record the same
    topic, partition and offset.
    """
    changes_df = _assign_offsets(
        to_snapshot_changes(source_df, entity, point),
        entity,
        point,
        SNAPSHOT_PARTITIONS,
    )
    return _to_wire_records(encode_changes(changes_df, entity, is_snapshot=True))


def encode_corrections(
    corrections: DataFrame, entity: Entity, point: SnapshotPoint
) -> DataFrame:
    """Encode changes (at most one per id) as wire records at `point`. Deletes emit no tombstone."""
    changes_df = corrections.withColumns(point.position())
    with_offsets_df = _assign_offsets(changes_df, entity, point, CORRECTION_PARTITIONS)
    return _to_wire_records(
        encode_changes(with_offsets_df, entity).filter("NOT is_tombstone")
    )


def encode_edits(
    edits: DataFrame, entity: Entity, num_partitions: int = 4
) -> DataFrame:
    """Add wire record columns to numbered edits.

    Edits to the same row go to one of the `EDIT_PARTITIONS`, ordered by `edit_id`. Each edit
    reserves two offsets, the second for its tombstone. Its (topic, partition, offset) is therefore
    deterministic and never collides with another edit, snapshot or broker record.
    """
    encoded_df = encode_changes(edits, entity).withColumns(
        {
            "kafka_partition": EDIT_PARTITIONS[0]
            - pmod(F.hash(entity.key), lit(num_partitions)),
            "kafka_offset": expr("2 * edit_id + int(is_tombstone)"),
        }
    )
    return _to_wire_records(encoded_df)


def _assign_offsets(
    changes: DataFrame, entity: Entity, point: SnapshotPoint, partitions: range
) -> DataFrame:
    """Assign offsets within a single partition, selected from `partitions` by `point.lsn`."""
    bucket = pmod(xxhash64(entity.key), lit(_SNAPSHOT_LANES))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(entity.key)).cast("bigint")
        - 1
    )
    return changes.withColumns(
        {
            "kafka_partition": lit(partitions[point.lsn % len(partitions)]),
            "kafka_offset": row_index * _SNAPSHOT_LANES + bucket,
        }
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_row_image(row_col: str, entity: Entity) -> Column:
    fields = {
        name: to_wire_value(f"{row_col}.{name}", data_type)
        for name, data_type in entity.columns.items()
    }
    return when(isnotnull(row_col), _named_struct(id=col(entity.key), **fields))


def _to_json_envelope(schema_name: str, payload: Column) -> Column:
    schema = _named_struct(type=lit("struct"), name=lit(schema_name))
    return to_json(
        _named_struct(schema=schema, payload=payload), {"ignoreNullFields": "false"}
    )


def _to_wire_records(encoded_df: DataFrame) -> DataFrame:
    binary_cols = {
        name: col(name).cast("binary") for name in ("record_key", "record_value")
    }
    return encoded_df.withColumns({**binary_cols, "kafka_ts": col("source_ts")})
