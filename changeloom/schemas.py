"""Table schemas and the column groups that they share."""

from __future__ import annotations

from collections.abc import Mapping

from changeloom.entities import ID, Entity


def ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL string, usable as a table schema or inside `struct<...>`."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# A record's Kafka coordinates, which form the log's unique key.
IDENTITY_COLUMNS = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
}
IDENTITY = tuple(IDENTITY_COLUMNS)
PARTITION = ("kafka_topic", "kafka_partition")

# A change's position in the source database's transaction log.
POSITION_COLUMNS = {
    "source_lsn": "bigint",
    "source_tx_id": "bigint",
    "source_ts": "timestamp",
}
LINEAGE = (*POSITION_COLUMNS, *IDENTITY)

# Ascending sort order for a key's changes. Timestamps are not used, and a null LSN sorts as latest.
LOG_ORDER = ("source_lsn IS NULL", "source_lsn", "kafka_offset", "kafka_partition")

WIRE_COLUMNS = {
    **IDENTITY_COLUMNS,
    "record_key": "binary",
    "record_value": "binary",
    "kafka_ts": "timestamp",
}

LOG_COLUMNS = {
    "id": "bigint",
    **IDENTITY_COLUMNS,
    "event_key": "string",
    "event_payload": "string",
    "op": "string",
    "is_tombstone": "boolean",
    "source_db": "string",
    "source_schema": "string",
    "source_table": "string",
    **POSITION_COLUMNS,
    "processed_ts": "timestamp",
    "ingested_at": "timestamp",
}

EXPECTATION_COLUMNS = {
    "check_id": "bigint",
    "kafka_topic": "string",
    "op": "string",
    "key_text": "string",
    "after_field": "string",
    "after_value": "string",
}


def source_columns(entity: Entity) -> dict[str, str]:
    """Return the schema of the entity's source table in the shop database."""
    return {"id": ID, **entity.columns}


def dimension_columns(entity: Entity) -> dict[str, str]:
    """Return the schema of the entity's SCD2 dimension."""
    return {
        entity.surrogate_key: "string",
        entity.key: ID,
        **{name: entity.columns[name] for name in entity.tracked},
        f"{entity.singular}_created_at": "timestamp",
        "is_deleted": "boolean",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
    }


def edit_columns(entity: Entity) -> dict[str, str]:
    """Return the schema of the entity's table of typed, unpublished changes."""
    row_type = f"struct<{ddl(entity.columns)}>"
    return {
        "edit_id": "bigint",
        entity.key: ID,
        "op": "string",
        "before_row": row_type,
        "after_row": row_type,
        **POSITION_COLUMNS,
    }
