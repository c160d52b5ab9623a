"""Test data builders. All people, addresses and products are fictional."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeloom.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Entity,
)
from changeloom.schemas import LOG_COLUMNS, WIRE_COLUMNS, ddl
from changeloom.settings import LONG_HISTORY, SLICE_ROWS

# Lower the thresholds so that a few rows are enough to trigger hot-key handling.
ALL_KEYS_HOT_CONFIG = {SLICE_ROWS.name: 2, LONG_HISTORY.name: 1}


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def epoch_micros(timestamp: datetime | None) -> int | None:
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return timestamp and (timestamp - epoch) // timedelta(microseconds=1)


def topic(entity: Entity) -> str:
    return f"shop.public.{entity.table}"


def arrow_table(
    schema: str | Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else ddl(schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession,
    schema: str | Mapping[str, str],
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Collect rows as a multiset of tuples to compare in any order. `columns` may be expressions."""
    if not isinstance(rows, DataFrame):
        return Counter(rows)
    selected_df = rows.selectExpr(*columns) if columns else rows
    return Counter(tuple(row.values()) for row in collect_dicts(selected_df))


_DEFAULT_VALUES = {
    CUSTOMERS: {
        "email": "alice@example.com",
        "first_name": "Alice",
        "last_name": "Example",
    },
    PRODUCTS: {"name": "Lamp", "category": "Home", "price": "100.00"},
    ORDERS: {"customer_id": 1, "status": "new", "total_amount": "200.00"},
    ORDER_ITEMS: {
        "order_id": 1,
        "product_id": 1,
        "quantity": 2,
        "unit_price": "100.00",
    },
    PAYMENTS: {
        "order_id": 1,
        "payment_method": "card",
        "status": "pending",
        "amount": "200.00",
    },
}


def image(entity: Entity, created: float = 0, **overrides: object) -> dict:
    """Build a CDC row image in wire format, with defaults for unspecified columns."""
    timestamps = {
        name: at(created).isoformat() for name in entity.columns if name.endswith("_at")
    }
    return _DEFAULT_VALUES[entity] | timestamps | overrides


@dataclass(frozen=True)
class Change:
    """A CDC event for one row. An `op` of `None` represents a tombstone."""

    entity: Entity
    key: int | None
    op: str | None
    lsn: int | None = None
    tx: int | None = None
    time: datetime | None = None
    before: dict | None = None
    after: dict | None = None
    partition: int = 0
    offset: int | None = None

    @property
    def value(self) -> str | None:
        source = {
            "table": self.entity.table,
            "lsn": self.lsn,
            "txId": self.tx,
            "ts_us": epoch_micros(self.time),
            "snapshot": "true" if self.op == "r" else "false",
        }
        payload = {
            "before": self.before,
            "after": self.after,
            "source": source,
            "op": self.op,
        }
        return self.op and json.dumps({"schema": {}, "payload": payload})

    @property
    def identity(self) -> dict:
        return {
            "kafka_topic": topic(self.entity),
            "kafka_partition": self.partition,
            "kafka_offset": self.offset,
        }

    def log_row(self) -> dict:
        return self.identity | {
            "id": self.offset * 8 + self.partition,
            "event_key": None if self.key is None else json.dumps({"id": self.key}),
            "event_payload": self.value,
            "op": self.op,
            "is_tombstone": self.op is None,
            "source_table": self.op and self.entity.table,
            "source_lsn": self.lsn,
            "source_tx_id": self.tx,
            "source_ts": self.time,
            "ingested_at": self.time or at(0),
        }

    def record(self) -> dict:
        key = (
            None
            if self.key is None
            else json.dumps({"payload": {"id": self.key}}).encode()
        )
        return self.identity | {
            "record_key": key,
            "record_value": self.op and self.value.encode(),
        }


def make_change(
    entity: Entity, op: str, step: int, key: int | None = 1, **overrides: object
) -> Change:
    """Build a change in its own transaction, deriving the LSN and commit time from `step`."""
    side = "before" if op == "d" else "after"
    return Change(
        entity, key, op, step * 10, step, at(step), **{side: image(entity, **overrides)}
    )


def delivered(changes: Iterable[Change], first_offset: int = 0) -> list[Change]:
    """Assign increasing Kafka offsets to the changes, preserving any that are already set."""
    return [
        change if change.offset is not None else replace(change, offset=offset)
        for offset, change in enumerate(changes, first_offset)
    ]


def make_log_df(spark: SparkSession, changes: Iterable[Change]) -> DataFrame:
    return make_df(
        spark, LOG_COLUMNS, [change.log_row() for change in delivered(changes)]
    )


def make_records_df(spark: SparkSession, changes: Iterable[Change]) -> DataFrame:
    return make_df(
        spark, WIRE_COLUMNS, [change.record() for change in delivered(changes)]
    )


def make_truncated_record(change: Change) -> dict:
    """Build a malformed wire record by truncating the change's JSON value."""
    return change.record() | {"record_value": change.value[:-5].encode()}


def write_inbox_file(inbox: Path, records: Iterable[Change | dict]) -> None:
    """Add one Parquet file of wire records to a streaming source directory."""
    inbox.mkdir(exist_ok=True)
    rows = [item.record() if isinstance(item, Change) else item for item in records]
    name = f"{len(list(inbox.iterdir())):04d}.parquet"
    pq.write_table(arrow_table(WIRE_COLUMNS, rows), inbox / f".{name}")
    (inbox / f".{name}").rename(inbox / name)


def generate_random_changes(
    seed: int, count: int, entities: Sequence[Entity] = ENTITIES
) -> list[Change]:
    """Generate changes with key skew, nulls, duplicates, shared transactions and re-snapshots."""
    rng = random.Random(seed)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.04 else value

    def generate_id() -> int | None:
        return maybe_null(1 if rng.random() < 0.35 else rng.randint(2, 9))

    choices = {
        "first_name": ["Ann", "ann", "", None],
        "price": ["1.00", "2.00", "NAN", None],
        "status": ["new", "successful", None],
    }

    def generate_image(entity: Entity) -> dict:
        values = {
            name: rng.choice(choices[name])
            for name in entity.columns
            if name in choices
        }
        foreign_keys = {
            name: generate_id() for name in entity.columns if name.endswith("_id")
        }
        return image(entity, rng.randrange(count // 3), **values, **foreign_keys)

    changes = []
    for _ in range(count):
        entity, op, lsn = (
            rng.choice(entities),
            rng.choice("rccuuuuuud"),
            rng.randrange(count),
        )
        position = map(maybe_null, (lsn, lsn // 3, at(lsn // 3)))
        before = generate_image(entity) if op in "ud" else None
        after = None if op == "d" else generate_image(entity)
        changes.append(
            Change(
                entity, generate_id(), op, *position, before, after, rng.randrange(3)
            )
        )
        if op == "d":
            changes.append(Change(entity, changes[-1].key, None))
        elif rng.random() < 0.05:
            changes.append(changes[-1])
    return delivered(changes)
