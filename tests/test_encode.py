import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from changeloom.entities import ENTITIES, PRODUCTS
from changeloom.operators.decode import decode_events
from changeloom.operators.encode import SnapshotPoint, encode_edits, encode_snapshot
from changeloom.operators.staging import IMAGE_SIDES, extract_entity_events, stage
from changeloom.queries import ingestion
from changeloom.schemas import IDENTITY, POSITION_COLUMNS, edit_columns
from changeloom.sources.dataset import Dataset
from tests.builders import (
    at,
    collect_multiset,
    collect_dicts,
    epoch_micros,
    make_df,
    topic,
)

SNAPSHOT_POINT = SnapshotPoint(1000, 1, at(5))
EDGE_CASE_ROW = {
    "name": ' "Żółw" \\ \n\x00 🐢 5.00',
    "category": None,
    "price": Decimal("-9999999999.90"),
    "created_at": datetime(1969, 12, 31, 23, 59, 59, 1, timezone.utc),
    # This wall-clock time falls in the spring DST gap of the test session's time zone.
    "updated_at": datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
}
EDITS = [
    (1, 7, "c", None, EDGE_CASE_ROW, 10, 1, at(1)),
    (2, 7, "u", EDGE_CASE_ROW, {"name": "5.00", "price": Decimal(0)}, None, None, None),
    (3, 7, "d", EDGE_CASE_ROW, None, 30, 3, at(3)),
    (4, 7, "c", None, None, 40, 4, at(4)),
]


def published(row, key):
    """Return the expected wire-format image of a typed row."""

    def serialize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        return f"{value:.2f}" if isinstance(value, Decimal) else value

    return row and {"id": key} | {
        name: serialize_value(value) for name, value in row.items()
    }


def test_edits_round_trip(spark):
    edits = make_df(spark, edit_columns(PRODUCTS), EDITS)
    staged = stage(decode_events(encode_edits(edits, PRODUCTS)), PRODUCTS).filter(
        "NOT is_tombstone"
    )
    image_fields = [
        (side, name) for side in ("before", "after") for name in PRODUCTS.columns
    ]
    common_columns = ["product_id", "op", "source_lsn", "source_tx_id", "source_ts"]
    assert collect_multiset(
        staged, *common_columns, *(f"{side}_{name}" for side, name in image_fields)
    ) == collect_multiset(
        edits,
        *common_columns,
        *(f"{side}_row.{name} AS {side}_{name}" for side, name in image_fields),
    )


def test_tombstone_immediately_follows_each_delete(spark):
    records = collect_dicts(
        encode_edits(make_df(spark, edit_columns(PRODUCTS), EDITS), PRODUCTS)
    )
    records.sort(key=lambda record: record["kafka_offset"])
    assert len({record["kafka_partition"] for record in records}) == 1
    assert len({record["record_key"] for record in records}) == 1
    record_order = [
        (record["edit_id"], record["record_value"] is None) for record in records
    ]
    assert record_order == [(1, False), (2, False), (3, False), (3, True), (4, False)]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.table)
def test_snapshot_round_trip(spark, data_root, entity):
    table = Dataset(spark, f"{data_root}/sf0.01").source(entity)
    events = extract_entity_events(
        decode_events(encode_snapshot(table, entity, SNAPSHOT_POINT)), entity
    )
    assert collect_multiset(events, entity.key, *entity.columns) == collect_multiset(
        table
    )
    assert set(collect_multiset(events, "op", *POSITION_COLUMNS)) == {
        ("r", 1000, 1, at(5))
    }


def test_snapshot_identities_are_unique_deterministic_and_disjoint_across_snapshots(
    spark, data_root
):
    table = Dataset(spark, f"{data_root}/sf0.1").source(PRODUCTS)

    def collect_identities(df, snapshot_point):
        return collect_multiset(
            encode_snapshot(df, PRODUCTS, snapshot_point), *IDENTITY, "product_id"
        )

    identities = collect_identities(table, SNAPSHOT_POINT)
    assert len({row[:3] for row in identities}) == table.count()
    assert all(partition < 0 for _, partition, _, _ in identities)
    assert identities == collect_identities(table.repartition(5), SNAPSHOT_POINT)
    assert not identities & collect_identities(table, SnapshotPoint(2000, 2, at(6)))


def test_encoded_edits_parse_with_stdlib_json(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    edits = {
        edit["edit_id"]: edit
        for edit in collect_dicts(Dataset(spark, data_dir).edits(PRODUCTS))
    }
    records = collect_dicts(ingestion.encode_change_records(spark, data_dir))
    delete_ids = [edit_id for edit_id, edit in edits.items() if edit["op"] == "d"]
    assert collect_multiset(
        (record["edit_id"], record["is_tombstone"]) for record in records
    ) == collect_multiset(
        [
            *((edit_id, False) for edit_id in edits),
            *((edit_id, True) for edit_id in delete_ids),
        ]
    )
    for record in records:
        edit = edits[record["edit_id"]]
        extracted_values = [
            record["before_price"],
            record["after_price"],
            record["after_updated_at"],
        ]
        assert json.loads(record["record_key"])["payload"] == {"id": edit["product_id"]}
        if record["is_tombstone"]:
            assert [record["record_value"], *extracted_values] == [None] * 4
            continue
        before, after = (
            published(edit[f"{side}_row"], edit["product_id"]) for side in IMAGE_SIDES
        )
        assert json.loads(record["record_value"])["payload"] == {
            "op": edit["op"],
            "before": before,
            "after": after,
            "source": {
                "db": "shop",
                "schema": "public",
                "table": "products",
                "snapshot": "false",
                "lsn": edit["source_lsn"],
                "txId": edit["source_tx_id"],
                "ts_us": epoch_micros(edit["source_ts"]),
            },
        }
        extracted_fields = [(before, "price"), (after, "price"), (after, "updated_at")]
        assert extracted_values == [row and row[name] for row, name in extracted_fields]


def test_snapshot_changes_parse_with_stdlib_json(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected_by_key = {
        (topic(entity), row["id"]): (entity, published(row, row["id"]))
        for entity, table in Dataset(spark, data_dir).sources().items()
        for row in collect_dicts(table)
    }
    records = collect_dicts(ingestion.snapshot_changes(spark, data_dir))
    keys = [(record["kafka_topic"], record["key_id"]) for record in records]
    assert sorted(keys) == sorted(expected_by_key)
    for record in records:
        entity, row = expected_by_key[record["kafka_topic"], record["key_id"]]
        payload = json.loads(record["record_value"])["payload"]
        assert (payload["op"], payload["before"], payload["after"]) == ("r", None, row)
        assert (payload["source"]["snapshot"], payload["source"]["table"]) == (
            "true",
            entity.table,
        )
        assert record["money_text"] == row.get(entity.money_column)
        assert record["created_at_text"] == row.get("created_at")
