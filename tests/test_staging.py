"""Tests for typed staging views of the change log. Malformed values and documents are synthetic."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from changeloom.entities import ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from changeloom.operators.checked_staging import (
    stage_all,
    select_staged_entity,
    unconvertible_values,
)
from changeloom.operators.staging import (
    extract_entity_events,
    stage,
    events_from_staged,
)
from changeloom.schemas import LOG_COLUMNS
from changeloom.settings import DATABASE
from tests.builders import (
    Change,
    collect_multiset,
    make_change,
    make_df,
    image,
    make_log_df,
    generate_random_changes,
)

NOON = datetime(2025, 1, 2, 12, 0, 0, 123456, timezone.utc)
EARLY = datetime(2026, 1, 2, 3, 4, 5, tzinfo=timezone.utc)

# For each column, raw JSON values and their expected converted values (None if unconvertible).
CONVERSIONS = {
    (PRODUCTS, "price"): {
        '"12.30"': Decimal("12.30"),
        "12.3": Decimal("12.30"),
        "12345678.9": Decimal("12345678.90"),
        '"1.005"': Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        '"9999999999.99"': Decimal("9999999999.99"),
        '"+5.00"': Decimal("5.00"),
        '".50"': Decimal("0.50"),
        '"5."': Decimal("5.00"),
        '"1.00499999999999999999"': Decimal("1.00"),
        "1.00499999999999999999": Decimal("1.00"),
        "-12345678.00499999999999": Decimal("-12345678.00"),
        "1.005": Decimal("1.01"),
        '"."': None,
        '"+-1"': None,
        '"9999999999.995"': None,
        "100000000000.50": None,
        '"NAN"': None,
        '" 1"': None,
        '""': None,
        "true": None,
    },
    (PRODUCTS, "created_at"): {
        '"2025-01-02T12:00:00.123456Z"': NOON,
        '"2025-01-02T17:30:00.123456+05:30"': NOON,
        '"2025-01-02T07:00:00-05"': NOON.replace(microsecond=0),
        '"2026-01-02T03:04Z"': EARLY.replace(second=0),
        '"2026-01-02T03:04+02:00"': EARLY.replace(hour=1, second=0),
        '"20260102T030405Z"': EARLY,
        '"20260102T083405+0530"': EARLY,
        '"2026-01-02T03:04:05,5Z"': EARLY.replace(microsecond=500_000),
        '"2026-01-02T03Z"': EARLY.replace(minute=0, second=0),
        '"2026-01-02T03:04.25Z"': EARLY.replace(second=15),
        '"2026-01-02T03,5Z"': EARLY.replace(minute=30, second=0),
        '"2026-002T03:04:05Z"': EARLY,
        '"2026-W01-5T03:04:05Z"': EARLY,
        '"2026-01-01T24:00:00Z"': EARLY.replace(hour=0, minute=0, second=0),
        '"2026-01-01T24:00:01Z"': None,
        '"2026-366T03:04:05Z"': None,
        '"2025-W53-1T03:04:05Z"': None,
        '"20260230T0304Z"': None,
        '"2026-01-02T03:04"': None,
        '"2025-01-02T12:00:00"': None,
        '"2025-02-30T12:00:00Z"': None,
        '"infinity"': None,
        '"today"': None,
        "1735819200": None,
    },
    (ORDER_ITEMS, "quantity"): {
        "3": 3,
        '"-3"': -3,
        "2147483648": None,
        "3.0": None,
        "1e2": None,
        '"3 "': None,
    },
    (PRODUCTS, "name"): {
        r'" a\"b\\ é\n"': ' a"b\\ é\n',
        '""': "",
        '"1.50"': "1.50",
        "1.50": "1.50",
        "-1E+2": "-1E+2",
        "7": "7",
        "false": "false",
    },
}


def make_entity_log(spark, entity, rows):
    defaults = Change(entity, 1, "c", offset=0).log_row()
    indexed_rows = (
        {"id": index, "kafka_offset": index} | row for index, row in enumerate(rows)
    )
    return make_df(spark, LOG_COLUMNS, [defaults | row for row in indexed_rows])


@pytest.mark.parametrize(
    ("entity", "name"), CONVERSIONS, ids=[name for _, name in CONVERSIONS]
)
def test_converts_fields_and_reports_unconvertible_values(spark, entity, name):
    cases = CONVERSIONS[entity, name]
    raw_values = [*cases, "null"]
    payloads = [
        f'{{"payload": {{"after": {{"{name}": {raw_value}}}}}}}'
        for raw_value in raw_values
    ]
    log_df = make_entity_log(
        spark, entity, ({"event_payload": payload} for payload in payloads)
    )
    staged_rows = collect_multiset(
        stage(log_df, entity), "kafka_offset", f"after_{name}"
    )
    assert staged_rows == collect_multiset(enumerate([*cases.values(), None]))
    assert collect_multiset(
        unconvertible_values(log_df), "image", "field_name", "raw_value"
    ) == collect_multiset(
        ("after", name, raw_value.strip('"'))
        for raw_value, expected in cases.items()
        if expected is None
    )


def test_malformed_json_yields_nulls_but_type_mismatch_preserves_other_fields(spark):
    valid_json = (
        '{"payload": {"before": null, "after": {"name": "Lamp", "price": "NAN"}}}'
    )
    expected_names = {
        valid_json: "Lamp",
        valid_json + "\n": "Lamp",
        valid_json.replace("null", "5"): "Lamp",
        valid_json.replace("null", '[{"name": "x"}]'): "Lamp",
        valid_json[:-1]: None,
        valid_json + "}": None,
        valid_json + valid_json: None,
        valid_json[:-1] + ',"_end_of_text":true} junk': None,
        valid_json + ',"_end_of_text"': None,
        valid_json.replace("null", "nul"): None,
        valid_json.replace('"Lamp"', "'Lamp'"): None,
        f"[{valid_json}]": None,
        "": None,
        None: None,
    }
    log_df = make_entity_log(
        spark, PRODUCTS, ({"event_payload": payload} for payload in expected_names)
    )
    assert collect_multiset(
        stage(log_df, PRODUCTS), "kafka_offset", "after_name"
    ) == collect_multiset(enumerate(expected_names.values()))
    assert collect_multiset(unconvertible_values(log_df), "id") == collect_multiset(
        [(0,), (1,), (2,), (3,)]
    )


def test_parses_id_from_event_key_regardless_of_json_formatting(spark):
    expected_ids = {
        '{"id": 7}': 7,
        '{"id":-7}': -7,
        ' { "tenant": {"id": 1}, "\\u0069d" : "7" } ': 7,
        '{"id": 9223372036854775807}': 2**63 - 1,
        '{"id": 9223372036854775808}': None,
        '{"id": 07}': None,
        '{"id": 7.0}': None,
        '{"id": 7} x': None,
        '{"id": null}': None,
        None: None,
    }
    log_df = make_entity_log(
        spark, ORDERS, ({"event_key": key} for key in expected_ids)
    )
    assert collect_multiset(
        stage(log_df, ORDERS), "kafka_offset", "order_id"
    ) == collect_multiset(enumerate(expected_ids.values()))


def test_rows_are_routed_by_exact_topic(spark, configure):
    topics = [
        "shop.public.products",
        "shop_test.public.products",
        "SHOP.public.products",
    ]
    log_df = make_entity_log(
        spark,
        PRODUCTS,
        ({"kafka_topic": topic, "source_table": "x"} for topic in topics),
    )
    assert collect_multiset(stage(log_df, PRODUCTS), "kafka_topic") == collect_multiset(
        [(topics[0],)]
    )
    configure({DATABASE.name: "shop_test"})
    assert collect_multiset(stage(log_df, PRODUCTS), "kafka_topic") == collect_multiset(
        [(topics[1],)]
    )


def test_events_use_single_row_image_and_exclude_tombstones(spark):
    null_name_update = Change(
        PRODUCTS, 1, "u", before=image(PRODUCTS), after=image(PRODUCTS, name=None)
    )
    log_df = make_log_df(
        spark,
        [
            null_name_update,
            make_change(PRODUCTS, "d", 2, name="Old"),
            Change(PRODUCTS, 1, None),
        ],
    )
    assert collect_multiset(stage(log_df, PRODUCTS), "product_id", "is_tombstone") == {
        (1, False): 2,
        (1, True): 1,
    }
    events = collect_multiset(
        extract_entity_events(log_df, PRODUCTS), "op", "name", "is_deleted"
    )
    assert events == collect_multiset([("u", None, False), ("d", "Old", True)])


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.table)
def test_events_from_log_match_events_from_staging(spark, entity):
    log_df = make_log_df(spark, generate_random_changes(seed=1, count=200))
    staged_df = select_staged_entity(stage_all(log_df), entity)
    assert collect_multiset(staged_df) == collect_multiset(stage(log_df, entity))
    log_events_df = extract_entity_events(log_df, entity)
    staged_events_df = events_from_staged(staged_df, entity)
    assert log_events_df.dtypes == staged_events_df.dtypes
    assert collect_multiset(log_events_df) == collect_multiset(staged_events_df)
