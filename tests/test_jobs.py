"""End-to-end query tests on a small dataset with manually computed expected results."""

from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from changeloom.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from changeloom.queries import audits, checks, ingestion, reports, warehouse
from changeloom.schemas import (
    EXPECTATION_COLUMNS,
    LOG_COLUMNS,
    WIRE_COLUMNS,
    dimension_columns,
    edit_columns,
)
from tests.builders import (
    arrow_table,
    at,
    collect_multiset,
    make_change,
    make_truncated_record,
    delivered,
    topic,
)

HOUR = 3_600_000_000

STORED = delivered(
    [
        make_change(CUSTOMERS, "c", 1, created=1),
        make_change(PRODUCTS, "c", 2, created=2),
        make_change(ORDERS, "c", 3, created=3),
        make_change(ORDER_ITEMS, "c", 4),
        make_change(ORDERS, "u", 5, created=3, total_amount="150.00"),
        make_change(ORDERS, "u", 6, created=3, total_amount="150.00", status="paid"),
    ]
)
PAID, RENAMED, BROKEN, REPRICED = delivered(
    [
        make_change(PAYMENTS, "c", 7, created=7, status="successful"),
        make_change(CUSTOMERS, "u", 8, created=1, first_name="Alicia"),
        make_change(PRODUCTS, "u", 9, created=2, price="110.00"),
        make_change(PRODUCTS, "u", 10, created=2, price="120.00"),
    ],
    first_offset=6,
)


def kafka_ts_in_month(month):
    return {"kafka_ts": datetime(2026, month, 15, tzinfo=timezone.utc)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pending_records = [
        replace(STORED[0], lsn=999).record() | kafka_ts_in_month(4),
        *[PAID.record() | kafka_ts_in_month(4)] * 2,
        RENAMED.record() | kafka_ts_in_month(5),
        make_truncated_record(BROKEN) | kafka_ts_in_month(5),
        REPRICED.record(),
    ]
    expected_events = [(1, topic(PAYMENTS), "c", "1"), (2, topic(PRODUCTS), "u", "1")]
    edits = [(index, key, "d") for index, key in enumerate(range(1, 7))]
    product_versions = [
        {"valid_to": at(1), "is_current": flag} for flag in (True, False, None)
    ]
    tables = {
        "cdc_events": arrow_table(LOG_COLUMNS, [change.log_row() for change in STORED]),
        "wire_records": arrow_table(WIRE_COLUMNS, pending_records),
        "expected_events": arrow_table(EXPECTATION_COLUMNS, expected_events),
        "product_edits": arrow_table(edit_columns(PRODUCTS), edits),
        "stored_dim_customers": arrow_table(
            dimension_columns(CUSTOMERS), [{"is_current": False}]
        ),
        "stored_dim_products": arrow_table(
            dimension_columns(PRODUCTS), product_versions
        ),
    }
    path = tmp_path_factory.mktemp("shop")
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_ingest_with_quarantine(spark, folder):
    assert collect_multiset(
        ingestion.ingest_with_quarantine(spark, folder)
    ) == collect_multiset(
        [
            (topic(CUSTOMERS), 0, 0, "already_stored", None, None, None, None),
            (topic(PAYMENTS), 0, 6, "stored", None, 1, "c", False),
            (topic(CUSTOMERS), 0, 7, "stored", None, 1, "u", False),
            (topic(PRODUCTS), 0, 8, "quarantined", "value_not_json", None, None, None),
            (topic(PRODUCTS), 0, 9, "stored", None, 1, "u", False),
        ]
    )


def test_resume_ingest_after_stop(spark, folder):
    assert collect_multiset(
        ingestion.resume_ingest_after_stop(spark, folder)
    ) == collect_multiset(
        [
            (topic(CUSTOMERS), 0, 2, 1, 0, 8, None),
            (topic(PRODUCTS), 0, 1, 0, 0, 2, 8),
            (topic(ORDERS), 0, 3, 0, 0, 6, None),
            (topic(ORDER_ITEMS), 0, 1, 0, 0, 4, None),
            (topic(PAYMENTS), 0, 1, 1, 0, 7, None),
        ]
    )


def test_ingest_with_two_writers(spark, folder):
    appended_df = ingestion.ingest_with_two_writers(spark, folder)
    assert collect_multiset(appended_df.drop("id")) == collect_multiset(
        [
            (topic(PAYMENTS), 0, 6, 1, 1, "c", False, 1),
            (topic(CUSTOMERS), 0, 7, 2, 1, "u", False, 1),
            (topic(PRODUCTS), 0, 9, 3, 1, "u", False, 1),
        ]
    )


def test_edits_and_broker_records_with_equal_offsets_are_all_stored(spark, folder):
    assert collect_multiset(
        ingestion.ingest_product_edits(spark, folder), "origin", "op"
    ) == {
        ("edit", "d"): 6,
        ("edit", None): 6,
        ("broker", "u"): 1,
    }


def test_end_to_end_check(spark, folder):
    assert collect_multiset(
        warehouse.end_to_end_check(spark, folder)
    ) == collect_multiset(
        [
            (0, 6, 2, 1, 1, 1, 200, 0, 0),
            (1, 7, 1, 1, 1, 1, 200, 200, 0),
            (2, 8, 1, 2, 1, 1, 200, 200, 0),
            (3, 9, 0, 2, 2, 1, 200, 200, 0),
        ]
    )


def test_orders_by_calendar_day(spark, folder):
    daily_orders_df = reports.orders_by_calendar_day(spark, folder)
    assert collect_multiset(
        daily_orders_df, "count(*)", "sum(order_count)"
    ) == collect_multiset([(5844, 1)])
    assert collect_multiset(
        daily_orders_df.filter("date_sk IN (20210103, 20250101)")
    ) == collect_multiset(
        [
            (20210103, date(2021, 1, 3), 2021, 1, 1, "January", 53, 3, 7, True, 0, 0),
            (
                20250101,
                date(2025, 1, 1),
                2025,
                1,
                1,
                "January",
                1,
                1,
                3,
                False,
                1,
                Decimal(150),
            ),
        ]
    )


def test_order_status_history(spark, folder):
    assert collect_multiset(
        reports.order_status_history(spark, folder)
    ) == collect_multiset(
        [
            (1, "new", False, 30, at(3), at(6), False, 3 * HOUR),
            (1, "paid", False, 60, at(6), None, True, None),
        ]
    )


def test_warehouse_business_audit(spark, folder):
    report = audits.warehouse_business_audit(spark, folder)
    failures = [
        ("audit_order_totals", 1),
        ("audit_payment_attempts", 1),
        ("audit_paid_amounts", 1),
    ]
    assert collect_multiset(
        report, "IF(passed, NULL, audit)", "violations"
    ) == collect_multiset(failures + [(None, 0)] * 8)


def test_check_current_flag(spark, folder):
    violations_df = checks.check_current_flag(spark, folder)
    assert collect_multiset(
        violations_df, "relation", "valid_to", "is_current"
    ) == collect_multiset(
        [("dim_customers", None, False), ("dim_products", at(1), True)]
    )
