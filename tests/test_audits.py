"""Test the audits against a valid dataset and one injected violation case per audit."""

from decimal import Decimal

import pytest

from changeloom.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from changeloom.operators import audits
from changeloom.plans.audit_reports import (
    BUSINESS_AUDITS,
    find_updated_before_created,
    source_audit_report,
)
from changeloom.plans.constraints import constraint_report
from changeloom.schemas import source_columns
from changeloom.sources.dataset import Dataset
from tests.builders import at, collect_multiset, make_df


def make_timestamps(hour):
    return {"created_at": at(hour), "updated_at": at(hour)}


CUSTOMER = {"id": 1, **make_timestamps(1)}
PRODUCT = {"id": 1, "price": Decimal(5), **make_timestamps(2)}
ORDER = {
    "id": 1,
    "customer_id": 1,
    "status": "paid",
    "total_amount": Decimal(10),
    **make_timestamps(2),
}
ITEM = {
    "id": 1,
    "order_id": 1,
    "product_id": 1,
    "quantity": 2,
    "unit_price": Decimal(5),
}
PAID = {
    "id": 2,
    "order_id": 1,
    "payment_method": "card",
    "status": "successful",
    **make_timestamps(2),
}
PAID["amount"] = Decimal(10)
FAILED = PAID | {"id": 1, "payment_method": "cash", "status": "failed"}

VALID_TABLES = {
    CUSTOMERS: [CUSTOMER],
    PRODUCTS: [PRODUCT],
    ORDERS: [ORDER],
    ORDER_ITEMS: [ITEM],
    PAYMENTS: [FAILED, PAID],
}

# Maps each audit to its overrides of VALID_TABLES and the expected violation rows.
VIOLATION_CASES = {
    "audit_items_per_order": (
        {ORDER_ITEMS: [ITEM] * 11 + [ITEM | {"order_id": 2}] * 10},
        [(1, 11)],
    ),
    "audit_order_totals": (
        {
            ORDERS: [ORDER, ORDER | {"id": 2}],
            ORDER_ITEMS: [ITEM, ITEM | {"quantity": -1}],
        },
        [(1, 10, 5, 5)],
    ),
    "audit_payment_attempts": (
        {ORDERS: [ORDER, ORDER | {"id": 2}], PAYMENTS: [FAILED] * 4},
        [(1, 4), (2, 0)],
    ),
    "audit_repeated_methods": (
        {PAYMENTS: [PAID, PAID, PAID | {"payment_method": "Card"}]},
        [(1, 3, 2)],
    ),
    "audit_last_payment": (
        {PAYMENTS: [FAILED | {"id": 3}, PAID]},
        [(1, 3, "failed", at(2))],
    ),
    "audit_paid_amounts": (
        {ORDERS: [ORDER, ORDER | {"id": 2}], PAYMENTS: [PAID, PAID, FAILED]},
        [(1, 10, 20, 10), (2, 10, 0, -10)],
    ),
    "audit_timestamps": (
        {PRODUCTS: [PRODUCT | {"updated_at": at(1)}]},
        [("src_products", 1, at(2), at(1))],
    ),
    "audit_orders_per_customer": (
        {CUSTOMERS: [CUSTOMER, CUSTOMER | {"id": 2}], ORDERS: [ORDER] * 11},
        [(1, 11), (2, 0)],
    ),
    "audit_order_before_customer": (
        {CUSTOMERS: [CUSTOMER | make_timestamps(3)]},
        [(1, 1, at(2), at(3))],
    ),
    "audit_order_before_product": (
        {PRODUCTS: [PRODUCT | make_timestamps(3)]},
        [(1, 1, 1, at(2), at(3))],
    ),
    "audit_payment_before_order": (
        {PAYMENTS: [PAID | make_timestamps(1)]},
        [(2, 1, at(1), at(2))],
    ),
}


def shop(spark, tables):
    return {
        entity: make_df(spark, source_columns(entity), rows)
        for entity, rows in tables.items()
    }


def run_business_audits(tables):
    customers, products, orders, items, payments = (
        tables[entity] for entity in ENTITIES
    )
    return {
        "audit_items_per_order": audits.audit_items_per_order(items),
        "audit_order_totals": audits.audit_order_totals(orders, items),
        "audit_payment_attempts": audits.audit_payment_attempts(orders, payments),
        "audit_repeated_methods": audits.audit_repeated_methods(payments),
        "audit_last_payment": audits.audit_last_payment(payments),
        "audit_paid_amounts": audits.audit_paid_amounts(orders, payments),
        "audit_timestamps": find_updated_before_created(tables),
        "audit_orders_per_customer": audits.audit_orders_per_customer(
            customers, orders
        ),
        "audit_order_before_customer": audits.audit_order_before_customer(
            orders, customers
        ),
        "audit_order_before_product": audits.audit_order_before_product(
            items, orders, products
        ),
        "audit_payment_before_order": audits.audit_payment_before_order(
            payments, orders
        ),
    }


def test_valid_tables_pass_all_audits(spark):
    report = source_audit_report(shop(spark, VALID_TABLES), {"src_orders": 1})
    assert collect_multiset(report, "violations", "passed") == {(0, True): 15}


@pytest.mark.parametrize("audit", VIOLATION_CASES)
def test_audit_reports_expected_violations(spark, audit):
    overrides, expected = VIOLATION_CASES[audit]
    results = run_business_audits(shop(spark, VALID_TABLES | overrides))
    assert set(results) == set(VIOLATION_CASES) == set(BUSINESS_AUDITS)
    assert collect_multiset(results[audit]) == collect_multiset(expected)


def test_report_validates_row_counts_values_and_statuses(spark):
    overrides = {
        ORDERS: [ORDER | {"status": "Paid"}],
        ORDER_ITEMS: [ITEM, ITEM | {"quantity": 0, "unit_price": Decimal(-1)}],
        PAYMENTS: [FAILED | {"status": ""}, PAID],
    }
    report = source_audit_report(shop(spark, VALID_TABLES | overrides)).filter(
        "NOT passed"
    )
    assert collect_multiset(report, "audit", "violations") == collect_multiset(
        [
            ("audit_row_counts", 3),
            ("item_values", 1),
            ("order_status", 1),
            ("payment_status", 1),
        ]
    )


def test_row_count_audit_includes_empty_tables(spark):
    tables = {"none": spark.range(0), "two": spark.range(2)}
    counts = audits.audit_row_counts(tables, {"none": 1, "two": 2})
    assert collect_multiset(counts) == collect_multiset(
        [("none", 0, 1, False), ("two", 2, 2, True)]
    )


def test_report_violation_counts_match_individual_audits(spark, data_root):
    tables = Dataset(spark, f"{data_root}/sf0.1").sources()
    violation_counts = {
        (name, df.count()) for name, df in run_business_audits(tables).items()
    }
    assert all(count for _, count in violation_counts)
    assert (
        violation_counts
        <= collect_multiset(source_audit_report(tables), "audit", "violations").keys()
    )


def test_constraint_report_flags_null_and_duplicate_keys(spark):
    null_key_item = ITEM | {"id": None, "product_id": None}
    report = constraint_report(
        shop(spark, {ORDER_ITEMS: [ITEM, ITEM, ITEM, null_key_item, null_key_item]})
    )
    failed = report.filter("NOT passed")
    assert collect_multiset(
        failed, "rule", "column_name", "checked_rows", "violations"
    ) == collect_multiset(
        [
            ("not_null", "id", 5, 2),
            ("not_null", "product_id", 5, 2),
            ("unique", "id", 5, 1),
            ("unique", "order_id,product_id", 5, 1),
        ]
    )
