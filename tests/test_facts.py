from datetime import date, timedelta
from decimal import Decimal

import pytest

from changeloom.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from changeloom.operators import reports
from changeloom.operators.calendar import DateRange, dim_date
from changeloom.operators.facts import with_dimension_attributes
from changeloom.plans.models import CALENDAR, Build
from tests.builders import collect_multiset, make_change, make_log_df

CHANGES = [
    make_change(CUSTOMERS, "c", 1, key=1, first_name="Alice"),
    make_change(CUSTOMERS, "u", 5, key=1, first_name="Alicia"),
    make_change(CUSTOMERS, "d", 30, key=1, first_name="Gone"),
    # A second snapshot makes this customer's versions overlap before hour 5.
    make_change(CUSTOMERS, "r", 1, key=2, first_name="First"),
    make_change(CUSTOMERS, "u", 5, key=2, first_name="Between"),
    make_change(CUSTOMERS, "r", 9, key=2, first_name="Second"),
    make_change(PRODUCTS, "c", 1, price="100.00", category="Home"),
    make_change(PRODUCTS, "u", 4, price="120.00", category="Garden"),
    make_change(ORDERS, "c", 3, key=1, created=3),
    make_change(ORDERS, "d", 6, key=2, created=5),
    make_change(ORDERS, "c", 31, key=3, created=31),
    make_change(ORDERS, "r", 1, key=4, created_at="2019-12-31T23:59:59.999999Z"),
    make_change(ORDERS, "c", 3, key=5, created=3, customer_id=2),
    make_change(ORDER_ITEMS, "c", 9, key=1, order_id=1, quantity=2, unit_price="90.10"),
    make_change(
        ORDER_ITEMS,
        "c",
        9,
        key=2,
        order_id=2,
        quantity=2**31 - 1,
        unit_price="9999999999.99",
    ),
    make_change(ORDER_ITEMS, "c", 9, key=3, order_id=99, quantity=None),
    make_change(PAYMENTS, "d", 9, key=1, order_id=1, created=24, status="successful"),
    make_change(PAYMENTS, "c", 9, key=2, order_id=99, created=4, status="Successful"),
    make_change(
        PAYMENTS,
        "c",
        9,
        key=3,
        order_id=5,
        created=4,
        status="successful",
        amount="50.00",
    ),
]


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    return Build(make_log_df(spark, CHANGES), str(tmp_path_factory.mktemp("facts")))


def with_customer_name(build, fact_name):
    fact, customers = build.each(fact_name, CUSTOMERS.dimension)
    return with_dimension_attributes(fact, customers, CUSTOMERS, ["first_name"], "left")


def test_orders_reference_customer_version_and_date_at_creation_time(build):
    assert collect_multiset(
        with_customer_name(build, ORDERS.fact),
        "order_id",
        "first_name",
        "order_date_sk",
    ) == collect_multiset(
        [
            (1, "Alice", 20250101),
            (2, "Alicia", 20250101),
            (3, "Gone", 20250102),
            (4, None, None),
            (5, "First", 20250101),
            (5, "Second", 20250101),
        ]
    )


def test_order_items_use_order_time_and_keep_unit_price_and_delete_flag(build):
    fact, products = build.each(ORDER_ITEMS.fact, PRODUCTS.dimension)
    enriched = with_dimension_attributes(fact, products, PRODUCTS, ["price"], "left")
    assert collect_multiset(
        enriched, "order_item_id", "customer_id", "price", "line_amount", "is_deleted"
    ) == collect_multiset(
        [
            (1, 1, 100, Decimal("180.20"), False),
            (2, 1, 120, (2**31 - 1) * Decimal("9999999999.99"), False),
            (3, None, None, None, False),
        ]
    )


def test_payments_reference_customer_version_and_date_at_payment_time(build):
    columns = [
        "payment_id",
        "first_name",
        "payment_date_sk",
        "successful_amount",
        "is_deleted",
    ]
    assert collect_multiset(with_customer_name(build, PAYMENTS.fact), *columns) == {
        (1, "Alicia", 20250102, 200, True): 1,
        (2, None, 20250101, 0, False): 1,
        (3, "First", 20250101, 50, False): 2,
        (3, "Second", 20250101, 50, False): 2,
    }


def test_revenue_is_attributed_to_category_at_order_time(build):
    revenue = reports.daily_revenue_by_category(
        *build.each(ORDER_ITEMS.fact, PRODUCTS.dimension)
    )
    assert collect_multiset(
        revenue, "order_date_sk", "category", "order_count", "units"
    ) == collect_multiset(
        [
            (20250101, "Home", 1, 2),
            (20250101, "Garden", 1, 2**31 - 1),
            (None, None, 1, 0),
        ]
    )


def test_reports_do_not_double_count_payments_when_versions_overlap(build):
    payment_success = reports.monthly_payment_success(
        *build.each(PAYMENTS.current, CALENDAR)
    )
    assert collect_multiset(payment_success) == collect_multiset(
        [(2025, 1, "card", 2, 1, 0, 0.5, 50)]
    )
    current_tables = build.each(CUSTOMERS.current, ORDERS.current, PAYMENTS.current)
    balances = reports.customer_balances(*current_tables).drop("email")
    assert collect_multiset(balances) == collect_multiset(
        [(1, True, 3, 600, 0, 600), (2, False, 1, 200, 50, 150)]
    )


def test_dim_date_matches_python_datetime(spark):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(5844)]
    assert days[-1] == date(2035, 12, 31)
    assert collect_multiset(dim_date(spark)) == collect_multiset(
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.isocalendar().week,
            day.day,
            day.isoweekday(),
            day.isoweekday() > 5,
        )
        for day in days
    )


def test_dim_date_handles_single_day_and_empty_ranges(spark):
    leap_day = date(2024, 2, 29)
    assert collect_multiset(
        dim_date(spark, DateRange(leap_day, leap_day)), "date_sk"
    ) == collect_multiset([(20240229,)])
    assert dim_date(spark, DateRange(leap_day, date(2024, 1, 1))).isEmpty()
