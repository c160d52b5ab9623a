"""Point-in-time and aggregate reports built on the change history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from changeloom.entities import (
    CUSTOMERS,
    DIMENSION_ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from changeloom.frames import union_all
from changeloom.functions.clock import micros_between
from changeloom.operators import history, reports
from changeloom.operators.facts import with_dimension_attributes
from changeloom.operators.staging import extract_entity_events
from changeloom.operators.state import state_as_of
from changeloom.plans.models import CALENDAR
from changeloom.queries.workspace import Inputs, scratch_build, read_stored_log

YEAR_END = datetime(2026, 1, 1, tzinfo=timezone.utc)


def orders_with_customer_then(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each order with the customer's name and email as of the order time."""
    orders, customers = scratch_build(spark, inputs).each(
        ORDERS.fact, CUSTOMERS.dimension
    )
    return with_dimension_attributes(
        orders, customers, CUSTOMERS, CUSTOMERS.tracked
    ).select(
        "order_id",
        "customer_id",
        "customer_sk",
        "order_created_at",
        "status",
        "total_amount",
        "is_deleted",
        *CUSTOMERS.tracked,
    )


def payments_with_customer_then(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each payment with the customer's name and email as of the payment time."""
    payments, customers = scratch_build(spark, inputs).each(
        PAYMENTS.fact, CUSTOMERS.dimension
    )
    return with_dimension_attributes(
        payments, customers, CUSTOMERS, CUSTOMERS.tracked
    ).select(
        "payment_id",
        "order_id",
        "customer_id",
        "customer_sk",
        "payment_created_at",
        "payment_method",
        "status",
        "amount",
        "successful_amount",
        "is_deleted",
        *CUSTOMERS.tracked,
    )


def items_with_catalogue_price(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each item's charged price with the catalogue price as of the order time."""
    items, products = scratch_build(spark, inputs).each(
        ORDER_ITEMS.fact, PRODUCTS.dimension
    )
    return with_dimension_attributes(
        items, products, PRODUCTS, ["category", "price"]
    ).selectExpr(
        "order_item_id",
        "order_id",
        "product_id",
        "product_sk",
        "order_created_at",
        "quantity",
        "unit_price",
        "is_deleted",
        "category",
        "price AS catalogue_price",
        "CAST(unit_price - price AS decimal(23,2)) AS price_difference",
    )


def customer_versions_against_live(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each historical version of a customer with the current version."""
    customers = scratch_build(spark, inputs)[CUSTOMERS.dimension]
    return history.compare_versions_to_current(customers, CUSTOMERS)


def product_versions_against_live(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each historical version of a product with the current version."""
    products = scratch_build(spark, inputs)[PRODUCTS.dimension]
    return history.compare_versions_to_current(products, PRODUCTS)


def version_decisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report whether each customer and product change created a version, or why it was skipped."""
    log = read_stored_log(spark, inputs)
    return union_all(
        history.classify_version_events(extract_entity_events(log, entity), entity)
        for entity in DIMENSION_ENTITIES
    )


def order_status_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the validity interval and duration of each status of each order."""
    events = extract_entity_events(read_stored_log(spark, inputs), ORDERS)
    return history.versions(events, ORDERS).select(
        "order_id",
        "status",
        "is_deleted",
        "source_lsn",
        *history.VALIDITY_COLUMNS,
        micros_between("valid_from", "valid_to").alias("duration_us"),
    )


def orders_as_of(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each order's state at the end of 2025 with the state ingested by that time."""
    return state_as_of(read_stored_log(spark, inputs), ORDERS, YEAR_END).selectExpr(
        "order_id",
        "customer_id",
        "status",
        "total_amount",
        "is_deleted",
        "source_lsn",
        "known.status AS known_status",
        "known.source_lsn AS known_lsn",
        "was_up_to_date",
    )


def orders_by_calendar_day(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate orders by calendar day, including days with no orders."""
    build = scratch_build(spark, inputs)
    return reports.orders_by_calendar_day(*build.each(ORDERS.current, CALENDAR))


def daily_revenue_by_category(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate daily units and revenue by product category as of the order time."""
    build = scratch_build(spark, inputs)
    return reports.daily_revenue_by_category(
        *build.each(ORDER_ITEMS.fact, PRODUCTS.dimension)
    )


def monthly_payment_success(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return attempts, success rate and amount collected by calendar month and payment method."""
    build = scratch_build(spark, inputs)
    return reports.monthly_payment_success(*build.each(PAYMENTS.current, CALENDAR))


def customer_balances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each customer's order total, successful payment total and latest email."""
    build = scratch_build(spark, inputs)
    state_dfs = build.each(CUSTOMERS.current, ORDERS.current, PAYMENTS.current)
    return reports.customer_balances(*state_dfs)
