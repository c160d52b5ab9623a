"""Business rule audits of the source tables and of the warehouse against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.entities import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Entity,
)
from changeloom.frames import with_labels, union_all
from changeloom.operators import audits
from changeloom.operators.state import current_state
from changeloom.plans import audit_reports
from changeloom.plans.models import CURRENT_STATES
from changeloom.queries.workspace import Inputs, dataset, scratch_build, store_waiting


def source_audit_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run all source table audits and return the violation count for each."""
    return audit_reports.source_audit_report(dataset(spark, inputs).sources())


def warehouse_business_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the business audits on the warehouse's live state instead of the source tables."""
    current_states = scratch_build(spark, inputs, *CURRENT_STATES).relations(
        CURRENT_STATES
    )
    return audit_reports.warehouse_audit_report(current_states)


def audit_row_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare source table row counts with those of a freshly seeded database."""
    tables = audit_reports.key_by_source_name(dataset(spark, inputs).sources())
    return audits.audit_row_counts(tables, audit_reports.SEEDED_ROWS)


def audit_timestamps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find source rows whose `updated_at` is earlier than their `created_at`."""
    return audit_reports.find_updated_before_created(dataset(spark, inputs).sources())


def audit_items_per_order(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find orders with more than ten items."""
    return audits.audit_items_per_order(*_tables(spark, inputs, ORDER_ITEMS))


def audit_order_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find orders whose total differs from the sum of their items."""
    return audits.audit_order_totals(*_tables(spark, inputs, ORDERS, ORDER_ITEMS))


def audit_payment_attempts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find orders with zero or more than three payment attempts."""
    return audits.audit_payment_attempts(*_tables(spark, inputs, ORDERS, PAYMENTS))


def audit_repeated_methods(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find orders that used the same payment method more than once."""
    return audits.audit_repeated_methods(*_tables(spark, inputs, PAYMENTS))


def audit_last_payment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find orders whose latest payment attempt was not successful."""
    return audits.audit_last_payment(*_tables(spark, inputs, PAYMENTS))


def audit_paid_amounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find orders whose successful payments do not sum to the order total."""
    return audits.audit_paid_amounts(*_tables(spark, inputs, ORDERS, PAYMENTS))


def audit_orders_per_customer(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find customers with zero or more than ten orders."""
    return audits.audit_orders_per_customer(*_tables(spark, inputs, CUSTOMERS, ORDERS))


def audit_order_before_customer(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find orders created before their customer."""
    return audits.audit_order_before_customer(
        *_tables(spark, inputs, ORDERS, CUSTOMERS)
    )


def audit_order_before_product(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find order items whose order was created before their product."""
    tables = _tables(spark, inputs, ORDER_ITEMS, ORDERS, PRODUCTS)
    return audits.audit_order_before_product(*tables)


def audit_payment_before_order(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find payments created before their order."""
    return audits.audit_payment_before_order(*_tables(spark, inputs, PAYMENTS, ORDERS))


def _tables(spark: SparkSession, inputs: Inputs, *entities: Entity) -> list[DataFrame]:
    return [dataset(spark, inputs).source(entity) for entity in entities]
