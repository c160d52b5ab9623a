"""Queries for individual warehouse relations. Views are lazy; tables are written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from changeloom.jobs import rebuild_table
from changeloom.operators.staging import extract_entity_events, stage
from changeloom.queries.workspace import Inputs, scratch_path, read_stored_log


def staged_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return customer log records with typed before/after columns and lineage metadata."""
    return stage(read_stored_log(spark, inputs), CUSTOMERS)


def staged_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return product log records with typed before/after columns and lineage metadata."""
    return stage(read_stored_log(spark, inputs), PRODUCTS)


def staged_orders(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return order log records with typed before/after columns and lineage metadata."""
    return stage(read_stored_log(spark, inputs), ORDERS)


def staged_order_items(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return order item log records with typed before/after columns and lineage metadata."""
    return stage(read_stored_log(spark, inputs), ORDER_ITEMS)


def staged_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return payment log records with typed before/after columns and lineage metadata."""
    return stage(read_stored_log(spark, inputs), PAYMENTS)


def customer_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row image per customer change. Deletes retain the row's last values."""
    return extract_entity_events(read_stored_log(spark, inputs), CUSTOMERS)


def product_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row image per product change. Deletes retain the row's last values."""
    return extract_entity_events(read_stored_log(spark, inputs), PRODUCTS)


def order_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row image per order change. Deletes retain the row's last values."""
    return extract_entity_events(read_stored_log(spark, inputs), ORDERS)


def order_item_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row image per order item change. Deletes retain the row's last values."""
    return extract_entity_events(read_stored_log(spark, inputs), ORDER_ITEMS)


def payment_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row image per payment change. Deletes retain the row's last values."""
    return extract_entity_events(read_stored_log(spark, inputs), PAYMENTS)


def current_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest state of each customer by source position, including deleted rows."""
    return _table(spark, inputs, CUSTOMERS.current)


def current_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest state of each product by source position, including deleted rows."""
    return _table(spark, inputs, PRODUCTS.current)


def current_orders(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest state of each order by source position, including deleted rows."""
    return _table(spark, inputs, ORDERS.current)


def current_order_items(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest state of each order item by source position, including deleted rows."""
    return _table(spark, inputs, ORDER_ITEMS.current)


def current_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest state of each payment by source position, including deleted rows."""
    return _table(spark, inputs, PAYMENTS.current)


def dim_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking email, name and deletions."""
    return _table(spark, inputs, CUSTOMERS.dimension)


def dim_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the SCD Type 2 product dimension, tracking name, category, price and deletions."""
    return _table(spark, inputs, PRODUCTS.dimension)


def fct_orders(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each order's latest state with the customer version and date key at creation time."""
    return _table(spark, inputs, ORDERS.fact)


def fct_order_items(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each item's latest state with its order's keys and product version at order time."""
    return _table(spark, inputs, ORDER_ITEMS.fact)


def fct_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each payment's latest state with the customer version and date key at payment time."""
    return _table(spark, inputs, PAYMENTS.fact)


def _table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    return rebuild_table(
        read_stored_log(spark, inputs), name, scratch_path(spark, "table")
    )
