"""Business rule audits for the shop's tables. Each returns the rows that violate its rule.

Inputs use the source schema, keyed by `id`: either exports of the shop database or the warehouse's
current state. Child rows are aggregated per parent before the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from changeloom.frames import with_labels, get_latest_per_key, union_all
from changeloom.functions.amounts import exact_difference, exact_sum

# Maximum expected items per order, payment attempts per order, and orders per customer.
MOST_ITEMS, MOST_ATTEMPTS, MOST_ORDERS = 10, 3, 10


def audit_row_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Return actual and expected row counts, and whether they match, per table in `expected`."""
    counts_df = union_all(
        tables[name].select(
            lit(name).alias("relation"),
            count("*").alias("actual_rows"),
            lit(row_count).cast("bigint").alias("expected_rows"),
        )
        for name, row_count in expected.items()
    )
    return counts_df.withColumn("passed", expr("actual_rows = expected_rows"))


def audit_items_per_order(
    items: DataFrame, min_count: int = 1, max_count: int = MOST_ITEMS
) -> DataFrame:
    """Return orders with too few or too many items. Orders with no items are not detected."""
    counts_df = items.groupBy("order_id").agg(count("*").alias("item_count"))
    return counts_df.filter(~col("item_count").between(min_count, max_count))


def audit_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose total is not the sum of their items. Orders without items are skipped."""
    calculated_total = exact_sum(expr("quantity * unit_price")).alias(
        "calculated_total"
    )
    return (
        orders.selectExpr("id AS order_id", "total_amount")
        .join(items.groupBy("order_id").agg(calculated_total), "order_id")
        .filter("total_amount != calculated_total")
        .withColumn("difference", exact_difference("total_amount", "calculated_total"))
    )


def audit_payment_attempts(
    orders: DataFrame,
    payments: DataFrame,
    min_count: int = 1,
    max_count: int = MOST_ATTEMPTS,
) -> DataFrame:
    """Return orders with too few or too many payment attempts, including those with none."""
    counts_df = _with_child_count(orders, payments, "order_id", "attempts")
    return counts_df.filter(~col("attempts").between(min_count, max_count))


def audit_orders_per_customer(
    customers: DataFrame,
    orders: DataFrame,
    min_count: int = 1,
    max_count: int = MOST_ORDERS,
) -> DataFrame:
    """Return customers with too few or too many orders, including those with none."""
    counts_df = _with_child_count(customers, orders, "customer_id", "order_count")
    return counts_df.filter(~col("order_count").between(min_count, max_count))


def audit_repeated_methods(payments: DataFrame) -> DataFrame:
    """Return orders that tried the same payment method more than once."""
    counts_df = payments.groupBy("order_id").agg(
        count("*").alias("attempts"),
        count_distinct("payment_method").alias("distinct_methods"),
    )
    return counts_df.filter("attempts != distinct_methods")


def audit_last_payment(payments: DataFrame) -> DataFrame:
    """Return orders whose latest attempt, by creation time and then id, was not successful."""
    attempts_df = payments.selectExpr(
        "order_id", "id AS payment_id", "status", "created_at"
    )
    latest_df = get_latest_per_key(
        attempts_df, ["order_id"], ["created_at", "payment_id"]
    )
    return latest_df.filter("status != 'successful'")


def audit_paid_amounts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose successful payments do not sum to the total. Overpayment is positive."""
    return (
        orders.selectExpr("id AS order_id", "total_amount")
        .join(sum_payments_by_order(payments), "order_id", "left")
        .withColumn("paid_amount", expr("coalesce(paid_amount, 0)"))
        .filter("total_amount != paid_amount")
        .withColumn("difference", exact_difference("paid_amount", "total_amount"))
    )


def sum_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return `paid_amount` for each order that has a successful payment."""
    successful_df = payments.filter("status = 'successful'")
    return successful_df.groupBy("order_id").agg(
        exact_sum("amount").alias("paid_amount")
    )


def audit_timestamps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows from any of the `tables` where `updated_at` is earlier than `created_at`."""
    timestamps_df = union_all(
        with_labels(df.select("id", "created_at", "updated_at"), relation=name)
        for name, df in tables.items()
    )
    return timestamps_df.filter("updated_at < created_at")


def audit_order_before_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders created before their customer."""
    return _find_created_before_parent(orders, "order", customers, "customer")


def audit_payment_before_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return payments created before their order."""
    return _find_created_before_parent(payments, "payment", orders, "order")


def audit_order_before_product(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return items whose order was created before their product."""
    item_keys_df = items.selectExpr("id AS order_item_id", "order_id", "product_id")
    return (
        item_keys_df.join(_select_created_at(orders, "order"), "order_id")
        .join(_select_created_at(products, "product"), "product_id")
        .filter("order_created_at < product_created_at")
        .select(*item_keys_df.columns, "order_created_at", "product_created_at")
    )


def _with_child_count(
    parent_df: DataFrame, child_df: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    counts_df = child_df.groupBy(join_key).agg(count("*").alias(count_col))
    joined_df = parent_df.select(col("id").alias(join_key)).join(
        counts_df, join_key, "left"
    )
    return joined_df.withColumn(count_col, coalesce(count_col, lit(0)))


def _select_created_at(df: DataFrame, prefix: str, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        f"id AS {prefix}_id", *extra_cols, f"created_at AS {prefix}_created_at"
    )


def _find_created_before_parent(
    child_df: DataFrame, child_name: str, parent_df: DataFrame, parent_name: str
) -> DataFrame:
    child_created_df = _select_created_at(child_df, child_name, f"{parent_name}_id")
    return (
        child_created_df.join(
            _select_created_at(parent_df, parent_name), f"{parent_name}_id"
        )
        .filter(f"{child_name}_created_at < {parent_name}_created_at")
        .select(*child_created_df.columns, f"{parent_name}_created_at")
    )
