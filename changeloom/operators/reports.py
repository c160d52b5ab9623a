"""Business reports built from the fact and current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from changeloom.entities import PRODUCTS
from changeloom.functions.amounts import exact_difference, exact_sum
from changeloom.functions.clock import utc_date
from changeloom.operators.audits import sum_payments_by_order
from changeloom.operators.facts import with_dimension_attributes


def orders_by_calendar_day(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the count and total amount of non-deleted orders for every calendar day."""
    totals = (
        orders.filter("NOT is_deleted")
        .groupBy(utc_date("created_at").alias("date"))
        .agg(
            count("*").alias("order_count"),
            exact_sum("total_amount").alias("ordered_amount"),
        )
    )
    return calendar.join(totals, "date", "left").selectExpr(
        *calendar.columns,
        "coalesce(order_count, 0) AS order_count",
        "coalesce(ordered_amount, 0) AS ordered_amount",
    )


def daily_revenue_by_category(
    item_facts: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Sum units and revenue of non-deleted items by day and product category at order time."""
    live_items = item_facts.filter("NOT is_deleted")
    return (
        with_dimension_attributes(
            live_items, dim_products, PRODUCTS, ["category"], how="left"
        )
        .groupBy("order_date_sk", "category")
        .agg(
            count("*").alias("item_rows"),
            count_distinct("order_id").alias("order_count"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            exact_sum("line_amount").alias("revenue"),
        )
    )


def monthly_payment_success(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return attempts, success rate and amount collected by month and method for current payments.

    Deleted payments are excluded. Payments outside the calendar are grouped under a null month.
    """
    is_successful = col("status") == "successful"
    successes = count_if(is_successful)
    return (
        payments.filter("NOT is_deleted")
        .withColumn("date", utc_date("created_at"))
        .join(broadcast(calendar.select("date", "year", "month")), "date", "left")
        .groupBy("year", "month", "payment_method")
        .agg(
            count("*").alias("attempts"),
            successes.alias("successes"),
            count_if(col("status") == "failed").alias("failures"),
            (successes / count("*")).alias("success_rate"),
            exact_sum(when(is_successful, col("amount"))).alias("successful_amount"),
        )
    )


def customer_balances(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute each customer's ordered amount, paid amount and balance from the current state."""
    totals = (
        orders.filter("NOT is_deleted")
        .dropna(subset=["order_id", "customer_id"])
        .join(
            sum_payments_by_order(payments.filter("NOT is_deleted")), "order_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            exact_sum("total_amount").alias("ordered_amount"),
            exact_sum("paid_amount").alias("paid_amount"),
        )
    )
    return totals.join(customers, "customer_id", "left").select(
        "customer_id",
        "email",
        col("is_deleted").alias("customer_deleted"),
        "order_count",
        "ordered_amount",
        "paid_amount",
        exact_difference("ordered_amount", "paid_amount").alias("balance"),
    )
