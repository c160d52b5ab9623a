"""The three fact tables: the latest state of each row, with point-in-time dimension keys.

Facts are built with left joins that ignore `is_deleted`, so a late-arriving, missing or deleted
parent never drops a fact row. Deletes do not cascade or zero out measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changeloom.entities import CUSTOMERS, MONEY, PRODUCTS, Entity
from changeloom.frames import allow_skew_join_split
from changeloom.operators.calendar import with_date_key
from changeloom.operators.temporal import point_in_time_join


def fct_orders(
    orders: DataFrame, dim_customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build order facts with the customer version and date key as of order creation."""
    enriched_df = _with_dimension_key(orders, dim_customers, CUSTOMERS, "created_at")
    return with_date_key(
        enriched_df, calendar, "created_at", "order_date_sk"
    ).selectExpr(
        "order_id",
        "customer_sk",
        "customer_id",
        "status",
        "total_amount",
        "order_date_sk",
        "created_at AS order_created_at",
        "updated_at AS order_updated_at",
        "is_deleted",
    )


def fct_order_items(
    items: DataFrame, order_facts: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Build order item facts with the order's keys and the product version as of order creation.

    Items have no timestamps of their own. `line_amount` uses the price charged, not the catalogue
    price.
    """
    order_keys_df = order_facts.select(
        "order_id", "customer_sk", "customer_id", "order_date_sk", "order_created_at"
    )
    joined_df = items.join(allow_skew_join_split(order_keys_df), "order_id", "left")
    return _with_dimension_key(
        joined_df, dim_products, PRODUCTS, "order_created_at"
    ).selectExpr(
        "order_item_id",
        "order_id",
        "customer_sk",
        "customer_id",
        "product_sk",
        "product_id",
        "order_date_sk",
        "order_created_at",
        "quantity",
        "unit_price",
        "quantity * unit_price AS line_amount",
        "is_deleted",
    )


def fct_payments(
    payments: DataFrame,
    order_facts: DataFrame,
    dim_customers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build payment facts with the version of the order's customer as of payment creation."""
    order_keys_df = order_facts.select("order_id", "customer_id")
    joined_df = payments.join(allow_skew_join_split(order_keys_df), "order_id", "left")
    enriched_df = _with_dimension_key(joined_df, dim_customers, CUSTOMERS, "created_at")
    return with_date_key(
        enriched_df, calendar, "created_at", "payment_date_sk"
    ).selectExpr(
        "payment_id",
        "order_id",
        "customer_id",
        "customer_sk",
        "payment_method",
        "status",
        "payment_date_sk",
        "created_at AS payment_created_at",
        "amount",
        f"CAST(IF(status = 'successful', amount, 0) AS {MONEY}) AS successful_amount",
        "is_deleted",
    )


def with_dimension_attributes(
    facts: DataFrame,
    history: DataFrame,
    entity: Entity,
    attributes: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add dimension `attributes` to each fact row by joining on the surrogate key."""
    versions_df = history.select(entity.surrogate_key, *attributes)
    return facts.join(versions_df, entity.surrogate_key, how)


def _with_dimension_key(
    df: DataFrame, history: DataFrame, entity: Entity, timestamp_col: str
) -> DataFrame:
    return point_in_time_join(
        df, history, entity.key, timestamp_col, [entity.surrogate_key]
    )
