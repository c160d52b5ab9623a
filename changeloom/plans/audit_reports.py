"""All business audits in one report, for the source tables or for the warehouse's live state.

`operators.audits` returns the violating rows of each audit. To count all violations, items and
payments are each aggregated per order once and joined to the orders once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changeloom.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_STATUSES,
    PAYMENTS,
    PRODUCTS,
    Entity,
)
from changeloom.frames import allow_skew_join_split, union_all
from changeloom.functions.amounts import exact_sum
from changeloom.operators import audits
from changeloom.operators.state import filter_live_rows
from changeloom.plans.quality import Relations
from changeloom.plans.rules import SOURCE_RANGES

Tables = Mapping[Entity, DataFrame]

# Row counts of a freshly seeded shop database.
SEEDED_ROWS = {CUSTOMERS.source: 100, PRODUCTS.source: 50, ORDERS.source: 550}

# Audits that apply regardless of table size.
BUSINESS_AUDITS = (
    "audit_items_per_order",
    "audit_order_totals",
    "audit_payment_attempts",
    "audit_repeated_methods",
    "audit_last_payment",
    "audit_paid_amounts",
    "audit_timestamps",
    "audit_orders_per_customer",
    "audit_order_before_customer",
    "audit_order_before_product",
    "audit_payment_before_order",
)
_VALUE_AUDITS = ("item_values", "order_status", "payment_status")


def key_by_source_name(tables: Tables) -> dict[str, DataFrame]:
    return {entity.source: df for entity, df in tables.items()}


def find_updated_before_created(tables: Tables) -> DataFrame:
    """Return rows of the timestamped tables whose `updated_at` precedes their `created_at`."""
    return audits.audit_timestamps(
        {entity.source: df for entity, df in tables.items() if entity.is_timestamped}
    )


def source_audit_report(
    tables: Tables, expected_counts: Mapping[str, int] = SEEDED_ROWS
) -> DataFrame:
    """Report violation counts for the business, row count, item value and status audits."""
    count_mismatch_expr = " + ".join(
        ["0L", *(f"int({name} != {n})" for name, n in expected_counts.items())]
    )
    violation_exprs = {name: name for name in (*BUSINESS_AUDITS, *_VALUE_AUDITS)}
    return _build_report(
        tables, violation_exprs | {"audit_row_counts": count_mismatch_expr}
    )


def warehouse_audit_report(relations: Relations) -> DataFrame:
    """Run the business audits on the non-deleted current-state rows that contain no nulls."""
    live_tables = {
        entity: filter_live_rows(relations[entity.current], entity)
        for entity in ENTITIES
    }
    return _build_report(live_tables, {name: name for name in BUSINESS_AUDITS})


def _build_report(tables: Tables, violation_exprs: Mapping[str, str]) -> DataFrame:
    """Build one row per audit by evaluating `violation_exprs` over the summed audit metrics."""
    product_metrics = _audit_metrics(tables[PRODUCTS], PRODUCTS)
    metrics = union_all(
        [
            _order_audit_metrics(tables),
            _customer_audit_metrics(tables),
            product_metrics,
        ],
        fill=True,
    )
    totals = metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns)
    )
    stack_args = ", ".join(
        f"'{audit}', {expr}" for audit, expr in violation_exprs.items()
    )
    report = totals.selectExpr(
        f"stack({len(violation_exprs)}, {stack_args}) AS (audit, violations)"
    )
    return report.withColumn("passed", col("violations") == 0)


def _audit_metrics(df: DataFrame, entity: Entity, **extra_metrics: str) -> DataFrame:
    """Compute each row's contribution to the table's row count and each audit's violation count."""
    metric_exprs = {
        entity.source: "1",
        "audit_timestamps": "updated_at < created_at",
    } | extra_metrics
    return df.selectExpr(
        *(f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items())
    )


def _customer_audit_metrics(tables: Tables) -> DataFrame:
    order_counts = tables[ORDERS].groupBy(col("customer_id").alias("id")).count()
    return _audit_metrics(
        tables[CUSTOMERS].join(order_counts, "id", "left"),
        CUSTOMERS,
        audit_orders_per_customer=f"coalesce(count, 0) NOT BETWEEN 1 AND {audits.MOST_ORDERS}",
    )


def _order_audit_metrics(tables: Tables) -> DataFrame:
    """Compute audit metrics per order. Full outer joins include orphaned items and payments."""
    orders = _with_parent_created_at(tables[ORDERS], tables, CUSTOMERS).selectExpr(
        "*", "id AS order_id", "true AS is_order"
    )
    joined = orders.join(_aggregate_items_per_order(tables), "order_id", "full")
    return _audit_metrics(
        joined.join(_aggregate_payments_per_order(tables), "order_id", "full"),
        ORDERS,
        src_orders="is_order",
        src_order_items="item_count",
        src_payments="attempts",
        audit_timestamps="int((updated_at < created_at) IS TRUE) + coalesce(backward_payments, 0)",
        audit_items_per_order=f"item_count > {audits.MOST_ITEMS}",
        audit_order_totals="total_amount != calculated_total",
        audit_payment_attempts=(
            f"is_order AND coalesce(attempts, 0) NOT BETWEEN 1 AND {audits.MOST_ATTEMPTS}"
        ),
        audit_repeated_methods="attempts != distinct_methods",
        audit_last_payment="NOT last_attempt.is_successful",
        audit_paid_amounts="total_amount != coalesce(paid_amount, 0)",
        audit_order_before_customer="created_at < customer_created_at",
        audit_order_before_product="early_items",
        audit_payment_before_order="early_payments",
        item_values="bad_items",
        order_status=f"status NOT IN {ORDER_STATUSES}",
        payment_status="bad_statuses",
    )


def _aggregate_items_per_order(tables: Tables) -> DataFrame:
    in_range = " AND ".join(SOURCE_RANGES[ORDER_ITEMS.source].values())
    return (
        _with_parent_created_at(tables[ORDER_ITEMS], tables, PRODUCTS, ORDERS)
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS item_count"),
            exact_sum(F.expr("quantity * unit_price")).alias("calculated_total"),
            F.expr("count_if(order_created_at < product_created_at) AS early_items"),
            F.expr(f"count_if(NOT ({in_range})) AS bad_items"),
        )
    )


def _aggregate_payments_per_order(tables: Tables) -> DataFrame:
    return (
        _with_parent_created_at(tables[PAYMENTS], tables, ORDERS)
        .selectExpr("*", "status = 'successful' AS is_successful")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count(DISTINCT payment_method) AS distinct_methods"),
            F.expr("max(struct(created_at, id, is_successful)) AS last_attempt"),
            exact_sum(F.expr("IF(is_successful, amount, NULL)")).alias("paid_amount"),
            F.expr("count_if(created_at < order_created_at) AS early_payments"),
            F.expr("count_if(updated_at < created_at) AS backward_payments"),
            F.expr(f"count_if(status NOT IN {PAYMENT_STATUSES}) AS bad_statuses"),
        )
    )


def _with_parent_created_at(
    df: DataFrame, tables: Tables, *parents: Entity
) -> DataFrame:
    """Add `<parent>_created_at` for each of the `parents`; null if the parent row is missing."""
    for parent in parents:
        parent_timestamps = tables[parent].selectExpr(
            f"id AS {parent.key}", f"created_at AS {parent.singular}_created_at"
        )
        df = allow_skew_join_split(df.join(parent_timestamps, parent.key, "left"))
    return df
