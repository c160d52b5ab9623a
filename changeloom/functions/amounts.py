"""Monetary arithmetic. Uses decimals throughout, so totals stay exact regardless of row count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

TOTAL_TYPE = "decimal(38,2)"


def exact_sum(amount_col: str | Column) -> Column:
    """Sum `amount_col` as a decimal, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount_col), lit(0)).cast(TOTAL_TYPE)


def exact_difference(left_col: str, right_col: str) -> Column:
    return (col(left_col) - col(right_col)).cast(TOTAL_TYPE)
