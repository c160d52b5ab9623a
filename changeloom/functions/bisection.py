"""Binary search unrolled into column expressions, which support codegen unlike SQL lambdas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def binary_search_steps(
    rank_col: str,
    value_col: str,
    length: int,
    get_pivot: Callable[[Column, int], Column],
) -> list[Column]:
    """Return successive updates to `rank_col`, which must start as 0, or as null to stay null.

    The final rank is how many of the `length` ascending elements are at or below `value_col`.
    `get_pivot(rank, stride)` returns element `rank + stride` (1-based), or null if out of bounds.
    """
    rank = col(rank_col)
    strides = (1 << bit for bit in reversed(range(length.bit_length())))
    return [
        when(get_pivot(rank, stride) <= col(value_col), rank + stride).otherwise(rank)
        for stride in strides
    ]
