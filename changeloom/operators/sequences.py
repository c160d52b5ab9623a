"""Skew-tolerant window operations over each key's ordered rows.

A standard window sorts all rows of a key in one task. This module samples the input to detect hot
keys and uses the sampled rows as split points that divide those keys into slices. The window runs
within each slice, and only the boundary rows are combined across slices. Without hot keys, the plan
is a standard window. Sampling affects only how work is distributed, never the result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from changeloom.frames import computed_once, null_safe_join, get_latest_per_key
from changeloom.functions.bisection import binary_search_steps
from changeloom.settings import SLICE_ROWS

SLICE = "_slice"

# A key is hot if the sample contains at least this many of its rows.
_HOT_SAMPLES = 5
# Caps the sample size, and therefore the number of boundary rows. Larger inputs get larger slices.
_MAX_SPLIT_POINTS = 20_000


@dataclass(frozen=True, eq=False)
class SlicedWindow:
    """A window partitioned by the `keys` columns and sorted ascending by the `order` expressions.

    The `slicing` steps compute a row's slice number, which is non-decreasing within a key and null
    for keys that are not split. It depends only on the row, so a retried task assigns each row to
    the same slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slicing: Sequence[Column] = ()

    @classmethod
    def fitted(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedWindow:
        """Sample `df` and build a window that splits its hot keys into slices.

        `order` must yield integers, booleans or strings, and should be unique within a key.
        """
        sort_keys = df.select(_point(keys, order)).select("_point.*")
        split_points = _sample_hot_keys(sort_keys)
        if not split_points:
            return cls(keys, order)

        def get_pivot(position: Column, stride: int) -> Column:
            # Each step embeds only the split points it can reach, so each appears once in the plan.
            pivots_json = json.dumps(
                [point.asDict() for point in split_points[stride - 1 :: 2 * stride]]
            )
            pivots = from_json(lit(pivots_json), ArrayType(sort_keys.schema))
            return get(pivots, shiftright(position, stride.bit_length()))

        is_hot = col("_point.key_hash").isin(
            sorted({point.key_hash for point in split_points})
        )
        return cls(
            keys,
            order,
            [
                when(is_hot, 0),
                *binary_search_steps(SLICE, "_point", len(split_points), get_pivot),
            ],
        )

    @property
    def has_cuts(self) -> bool:
        return bool(self.slicing)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by key if no key is hot, so that several steps share one shuffle."""
        return df if self.has_cuts else df.repartition(*self.keys)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number as the `SLICE` column."""
        if not self.has_cuts:
            return df.withColumn(SLICE, lit(0))
        with_sort_key = df.select("*", _point(self.keys, self.order))
        return computed_once(with_sort_key, SLICE, *self.slicing).drop("_point")

    def window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(expr, self.order)
        )

    def with_previous(
        self, df: DataFrame, output_col: str, columns: Sequence[str], keep: str = "true"
    ) -> DataFrame:
        """Add the previous row's `columns` as a struct, which is null for a key's first row.

        The result is then filtered by the SQL predicate `keep`.
        """
        return self._with_neighbour(df, output_col, lag(struct(*columns)), keep)

    def with_next(
        self, df: DataFrame, output_col: str, columns: Sequence[str], keep: str = "true"
    ) -> DataFrame:
        """Like `with_previous`, but for the next row."""
        return self._with_neighbour(df, output_col, lead(struct(*columns)), keep)

    def with_earlier_max(
        self, df: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        """Add the running maximum of `value_col` per key, excluding the current row."""

        def max_before(column: str, window: WindowSpec) -> Column:
            return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

        if not self.has_cuts:
            return df.withColumn(output_col, max_before(value_col, self.window()))

        sliced = self.sliced(df)
        slice_keys = [*self.keys, SLICE]
        slice_maxima = (
            sliced.dropna(subset=SLICE)
            .groupBy(*slice_keys)
            .agg(F.max(value_col).alias("_peak"))
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        prior_maxima = slice_maxima.withColumn(
            "_peak", max_before("_peak", cross_slice_window)
        )
        with_local_max = sliced.withColumn(
            output_col, max_before(value_col, self.window(SLICE))
        )
        # Safe to broadcast: there is one row per slice, and the number of split points is capped.
        joined = null_safe_join(
            with_local_max, broadcast(prior_maxima), slice_keys, "left"
        )
        return joined.withColumn(output_col, greatest(output_col, "_peak")).drop(
            SLICE, "_peak"
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, neighbour: Column, keep: str
    ) -> DataFrame:
        if not self.has_cuts:
            return df.withColumn(output_col, neighbour.over(self.window())).filter(keep)

        slice_window = self.window(SLICE)
        boundary = (
            when(col(SLICE).isNull(), None)
            .when(lag(SLICE).over(slice_window).isNull(), "first")
            .when(lead(SLICE).over(slice_window).isNull(), "last")
        )
        is_boundary = col("_edge").isNotNull()
        flagged = self.sliced(df).withColumns(
            {output_col: neighbour.over(slice_window), "_edge": boundary}
        )

        # A key's boundary rows share one window partition. The rest are resolved and stay sliced.
        boundary_window = Window.partitionBy(*self.keys, when(~is_boundary, col(SLICE)))
        boundary_neighbour = when(
            is_boundary, neighbour.over(boundary_window.orderBy(SLICE, "_edge"))
        )
        resolved = flagged.filter(is_boundary | expr(keep)).withColumn(
            output_col, coalesce(output_col, boundary_neighbour)
        )
        return resolved.filter(keep).drop(SLICE, "_edge")


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a sort key struct from the hash of `keys` followed by the `order` expressions."""
    terms = (expr(term).alias(f"term{index}") for index, term in enumerate(order))
    return struct(xxhash64(*keys).alias("key_hash"), *terms).alias("_point")


def _sample_hot_keys(sort_keys: DataFrame) -> list[Row]:
    """Sample sorted split points: about one per hot-key slice, at most `_MAX_SPLIT_POINTS`."""
    sample_hash = xxhash64(*sort_keys.drop("key_hash").columns)
    # Unlike `sample`, this filter is pushed down to the scan, so unsampled keys are never decoded.
    candidates = sort_keys.filter(
        sample_hash % SLICE_ROWS.get(sort_keys.sparkSession) == 0
    )
    binned = candidates.withColumns(
        {"_lot": sample_hash, "_bin": pmod(F.hash(sample_hash), lit(_MAX_SPLIT_POINTS))}
    )
    sample = (
        get_latest_per_key(binned, ["_bin"], ["_lot"])
        .select(sort_keys.columns)
        .collect()
    )
    key_counts = Counter(point.key_hash for point in sample)
    split_points = (
        point for point in sample if key_counts[point.key_hash] >= _HOT_SAMPLES
    )
    return sorted(
        split_points, key=lambda point: [(term is not None, term) for term in point]
    )
