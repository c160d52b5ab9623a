"""Point-in-time join: match each fact to the versions of its key valid at the fact's timestamp.

Joining on the key alone compares every fact with every version of that key, which is quadratic for
a hot key that changes often. Each key with a long history therefore has its time range divided into
bins of a few versions each. A version is replicated to every bin it overlaps, a fact joins only to
its own bin, and the bins distribute the key's facts across many tasks.

A hot key with a short history has a single bin. Each join here shuffles both sides and no later
step relies on that partitioning, so Spark splits the skewed partitions under its default settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    percentile_approx,
    sequence,
    unix_micros,
    width_bucket,
)

from changeloom.frames import computed_once, allow_skew_join_split
from changeloom.functions.bisection import binary_search_steps
from changeloom.settings import LONG_HISTORY
from changeloom.sources.folders import materialize

_OPEN_END = 1 << 62
# Segment boundaries are quantiles of a key's version start times, so they adapt to bursts of
# changes. Each segment is divided into as many equal-width bins as its versions require.
_NUM_SEGMENTS = 128
_VERSIONS_PER_BIN = 16


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    join_key: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the `columns` of each version of `join_key` with `valid_from <= time_col < valid_to`.

    A null `valid_to` is open-ended. Unmatched facts are kept with nulls, and a fact that matches
    overlapping versions yields one row per version. A null key, timestamp or `valid_from` never
    matches. `history` is read several times and should be materialized; `facts` is read once.
    """
    intervals = history.selectExpr(
        f"{join_key} AS _key",
        "unix_micros(valid_from) AS _start",
        f"coalesce(unix_micros(valid_to), {_OPEN_END}) - 1 AS _last",
        *columns,
    ).filter("_key IS NOT NULL AND _start <= _last")
    timed_facts = allow_skew_join_split(facts).withColumn(
        "_time", unix_micros(time_col)
    )
    join_condition = expr(f"{join_key} = _key AND _time BETWEEN _start AND _last")

    boundaries = _compute_bin_boundaries(intervals)
    if boundaries is not None:
        with_boundaries = allow_skew_join_split(
            intervals.join(boundaries, "_key", "left")
        )
        with_bin_range = _with_time_bin(
            _with_time_bin(with_boundaries, "_first_cell", "_start"),
            "_last_cell",
            "_last",
        )
        bins = explode(sequence("_first_cell", "_last_cell")).alias("_cell")
        intervals = with_bin_range.select(*intervals.columns, bins)
        with_boundaries = allow_skew_join_split(
            timed_facts.join(
                boundaries.withColumnRenamed("_key", join_key), join_key, "left"
            )
        )
        timed_facts = _with_time_bin(with_boundaries, "_own_cell", "_time")
        join_condition &= col("_cell") == col("_own_cell")
    return allow_skew_join_split(
        timed_facts.join(intervals, join_condition, "left").select(
            *facts.columns, *columns
        )
    )


def _compute_bin_boundaries(intervals: DataFrame) -> DataFrame | None:
    """Return `_marks` and `_cells_per_stretch` per long-history key, or `None` if none exist."""
    long_history_keys = (
        intervals.groupBy("_key")
        .agg(count("*").alias("_versions"), F.max("_start").alias("_newest"))
        .filter(col("_versions") > LONG_HISTORY.get(intervals.sparkSession))
    )
    if long_history_keys.isEmpty():
        return None

    quantiles = [index / _NUM_SEGMENTS for index in range(_NUM_SEGMENTS + 1)]
    # When many versions overlap, smaller bins would only replicate each version more often.
    overlap = expr(
        "sum(double(least(_last, _newest) - _start)) / max(_newest - _start + 1)"
    )
    num_bins = count("*") / (overlap + _VERSIONS_PER_BIN)
    boundaries = (
        allow_skew_join_split(
            intervals.join(allow_skew_join_split(long_history_keys), "_key")
        )
        .groupBy("_key")
        .agg(
            percentile_approx("_start", quantiles).alias("_marks"),
            ceil(num_bins / _NUM_SEGMENTS).alias("_cells_per_stretch"),
        )
    )
    # Materialize the approximate quantiles, since both join sides must use identical boundaries.
    # This also gives Spark size statistics, so it broadcasts the table only if it is small.
    return materialize(boundaries)


def _with_time_bin(df: DataFrame, output_col: str, time_col: str) -> DataFrame:
    """Add the index of the bin that contains `time_col`. The index is non-decreasing over time.

    It is always 0 for keys without bin boundaries.
    """

    def get_boundary(position: Column, offset: int) -> Column:
        return get("_marks", position + (offset - 1))

    segment = col(output_col)
    bins_per_segment = col("_cells_per_stretch")
    bin_in_segment = coalesce(
        width_bucket(
            time_col,
            get_boundary(segment, 0),
            get_boundary(segment, 1),
            bins_per_segment,
        ),
        lit(1),
    )
    return computed_once(
        df,
        output_col,
        lit(0),
        *binary_search_steps(output_col, time_col, _NUM_SEGMENTS + 1, get_boundary),
        coalesce(
            segment * bins_per_segment + least(bin_in_segment, bins_per_segment), lit(0)
        ),
    )
