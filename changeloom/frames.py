"""DataFrame utilities shared across layers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode_outer, lit, row_number, struct

from changeloom.schemas import ddl

_SHUFFLE_PARTITIONS_UPPER_BOUND = 1 << 24
# Spark's minimum input split size, and the smallest partition worth parsing in a separate task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 128 << 10
# Maximum number of OR clauses in a pushed-down predicate, which is evaluated per row and per page.
_MAX_BOXES = 32


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill`, missing columns are filled with nulls."""
    return reduce(lambda acc, rows: acc.unionByName(rows, fill), dfs)


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each input of a union."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of strings and numbers as a plan literal, without a Python worker."""
    records = [dict(zip(columns, row)) for row in rows]
    inline_sql = f"inline(from_json(:rows, 'array<struct<{ddl(columns)}>>'))"
    # LIMIT gives the optimizer the row count, so it can prune an empty relation from the plan.
    query = f"SELECT {inline_sql} LIMIT {len(records)}"
    return spark.sql(query, {"rows": json.dumps(records, default=str)})


def computed_once(rows: DataFrame, name: str, *steps: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once. Each step may reference the previous one.

    Catalyst's predicate pushdown inlines a projected expression at every reference in a downstream
    filter or join, which would parse each document repeatedly. A generator blocks the pushdown.
    """
    for step in steps:
        rows = rows.withColumn(name, step)
    return rows.withColumn(name, explode_outer(array(name)))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, including null keys.

    Spark plans this as a window group limit before and after the shuffle, so each input partition
    emits one row per key and a hot key never overloads a single task.
    """
    window_spec = Window.partitionBy(*keys).orderBy(
        *(F.expr(expr).desc() for expr in order_by)
    )
    ranked_df = rows.withColumn("_rank", row_number().over(window_spec))
    return ranked_df.filter("_rank = 1").drop("_rank")


def allow_skew_join_split(rows: DataFrame) -> DataFrame:
    """Let AQE split a skewed join. Apply between a join and an aggregation on the same key.

    AQE splits a skewed partition only if the join shuffles both sides itself and no downstream
    operator relies on its partitioning. This hides the output partitioning without moving data.
    """
    return rows.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(condition), how
    )
    return joined_df.drop(*aliases.values())


def null_safe_semi_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose `keys` match a row in `other_df`, using null-safe equality."""
    return null_safe_join(
        rows,
        allow_skew_join_split(other_df.select(*keys).distinct()),
        keys,
        "left_semi",
    )


def build_range_predicate(
    columns: Sequence[str], boxes: Iterable[Sequence[tuple[int, int]]]
) -> str:
    """Build a SQL predicate that covers all `boxes` and can be pushed down to the scan.

    A box has an inclusive range for each of the integer `columns`. If there are too many, adjacent
    boxes are merged into their bounding box, so the predicate may match extra rows.
    """
    boxes = sorted(boxes)
    chunk_size = len(boxes) // _MAX_BOXES + 1
    clauses = (
        " AND ".join(
            f"{column} >= {min(lower_bounds)} AND {column} <= {max(upper_bounds)}"
            for column, ranges in zip(columns, zip(*boxes[start : start + chunk_size]))
            for lower_bounds, upper_bounds in [zip(*ranges)]
        )
        for start in range(0, len(boxes), chunk_size)
    )
    return f"({' OR '.join(clauses) or 'false'})"


def fingerprint(row_hash: Column) -> Column:
    """Aggregate row hashes into an order-independent checksum for comparing multisets of rows."""
    return struct(count("*"), F.sum(row_hash.cast("decimal(20)")))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows` from plan statistics, without running a job."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if the scan would leave most cores idle."""
    input_bytes = estimate_input_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    scan_partitions = input_bytes // _MIN_SPLIT_BYTES + 1
    target_partitions = min(num_cores, input_bytes // _MIN_PARTITION_BYTES)
    return (
        rows.repartition(target_partitions)
        if target_partitions >= 2 * scan_partitions
        else rows
    )
