"""Distributed prefix sums over a DataFrame, in partition order, without a global window.

The first pass, `add_local_offsets`, computes zero-based offsets within each partition. The second,
`to_global_offsets`, materializes the rows, sums each partition and adds the totals of all preceding
partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import LongType, StructField, StructType

from changeloom.frames import create_literal_df
from changeloom.sources.folders import materialize


def with_offsets(df: DataFrame, offset_cols: Mapping[str, str]) -> DataFrame:
    """Add exclusive prefix sums. `offset_cols` maps each output column to the column to sum."""
    local_offsets = df.mapInArrow(
        lambda batches: add_local_offsets(batches, offset_cols),
        local_offsets_schema(df.schema, offset_cols),
    )
    return to_global_offsets(local_offsets, offset_cols)


def local_offsets_schema(
    schema: StructType, offset_cols: Mapping[str, str]
) -> StructType:
    """Return the output schema of `add_local_offsets` for the given input `schema`."""
    return StructType(
        [*schema, *(StructField(name, LongType()) for name in (*offset_cols, "_part"))]
    )


def add_local_offsets(
    batches: Iterable[pa.RecordBatch], offset_cols: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Append partition-local offsets and the partition ID to each batch."""
    partition_id = TaskContext.get().partitionId()
    running_totals = dict.fromkeys(offset_cols, 0)
    for batch in batches:
        for offset_col, value_col in offset_cols.items():
            values = batch[value_col].to_numpy().astype(np.int64)
            batch = batch.append_column(
                offset_col, values.cumsum() - values + running_totals[offset_col]
            )
            running_totals[offset_col] += int(values.sum())
        yield batch.append_column("_part", np.full(len(batch), partition_id, np.int64))


def to_global_offsets(
    local_offsets: DataFrame, offset_cols: Mapping[str, str]
) -> DataFrame:
    """Convert local offsets to global offsets. Collects and broadcasts one row per partition."""
    materialized = materialize(local_offsets)
    sum_exprs = (
        F.sum(value_col).alias(offset_col)
        for offset_col, value_col in offset_cols.items()
    )
    partition_totals = sorted(materialized.groupBy("_part").agg(*sum_exprs).collect())
    base_offsets = {"_part": [row["_part"] for row in partition_totals]} | {
        f"_base_{offset_col}": accumulate(
            [row[offset_col] for row in partition_totals], initial=0
        )
        for offset_col in offset_cols
    }
    base_offsets_df = create_literal_df(
        materialized.sparkSession,
        zip(*base_offsets.values()),
        dict.fromkeys(base_offsets, "bigint"),
    )
    offset_exprs = {
        offset_col: col(offset_col) + col(f"_base_{offset_col}")
        for offset_col in offset_cols
    }
    return (
        materialized.join(broadcast(base_offsets_df), "_part")
        .withColumns(offset_exprs)
        .drop(*base_offsets)
    )
