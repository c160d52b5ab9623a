"""Stable shard assignment using weighted rendezvous hashing over regions, racks and shards.

Each key is routed down the topology tree from the root. At each level, every child is scored with
an exponential variate derived from the hash of the key and the child's path, divided by its weight.
The child with the lowest score is selected. Selection probability is proportional to weight, and a
child's score is independent of its siblings, so changing a shard's weight only moves rows into or
out of the subtrees that contain it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    struct,
    transform,
)

from changeloom.llm.draws import uniform
from changeloom.llm.texts import let
from changeloom.operators.sequences import SLICE, SlicedWindow
from changeloom.settings import SLICE_ROWS
from changeloom.sources.folders import materialize

_LEVELS = ("region", "rack", "number")
# Approximate number of independently numbered hash ranges across all shards.
_SLOT_RANGES = 1 << 16
# A range is skewed if its row count exceeds both the slice size and this multiple of the average.
_SKEW_FACTOR = 4
_RANGE_KEYS = ["shard", "range"]
_CELL_KEYS = [*_RANGE_KEYS, SLICE]


@dataclass(frozen=True)
class Shard:
    """A shard with its location in the topology and its weight relative to other shards."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_topology(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to `num_shards - 1`, filling racks and regions in order.

    Adding a shard only moves rows into that shard's region. If all existing regions are full, the
    shard starts a new region, so rows only move to the new shard.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Null is hashed like any other key."""
    if not shards or min(shard.weight for shard in shards) <= 0:
        raise ValueError(
            "at least one shard is needed, and all weights must be positive"
        )

    def select_subtree(nodes: Column) -> Column:
        def score_node(node: Column, index: Column) -> Column:
            score = -ln(uniform(key, node["path"])) / node["weight"]
            return struct(score.alias("time"), index.alias("at"))

        return nodes[array_min(transform(nodes, score_node))["at"]]["below"]

    schema = "int"
    for _ in _LEVELS:
        schema = f"array<struct<path: string, weight: double, below: {schema}>>"
    subtree = from_json(lit(json.dumps(_build_subtrees(shards, _LEVELS, ""))), schema)
    for _ in _LEVELS:
        subtree = let(subtree, select_subtree)
    return subtree


def assign_shards(
    docs: DataFrame, shards: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row index within the shard, in hash order.

    Existing `shard` and `slot` columns are replaced; all others are preserved. Rows with the same
    key, including null, share a shard and get adjacent slots. Empty input produces an empty result.

    To avoid numbering a whole shard in one task, rows are numbered within hash ranges and offset by
    the row counts of the preceding ranges. Only those offsets are broadcast. Ranges skewed by a hot
    key are split into slices.
    """
    ranges_per_shard = max(1, _SLOT_RANGES // max(1, len(shards)))
    slot_hash = uniform(key, lit("slot"))
    sharded = docs.select(
        struct("*").alias("row"),
        shard_for_key(col(key), shards).alias("shard"),
        floor(slot_hash * ranges_per_shard).alias("range"),
        floor(slot_hash * float(1 << 53)).alias("lot"),
        lit(0).alias(SLICE),
    )
    sharded, counts = _slice_skewed_ranges(sharded)
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range", SLICE)
    )
    start_offsets = counts.select(
        *_CELL_KEYS, (running_count - col("count")).alias("start")
    )
    local_index = row_number().over(Window.partitionBy(*_CELL_KEYS).orderBy("lot")) - 1
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return (
        sharded.withColumn("place", local_index)
        .join(broadcast(start_offsets), _CELL_KEYS)
        .select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            "shard",
            (col("start") + col("place")).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _slice_skewed_ranges(sharded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split skewed ranges into slices, returning the rows and a `count` per shard, range and slice.

    Rows outside skewed ranges are not materialized.
    """
    counts = materialize(sharded.groupBy(*_CELL_KEYS).count())
    total_rows, max_range_rows = (
        counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    skew_threshold = max(
        SLICE_ROWS.get(sharded.sparkSession), _SKEW_FACTOR * total_rows // _SLOT_RANGES
    )
    if max_range_rows <= skew_threshold:
        return sharded, counts
    skewed_ranges = broadcast(counts.filter(col("count") > skew_threshold))
    # A materialized row ID breaks ties, so rows with the same key can be split across slices.
    skewed_rows = sharded.join(skewed_ranges, _RANGE_KEYS, "left_semi")
    materialized = materialize(
        skewed_rows.withColumn("number", monotonically_increasing_id())
    )
    sliced = (
        SlicedWindow.fitted(materialized, _RANGE_KEYS, ["lot", "number"])
        .sliced(materialized)
        .fillna({SLICE: 0})
    )
    return (
        sharded.join(skewed_ranges, _RANGE_KEYS, "left_anti").unionByName(
            sliced.drop("number")
        ),
        counts.filter(col("count") <= skew_threshold).union(
            sliced.groupBy(*_CELL_KEYS).count()
        ),
    )


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: str
) -> list[dict] | int:
    if not levels:
        return shards[0].number
    shards_by_path = defaultdict(list)
    for shard in shards:
        shards_by_path[f"{parent_path}/{getattr(shard, levels[0])}"].append(shard)
    return [
        {
            "path": path,
            "weight": float(sum(shard.weight for shard in subtree_shards)),
            "below": _build_subtrees(subtree_shards, levels[1:], path),
        }
        for path, subtree_shards in sorted(shards_by_path.items())
    ]
