"""Resample sources to target weights by pivotal rounding of each document's copy count.

At a sampling rate of 1.4, each document gets one copy, plus a second with probability 0.4.
Independent sampling would miss the target by a random amount. Pivotal rounding (Deville and Tillé,
1998) instead pairs two documents with fractional probabilities and transfers probability between
them until one reaches 0 or 1. This preserves each document's expected word count and their exact
sum. Each group leaves at most one document unresolved, which moves to the next level of a tree
reduction.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from changeloom.frames import null_safe_join, ensure_parallelism, union_all
from changeloom.llm.draws import uniform
from changeloom.llm.lookups import LookupTable
from changeloom.llm.prefix_sums import with_offsets
from changeloom.llm.texts import text_or_empty, word_count
from changeloom.sources.folders import materialize

# Either a sequence of weights assigned round-robin to sources in code point order (nulls last), or
# a DataFrame of `source` and `weight` in which missing sources have weight 0.
Weights = Sequence[float] | DataFrame

# Rows with the same identity key are sampled as one unit and split its allocated copies.
_IDENTITY_COLUMNS = ["doc_id", "source", "size"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Return the per-row plan: `doc_id`, `source`, `size`, `source_size`, `target`, `copies`.

    Sizes are word counts, and the corpus total is divided among sources by weight. Each `target` is
    capped at `max_copies` times the source size, and the excess is redistributed. A source misses
    its target by at most half of its last unresolved document, whose copy count is rounded to the
    nearest integer. The result depends on `seed` but not on the order or partitioning of `docs`.

    Null text has size 0, and a null source is treated as a separate source. Duplicate rows and rows
    with a null `doc_id` are all kept and counted as separate documents. Other columns are ignored,
    and empty input gives empty output.
    """
    allocations = _allocate_copies(docs, weights, max_copies, seed, fan_in)
    unique_rows = allocations.filter("rows = 1").drop("rows")
    return _union_duplicate_rows(
        unique_rows, _select_doc_sizes(docs), allocations
    ).drop("twin")


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Repeat each row of `docs`, unchanged, by its `plan_mix` count, in a seeded random order."""
    allocations = _allocate_copies(docs, weights, max_copies, seed, fan_in)
    sampled_keys = allocations.filter("rows = 1 AND copies > 0").select(
        *_IDENTITY_COLUMNS, "copies"
    )
    sized_docs = _select_doc_sizes(docs, struct("*").alias("row"))
    unique_rows = LookupTable(sampled_keys, _IDENTITY_COLUMNS).join_to(
        sized_docs, how="inner"
    )
    rows = _union_duplicate_rows(
        unique_rows, sized_docs, allocations, xxhash64(lit(seed), "row.text")
    )
    copies = rows.filter("copies > 0").withColumn(
        "copy", expr("explode(sequence(1, copies))")
    )
    shuffle_key = xxhash64(lit(seed), *_IDENTITY_COLUMNS, "twin", "copy")
    keyed_rows = copies.select("row", shuffle_key.alias("order"))
    return keyed_rows.repartition("order").sortWithinPartitions("order").select("row.*")


def compute_source_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add `target`: each source's share of the total `source_size` by `weight`, subject to a cap.

    Each iteration caps sources over their limit and redistributes the rest (water-filling). Only
    aggregates are collected to the driver.
    """
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_below_cap = cap > weight * words_per_weight
        remaining_words = F.sum("source_size") - F.sum(
            when(is_below_cap, 0.0).otherwise(cap)
        )
        next_ratio = sources.agg(
            try_divide(remaining_words, F.sum(when(is_below_cap, weight)))
        ).first()[0]
        if next_ratio is None or next_ratio <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_ratio


def pivotal_sample(
    sizes: Sequence[float], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round `probs` to 0 or 1, preserving each expected value and the size-weighted sum.

    Each item is paired with the pending unresolved item, and its uniform draw determines which one
    gains probability. At most one probability remains fractional.
    """
    probs, pending = list(probs), None
    for index, size in enumerate(sizes):
        if not 0 < probs[index] < 1:
            continue
        if not size:
            probs[index] = float(draws[index] < probs[index])
            continue
        if pending is not None:
            gain = min(size * (1 - probs[index]), sizes[pending] * probs[pending])
            loss = min(size * probs[index], sizes[pending] * (1 - probs[pending]))
            receiver, donor = (
                (index, pending)
                if draws[index] * (gain + loss) < loss
                else (pending, index)
            )
            expected_words = size * probs[index] + sizes[pending] * probs[pending]
            probs[receiver] = min(1.0, expected_words / sizes[receiver])
            probs[donor] = min(
                1.0, max(0.0, (expected_words - sizes[receiver]) / sizes[donor])
            )
        pending = next(
            (i for i in (index, pending) if i is not None and 0 < probs[i] < 1), None
        )
    return probs


def _select_doc_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        "doc_id", "source", word_count(text_or_empty()).alias("size"), *extra_cols
    )


def _union_duplicate_rows(
    unique_rows: DataFrame,
    sized_docs: DataFrame,
    allocations: DataFrame,
    *sort_cols: Column,
) -> DataFrame:
    """Union `unique_rows` with duplicate-key rows of `sized_docs`, splitting each key's copies.

    Duplicates are sorted by identity key and numbered globally, so one key can span many tasks. A
    key's row numbers are consecutive, so `twin` (row number modulo row count) is unique within it.
    """
    duplicate_keys = allocations.filter("rows > 1")
    if duplicate_keys.isEmpty():
        return unique_rows.withColumn("twin", lit(0).cast("long"))
    duplicates = LookupTable(duplicate_keys, _IDENTITY_COLUMNS).join_to(
        sized_docs, how="inner"
    )
    with_row_ids = materialize(
        duplicates.withColumn("number", monotonically_increasing_id())
    )
    sorted_rows = with_row_ids.withColumn("one", lit(1)).orderBy(
        *_IDENTITY_COLUMNS, *sort_cols, "number"
    )
    indexed_rows = with_offsets(sorted_rows, {"place": "one"}).withColumn(
        "twin", expr("place % rows")
    )
    allocated_rows = indexed_rows.withColumn("copies", expr("(copies + twin) DIV rows"))
    return unique_rows.withColumn("twin", lit(0)).union(
        allocated_rows.select(*unique_rows.columns, "twin")
    )


def _allocate_copies(
    docs: DataFrame, weights: Weights, max_copies: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the row count (`rows`) and total allocated `copies` for each identity key."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    key_counts = materialize(
        _select_doc_sizes(ensure_parallelism(docs))
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(count("*").alias("rows"))
    )
    sources = key_counts.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        count("*").alias("groups"),
    )
    weighted_sources = _with_weights(materialize(sources), weights)
    targets = LookupTable(
        compute_source_targets(weighted_sources, max_copies).drop("weight"), ["source"]
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col(
        "rows"
    )
    unresolved = targets.join_to(key_counts, "doc_id").withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
        }
    )
    max_groups = targets.rows.agg(F.max("groups")).first()[0] or 1
    resolved_levels = []
    while max_groups > 1:
        reduced = materialize(
            _reduce_level(unresolved, seed, len(resolved_levels), fan_in)
        )
        resolved_levels.append(reduced.filter("chance IN (0, 1)"))
        unresolved = reduced.filter("chance NOT IN (0, 1)")
        max_groups = -(-max_groups // fan_in)
    copies = (col("copies") + F.round("chance").cast("long")).alias("copies")
    allocations = union_all([*resolved_levels, unresolved])
    return allocations.select(
        *_IDENTITY_COLUMNS, "source_size", "target", copies, "rows"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        joined = null_safe_join(sources, source_weights, ["source"], "left")
        return materialize(joined.withColumn("weight", greatest("weight", lit(0.0))))
    if not weights or min(weights) < 0:
        raise ValueError("at least one weight is needed, and none may be negative")
    sorted_sources = sources.withColumn("one", lit(1)).orderBy(asc_nulls_last("source"))
    weight_array = array(*(lit(float(weight)) for weight in weights))
    weight = weight_array[(col("place") % len(weights)).cast("int")]
    return with_offsets(sorted_sources, {"place": "one"}).select(
        *sources.columns, weight.alias("weight")
    )


def _reduce_level(
    unresolved: DataFrame, seed: int, level: int, fan_in: int
) -> DataFrame:
    """Run pivotal sampling on random groups of about `fan_in` unresolved items per source."""

    def sample_group(group: pa.Table) -> pa.Table:
        # Process large documents first, so the one left unresolved is almost always small.
        group = group.sort_by([("size", "descending"), ("turn", "ascending")])
        probs = pivotal_sample(
            *(group[name].to_pylist() for name in ("size", "chance", "draw"))
        )
        passthrough = group.drop_columns(["group", "turn", "draw", "chance"])
        return passthrough.append_column("chance", [np.array(probs)])

    def draw_uniform(salt: str) -> Column:
        return uniform(lit(f"{salt} {seed} {level}"), *_IDENTITY_COLUMNS)

    with_groups = unresolved.withColumn("groups", ceil(col("groups") / fan_in)).select(
        "*",
        floor(draw_uniform("group") * col("groups")).alias("group"),
        draw_uniform("turn").alias("turn"),
        draw_uniform("duel").alias("draw"),
    )
    return with_groups.groupBy("source", "group").applyInArrow(
        sample_group, unresolved.schema.toNullable()
    )
