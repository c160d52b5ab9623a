"""Kafka offset tracking: per-partition ingestion progress and gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    col,
    expr,
    inline,
    shiftright,
    transform,
    when,
)

from changeloom.operators.sequences import SlicedWindow
from changeloom.schemas import PARTITION

# Offsets are unique, so ranges of 2**22 offsets bound the window partition size without sampling.
_OFFSET_RANGE_BITS = 22


def offset_progress(log: DataFrame, pending: DataFrame) -> DataFrame:
    """Compare each partition's next offset in the log with the offsets of the `pending` records."""
    next_offsets = log.groupBy(*PARTITION).agg(
        (F.max("kafka_offset") + 1).alias("next_offset")
    )
    pending_ranges = (
        pending.dropna(subset=["kafka_partition", "kafka_offset"])
        .groupBy(*PARTITION)
        .agg(
            F.min("kafka_offset").alias("first_waiting"),
            F.max("kafka_offset").alias("last_waiting"),
        )
    )
    return next_offsets.join(pending_ranges, list(PARTITION), "full").selectExpr(
        "*",
        "first_waiting IS NULL OR (next_offset > first_waiting) IS TRUE AS passed_first",
        "last_waiting IS NULL OR (next_offset > last_waiting) IS TRUE AS passed_last",
        "greatest(last_waiting + 1 - coalesce(next_offset, 0), 0L) AS offset_lag",
    )


def pack_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each key's offsets into a bitmap, with one 64-bit `bits` mask per `word` index."""
    return df.groupBy(*keys, shiftright("kafka_offset", 6).alias("word")).agg(
        expr("bit_or(shiftleft(1L, int(kafka_offset & 63))) AS bits")
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each partition's minimum and maximum offset.

    Offsets are packed into bitmap words before the shuffle. Only the endpoints of each contiguous
    run within a word are unpacked, and gaps are the ranges between consecutive runs.
    """
    runs = pack_offsets(log, PARTITION).select(*PARTITION, inline(_runs_in_word()))
    window = SlicedWindow(
        PARTITION, ["run_start"], [shiftright("run_start", _OFFSET_RANGE_BITS)]
    )
    runs_before_gaps = window.with_next(
        runs, "following", ["run_start"], keep="following.run_start - 1 > run_end"
    )
    return runs_before_gaps.selectExpr(
        *PARTITION,
        "run_end + 1 AS first_missing",
        "following.run_start - 1 AS last_missing",
        "following.run_start - run_end - 1 AS missing_count",
    )


def _runs_in_word() -> Column:
    """Return the `run_start` and `run_end` of each contiguous run in a `pack_offsets` row."""

    def unpack_offsets(bits: Column) -> Column:
        set_bits = F.filter(
            expr("sequence(0, 63)"), lambda bit: bit_get(bits, bit) == 1
        )
        return transform(set_bits, lambda bit: col("word") * 64 + bit)

    starts = unpack_offsets(expr("bits & ~shiftleft(bits, 1)")).alias("run_start")
    ends = unpack_offsets(expr("bits & ~shiftrightunsigned(bits, 1)")).alias("run_end")
    full_word_run = expr(
        "array(struct(word * 64 AS run_start, word * 64 + 63 AS run_end))"
    )
    return when(col("bits") == -1, full_word_run).otherwise(arrays_zip(starts, ends))
