"""CDC delivery diagnostics: event ordering, redelivery, latency and changed key counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from changeloom.frames import computed_once, ensure_parallelism
from changeloom.functions.clock import micros_between, utc_month
from changeloom.functions.conversions import key_id
from changeloom.functions.documents import parse_envelope
from changeloom.operators.sequences import SLICE, SlicedWindow
from changeloom.schemas import IDENTITY, PARTITION

FULL_LIFECYCLE = ("c", "u", "d", "tombstone")

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# HyperLogLog sketches with 2**16 buckets have a standard error of 0.4 percent.
_SKETCH_BITS = 16


def key_lifecycles(
    log: DataFrame, expected: Sequence[str] = FULL_LIFECYCLE
) -> DataFrame:
    """Return each key's operations in arrival order, collapsing consecutive updates into one.

    `verdict` is `complete` if they match the `expected` lifecycle, `open` if they are a prefix of
    it, and `other` otherwise. `all_streamed` is true if no record came from a snapshot. Updates are
    collapsed within each slice, so the labels collected per key are bounded by its output size.
    """
    source = parse_envelope(
        "event_payload", "struct<source struct<snapshot string>>"
    ).payload.source
    events_df = _events_with_key_id(ensure_parallelism(log)).select(
        *IDENTITY,
        "key_id",
        expr("IF(is_tombstone, 'tombstone', coalesce(op, '?')) AS label"),
        (col("is_tombstone") | source.snapshot.eqNullSafe("false")).alias(
            "is_streamed"
        ),
    )
    keys = ["key_id", "kafka_topic"]
    arrival_order = ["kafka_offset", "kafka_partition"]
    sliced_window = SlicedWindow.fitted(events_df, keys, arrival_order)
    deduped_label = expr(
        "IF(label = 'u' AND previous = 'u', NULL, struct(place, label))"
    )
    slices_df = (
        sliced_window.sliced(events_df)
        .withColumn("previous", lag("label").over(sliced_window.window(SLICE)))
        .withColumn("place", row_number().over(sliced_window.window(SLICE)))
        .groupBy(*keys, SLICE)
        .agg(
            count("*").alias("records"),
            sort_array(collect_list(deduped_label))["label"].alias("labels"),
            bool_and("is_streamed").alias("all_streamed"),
        )
    )
    lifecycles_df = (
        _merge_lifecycle_slices(slices_df, keys)
        if sliced_window.has_cuts
        else slices_df
    )
    labels = col("labels")
    expected_labels = lit(list(expected))
    return lifecycles_df.select(
        "kafka_topic",
        "key_id",
        "records",
        array_join(labels, ",").alias("operations"),
        when(labels == expected_labels, "complete")
        .when(labels == F.slice(expected_labels, 1, size(labels)), "open")
        .otherwise("other")
        .alias("verdict"),
        "all_streamed",
    )


def find_out_of_order_events(log: DataFrame) -> DataFrame:
    """Return changes that arrived after a newer change to the same key in the same partition."""
    events_df = _events_with_key_id(
        log.filter("NOT is_tombstone AND source_lsn IS NOT NULL")
    )
    changes_df = events_df.select(*IDENTITY, "key_id", "op", "source_lsn")
    sliced_window = SlicedWindow.fitted(
        changes_df, ["key_id", *PARTITION], ["kafka_offset"]
    )
    running_max_df = sliced_window.with_earlier_max(
        changes_df, "newest_earlier_lsn", "source_lsn"
    )
    return running_max_df.filter("source_lsn < newest_earlier_lsn")


def find_redelivered_changes(log: DataFrame) -> DataFrame:
    """Return source changes that appear in the log at more than one Kafka partition or offset."""
    # The set is bounded by the topic's partition count. A distinct count would shuffle twice.
    partition_count = size(collect_set("kafka_partition")).cast("bigint")
    counts_df = (
        _events_with_key_id(
            log.filter("NOT is_tombstone AND source_lsn IS NOT NULL AND op IS NOT NULL")
        )
        .groupBy("source_lsn", "key_id", "kafka_topic", "op")
        .agg(
            count("*").alias("copies"),
            partition_count.alias("partition_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return counts_df.filter("copies > 1").selectExpr(
        "kafka_topic", "key_id", "* EXCEPT (kafka_topic, key_id)"
    )


def capture_lag_percentiles(log: DataFrame) -> DataFrame:
    """Compute lag percentiles in microseconds per topic, month and stage.

    The stages are `capture` (commit to capture) and `store` (capture to ingestion). Snapshots are
    excluded because their source timestamp is not the commit time of a change.
    """
    lags_df = log.filter("op IN ('c', 'u', 'd')").select(
        "kafka_topic",
        utc_month("ingested_at").alias("month_start"),
        micros_between("source_ts", "processed_ts").alias("capture"),
        micros_between("processed_ts", "ingested_at").alias("store"),
    )
    percentiles = percentile_approx("lag_us", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    return (
        lags_df.unpivot(
            ["kafka_topic", "month_start"], ["capture", "store"], "stage", "lag_us"
        )
        .filter("lag_us IS NOT NULL")
        .groupBy("kafka_topic", "month_start", "stage")
        .agg(
            count("*").alias("event_count"),
            percentiles[0].alias("p50_us"),
            percentiles[1].alias("p95_us"),
            percentiles[2].alias("p99_us"),
            F.max("lag_us").alias("max_us"),
        )
    )


def approx_changed_keys(log: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct changed keys per topic.

    Each month is aggregated into one fixed-size HyperLogLog sketch, and the cumulative count merges
    those sketches.
    """
    monthly_df = (
        _events_with_key_id(log.filter("NOT is_tombstone"))
        .groupBy("kafka_topic", utc_month("ingested_at").alias("month_start"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("key_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    running_window = Window.partitionBy("kafka_topic").orderBy("month_start")
    return monthly_df.select(
        "kafka_topic",
        "month_start",
        "event_count",
        hll_sketch_estimate("sketch").alias("month_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "keys_to_date"
        ),
    )


def _events_with_key_id(log: DataFrame) -> DataFrame:
    return computed_once(log, "key_id", key_id()).filter("key_id IS NOT NULL")


def _merge_lifecycle_slices(slices_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's slices, collapsing consecutive updates that span a slice boundary."""
    sorted_slices = sort_array(collect_list(struct(SLICE, "labels")))
    merged_df = slices_df.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        flatten(sorted_slices["labels"]).alias("labels"),
        bool_and("all_streamed").alias("all_streamed"),
    )
    labels = col("labels")

    def is_not_repeated_update(label: Column, index: Column) -> Column:
        return (label != "u") | ~get(labels, index - 1).eqNullSafe("u")

    return merged_df.withColumn("labels", F.filter(labels, is_not_repeated_update))
