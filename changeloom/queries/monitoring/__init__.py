"""Change log monitoring: event arrivals and missing, late, duplicate or malformed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators import checked_staging, delivery, images, offsets, search
from changeloom.queries.workspace import Inputs, dataset, read_stored_log
from changeloom.topics import filter_by_topics


def find_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find stored events by topic, operation, key and, optionally, a new value."""
    return search.find_events(
        read_stored_log(spark, inputs), dataset(spark, inputs).expectations()
    )


def event_arrivals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check whether each application change reached the log with the expected content."""
    return search.check_event_arrivals(
        dataset(spark, inputs).expectations(), read_stored_log(spark, inputs)
    )


def offset_progress(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the log's offset progress and its lag behind pending records, per partition."""
    log_df = read_stored_log(spark, inputs)
    records_df = dataset(spark, inputs).records()
    return offsets.offset_progress(
        filter_by_topics(log_df), filter_by_topics(records_df)
    )


def offset_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find offset ranges that are missing from the log and may need to be replayed."""
    return offsets.offset_gaps(read_stored_log(spark, inputs))


def check_key_lifecycles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each key's operations with the full create, update, delete, tombstone lifecycle."""
    return delivery.key_lifecycles(filter_by_topics(read_stored_log(spark, inputs)))


def out_of_order_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find changes that arrived after a newer change to the same row."""
    return delivery.find_out_of_order_events(
        filter_by_topics(read_stored_log(spark, inputs))
    )


def resent_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find source changes that were redelivered to the log at different offsets."""
    return delivery.find_redelivered_changes(
        filter_by_topics(read_stored_log(spark, inputs))
    )


def capture_lag_percentiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute lag percentiles from commit to capture to ingestion, per topic and month."""
    return delivery.capture_lag_percentiles(read_stored_log(spark, inputs))


def approx_changed_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate monthly and cumulative distinct changed keys per topic, for sizing merges."""
    return delivery.approx_changed_keys(
        filter_by_topics(read_stored_log(spark, inputs))
    )


def unconvertible_values(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find row image values that cannot be cast to their column type and would fail a build."""
    return checked_staging.unconvertible_values(read_stored_log(spark, inputs))


def image_field_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the fields in row images to detect schema drift (new or missing source columns)."""
    return images.detect_schema_drift(read_stored_log(spark, inputs))


def audit_updated_at(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find captured updates that did not advance `updated_at`."""
    return images.audit_updated_at(read_stored_log(spark, inputs))


def before_image_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find before images that do not match the row's previous event, suggesting lost changes."""
    return images.before_image_breaks(read_stored_log(spark, inputs))
