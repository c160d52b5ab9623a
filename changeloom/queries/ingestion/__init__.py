"""Queries that encode changes as Kafka records and ingest them into the change log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changeloom.entities import MONEY, PRODUCTS, TIME, Entity
from changeloom.frames import union_all
from changeloom.functions.conversions import key_id
from changeloom.jobs import publish_edits
from changeloom.operators import decode, encode
from changeloom.operators.staging import images, stage
from changeloom.plans.intake import record_outcomes
from changeloom.queries.workspace import (
    Inputs,
    dataset,
    scratch_ingestion,
    scratch_log,
    scratch_path,
    scratch_quarantine,
    store_waiting,
)
from changeloom.schemas import IDENTITY, POSITION_COLUMNS
from changeloom.sources.records import stream_files, filter_subscribed
from changeloom.streaming import drills
from changeloom.streaming.ingest import Ingestion
from changeloom.topics import filter_by_topics

FIRST_SNAPSHOT = encode.SnapshotPoint(
    1000, 1, datetime(2026, 7, 7, tzinfo=timezone.utc)
)
DELIVERY_CUTOFFS = (
    datetime(2026, 5, 1, tzinfo=timezone.utc),
    datetime(2026, 6, 1, tzinfo=timezone.utc),
)


def decode_change_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode valid records into log events with key, operation, source position and timestamps."""
    return decode.decode_events(dataset(spark, inputs).records())


def rejected_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return invalid Kafka records, each with the first matching rejection reason."""
    return decode.find_invalid_records(dataset(spark, inputs).records())


def append_batch_outcomes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append pending records as one batch and count rejects, inserts and duplicates."""
    return store_waiting(spark, inputs).outcomes().drop("held_back")


def ingest_change_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream each partition into the log up to its first invalid record and return the new rows."""
    ingestion = scratch_ingestion(spark, inputs)
    ingestion.drain()
    return ingestion.log.appended().select(
        *IDENTITY,
        key_id().alias("key_id"),
        "op",
        "is_tombstone",
        "source_table",
        *POSITION_COLUMNS,
        "processed_ts",
        "ingested_at",
    )


def ingest_with_quarantine(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream records into the log, quarantine invalid ones and return each record's outcome."""
    records_df = filter_subscribed(dataset(spark, inputs).records())
    quarantine = scratch_quarantine(spark)
    ingestion = scratch_ingestion(spark, inputs, quarantine)
    ingestion.drain()
    return record_outcomes(records_df, ingestion.log.appended(), quarantine.read())


def ingest_with_two_writers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append overlapping records from two writers, serially and concurrently; return new rows."""
    records_df = filter_by_topics(dataset(spark, inputs).records())
    return drills.run_two_writer_scenario(
        records_df, DELIVERY_CUTOFFS, scratch_log(spark, inputs)
    )


def ingest_product_edits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest edits, then broker records, then the edits again, and return the new product rows."""
    edits_df = dataset(spark, inputs).edits(PRODUCTS)
    outbox_path = scratch_path(spark, "outbox")
    broker_ingestion = scratch_ingestion(spark, inputs, scratch_quarantine(spark))
    outbox_ingestion = Ingestion(
        stream_files(spark, outbox_path),
        broker_ingestion.log,
        scratch_path(spark, "progress"),
        broker_ingestion.policy,
    )
    publish_edits(edits_df, PRODUCTS, outbox_path)
    outbox_ingestion.drain()
    broker_ingestion.drain()
    publish_edits(edits_df, PRODUCTS, outbox_path)
    outbox_ingestion.drain()
    return stage(broker_ingestion.log.appended(), PRODUCTS).selectExpr(
        f"IF(kafka_partition <= {encode.EDIT_PARTITIONS[0]}, 'edit', 'broker') AS origin",
        "product_id",
        "op",
        "is_tombstone",
        "before_price",
        "after_name",
        "after_price",
        *POSITION_COLUMNS,
    )


def resume_ingest_after_stop(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resume ingestion after a graceful stop and a crash, then summarize the log by partition."""
    records_df = filter_subscribed(dataset(spark, inputs).records())
    return drills.restart_drill(records_df, scratch_log(spark, inputs))


def replay_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest and replay the stream to check that the log and dimensions are unchanged by replay."""
    data = dataset(spark, inputs)
    log = scratch_log(spark, inputs)
    return drills.replay_drill(data.record_stream(), log, data.streams_in_order())


def snapshot_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Encode every row of the five source tables as a snapshot record for an initial load."""

    def encode_snapshot(entity: Entity, df: DataFrame) -> DataFrame:
        def serialize_column(column: str | None) -> Column:
            if column not in entity.columns:
                return lit(None)
            return encode.to_wire_value(f"after_row.{column}", entity.columns[column])

        changes_df = encode.to_snapshot_changes(df, entity, FIRST_SNAPSHOT)
        return encode.encode_changes(changes_df, entity, is_snapshot=True).select(
            "kafka_topic",
            col(entity.key).alias("key_id"),
            lit(entity.table).alias("source_table"),
            "op",
            *POSITION_COLUMNS,
            serialize_column(entity.money_column).alias("money_text"),
            serialize_column("created_at").alias("created_at_text"),
            "record_key",
            "record_value",
        )

    sources = dataset(spark, inputs).sources()
    return union_all(encode_snapshot(entity, df) for entity, df in sources.items())


def encode_change_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the typed product edits as Kafka records, with a tombstone after each delete."""
    edits_df = dataset(spark, inputs).edits(PRODUCTS)
    published_df = publish_edits(edits_df, PRODUCTS, scratch_path(spark, "outbox"))
    images_col = images({"price": MONEY, "updated_at": TIME})
    payloads_df = published_df.withColumn(
        "event_payload", col("record_value").cast("string")
    )
    return payloads_df.withColumn("images", images_col).selectExpr(
        "edit_id",
        "record_value IS NULL AS is_tombstone",
        "kafka_topic",
        "product_id",
        "images.before.price AS before_price",
        "images.after.price AS after_price",
        "images.after.updated_at AS after_updated_at",
        "string(record_key) AS record_key",
        "event_payload AS record_value",
    )
