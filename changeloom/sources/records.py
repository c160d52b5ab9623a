"""Batch and streaming readers for wire records from Kafka or Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.schemas import WIRE_COLUMNS, ddl
from changeloom.settings import BATCH_BYTES_PER_CORE, BATCH_RECORDS_PER_CORE
from changeloom.topics import topics_of


def filter_subscribed(records: DataFrame) -> DataFrame:
    """Filter to the five subscribed topics, keeping null topics for validation to reject."""
    topic = col("kafka_topic")
    return records.filter(topic.isNull() | topic.isin(topics_of(records.sparkSession)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a Parquet file or folder."""
    return spark.read.schema(ddl(WIRE_COLUMNS)).parquet(path)


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream subscribed records from a Parquet file or folder, including files added later.

    Files are read oldest first. Micro-batches are limited to `files_per_batch` files if given,
    otherwise to `BATCH_BYTES_PER_CORE` bytes per core.
    """
    reader = spark.readStream.schema(ddl(WIRE_COLUMNS)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option(
            "maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE.get(spark)
        )
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return filter_subscribed(reader.parquet(f"{parent}{separator}{{{name}}}"))


def stream_broker(
    spark: SparkSession, bootstrap_servers: str, records_per_batch: int | None = None
) -> DataFrame:
    """Stream the five Kafka topics from the earliest offsets, or resume from a checkpoint.

    Spark's Kafka connector must be on the classpath.
    """
    options = broker_options(spark, bootstrap_servers, records_per_batch)
    return from_broker_columns(
        spark.readStream.format("kafka").options(**options).load()
    )


def broker_options(
    spark: SparkSession, bootstrap_servers: str, records_per_batch: int | None
) -> dict[str, str]:
    """Build the options for Spark's Kafka source."""
    cores = spark.sparkContext.defaultParallelism
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics_of(spark)),
        "startingOffsets": "earliest",
        # A hot key skews one Kafka partition; these options split its reads across multiple tasks.
        "minPartitions": str(cores),
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": str(
            records_per_batch or cores * BATCH_RECORDS_PER_CORE.get(spark)
        ),
    }


def from_broker_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the wire record schema."""
    return kafka_df.selectExpr(
        "topic AS kafka_topic",
        "`partition` AS kafka_partition",
        "`offset` AS kafka_offset",
        "key AS record_key",
        "value AS record_value",
        "timestamp AS kafka_ts",
    )
