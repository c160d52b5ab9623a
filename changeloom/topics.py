"""Map entities to Kafka topics. Routing never uses the table name in a record's payload."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from changeloom.entities import ENTITIES, Entity
from changeloom.settings import DATABASE, SCHEMA


def topic_of(spark: SparkSession, entity: Entity) -> str:
    return topics_of(spark, [entity])[0]


def topics_of(spark: SparkSession, entities: Iterable[Entity] = ENTITIES) -> list[str]:
    prefix = f"{DATABASE.get(spark)}.{SCHEMA.get(spark)}"
    return [f"{prefix}.{entity.table}" for entity in entities]


def filter_by_topics(df: DataFrame, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
    """Filter log rows or wire records to the exact topics of the given entities."""
    return df.filter(col("kafka_topic").isin(topics_of(df.sparkSession, entities)))


def value_by_topic(spark: SparkSession, value_fn: Callable[[Entity], Column]) -> Column:
    """Return `value_fn(entity)` for the entity of each row's topic, or null for unknown topics."""
    topic = col("kafka_topic")
    cases = zip(topics_of(spark), ENTITIES)
    return coalesce(*(when(topic == name, value_fn(entity)) for name, entity in cases))
