"""Register a build's relations in the Spark catalog as `<layer>.<relation>` for all sessions.

Each is a view over the files of the build or its staged log, so switching builds copies no data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from changeloom.entities import ENTITIES
from changeloom.frames import create_literal_df, union_all
from changeloom.operators.checked_staging import staged_columns
from changeloom.operators.staging import event_columns
from changeloom.plans.models import MODELS, TABLES
from changeloom.sources.folders import Folder
from changeloom.topics import topic_of


def register_relations(build: Folder, staged_parts: Sequence[Folder]) -> None:
    """Create or update all 21 views over a completed build and the parts of its `StagedLog`."""
    spark = build.spark
    for layer in sorted({model.layer for model in MODELS.values()}):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    for name, query in _view_definitions(build, staged_parts):
        # Use ALTER for existing views, because replacing a view briefly drops it.
        command = (
            "ALTER" if spark.catalog.tableExists(qualified_name(name)) else "CREATE"
        )
        spark.sql(f"{command} VIEW {qualified_name(name)} AS {query}")


def qualified_name(relation: str) -> str:
    return f"{MODELS[relation].layer}.{relation}"


def describe_registered_relations(spark: SparkSession) -> DataFrame:
    """Return each registered relation's `column_names` and `row_count` as seen by a new session."""
    session = spark.newSession()
    relations = {name: session.table(name) for name in map(qualified_name, MODELS)}
    labeled_rows = union_all(
        df.selectExpr(f"'{name}' AS name") for name, df in relations.items()
    )
    row_counts = dict(labeled_rows.groupBy("name").count().collect())
    return create_literal_df(
        spark,
        [
            (name, ",".join(df.columns), row_counts.get(name, 0))
            for name, df in relations.items()
        ],
        {"qualified_name": "string", "column_names": "string", "row_count": "bigint"},
    )


def _view_definitions(
    build: Folder, staged_parts: Sequence[Folder]
) -> Iterator[tuple[str, str]]:
    def to_parquet_ref(folder: Folder) -> str:
        return "parquet.`" + folder.uri.replace("`", "``") + "`"

    for entity in ENTITIES:
        staged_select, events_select = ", ".join(staged_columns(entity)), ", ".join(
            event_columns(entity)
        )
        topic_filter = f"kafka_topic = {topic_of(build.spark, entity)!r}"
        part_queries = (
            f"SELECT {staged_select} FROM {to_parquet_ref(part)} WHERE {topic_filter}"
            for part in staged_parts
        )
        events_source = f"{qualified_name(entity.staged)} WHERE NOT is_tombstone"
        yield entity.staged, " UNION ALL ".join(part_queries)
        yield entity.events, f"SELECT {events_select} FROM {events_source}"
    for name in TABLES:
        yield name, "SELECT * FROM " + to_parquet_ref(build / MODELS[name].layer / name)
