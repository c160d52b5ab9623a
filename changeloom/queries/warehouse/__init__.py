"""Jobs that build, test and publish the whole warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom import jobs
from changeloom.entities import ORDER_ITEMS
from changeloom.plans.catalog import describe_registered_relations
from changeloom.plans.models import TABLES
from changeloom.plans.quality_report import quality_report
from changeloom.plans.warehouse import REPORTS, TEST_RESULTS, Warehouse
from changeloom.queries.ingestion import DELIVERY_CUTOFFS, FIRST_SNAPSHOT
from changeloom.queries.workspace import (
    Inputs,
    dataset,
    scratch_build,
    scratch_ingestion,
    scratch_log,
    scratch_path,
    scratch_quarantine,
)
from changeloom.session import run_together
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.records import filter_subscribed
from changeloom.streaming import drills


def build_warehouse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rebuild, test and publish all 21 relations; return the size and test results of each."""
    warehouse = _scratch_warehouse(spark)
    warehouse.rebuild(scratch_log(spark, inputs))
    release = warehouse.published()
    return run_together(spark, release.summary, release.open)[0]


def publish_catalog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish to the catalog before and after ingestion; return the row counts new sessions see."""
    ingestion = scratch_ingestion(spark, inputs)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"), in_catalog=True)
    warehouse.rebuild(ingestion.log)
    before_df = describe_registered_relations(spark).selectExpr(
        "qualified_name", "row_count AS rows_first"
    )
    jobs.refresh(ingestion, warehouse)
    after_df = describe_registered_relations(spark).withColumnRenamed(
        "row_count", "rows_second"
    )
    joined_df = before_df.join(after_df, "qualified_name")
    return joined_df.select(
        "qualified_name", "column_names", "rows_first", "rows_second"
    )


def backfill_from_source(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest, backfill rows that still differ from the source tables, and rebuild."""
    ingestion = scratch_ingestion(spark, inputs, scratch_quarantine(spark))
    ingestion.drain()
    sources = dataset(spark, inputs).sources()
    warehouse = _scratch_warehouse(spark)
    return jobs.backfill(sources, FIRST_SNAPSHOT.taken_at, ingestion.log, warehouse)


def refresh_warehouse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest pending records, rebuild and test; return the published order item fact table."""
    warehouse = _scratch_warehouse(spark)
    jobs.refresh(scratch_ingestion(spark, inputs), warehouse)
    return warehouse.published().open()[ORDER_ITEMS.fact]


def bootstrap_warehouse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Snapshot the source tables into an empty log and build; return the order item fact table."""
    log = ChangeLog(spark, scratch_path(spark, "log"))
    warehouse = _scratch_warehouse(spark)
    jobs.bootstrap(dataset(spark, inputs).sources(), FIRST_SNAPSHOT, log, warehouse)
    return warehouse.published().open()[ORDER_ITEMS.fact]


def end_to_end_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deliver pending records in monthly batches and summarise the published marts after each."""
    data = dataset(spark, inputs)
    return drills.run_delivery_scenario(
        filter_subscribed(data.records()),
        DELIVERY_CUTOFFS,
        data.expectations(),
        scratch_log(spark, inputs),
        _scratch_warehouse(spark),
    )


def warehouse_quality_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run all 118 declared data tests and write one result row per test, pass or fail."""
    build = scratch_build(spark, inputs, *TABLES)
    return build.store(REPORTS, TEST_RESULTS, quality_report(build))


def _scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))
