"""Incremental table maintenance: apply new changes without a full rebuild."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changeloom.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Entity,
)
from changeloom.frames import with_labels, union_all
from changeloom.plans.merges import (
    HistoryTable,
    Mergeable,
    PaymentFactTable,
    StateTables,
    Upkeep,
)
from changeloom.plans.models import DIMENSIONS, INCREMENTAL_INPUTS, IncrementalBuild
from changeloom.plans.rejects import RejectPolicy
from changeloom.queries.workspace import (
    Inputs,
    dataset,
    scratch_build,
    scratch_log,
    scratch_path,
    store_waiting,
    read_stored_log,
)
from changeloom.session import run_together
from changeloom.sources.folders import Folder
from changeloom.streaming.hourly import HourlyChangeCounts
from changeloom.streaming.ingest import Ingestion
from changeloom.topics import filter_by_topics

# Maps each fact to the dimension whose version it looks up directly.
_VERSIONED_LINKS = {ORDERS: CUSTOMERS, ORDER_ITEMS: PRODUCTS, PAYMENTS: CUSTOMERS}


def stream_current_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge streamed changes into the five current-state tables and return all their rows."""
    state_tables = StateTables(spark, scratch_path(spark, "tables"))
    _maintain_from_stream(spark, inputs, state_tables, *ENTITIES)
    return state_tables.overview()


def stream_dim_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Maintain the SCD2 customer dimension from the stream, handling late-arriving changes."""
    customers = HistoryTable(spark, scratch_path(spark, "tables"), CUSTOMERS)
    _maintain_from_stream(spark, inputs, customers, CUSTOMERS)
    return customers.read()


def stream_hourly_change_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count deduplicated changes from the stream by topic, commit hour and operation."""
    counts = HourlyChangeCounts(spark, scratch_path(spark, "tables"))
    counts.follow(
        dataset(spark, inputs).record_stream(), scratch_path(spark, "progress")
    ).wait()
    return counts.read()


def merge_fct_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge pending payment, order and customer changes into the payment fact table."""
    payments = PaymentFactTable(spark, scratch_path(spark, "tables"))
    payments.merge(
        _bootstrap_and_ingest(spark, inputs, payments, CUSTOMERS, ORDERS, PAYMENTS)
    )
    return payments.read()


def _maintain_from_stream(
    spark: SparkSession, inputs: Inputs, table: Mergeable, *entities: Entity
) -> None:
    records = filter_by_topics(dataset(spark, inputs).record_stream(), entities)
    log = scratch_log(spark, inputs)
    checkpoint_path = scratch_path(spark, "progress")
    maintainer = Upkeep(table, Folder.scratch(spark, "bookmarks"))
    Ingestion(records, log, checkpoint_path, RejectPolicy()).maintain(
        maintainer
    ).drain()


def _bootstrap_and_ingest(
    spark: SparkSession, inputs: Inputs, table: Mergeable, *entities: Entity
) -> DataFrame:
    """Bootstrap `table` from the stored log, ingest pending records and return the new log rows."""
    _, batch_result = run_together(
        spark,
        partial(table.start, read_stored_log(spark, inputs)),
        partial(store_waiting, spark, inputs, entities),
    )
    return batch_result.events()
