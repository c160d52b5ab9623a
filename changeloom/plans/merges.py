"""Stored tables that are updated incrementally from batches of new log rows.

Each is initialized from a log and then matches a full rebuild over that log plus all merged rows,
regardless of batching, ordering or duplicates. An interrupted merge is completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from changeloom.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS, Entity
from changeloom.frames import allow_skew_join_split, union_all, null_safe_semi_join
from changeloom.operators.calendar import DateRange, dim_date
from changeloom.operators.compare import differing_rows
from changeloom.operators.facts import fct_orders, fct_payments
from changeloom.operators.history import to_dimension, versions
from changeloom.operators.revision import Revision, horizons, recent_events, stored_tail
from changeloom.operators.staging import extract_entity_events, get_keyed_changes
from changeloom.operators.state import apply_events, current_state
from changeloom.plans.intake import BatchResult
from changeloom.session import run_together
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.folders import Folder, materialize
from changeloom.sources.tables import Table


class Mergeable(Protocol):
    """A stored table that can be updated incrementally from the log."""

    def start(self, log: DataFrame) -> None:
        """Initialize the table from `log` if it does not exist."""

    def merge(self, new_rows: DataFrame) -> None:
        """Merge new log rows, from any topic, into the table."""


class Upkeep:
    """Keeps a table in sync with a log, including rows appended by other runs and writers.

    The high-water mark (highest merged log id) is stored as a file name in `checkpoint_folder`.
    """

    def __init__(self, table: Mergeable, checkpoint_folder: Folder) -> None:
        self.table = table
        self._bookmarks = checkpoint_folder
        saved_ids = (
            name.removeprefix("id=")
            for name in checkpoint_folder.names()
            if name.startswith("id=")
        )
        self._taken = max(map(int, saved_ids), default=None)

    def catch_up(self, log: ChangeLog) -> None:
        """Initialize a new table from the whole `log`, or merge rows above the high-water mark."""
        max_id = log.next_id() - 1
        log_df = log.read().filter(col("id") <= max_id)
        if self._taken is None:
            self._note(max_id)
        self.table.start(log_df)
        if self._taken < max_id:
            self.table.merge(log_df.filter(col("id") > self._taken))
            self._note(max_id)

    def follow(self, result: BatchResult) -> None:
        """Merge a newly stored batch, plus any rows appended since the previous one."""
        if self._taken != result.new_ids.start - 1:
            self.catch_up(result.log)
        elif result.new_ids:
            self.table.merge(result.inserted())
            self._note(result.new_ids[-1])

    def _note(self, max_id: int) -> None:
        if self._taken is None or self._taken < max_id:
            self._bookmarks.write_text(f"id={max_id}", "")
            self._taken = max_id


class StateTable:
    """An entity's current state. A change replaces a stored row only if it is later in the log."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity) -> None:
        self.entity = entity
        self.table = Table(
            spark, f"{path}/{entity.current}", [entity.key], [entity.key]
        )

    def start(self, log: DataFrame) -> None:
        if not self.table.exists():
            self.table.replace(current_state(log, self.entity))

    def merge(self, new_rows: DataFrame) -> None:
        affected_df = self.table.matching(_changed_ids(new_rows, self.entity))
        self.table.patch(
            apply_events(
                affected_df, extract_entity_events(new_rows, self.entity), self.entity
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


class StateTables:
    """The current state of all five entities."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.tables = {entity: StateTable(spark, path, entity) for entity in ENTITIES}

    def start(self, log: DataFrame) -> None:
        run_together(
            self.spark, *(partial(table.start, log) for table in self.tables.values())
        )

    def merge(self, new_rows: DataFrame) -> None:
        merges = (partial(table.merge, new_rows) for table in self.tables.values())
        run_together(self.spark, *merges)

    def overview(self) -> DataFrame:
        """Return one row per entity and id, with status and amount where the entity has them."""
        return union_all(
            table.read().selectExpr(
                f"'{entity.table}' AS entity",
                f"{entity.key} AS entity_id",
                "status" if "status" in entity.columns else "NULL AS status",
                f"{entity.money_column or 'NULL'} AS amount",
                "is_deleted",
                "source_lsn",
                "kafka_partition",
                "kafka_offset",
            )
            for entity, table in self.tables.items()
        )


class HistoryTable:
    """An entity's SCD Type 2 dimension.

    A late-arriving change can split a version, replace one, or turn a no-op update into a real
    change. This cannot be derived from the versions alone, so the typed events are stored too, and
    each stored version retains the columns of the event that opened it.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity) -> None:
        self.entity = entity
        key_columns = [entity.key, "source_lsn"]
        self.events = Table(spark, f"{path}/{entity.events}", order=key_columns)
        self.table = Table(
            spark, f"{path}/{entity.dimension}", key_columns, key_columns
        )

    def start(self, log: DataFrame) -> None:
        if not self.table.exists():
            events_df = self.events.replace(extract_entity_events(log, self.entity))
            self.table.replace(versions(events_df, self.entity))

    def merge(self, new_rows: DataFrame) -> None:
        self.apply(self.revise(new_rows))

    def revise(self, new_rows: DataFrame) -> Revision:
        """Store the new events and compute the resulting changes to the versions."""
        # Duplicate events are harmless: they share a transaction and are deduplicated.
        new_events_df = self.events.patch(extract_entity_events(new_rows, self.entity))
        versions_df = self.table.near(new_events_df)
        horizons_df = materialize(horizons(versions_df, new_events_df, self.entity))
        tail_df, events_df = run_together(
            self.table.spark,
            partial(materialize, stored_tail(versions_df, horizons_df, self.entity)),
            partial(self.events.near, horizons_df, at_least="horizon"),
        )
        return Revision(
            self.entity, tail_df, recent_events(events_df, horizons_df, self.entity)
        )

    def apply(self, revision: Revision) -> None:
        self.table.patch(revision.versions(), removed=revision.withdrawn())

    def read(self) -> DataFrame:
        return to_dimension(self.table.read(), self.entity)


class PaymentFactTable:
    """The payment fact table and its inputs: payments, orders and customer history.

    Two secondary indexes map a changed order or customer to its payments. They are append-only: a
    stale entry only causes a payment to be rechecked unnecessarily.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_range: DateRange = DateRange()
    ) -> None:
        self.spark = spark
        self.days = date_range
        self.payments = StateTable(spark, path, PAYMENTS)
        self.orders = StateTable(spark, path, ORDERS)
        self.customers = HistoryTable(spark, path, CUSTOMERS)
        self.table = Table(
            spark, f"{path}/{PAYMENTS.fact}", [PAYMENTS.key], [PAYMENTS.key]
        )
        self._by_order = Table(spark, f"{path}/payments_by_order", order=[ORDERS.key])
        self._by_customer = Table(
            spark, f"{path}/payments_by_customer", order=[CUSTOMERS.key, "paid_at"]
        )

    def start(self, log: DataFrame) -> None:
        if not self.table.exists():
            inputs = (self.payments, self.orders, self.customers)
            run_together(self.spark, *(partial(table.start, log) for table in inputs))
            facts_df = materialize(self._facts(*(table.read() for table in inputs)))
            self._index(facts_df, Table.replace)
            self.table.replace(facts_df)

    def merge(self, new_rows: DataFrame) -> None:
        """Upsert the payment facts that changed directly or through their order or customer."""
        _, _, revision = run_together(
            self.spark,
            partial(self.payments.merge, new_rows),
            partial(self.orders.merge, new_rows),
            partial(self.customers.revise, new_rows),
        )
        candidates_df = materialize(self._suspects(new_rows, revision))
        payments_df = materialize(self.payments.table.matching(candidates_df))
        orders_df = materialize(self.orders.table.matching(payments_df))
        history_df = materialize(
            revision.applied_to(self.customers.table.matching(orders_df))
        )
        facts_df = materialize(
            self._facts(payments_df, orders_df, to_dimension(history_df, CUSTOMERS))
        )
        diff_df = differing_rows(self.table.matching(candidates_df), facts_df)
        upserts_df = materialize(null_safe_semi_join(facts_df, diff_df, [PAYMENTS.key]))
        self._index(upserts_df, Table.patch)
        self.table.patch(upserts_df)
        # Apply the revision last, so that retrying an interrupted merge computes the same one.
        self.customers.apply(revision)

    def read(self) -> DataFrame:
        return self.table.read()

    def _suspects(self, new_rows: DataFrame, revision: Revision) -> DataFrame:
        """Return the ids of payments whose facts may need updating.

        These changed, belong to a changed order, or were made at or after a customer's change.
        """
        effects_df = materialize(revision.earliest_effects())
        payments_df = allow_skew_join_split(
            self._by_customer.near(effects_df, "since").join(effects_df, CUSTOMERS.key)
        )
        candidate_dfs = (
            _changed_ids(new_rows, PAYMENTS),
            self._by_order.matching(_changed_ids(new_rows, ORDERS)),
            payments_df.filter("paid_at >= since"),
        )
        return union_all(df.select(PAYMENTS.key) for df in candidate_dfs)

    def _index(
        self, facts_df: DataFrame, write: Callable[[Table, DataFrame], DataFrame]
    ) -> None:
        timestamped_df = facts_df.withColumn(
            "paid_at", unix_micros("payment_created_at")
        )
        writes = (
            partial(
                write,
                index,
                timestamped_df.dropna(subset=index.order)[[*index.order, PAYMENTS.key]],
            )
            for index in (self._by_order, self._by_customer)
        )
        run_together(self.spark, *writes)

    def _facts(
        self, payments_df: DataFrame, orders_df: DataFrame, customers_df: DataFrame
    ) -> DataFrame:
        calendar_df = dim_date(self.spark, self.days)
        return fct_payments(
            payments_df,
            fct_orders(orders_df, customers_df, calendar_df),
            customers_df,
            calendar_df,
        )


def _changed_ids(new_rows: DataFrame, entity: Entity) -> DataFrame:
    return get_keyed_changes(new_rows, entity).select(entity.key)
