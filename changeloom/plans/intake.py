"""Ingest one batch of wire records: validate them, handle rejects and append the valid ones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
)

from changeloom.frames import create_literal_df, union_all
from changeloom.functions.conversions import key_id
from changeloom.operators.decode import (
    REJECTION_REASONS,
    select_valid_events,
    inspect_records,
)
from changeloom.plans.rejects import Reject, RejectPolicy
from changeloom.schemas import IDENTITY, PARTITION
from changeloom.session import run_together
from changeloom.sources.change_log import (
    ChangeLog,
    ConcurrentAppend,
    OffsetSpan,
    filter_by_spans,
)
from changeloom.sources.folders import Folder, materialize

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "delivered": "bigint",
    "rejected": "bigint",
}


class PartitionStats(NamedTuple):
    """Record counts, valid offset span and first reject for one Kafka partition in a batch."""

    topic: str | None
    partition: int | None
    delivered: int
    rejected: int
    valid: OffsetSpan | None
    first_reject: Reject | None


@dataclass(frozen=True)
class BatchResult:
    """The result of ingesting a batch.

    The `accepted` events within `spans` are now in the log. Those within `held_spans` are held back
    by their partition's stop offset. `new_ids` covers exactly the rows that this batch inserted.
    """

    log: ChangeLog
    accepted: DataFrame
    tallies: Sequence[PartitionStats]
    spans: Sequence[OffsetSpan]
    held_spans: Sequence[OffsetSpan]
    new_ids: range

    def events(self) -> DataFrame:
        """Return the batch's rows from the log, regardless of which writer appended them."""
        return self.log.appended(self.spans)

    def inserted(self) -> DataFrame:
        """Return only the log rows inserted by this attempt."""
        return self.events().filter(
            col("id").between(self.new_ids.start, self.new_ids.stop - 1)
        )

    def outcomes(self) -> DataFrame:
        """Count `delivered`, `rejected`, `held_back`, `inserted` and `duplicates` per partition."""
        count_dfs = [
            create_literal_df(
                self.log.spark, [stats[:4] for stats in self.tallies], _COUNT_COLUMNS
            ),
            filter_by_spans(self.accepted, self.held_spans).selectExpr(
                *PARTITION, "1 AS held_back"
            ),
            self.inserted().selectExpr(*PARTITION, "1 AS inserted"),
        ]
        totals = (
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("delivered", "rejected", "held_back", "inserted")
        )
        totals_df = union_all(count_dfs, fill=True).groupBy(*PARTITION).agg(*totals)
        return totals_df.selectExpr(
            "*", "delivered - rejected - held_back - inserted AS duplicates"
        )


BatchListener = Callable[[BatchResult], None]


def store_batch(
    records: DataFrame,
    log: ChangeLog,
    policy: RejectPolicy | None = None,
    followers: Sequence[BatchListener] = (),
    searched: Folder | None = None,
) -> BatchResult:
    """Validate `records`, append the valid ones not yet in the log, then notify the `followers`.

    Every step is idempotent, so a batch that fails at any point can be rerun. Each record is parsed
    once and materialized to shared scratch storage rather than cached on executors. Parsing is
    skipped if `scan_for_rejects` has already written these same records to the `searched` folder.
    """
    policy = policy or RejectPolicy()

    def validate() -> tuple[DataFrame, list[PartitionStats]]:
        parsed_df = inspect_records(records)
        if searched is None:
            inspected_df = materialize(parsed_df)
        else:
            inspected_df = records.sparkSession.read.schema(parsed_df.schema).parquet(
                searched.path
            )
        return inspected_df, _collect_partition_stats(inspected_df)

    (inspected_df, partition_stats), _ = run_together(log.spark, validate, log.next_id)
    _handle_rejects(inspected_df, partition_stats, policy)
    first_rejects = {stats.first_reject for stats in partition_stats}
    for stop in find_late_stops(
        [stop for stop in policy.stops if stop in first_rejects], log
    ):
        logger.warning(
            "%s partition %d already holds rows from its stop at %d on", *stop[:3]
        )
    valid_spans = [stats.valid for stats in partition_stats if stats.valid]
    spans, held_spans = _split_at_stops(valid_spans, policy.stops)
    valid_df = select_valid_events(inspected_df)
    new_ids = _append_with_retry(log, valid_df, spans)
    result = BatchResult(log, valid_df, partition_stats, spans, held_spans, new_ids)
    for listener in followers:
        listener(result)
    return result


def append_encoded_records(records: DataFrame, log: ChangeLog) -> None:
    """Append records encoded by this library in one pass, without materializing them.

    All records are expected to be valid. An invalid one fails the append and nothing is stored.
    """
    offset_bounds_df = records.groupBy(*PARTITION).agg(
        F.min("kafka_offset"), F.max("kafka_offset")
    )
    assert_valid = expr(
        "IF(reason IS NULL, reason, raise_error('cannot store a record: ' || reason))"
    )
    events = select_valid_events(
        inspect_records(records).withColumn("reason", assert_valid)
    )
    _append_with_retry(
        log, events, [OffsetSpan(*row) for row in offset_bounds_df.collect()]
    )


def scan_for_rejects(
    records: DataFrame, policy: RejectPolicy, searched: Folder
) -> None:
    """Validate `records`, write them to the new folder `searched` and pass rejects to `policy`."""
    inspected_df = searched.store(inspect_records(records))
    _handle_rejects(inspected_df, _collect_partition_stats(inspected_df), policy)


def find_late_stops(stops: Sequence[Reject], log: ChangeLog) -> list[Reject]:
    """Return the `stops` whose partition already has log rows at or after the stop offset."""
    blocked_spans = [
        OffsetSpan(stop.topic, stop.partition, stop.offset, 2**63 - 1) for stop in stops
    ]
    overlapping_partitions = (
        {span[:2] for span in log.overlap(blocked_spans)} if stops else set()
    )
    return [stop for stop in stops if stop[:2] in overlapping_partitions]


def record_outcomes(
    records: DataFrame, inserted_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Label each distinct ingested record as `stored`, `already_stored` or `quarantined`.

    `inserted_df` holds the rows that the ingestion added to the log.
    """
    stored_df = inserted_df.select(
        *IDENTITY,
        lit("stored").alias("outcome"),
        key_id().alias("key_id"),
        "op",
        "is_tombstone",
    )
    accepted_df = (
        records.select(*IDENTITY)
        .dropna()
        .distinct()
        .join(quarantined_df, list(IDENTITY), "left_anti")
        .join(stored_df, list(IDENTITY), "left")
        .fillna("already_stored", "outcome")
    )
    rejected_df = quarantined_df.select(
        *IDENTITY, lit("quarantined").alias("outcome"), "reason"
    )
    return union_all([rejected_df, accepted_df], fill=True)


def _append_with_retry(
    log: ChangeLog, events: DataFrame, spans: Sequence[OffsetSpan]
) -> range:
    """Append until not refused. Each refusal means that another writer has got its batch in."""
    while True:
        try:
            return log.append(events, spans)
        except ConcurrentAppend as exc:
            logger.warning("%s; trying again", exc)


def _handle_rejects(
    inspected_df: DataFrame, partition_stats: list[PartitionStats], policy: RejectPolicy
) -> None:
    first_rejects = [
        stats.first_reject for stats in partition_stats if stats.first_reject
    ]
    policy.handle(inspected_df.filter("reason IS NOT NULL"), first_rejects)


def _collect_partition_stats(inspected_df: DataFrame) -> list[PartitionStats]:
    """Collect one entry per Kafka partition, the same number that Spark's checkpoint tracks."""
    # Encode reasons as numbers because aggregating strings would make Spark sort the whole batch.
    offsets_df = inspected_df.select(
        *PARTITION,
        expr("IF(reason IS NULL, kafka_offset, NULL) AS valid_offset"),
        expr("IF(reason IS NULL, NULL, kafka_offset) AS rejected_offset"),
        array_position(lit(list(REJECTION_REASONS)), col("reason")).alias("number"),
    )
    stats_df = offsets_df.groupBy(*PARTITION).agg(
        count("*"),
        count("number"),
        F.min("valid_offset"),
        F.max("valid_offset"),
        F.min("rejected_offset"),
        coalesce(min_by("number", "rejected_offset"), F.min("number")),
    )
    return [
        PartitionStats(
            topic,
            partition,
            delivered,
            rejected,
            None if first is None else OffsetSpan(topic, partition, first, last),
            (
                Reject(topic, partition, offset, REJECTION_REASONS[reason_code - 1])
                if rejected
                else None
            ),
        )
        for topic, partition, delivered, rejected, first, last, offset, reason_code in stats_df.collect()
    ]


def _split_at_stops(
    valid_spans: Sequence[OffsetSpan], stops: Sequence[Reject]
) -> tuple[list[OffsetSpan], list[OffsetSpan]]:
    """Split `valid_spans` at each partition's stop offset into appendable and held-back spans."""
    stop_offsets = {(stop.topic, stop.partition): stop.offset for stop in stops}
    appendable_spans, held_spans = [], []
    for span in valid_spans:
        stop_offset = stop_offsets.get((span.topic, span.partition), span.last + 1)
        if span.first < stop_offset:
            appendable_spans.append(span._replace(last=min(span.last, stop_offset - 1)))
        if stop_offset <= span.last:
            held_spans.append(span._replace(first=stop_offset))
    return appendable_spans, held_spans
