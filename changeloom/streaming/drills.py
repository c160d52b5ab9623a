"""Ingestion scenarios covering restarts, replay, concurrent writers and incremental deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import cycle
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    when,
    width_bucket,
)

from changeloom.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from changeloom.frames import with_labels, create_literal_df, union_all
from changeloom.functions.amounts import exact_sum
from changeloom.functions.clock import timestamp_literal
from changeloom.functions.conversions import key_id
from changeloom.operators.compare import difference_summary
from changeloom.operators.search import missing_events
from changeloom.plans.intake import BatchResult, store_batch
from changeloom.plans.models import (
    DIMENSIONS,
    INCREMENTAL_INPUTS,
    TABLES,
    Build,
    IncrementalBuild,
)
from changeloom.plans.rejects import Quarantine, Reject
from changeloom.plans.warehouse import Release, Warehouse
from changeloom.schemas import IDENTITY, PARTITION, WIRE_COLUMNS
from changeloom.session import run_together
from changeloom.sources.change_log import ChangeLog, filter_by_spans
from changeloom.sources.folders import Folder, materialize
from changeloom.sources.records import stream_files
from changeloom.sources.tables import Table
from changeloom.streaming.ingest import Ingestion


class InjectedFailure(Exception):
    """Raised by the restart scenario to simulate a crash."""


def restart_drill(records: DataFrame, log: ChangeLog) -> DataFrame:
    """Ingest `records` in three runs that share only persisted state.

    The first stops gracefully, the second fails after writing its batch but before committing its
    checkpoint, and the third drains the rest. Returns a per-partition summary of the log, which
    matches that of an uninterrupted run.
    """
    spark = log.spark
    work_dir = Folder.scratch(spark, "restart-drill")
    staging_dir = work_dir / "spool"
    inbox = (work_dir / "inbox").create()
    first_new_id, _ = run_together(
        spark, log.next_id, partial(_write_offset_chunks, records, 3, staging_dir.path)
    )
    batch_stored = Event()

    def prepare_run(part: int, crash: bool = False) -> Ingestion:
        def on_batch_stored(_: BatchResult) -> None:
            batch_stored.set()
            if crash:
                raise InjectedFailure

        batch_stored.clear()
        if staging_dir.holds(f"part={part}"):
            (staging_dir / f"part={part}").move_to(inbox / f"delivery-{part}")
        reopened_log = ChangeLog(spark, log.path, log.archive)
        stream = stream_files(spark, inbox.path)
        return Ingestion(
            stream,
            reopened_log,
            (work_dir / "progress").path,
            followers=[on_batch_stored],
        )

    job = prepare_run(0).start("0 seconds")
    while inbox.names() and job.query.isActive and not batch_stored.is_set():
        batch_stored.wait(1)
    job.request_stop()
    job.wait()

    try:
        prepare_run(1, crash=True).drain()
    except StreamingQueryException:
        if not batch_stored.is_set():
            raise

    final_run = prepare_run(2)
    final_run.drain()
    return _partition_states(log.read(), first_new_id, final_run.stops)


def replay_drill(
    records: DataFrame, log: ChangeLog, in_order: bool = False
) -> DataFrame:
    """Ingest the stream `records`, then replay it with a fresh checkpoint.

    Compares every column of the log and both dimensions before and after the replay.
    `records_replayed` counts the record identities in the second run that were already stored.
    """
    spark = log.spark
    work_dir = Folder.scratch(spark, "replay-drill")
    replayed_ids = Table(spark, (work_dir / "reread").path)

    def track_identities(result: BatchResult) -> None:
        replayed_ids.patch(
            filter_by_spans(result.accepted, result.spans).select(*IDENTITY)
        )

    def build_snapshot(log_df: DataFrame, label: str) -> dict[str, DataFrame]:
        return {
            "raw_log": log_df,
            **Build(log_df, (work_dir / label).path).relations(DIMENSIONS),
        }

    def replay() -> dict[str, DataFrame]:
        checkpoint = (work_dir / "rewound").path
        replay_run = Ingestion(
            records, log, checkpoint, followers=[track_identities], in_order=in_order
        )
        if not replay_run.drain().saved_batches and first_job.saved_batches:
            raise RuntimeError("the replay saved no progress")
        return build_snapshot(log.read(), "after")

    first_job = Ingestion(
        records, log, (work_dir / "progress").path, in_order=in_order
    ).drain()
    # Reading the log pins its file list, so the pre-replay state does not need to be copied.
    before, after = run_together(
        spark, partial(build_snapshot, log.read(), "before"), replay
    )

    replay_count = 0
    if replayed_ids.exists():
        replay_count = (
            before["raw_log"]
            .join(replayed_ids.read(), list(IDENTITY), "left_semi")
            .count()
        )
    summaries = (
        with_labels(difference_summary(before[name], after[name]), relation=name)
        for name in before
    )
    return union_all(summaries).withColumn(
        "records_replayed", lit(replay_count).cast("bigint")
    )


def run_two_writer_scenario(
    records: DataFrame, cutoffs: Sequence[datetime], log: ChangeLog
) -> DataFrame:
    """Append overlapping subsets of `records` from two writers that share only the stored log.

    The writers alternate appending the records before each broker timestamp in `cutoffs`, then both
    append all records concurrently. Returns each new log row with the `turn` that wrote it and
    `id_uses`, the number of log rows that have its id.
    """
    writers = [ChangeLog(log.spark, log.path, log.archive) for _ in range(2)]
    start_ids = [writers[0].next_id()]
    for writer, cutoff in zip(cycle(writers), cutoffs):
        batch = records.filter(col("kafka_ts") < timestamp_literal(cutoff))
        start_ids.append(store_batch(batch, writer).new_ids.stop)
    run_together(
        log.spark, *(partial(store_batch, records, writer) for writer in writers)
    )

    new_rows = log.read().filter(col("id") >= start_ids[0])
    return new_rows.select(
        *IDENTITY,
        expr(" + ".join(f"int(id >= {start_id})" for start_id in start_ids)).alias(
            "turn"
        ),
        key_id().alias("key_id"),
        "op",
        "is_tombstone",
        "id",
        expr("count(*) OVER (PARTITION BY id) AS id_uses"),
    )


def run_delivery_scenario(
    records: DataFrame,
    cutoffs: Sequence[datetime],
    expected_df: DataFrame,
    log: ChangeLog,
    warehouse: Warehouse,
) -> DataFrame:
    """Process wire records through to the marts, in batches split at broker timestamps `cutoffs`.

    The warehouse is published before the first batch and after each one. Returns one row per
    release: the log's row count, the number of `expected_df` changes still missing, and mart totals.
    As in production, the next batch is written while a build runs on the previous log snapshot.
    """
    quarantine = Quarantine(log.spark, Folder.scratch(log.spark, "quarantine").path)
    before_cutoffs = (col("kafka_ts") < timestamp_literal(cutoff) for cutoff in cutoffs)
    batch_index = sum(
        (when(cond, 0).otherwise(1) for cond in before_cutoffs), start=lit(0)
    )
    summaries = []

    def publish(build: Build, missing_df: DataFrame) -> DataFrame:
        _, missing_df = run_together(
            log.spark,
            partial(warehouse.publish, build, log),
            partial(materialize, missing_df),
        )
        summary = _summarise_release(warehouse.published(), build.log, missing_df)
        summaries.append(summary.select(lit(len(summaries)).alias("round_no"), "*"))
        return missing_df

    build = Build(
        log.read(), warehouse.new_build_path(), to_store=[*TABLES, *INCREMENTAL_INPUTS]
    )
    missing_df = missing_events(expected_df, build.log)
    for index in range(len(cutoffs) + 1):
        store = partial(
            store_batch, records.filter(batch_index == index), log, quarantine
        )
        result, missing_df = run_together(
            log.spark, store, partial(publish, build, missing_df)
        )
        new_rows = result.inserted()
        build = IncrementalBuild(build, new_rows, warehouse.new_build_path())
        missing_df = missing_events(missing_df, new_rows)
    publish(build, missing_df)
    return union_all(summaries)


def _summarise_release(
    release: Release, log_df: DataFrame, missing_df: DataFrame
) -> DataFrame:
    """Return one row of counts and totals for the log and the published marts."""
    dfs_to_count = {
        "log_rows": log_df,
        "missing_events": missing_df,
        "customer_versions": release.table(CUSTOMERS.dimension),
        "product_versions": release.table(PRODUCTS.dimension),
        "order_rows": release.table(ORDERS.fact),
    }
    metric_dfs = [
        *(df.select(lit(True).alias(name)) for name, df in dfs_to_count.items()),
        release.table(ORDER_ITEMS.fact).select("line_amount"),
        release.table(PAYMENTS.fact).select("successful_amount", "is_deleted"),
    ]
    return union_all(metric_dfs, fill=True).agg(
        *(count(name).alias(name) for name in dfs_to_count),
        exact_sum("line_amount").alias("line_amount"),
        exact_sum("successful_amount").alias("successful_amount"),
        count_if("is_deleted").alias("deleted_payments"),
    )


def _write_offset_chunks(records: DataFrame, parts: int, path: str) -> None:
    """Write `records` to `part=N` folders, splitting each partition into equal offset ranges."""
    bounds = records.groupBy(*PARTITION).agg(
        F.min("kafka_offset").alias("lowest"), F.max("kafka_offset").alias("highest")
    )
    bucket = width_bucket("kafka_offset", "lowest", "highest", parts)
    joined_df = records.join(materialize(bounds), list(PARTITION), "left")
    chunked_df = joined_df.select(
        *WIRE_COLUMNS, (least(bucket, lit(parts)) - 1).alias("part")
    )
    chunked_df.write.partitionBy("part").parquet(path)


def _partition_states(
    log_df: DataFrame, first_new_id: int, rejects: Sequence[Reject]
) -> DataFrame:
    partition_stats = log_df.groupBy(*PARTITION).agg(
        count("*").alias("stored_rows"),
        count_if(col("id") >= first_new_id).alias("new_rows"),
        count_if("is_tombstone").alias("tombstones"),
        (F.max("kafka_offset") + 1).alias("next_offset"),
    )
    schema = {
        "kafka_topic": "string",
        "kafka_partition": "int",
        "blocked_offset": "bigint",
    }
    blocked_df = create_literal_df(
        log_df.sparkSession, [reject[:3] for reject in rejects], schema
    )
    return partition_stats.join(blocked_df, list(PARTITION), "left")
