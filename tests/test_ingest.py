from collections import Counter
from dataclasses import replace
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, udf, when

from changeloom.entities import ENTITIES, PRODUCTS
from changeloom.operators.decode import inspect_records
from changeloom.plans import intake
from changeloom.plans.intake import store_batch
from changeloom.plans.merges import StateTable, Upkeep
from changeloom.plans.rejects import Quarantine, Reject
from changeloom.schemas import WIRE_COLUMNS
from changeloom.settings import BATCH_BYTES_PER_CORE
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.folders import Folder
from changeloom.sources.records import broker_options, from_broker_columns, stream_files
from changeloom.streaming import drills
from changeloom.streaming.hourly import HourlyChangeCounts
from changeloom.streaming.ingest import Ingestion
from tests.builders import (
    at,
    collect_multiset,
    make_change,
    make_truncated_record,
    write_inbox_file,
    make_df,
    make_records_df,
    topic,
    generate_random_changes,
)


def placed(partition, offset):
    return replace(
        make_change(PRODUCTS, "u", offset, price=offset),
        partition=partition,
        offset=offset,
    )


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def restart(spark, tmp_path, inbox):
    """Return a factory that creates an Ingestion with no in-memory state from previous runs."""

    def make_ingestion(checkpoint_name="progress", **options):
        records = stream_files(spark, str(inbox), files_per_batch=1)
        log = ChangeLog(spark, str(tmp_path / "log"))
        return Ingestion(records, log, str(tmp_path / checkpoint_name), **options)

    return make_ingestion


def stored(ingestion):
    return sorted(
        collect_multiset(
            ingestion.log.read(), "kafka_partition", "kafka_offset"
        ).elements()
    )


def crash(_):
    raise RuntimeError("lost after storing")


def test_partition_stays_stopped_at_first_invalid_record(inbox, restart):
    missing_offset = make_truncated_record(placed(1, 0)) | {"kafka_offset": None}
    unknown_topic = placed(1, 7).record() | {"kafka_topic": "shop_test.public.products"}
    malformed = [
        make_truncated_record(placed(0, 3)),
        make_truncated_record(placed(0, 1)),
    ]
    write_inbox_file(
        inbox,
        [
            placed(0, 2),
            *malformed,
            placed(0, 0),
            placed(1, 5),
            missing_offset,
            unknown_topic,
        ],
    )
    restart().drain()
    write_inbox_file(
        inbox, [placed(0, 4), make_truncated_record(placed(0, 5)), placed(1, 6)]
    )
    outcomes = []
    resumed = restart(
        followers=[lambda result: outcomes.extend(collect_multiset(result.outcomes()))]
    )
    resumed.drain()
    assert stored(resumed) == [(0, 0), (1, 5), (1, 6)]
    assert resumed.stops == [Reject(topic(PRODUCTS), 0, 1, "value_not_json")]
    assert sorted(row[1:] for row in outcomes) == [
        (0, 2, 1, 1, 0, 0),
        (1, 1, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize(("bytes_per_core", "batches"), [(1, 2), (1 << 20, 1)])
def test_stored_records_are_independent_of_batch_size_and_file_order(
    spark, tmp_path, inbox, configure, bytes_per_core, batches
):
    configure({BATCH_BYTES_PER_CORE.name: bytes_per_core})
    write_inbox_file(
        inbox, [placed(0, 0), placed(0, 5), make_truncated_record(placed(1, 2))]
    )
    write_inbox_file(
        inbox, [make_truncated_record(placed(0, 2)), placed(1, 0), placed(1, 5)]
    )
    log = ChangeLog(spark, str(tmp_path / "log"))
    ingestion = Ingestion(
        stream_files(spark, str(inbox)), log, str(tmp_path / "progress")
    )
    assert ingestion.drain().saved_batches == batches
    assert stored(ingestion) == [(0, 0), (1, 0)]


def test_prescanned_records_are_not_reparsed_on_write(
    spark, inbox, restart, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    counting_filter = udf(lambda _: parse_count.add(1) is None, "boolean")(
        "record_value"
    )
    monkeypatch.setattr(
        intake, "inspect_records", lambda df: inspect_records(df[counting_filter])
    )
    write_inbox_file(inbox, [placed(0, 0), placed(0, 2)])
    write_inbox_file(inbox, [make_truncated_record(placed(0, 1)), placed(1, 0)])
    ingestion = restart()
    ingestion.drain()
    assert (stored(ingestion), parse_count.value) == ([(0, 0), (1, 0)], 4)


def test_prescanned_batch_is_not_reused_for_a_different_batch(inbox, restart):
    write_inbox_file(inbox, [placed(0, 0)])
    write_inbox_file(inbox, [placed(0, 1)])
    with pytest.raises(StreamingQueryException):
        restart(followers=[crash]).drain()
    write_inbox_file(inbox, [placed(0, 2)])
    write_inbox_file(inbox, [placed(0, 3)])
    resumed = restart()
    resumed.drain()
    assert stored(resumed) == [(0, 0), (0, 1), (0, 2), (0, 3)]


def test_stop_offset_below_stored_offsets_is_logged(inbox, restart, caplog):
    write_inbox_file(
        inbox, [placed(0, 5), placed(1, 0), make_truncated_record(placed(1, 1))]
    )
    restart().drain()
    assert "already holds" not in caplog.text
    write_inbox_file(inbox, [make_truncated_record(placed(0, 2))])
    restart().drain()
    assert "partition 0 already holds rows from its stop at 2 on" in caplog.text


def test_replay_with_quarantine_unblocks_stopped_partition(
    spark, tmp_path, inbox, restart
):
    write_inbox_file(
        inbox, [placed(0, 0), make_truncated_record(placed(0, 1)), placed(0, 2)]
    )
    restart().drain()
    replayed = restart(
        "rewound", policy=Quarantine(spark, str(tmp_path / "quarantine"))
    )
    replayed.drain()
    assert (stored(replayed), replayed.stops) == ([(0, 0), (0, 2)], [])


def test_failed_batch_is_not_checkpointed_and_retry_is_idempotent(
    spark, tmp_path, inbox, restart
):
    def make_quarantine():
        return Quarantine(spark, str(tmp_path / "quarantine"))

    malformed = make_truncated_record(placed(0, 1))
    missing_topic = placed(0, 2).record() | {"kafka_topic": None}
    write_inbox_file(inbox, [placed(0, 0), malformed, malformed, missing_topic])
    failed_job = restart(policy=make_quarantine(), followers=[crash]).start()
    with pytest.raises(StreamingQueryException):
        failed_job.wait()
    assert failed_job.saved_batches == 0

    write_inbox_file(inbox, [placed(0, 0), malformed, missing_topic, placed(0, 3)])
    batch_results = []
    resumed = restart(policy=make_quarantine(), followers=[batch_results.append])
    assert resumed.drain().saved_batches == 2
    assert stored(resumed) == [(0, 0), (0, 3)]
    assert [result.events().count() for result in batch_results] == [1, 2]
    assert collect_multiset(
        make_quarantine().read(), "reason", "record_value"
    ) == collect_multiset(
        [
            ("value_not_json", malformed["record_value"]),
            ("no_topic", missing_topic["record_value"]),
        ]
    )


def test_stop_request_lets_in_flight_batch_finish(inbox, restart):
    batch_started, resume_batch = Event(), Event()

    def pause(_):
        batch_started.set()
        resume_batch.wait(60)

    write_inbox_file(inbox, [placed(0, 0)])
    ingestion = restart(followers=[pause])
    job = ingestion.start("0 seconds")
    assert batch_started.wait(60)
    write_inbox_file(inbox, [placed(0, 1)])
    job.request_stop()
    resume_batch.set()
    job.wait()
    assert (job.saved_batches, stored(ingestion)) == (1, [(0, 0)])
    assert restart().drain().saved_batches == 2
    assert stored(ingestion) == [(0, 0), (0, 1)]


def test_maintained_table_backfills_missed_runs(spark, tmp_path, inbox, restart):
    state = StateTable(spark, str(tmp_path), PRODUCTS)

    def make_maintainer():
        return Upkeep(state, Folder(spark, str(tmp_path / "bookmarks")))

    for key in range(3):
        write_inbox_file(inbox, [replace(placed(0, key), key=key)])
        (restart() if key == 1 else restart().maintain(make_maintainer())).drain()
    assert collect_multiset(state.read(), "product_id") == collect_multiset(
        [(0,), (1,), (2,)]
    )

    entries_before = state.table.folder.names()
    restart().maintain(make_maintainer())
    assert state.table.folder.names() == entries_before


def test_maintained_table_includes_rows_from_another_writer(
    spark, tmp_path, inbox, restart
):
    state = StateTable(spark, str(tmp_path), PRODUCTS)
    write_inbox_file(inbox, [placed(0, 0)])
    ingestion = restart().maintain(
        Upkeep(state, Folder(spark, str(tmp_path / "bookmarks")))
    )
    other_writer = ChangeLog(spark, ingestion.log.path)
    store_batch(make_records_df(spark, [replace(placed(1, 0), key=2)]), other_writer)
    ingestion.drain()
    assert collect_multiset(state.read(), "product_id") == collect_multiset(
        [(1,), (2,)]
    )


def test_replay_drill_detects_single_changed_column(spark, tmp_path, inbox):
    class MutatingLog(ChangeLog):
        appends = 0

        def append(self, events, spans):
            self.appends += 1
            return super().append(events, spans)

        def read(self):
            is_altered = expr(f"kafka_offset = 1 AND {self.appends} > 1")
            return super().read().withColumn("source_db", when(is_altered, "altered"))

    write_inbox_file(inbox, [placed(0, 0), placed(0, 1)])
    log = MutatingLog(spark, str(tmp_path / "log"))
    report = drills.replay_drill(stream_files(spark, str(inbox)), log)
    assert collect_multiset(
        report.filter("rows_lost + rows_gained > 0")
    ) == collect_multiset([("raw_log", 2, 2, 1, 1, 2)])


def test_replay_drill_detects_extra_log_rows(spark, tmp_path, inbox):
    class ExtraRowLog(ChangeLog):
        def append(self, events, spans):
            new_ids = super().append(events, spans)
            offset = 100 + self.read().count()
            store_batch(
                make_records_df(spark, [placed(0, offset)]), ChangeLog(spark, self.path)
            )
            return new_ids

    write_inbox_file(inbox, [placed(0, 0), placed(0, 0), placed(0, 1)])
    log = ExtraRowLog(spark, str(tmp_path / "log"))
    assert collect_multiset(
        drills.replay_drill(stream_files(spark, str(inbox)), log)
    ) == collect_multiset(
        [
            ("raw_log", 3, 4, 0, 1, 2),
            ("dim_customers", 0, 0, 0, 0, 2),
            ("dim_products", 3, 4, 1, 2, 2),
        ]
    )


def test_hourly_counts_handle_redelivery_late_data_and_replay(spark, tmp_path, inbox):
    changes = generate_random_changes(seed=5, count=300, entities=[PRODUCTS])
    for batch in (
        changes[150:],
        changes[:200] * 2,
        [make_truncated_record(placed(0, 999)), *changes[::7]],
    ):
        write_inbox_file(inbox, batch)
    for checkpoint_name in ("progress", "rewound"):
        counts = HourlyChangeCounts(spark, str(tmp_path / "counts"))
        counts.follow(
            stream_files(spark, str(inbox), 2), str(tmp_path / checkpoint_name)
        ).wait()
    expected_counts = Counter(
        (change.time, change.op) for change in changes if change.op
    )
    assert collect_multiset(counts.read()) == collect_multiset(
        (topic(PRODUCTS), hour, *(expected_counts[hour, op] for op in "rcud"))
        for hour in {hour for hour, _ in expected_counts}
    )


def test_kafka_source_starts_at_earliest_offsets_and_maps_to_wire_schema(spark):
    options = broker_options(spark, "broker.example:9092", records_per_batch=10)
    assert options["subscribe"].split(",") == [topic(entity) for entity in ENTITIES]
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "10",
    )
    assert (
        int(broker_options(spark, "broker.example:9092", None)["maxOffsetsPerTrigger"])
        > 0
    )
    position_fields = "topic string, partition int, offset bigint"
    schema = f"key binary, value binary, {position_fields}, timestamp timestamp"
    records = from_broker_columns(
        make_df(spark, schema, [(b"k", None, "a", 1, 2, at(3))])
    )
    assert records.dtypes == list(WIRE_COLUMNS.items())
    assert collect_multiset(records) == collect_multiset(
        [("a", 1, 2, b"k", None, at(3))]
    )
