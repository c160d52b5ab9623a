from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import udf

from changeloom.entities import ORDERS, PRODUCTS
from changeloom.frames import build_range_predicate
from changeloom.operators.decode import decode_events
from changeloom.plans.intake import store_batch, append_encoded_records
from changeloom.schemas import IDENTITY, LOG_COLUMNS, WIRE_COLUMNS
from changeloom.session import run_together
from changeloom.sources.change_log import ChangeLog, ConcurrentAppend, OffsetSpan
from changeloom.sources.claims import CommitLog
from changeloom.sources.folders import OwnedFolder, Folder, materialize, scratch_scope
from changeloom.sources.tables import Table
from tests.builders import (
    arrow_table,
    collect_multiset,
    make_change,
    make_truncated_record,
    delivered,
    make_df,
    make_records_df,
    topic,
)

CHANGES = delivered(
    make_change(entity, "c", step) for step in range(3) for entity in (PRODUCTS, ORDERS)
)


@pytest.fixture
def log(spark, tmp_path):
    return ChangeLog(spark, str(tmp_path / "log"))


def totals(batch_result):
    metrics = ("delivered", "rejected", "inserted", "duplicates")
    (row,) = collect_multiset(
        batch_result.outcomes(), *(f"sum({metric})" for metric in metrics)
    )
    return row


def test_store_batch_deduplicates_records_and_preserves_payloads(spark, log):
    batch = [
        *(change.record() for change in CHANGES * 2),
        make_truncated_record(replace(CHANGES[0], offset=9)),
    ]
    assert totals(store_batch(make_df(spark, WIRE_COLUMNS, batch), log)) == (
        13,
        1,
        6,
        6,
    )
    assert log.read().dtypes == list(LOG_COLUMNS.items())
    assert collect_multiset(
        log.read(), *IDENTITY, "event_payload", "ingested_at IS NULL"
    ) == collect_multiset(
        (*change.identity.values(), change.value, False) for change in CHANGES
    )


def test_replay_completes_partial_batch_without_modifying_existing_rows(spark, log):
    store_batch(make_records_df(spark, CHANGES[1::3]), log)
    existing_rows = collect_multiset(log.read())
    modified_df = make_records_df(
        spark, [replace(change, lsn=999) for change in CHANGES]
    )
    assert totals(store_batch(modified_df, ChangeLog(spark, log.path))) == (6, 0, 4, 2)
    assert totals(store_batch(modified_df, ChangeLog(spark, log.path))) == (6, 0, 0, 6)
    assert existing_rows < collect_multiset(log.read())
    assert len(collect_multiset(log.read(), "id")) == log.read().count() == 6


def test_uncommitted_files_from_crashed_append_are_not_published(spark, log):
    uncommitted_dir = Path(log.path, "_drafts/draft-0")
    partition_dir = (
        uncommitted_dir
        / f"kafka_topic={topic(PRODUCTS)}/kafka_partition=0/offset_block=0"
    )
    partition_dir.mkdir(parents=True)
    rows = arrow_table(LOG_COLUMNS, [CHANGES[0].log_row()]).drop_columns("kafka_topic")
    pq.write_table(rows, partition_dir / "part-0.parquet")
    store_batch(make_records_df(spark, CHANGES), log)
    assert log.read().count() == len(CHANGES)


def test_next_writer_recovers_append_that_crashed_after_commit(spark, log, monkeypatch):
    def failing_merge(*_):
        raise RuntimeError("lost before the files were moved")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(OwnedFolder, "merge_into", failing_merge)
        store_batch(make_records_df(spark, CHANGES[:4]), log)
    reopened_log = ChangeLog(spark, log.path)
    assert totals(store_batch(make_records_df(spark, CHANGES), reopened_log)) == (
        6,
        0,
        2,
        4,
    )
    assert len(collect_multiset(log.read(), "id")) == log.read().count() == 6


def test_alternating_writers_assign_unique_ids(spark, log):
    other_log = ChangeLog(spark, log.path)
    for writer, change in zip([log, other_log, log], CHANGES):
        store_batch(make_records_df(spark, [change]), writer)
    assert collect_multiset(log.read(), "id") == collect_multiset([(1,), (2,), (3,)])


def test_conflicting_append_is_rejected_and_can_be_retried(
    spark, log, monkeypatch, caplog
):
    concurrent_batches = [CHANGES[:2], CHANGES[:1]]
    original_take = log._claims.take

    def commit_after_concurrent_write(*args):
        if concurrent_batches:
            store_batch(
                make_records_df(spark, concurrent_batches.pop()),
                ChangeLog(spark, log.path),
            )
        return original_take(*args)

    monkeypatch.setattr(log._claims, "take", commit_after_concurrent_write)
    with pytest.raises(ConcurrentAppend):
        log.append(
            decode_events(make_records_df(spark, CHANGES)),
            [OffsetSpan(topic(PRODUCTS), 0, 0, 9)],
        )
    assert log.read().count() == 1
    assert totals(store_batch(make_records_df(spark, CHANGES), log)) == (6, 0, 4, 2)
    assert "another writer" in caplog.text
    assert len(collect_multiset(log.read(), "id")) == log.read().count() == 6


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    def open_commit_log():
        return CommitLog(Folder(spark, str(tmp_path)))

    for version in range(1, 12):
        writers = (
            partial(open_commit_log().take, version, {"by": writer_id})
            for writer_id in range(6)
        )
        commit_results = run_together(spark, *writers)
        assert commit_results.count(True) == 1
        assert open_commit_log().latest() == (
            version,
            {"by": commit_results.index(True)},
        )


def test_invalid_encoded_record_fails_entire_append(spark, log):
    batch_df = make_df(
        spark, WIRE_COLUMNS, [CHANGES[0].record(), make_truncated_record(CHANGES[2])]
    )
    with pytest.raises(SparkRuntimeException, match="value_not_json"):
        append_encoded_records(batch_df, log)
    assert log.read().count() == 0


def test_append_succeeds_after_task_retries(spark, log):
    @udf("bigint")
    def fail_first_attempt(offset):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")
        return offset

    flaky_df = make_records_df(spark, CHANGES).withColumn(
        "kafka_offset", fail_first_attempt("kafka_offset")
    )
    store_batch(flaky_df, log)
    assert collect_multiset(log.read(), "kafka_offset") == collect_multiset(
        (change.offset,) for change in CHANGES
    )


def test_log_includes_archive_in_deduplication_reads_and_copies(spark, tmp_path):
    archive_path = tmp_path / "archive.parquet"
    pq.write_table(
        arrow_table(LOG_COLUMNS, [change.log_row() for change in CHANGES[2:]]),
        archive_path,
    )
    log = ChangeLog(spark, str(tmp_path / "log"), str(archive_path))
    assert totals(store_batch(make_records_df(spark, CHANGES), log)) == (6, 0, 2, 4)
    assert len(collect_multiset(log.read(), "id")) == 6
    assert collect_multiset(
        log.copy_to(str(tmp_path / "copy")).read()
    ) == collect_multiset(log.read())
    with pytest.raises(FileExistsError):
        log.copy_to(str(tmp_path / "copy"))


def test_offset_range_read_prunes_offset_blocks(spark, log):
    changes = [replace(CHANGES[0], offset=block << 20) for block in range(8)]
    store_batch(make_records_df(spark, changes), log)
    recent_df = log.appended([OffsetSpan(topic(PRODUCTS), 0, 7 << 20, 9 << 20)])
    assert recent_df.count() == len(recent_df.inputFiles()) == 1


def test_append_scans_only_files_that_may_contain_duplicates(
    spark, tmp_path, monkeypatch
):
    def make_block_change(partition, block, step=0):
        return replace(CHANGES[0], partition=partition, offset=(block << 20) + step)

    archive_path = tmp_path / "archive.parquet"
    pq.write_table(
        arrow_table(
            LOG_COLUMNS,
            [make_block_change(0, 0).log_row(), make_block_change(1, 0).log_row()],
        ),
        archive_path,
    )
    log = ChangeLog(spark, str(tmp_path / "log"), str(archive_path))
    scanned_files = []
    store_batch(
        make_records_df(
            spark,
            [
                make_block_change(0, 1),
                make_block_change(1, 1),
                make_block_change(1, 2),
                make_block_change(2, 1),
                make_block_change(2, 3),
            ],
        ),
        log,
    )
    monkeypatch.setattr(
        log, "_commit", lambda df, _: scanned_files.extend(df.inputFiles())
    )

    def get_scanned_paths(*batch):
        scanned_files.clear()
        store_batch(make_records_df(spark, batch), log)
        relative_paths = (file.partition(f"{tmp_path}/")[2] for file in scanned_files)
        return {path.partition("/part-")[0] for path in relative_paths if path}

    partition_prefix = f"log/kafka_topic={topic(PRODUCTS)}/kafka_partition="
    assert (
        get_scanned_paths(
            make_block_change(0, 1, step=1),
            make_block_change(1, 2, step=1),
            make_block_change(3, 1),
        )
        == set()
    )
    expected_paths = {
        f"{partition_prefix}0/offset_block=1",
        f"{partition_prefix}1/offset_block=2",
    }
    assert (
        get_scanned_paths(make_block_change(0, 1), make_block_change(1, 2))
        == expected_paths
    )
    assert get_scanned_paths(make_block_change(0, 0)) == {"archive.parquet"}


def test_range_predicate_limits_clause_count_and_covers_all_ranges(spark):
    predicate = build_range_predicate(
        ["id"], [[(start, start + 1)] for start in range(-500, 500, 5)]
    )
    assert predicate.count("OR") < 32
    assert (
        spark.range(-900, 900).filter(predicate).filter("pmod(id, 5) < 2").count()
        == 400
    )


def test_snapshots_before_and_after_append_stay_isolated_in_one_query(spark, log):
    count_dfs = []
    for batch in (CHANGES[:2], CHANGES[2:]):
        store_batch(make_records_df(spark, batch), log)
        count_dfs.append(log.read().groupBy().count())
    assert collect_multiset(count_dfs[0].union(count_dfs[1])) == collect_multiset(
        [(2,), (6,)]
    )


def make_key_value_df(spark, *rows):
    return make_df(spark, "key int, value string", rows)


def test_patch_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])
    original_df = table.patch(
        make_key_value_df(spark, (1, "a"), (1, "b"), (2, "a"), (None, "a"))
    )
    table.patch(make_key_value_df(spark, (1, "c"), (None, "c"), (3, "c")))
    table.patch(make_key_value_df(spark, (3, "d"), (3, "d")))
    expected = collect_multiset([(1, "c"), (2, "a"), (None, "c"), (3, "d"), (3, "d")])
    assert (
        collect_multiset(table.read())
        == collect_multiset(Table(spark, str(tmp_path), ["key"]).read())
        == expected
    )
    assert original_df.count() == 4


@pytest.mark.parametrize("size", [10, 50_000])
def test_deleted_keys_stay_deleted_after_compaction(spark, tmp_path, size):
    table = Table(spark, str(tmp_path), ["key"], ["key"], max_patches=2)
    table.replace(spark.range(size).selectExpr("int(id) AS key", "'old' AS value"))
    for key in range(4):
        table.patch(
            make_key_value_df(spark, (0, "new")),
            removed=make_key_value_df(spark, (key, None)),
        )
    lookup_keys_df = make_key_value_df(spark, *((key, None) for key in range(5)))
    assert collect_multiset(table.matching(lookup_keys_df)) == collect_multiset(
        [(0, "new"), (4, "old")]
    )
    assert table.read().count() == size - 3


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"], ["key"], bucket_bits=4)
    table.replace(
        make_key_value_df(spark, *((key, "old") for key in (None, *range(100))))
    )
    table.patch(make_key_value_df(spark, (99, "new"), (50, "new")))
    matched_df = table.matching(
        make_key_value_df(spark, (1, ""), (99, ""), (None, ""), (1000, ""))
    )
    assert collect_multiset(matched_df) == collect_multiset(
        [(1, "old"), (99, "new"), (None, "old")]
    )
    scanned_dirs = {Path(file).parent.name for file in matched_df.inputFiles()}
    assert scanned_dirs == {"bucket=-1", "bucket=0", "bucket=6", "0000000002-patch"}
    assert table.matching(make_key_value_df(spark)).count() == 0


@pytest.mark.parametrize(("size", "is_rewritten"), [(10, True), (50_000, False)])
def test_patches_are_compacted_when_limit_is_exceeded(
    spark, tmp_path, size, is_rewritten
):
    table = Table(spark, str(tmp_path), ["key"], max_patches=2)
    table.replace(
        spark.range(size, numPartitions=1).selectExpr(
            "int(id) AS key", "'old' AS value"
        )
    )
    for index in range(6):
        table.patch(make_key_value_df(spark, (index % 4, str(index))))
    patched_df = table.read().filter("value != 'old'")
    assert collect_multiset(patched_df) == collect_multiset(
        [(0, "4"), (1, "5"), (2, "2"), (3, "3")]
    )
    assert table.read().count() == size
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded()}
    assert len(active_dirs) <= 3
    assert active_dirs ^ superseded_dirs == {
        folder.name for folder in tmp_path.iterdir()
    }
    assert ("0000000001-full" in superseded_dirs) == is_rewritten


@pytest.mark.parametrize("write", [Table.patch, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, (1, "a")))
    with pytest.raises(SparkRuntimeException):
        write(
            table,
            make_key_value_df(spark, (1, "b")).filter("raise_error(value) IS NULL"),
        )
    assert collect_multiset(table.read()) == collect_multiset([(1, "a")])
    write(table, make_key_value_df(spark, (1, "c")))
    assert collect_multiset(table.read()) == collect_multiset([(1, "c")])


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    unscoped_file = write_scratch_file()
    with scratch_scope():
        scoped_files = run_together(spark, write_scratch_file, write_scratch_file)
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Folder.scratch(SimpleNamespace(conf={}, sparkContext=spark_context), "any")
