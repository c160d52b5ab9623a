import os
import signal
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from changeloom import cli
from changeloom.entities import ORDERS, PRODUCTS, TEXT
from changeloom.plans.merges import HistoryTable
from changeloom.schemas import dimension_columns, edit_columns, source_columns
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.tables import Table
from changeloom.streaming.hourly import HourlyChangeCounts
from tests.builders import (
    arrow_table,
    at,
    collect_multiset,
    make_change,
    make_truncated_record,
    write_inbox_file,
    delivered,
)
from tests.test_audits import VALID_TABLES

CREATED, REPRICED = delivered(
    [make_change(PRODUCTS, "c", 1), make_change(PRODUCTS, "u", 2, price="1.00")]
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that passes each name in `path_options` as `--<name>=<tmp_path>/<name>`."""

    def run_command(command, path_options, *args):
        options = [f"--{name}={tmp_path / name}" for name in path_options.split()]
        return cli.main([command, *options, *args])

    return run_command


@pytest.fixture
def sound_shop(spark, tmp_path):
    (tmp_path / "data").mkdir()
    for entity, rows in VALID_TABLES.items():
        text_defaults = {
            name: "some text"
            for name, data_type in entity.columns.items()
            if data_type == TEXT
        }
        table = arrow_table(
            source_columns(entity), [text_defaults | row for row in rows]
        )
        pq.write_table(table, tmp_path / "data" / f"{entity.source}.parquet")


def test_ingest_fails_on_stopped_partition(spark, tmp_path, run, capsys):
    maintain_option = f"--maintain=dim_products={tmp_path / 'tables'}"
    write_inbox_file(tmp_path / "records", [CREATED])
    assert run("ingest", "records log progress", maintain_option) == 0
    write_inbox_file(tmp_path / "records", [make_truncated_record(REPRICED)])
    assert run("ingest", "records log progress", maintain_option) == 1
    assert "partition 0 is stopped at 1: value_not_json" in capsys.readouterr().out
    assert HistoryTable(spark, str(tmp_path / "tables"), PRODUCTS).read().count() == 1


def test_ingest_shuts_down_gracefully_on_sigterm(spark, tmp_path, run, monkeypatch):
    monkeypatch.setattr(
        cli, "log_outcomes", lambda _: os.kill(os.getpid(), signal.SIGTERM)
    )
    write_inbox_file(tmp_path / "records", [CREATED, make_truncated_record(REPRICED)])
    assert run("ingest", "records log progress quarantine", "--interval=1 second") == 0
    assert (tmp_path / "progress/stream/commits/0").exists()
    assert ChangeLog(spark, str(tmp_path / "log")).read().count() == 1


def test_bootstrap_is_idempotent_and_builds_queryable_warehouse(
    spark, tmp_path, run, sound_shop
):
    snapshot_options = ["--lsn=1000", "--tx-id=1", "--taken-at=2025-02-01T00:00:00Z"]
    for _ in range(2):
        assert run("bootstrap", "data log warehouse", *snapshot_options) == 0
    assert ChangeLog(spark, str(tmp_path / "log")).read().count() == 6
    assert (
        run("sql", "warehouse output", "SELECT line_amount FROM marts_fct_order_items")
        == 0
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "output"))
    ) == collect_multiset([(10,)])
    assert run("build", "log warehouse", "--first-day=2030-01-01") == 1


def test_refresh_and_check_fail_on_data_quality_violation(spark, tmp_path, run):
    write_inbox_file(tmp_path / "records", delivered([make_change(ORDERS, "c", 1)]))
    assert run("refresh", "records log progress warehouse") == 1
    assert run("check", "warehouse output") == 1
    report = spark.read.parquet(str(tmp_path / "output"))
    assert collect_multiset(report, "passed") == {(True,): 117, (False,): 1}


def test_checks_read_stored_data_without_rebuilding(spark, tmp_path, run):
    def run_and_read(exit_code, command, path_options, *args):
        output = tmp_path / f"output-{len(list(tmp_path.iterdir()))}"
        assert run(command, path_options, f"--output={output}", *args) == exit_code
        return spark.read.parquet(str(output))

    write_inbox_file(tmp_path / "records", [CREATED, replace(REPRICED, offset=5)])
    assert run("refresh", "records log progress warehouse") == 0
    invalid_row = {
        "product_sk": "x",
        "product_id": 9,
        "valid_from": at(1),
        "is_current": False,
    }
    (table_dir,) = tmp_path.glob("warehouse/*/marts/dim_products")
    pq.write_table(
        arrow_table(dimension_columns(PRODUCTS), [invalid_row]),
        table_dir / "planted.parquet",
    )

    assert collect_multiset(
        run_and_read(1, "list-offenders", "warehouse")
    ) == collect_multiset(
        [
            ("dim_products", "current_flag", "product_id", 9, None, at(1)),
            ("dim_products", "one_current", "product_id", 9, None, None),
        ]
    )
    assert (
        run_and_read(
            0, "list-offenders", "warehouse", "--test=dim_products.unique"
        ).count()
        == 0
    )
    assert collect_multiset(
        run_and_read(0, "query", "warehouse", "check_current_flag"), "entity_id"
    ) == collect_multiset([(9,)])
    assert run_and_read(0, "query", "log", "offset_gaps").count() == 1


def test_backfill_reconciles_warehouse_with_source(spark, tmp_path, run, sound_shop):
    write_inbox_file(
        tmp_path / "records",
        delivered(make_change(PRODUCTS, "c", key, key) for key in (1, 2)),
    )
    assert run("ingest", "records log progress", "--in-order") == 0
    assert (
        run("backfill", "data log warehouse output", "--taken-at=2025-02-01T00:00:00Z")
        == 0
    )
    outcomes = spark.read.parquet(str(tmp_path / "output"))
    assert collect_multiset(outcomes, "op") == {("c",): 5, ("u",): 1, ("d",): 1}
    assert collect_multiset(outcomes.filter("op != 'c'")) == collect_multiset(
        [
            ("products", 1, "different", "u", False, 21, 5, True),
            ("products", 2, "missing_in_source", "d", True, 21, 100, True),
        ]
    )


def test_audit_fails_on_violation(run, sound_shop):
    assert run("audit", "data", "--expect=src_payments=2") == 0
    assert run("audit", "data", "--expect=src_payments=3") == 1


def test_audit_fails_on_duplicate_id(tmp_path, run, sound_shop, capsys):
    export_path = tmp_path / "data" / "src_products.parquet"
    pq.write_table(pq.read_table(export_path).take([0, 0]), export_path)
    assert run("audit", "data", "--expect=src_payments=2") == 1
    assert "source products: 1 violate unique(id)" in capsys.readouterr().out


def test_replay_copy_log_and_count_hourly(spark, tmp_path, run):
    write_inbox_file(tmp_path / "records", [CREATED, REPRICED])
    assert run("replay", "records log") == 0
    assert run("copy-log", "log target") == 0
    assert ChangeLog(spark, str(tmp_path / "target")).read().count() == 2
    assert run("count-hourly", "records counts progress") == 0
    counts = HourlyChangeCounts(spark, str(tmp_path / "counts")).read()
    assert collect_multiset(counts, "creates", "updates") == collect_multiset(
        [(1, 0), (0, 1)]
    )


def test_build_table_overwrites_table_with_published_edits(spark, tmp_path, run):
    (tmp_path / "data").mkdir()
    for i, name in enumerate(["Lamp", "Desk lamp"]):
        edit = (i, 7, "u", None, {"name": name}, i, i, at(i))
        edits = arrow_table(edit_columns(PRODUCTS), [edit])
        pq.write_table(edits, tmp_path / "data" / "product_edits.parquet")
        assert run("publish-edits", "data outbox") == 0
        assert run("ingest", "log progress", f"--records={tmp_path / 'outbox'}") == 0
        assert run("build-table", "log table", "current_products") == 0
        assert collect_multiset(
            Table(spark, str(tmp_path / "table")).read(), "name"
        ) == collect_multiset([(name,)])


def test_queries_are_run_by_name(run, sound_shop, capsys):
    assert run("query", "data", "audit_row_counts") == 0
    assert "src_orders" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", "data", "no_such_query")
