import shutil

import pytest

from changeloom import jobs
from changeloom.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from changeloom.operators import checked_staging
from changeloom.operators.staging import stage
from changeloom.plans.catalog import qualified_name, describe_registered_relations
from changeloom.plans.intake import store_batch
from changeloom.plans.models import Build
from changeloom.plans.warehouse import (
    TEST_RESULTS,
    UNCONVERTIBLE_VALUES,
    Verdict,
    Warehouse,
)
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.records import stream_files
from changeloom.streaming.ingest import Ingestion
from tests.builders import (
    Change,
    collect_multiset,
    make_change,
    write_inbox_file,
    delivered,
    make_log_df,
    make_records_df,
)

ORDER_DETAILS_SQL = """
    SELECT o.status, buyer.first_name AS ordered_as, i.line_amount, listed.price,
           p.status AS payment, payer.first_name AS paid_as, p.successful_amount, p.is_deleted
    FROM marts_fct_orders AS o
    JOIN marts_dim_customers AS buyer ON buyer.customer_sk = o.customer_sk
    JOIN marts_fct_order_items AS i ON i.order_id = o.order_id
    JOIN marts_dim_products AS listed ON listed.product_sk = i.product_sk
    LEFT JOIN marts_fct_payments AS p ON p.order_id = o.order_id
    LEFT JOIN marts_dim_customers AS payer ON payer.customer_sk = p.customer_sk
"""

# One order's lifecycle: each batch of changes and the expected `ORDER_DETAILS_SQL` row after it.
DELIVERIES = [
    (
        [
            make_change(CUSTOMERS, "c", 1, created=1),
            make_change(PRODUCTS, "c", 2, created=2),
            make_change(ORDERS, "c", 3, created=3),
            make_change(ORDER_ITEMS, "c", 4),
        ],
        ("new", "Alice", 200, 100, None, None, None, None),
    ),
    (
        [
            make_change(CUSTOMERS, "u", 5, created=1, first_name="Alicia"),
            make_change(PRODUCTS, "u", 6, created=2, price="120.00"),
            make_change(PAYMENTS, "c", 7, created=7),
        ],
        ("new", "Alice", 200, 100, "pending", "Alicia", 0, False),
    ),
    (
        [
            make_change(ORDERS, "u", 8, created=3, status="paid"),
            make_change(PAYMENTS, "u", 9, created=7, status="successful"),
        ],
        ("paid", "Alice", 200, 100, "successful", "Alicia", 200, False),
    ),
    (
        [
            make_change(PAYMENTS, "d", 10, created=7, status="successful"),
            Change(PAYMENTS, 1, None),
        ],
        ("paid", "Alice", 200, 100, "successful", "Alicia", 200, True),
    ),
]


@pytest.fixture
def log(spark, tmp_path):
    return ChangeLog(spark, str(tmp_path / "log"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_order_lifecycle_from_ingestion_to_marts(spark, tmp_path, log, warehouse):
    inbox_dir = tmp_path / "inbox"
    for batch_index, (changes, expected_row) in enumerate(DELIVERIES):
        write_inbox_file(inbox_dir, delivered(changes, first_offset=10 * batch_index))
        ingestion = Ingestion(
            stream_files(spark, str(inbox_dir)), log, str(tmp_path / "progress")
        )
        assert jobs.refresh(ingestion, warehouse) == ([], Verdict(0, 0))
        warehouse.published().open()
        assert collect_multiset(spark.sql(ORDER_DETAILS_SQL)) == collect_multiset(
            [expected_row]
        )

    summary = collect_multiset(warehouse.published().summary())
    assert len(summary) == 21
    assert summary >= collect_multiset(
        [
            ("staged_payments", "stg", "view", 4, None, 6, 0),
            ("payment_events", "int", "view", 3, 1, 6, 0),
            ("dim_customers", "marts", "table", 2, 0, 10, 0),
        ]
    )
    assert len(warehouse.superseded()) == 3


def test_build_failing_quality_checks_is_published_with_failure_details(
    spark, log, warehouse
):
    store_batch(
        make_records_df(spark, [make_change(ORDERS, "c", 1, total_amount="NAN")]), log
    )
    build_result = warehouse.rebuild(log)
    release = warehouse.published()
    assert (
        build_result
        == release.verdict
        == Verdict(failed_tests=1, unconvertible_values=1)
    )
    assert not build_result.passed
    failures_df = release.table(TEST_RESULTS).filter("NOT passed")
    assert collect_multiset(failures_df) == collect_multiset(
        [("fct_orders", "not_null", "customer_sk", 1, False)]
    )
    unconvertible_df = release.table(UNCONVERTIBLE_VALUES)
    assert collect_multiset(
        unconvertible_df, "field_name", "raw_value"
    ) == collect_multiset([("total_amount", "NAN")])


def test_failed_step_runs_once_and_propagates_error_to_dependents(spark, tmp_path):
    attempts = []

    class FailingBuild(Build):
        def events(self, entity):
            attempts.append(entity)
            raise OSError("the log is unreadable")

    build = FailingBuild(make_log_df(spark, []), str(tmp_path), to_store=())
    with pytest.raises(OSError, match="unreadable"):
        build.each(ORDERS.fact, PAYMENTS.fact)
    assert attempts == [CUSTOMERS]


def test_unpublished_build_is_not_visible_to_readers(spark, log, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.published()
    insert, update = delivered(
        [make_change(ORDERS, "c", 1), make_change(ORDERS, "u", 2, status="paid")]
    )
    store_batch(make_records_df(spark, [insert]), log)
    warehouse.publish(Build(log.read(), warehouse.new_build_path()), log)

    store_batch(make_records_df(spark, [update]), log)
    unpublished_build = Build(log.read(), warehouse.new_build_path())
    assert collect_multiset(
        unpublished_build[ORDERS.fact], "status"
    ) == collect_multiset([("paid",)])
    assert collect_multiset(
        warehouse.published().table(ORDERS.fact), "status"
    ) == collect_multiset([("new",)])


def test_catalog_exposes_latest_published_build_to_other_sessions(
    spark, tmp_path, log, monkeypatch
):
    def collect_statuses():
        session = spark.newSession()
        table_names = ("marts.fct_orders", "int.order_events")
        return [
            sorted(row.status for row in session.table(name).collect())
            for name in table_names
        ]

    def failing_publish(*_):
        raise RuntimeError("lost before publishing")

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), in_catalog=True)
    warehouse.rebuild(log)
    assert collect_multiset(
        describe_registered_relations(spark).filter("row_count > 0"), "qualified_name"
    ) == collect_multiset([("marts.dim_date",)])
    changes = [make_change(ORDERS, "c", 1), make_change(ORDERS, "u", 2, status="paid")]
    store_batch(make_records_df(spark, changes), log)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(warehouse, "publish", failing_publish)
        warehouse.rebuild(log)
    assert collect_statuses() == [[], []]
    warehouse.rebuild(log)
    assert collect_statuses() == [["paid"], ["new", "paid"]]
    for name, df in warehouse.published().open().items():
        assert spark.table(qualified_name(name)).dtypes == df.dtypes


def test_catalog_rebuild_parses_only_new_records(spark, tmp_path, log, monkeypatch):
    parsed_row_counts = []
    original_stage_all = checked_staging.stage_all

    def stage_all_spy(df, **options):
        parsed_row_counts.append(df.count())
        return original_stage_all(df, **options)

    monkeypatch.setattr(checked_staging, "stage_all", stage_all_spy)
    *initial_changes, late_change = delivered(
        [
            make_change(ORDERS, "c", 1, total_amount="NAN"),
            make_change(ORDERS, "u", 3, status="shipped"),
            make_change(ORDERS, "u", 2, status="paid"),
        ]
    )
    for changes in (initial_changes, [late_change]):
        store_batch(make_records_df(spark, changes), log)
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), in_catalog=True)
        assert warehouse.rebuild(log) == Verdict(failed_tests=1, unconvertible_values=1)
    assert parsed_row_counts == [2, 1]

    (superseded_dir,) = warehouse.superseded()
    shutil.rmtree(superseded_dir)
    session = spark.newSession()
    assert collect_multiset(session.table("stg.staged_orders")) == collect_multiset(
        stage(log.read(), ORDERS)
    )
    assert collect_multiset(
        session.table("marts.fct_orders"), "status"
    ) == collect_multiset([("shipped",)])
