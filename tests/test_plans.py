"""Tests for the physical plan properties that the library relies on to scale."""

import re
from collections import Counter

import pytest

from changeloom.entities import ORDERS, PRODUCTS
from changeloom.frames import allow_skew_join_split, ensure_parallelism
from changeloom.operators.checked_staging import stage_all, unconvertible_values
from changeloom.operators.decode import find_invalid_records
from changeloom.operators.facts import fct_order_items
from changeloom.operators.history import dimension
from changeloom.operators.images import before_image_breaks
from changeloom.operators.staging import extract_entity_events, stage
from changeloom.operators.state import current_state
from changeloom.plans.audit_reports import source_audit_report
from changeloom.plans.models import MODELS, Build
from changeloom.plans.quality_report import aggregate_view_metrics
from changeloom.plans.warehouse import view_sizes
from changeloom.queries.monitoring import (
    offset_gaps,
    out_of_order_events,
    resent_changes,
)
from changeloom.queries.reports import monthly_payment_success
from changeloom.sources.dataset import Dataset
from tests.builders import collect_dicts


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.001")


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 9999,
            "spark.sql.debug.maxToStringFields": 999,
        }
    )

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    data, tmp_path, plan_of, either_plan
):
    relations = Build(data.log(), str(tmp_path), to_store=()).relations(MODELS)
    for df in [*relations.values(), source_audit_report(data.sources())]:
        assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(df))


def test_history_without_hot_keys_uses_one_shuffle(data, plan_of):
    assert (
        plan_of(dimension(extract_entity_events(data.log(), PRODUCTS), PRODUCTS)).count(
            "Exchange"
        )
        == 1
    )


def test_current_state_deduplicates_before_shuffle_and_parses_after(data, plan_of):
    post_shuffle, pre_shuffle = plan_of(current_state(data.log(), ORDERS)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle)
    assert "from_json" in post_shuffle
    assert "from_json" not in pre_shuffle


def test_filters_do_not_reparse_json(data, plan_of):
    filtered_df = current_state(data.log(), ORDERS).where(
        "total_amount > 0 AND customer_id = 1"
    )
    for df in (filtered_df, find_invalid_records(data.records())):
        assert not re.search("Filter .*from_json", plan_of(df))


def test_topic_filter_is_pushed_down_and_unused_payload_is_pruned(spark, data, plan_of):
    keys_only_plan = plan_of(stage(data.log(), ORDERS).select("order_id", "op"))
    assert "EqualTo(kafka_topic,shop.public.orders)" in keys_only_plan
    assert "event_payload" not in keys_only_plan
    for query in (offset_gaps, out_of_order_events, resent_changes):
        assert "event_payload" not in plan_of(query(spark, data.path))


def test_multi_topic_operators_scan_log_once(data, plan_of):
    for operator in (stage_all, unconvertible_values, before_image_breaks):
        assert plan_of(operator(data.log())).count("FileScan") == 1


def test_view_metrics_and_sizes_each_use_one_scan_without_payloads(data, plan_of):
    for plan in (
        plan_of(aggregate_view_metrics(data.log())),
        plan_of(view_sizes(data.log())),
    ):
        assert plan.count("FileScan") == 1
        assert "event_payload" not in plan


def test_audit_report_scans_items_and_payments_once(data, plan_of):
    plan = plan_of(source_audit_report(data.sources()))
    assert (
        plan.count("src_order_items.parquet") == plan.count("src_payments.parquet") == 1
    )


def test_payment_success_uses_only_payments_and_date_dimension(spark, data, plan_of):
    plan = plan_of(monthly_payment_success(spark, data.path))
    assert plan.count("FileScan") == plan.count("Join") == 1
    assert "shop.public.payments" in plan


def test_ensure_parallelism_repartitions_only_when_cores_would_be_idle(spark, plan_of):
    def is_repartitioned(size_bytes):
        return "Exchange" in plan_of(ensure_parallelism(spark.range(size_bytes // 8)))

    has_spare_cores = spark.sparkContext.defaultParallelism > 1
    assert [is_repartitioned(1 << bits) for bits in (10, 21, 40)] == [
        False,
        has_spare_cores,
        False,
    ]


def test_skewed_join_with_aggregate_splits_hot_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 9 = 0, id, 1) AS key", "id"
    )
    joined_df = skewed_df.join(
        allow_skew_join_split(skewed_df.groupBy("key").count()), "key", "left"
    )
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


def test_order_item_fact_splits_skewed_product_with_short_history(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    ids_df = spark.range(100_000, numPartitions=8)
    items = ids_df.selectExpr(
        "id AS order_item_id",
        "id AS order_id",
        "IF(id % 3 = 0, id, 1) AS product_id",
        "1 AS quantity",
        "1.0 AS unit_price",
        "false AS is_deleted",
    )
    key_columns = ("order_id", "customer_sk", "customer_id", "order_date_sk")
    orders = ids_df.selectExpr(
        *(f"id AS {name}" for name in key_columns), "now() AS order_created_at"
    )
    products = ids_df.selectExpr(
        "id AS product_id",
        "id AS product_sk",
        "timestamp_seconds(0) AS valid_from",
        "timestamp(NULL) AS valid_to",
    )
    facts = fct_order_items(items, orders, products).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows_per_task = Counter(
        row["task"] for row in collect_dicts(facts) if row["product_sk"] == 1
    )
    assert rows_per_task.total() == 66_666
    assert max(rows_per_task.values()) < 20_000
