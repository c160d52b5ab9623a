"""Incremental merges must match a full rebuild regardless of batching, ordering or duplicates."""

import random
from dataclasses import replace

import pytest

from changeloom.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS, PRODUCTS
from changeloom.operators.history import dimension, versions
from changeloom.operators.staging import extract_entity_events
from changeloom.plans.merges import HistoryTable, PaymentFactTable, StateTables
from changeloom.plans.models import INCREMENTAL_INPUTS, TABLES, Build, IncrementalBuild
from tests.builders import (
    collect_multiset,
    make_change,
    delivered,
    make_log_df,
    generate_random_changes,
)


def merge_out_of_order(spark, table_factory, changes):
    """Initialize from the middle third, then merge the last third and the first plus duplicates."""
    third = len(changes) // 3
    table_factory().start(make_log_df(spark, changes[third : 2 * third]))
    for batch in (changes[2 * third :], changes[:third] + changes[::9]):
        table = table_factory()
        table.start(make_log_df(spark, []))
        table.merge(make_log_df(spark, batch))
    return table_factory()


def rebuilt(spark, tmp_path, changes):
    return Build(make_log_df(spark, changes), str(tmp_path / "rebuilt"))


def test_current_state_merge_matches_rebuild(spark, tmp_path):
    changes = generate_random_changes(seed=6, count=300)
    merged = merge_out_of_order(
        spark, lambda: StateTables(spark, str(tmp_path)), changes
    )
    expected = rebuilt(spark, tmp_path, changes)
    for entity in ENTITIES:
        assert collect_multiset(merged.tables[entity].read()) == collect_multiset(
            expected[entity.current]
        )


def test_history_merge_matches_rebuild(spark, tmp_path, either_plan):
    changes = generate_random_changes(seed=7, count=300, entities=[PRODUCTS, CUSTOMERS])
    merged = merge_out_of_order(
        spark, lambda: HistoryTable(spark, str(tmp_path), PRODUCTS), changes
    )
    assert collect_multiset(merged.read()) == collect_multiset(
        rebuilt(spark, tmp_path, changes)[PRODUCTS.dimension]
    )


def test_history_merge_handles_transactions_split_across_batches(spark, tmp_path):
    rng = random.Random(10)
    changes = generate_random_changes(seed=10, count=400, entities=[PRODUCTS])
    changes.sort(
        key=lambda change: (change.lsn or rng.randrange(400)) + rng.expovariate(1 / 15)
    )
    history = HistoryTable(spark, str(tmp_path), PRODUCTS)
    history.table.max_patches = 3
    history.start(make_log_df(spark, changes[:100]))
    for start in range(100, len(changes), 70):
        history.merge(make_log_df(spark, changes[start : start + 70]))
        cumulative_df = extract_entity_events(
            make_log_df(spark, changes[: start + 70]), PRODUCTS
        )
        assert collect_multiset(history.read()) == collect_multiset(
            dimension(cumulative_df, PRODUCTS)
        )


def test_interrupted_history_merge_completes_on_retry(spark, tmp_path):
    def fail_patch(rows, removed):
        raise RuntimeError("lost before the versions were written")

    first = make_change(PRODUCTS, "c", 1, price=1)
    created, corrected = delivered(
        [first, replace(make_change(PRODUCTS, "u", 2, price=2), tx=first.tx)]
    )
    failing_history, retry_history = (
        HistoryTable(spark, str(tmp_path), PRODUCTS) for _ in range(2)
    )
    failing_history.start(make_log_df(spark, [created]))
    failing_history.table.patch = fail_patch
    with pytest.raises(RuntimeError):
        failing_history.merge(make_log_df(spark, [corrected]))
    assert collect_multiset(retry_history.read(), "price") == collect_multiset([(1,)])
    retry_history.merge(make_log_df(spark, [corrected]))
    assert collect_multiset(retry_history.read(), "price") == collect_multiset([(2,)])


def read_latest_patch(spark, table):
    return spark.read.parquet(table.folder.numbered()[-1].path)


def test_in_order_change_writes_two_versions_and_prunes_other_buckets(spark, tmp_path):
    other_bucket_key = 1 << 20
    *initial_changes, latest = delivered(
        make_change(PRODUCTS, "u", step, key, price=step)
        for step in range(30)
        for key in (other_bucket_key, 1)
    )
    history = HistoryTable(spark, str(tmp_path), PRODUCTS)
    history.start(make_log_df(spark, initial_changes))
    other_bucket_files = list(tmp_path.glob("*/*/bucket=16/*.parquet"))
    for file in other_bucket_files:
        # Corrupt the file so that the test fails if the merge reads it.
        file.write_text("unreadable")
    history.merge(make_log_df(spark, [latest]))
    assert len(other_bucket_files) == 2
    patch_df = read_latest_patch(spark, history.table)
    assert collect_multiset(patch_df, "price", "is_current") == collect_multiset(
        [(28, False), (29, True)]
    )


def test_payment_fact_merge_matches_rebuild(spark, tmp_path):
    changes = generate_random_changes(
        seed=8, count=90, entities=[CUSTOMERS, ORDERS, PAYMENTS]
    )
    merged = merge_out_of_order(
        spark, lambda: PaymentFactTable(spark, str(tmp_path)), changes
    )
    assert collect_multiset(merged.read()) == collect_multiset(
        rebuilt(spark, tmp_path, changes)[PAYMENTS.fact]
    )


def test_only_affected_payments_are_rewritten(spark, tmp_path):
    changes = delivered(
        [
            *(make_change(CUSTOMERS, "c", 1, key) for key in (1, 2)),
            *(
                make_change(ORDERS, "c", 2, key, created=2, customer_id=key)
                for key in (1, 2)
            ),
            *(
                make_change(PAYMENTS, "c", 5, key, created=5, order_id=key)
                for key in (1, 2, 3)
            ),
            make_change(CUSTOMERS, "u", 3, key=1, first_name="Renamed before paying"),
            make_change(ORDERS, "c", 2, key=3, created=2, customer_id=2),
        ]
    )
    fact = PaymentFactTable(spark, str(tmp_path))
    fact.start(make_log_df(spark, changes[:-2]))
    fact.merge(make_log_df(spark, changes[-2:]))
    assert collect_multiset(fact.read()) == collect_multiset(
        rebuilt(spark, tmp_path, changes)[PAYMENTS.fact]
    )
    assert collect_multiset(
        read_latest_patch(spark, fact.table), "payment_id"
    ) == collect_multiset([(1,), (3,)])


def test_customer_change_rewrites_only_payments_in_its_validity_interval(
    spark, tmp_path, monkeypatch
):
    def fail_patch(_):
        raise RuntimeError("lost before the fact was written")

    *initial_changes, in_order_change, late_change = changes = delivered(
        [
            make_change(CUSTOMERS, "c", 1),
            make_change(CUSTOMERS, "u", 6, first_name="Second"),
            make_change(ORDERS, "c", 2, created=2),
            *(
                make_change(PAYMENTS, "c", hour, key=hour, created=hour)
                for hour in (3, 5, 7)
            ),
            make_change(CUSTOMERS, "u", 8, first_name="After all payments"),
            make_change(CUSTOMERS, "u", 4, first_name="Late"),
        ]
    )
    fact = PaymentFactTable(spark, str(tmp_path))
    fact.start(make_log_df(spark, initial_changes))
    fact.merge(make_log_df(spark, [in_order_change]))
    assert read_latest_patch(spark, fact.table).count() == 0
    with monkeypatch.context() as patcher, pytest.raises(RuntimeError):
        patcher.setattr(fact.table, "patch", fail_patch)
        fact.merge(make_log_df(spark, [late_change]))
    fact.merge(make_log_df(spark, [late_change]))
    assert collect_multiset(
        read_latest_patch(spark, fact.table), "payment_id"
    ) == collect_multiset([(5,)])
    assert collect_multiset(fact.read()) == collect_multiset(
        rebuilt(spark, tmp_path, changes)[PAYMENTS.fact]
    )


@pytest.mark.parametrize("split", [0, 120])
def test_incremental_build_matches_rebuild(spark, tmp_path, split):
    changes = generate_random_changes(seed=9, count=200)
    base_build = Build(
        make_log_df(spark, changes[:split]),
        str(tmp_path / "earlier"),
        to_store=INCREMENTAL_INPUTS,
    )
    incremental_build = IncrementalBuild(
        base_build, make_log_df(spark, changes[split:]), str(tmp_path / "later")
    )
    expected = rebuilt(spark, tmp_path, changes).relations(TABLES)
    for name, df in incremental_build.relations(TABLES).items():
        assert collect_multiset(df) == collect_multiset(expected[name]), name
