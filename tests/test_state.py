from dataclasses import replace

from changeloom.entities import ORDERS
from changeloom.operators.staging import extract_entity_events
from changeloom.operators.state import (
    apply_events,
    current_state,
    get_latest_state,
    filter_live_rows,
    state_as_of,
)
from changeloom.schemas import LOG_COLUMNS
from tests.builders import (
    Change,
    at,
    collect_multiset,
    make_change,
    delivered,
    make_df,
    make_log_df,
    generate_random_changes,
)


def order(op, step, key, status, **overrides):
    return replace(make_change(ORDERS, op, step, key, status=status), **overrides)


def test_current_state_keeps_latest_change_in_log_order(spark):
    changes = [
        order("u", 3, 1, "newest"),
        order("u", 2, 1, "late", time=at(99)),
        order("u", 1, 2, "no position", lsn=None),
        order("u", 9, 2, "placed"),
        order("u", 1, 3, "first copy"),
        order("u", 1, 3, "second copy"),
        order("u", 1, 4, "higher partition", offset=50, partition=2),
        order("u", 1, 4, "lower partition", offset=50, partition=1),
        order("c", 1, None, "older without key"),
        order("c", 2, None, "newer without key"),
    ]
    expected_statuses = [
        "newest",
        "no position",
        "second copy",
        "higher partition",
        "newer without key",
    ]
    state_df = current_state(make_log_df(spark, changes), ORDERS)
    assert collect_multiset(state_df, "order_id", "status") == collect_multiset(
        zip([1, 2, 3, 4, None], expected_statuses)
    )


def test_row_remains_soft_deleted_until_recreated(spark):
    changes = [
        order("d", 2, 1, "paid"),
        Change(ORDERS, 1, None),
        order("d", 2, 2, "paid"),
        order("c", 3, 2, "new"),
        order("c", 3, 3, None),
    ]
    state_df = current_state(make_log_df(spark, changes), ORDERS)
    expected = [(1, "paid", True), (2, "new", False), (3, None, False)]
    assert collect_multiset(
        state_df, "order_id", "status", "is_deleted"
    ) == collect_multiset(expected)
    assert collect_multiset(
        filter_live_rows(state_df, ORDERS), "id"
    ) == collect_multiset([(2,)])


def test_state_matches_across_full_and_incremental_computation(spark):
    changes = generate_random_changes(seed=2, count=300, entities=[ORDERS])
    log_df = make_log_df(spark, changes)
    expected = collect_multiset(current_state(log_df, ORDERS))
    assert (
        collect_multiset(
            get_latest_state(extract_entity_events(log_df, ORDERS), ORDERS)
        )
        == expected
    )
    partial_state_df = current_state(make_log_df(spark, changes[100:]), ORDERS)
    overlapping_events_df = extract_entity_events(
        make_log_df(spark, changes[:200]), ORDERS
    )
    assert (
        collect_multiset(apply_events(partial_state_df, overlapping_events_df, ORDERS))
        == expected
    )


def test_state_as_of_flags_late_arriving_changes(spark):
    ingestion_schedule = [
        (order("c", 1, 1, "new"), 1),
        (order("u", 2, 1, "paid"), 7),
        (order("u", 5, 1, "shipped"), 5),
        (order("c", 1, 2, "new"), 5),
        (order("c", 1, 3, "new"), 9),
        (order("u", 2, 3, "paid"), 2),
        (order("c", 6, 4, "new"), 6),
        (order("c", 1, None, "new"), 1),
    ]
    changes, ingestion_hours = zip(*ingestion_schedule)
    rows = [
        change.log_row() | {"ingested_at": at(hour)}
        for change, hour in zip(delivered(changes), ingestion_hours)
    ]
    snapshot_df = state_as_of(make_df(spark, LOG_COLUMNS, rows), ORDERS, at(5))
    assert collect_multiset(
        snapshot_df, "order_id", "status", "known.status AS known", "was_up_to_date"
    ) == collect_multiset(
        [(1, "paid", "new", False), (2, "new", None, False), (3, "paid", "paid", True)]
    )
