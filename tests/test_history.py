import hashlib
from dataclasses import replace
from itertools import zip_longest

import pytest

from changeloom.entities import PRODUCTS
from changeloom.operators.history import (
    dimension,
    classify_version_events,
    versions,
    compare_versions_to_current,
)
from changeloom.operators.staging import extract_entity_events
from tests.builders import (
    at,
    collect_multiset,
    make_change,
    collect_dicts,
    make_log_df,
    generate_random_changes,
)

# Each scenario pairs one product's changes, as (op, LSN, transaction ID, hour, price) in arrival
# order, with its expected versions, as (LSN, price, is_deleted, start hour, end hour).
# The product's created_at is hour 0.
SCENARIOS = {
    "snapshot": ([("r", 10, 1, 1, 100)], [(10, 100, False, 0, None)]),
    "update without effect": (
        [("c", 10, 1, 1, 100), ("u", 20, 2, 2, 100)],
        [(10, 100, False, 1, None)],
    ),
    "two updates in a transaction": (
        [("c", 10, 1, 1, 100), ("u", 20, 2, 2, 110), ("u", 21, 2, 2, 120)],
        [(10, 100, False, 1, 2), (21, 120, False, 2, None)],
    ),
    "undone in a transaction": (
        [("c", 10, 1, 1, 100), ("u", 20, 2, 2, 110), ("u", 21, 2, 2, 100)],
        [(10, 100, False, 1, None)],
    ),
    "late change gives meaning to an update": (
        [("c", 10, 1, 1, 100), ("u", 30, 3, 3, 100), ("u", 20, 2, 2, 110)],
        [(10, 100, False, 1, 2), (20, 110, False, 2, 3), (30, 100, False, 3, None)],
    ),
    "resent": (
        [("c", 10, 1, 1, 100), ("c", 10, 1, 1, 100)],
        [(10, 100, False, 1, None)],
    ),
    "set to null": (
        [("c", 10, 1, 1, 100), ("u", 20, 2, 2, None), ("u", 30, 3, 3, None)],
        [(10, 100, False, 1, 2), (20, None, False, 2, None)],
    ),
    "created and deleted in a transaction": (
        [("c", 10, 1, 1, 100), ("d", 11, 1, 1, 100)],
        [(11, 100, True, 1, None)],
    ),
    "deleted and created again": (
        [("c", 10, 1, 1, 100), ("d", 20, 2, 2, 100), ("c", 30, 3, 3, 100)],
        [(10, 100, False, 1, 2), (20, 100, True, 2, 3), (30, 100, False, 3, None)],
    ),
    "equal commit times": (
        [("c", 10, 1, 1, 100), ("u", 20, 2, 1, 120)],
        [(10, 100, False, 1, 1), (20, 120, False, 1, None)],
    ),
    "second snapshot": (
        [("r", 10, 1, 1, 100), ("u", 20, 2, 2, 120), ("r", 30, 3, 3, 130)],
        [(10, 100, False, 0, 2), (20, 120, False, 2, 0), (30, 130, False, 0, None)],
    ),
    "missing position is newest": (
        [("u", None, 2, 2, 120), ("c", 10, 1, 1, 100)],
        [(10, 100, False, 1, 2), (None, 120, False, 2, None)],
    ),
    "missing transactions are one": (
        [("c", 10, None, 1, 100), ("u", 20, None, 2, 120)],
        [(20, 120, False, 2, None)],
    ),
}


def make_scenario_events(spark, *scenarios):
    changes = [
        replace(make_change(PRODUCTS, op, hour, key, price=price), lsn=lsn, tx=tx)
        for key, name in enumerate(scenarios)
        for op, lsn, tx, hour, price in SCENARIOS[name][0]
    ]
    return extract_entity_events(make_log_df(spark, changes), PRODUCTS)


@pytest.fixture(scope="module")
def scenario_versions(spark):
    history = versions(make_scenario_events(spark, *SCENARIOS), PRODUCTS)
    columns = [
        "source_lsn",
        "price",
        "is_deleted",
        "valid_from",
        "valid_to",
        "is_current",
    ]
    return list(collect_multiset(history, "product_id", *columns).elements())


@pytest.mark.parametrize(("key", "name"), list(enumerate(SCENARIOS)))
def test_scenario_produces_expected_versions(scenario_versions, key, name):
    assert collect_multiset(
        row[1:] for row in scenario_versions if row[0] == key
    ) == collect_multiset(
        (*values, at(start), None if end is None else at(end), end is None)
        for *values, start, end in SCENARIOS[name][1]
    )


def test_surrogate_key_hashes_id_and_lsn(spark):
    history = dimension(
        make_scenario_events(spark, "missing position is newest"), PRODUCTS
    )
    expected = [(hashlib.md5(text).hexdigest(),) for text in (b"0|10", b"0")]
    assert collect_multiset(history, "product_sk") == collect_multiset(expected)


def test_historical_versions_are_paired_with_current_version(spark):
    events = make_scenario_events(
        spark,
        "deleted and created again",
        "snapshot",
        "late change gives meaning to an update",
    )
    pairs = compare_versions_to_current(dimension(events, PRODUCTS), PRODUCTS)
    assert collect_multiset(
        pairs, "product_id", "old_price", "old_valid_to", "new_valid_from"
    ) == collect_multiset(
        [(0, 100, at(2), at(3)), (2, 100, at(2), at(3)), (2, 110, at(3), at(3))]
    )


def reference_history(events):
    """Replay events sequentially and return each event's decision and each version's validity interval."""
    decisions, intervals = {}, []
    for key in {event["product_id"] for event in events}:
        product_events = sorted(
            (event for event in events if event["product_id"] == key),
            key=lambda e: (
                e["source_lsn"] is None,
                e["source_lsn"] or 0,
                e["kafka_offset"],
            ),
        )
        last_event_by_tx = {event["source_tx_id"]: event for event in product_events}
        version_starts, previous_state = [], None
        for event in product_events:
            offset = event["kafka_offset"]
            state = [event[name] for name in (*PRODUCTS.tracked, "is_deleted")]
            if last_event_by_tx[event["source_tx_id"]] is not event:
                decisions[offset] = "superseded"
            elif state == previous_state:
                decisions[offset] = "unchanged"
            else:
                decisions[offset], previous_state = "version", state
                version_starts.append(
                    (offset, event["created_at" if event["op"] == "r" else "source_ts"])
                )
        version_ends = [start for _, start in version_starts[1:]]
        intervals += [
            (*version, end)
            for version, end in zip_longest(version_starts, version_ends)
        ]
    return decisions, intervals


@pytest.mark.parametrize("seed", range(2))
def test_history_matches_reference_implementation(spark, either_plan, seed):
    events = extract_entity_events(
        make_log_df(spark, generate_random_changes(seed, 900, [PRODUCTS])), PRODUCTS
    )
    decisions, intervals = reference_history(collect_dicts(events))
    assert set(decisions.values()) == {"version", "unchanged", "superseded"}
    history = versions(events, PRODUCTS)
    assert collect_multiset(
        history, "kafka_offset", "valid_from", "valid_to"
    ) == collect_multiset(intervals)
    classified = classify_version_events(events, PRODUCTS)
    assert collect_multiset(classified, "kafka_offset", "decision") == collect_multiset(
        decisions.items()
    )
