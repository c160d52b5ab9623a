import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from changeloom.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, PRODUCTS
from changeloom.operators import delivery, images, offsets, search
from changeloom.queries import monitoring
from changeloom.schemas import EXPECTATION_COLUMNS, IDENTITY_COLUMNS, LOG_COLUMNS
from changeloom.sources.dataset import Dataset
from tests.builders import (
    Change,
    at,
    collect_multiset,
    make_change,
    collect_dicts,
    make_df,
    image,
    make_log_df,
    topic,
    generate_random_changes,
)


def test_key_lifecycles_are_classified_by_operation_sequence(spark):
    ops_by_key = {
        1: "cuuud-",
        2: "cu",
        3: "cd-",
        4: "ru",
        5: "-",
        6: "cud-c",
        None: "c",
    }
    changes = [
        Change(PRODUCTS, key, None if op == "-" else op)
        for key, ops in ops_by_key.items()
        for op in ops
    ]
    assert collect_multiset(
        delivery.key_lifecycles(make_log_df(spark, changes)).drop("kafka_topic")
    ) == collect_multiset(
        [
            (1, 6, "c,u,d,tombstone", "complete", True),
            (2, 2, "c,u", "open", True),
            (3, 3, "c,d,tombstone", "other", True),
            (4, 2, "r,u", "other", False),
            (5, 1, "tombstone", "other", True),
            (6, 5, "c,u,d,tombstone,c", "other", True),
        ]
    )


def test_lifecycles_and_out_of_order_events_match_reference_implementation(
    spark, either_plan
):
    changes = generate_random_changes(seed=3, count=600, entities=[PRODUCTS])
    ops_by_key = defaultdict(list)
    max_lsns = {}
    expected_late = []
    for change in (change for change in changes if change.key is not None):
        ops_by_key[change.key].append(change.op or "tombstone")
        if change.lsn is not None:
            max_lsn = max(change.lsn, max_lsns.get((change.key, change.partition), 0))
            max_lsns[change.key, change.partition] = max_lsn
            expected_late += [(change.offset, max_lsn)] if change.lsn < max_lsn else []
    expected_lifecycles = [
        (key, ",".join("u" if op == "u" else ",".join(run) for op, run in groupby(ops)))
        for key, ops in ops_by_key.items()
    ]
    log = make_log_df(spark, changes)
    assert collect_multiset(
        delivery.key_lifecycles(log), "key_id", "operations"
    ) == collect_multiset(expected_lifecycles)
    assert collect_multiset(
        delivery.find_out_of_order_events(log), "kafka_offset", "newest_earlier_lsn"
    ) == collect_multiset(expected_late)


def test_redelivered_changes_are_detected_across_partitions(spark):
    original = make_change(PRODUCTS, "c", 1)
    missing_lsn = replace(original, lsn=None)
    changes = [
        original,
        original,
        replace(original, partition=1, time=at(4)),
        missing_lsn,
        missing_lsn,
    ]
    redelivered_df = delivery.find_redelivered_changes(
        make_log_df(spark, [*changes, make_change(PRODUCTS, "u", 1)])
    )
    assert collect_multiset(redelivered_df.drop("kafka_topic")) == collect_multiset(
        [(1, 10, "c", 3, 2, at(1), at(4))]
    )


def test_missing_change_causes_before_image_mismatch(spark, either_plan):
    def make_update(key, lsn, old_price, new_price):
        row_images = (
            price and image(PRODUCTS, created=lsn, price=price)
            for price in (old_price, new_price)
        )
        return Change(PRODUCTS, key, "u", lsn, None, None, *row_images)

    updates = [
        make_update(1, lsn, f"{lsn}.0", f"{lsn + 1}.00")
        for lsn in range(1, 60)
        if lsn != 30
    ]
    missing_before_image = [
        make_change(PRODUCTS, "c", 0, key=2),
        make_update(2, 5, None, "1"),
    ]
    violations_df = images.before_image_breaks(
        make_log_df(spark, [*updates, *updates[:9], *missing_before_image])
    )
    assert collect_multiset(
        violations_df, "entity_id", "source_lsn", "previous_lsn", "problem"
    ) == collect_multiset(
        [
            (1, 1, None, "no_predecessor"),
            (1, 31, 29, "image_differs"),
            (2, 5, 0, "no_before_image"),
        ]
    )


def test_audit_flags_non_increasing_updated_at(spark):
    timestamps = [
        "2025-01-01T00:00:00.000001Z",
        "2025-01-01T01:00:00+01:00",
        at(-9).isoformat(),
        "NAN",
    ]
    updates = [
        Change(
            CUSTOMERS,
            key,
            "u",
            before=image(CUSTOMERS),
            after=image(CUSTOMERS, updated_at=ts),
        )
        for key, ts in enumerate(timestamps)
    ]
    assert collect_multiset(
        images.audit_updated_at(make_log_df(spark, updates)), "entity_id"
    ) == collect_multiset([(1,), (2,)])


def test_schema_drift_counts_top_level_fields_of_latest_row_image(spark):
    changes = [
        Change(
            ORDER_ITEMS,
            1,
            "c",
            time=at(1),
            after={"quantity": 1, "memo": {"nested": 1}},
        ),
        Change(ORDER_ITEMS, 1, "u", time=at(2), before={"gone": 1}, after={}),
        Change(ORDER_ITEMS, 1, "d", time=at(3), before={"quantity": None}),
        Change(ORDER_ITEMS, 1, "c", time=at(4)),
    ]
    assert collect_multiset(
        images.detect_schema_drift(make_log_df(spark, changes)).drop("kafka_topic")
    ) == collect_multiset(
        [
            ("quantity", True, 2, 1, 1, at(1), at(3)),
            ("memo", False, 1, 0, 2, at(1), at(1)),
        ]
    )


def test_event_search_uses_exact_string_matching(spark):
    rows = [
        replace(
            make_change(PRODUCTS, "u", step, key, price="5.00", name="é"), offset=step
        ).log_row()
        for step, key in ((1, 1), (2, 1), (3, 2), (4, 3))
    ]
    rows[2]["event_payload"] = rows[2]["event_payload"].replace('"5.00"', "5.00")
    log = make_df(spark, LOG_COLUMNS, rows)
    cases = {
        ("u", "1", None, "ignored"): (True, at(1), None),
        ("u", "1", "name", "é"): (True, at(1), True),
        ("u", "2", "price", "5.00"): (True, at(3), True),
        ("u", "2", "price", "5.0"): (True, at(3), False),
        ("u", "3", "price", "5.0"): (True, at(4), False),
        ("u", "3", "absent", None): (True, at(4), False),
        ("U", "1", None, None): (False, None, None),
        ("u", "01", "name", "é"): (False, None, False),
        ("u", None, None, None): (False, None, None),
    }
    expectation_rows = [
        (check_id, topic(PRODUCTS), *criteria)
        for check_id, criteria in enumerate(cases)
    ]
    expectations_df = make_df(spark, EXPECTATION_COLUMNS, expectation_rows)
    arrivals_df = search.check_event_arrivals(expectations_df, log)
    assert collect_multiset(
        arrivals_df, "check_id", "arrived", "first_ingested_at", "content_matches"
    ) == collect_multiset(
        (check_id, *outcome) for check_id, outcome in enumerate(cases.values())
    )
    assert collect_multiset(
        search.find_events(log, expectations_df), "kafka_offset"
    ) == collect_multiset([(1,), (2,), (3,)])
    assert collect_multiset(
        search.missing_events(expectations_df, log), "check_id"
    ) == collect_multiset([(6,), (7,), (8,)])


def test_offset_gaps_match_differences_between_sorted_offsets(spark):
    rng = random.Random(4)
    offsets_by_partition = {
        0: [offset for offset in range(1000) if rng.random() < 0.9],
        1: [
            *range(60, 128),
            *range(192, 200),
            *range(2**22 - 2, 2**22 + 2),
            2**40,
            2**63 - 1,
        ],
        2: [5],
    }
    log = make_df(
        spark,
        IDENTITY_COLUMNS,
        [
            ("t", p, o)
            for p, stored_offsets in offsets_by_partition.items()
            for o in stored_offsets
        ],
    )
    assert collect_multiset(offsets.offset_gaps(log)) == collect_multiset(
        ("t", partition, low + 1, high - 1, high - low - 1)
        for partition, stored_offsets in offsets_by_partition.items()
        for low, high in pairwise(stored_offsets)
        if high - low > 1
    )


def test_offset_progress_includes_stored_and_pending_partitions(spark):
    def make_offsets_df(*positions):
        return make_df(
            spark, IDENTITY_COLUMNS, [("t", *position) for position in positions]
        )

    log = make_offsets_df((0, 3), (0, 9), (1, 4), (3, 20))
    pending_df = make_offsets_df((0, 8), (0, 14), (2, 6), (3, 5), (None, 1), (1, None))
    assert collect_multiset(
        offsets.offset_progress(log, pending_df).drop("kafka_topic")
    ) == collect_multiset(
        [
            (0, 10, 8, 14, True, False, 5),
            (1, 5, None, None, True, True, 0),
            (2, None, 6, 6, False, False, 7),
            (3, 21, 5, 5, True, True, 0),
        ]
    )


@pytest.fixture(scope="module")
def sample_log(spark, data_root):
    rows = collect_dicts(
        Dataset(spark, f"{data_root}/sf0.1").log().drop("event_payload")
    )
    return [row | {"month": row["ingested_at"].date().replace(day=1)} for row in rows]


def test_lag_percentiles_are_within_rank_tolerance(spark, data_root, sample_log):
    stages = {
        "capture": ("source_ts", "processed_ts"),
        "store": ("processed_ts", "ingested_at"),
    }
    lags = defaultdict(list)
    for row in sample_log:
        for stage, (start_col, end_col) in stages.items():
            if row["op"] in ("c", "u", "d") and row[start_col] and row[end_col]:
                lag = (row[end_col] - row[start_col]) // timedelta(microseconds=1)
                lags[row["kafka_topic"], row["month"], stage].append(lag)
    actual = collect_dicts(
        monitoring.capture_lag_percentiles(spark, f"{data_root}/sf0.1")
    )
    assert len(actual) == len(lags)
    for row in actual:
        sorted_lags = sorted(lags[row["kafka_topic"], row["month_start"], row["stage"]])
        assert (row["event_count"], row["max_us"]) == (
            len(sorted_lags),
            sorted_lags[-1],
        )
        tolerance = 0.005 * len(sorted_lags) + 1
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_us"]
            min_rank = bisect_left(sorted_lags, value) + 1
            max_rank = bisect_right(sorted_lags, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(sorted_lags)
                <= max_rank + tolerance
            )


def test_approx_changed_keys_are_within_tolerance(spark, data_root, sample_log):
    keys = defaultdict(list)
    topics = {topic(entity) for entity in ENTITIES}
    for row in sample_log:
        if (
            row["kafka_topic"] in topics
            and row["event_key"]
            and not row["is_tombstone"]
        ):
            keys[row["kafka_topic"], row["month"]].append(row["event_key"])
    actual = collect_dicts(monitoring.approx_changed_keys(spark, f"{data_root}/sf0.1"))
    assert len(actual) == len(keys)
    seen_keys_by_topic = defaultdict(set)
    for row in sorted(actual, key=lambda row: row["month_start"]):
        month_keys = keys[row["kafka_topic"], row["month_start"]]
        keys_to_date = seen_keys_by_topic[row["kafka_topic"]]
        keys_to_date.update(month_keys)
        assert row["event_count"] == len(month_keys)
        assert row["month_keys"] == pytest.approx(len(set(month_keys)), rel=0.02, abs=2)
        assert row["keys_to_date"] == pytest.approx(len(keys_to_date), rel=0.02, abs=2)
