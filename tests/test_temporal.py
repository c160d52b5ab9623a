import random
from datetime import datetime, timedelta, timezone

import pytest

from changeloom.operators.temporal import point_in_time_join
from tests.builders import at, collect_multiset, make_df

FACT_SCHEMA = "fact int, key bigint, time timestamp"
HISTORY_SCHEMA = "version int, key bigint, valid_from timestamp, valid_to timestamp"


def collect_join_pairs(spark, facts, history):
    joined_df = point_in_time_join(
        make_df(spark, FACT_SCHEMA, facts),
        make_df(spark, HISTORY_SCHEMA, history),
        "key",
        "time",
        ["version"],
    )
    return collect_multiset(joined_df, "fact", "version")


def test_validity_intervals_include_start_and_exclude_end(spark, either_plan):
    invalid_versions = [(3, None, at(0), None), (4, 7, None, None)]
    history = [(1, 7, at(1), at(2)), (2, 7, at(2), None), *invalid_versions]
    microsecond = timedelta(microseconds=1)
    timestamps = [
        at(1) - microsecond,
        at(1),
        at(2) - microsecond,
        at(2),
        at(10**6),
        None,
    ]
    facts = [(fact_id, 7, timestamp) for fact_id, timestamp in enumerate(timestamps)]
    facts += [(6, None, at(5)), (7, 8, at(5))]
    assert collect_join_pairs(spark, facts, history) == collect_multiset(
        enumerate([None, 1, 1, 2, 2, None, None, None])
    )


@pytest.mark.parametrize("seed", range(2))
def test_join_matches_brute_force_reference(spark, either_plan, seed):
    rng = random.Random(seed)
    extreme_timestamps = [
        datetime(year, 1, 2, tzinfo=timezone.utc) for year in (1700, 9999)
    ]

    def generate_timestamp():
        """Sample from a multi-year range, a 1 ms cluster, a fixed value (for ties), outliers or None."""
        clustered_timestamp = at(50) + timedelta(microseconds=rng.randrange(1000))
        candidates = [
            at(rng.uniform(0, 20_000)),
            clustered_timestamp,
            at(7),
            rng.choice([None, *extreme_timestamps]),
        ]
        return rng.choices(candidates, [60, 35, 4, 1])[0]

    history = []
    for key, count in ((1, 6000), (2, 30), (3, 2), (None, 3)):
        starts = sorted(filter(None, (generate_timestamp() for _ in range(count))))
        for start, end in zip(starts, [*starts[1:], None]):
            has_random_end = rng.random() < 0.003
            history.append(
                (
                    len(history),
                    key,
                    start,
                    generate_timestamp() if has_random_end else end,
                )
            )
    rng.shuffle(history)
    history = history[300:]
    facts = [
        (fact_id, rng.choice([1, 1, 2, 3, 4, None]), generate_timestamp())
        for fact_id in range(600)
    ]

    expected = []
    for fact_id, key, timestamp in facts:
        matches = [
            version
            for version, history_key, start, end in history
            if key
            and timestamp
            and history_key == key
            and start <= timestamp
            and (not end or timestamp < end)
        ]
        expected += [(fact_id, version) for version in matches or [None]]
    assert collect_join_pairs(spark, facts, history) == collect_multiset(expected)


def test_skewed_key_avoids_quadratic_join(spark):
    """A pairwise join would need 160 billion comparisons, so a regression makes this test hang."""
    base_df = spark.range(400_000).selectExpr("id", "id DIV 400000 AS key")
    history_df = base_df.selectExpr(
        "key",
        "id AS version",
        "timestamp_seconds(id * 10) AS valid_from",
        "timestamp_seconds(id * 10 + 10) AS valid_to",
    )
    facts_df = base_df.selectExpr(
        "key", "id AS fact", "timestamp_seconds(id * 10 + 3) AS time"
    )
    joined_df = point_in_time_join(facts_df, history_df, "key", "time", ["version"])
    assert collect_multiset(
        joined_df, "count(*)", "count_if(fact = version)"
    ) == collect_multiset([(400_000, 400_000)])
