import random

import pytest
from pyspark.sql import functions as F

from changeloom.operators.sequences import SLICE, SlicedWindow
from changeloom.settings import SLICE_ROWS
from tests.builders import collect_multiset, make_df


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: key 1 has about a third of the rows, and null is also a hot key."""
    rng = random.Random(0)
    keys = [rng.choice([1, 1, 2, None, i % 50, i % 500]) for i in range(3000)]
    values = [
        rng.choice([None, rng.randrange(position + 1)]) for position in range(3000)
    ]
    return make_df(
        spark, "key bigint, position bigint, value int", zip(keys, range(3000), values)
    )


@pytest.fixture(params=[1, 3, 40])
def cut(request, configure, rows):
    configure({SLICE_ROWS.name: request.param})
    window = SlicedWindow.fitted(rows, ["key"], ["position"])
    assert window.has_cuts
    return window


def test_sliced_window_matches_unsliced_window(rows, cut):
    def collect_results(window):
        changed_df = window.with_previous(
            rows, "previous", ["position", "value"], keep="NOT previous.value <=> value"
        )
        with_next_df = window.with_next(changed_df, "following", ["position"])
        return (
            collect_multiset(
                with_next_df,
                "position",
                "previous.position AS before",
                "following.position AS after",
            ),
            collect_multiset(window.with_earlier_max(rows, "peak", "value")),
        )

    assert collect_results(cut) == collect_results(SlicedWindow(["key"], ["position"]))


def test_duplicate_rows_stay_adjacent_in_sliced_window(rows, cut):
    duplicated_df = rows.union(rows).union(rows)

    def collect_results(window):
        with_next_df = window.with_next(duplicated_df, "following", ["position"])
        return collect_multiset(with_next_df, "position", "following.position AS after")

    assert collect_results(cut) == collect_results(SlicedWindow(["key"], ["position"]))


def test_hot_key_is_split_into_small_slices(spark, configure):
    configure({SLICE_ROWS.name: 1000})
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 1, id) AS key", "id * id AS position"
    )
    sliced_df = SlicedWindow.fitted(skewed_df, ["key"], ["position"]).sliced(skewed_df)
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 10_000
    )
    assert sliced_df.filter(f"key != 1 AND {SLICE} IS NOT NULL").isEmpty()


def test_window_is_not_sliced_without_hot_keys(spark, configure):
    configure({SLICE_ROWS.name: 1000})
    uniform_df = spark.range(300_000).selectExpr("id % 10000 AS key", "id AS position")
    assert not SlicedWindow.fitted(uniform_df, ["key"], ["position"]).has_cuts
