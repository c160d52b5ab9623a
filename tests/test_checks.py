"""Test each data quality check against valid and invalid rows."""

from collections import Counter
from datetime import date

import pytest

from changeloom.operators import checks
from changeloom.plans.models import MODELS
from changeloom.plans.rules import WAREHOUSE_TESTS
from tests.builders import at, collect_multiset, make_df


@pytest.fixture
def rows(spark):
    values = [
        (1, "a", 1),
        (2, "a", 0),
        (3, "A", None),
        (4, None, None),
        (5, None, -1),
        (6, "", 1),
    ]
    return make_df(spark, "id int, name string, size int", values)


@pytest.fixture
def history(spark):
    versions = [
        ("sound", at(0), at(1), False),
        ("sound", at(1), None, True),
        ("gap", at(0), at(1), False),
        ("gap", at(2), None, True),
        ("tied", at(1), at(1), False),
        ("tied", at(1), None, True),
        ("inverted", at(2), at(1), False),
        ("mislabelled", at(0), None, False),
        (None, at(0), None, True),
        (None, at(3), None, True),
        (None, None, None, True),
    ]
    schema = "sk int, id string, valid_from timestamp, valid_to timestamp, is_current boolean"
    return make_df(
        spark, schema, [(sk, *version) for sk, version in enumerate(versions)]
    )


def test_not_null(rows):
    violations = collect_multiset(
        checks.check_not_null(rows, ["id", "name", "size"]), "id", "column_name"
    )
    assert violations == collect_multiset(
        [(3, "size"), (4, "name"), (4, "size"), (5, "name")]
    )


def test_unique(rows):
    assert collect_multiset(checks.check_unique(rows, ["name"])) == collect_multiset(
        [("a", 2)]
    )
    assert checks.check_unique(rows, ["name", "size"]).isEmpty()


def test_accepted_values(rows):
    assert collect_multiset(
        checks.check_accepted_values(rows, "name", ["a"]), "name"
    ) == collect_multiset([("A",), ("",)])


def test_predicates(rows):
    violations = checks.check_predicates(rows, {"size": "size > 0", "id": "id != 5"})
    assert collect_multiset(violations, "id", "column_name") == collect_multiset(
        [(2, "size"), (5, "size"), (5, "id")]
    )


def test_relationship(spark, rows):
    parents = make_df(spark, "code string", [("a",), ("a",), (None,)])
    assert collect_multiset(
        checks.check_relationship(rows, "name", parents, "code"), "id"
    ) == collect_multiset([(3,), (6,)])


def test_live_parent(spark):
    parents = make_df(
        spark, "parent int, is_deleted boolean", [(1, False), (2, True), (3, None)]
    )
    active_rows = [
        (child_id, parent, False)
        for child_id, parent in enumerate([1, 2, 3, 9, None], 1)
    ]
    children = make_df(
        spark, "id int, parent int, is_deleted boolean", [*active_rows, (6, 9, True)]
    )
    violations = checks.check_live_parent(children, "id", parents, "parent")
    assert collect_multiset(violations, "id", "problem") == collect_multiset(
        [(2, "deleted"), (4, "missing")]
    )


def test_unique_start(history):
    assert collect_multiset(
        checks.check_unique_start(history, ["id"])
    ) == collect_multiset([("tied", at(1), 2)])


def test_one_current(history):
    violations = collect_multiset(checks.check_one_current(history, ["id"]))
    assert violations == collect_multiset(
        [("inverted", 0, 1), ("mislabelled", 0, 1), (None, 3, 3)]
    )


def test_current_flag(history):
    assert collect_multiset(
        checks.check_current_flag(history), "id"
    ) == collect_multiset([("mislabelled",)])


def test_interval_order(history):
    violations = collect_multiset(checks.check_interval_order(history), "id", "problem")
    assert violations == collect_multiset([("tied", "empty"), ("inverted", "inverted")])


def test_contiguous(history, either_plan):
    violations = collect_multiset(
        checks.check_contiguous(history, ["id"], "sk"),
        "id",
        "valid_to",
        "next_valid_from",
    )
    assert violations == collect_multiset(
        [("gap", at(1), at(2)), ("inverted", at(1), None), (None, None, at(3))]
    )


def test_date_gaps(spark):
    days = [
        ("a", day)
        for day in (date(2024, 2, 27), date(2024, 2, 28), date(2024, 3, 2), None)
    ]
    df = make_df(
        spark, "series string, date date", [*days, *days, ("b", date(2024, 2, 29))]
    )
    violations = collect_multiset(checks.check_date_gaps(df, ["series"]))
    assert violations == collect_multiset(
        [("a", date(2024, 2, 28), date(2024, 3, 2), 2)]
    )


def test_every_relation_has_declared_tests():
    assert len(set(WAREHOUSE_TESTS)) == len(WAREHOUSE_TESTS) == 118
    assert {relation for relation, _, _ in WAREHOUSE_TESTS} == set(MODELS)
    counts_by_rule = Counter(rule for _, rule, _ in WAREHOUSE_TESTS)
    assert counts_by_rule >= Counter(
        not_null=81, unique=12, accepted_values=12, relationship=2
    )
