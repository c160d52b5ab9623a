from dataclasses import replace
from itertools import count

import pytest

from changeloom.entities import ORDERS, PRODUCTS
from changeloom.operators.checked_staging import stage_all
from changeloom.plans import staged_log
from changeloom.plans.staged_log import StagedLog
from changeloom.settings import DATABASE
from changeloom.sources.folders import Folder
from tests.builders import Change, collect_multiset, make_change, delivered, make_log_df

FIRST, SECOND, THIRD, FOURTH = delivered(
    [
        make_change(ORDERS, "c", 1),
        make_change(PRODUCTS, "c", 2, price="NAN"),
        make_change(ORDERS, "d", 3, key=None),
        Change(ORDERS, 1, None),
    ]
)

# Non-append modifications of a log that originally contained [FIRST, THIRD].
REWRITES = {
    "payload changed": [replace(FIRST, after=FIRST.after | {"status": "paid"}), THIRD],
    "row removed": [THIRD, FOURTH],
    "row doubled": [FIRST, FIRST, THIRD],
    "row added below the last id": [FIRST, SECOND, THIRD],
    "emptied": [],
}


@pytest.fixture
def catch_up(spark, tmp_path):
    """Provide a helper that stages a log incrementally, checks the rows and returns the part names."""
    folder = Folder(spark, str(tmp_path))
    part_numbers = count(1)

    def stage_and_verify(part_names, changes):
        log = make_log_df(spark, changes)
        staged = StagedLog(
            [folder / name for name in part_names], folder / str(next(part_numbers))
        )
        staged_df = staged.catch_up(log).drop("checksum")
        row_json_expr = "to_json(struct(*))"
        assert collect_multiset(staged_df, row_json_expr) == collect_multiset(
            stage_all(log), row_json_expr
        )
        return [part.name for part in staged.parts]

    return stage_and_verify


def test_adds_parts_only_for_new_rows_and_compacts_above_max_parts(
    catch_up, monkeypatch
):
    monkeypatch.setattr(staged_log, "MAX_PARTS", 2)
    assert catch_up([], [FIRST, FIRST]) == ["1"]
    assert catch_up(["1"], [FIRST, FIRST]) == ["1"]
    assert catch_up(["1"], [FIRST, FIRST, SECOND]) == ["1", "3"]
    assert catch_up(["1", "3"], [FIRST, FIRST, SECOND, THIRD, FOURTH]) == ["4"]


@pytest.mark.parametrize("rewrite", REWRITES)
def test_rewritten_log_triggers_full_refresh(catch_up, rewrite):
    assert catch_up(catch_up([], [FIRST, THIRD]), REWRITES[rewrite]) == ["2"]


def test_missing_part_or_changed_rules_or_topics_trigger_full_refresh(
    catch_up, monkeypatch, configure
):
    assert catch_up(["lost"], [FIRST]) == ["1"]
    monkeypatch.setattr(staged_log, "_RULES", "those of a later release")
    assert catch_up(["1"], [FIRST]) == ["2"]
    configure({DATABASE.name: "shop_test"})
    assert catch_up(["2"], [FIRST]) == ["3"]
