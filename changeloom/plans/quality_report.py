"""Count the violations of every declared data test in as few scans as possible.

A single scan of the log, without the payload, covers all ten views. A single scan of each table
covers its unique key and all row-level rules. Only tests that need a different grouping or another
relation get a separate query plan.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from changeloom.entities import ENTITIES
from changeloom.frames import create_literal_df
from changeloom.plans import rules
from changeloom.plans.models import TABLES, Build
from changeloom.plans.quality import (
    offenders,
    row_violation_conditions,
    select_view_test_records,
    view_violation_conditions,
)
from changeloom.plans.rules import DataTest
from changeloom.session import run_together
from changeloom.topics import topics_of

_REPORT_COLUMNS = {
    "relation": "string",
    "rule": "string",
    "column_name": "string",
    "violations": "bigint",
}


def quality_report(build: Build) -> DataFrame:
    """Run all warehouse tests and return one row per test, with `violations` and `passed`.

    Tables are tested concurrently, each as soon as it is built.
    """
    jobs = (partial(_count_table_violations, build, name) for name in TABLES)
    counts = ChainMap(
        *run_together(build.spark, partial(_count_view_violations, build), *jobs)
    )
    results = [(*test, counts.get(test) or 0) for test in rules.WAREHOUSE_TESTS]
    report_df = create_literal_df(build.spark, results, _REPORT_COLUMNS)
    return report_df.withColumn("passed", col("violations") == 0)


def aggregate_view_metrics(log: DataFrame) -> DataFrame:
    """Return a `totals` map per topic, with the violation counts for all tests of its two views."""
    conditions = (
        item
        for entity in ENTITIES
        for item in view_violation_conditions(entity).items()
    )
    measures = (_view_measure(test, condition) for test, condition in conditions)
    return _aggregate_measures(
        select_view_test_records(log), "op", measures, "kafka_topic"
    )


def _count_view_violations(build: Build) -> dict[DataTest, int | None]:
    totals = dict(aggregate_view_metrics(build.records()).collect())
    return {
        test: totals.get(topic, {}).get(_view_measure(test, condition))
        for entity, topic in zip(ENTITIES, topics_of(build.spark))
        for test, condition in view_violation_conditions(entity).items()
    }


def _view_measure(test: DataTest, condition: str) -> str:
    """Return the SQL aggregate counting violations per `op`. An unaccepted `op` counts once."""
    return (
        f"int(bool_or({condition}))"
        if test.rule == "accepted_values"
        else f"count_if({condition})"
    )


def _count_table_violations(build: Build, name: str) -> dict[DataTest, int | None]:
    tests = [test for test in rules.WAREHOUSE_TESTS if test.relation == name]
    unique_test = next(test for test in tests if test.rule == "unique")
    measures = {
        test: f"count_if({condition})"
        for test, condition in row_violation_conditions(tests).items()
    }
    measures[unique_test] = f"int({unique_test.column} IS NOT NULL AND count(*) > 1)"

    def count_in_single_scan() -> dict[DataTest, int | None]:
        (row,) = _aggregate_measures(
            build[name], unique_test.column, measures.values()
        ).collect()
        return {test: row.totals[measure] for test, measure in measures.items()}

    def count_separately(remaining_tests: list[DataTest]) -> dict[DataTest, int]:
        counts_df = (
            offenders(build, remaining_tests)
            .groupBy("relation", "rule", "column_name")
            .count()
        )
        return {DataTest(*test): count for *test, count in counts_df.collect()}

    if remaining_tests := [test for test in tests if test not in measures]:
        return dict(
            ChainMap(
                *run_together(
                    build.spark,
                    count_in_single_scan,
                    partial(count_separately, remaining_tests),
                )
            )
        )
    return count_in_single_scan()


def _aggregate_measures(
    df: DataFrame, grain: str, measures: Iterable[str], *group_columns: str
) -> DataFrame:
    """Aggregate `measures` by `grain`, then sum them into a `totals` map per `group_columns`."""
    measures = sorted(set(measures))
    agg_exprs = (expr(f"{measure} AS _{i}") for i, measure in enumerate(measures))
    sums = expr(f"array({', '.join(f'sum(_{i})' for i in range(len(measures)))})")
    totals = map_from_arrays(lit(measures), sums).alias("totals")
    return (
        df.groupBy(*group_columns, grain)
        .agg(*agg_exprs)
        .groupBy(*group_columns)
        .agg(totals)
    )
