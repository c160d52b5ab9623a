"""Find the rows in named relations that violate the data tests in `changeloom.plans.rules`."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from changeloom.entities import DIMENSION_ENTITIES, ENTITIES, LINKS, MONEY, Entity
from changeloom.frames import with_labels, union_all
from changeloom.functions.conversions import key_id
from changeloom.operators import checks
from changeloom.operators.history import VALIDITY_COLUMNS
from changeloom.plans import rules
from changeloom.plans.models import MODELS, VIEWS, Build
from changeloom.plans.rules import (
    AcceptedValuesRule,
    DataTest,
    RelationshipRule,
    UniqueRule,
)
from changeloom.session import run_together
from changeloom.sources.folders import materialize
from changeloom.topics import filter_by_topics

Relations = Mapping[str, DataFrame]

_VIOLATION_COLUMNS = {
    "entity_id": "bigint",
    "bad_value": "string",
    "valid_from": "timestamp",
}

_VERSION_KEYS = ("entity_id", "relation")
_VERSION_CHECKS = {
    "unique_start": lambda df: checks.check_unique_start(df, _VERSION_KEYS),
    "one_current": lambda df: checks.check_one_current(df, _VERSION_KEYS),
    "current_flag": checks.check_current_flag,
    "interval_order": checks.check_interval_order,
    "contiguous": lambda df: checks.check_contiguous(df, _VERSION_KEYS, "version_sk"),
}


def row_violation_conditions(tests: Iterable[DataTest]) -> dict[DataTest, str]:
    """Map each row-level test in `tests` to the SQL condition that matches violating rows."""
    conditions = {
        "current_flag": checks.CURRENT_FLAG_MISMATCH,
        "interval_order": checks.IS_EMPTY_INTERVAL,
    }
    return {
        test: conditions.get(test.rule, f"{test.column} IS NULL")
        for test in tests
        if test.rule in ("not_null", *conditions)
    }


def select_view_test_records(log: DataFrame) -> DataFrame:
    """Return the ten views' log rows with `key_id` and a null payload, which no view test needs."""
    keyed_df = log if "key_id" in log.columns else log.withColumn("key_id", key_id())
    return filter_by_topics(keyed_df).withColumn(
        "event_payload", lit(None).cast("string")
    )


def view_violation_conditions(entity: Entity) -> dict[DataTest, str]:
    """Map the entity's view tests to SQL violation conditions over `select_view_test_records`."""
    conditions = {}
    for view, row_filter in (
        (entity.staged, "true"),
        (entity.events, "NOT is_tombstone"),
    ):
        for name in rules.NOT_NULL[view]:
            column = "key_id" if name == entity.key else name
            conditions[DataTest(view, "not_null", name)] = (
                f"{row_filter} AND {column} IS NULL"
            )
        for _, name, values in (
            test for test in rules.ACCEPTED_VALUES if test.relation == view
        ):
            conditions[DataTest(view, "accepted_values", name)] = (
                f"{row_filter} AND {name} NOT IN {values}"
            )
    return conditions


def get_prefiltered_relations(
    build: Build, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the named relations for listing violations, with views filtered to failing rows.

    The log is scanned once for all views, instead of once per view and rule.
    """
    names = list(names)

    def build_views() -> dict[str, DataFrame]:
        if not (view_names := [name for name in names if name in VIEWS]):
            return {}
        conditions = {
            condition
            for entity in ENTITIES
            for condition in view_violation_conditions(entity).values()
        }
        violations_df = materialize(
            select_view_test_records(build.log).filter(" OR ".join(sorted(conditions)))
        )
        return Build(violations_df, build.folder.path, to_store=()).relations(
            view_names
        )

    build_tables = partial(
        build.relations, [name for name in names if name not in VIEWS]
    )
    filtered_views, tables = run_together(build.spark, build_views, build_tables)
    return filtered_views | tables


def offenders(
    relations: Relations, tests: Iterable[DataTest] = rules.WAREHOUSE_TESTS
) -> DataFrame:
    """Return one row per violation of the `tests`, matching the quality report's counts.

    Each row identifies the test and includes, where the rule provides them, the `entity_id`, the
    `bad_value` as a string, and the `valid_from` of an invalid version.
    """
    columns_by_rule = defaultdict(list)
    for relation, rule, column in tests:
        columns_by_rule[relation, rule].append(column)

    def get_labeled_violations(relation: str, rule: str) -> DataFrame:
        violations_df = _find_violations(
            relations, relation, rule, columns_by_rule[relation, rule]
        )
        detail_exprs = (
            f"CAST({name if name in violations_df.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _VIOLATION_COLUMNS.items()
        )
        return with_labels(
            violations_df.selectExpr("column_name", *detail_exprs),
            relation=relation,
            rule=rule,
        )

    return union_all(get_labeled_violations(*group) for group in columns_by_rule)


def find_null_values(relations: Relations) -> DataFrame:
    """Count `null_rows` per entity id for each failing not-null test."""
    nulls_df = union_all(
        checks.check_not_null(relations[name], columns).selectExpr(
            f"'{name}' AS relation",
            "column_name",
            f"bigint({MODELS[name].id_column}) AS entity_id",
        )
        for name, columns in rules.NOT_NULL.items()
    )
    return nulls_df.groupBy(*nulls_df.columns).agg(count("*").alias("null_rows"))


def find_duplicate_values(
    relations: Relations, tests: Iterable[UniqueRule] = rules.UNIQUE
) -> DataFrame:
    """Return each duplicate value found by a uniqueness test, as a string."""

    def select_values(test: UniqueRule) -> DataFrame:
        value_expr = " || ',' || ".join(f"string({column})" for column in test.columns)
        filtered_df = relations[test.relation].filter(test.among)
        return filtered_df.selectExpr(
            *_label_columns(test), f"{value_expr} AS repeated_value"
        )

    values_df = union_all(map(select_values, tests))
    return checks.check_unique(values_df, ["relation", "column_name", "repeated_value"])


def find_unaccepted_values(
    relations: Relations, tests: Iterable[AcceptedValuesRule] = rules.ACCEPTED_VALUES
) -> DataFrame:
    """Return each value outside its column's accepted list, as a string, with its `occurrences`."""

    def select_violations(test: AcceptedValuesRule) -> DataFrame:
        violations_df = checks.check_accepted_values(
            relations[test.relation], test.column, test.values
        )
        return violations_df.selectExpr(
            *_label_columns(test), f"string({test.column}) AS bad_value"
        )

    by_value = union_all(map(select_violations, tests)).groupBy(
        "relation", "column_name", "bad_value"
    )
    return by_value.agg(count("*").alias("occurrences"))


def find_missing_parents(
    relations: Relations, tests: Iterable[RelationshipRule] = rules.RELATIONSHIPS
) -> DataFrame:
    """Return one row per child row and foreign key with no matching parent."""

    def find_orphans(test: RelationshipRule) -> DataFrame:
        child_df = relations[test.relation]
        parent_df = relations[test.parent]
        return checks.check_relationship(
            child_df, test.column, parent_df, test.field
        ).selectExpr(
            *_label_columns(test),
            f"{test.child_id} AS child_id",
            f"string({test.column}) AS missing_value",
        )

    return union_all(map(find_orphans, tests))


def find_invalid_versions(
    relations: Relations, rule: str, entities: Iterable[Entity] = DIMENSION_ENTITIES
) -> DataFrame:
    """Return the violations of one of `rules.VERSION_RULES` in the entities' dimensions."""
    versions_df = union_all(
        relations[entity.dimension].selectExpr(
            f"'{entity.dimension}' AS relation",
            f"{entity.key} AS entity_id",
            f"{entity.surrogate_key} AS version_sk",
            *VALIDITY_COLUMNS,
        )
        for entity in entities
    )
    return _VERSION_CHECKS[rule](versions_df).selectExpr(
        "relation", "* EXCEPT (relation)"
    )


def find_out_of_range_values(sources: Relations) -> DataFrame:
    """Return one row per non-positive quantity or negative amount in the source rows."""

    def select_violations(name: str, ranges: Mapping[str, str]) -> DataFrame:
        values = (when(col("column_name") == column, col(column)) for column in ranges)
        bad_value = coalesce(*values).cast(MONEY).alias("bad_value")
        violations_df = checks.check_predicates(sources[name], ranges)
        return violations_df.select(
            lit(name).alias("relation"), "column_name", "id", bad_value
        )

    return union_all(
        select_violations(name, ranges) for name, ranges in rules.SOURCE_RANGES.items()
    )


def find_orphaned_live_rows(relations: Relations) -> DataFrame:
    """Return non-deleted current-state rows whose direct parent is `missing` or `deleted`."""
    return union_all(
        checks.check_live_parent(
            relations[child.current], child.key, relations[parent.current], parent.key
        ).selectExpr(
            f"'{child.current}' AS relation",
            f"'{parent.key}' AS column_name",
            f"{child.key} AS child_id",
            f"{parent.key} AS parent_id",
            "problem",
        )
        for child, parent in LINKS
    )


def _label_columns(
    test: UniqueRule | AcceptedValuesRule | RelationshipRule,
) -> list[str]:
    return [f"'{test.relation}' AS relation", f"'{test.column}' AS column_name"]


def _find_violations(
    relations: Relations, name: str, rule: str, columns: Sequence[str]
) -> DataFrame:
    """Return `column_name` and the applicable `_VIOLATION_COLUMNS` for each violation of `rule`."""

    def filter_tests(
        tests: Iterable[UniqueRule | AcceptedValuesRule | RelationshipRule],
    ) -> list:
        return [
            test for test in tests if test.relation == name and test.column in columns
        ]

    if rule == "not_null":
        violations_df = checks.check_not_null(relations[name], columns)
        return violations_df.selectExpr(
            "column_name", f"{MODELS[name].id_column} AS entity_id"
        )
    if rule == "unique":
        violations_df = find_duplicate_values(relations, filter_tests(rules.UNIQUE))
        return violations_df.withColumnRenamed("repeated_value", "bad_value")
    if rule == "accepted_values":
        return find_unaccepted_values(relations, filter_tests(rules.ACCEPTED_VALUES))
    if rule == "relationship":
        violations_df = find_missing_parents(
            relations, filter_tests(rules.RELATIONSHIPS)
        )
        return violations_df.withColumnsRenamed(
            {"child_id": "entity_id", "missing_value": "bad_value"}
        )
    if rule == "no_gaps":
        dates_df = with_labels(relations[name], column_name="date")
        return checks.check_date_gaps(dates_df, ["column_name"]).withColumnRenamed(
            "date", "bad_value"
        )
    entities = [entity for entity in DIMENSION_ENTITIES if entity.dimension == name]
    return with_labels(
        find_invalid_versions(relations, rule, entities), column_name=columns[0]
    )
