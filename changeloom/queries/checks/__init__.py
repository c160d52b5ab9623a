"""Data quality checks that return failing rows. An empty result means the check passed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.entities import (
    CUSTOMERS,
    DIMENSION_ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
)
from changeloom.frames import with_labels
from changeloom.functions.clock import utc_date
from changeloom.operators import checks
from changeloom.plans import quality, rules
from changeloom.plans.audit_reports import key_by_source_name
from changeloom.plans.constraints import constraint_report
from changeloom.plans.models import CALENDAR, CURRENT_STATES, DIMENSIONS
from changeloom.queries.workspace import (
    Inputs,
    dataset,
    get_input_release,
    scratch_build,
)

# Relations that are tested directly and also feed downstream models.
_FACT_INPUTS = (ORDERS.current, ORDER_ITEMS.current, PAYMENTS.current, ORDERS.fact)


def check_not_null(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the entities that fail the declared not-null tests."""
    build = scratch_build(spark, inputs, *_FACT_INPUTS)
    return quality.find_null_values(
        quality.get_prefiltered_relations(build, rules.NOT_NULL)
    )


def check_unique(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find duplicate warehouse keys, and duplicate business keys among non-deleted rows."""
    tests = [*rules.UNIQUE, *rules.BUSINESS_KEYS]
    build = scratch_build(spark, inputs, *_FACT_INPUTS, CUSTOMERS.current)
    return quality.find_duplicate_values(
        build.relations(test.relation for test in tests), tests
    )


def check_accepted_values(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find operations, date parts, statuses and payment methods outside their accepted values."""
    names = [test.relation for test in rules.ACCEPTED_VALUES]
    relations = quality.get_prefiltered_relations(scratch_build(spark, inputs), names)
    tests = [*rules.ACCEPTED_VALUES, *rules.SOURCE_ACCEPTED_VALUES]
    return quality.find_unaccepted_values(relations | _sources(spark, inputs), tests)


def check_relationships(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find foreign key violations in the order fact table and the source tables."""
    names = [
        name for test in rules.RELATIONSHIPS for name in (test.relation, test.parent)
    ]
    relations = scratch_build(spark, inputs).relations(names)
    tests = [*rules.RELATIONSHIPS, *rules.SOURCE_RELATIONSHIPS]
    return quality.find_missing_parents(relations | _sources(spark, inputs), tests)


def check_value_ranges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find source rows with a non-positive quantity or a negative monetary amount."""
    return quality.find_out_of_range_values(_sources(spark, inputs))


def check_unique_version_start(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find customers and products with multiple versions sharing the same `valid_from`."""
    return _check_versions(spark, inputs, "unique_start")


def check_one_current_version(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find customers and products that do not have exactly one current version."""
    return _check_versions(spark, inputs, "one_current")


def check_current_flag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find stored versions whose `is_current` flag is inconsistent with their validity interval.

    A fresh build derives the flag from whether the interval is open, so this checks stored
    dimensions instead: those of a published warehouse if given, otherwise those written to the
    data directory by an external loader.
    """
    if get_input_release(spark, inputs):
        return _check_versions(spark, inputs, "current_flag")
    data = dataset(spark, inputs)
    dimensions = {
        entity.dimension: data.stored_dimension(entity) for entity in DIMENSION_ENTITIES
    }
    return quality.find_invalid_versions(dimensions, "current_flag")


def check_source_constraints(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check source not-null and unique constraints on the exports and the rebuilt live state."""
    build = scratch_build(
        spark, inputs, *(entity.current for entity in rules.NATURAL_KEYS)
    )
    return constraint_report(
        dataset(spark, inputs).sources(), build.relations(CURRENT_STATES)
    )


def check_interval_order(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find versions whose validity interval is empty or inverted."""
    return _check_versions(spark, inputs, "interval_order").drop("is_current")


def check_contiguous_versions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find gaps and overlaps between consecutive versions of a customer or product."""
    return _check_versions(spark, inputs, "contiguous").drop("version_sk", "is_current")


def check_date_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find missing days in the date dimension and in the series of order dates."""
    calendar_df, orders_df = scratch_build(spark, inputs).each(CALENDAR, ORDERS.current)
    order_dates_df = orders_df.select(utc_date("created_at").alias("date"))
    date_series_df = with_labels(
        calendar_df.select("date"), series=CALENDAR
    ).unionByName(with_labels(order_dates_df, series="order_dates"))
    return checks.check_date_gaps(date_series_df, ["series"])


def orphaned_live_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find non-deleted orders, items and payments whose parent was deleted or has not arrived."""
    build = scratch_build(spark, inputs, ORDERS.current, ORDER_ITEMS.current)
    return quality.find_orphaned_live_rows(build.relations(CURRENT_STATES))


def _sources(spark: SparkSession, inputs: Inputs) -> dict[str, DataFrame]:
    return key_by_source_name(dataset(spark, inputs).sources())


def _check_versions(spark: SparkSession, inputs: Inputs, rule: str) -> DataFrame:
    return quality.find_invalid_versions(
        scratch_build(spark, inputs).relations(DIMENSIONS), rule
    )
