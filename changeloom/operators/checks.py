"""Data quality checks. Each returns the violating rows or groups, so an empty result passes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, year

from changeloom.frames import allow_skew_join_split
from changeloom.operators.sequences import SlicedWindow

# Row-level predicates that identify an invalid version.
CURRENT_FLAG_MISMATCH = "is_current != (valid_to IS NULL)"
IS_EMPTY_INTERVAL = "valid_to <= valid_from"

_TIME_ORDER = (
    "valid_from IS NULL",
    "unix_micros(valid_from)",
    "valid_to IS NULL",
    "unix_micros(valid_to)",
)


def check_predicates(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per violated rule, in one scan. A rule that evaluates to null passes.

    `rules` maps each column to the SQL predicate it must satisfy; `column_name` identifies the
    column that failed.
    """
    invalid_df = df.filter(" OR ".join(f"NOT ({rule})" for rule in rules.values()))
    failures_sql = ", ".join(
        f"IF(NOT ({rule}), '{name}', NULL)" for name, rule in rules.items()
    )
    exploded_df = invalid_df.selectExpr(
        "*", f"explode(array({failures_sql})) AS column_name"
    )
    return exploded_df.filter("column_name IS NOT NULL")


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return each row once per null in `columns`, with the null column in `column_name`."""
    return check_predicates(df, {name: f"{name} IS NOT NULL" for name in columns})


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate values of `columns` with `occurrences`. Keys with a null are ignored."""
    grouped = df.dropna(subset=list(columns)).groupBy(*columns)
    return grouped.agg(count("*").alias("occurrences")).filter("occurrences > 1")


def check_accepted_values(
    df: DataFrame, column: str, accepted: Iterable[str | int]
) -> DataFrame:
    """Return rows whose `column` is not among the `accepted` values. Nulls pass."""
    return df.filter(~col(column).isin(*accepted))


def check_relationship(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null `foreign_key` has no matching `parent_key`."""
    parent_keys_df = parent_df.select(col(parent_key).alias(foreign_key))
    return child_df.filter(isnotnull(foreign_key)).join(
        parent_keys_df, foreign_key, "left_anti"
    )


def check_live_parent(
    child_df: DataFrame, child_key: str, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return non-deleted rows of a current-state table whose parent is `missing` or `deleted`."""
    parent_status_df = allow_skew_join_split(
        parent_df.selectExpr(join_key, "is_deleted IS TRUE AS _is_gone")
    )
    return (
        child_df.filter("NOT is_deleted")
        .dropna(subset=[child_key, join_key])
        .join(parent_status_df, join_key, "left")
        .filter("_is_gone IS NOT FALSE")
        .withColumn("problem", expr("IF(_is_gone, 'deleted', 'missing')"))
        .drop("_is_gone")
    )


def check_unique_start(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of key and `valid_from`, with the number of `versions`."""
    counts_df = history.groupBy(*keys, "valid_from").agg(count("*").alias("versions"))
    return counts_df.filter("versions > 1")


def check_one_current(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that do not have exactly one current version."""
    counts_df = history.groupBy(*keys).agg(
        count_if("is_current").alias("current_versions"), count("*").alias("versions")
    )
    return counts_df.filter("current_versions != 1")


def check_current_flag(history: DataFrame) -> DataFrame:
    """Return versions that are closed but flagged current, or open but not flagged current."""
    return history.filter(CURRENT_FLAG_MISMATCH)


def check_interval_order(history: DataFrame) -> DataFrame:
    """Return versions where `valid_to <= valid_from`. `problem` is `empty` or `inverted`."""
    invalid_df = history.filter(IS_EMPTY_INTERVAL)
    return invalid_df.withColumn(
        "problem", expr("IF(valid_to = valid_from, 'empty', 'inverted')")
    )


def check_contiguous(
    history: DataFrame, keys: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Find gaps and overlaps: versions that do not end at the key's `next_valid_from` in time order.

    `tiebreak_col` distinguishes versions with identical intervals, so that large groups of them can
    still be distributed across tasks.
    """
    sliced_window = SlicedWindow.fitted(history, keys, [*_TIME_ORDER, tiebreak_col])
    invalid_df = sliced_window.with_next(
        history,
        "following",
        ["valid_from"],
        keep="NOT (valid_to <=> following.valid_from)",
    )
    return invalid_df.withColumn("next_valid_from", col("following.valid_from")).drop(
        "following"
    )


def check_date_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's dates that are followed by a gap, with `next_date` and `missing_days`."""
    dates_df = df.select(*keys, "date").filter("date IS NOT NULL").distinct()
    gaps_df = SlicedWindow(keys, ["date"], [year("date")]).with_next(
        dates_df, "following", ["date"], keep="following.date > date + 1"
    )
    return gaps_df.selectExpr(
        *keys,
        "date",
        "following.date AS next_date",
        "datediff(following.date, date) - 1 AS missing_days",
    )
