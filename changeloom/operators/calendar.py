"""Date dimension and date key lookup."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_add, lit

from changeloom.functions.clock import utc_date


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of dates covered by the date dimension."""

    first: date = date(2020, 1, 1)
    last: date = date(2035, 12, 31)


def dim_date(spark: SparkSession, date_range: DateRange = DateRange()) -> DataFrame:
    """Return one row per day, with ISO weeks and weekdays (Monday is 1).

    A reversed range produces no rows.
    """
    num_days = max((date_range.last - date_range.first).days + 1, 0)
    date_expr = date_add(
        lit(date_range.first.isoformat()).cast("date"), col("id").cast("int")
    )
    dates_df = spark.range(num_days, numPartitions=1).select(date_expr.alias("date"))
    return dates_df.selectExpr(
        "year(date) * 10000 + month(date) * 100 + day(date) AS date_sk",
        "date",
        "year(date) AS year",
        "quarter(date) AS quarter",
        "month(date) AS month",
        "date_format(date, 'MMMM') AS month_name",
        "weekofyear(date) AS week",
        "day(date) AS day_of_month",
        "weekday(date) + 1 AS day_of_week",
        "weekday(date) >= 5 AS is_weekend",
    )


def with_date_key(
    facts: DataFrame, calendar: DataFrame, timestamp_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the key for the UTC date of `timestamp_col`; null outside the calendar."""
    # Safe to broadcast: at one row per day, even years 1 to 9999 are under four million int pairs.
    date_keys_df = broadcast(
        calendar.selectExpr("date AS _date", f"date_sk AS {output_col}")
    )
    return facts.join(
        date_keys_df, utc_date(timestamp_col) == col("_date"), "left"
    ).drop("_date")
