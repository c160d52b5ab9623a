"""Strict type conversion for JSON fields extracted as strings.

A plain cast is too lenient: it trims whitespace, accepts `today` as a timestamp and falls back to
the session time zone. Each value is therefore validated against its type's wire format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_extract, when

from changeloom.entities import COUNT, ID, MONEY, TEXT, TIME
from changeloom.functions.documents import get_raw_json_field

_TYPE_PATTERNS = {
    ID: r"^-?\d+\z",
    COUNT: r"^-?\d+\z",
    MONEY: r"^[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?0*\d{1,3})?\z",
    TIME: r"^\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[-+]\d\d(?::?\d\d)?)\z",
}

# Any ISO 8601 timestamp with a zone, in basic or extended format. Capture groups: year; month and
# day, day of year, or week and weekday; hour, minute and second; fraction of the last unit; zone.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(?:(\d\d)-?(\d\d)|(\d{3})|W(\d\d)-?([1-7]))"
    r"T([01]\d|2[0-3]|24(?=[0:.,]*[-+Z]))(?::?([0-5]\d)(?::?([0-5]\d))?)?(?:[.,](\d+))?"
    r"(Z|[-+]\d\d(?::?\d\d)?)\z"
)

# Fast path: nearly every key has this format, and a substring is far cheaper than parsing JSON.
_IS_PLAIN_KEY = r"""event_key RLIKE r'^\{"id": ?(?:0|-?[1-9]\d*)\}\z'"""
_PLAIN_KEY_DIGITS = "ltrim(substring(event_key, 7, octet_length(event_key) - 7))"


def try_convert(col_name: str, kind: str) -> Column:
    """Convert a string column to the Spark type `kind`, returning null for invalid values."""
    if kind == TEXT:
        return col(col_name)
    fallback = _parse_iso_timestamp_sql(col_name) if kind == TIME else "NULL"
    return expr(
        f"IF({col_name} RLIKE r'{_TYPE_PATTERNS[kind]}', try_cast({col_name} AS {kind}), {fallback})"
    )


def key_text() -> Column:
    """Extract the `id` field of a change log row's `event_key` as a string."""
    return _extract_plain_key_or_else(get_raw_json_field("event_key", "id"))


def key_id() -> Column:
    """Extract the `id` field of a change log row's `event_key` as a bigint."""
    digits = regexp_extract(
        get_raw_json_field("event_key", "id"), _TYPE_PATTERNS[ID], 0
    )
    return _extract_plain_key_or_else(digits).try_cast(ID)


def _parse_iso_timestamp_sql(col_name: str) -> str:
    """Build SQL that parses every `_ISO_TIMESTAMP_PATTERN` format; a cast supports only one."""
    (
        year,
        month,
        day,
        day_of_year,
        week,
        weekday,
        hour,
        minute,
        second,
        fraction,
        zone,
    ) = (f"part[{group}]" for group in range(11))
    ordinal_date = f"date({year}) + (int({day_of_year}) - 1)"
    week_start = f"next_day(date({year}) - 4, 'MON') + 7 * (int({week}) - 1)"
    date = f"""CASE
        WHEN {month} != '' THEN concat_ws('-', {year}, {month}, {day})
        WHEN {day_of_year} != '' THEN IF(year({ordinal_date}) = int({year}), string({ordinal_date}), NULL)
        WHEN weekofyear({week_start}) = int({week}) THEN string({week_start} + (int({weekday}) - 1))
    END"""
    seconds = (
        f"int('0' || {hour}) * 3600L + int('0' || {minute}) * 60 + int('0' || {second})"
    )
    unit_micros = f"CASE '' WHEN {minute} THEN 3600000000 WHEN {second} THEN 60000000 ELSE 1000000 END"
    fraction_micros = (
        f"bigint(CAST('0.' || left({fraction}, 12) AS decimal(12,12)) * {unit_micros})"
    )
    midnight_micros = (
        f"unix_micros(try_cast(concat({date}, 'T00:00:00', {zone}) AS timestamp))"
    )
    group_refs = ";".join(f"${group}" for group in range(1, 12))
    return f"""IF({col_name} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', transform(
        array(split(regexp_replace({col_name}, r'{_ISO_TIMESTAMP_PATTERN}', '{group_refs}'), ';')),
        part -> timestamp_micros({midnight_micros} + ({seconds}) * 1000000 + {fraction_micros})
    )[0], NULL)"""


def _extract_plain_key_or_else(fallback: Column) -> Column:
    return when(expr(_IS_PLAIN_KEY), expr(_PLAIN_KEY_DIGITS)).otherwise(fallback)
