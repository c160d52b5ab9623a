"""Strict, standards-compliant JSON parsing.

Spark's parsers are lenient enough to accept corrupt records: they ignore trailing content after the
first value and return partial results for malformed documents. To detect this, an end marker is
appended to each input, and the parser reaches it only if the input is one complete value. The
marker is randomly generated per expression and never appears in output, so input cannot spoof it.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    when,
)

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_fault')"
)

# Group 1 captures a string's contents; group 2 captures a number with a fraction or an exponent.
_STRING_OR_FRACTION = r'"((?:[^"\\]++|\\.)*+)"|(-?\d++[.eE][-+\deE]++)'
# Spark parses such numbers as doubles, which reformats them: `5.00` becomes `5.0`.
_REFORMATTED_NUMBER_PATTERN = r'^"?-?(?:\d++\.\d|Infinity)'
# Parsing as a double changes the rounded cents only if it yields a half cent, with extra decimals.
_EXCESS_SCALE_PATTERN = r"\.\d{3}|E"


def parse_envelope(
    json_col: str,
    payload: str,
    verbatim: Sequence[str] = (),
    amount_paths: Sequence[str] = (),
) -> Column:
    """Parse the record key or value in `json_col`, using `payload` as the payload's Spark type.

    Returns a struct of `payload` and `has_misfit`, or null unless the input is exactly one JSON
    value. `has_misfit` flags a schema mismatch: the mismatched field is null and the other fields
    are unaffected.

    Payload fields at the dotted `verbatim` paths keep their original text even if they are numbers,
    and those at `amount_paths` keep enough precision to round to the correct cent. A document is
    parsed once, and reparsed only if it has a schema mismatch or one of these numbers.
    """
    marker = _generate_end_marker()
    schema = f"payload {payload}, {marker} boolean, _fault string"
    # Append the marker as the last field. Operating on bytes avoids counting characters.
    marker_field = f"""binary(',"{marker}":true}}')"""
    marked_json = f"string(overlay(binary({json_col}) PLACING {marker_field} FROM octet_length({json_col})))"
    payload_sql = "parsed.payload"
    if reparse_patterns := dict.fromkeys(
        verbatim, _REFORMATTED_NUMBER_PATTERN
    ) | dict.fromkeys(amount_paths, _EXCESS_SCALE_PATTERN):
        needs_reparse = " OR ".join(
            f"{payload_sql}.{path} RLIKE r'{pattern}'"
            for path, pattern in reparse_patterns.items()
        )
        payload_sql = f"IF({needs_reparse}, from_json({_quote_fractional_numbers(json_col)}, '{schema}').payload, {payload_sql})"
    # Bind the parsed value via a single-element array, so it is evaluated once for all references.
    return expr(f"""
        transform(
            array(from_json(
                IF(endswith({json_col}, '}}'), {marked_json}, {json_col}), '{schema}', {_STRICT_OPTIONS}
            )),
            parsed -> CASE WHEN parsed._fault IS NULL AND parsed.{marker} OR {_is_json_sql(json_col)}
                THEN struct({payload_sql} AS payload, parsed._fault IS NOT NULL AS has_misfit)
            END
        )[0]""")


def is_json(json_col: str) -> Column:
    """Check whether `json_col` contains exactly one JSON value. Returns false for null."""
    return expr(_is_json_sql(json_col))


def get_raw_json_field(json_col: str, path: str | Column) -> Column:
    """Return the original text of the field at the dotted `path`; null if absent or invalid JSON."""
    json_path = concat(lit("$."), lit(path))
    field_value = call_function(
        "get_json_object", expr(_quote_fractional_numbers(json_col)), json_path
    )
    return when(is_json(json_col), field_value)


def restore_number_literal(
    value: str, json_col: str, parent_path: str, name: str
) -> Column:
    """Restore the number literal for `value`, read from field `name` at `parent_path` in `json_col`.

    Monetary amounts are serialized as strings that look like reformatted numbers. They skip the
    reparse, because their field name is always followed by a quoted value.
    """
    quoted_name = f"""concat('"', {name}, '"')"""
    stripped_json = f"""replace(replace({json_col}, {quoted_name} || ':"'), {quoted_name} || ': "')"""
    may_be_number = expr(
        f"{value} RLIKE r'{_REFORMATTED_NUMBER_PATTERN}' AND contains({stripped_json}, {quoted_name})"
    )
    path = concat_ws(".", lit(parent_path), name)
    return coalesce(when(may_be_number, get_raw_json_field(json_col, path)), value)


def is_integer_or_null(json_col: str, path: str) -> Column:
    """Check whether the field at `path` is absent, null or an unquoted integer of any size."""
    value = f"get_json_object({json_col}, '$.{path}')"
    data_type = (
        f"schema_of_variant(try_variant_get(try_parse_json({json_col}), '$.{path}'))"
    )
    return expr(
        rf"{value} IS NULL OR {value} RLIKE r'^-?\d+\z' AND {data_type} != 'STRING'"
    )


def _is_json_sql(json_col: str) -> str:
    marker = _generate_end_marker()
    marked_array = f"""try_parse_json(concat('[', {json_col}, ',"{marker}"]'))"""
    return f"(try_variant_get({marked_array}, '$[1]', 'string') <=> '{marker}')"


def _generate_end_marker() -> str:
    return f"_end_{secrets.token_hex(12)}"


def _quote_fractional_numbers(json_col: str) -> str:
    """Build SQL that quotes the fractional numbers in valid JSON, leaving strings unchanged."""
    return f"""regexp_replace({json_col}, r'{_STRING_OR_FRACTION}', '"$1$2"')"""
