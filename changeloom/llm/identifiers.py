"""Pattern-based detection of structured PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from changeloom.llm.texts import find_all, let


@dataclass(frozen=True)
class IdentifierType:
    """A PII type defined by a regex `pattern` and a `valid` predicate applied to each match.

    `sign` is a substring prefilter: texts that do not contain it are skipped.
    """

    name: str
    sign: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index_from_end: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_end % 2)
        return when(product > 9, product - 9).otherwise(product)

    def has_valid_checksum(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), weight_digit)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(12, 19), checksum % 10 == 0)

    return let(_extract_digits(value), has_valid_checksum)


# Possessive quantifiers and lookbehinds prevent backtracking and retries inside a failed run. They
# do not affect the matches, but avoid quadratic time and stack overflows on long alphanumeric runs.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    IdentifierType(
        "ip",
        ".",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
    ),
    IdentifierType("card", "", r"[0-9](?:[\x20-]?[0-9])++", _passes_luhn),
    IdentifierType(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)


def span(start: Column, end: Column, kind: str, value: Column) -> Column:
    """Build a span struct that sorts by start, then `IDENTIFIER_TYPES` order (other kinds last)."""
    type_names = [id_type.name for id_type in IDENTIFIER_TYPES]
    rank = type_names.index(kind) if kind in type_names else len(type_names)
    fields = {
        "start": start,
        "rank": lit(rank),
        "end": end,
        "kind": lit(kind),
        "value": value,
    }
    return struct(*(column.alias(name) for name, column in fields.items()))


def find_identifier_spans(text: Column) -> Column:
    """Return sorted spans for all `IDENTIFIER_TYPES`. Only spans of different types can overlap."""

    def find_spans(id_type: IdentifierType) -> Column:
        matches = find_all(
            when(text.contains(id_type.sign), text).otherwise(""), id_type.pattern
        )
        return transform(
            F.filter(matches, lambda match: id_type.valid(match["value"])),
            lambda match: span(
                match["start"], match["end"], id_type.name, match["value"]
            ),
        )

    return sort_array(concat(*map(find_spans, IDENTIFIER_TYPES)))


def entity_of(identifier: Column) -> Column:
    """Return the normalised entity key for a span from `find_identifier_spans`."""
    kind = identifier["kind"]
    value = identifier["value"]
    normalised = when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        lower(value)
    )
    return concat(kind, lit(":"), normalised)
