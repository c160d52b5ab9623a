"""Column functions for text and spans that run in near-linear time, even on very long texts.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

_BLOCK_SIZE = 256


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def replace_invalid_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes, which Spark accepts but Python rejects, with U+FFFD."""
    return make_valid_utf8(text)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(counts: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Doubles the stride at each step, since appending to an accumulator would copy it per element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, index: when(index < stride, x).otherwise(
                combine(acc[index - stride], x)
            ),
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a `value` field.

    `pattern` must not produce empty matches.
    """

    def build_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        segment_lengths = zip_with(
            coalesce(gaps, matches), matches, lambda a, b: F.length(a) + F.length(b)
        )
        return zip_with(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            matches,
            lambda end, value: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring covered by each span.

    The text is split into blocks first because `substring` always scans code points from the start.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        length = greatest(span["end"] - span["start"], lit(0))
        first_block = floor(span["start"] / _BLOCK_SIZE) + 1
        num_blocks = floor(length / _BLOCK_SIZE) + 2
        block_text = array_join(
            F.slice(blocks, first_block.cast("int"), num_blocks.cast("int")), ""
        )
        return substring(block_text, span["start"] % _BLOCK_SIZE + 1, length)

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)
    return let(
        text_blocks,
        lambda blocks: transform(spans, lambda span: extract_span(blocks, span)),
    )
