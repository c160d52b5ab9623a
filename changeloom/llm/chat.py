"""Format chat datasets with different layouts into a single template with a loss mask.

A row's fingerprint is the hash of its non-null nested field paths, such as `messages[].role`.
It selects a `Layout`, which declaratively maps those fields to turns with a role and a text.
One table can therefore mix prompt-response pairs, instructions and message lists, as happens when
files from several datasets are read together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    create_map,
    flatten,
    lit,
    md5,
    nullif,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, AtomicType, StructType

from changeloom.llm.texts import prefix_scan, total
from changeloom.operators.sequences import SLICE, SlicedWindow

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Aliases that public chat datasets use for the standard roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Maps each field path to its column. Fields nested in an array are array columns.
Fields = Mapping[str, Column]


@dataclass(frozen=True)
class FixedRoleMessage:
    """A turn with a fixed `role` and the non-empty texts at `paths`, joined by a blank line."""

    role: str
    paths: tuple[str, ...]
    skip_if_empty: bool = False

    def turns(self, fields: Fields) -> Column:
        parts = (nullif(fields[path], lit("")) for path in self.paths)
        turns = array(_build_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class Message:
    """A single turn whose role is read from a field, without resolving aliases."""

    role: str
    text: str

    def turns(self, fields: Fields) -> Column:
        return array(_build_turn(fields[self.role], fields[self.text]))


@dataclass(frozen=True)
class Messages:
    """One turn per array element, with `ROLE_ALIASES` resolved."""

    role: str
    text: str

    def turns(self, fields: Fields) -> Column:
        aliases = create_map(
            *(lit(name) for pair in ROLE_ALIASES.items() for name in pair)
        )
        roles, texts = (
            coalesce(fields[path], array()) for path in (self.role, self.text)
        )
        return zip_with(
            roles,
            texts,
            lambda role, text: _build_turn(coalesce(aliases[role], role), text),
        )


@dataclass(frozen=True)
class Layout:
    """A mapping for rows that populate all `required` paths, any `optional` ones and no others."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    parts: tuple[FixedRoleMessage | Message | Messages, ...]

    def fingerprints(self) -> list[str]:
        return [
            hashlib.md5(
                "\n".join(sorted([*self.required, *present])).encode()
            ).hexdigest()
            for count in range(len(self.optional) + 1)
            for present in combinations(self.optional, count)
        ]


def _prompt_response_layout(
    name: str, prompt: str, response: str, *context: str
) -> Layout:
    parts = (
        _SYSTEM,
        FixedRoleMessage("user", (prompt, *context)),
        FixedRoleMessage("assistant", (response,)),
    )
    return Layout(name, (prompt, response), ("system", *context), parts)


def _message_list_layout(name: str, role: str, text: str) -> Layout:
    return Layout(name, (role, text), ("system",), (_SYSTEM, Messages(role, text)))


_SYSTEM = FixedRoleMessage("system", ("system",), skip_if_empty=True)

LAYOUTS = (
    Layout("turn_row", ("role", "text"), (), (Message("role", "text"),)),
    _message_list_layout("messages", "messages[].role", "messages[].content"),
    _message_list_layout(
        "conversations", "conversations[].from", "conversations[].value"
    ),
    _prompt_response_layout("prompt_completion", "prompt", "completion"),
    _prompt_response_layout("prompt_response", "prompt", "response"),
    _prompt_response_layout("instruction_output", "instruction", "output", "input"),
    _prompt_response_layout(
        "instruction_response", "instruction", "response", "context"
    ),
    _prompt_response_layout("question_answer", "question", "answer", "context"),
)


def normalize_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add or replace the columns `layout` and `turns`, an array of `role` and `text` structs.

    Only layouts whose required paths exist in the schema are considered, and only their paths are
    fingerprinted, so extra columns have no effect. If a row's fingerprint is unknown, for example
    because a text is null, the schema's fingerprint is used as a fallback, with null roles and
    texts treated as empty. If neither matches, the row is kept with both columns null.
    """
    fields = dict(_iter_leaf_fields(df.schema))
    layouts = [layout for layout in layouts if fields.keys() >= set(layout.required)]
    layout_paths = {
        path for layout in layouts for path in (*layout.required, *layout.optional)
    }
    paths = sorted(layout_paths & fields.keys())
    populated = [when(fields[path].isNotNull(), lit(path)) for path in paths]
    fields |= {
        path: lit(None).cast(_text_type(path)) for path in layout_paths - fields.keys()
    }

    def match_layouts(path_cols: Sequence[Column]) -> list[Column]:
        fingerprint = md5(concat_ws("\n", *path_cols))
        return [
            when(fingerprint.isin(layout.fingerprints()), layout.name)
            for layout in layouts
        ]

    null_string = lit(None).cast("string")
    name = coalesce(
        null_string,
        *match_layouts(populated),
        *match_layouts([lit(path) for path in paths]),
    )
    turns = coalesce(
        lit(None).cast("array<struct<role: string, text: string>>"),
        *(
            when(
                name == layout.name,
                concat(*(part.turns(fields) for part in layout.parts)),
            )
            for layout in layouts
        ),
    )
    return df.withColumns({"layout": name, "turns": turns})


def format_conversations(
    df: DataFrame,
    key: str = "conv_id",
    order_col: str = "turn",
    layouts: Sequence[Layout] = LAYOUTS,
    trained_role: str = "assistant",
) -> DataFrame:
    """Return one row per `key` with the `formatted` conversation, `loss_spans` and `unmapped_rows`.

    Each turn is rendered as `TURN_START`, the URL-encoded role, a newline, the `escape`d text and
    `TURN_END`. `loss_spans` cover exactly the texts of `trained_role`, as code point offsets.
    `unmapped_rows` counts the rows that matched no layout and therefore produced no turn.

    Rows within a key are sorted by the integer or string column `order_col`, if present, with nulls
    last and ties broken by role and text. Duplicate rows produce duplicate turns, rows with a null
    key form one conversation, and empty input gives an empty result. Use `format_segments` if a
    conversation may be too long for one row.
    """

    def shift_spans(segment: Column, end: Column) -> Column:
        segment_start = end - F.length(segment["formatted"])
        return zip_with(
            segment["loss_spans"],
            array_repeat(segment_start, size(segment["loss_spans"])),
            lambda span, offset: struct(
                *((span[name] + offset).alias(name) for name in ("start", "end"))
            ),
        )

    lengths = transform("segments.formatted", lambda text: F.length(text))
    spans = zip_with("segments", prefix_scan(lengths, lambda a, b: a + b), shift_spans)
    return collect_segments(
        format_segments(df, key, order_col, layouts, trained_role), key
    ).select(
        key,
        array_join("segments.formatted", "").alias("formatted"),
        flatten(spans).alias("loss_spans"),
        total(col("segments.unmapped_rows")).alias("unmapped_rows"),
    )


def format_segments(
    df: DataFrame,
    key: str = "conv_id",
    order_col: str = "turn",
    layouts: Sequence[Layout] = LAYOUTS,
    trained_role: str = "assistant",
) -> DataFrame:
    """Like `format_conversations`, but split conversations with very many rows across tasks.

    Splits fall on turn boundaries. Concatenating the output rows in `segment` order gives the full
    conversation, and spans are relative to the start of their segment. Rows that tie on `order_col`
    share a segment. An unsplit conversation is a single row with a null `segment`.
    """
    sort_key = col(order_col) if order_col in df.columns else lit(0)
    turns_df = normalize_turns(df, layouts).select(
        key, sort_key.isNull().alias("unplaced"), sort_key.alias("place"), "turns"
    )
    window = SlicedWindow.fitted(turns_df, [key], ["unplaced", "place"])
    segment = col(SLICE) if window.has_cuts else lit(None).cast("int")
    part = struct("unplaced", "place", "turns")
    sorted_parts = sort_array(collect_list(when(col("turns").isNotNull(), part)))
    grouped_df = (
        window.sliced(turns_df)
        .groupBy(key, segment.alias("segment"))
        .agg(
            sorted_parts.alias("parts"),
            count_if(col("turns").isNull()).alias("unmapped_rows"),
        )
    )

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        return struct(
            concat(header, escape(turn["text"]), lit(TURN_END)).alias("block"),
            when(turn["role"] == trained_role, F.length(header)).alias("loss_from"),
        )

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn["block"]) + turn["loss_from"]
        return struct(start.alias("start"), (end - len(TURN_END)).alias("end"))

    ends = prefix_scan(
        transform("turns.block", lambda block: F.length(block)), lambda a, b: a + b
    )
    spans = F.filter(
        zip_with("turns", ends, build_loss_span), lambda span: span["start"].isNotNull()
    )
    return grouped_df.withColumn(
        "turns", transform(flatten("parts.turns"), render_turn)
    ).select(
        key,
        "segment",
        array_join("turns.block", "").alias("formatted"),
        spans.alias("loss_spans"),
        "unmapped_rows",
    )


def collect_segments(segments: DataFrame, key: str = "conv_id") -> DataFrame:
    """Collect each `key`'s `segments` in order. Only split conversations are shuffled."""
    part = struct("segment", *segments.drop(key, "segment").columns)
    unsplit_df = segments.filter("segment IS NULL").select(
        key, array(part).alias("segments")
    )
    split_groups = segments.filter("segment IS NOT NULL").groupBy(key)
    return unsplit_df.union(split_groups.agg(sort_array(collect_list(part))))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation losslessly back into its turns."""

    def parse_block(block: Column) -> Column:
        role = substring_index(block, "\n", 1)
        length = F.length(block) - F.length(role) - 1 - len(TURN_END)
        return _build_turn(
            url_decode(role), unescape(substring(block, F.length(role) + 2, length))
        )

    blocks = split(formatted, rf"\Q{TURN_START}\E")
    return transform(F.filter(blocks, lambda _, index: index > 0), parse_block)


def escape(text: Column) -> Column:
    """Insert an extra backslash between `<` and `|` so the text cannot contain a control token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _build_turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _text_type(path: str) -> str:
    return "array<string>" if "[]" in path else "string"


def _iter_leaf_fields(
    schema: StructType, prefix: str = "", parent: Column | None = None
) -> Iterator[tuple[str, Column]]:
    """Yield each atomic field's path and string-cast column, within structs and one array level."""
    for field in schema:
        quoted = "`" + field.name.replace("`", "``") + "`"
        column = col(quoted) if parent is None else parent[field.name]
        path = prefix + field.name
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and "[]" not in path:
            path = f"{path}[]"
            data_type = data_type.elementType
        if isinstance(data_type, StructType):
            yield from _iter_leaf_fields(data_type, f"{path}.", column)
        elif isinstance(data_type, AtomicType):
            yield path, column.cast(_text_type(path))
