"""Exact deduplication that handles heavy hitters separately to avoid skew.

Two texts are duplicates if they are identical after removing all `WHITESPACE`; null is treated as
empty. The text with the most code points is kept, with ties broken by smallest `doc_id`, nulls last.

Misra-Gries summaries find the digests that may account for more than `1 / (num_counters + 1)` of
all rows. An exact count verifies them and selects the row to keep for each. These heavy hitters, at
most `num_counters`, are broadcast so that their duplicates are resolved map-side. Only the
remaining rows are shuffled by digest, so no task receives a group larger than that fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    length,
    lit,
    monotonically_increasing_id,
    nth_value,
    pmod,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from changeloom.frames import computed_once
from changeloom.llm.texts import WHITESPACE, text_or_empty
from changeloom.sources.folders import materialize

# Rows per counter in an initial summary, and the number of summaries combined in each merge.
_ROWS_PER_COUNTER, _FAN_IN = 8, 256


def find_exact_duplicates(docs: DataFrame, num_counters: int = 1000) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row of `docs`.

    `digest` is the SHA-256 of the text without whitespace. Exactly one row per group is `kept`,
    even if rows are fully identical. Columns other than `doc_id` and `text` are ignored, and empty
    input gives an empty result. No text is shuffled.
    """
    # A materialized row ID breaks ties between identical rows, so none ties with the kept row.
    rank = _rank().withField("number", monotonically_increasing_id())
    digests = materialize(
        docs.select(_text_digest().alias("digest"), rank.alias("rank"))
    )
    resolved_df, remaining_df = _split_heavy_hitter_duplicates(
        digests, _find_verified_heavy_hitters(digests, num_counters)
    )
    window = Window.partitionBy("digest").orderBy("rank")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled_df = remaining_df.select(
        "rank.doc_id",
        first("rank.doc_id").over(full_window).alias("keep_id"),
        coalesce("copies", count("*").over(full_window)).alias("group_size"),
        (F.row_number().over(window) == 1).alias("kept"),
        "digest",
    )
    return shuffled_df.union(
        resolved_df.select(
            "rank.doc_id", "winner.doc_id", "copies", lit(False), "digest"
        )
    )


def drop_exact_duplicates(docs: DataFrame, num_counters: int = 1000) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns regardless of name."""
    digests = materialize(
        docs.select(_text_digest().alias("digest"), _rank().alias("rank"))
    )
    packed_df = docs.select(struct("*").alias("row"), "text", _rank().alias("rank"))
    hashed_df = computed_once(packed_df, "digest", _text_digest()).drop("text")
    _, remaining_df = _split_heavy_hitter_duplicates(
        hashed_df, _find_verified_heavy_hitters(digests, num_counters)
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
    return (
        remaining_df.select("row", row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def misra_gries(df: DataFrame, item: Column, num_counters: int) -> DataFrame:
    """Return at most `num_counters` heavy hitter candidates as `item` and `weight`.

    Every value in more than `1 / (num_counters + 1)` of the rows is included, and `weight`
    underestimates its count by at most that fraction of the rows. This is the mergeable form of the
    summary (Agarwal et al., "Mergeable Summaries", 2012): each block of consecutive rows is
    summarised, and the summaries are merged by tree aggregation. Whenever a summary has more than
    `num_counters` values, the next largest weight is subtracted from all of them.
    """
    block_rows = _ROWS_PER_COUNTER * (num_counters + 1)
    block_id = expr(f"monotonically_increasing_id() DIV {block_rows} AS summary")
    summaries = df.select(block_id, item.alias("item"), lit(1).alias("weight"))
    merge_keys = [col("summary")]
    num_summaries = df.count() // block_rows + 2
    while num_summaries > 1:
        num_summaries = -(-num_summaries // _FAN_IN)
        merge_keys.append(pmod(xxhash64("summary"), lit(num_summaries)))
    weight_window = (
        Window.partitionBy("summary")
        .orderBy(desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = coalesce(
        nth_value("weight", num_counters + 1).over(weight_window), lit(0)
    )
    for merge_key in merge_keys:
        summaries = (
            summaries.groupBy(merge_key.alias("summary"), "item")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("weight", col("weight") - decrement)
            .filter("weight > 0")
        )
    return summaries.select("item", "weight")


def _find_verified_heavy_hitters(df: DataFrame, num_counters: int) -> DataFrame:
    """Return the exact count (`copies`) and best rank (`winner`) of each verified heavy hitter."""
    candidates = misra_gries(df, col("digest"), num_counters).select(
        col("item").alias("digest")
    )
    counts = (
        df.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("copies"), F.min("rank").alias("winner"))
    )
    return materialize(counts.filter(col("copies") > df.count() / (num_counters + 1)))


def _split_heavy_hitter_duplicates(
    df: DataFrame, heavy_hitters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into heavy hitter duplicates and the remaining rows, including those to keep."""
    joined = df.join(broadcast(heavy_hitters), "digest", "left")
    is_duplicate = coalesce(col("rank") > col("winner"), lit(False))
    return joined.filter(is_duplicate), joined.filter(~is_duplicate)


def _text_digest() -> Column:
    text = text_or_empty()
    for char in WHITESPACE:
        text = replace(text, lit(char))
    return unhex(sha2(text, 256))


def _rank() -> Column:
    """Build a sort key that orders the row to keep first."""
    return struct(
        (-length(text_or_empty())).alias("brevity"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )
