"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from changeloom.frames import (
    estimate_input_bytes,
    null_safe_join,
    allow_skew_join_split,
)
from changeloom.settings import Setting
from changeloom.sources.folders import materialize

# Broadcast threshold in bytes, measured on the table's rows serialized as JSON.
BROADCAST_BYTES = Setting("spark.changeloom.llm.broadcastBytes", 16 << 20)

# The Bloom filter holds at most 2 ** _FILTER_BITS 64-bit words.
_FILTER_BITS = 19


class LookupTable:
    """A materialized table with unique `keys`, broadcast if small enough. Joins are null-safe."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = materialize(rows)
        self.keys = list(keys)
        max_bytes = BROADCAST_BYTES.get(rows.sparkSession)
        json_bytes = coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))
        self._fits = (
            estimate_input_bytes(self.rows) <= max_bytes
            and self.rows.agg(json_bytes).first()[0] <= max_bytes
        )

    def join_to(
        self, rows: DataFrame, salt_by: Column | str | None = None, how: str = "left"
    ) -> DataFrame:
        """Join `rows` to the table. For hot keys, pass a `salt_by` column that varies within a key.

        A table too large to broadcast then uses a salted join. Each lookup row is replicated only
        for the salts that occur with its key, which avoids needless copies of rare keys.
        """
        if self._fits:
            return null_safe_join(rows, broadcast(self.rows), self.keys, how)
        if salt_by is None:
            return allow_skew_join_split(
                null_safe_join(rows, self.rows, self.keys, how)
            )
        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_rows = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
        salted_keys = salted_rows.select(*self.keys, "_salt").distinct()
        salted_lookup = null_safe_join(salted_keys, self.rows, self.keys, "inner")
        return null_safe_join(
            salted_rows, salted_lookup, [*self.keys, "_salt"], how
        ).drop("_salt")

    def thin_out(self, rows: DataFrame) -> DataFrame:
        """Semi-join `rows` to the table if it can be broadcast; otherwise return them unchanged."""
        return self.join_to(rows, how="left_semi") if self._fits else rows

    def screen(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` to reduce the shuffle in a selective inner `join_to`.

        A bounded-size Bloom filter drops most unmatched rows, with no false negatives.
        The join keys must have the same types on both sides.
        """
        if self._fits:
            return rows
        key_hash = xxhash64(*self.keys)
        word_index = shiftrightunsigned(key_hash, 64 - _FILTER_BITS)
        mask = lit(0).cast("long")
        one = lit(1).cast("long")
        for shift in (0, 6, 12):
            bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        may_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(broadcast(bloom_filter), may_match, "left_semi")
