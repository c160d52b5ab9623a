"""Parquet tables that support overwrites and upserts concurrently with reads.

Every write goes to a new numbered folder and is committed by writing its schema file next to the
data, so a failed write leaves the table unchanged. A patch contains only the changed keys, and a
lookup reads only the buckets that contain its keys. A table must have one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, pmod, shiftright
from pyspark.sql.types import StructType

from changeloom.frames import (
    build_range_predicate,
    null_safe_join,
    allow_skew_join_split,
    union_all,
    null_safe_semi_join,
)
from changeloom.sources.folders import Folder

# Folder types: a full snapshot, all later patches compacted into one, and a single write's changes.
_FULL = "full"
_ROLLUP = "rollup"
_PATCH = "patch"

_SCHEMA_FILE = "_schema.json"
# Delete marker: true for patch rows that only carry a key to delete.
_IS_REMOVED = "_is_removed"

# Compaction rewrites the full table only once the patches reach this fraction of its size.
_REWRITE_RATIO = 0.25
_BUCKETS = 4096
# Rows per Parquet page. Rows are sorted, so readers can skip pages using min/max statistics.
_PAGE_ROWS = 1024


class Table:
    """A Parquet table at `path`. Patches are upserts if `keys` is set, and appends otherwise.

    Rows are sorted by `order`. Its first column is the lookup column, which must be an integer and
    one of the keys, if there are any. Each range of `2 ** bucket_bits` consecutive values shares a
    bucket, so recent ids are co-located. Patches are compacted once there are more than
    `max_patches`, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        max_patches: int = 16,
        bucket_bits: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self.order = list(order)
        self.max_patches = max_patches
        self._bucket_bits = bucket_bits

    def exists(self) -> bool:
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the result."""
        return _drop_removed_rows(self._combine(self._live_folders(), self._scan))

    def near(self, keys_df: DataFrame, at_least: str | None = None) -> DataFrame:
        """Return a superset of the rows whose lookup value, including null, occurs in `keys_df`.

        Only the buckets for those values are listed, and in each only the pages between its min and
        max lookup value are read. If `at_least` names a column of `keys_df`, rows whose second
        `order` column is below it may be pruned. Collects one row per bucket to the driver.
        """
        lookup_col = self.order[0]
        bounds = F.min(lookup_col), F.max(lookup_col), F.min(at_least or lit(0))
        bucket_stats = keys_df.groupBy(self._bucket()).agg(*bounds).collect()
        ranges = [
            (low, high, cutoff)
            for _, low, high, cutoff in bucket_stats
            if low is not None
        ]
        condition = build_range_predicate(
            [lookup_col], [[(low, high)] for low, high, _ in ranges]
        )
        if at_least:
            ranges_2d = [
                [(low, high), (cutoff, 2**63 - 1)] for low, high, cutoff in ranges
            ]
            condition += f" AND {self.order[1]} IS NULL OR {build_range_predicate(self.order[:2], ranges_2d)}"
        if len(ranges) < len(bucket_stats):
            condition += f" OR {lookup_col} IS NULL"

        def scan_pruned(folder: Folder) -> DataFrame:
            buckets = (
                None
                if folder.name.endswith(_PATCH)
                else [row[0] for row in bucket_stats]
            )
            return self._scan(folder, buckets).filter(condition)

        return _drop_removed_rows(self._combine(self._live_folders(), scan_pruned))

    def matching(self, keys_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Semi-join with `keys_df` on `keys` (default: lookup column). Reads `keys_df` twice."""
        return null_safe_semi_join(self.near(keys_df), keys_df, keys or self.order[:1])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage."""
        return self._write(_FULL, rows)

    def patch(self, rows: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Upsert `rows`, replacing all existing rows whose keys occur in `rows` or `removed`.

        Key matching is null-safe. Returns `rows` as read back from storage.
        """
        folders = self._live_folders()
        if removed is not None:
            delete_markers = removed.select(*self.keys, lit(True).alias(_IS_REMOVED))
            rows = rows.unionByName(delete_markers, allowMissingColumns=True)
        written_df = self._write(_PATCH if folders else _FULL, rows)
        if len(folders) > self.max_patches:
            self._fold(*self._live_folders())
        return written_df

    def superseded(self) -> list[str]:
        """List obsolete folders without deleting them. Expire them once their readers finish."""
        live = self._live_folders()
        unused = (folder for folder in self.folder.numbered() if folder not in live)
        return [
            folder.path for folder in unused if live and folder.name < live[-1].name
        ]

    def _bucket(self) -> Column:
        range_index = shiftright(self.order[0], self._bucket_bits)
        return coalesce(pmod(range_index, lit(_BUCKETS)), lit(-1)).alias("bucket")

    def _write(self, kind: str, rows: DataFrame) -> DataFrame:
        folder = self.folder.next_numbered(kind)
        output_df = rows
        partition_cols = []
        if self.order:
            # Patches are small, so partitioning them by bucket would create many tiny files.
            if kind != _PATCH:
                output_df = rows.select("*", self._bucket())
                partition_cols = ["bucket"]
                output_df = output_df.hint("rebalance", *partition_cols)
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.order)
        writer = output_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(folder.path, partitionBy=partition_cols)
        folder.write_text(_SCHEMA_FILE, rows.drop(_IS_REMOVED).schema.json())
        return _drop_removed_rows(self._scan(folder))

    def _fold(self, snapshot: Folder, *patches: Folder) -> None:
        if sum(patch.size() for patch in patches) < _REWRITE_RATIO * snapshot.size():
            self._write(_ROLLUP, self._combine(patches, self._scan))
        else:
            self._write(
                _FULL,
                _drop_removed_rows(self._combine([snapshot, *patches], self._scan)),
            )

    def _live_folders(self) -> list[Folder]:
        """Return the latest committed snapshot and its active rollup and patches, oldest first."""
        live, allowed_kinds = [], (_FULL, _ROLLUP, _PATCH)
        for folder in reversed(self.folder.numbered()):
            if folder.name.endswith(allowed_kinds) and folder.holds(_SCHEMA_FILE):
                live.append(folder)
                if folder.name.endswith(_FULL):
                    break
                if folder.name.endswith(_ROLLUP):
                    allowed_kinds = (_FULL,)
        return live[::-1]

    def _combine(
        self, folders: Sequence[Folder], scan: Callable[[Folder], DataFrame]
    ) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"no complete table at {self.folder.path}")
        base, *patches = map(scan, folders)
        if not patches or not self.keys:
            return union_all([base, *patches])
        changes = union_all(
            patch.withColumn("_patch", lit(index))
            for index, patch in enumerate(patches)
        )
        latest_per_key = allow_skew_join_split(
            changes.groupBy(*self.keys).agg(F.max("_patch").alias("_patch"))
        )
        if len(patches) > 1:
            changes = null_safe_join(
                changes, latest_per_key, [*self.keys, "_patch"], "left_semi"
            )
        unchanged_df = null_safe_join(base, latest_per_key, self.keys, "left_anti")
        return unchanged_df.unionByName(changes.drop("_patch"))

    def _scan(self, folder: Folder, buckets: Sequence[int] | None = None) -> DataFrame:
        paths = [folder.path]
        if buckets is not None:
            bucket_dirs = {f"bucket={bucket}" for bucket in buckets}.intersection(
                folder.names()
            )
            paths = [(folder / name).path for name in sorted(bucket_dirs)]
        schema = StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))
        reader = self.spark.read.schema(schema.add(_IS_REMOVED, "boolean"))
        return reader.option("recursiveFileLookup", True).parquet(*paths)


def _drop_removed_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(isnull(_IS_REMOVED)).drop(_IS_REMOVED)
