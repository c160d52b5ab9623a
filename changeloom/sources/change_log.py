"""Append-only change log, deduplicated by topic, partition and offset, with a unique id per row.

Parquet has no unique index, so appends anti-join against existing rows. This makes them idempotent
under redelivery and stream replay. Only offsets up to a partition's high-water mark can already
exist, so a batch of new offsets needs no scan. Other batches scan only the blocks they overlap,
since the log is partitioned by topic, Kafka partition and offset block.

Writers use optimistic concurrency control. Each writes to a staging folder, commits the next
version, and then moves its files into the log. If that version already exists, the writer has
deduplicated against a stale snapshot and its append is rejected. If a writer crashes after
committing, the next writer finishes moving its files.
"""

from __future__ import annotations

import operator
import secrets
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import accumulate, groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from changeloom.frames import (
    build_range_predicate,
    get_latest_per_key,
    create_literal_df,
)
from changeloom.schemas import LOG_COLUMNS, PARTITION, ddl
from changeloom.sources.claims import CommitLog
from changeloom.sources.folders import OwnedFolder, Folder

_BLOCK_BITS = 20
_PARTITION_BY = (*PARTITION, "offset_block")
# The unique key with its most selective column first, which makes sorting by it much faster.
_OFFSET_ORDER = ["kafka_offset", "kafka_partition", "kafka_topic"]

_SPAN_COLUMNS = {
    "_topic": "string",
    "_partition": "int",
    "_first": "bigint",
    "_last": "bigint",
}
_IN_SPAN = (
    "kafka_topic = _topic AND kafka_partition = _partition"
    " AND kafka_offset >= _first AND kafka_offset <= _last"
)


class ConcurrentAppend(Exception):
    """Another writer committed first. No rows were appended, so it is safe to retry."""


class OffsetSpan(NamedTuple):
    """An inclusive offset range within one topic partition."""

    topic: str
    partition: int
    first: int
    last: int

    @property
    def blocks(self) -> range:
        return range(self.first >> _BLOCK_BITS, (self.last >> _BLOCK_BITS) + 1)


class _LogBounds(NamedTuple):
    """Bounds of a set of log rows: an exclusive upper id bound and an offset span per partition."""

    next_id: int
    spans: Sequence[OffsetSpan]

    @classmethod
    def of(cls, df: DataFrame) -> _LogBounds:
        aggregates = F.min("kafka_offset"), F.max("kafka_offset"), F.max("id")
        stats = df.groupBy(*PARTITION).agg(*aggregates).collect()
        return cls(
            max([0, *(row[-1] for row in stats)]) + 1,
            [OffsetSpan(*row[:-1]) for row in stats],
        )

    @classmethod
    def from_note(cls, next_id: int, spans: Sequence[Sequence]) -> _LogBounds:
        return cls(next_id, [OffsetSpan(*span) for span in spans])

    def overlap(self, spans: Sequence[OffsetSpan]) -> list[OffsetSpan]:
        """Return the intersection of `spans` with these bounds."""
        by_partition = {span[:2]: span for span in self.spans}
        pairs = (
            (span, by_partition[span[:2]]) for span in spans if span[:2] in by_partition
        )
        overlaps = (
            OffsetSpan(*a[:2], max(a.first, b.first), min(a.last, b.last))
            for a, b in pairs
        )
        return [span for span in overlaps if span.first <= span.last]

    def widened(self, next_id: int, spans: Sequence[OffsetSpan]) -> _LogBounds:
        by_partition = {span[:2]: span for span in self.spans}
        for span in spans:
            existing = by_partition.get(span[:2], span)
            first = min(span.first, existing.first)
            last = max(span.last, existing.last)
            by_partition[span[:2]] = span._replace(first=first, last=last)
        return _LogBounds(next_id, list(by_partition.values()))


class _LogSnapshot(NamedTuple):
    """The state of the log as of a commit version."""

    claim: int
    own: _LogBounds
    archived: _LogBounds

    @property
    def next_id(self) -> int:
        return max(self.own.next_id, self.archived.next_id)


def filter_by_spans(df: DataFrame, spans: Sequence[OffsetSpan]) -> DataFrame:
    """Return the rows whose topic, partition and offset fall within any of `spans`."""
    if not spans:
        return df.limit(0)

    def build_predicate(topic: str, topic_spans: Iterator[OffsetSpan]) -> Column:
        ranges = [
            [(span.partition,) * 2, (span.first, span.last)] for span in topic_spans
        ]
        range_predicate = build_range_predicate(
            ["kafka_partition", "kafka_offset"], ranges
        )
        return (col("kafka_topic") == topic) & expr(range_predicate)

    # The predicate is pushed down to the scan, but is coarse with many spans. The join is exact.
    by_topic = groupby(sorted(spans), lambda span: span.topic)
    candidates_df = df.filter(
        reduce(operator.or_, (build_predicate(*group) for group in by_topic))
    )
    spans_df = create_literal_df(df.sparkSession, spans, _SPAN_COLUMNS)
    return candidates_df.join(spans_df, expr(_IN_SPAN), "left_semi")


class ChangeLog:
    """The change log stored at `path`.

    `archive` is an existing Parquet table with the log schema that holds the earliest events. It is
    read in place, so an existing log can be adopted without copying, and must not be modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, archive: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.archive = archive
        self._folder = Folder(spark, path)
        self._claims = CommitLog(self._folder / "_claims")

    def read(self) -> DataFrame:
        """Return a snapshot of the whole log. Later appends are not visible in the result."""
        appended_df = self.appended()
        return (
            appended_df
            if self.archive is None
            else appended_df.unionByName(self._archived())
        )

    def appended(self, spans: Sequence[OffsetSpan] | None = None) -> DataFrame:
        """Return the non-archived rows, optionally filtered to `spans`."""
        topic_folders = self._topic_folders()
        if spans is None:
            return self._scan(list(topic_folders.values()))
        block_folders = [
            partition / name
            for span in spans
            if span.topic in topic_folders
            for partition in [
                topic_folders[span.topic] / f"kafka_partition={span.partition}"
            ]
            for name in partition.names()
            if name.startswith("offset_block=")
            and int(name.partition("=")[2]) in span.blocks
        ]
        return filter_by_spans(self._scan(block_folders), spans)

    def next_id(self) -> int:
        """Return a positive id above every stored id. All rows with a lower id are readable."""
        return self._head().next_id

    def overlap(self, spans: Sequence[OffsetSpan]) -> list[OffsetSpan]:
        """Intersect `spans` with each partition's min-to-max range of appended offsets."""
        return self._head().own.overlap(spans)

    def append(self, events: DataFrame, spans: Sequence[OffsetSpan]) -> range:
        """Append the decoded `events` within `spans` (one span per partition), skipping duplicates.

        Existing rows are kept even if the payloads differ. Each span is allocated a range of new
        ids and a row's id is derived from its offset, so ids are deterministic across task retries.
        Returns the allocated id range, or raises `ConcurrentAppend`.
        """
        head = self._head()
        span_sizes = (span.last - span.first + 1 for span in spans)
        *first_ids, next_id = accumulate(span_sizes, initial=head.next_id)
        if spans:
            id_ranges_df = create_literal_df(
                self.spark,
                [(*span, first_id) for span, first_id in zip(spans, first_ids)],
                {**_SPAN_COLUMNS, "_first_id": "bigint"},
            )
            with_ids_df = events.join(id_ranges_df, expr(_IN_SPAN)).selectExpr(
                "*", "_first_id + (kafka_offset - _first) AS id", "now() AS ingested_at"
            )
            new_df = get_latest_per_key(with_ids_df, _OFFSET_ORDER, ["id"])
            if appended_overlap := head.own.overlap(spans):
                new_df = new_df.join(
                    self.appended(appended_overlap), _OFFSET_ORDER, "left_anti"
                )
            if archived_overlap := head.archived.overlap(spans):
                new_df = new_df.join(
                    filter_by_spans(self._archived(), archived_overlap),
                    _OFFSET_ORDER,
                    "left_anti",
                )
            self._commit(new_df, head._replace(own=head.own.widened(next_id, spans)))
        return range(head.next_id, next_id)

    def copy_to(self, path: str) -> ChangeLog:
        """Write a compacted copy of the whole log, including the archive, to `path`."""
        if Folder(self.spark, path).names():
            raise FileExistsError(f"{path} is not empty")
        is_committed = col("id") < self.next_id()
        target_log = ChangeLog(self.spark, path)
        df = self.read().filter(is_committed)
        target_log._commit(df, target_log._head()._replace(own=_LogBounds.of(df)))
        return target_log

    def _head(self) -> _LogSnapshot:
        """Return the latest commit's snapshot, moving any files it left staged into the log."""
        version, metadata = self._claims.latest()
        if metadata is None:
            appended = (
                _LogBounds.of(self.appended())
                if self._topic_folders()
                else _LogBounds(1, [])
            )
            return _LogSnapshot(version, appended, self._archive_extent)
        (self._folder / "_drafts" / metadata["draft"]).merge_into(self._folder)
        is_same_archive = metadata["archive"] == self._archive_uri()
        archived = (
            _LogBounds.from_note(*metadata["archived"])
            if is_same_archive
            else self._archive_extent
        )
        return _LogSnapshot(version, _LogBounds.from_note(*metadata["own"]), archived)

    def _commit(self, df: DataFrame, head: _LogSnapshot) -> None:
        offset_block = shiftright("kafka_offset", _BLOCK_BITS).alias("offset_block")
        # Without this shuffle, each task would write a small file into every partition's folder.
        rebalanced_df = df.select(*LOG_COLUMNS, offset_block).hint(
            "rebalance", *_PARTITION_BY
        )
        sorted_df = rebalanced_df.sortWithinPartitions(*_PARTITION_BY, "kafka_offset")
        staging_folder = OwnedFolder.under(self._folder / "_drafts")
        sorted_df.write.parquet(staging_folder.path, partitionBy=list(_PARTITION_BY))
        metadata = head._asdict() | {
            "draft": staging_folder.name,
            "archive": self._archive_uri(),
        }
        is_committed = self._claims.take(head.claim + 1, metadata)
        if is_committed:
            staging_folder.merge_into(self._folder)
        staging_folder.discard()
        if not is_committed:
            raise ConcurrentAppend(f"another writer has appended to {self.path}")

    def _topic_folders(self) -> dict[str, Folder]:
        entries = [name.partition("=") for name in self._folder.names()]
        if any(column == "offset_block" for column, _, _ in entries):
            raise ValueError(
                f"{self.path} is laid out by block; make it the archive of a new log"
            )
        return {
            unquote(value): self._folder / f"{column}={value}"
            for column, _, value in entries
            if column == "kafka_topic"
        }

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], LOG_COLUMNS)
        # Within one query, Spark treats two scans of the same folders as identical, even if an
        # append happened between them. A unique option value prevents this reuse.
        reader = self.spark.read.options(
            basePath=self.path, snapshot=secrets.token_hex(8)
        )
        df = reader.schema(ddl(LOG_COLUMNS)).parquet(
            *(folder.path for folder in folders)
        )
        return df.selectExpr(*LOG_COLUMNS)

    def _archived(self) -> DataFrame:
        df = self.spark.read.schema(ddl(LOG_COLUMNS)).parquet(self.archive)
        return df.selectExpr(*LOG_COLUMNS)

    def _archive_uri(self) -> str | None:
        return self.archive and Folder(self.spark, self.archive).uri

    @cached_property
    def _archive_extent(self) -> _LogBounds:
        return (
            _LogBounds(1, [])
            if self.archive is None
            else _LogBounds.of(self._archived())
        )
