"""Stream wire records into the change log and keep downstream tables in sync.

Delivery is at least once and the log deduplicates on write, so a record is stored exactly once
across crashes, restarts and even a deliberate replay.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64

from changeloom.frames import fingerprint
from changeloom.plans.intake import (
    BatchListener,
    BatchResult,
    scan_for_rejects,
    store_batch,
)
from changeloom.plans.merges import Upkeep
from changeloom.plans.rejects import Reject, RejectPolicy, StopAtReject
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.folders import OwnedFolder, Folder
from changeloom.streaming.runner import StreamJob

logger = logging.getLogger(__name__)


class Ingestion:
    """Ingests the stream `records` into `log`, checkpointing to the folder `progress`.

    By default a partition stops before its first rejected record. The listeners in `followers` are
    called after each batch is written and before its checkpoint is committed.

    Pending files may be in any order, so all are pre-scanned for rejects before any is written.
    Set `in_order` to skip the pre-scan if a partition's offsets never decrease between batches, as
    with a broker or a single file. A reject found too late to stop at is logged as such. Records
    parsed by the pre-scan are staged in scratch space until their batch is written.
    """

    def __init__(
        self,
        records: DataFrame,
        log: ChangeLog,
        progress: str,
        policy: RejectPolicy | None = None,
        followers: Sequence[BatchListener] = (),
        in_order: bool = False,
    ) -> None:
        self.records = records
        self.log = log
        self.progress = progress
        self.policy = policy or StopAtReject(log.spark, f"{progress}/stops")
        self.followers = list(followers)
        self.in_order = in_order
        self._searched: deque[tuple[Row, OwnedFolder]] = deque()

    @property
    def stops(self) -> list[Reject]:
        """The blocked partitions, each with the offset and reason of its rejected record."""
        return self.policy.stops

    def maintain(self, maintainer: Upkeep) -> Ingestion:
        """Bring a table up to date with the log, and merge every subsequent batch into it."""
        maintainer.catch_up(self.log)
        self.followers.append(maintainer.follow)
        return self

    def start(self, interval: str | None = None) -> StreamJob:
        """Resume from the checkpoint and run until stopped, or until drained if no `interval`."""
        if isinstance(self.policy, StopAtReject) and not self.in_order:
            prescan = partial(
                self._search, scratch=Folder.scratch(self.log.spark, "searched")
            )
            StreamJob(self.records, prescan, f"{self.progress}/search").wait()
        return StreamJob(self.records, self._store, f"{self.progress}/stream", interval)

    def drain(self) -> StreamJob:
        """Ingest all currently available records and return the finished job."""
        job = self.start()
        job.wait()
        return job

    def _search(self, batch: DataFrame, scratch: Folder) -> None:
        staging_dir = OwnedFolder.under(scratch)
        scan_for_rejects(batch, self.policy, staging_dir)
        self._searched.append((_batch_fingerprint(batch), staging_dir))

    def _store(self, batch: DataFrame) -> None:
        if not self._searched:
            store_batch(batch, self.log, self.policy, self.followers)
            return
        staged_fingerprint, staging_dir = self._searched.popleft()
        try:
            # After a restart or a new file, the pre-scan and write streams may batch differently.
            reusable_dir = (
                staging_dir if _batch_fingerprint(batch) == staged_fingerprint else None
            )
            store_batch(batch, self.log, self.policy, self.followers, reusable_dir)
        finally:
            staging_dir.discard()


def log_outcomes(receipt: BatchResult) -> None:
    """Log the ingestion outcomes for each partition. Intended for use as a batch listener."""
    for outcome in receipt.outcomes().toLocalIterator():
        logger.info("%s", outcome.asDict())


def _batch_fingerprint(batch: DataFrame) -> Row:
    return batch.select(fingerprint(xxhash64(*batch.columns))).first()
