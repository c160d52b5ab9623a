"""A `foreachBatch` streaming query that supports graceful shutdown between micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from changeloom.sources.folders import Folder, scratch_scope

_POLL_SECONDS = 0.2


class _StopRequested(Exception):
    """Terminates the query without committing a batch that arrived after a stop request."""


class StreamJob:
    """A running stream. Each batch is checkpointed at `progress` only after `handler` returns.

    With a trigger `interval` such as `"10 seconds"` it runs until stopped. Without one it ends after
    processing all data available at startup. A batch is passed to `handler` again after a failure.
    """

    def __init__(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame], object],
        progress: str,
        interval: str | None = None,
    ) -> None:
        self._spark = stream.sparkSession
        self._progress = progress
        self._handle = handler
        self._gate = Lock()
        self._is_stopping = False
        self._has_declined = False
        self._last_begun = -1
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.option("checkpointLocation", progress).trigger(
            **trigger
        )
        self.query = writer.foreachBatch(self._on_batch).start()

    @property
    def saved_batches(self) -> int:
        """The number of batches committed to the checkpoint, including those of earlier runs."""
        commits = (Folder(self._spark, self._progress) / "commits").names()
        return max((int(name) + 1 for name in commits if name.isdigit()), default=0)

    def request_stop(self) -> None:
        """Make `wait` return once the in-flight batch is committed. Safe in a signal handler."""
        self._is_stopping = True

    def wait(self) -> None:
        """Block until the stream is drained or stopped, and raise if a batch failed."""
        try:
            while not self.query.awaitTermination(_POLL_SECONDS):
                if self._is_stopping and self._is_between_batches():
                    break
        except StreamingQueryException:
            if not self._has_declined:
                raise
        finally:
            self.query.stop()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._gate:
            if self._is_stopping:
                self._has_declined = True
                raise _StopRequested
            self._last_begun = batch_id
        with scratch_scope():
            self._handle(batch)

    def _is_between_batches(self) -> bool:
        with self._gate:
            return self._last_begun < self.saved_batches
