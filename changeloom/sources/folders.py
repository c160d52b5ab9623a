"""Folder operations on any Hadoop-compatible file system, and scratch space on shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# The scratch folders created so far in the innermost `scratch_scope`.
_scoped_scratch: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_scratch", default=None
)


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store folder, which need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def create(self) -> Folder:
        fs, path = self._locate()
        fs.mkdirs(path)
        return self

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.isFile(path)

    def holds(self, name: str) -> bool:
        return (self / name).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        entries = fs.listStatus(path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def numbered(self) -> list[Folder]:
        """List the entries named by `next_numbered`, oldest first."""
        return [self / name for name in self.names() if re.match(r"\d{10}-", name)]

    def next_numbered(self, label: str) -> Folder:
        """Return an entry with the next sequence number, counting incomplete entries as used."""
        existing = self.numbered()
        sequence_number = (
            int(existing[-1].name.partition("-")[0]) + 1 if existing else 1
        )
        return self / f"{sequence_number:010d}-{label}"

    def move_to(self, target: Folder) -> None:
        fs, path = self._locate()
        if not fs.rename(path, target._locate()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def merge_into(self, target: Folder) -> None:
        """Recursively move this folder's data files into `target`, preserving relative paths.

        Safe to call from concurrent processes; each file is moved by only one of them.
        """
        try:
            if not target.exists():
                self.move_to(target)
                return
            for name in self.names():
                if not name.startswith(("_", ".")):
                    (self / name).merge_into(target / name)
        except (OSError, Py4JJavaError):
            if self.exists():
                raise

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        fs, path = temp_file._locate()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `rows` as Parquet to this folder, which must not exist yet, and read them back."""
        rows.write.parquet(self.path, partitionBy=list(partition_by))
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Folder:
        """Make a new folder under `spark.checkpoint.dir` for intermediate results.

        It lasts until the enclosing `scratch_scope` ends, or else as long as the application.
        """
        folder = (
            cls(spark, _shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
        ).create()
        fs, path = folder._locate()
        fs.deleteOnExit(path)
        if (scoped_folders := _scoped_scratch.get()) is not None:
            scoped_folders.append(folder)
        return folder


class OwnedFolder(Folder):
    """A uniquely named staging folder that the process that created it can safely delete."""

    @classmethod
    def under(cls, parent: Folder) -> OwnedFolder:
        return cls(parent.spark, (parent / f"draft-{uuid.uuid4().hex}").path)

    def discard(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so that streams do not accumulate them."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scoped_folders:
            fs, path = folder._locate()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` in shared scratch space, where they survive executor loss."""
    return (Folder.scratch(rows.sparkSession, "interim") / "rows").store(
        rows, partition_by
    )


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeloom-"))
    return sc.getCheckpointDir()
