"""A commit log in a shared folder. When writers race for a version, exactly one succeeds."""

from __future__ import annotations

import json
from contextlib import suppress

from changeloom.sources.folders import OwnedFolder, Folder

_METADATA_FILE = "claim.json"


class CommitLog:
    """Commits and their metadata in `folder`, versioned sequentially from 1. Never delete a commit.

    This relies on atomic renames, as Spark's streaming checkpoints do.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._known = 0

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its metadata, using exponential search to avoid listing."""
        version, step = self._known, 1
        while step:
            if self._place(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = version
        return version, self._read(version)["note"] if version else None

    def take(self, version: int, metadata: dict) -> bool:
        """Try to commit `version`, which must directly follow `latest`. Return True on success."""
        staging_folder = OwnedFolder.under(self._folder)
        staging_folder.write_text(
            _METADATA_FILE, json.dumps({"taker": staging_folder.name, "note": metadata})
        )
        # Unlike a file rename, a folder rename never overwrites: it fails or nests in the target.
        with suppress(OSError):
            staging_folder.move_to(self._place(version))
        staging_folder.discard()
        return self._read(version)["taker"] == staging_folder.name

    def _place(self, version: int) -> Folder:
        return self._folder / f"{version:012d}"

    def _read(self, version: int) -> dict:
        return json.loads(self._place(version).read_text(_METADATA_FILE))
