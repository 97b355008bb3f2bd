"""Versioned output that a rerun replaces atomically."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from blocktally.storage import Folder

_VERSION_PREFIX = "edition-"

logger = logging.getLogger(__name__)


class Editions:
    """A folder of output versions, where the latest commit in ``_editions/`` points to the current one.

    Overwriting in place would break concurrent readers and leave no output if the rerun fails.
    Instead, a rerun writes a new version and switches to it atomically by adding a commit record.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._log = folder / "_editions"

    def current(self) -> Folder | None:
        """Return the folder of the current version, or None if no version has been published."""
        commit = self._latest()
        return self._folder / commit["edition"] if commit else None

    def is_made_from(self, origin: str | None) -> bool:
        """Return whether the current version was published with this ``origin``. None never matches."""
        return origin is not None and self._latest().get("origin") == origin

    @contextmanager
    def replacing(self, origin: str | None = None) -> Iterator[Folder]:
        """Yield a new folder and publish it as the current version if the block exits without an error."""
        version_number = f"{len(self._log.names()) + 1:06d}"
        version_name = f"{_VERSION_PREFIX}{version_number}-{uuid.uuid4().hex[:8]}"
        yield self._folder / version_name
        self._log.write_json(
            f"{version_number}.json", {"edition": version_name, "origin": origin}
        )
        logger.info("published %s/%s", self._folder.path, version_name)

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted versions, for a retention job to delete while no write is in progress."""
        current_version = self._latest().get("edition")
        versions = (
            (name for name in self._folder.names() if name.startswith(_VERSION_PREFIX))
            if current_version
            else ()
        )
        return [
            (self._folder / name).path for name in versions if name != current_version
        ]

    def _latest(self) -> dict:
        commit_files = self._log.names()
        return self._log.read_json(commit_files[-1]) if commit_files else {}
