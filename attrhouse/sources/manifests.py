"""A versioned JSON manifest with atomic commits, for file systems where only rename is atomic."""

import json
import uuid
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JError

from attrhouse.sources.files import Folder


class ManifestLog:
    """A log of ``_<name>-<version>.json`` files in a directory. The highest version is current.

    A hint file points to a recent version, so finding the latest stays fast as the log grows.
    """

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder = folder
        self._name = name
        self._hint = f"_{name}.latest"

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its manifest, or ``(0, {})`` before the first commit."""
        version = self._hinted_version()
        while self._folder.exists(self._file(version + 1)):
            version += 1
        return version, (
            json.loads(self._folder.read_text(self._file(version))) if version else {}
        )

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit the next version. Fails if a concurrent writer has already committed it."""
        temp_file = f"_draft-{uuid.uuid4().hex}.json"
        self._folder.write_text(temp_file, json.dumps(manifest))
        self._folder.rename(temp_file, self._file(version))
        self._folder.write_text(self._hint, str(version), overwrite=True)

    def files(self) -> list[str]:
        """Return the names of all existing manifest files, oldest first."""
        return self._folder.find(f"_{self._name}-*.json")

    def _hinted_version(self) -> int:
        """Return the version from the hint file, falling back to a directory listing.

        The hint is not written atomically, so it may be missing or partially written.
        """
        with suppress(Py4JError, ValueError):
            version = int(
                self._folder.exists(self._hint) and self._folder.read_text(self._hint)
            )
            if version and self._folder.exists(self._file(version)):
                return version
        versions = (
            name.removesuffix(".json").rsplit("-", 1)[1] for name in self.files()
        )
        return max(map(int, versions), default=0)

    def _file(self, version: int) -> str:
        return f"_{self._name}-{version:010}.json"
