"""A commit log for small state that must be updated atomically."""

import json
from collections import deque

from pyspark.sql import SparkSession

from ordertide.sources.files import Folder


class Journal:
    """A sequence of versioned JSON files, the latest of which holds the current state.

    Entries are immutable. An instance prunes only the entries it wrote itself, retaining the
    latest ``history`` of them.
    """

    def __init__(self, spark: SparkSession, path: str, history: int = 200):
        self._folder = Folder(spark, path)
        self._history = history
        self._last_read = None, ""
        self._own_entries: deque[str] = deque()

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or ``(0, {})`` if the journal is empty."""
        version = self._last_number()
        return version, self.entry(version) if version else {}

    def entry(self, version: int) -> dict:
        if version != self._last_read[0]:
            self._last_read = version, self._folder.read_text(_file_name(version))
        return json.loads(self._last_read[1])

    def add(self, base_version: int, entry: dict) -> None:
        """Commit ``entry`` as ``base_version + 1``. Raise if another writer committed first."""
        if self._last_number() != base_version:
            raise FileExistsError(f"another writer has added to {self._folder.path}")
        name = _file_name(base_version + 1)
        text = json.dumps(entry, sort_keys=True)
        self._folder.create_text(name, text)
        self._last_read = base_version + 1, text
        self._own_entries.append(name)
        if len(self._own_entries) > self._history:
            self._folder.remove(self._own_entries.popleft())

    def _last_number(self) -> int:
        latest_files = self._folder.glob("*.json", last=1)
        return int(latest_files[0].removesuffix(".json")) if latest_files else 0


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
