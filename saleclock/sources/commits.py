"""Immutable output folders that become visible to readers once a commit marker is written.

Nothing is overwritten, renamed or deleted. A job can therefore replace the table it is reading, an
interrupted write leaves the last committed state readable, and object stores work as well as HDFS.
Each table supports only one writer at a time.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from saleclock.sources import filesystem

COMMIT_MARKER = "_COMMITTED"

_COMMIT_NAME_PATTERN = re.compile(r"(?P<number>\d+)-(?P<kind>full|delta)-[0-9a-f]+")


@dataclass(frozen=True, order=True)
class Commit:
    """An output folder holding either a full table snapshot or a delta on earlier commits."""

    number: int
    full: bool
    folder: str


@dataclass(frozen=True)
class CommitFolder:
    """A table's root folder, with one subfolder per write."""

    spark: SparkSession
    path: str

    def begin(self, number: int, *, full: bool) -> Commit:
        """Allocate a unique commit path, avoiding abandoned attempts with the same number."""
        name = f"{number:08d}-{'full' if full else 'delta'}-{uuid.uuid4().hex[:8]}"
        return Commit(number, full, f"{self.path}/{name}")

    def finish(self, commit: Commit) -> None:
        filesystem.touch(self.spark, f"{commit.folder}/{COMMIT_MARKER}")

    def current(self) -> list[Commit]:
        """Return the active commits, oldest first: the latest snapshot and all later deltas."""
        active_commits = []
        for commit in sorted(self._attempts(), reverse=True):
            if filesystem.exists(self.spark, f"{commit.folder}/{COMMIT_MARKER}"):
                active_commits.append(commit)
                if commit.full:
                    break
        return active_commits[::-1]

    def superseded(self) -> list[str]:
        """Return the obsolete subfolders that a retention policy can delete."""
        current = self.current()
        candidates = [
            c for c in self._attempts() if current and c.number <= current[-1].number
        ]
        return sorted(commit.folder for commit in candidates if commit not in current)

    def next_number(self) -> int:
        commits = self.current()
        return commits[-1].number + 1 if commits else 0

    def _attempts(self) -> list[Commit]:
        matches = map(
            _COMMIT_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.path),
        )
        return [
            Commit(
                int(match["number"]), match["kind"] == "full", f"{self.path}/{match[0]}"
            )
            for match in matches
            if match
        ]
