"""A commit log that makes table writes atomic."""

import json
from bisect import bisect_left
from dataclasses import dataclass, field
from functools import lru_cache

from milepost.sources.files import Folder

_COMMIT_PATH_TEMPLATE = "_current/{:010d}.json"
_COMMIT_CACHE_SIZE = 4_096


@dataclass(frozen=True)
class Commit:
    """Metadata for one write. It lists only what it supersedes, so it stays small for any table."""

    number: int = 0
    write: str = ""
    schema: dict | None = None
    layout: dict = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)
    """Directories from earlier writes that this commit supersedes."""


class CommitLog:
    """A table's log of immutable, consecutively numbered commits."""

    def __init__(self, folder: Folder):
        self._folder, self._latest = folder, Commit()
        self.numbered = lru_cache(_COMMIT_CACHE_SIZE)(self._read)

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search from the last known one."""
        last_seen, step = self._latest.number, 1

        def is_missing(number: int) -> bool:
            return not self._folder.holds(_COMMIT_PATH_TEMPLATE.format(number))

        while not is_missing(last_seen + step):
            step *= 2
        if step > 1:
            num_new_commits = bisect_left(
                range(last_seen + 1, last_seen + step), True, key=is_missing
            )
            self._latest = self.numbered(last_seen + num_new_commits)
        return self._latest

    def publish(self, commit: Commit) -> None:
        """Append a commit to the log; fail if its number already exists."""
        self._folder.publish_text(
            _COMMIT_PATH_TEMPLATE.format(commit.number), json.dumps(vars(commit))
        )

    def _read(self, number: int) -> Commit:
        return Commit(
            **json.loads(self._folder.read_text(_COMMIT_PATH_TEMPLATE.format(number)))
        )
