"""A commit log for atomic writes.

Each write stages its data in new numbered subdirectories, then commits by creating a marker file.
Readers ignore uncommitted subdirectories, so an interrupted job leaves the previous snapshot
readable, and a restarted job can look up its committed writes by name. Markers are retained after
the data is deleted. Nothing is overwritten. Each directory supports only one writer at a time.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from trendlens.sources.folders import Folder

# Subdirectories use Hive-style partition names, so Spark exposes the write label in this column.
WRITE_COLUMN = "write"

_STARTED, _FINISHED = "_started", "_finished"


class Write(NamedTuple):
    """Metadata for a single write.

    In each partition where it has a subdirectory, it supersedes earlier writes numbered `since`
    or higher. `since` equals `number` for an append and is 0 for a full overwrite.
    """

    number: int
    since: int
    name: str

    @classmethod
    def in_subfolder(cls, subfolder: str) -> "Write":
        """Parse a write from its subdirectory name."""
        number, since, name = subfolder.removeprefix(f"{WRITE_COLUMN}=").split("-", 2)
        return cls(int(number), int(since), name)

    @property
    def label(self) -> str:
        """The `WRITE_COLUMN` value for this write's rows. Labels sort by sequence number."""
        return f"{self.number:010d}-{self.since}-{self.name}"

    @property
    def subfolder(self) -> str:
        """The name of this write's subdirectories."""
        return f"{WRITE_COLUMN}={self.label}"


class WriteLog:
    """Tracks a directory's writes, stored at its root or in a partition (`part`) like `"day=1/"`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._started = 0
        self._own: set[Write] = set()
        self._states: dict[str, list[list[Write]]] = defaultdict(list)

    def path_of(self, write: Write, part: str = "") -> str:
        """Return the path of a write's data directory."""
        return self.folder.path_of(part + write.subfolder)

    def current(self, part: str = "") -> list[Write]:
        """Return a partition's committed writes that are not superseded, oldest first."""
        writes: list[Write] = []
        for write in reversed(self._listed(part)):
            if (not writes or write.number < writes[-1].since) and self._is_finished(
                write
            ):
                writes.append(write)
        return writes[::-1]

    def find(self, name: str, as_prefix: bool = False) -> Write | None:
        """Return the first committed write matching `name`, even if superseded, or None."""
        pattern = _validate_name(name) + ("*" if as_prefix else "")
        markers = self.folder.names(f"{_FINISHED}/{pattern}/{WRITE_COLUMN}=*")
        return Write.in_subfolder(markers[0]) if markers else None

    def start(
        self, name: str, since: int | None = None, before: Write | None = None
    ) -> Write:
        """Start a write and assign its sequence number.

        Regular writes get even numbers. Odd numbers are reserved for inserting `before` a write.
        """
        number = before.number - 1 if before else 2 * self._take_turn()
        write = Write(number, number if since is None else since, _validate_name(name))
        self._own.add(write)
        return write

    def finish(self, write: Write) -> None:
        """Commit a write by creating its marker file."""
        self.folder.touch(_marker_path(write))

    @contextmanager
    def begin(
        self, name: str, since: int | None = None, before: Write | None = None
    ) -> Iterator[Write]:
        """Yield a new write, and commit it if the block succeeds."""
        write = self.start(name, since, before)
        yield write
        self.finish(write)

    def superseded(self, part: str = "") -> list[Write]:
        """Return a partition's superseded or aborted writes."""
        current = self.current(part)
        # A write inserted just before the latest one may still be in progress.
        cutoff = current[-1].number - 1 if current else 0
        older = [write for write in self._listed(part) if write.number < cutoff]
        return [write for write in older if write not in current]

    def prune(self, part: str = "", at_once: bool = False) -> None:
        """Delete superseded data written by this instance.

        Unless `at_once` is set, the snapshot before the latest overwrite is retained for active
        readers. Data written by other processes is never deleted.
        """
        superseded = self.superseded(part)
        history = self._states[part]
        if not history or not set(superseded) <= set(history[-1]):
            history[:] = [*(history[-1:] or [[]]), superseded]
        for write in superseded:
            if write in self._own and (at_once or write in history[0]):
                self.folder.remove(part + write.subfolder)

    def _take_turn(self) -> int:
        """Increment and return the write counter, using exponential search to avoid a listing."""

        def is_unused(number: int) -> bool:
            return not self.folder.has(f"{_STARTED}/{number}")

        upper_bound = next(
            filter(is_unused, (self._started + 2**power for power in count()))
        )
        self._started = bisect_left(
            range(upper_bound), True, lo=self._started + 1, key=is_unused
        )
        self.folder.make(f"{_STARTED}/{self._started}")
        return self._started

    def _listed(self, part: str) -> list[Write]:
        return [
            Write.in_subfolder(name)
            for name in self.folder.names(f"{part}{WRITE_COLUMN}=*")
        ]

    def _is_finished(self, write: Write) -> bool:
        return self.folder.has_file(_marker_path(write))


def _marker_path(write: Write) -> str:
    return f"{_FINISHED}/{write.name}/{write.subfolder}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[\w-]+", name, re.ASCII):
        raise ValueError(
            f"a write's name holds only letters, digits, '_' and '-', not {name!r}"
        )
    return name
