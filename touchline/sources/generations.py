"""Atomic replacement of a folder's contents, so readers never see missing or partial data.

Overwriting files in place loses data if the job fails mid-write. Instead, each write goes to a
new, numbered subfolder, a *generation*, which is committed by adding a success marker. This module
never modifies or deletes the output of a previous run; ``expired`` lists the generations that a
retention job can delete.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from touchline.sources.folders import Folder

# Generation kinds: a full snapshot, one write's changes, or compacted changes since the snapshot.
FULL = "full"
CHANGES = "changes"
FOLDED = "folded"

_GENERATION_NAME_PATTERN = re.compile(rf"[0-9]{{8}}-({FULL}|{CHANGES}|{FOLDED})")
_SUCCESS_MARKER = "_SUCCESS"


class GenerationStore:
    """Manages the generations in one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._own: list[Folder] = []
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @contextmanager
    def new(self, kind: str = FULL) -> Iterator[str]:
        """Yield the path of the next generation and commit it if the block succeeds."""
        version = max(
            (int(name.partition("-")[0]) for name in self._newest_first()), default=0
        )
        name = f"{version + 1:08d}-{kind}"
        generation = Folder(self._spark, f"{self.path}/{name}")
        generation.claim()
        self._own.append(generation)
        yield generation.path
        self._folder.touch(f"{name}/{_SUCCESS_MARKER}")

    def live(self) -> list[str]:
        """Return the active generation paths, from the newest back to the latest full snapshot."""
        active: list[str] = []
        for name in self._newest_first():
            is_compacted = (
                bool(active) and active[-1].endswith(FOLDED) and not name.endswith(FULL)
            )
            if not is_compacted and self._folder.holds(f"{name}/{_SUCCESS_MARKER}"):
                active.append(f"{self.path}/{name}")
                if name.endswith(FULL):
                    break
        return active

    def current(self) -> str:
        """Return the path of the latest committed generation."""
        active = self.live()
        if not active:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return active[0]

    def expired(self) -> list[str]:
        """Return the paths of superseded and abandoned generations, which no new reader needs."""
        active = self.live()
        paths = [f"{self.path}/{name}" for name in self._newest_first()]
        return [
            path for path in paths if active and path < active[0] and path not in active
        ]

    def free_own_expired(self) -> None:
        """Delete the expired generations this object wrote. They must have no remaining readers."""
        expired = set(self.expired())
        for generation in self._own:
            if generation.path in expired:
                generation.remove_own()
        self._own = [
            generation for generation in self._own if generation.path not in expired
        ]

    def _newest_first(self) -> list[str]:
        return [
            name
            for name in reversed(self._folder.names())
            if _GENERATION_NAME_PATTERN.fullmatch(name)
        ]
