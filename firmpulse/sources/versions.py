"""Atomic, versioned writes that never expose missing or partially written data.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker exists. This
needs no rename or delete, so it is also safe on object stores. Concurrent writers to one directory are not
supported. Superseded versions remain until the storage's own retention policy removes them.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from firmpulse.sources.filesystem import Location

COMMIT_MARKER = "_COMMITTED"

_VERSION_NAME_PATTERN = re.compile(r"(\d+)-([\w.-]+)", re.ASCII)


class Version(NamedTuple):
    number: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.label}"


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def path_of(self, version: Version) -> str:
        return f"{self._folder.path}/{version.name}"

    def _started(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.children())
        )
        return sorted(
            (Version(int(match[1]), match[2]) for match in matches), reverse=True
        )

    def newest_first(self, label: str | None = None) -> Iterator[Version]:
        """Yield committed versions from newest to oldest, optionally filtered by label."""
        for version in self._started():
            if label in (None, version.label) and self._folder.exists(
                f"{version.name}/{COMMIT_MARKER}"
            ):
                yield version

    def newest(self, label: str | None = None) -> Version | None:
        return next(self.newest_first(label), None)

    def next_number(self) -> int:
        return max((version.number for version in self._started()), default=0) + 1

    @contextmanager
    def commit(self, label: str) -> Iterator[str]:
        """Yield the path to write a new version to, and commit it if the block succeeds."""
        version = Version(self.next_number(), label)
        if not _VERSION_NAME_PATTERN.fullmatch(version.name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        yield self.path_of(version)
        (self._folder / f"{version.name}/{COMMIT_MARKER}").touch()
