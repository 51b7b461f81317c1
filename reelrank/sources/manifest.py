"""Versioned manifests listing each table's data directories. One manifest file commits many tables atomically."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Any

from reelrank.sources.files import HadoopDirectory


class ConcurrentWriteError(RuntimeError):
    """Another job changed a table while this one was writing it."""


@dataclass(frozen=True)
class TableSnapshot:
    """A table's data: its copy in the ``base`` directory, ``rows`` directories and later ``changes`` directories.

    ``revision`` counts the commits that changed its content, and ``sources`` holds the revisions of the upstream
    tables it was derived from. ``sorted`` is set once compaction has sorted the rows by the lookup key. ``notes``
    holds metadata from the job that wrote the table.
    """

    base: bool = False
    rows: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    revision: int = 0
    sources: dict[str, int] = field(default_factory=dict)
    sorted: bool = False
    notes: dict[str, Any] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.base or self.rows or self.changes)


@dataclass(frozen=True)
class Manifest:
    """The store's state after a commit: a snapshot of each table, and job progress markers in ``marks``."""

    tables: dict[str, TableSnapshot] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def revision(self, name: str) -> int:
        """Return the number of commits that have changed the named table's content."""
        return self.tables.get(name, TableSnapshot()).revision


ManifestEdit = Callable[[Manifest], Manifest]


class ManifestLog:
    """A store's commit log of manifests, numbered consecutively from 1."""

    def __init__(self, root: HadoopDirectory):
        self._root = root
        self._known = 0, Manifest()

    def latest(self) -> Manifest:
        """Return the latest manifest published by any job."""
        return self._newest()[1]

    def publish(self, *edits: ManifestEdit) -> None:
        """Apply the edits to the latest manifest and publish the result, retrying if another job commits first."""
        while True:
            version, manifest = self._newest()
            for edit in edits:
                manifest = edit(manifest)
            if self._root.create_text(
                _manifest_path(version + 1), json.dumps(asdict(manifest), indent=1)
            ):
                return
            if not self._root.exists(_manifest_path(version + 1)):
                raise OSError(
                    f"could not create {self._root.path(_manifest_path(version + 1))}"
                )

    def _newest(self) -> tuple[int, Manifest]:
        """Return the latest version and its manifest, using exponential search to avoid listing a long log."""
        cached = self._known
        version, step = cached[0], 1
        while step:
            found = self._root.exists(_manifest_path(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version > cached[0]:
            content = json.loads(self._root.read_text(_manifest_path(version)))
            tables = {
                name: TableSnapshot(**snapshot_fields)
                for name, snapshot_fields in content["tables"].items()
            }
            cached = self._known = version, Manifest(tables, content["marks"])
        return cached


class InMemoryManifestLog:
    """A substitute for :class:`ManifestLog` that is pinned to one manifest and buffers its ``edits`` in memory."""

    def __init__(self, start: Manifest):
        self.edits: list[ManifestEdit] = []
        self._current = start

    def latest(self) -> Manifest:
        """Return the starting manifest with all buffered edits applied."""
        return self._current

    def publish(self, *edits: ManifestEdit) -> None:
        """Apply and buffer the edits without making them visible to other jobs."""
        for edit in edits:
            self._current = edit(self._current)
            self.edits.append(edit)


def _manifest_path(version: int) -> str:
    return f"commits/{version:08d}.json"
