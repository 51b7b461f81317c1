"""A file-based table store with atomic multi-table commits.

Each write goes to a new directory, which is then published through a manifest. Readers never see
partial writes, several tables can be committed together, and a job that fails midway changes nothing.
Data is never overwritten or deleted; :meth:`Store.unused_folders` lists candidates for cleanup.
"""

from __future__ import annotations

import copy
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import wraps
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelrank.operators.skew import semi_join
from reelrank.session import (
    configure,
    map_concurrently,
    releasing_shuffles,
    create_scratch_path,
)
from reelrank.sources.files import HadoopDirectory
from reelrank.sources.manifest import (
    ConcurrentWriteError,
    InMemoryManifestLog,
    Manifest,
    ManifestLog,
    TableSnapshot,
)
from reelrank.sources.pushdown import build_key_filter, get_lookup_write_options

log = logging.getLogger(__name__)

CODEC_SETTING = "spark.sql.parquet.compression.codec"


class StaleTableError(RuntimeError):
    """A derived table is missing or out of date with respect to its source tables."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema and Spark write ``options``.

    ``fold(rows, changes)`` applies committed changes at read time (merge-on-read), so a micro-batch
    writes only what it changed. ``lookup_key`` is the column it uses to look up the rows it needs.
    Reading a table before its first commit is an error unless ``starts_empty`` is set.
    ``optional`` and ``bookkeeping`` columns default to null when a writer or the base directory omits them.
    ``bookkeeping`` columns are hidden unless requested. A derived table lists its upstream tables in ``sources``.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    lookup_key: str | None = None
    starts_empty: bool = False
    optional: tuple[str, ...] = ()
    bookkeeping: tuple[str, ...] = ()
    sources: tuple[Table, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def change_schema(self) -> str:
        """The schema of committed changes. Later commits have a greater ``version``."""
        return (
            f"{self.schema}, removed boolean, version bigint"
            if self.fold
            else self.schema
        )

    def replace(self, rows: DataFrame, **notes: Any) -> TableWrite:
        """Build a write that overwrites the table with ``rows`` and attaches ``notes`` as metadata."""
        return TableWrite(self, rows, "replace", notes)

    def append(self, rows: DataFrame) -> TableWrite:
        """Build a write that adds ``rows`` to an append-only table."""
        if self.fold:
            raise ValueError(f"rows of {self.name} must be merged, not appended")
        return TableWrite(self, rows, "append")

    def merge(self, changes: DataFrame) -> TableWrite:
        """Build a write that merges ``changes``, which has the table's columns and an optional ``removed`` flag."""
        if not self.fold:
            raise ValueError(f"{self.name} has no rule for merging changes")
        flagged_df = (
            changes
            if "removed" in changes.columns
            else changes.withColumn("removed", lit(False))
        )
        return TableWrite(self, flagged_df, "merge")


class TableWrite(NamedTuple):
    """A pending write to one table within a commit."""

    table: Table
    rows: DataFrame
    mode: Literal["replace", "append", "merge"]
    notes: dict[str, Any] | None = None


class Store:
    """A collection of tables under ``root``, stored with the given Spark file ``format`` and ``options``.

    A table that has never been committed is read from ``<base>/<name>.parquet``, so existing data
    can be used without copying it. Concurrent jobs may share a store if they write to different tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = configure(spark)
        self.format = format
        self.options = dict(options or {})
        self._root = HadoopDirectory(spark, root)
        self._base = HadoopDirectory(spark, base) if base else None
        self._manifests: ManifestLog | InMemoryManifestLog = ManifestLog(self._root)

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> Store:
        """Create a temporary store in the shared checkpoint directory that lasts until the application exits."""
        return cls(spark, create_scratch_path(spark, "store"), base)

    def snapshot(self) -> Store:
        """Return a point-in-time view of the store, isolated from later commits by other jobs."""
        view = copy.copy(self)
        view._manifests = InMemoryManifestLog(self._manifests.latest())
        return view

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Yield a snapshot that sees its own commits, and publish them atomically if the block succeeds."""
        view = self.snapshot()
        yield view
        if view._manifests.edits:
            self._manifests.publish(*view._manifests.edits)

    def has(self, table: Table) -> bool:
        """Return whether the table has been committed or exists in the base directory."""
        return bool(self.parts(table))

    def is_current(self, table: Table) -> bool:
        """Return whether the table exists and none of its sources has changed since it was last written."""
        manifest = self._manifests.latest()
        snapshot = self._parts(table, manifest)
        source_names = [source.name for source in table.sources]
        return bool(snapshot) and all(
            snapshot.sources.get(name, 0) == manifest.revision(name)
            for name in source_names
        )

    def parts(self, table: Table) -> TableSnapshot:
        """Return the table's snapshot as of the latest commit."""
        return self._parts(table, self._manifests.latest())

    def sizes(self, table: Table) -> tuple[int, int]:
        """Return the sizes in bytes of the table's rows and of its subsequent changes."""
        snapshot = self._readable_parts(table)
        base_bytes = self._base.size(f"{table.name}.parquet") if snapshot.base else 0
        return base_bytes + sum(map(self._root.size, snapshot.rows)), sum(
            map(self._root.size, snapshot.changes)
        )

    def read(
        self, table: Table, keys: DataFrame | None = None, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the table as of the latest commit, optionally filtered to the rows that match ``keys``."""
        rows, changes = self._rows_and_changes(table, keys)
        rows = (
            _filter_by_keys(rows, keys)
            if changes is None
            else table.fold(_filter_by_keys(rows, keys), _filter_by_keys(changes, keys))
        )
        return (
            rows.drop(*table.bookkeeping)
            if table.bookkeeping and not bookkeeping
            else rows
        )

    def read_current(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but raise if the table is missing or stale, unless ``starts_empty`` is set."""
        if not self.is_current(table) and not table.starts_empty:
            reason = (
                "is older than a table that it is made from"
                if self.has(table)
                else "has not been published"
            )
            raise StaleTableError(f"{table.name} {reason}")
        return self.read(table)

    def history(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but union the changes instead of merging them. ``version`` is null on non-change rows."""
        rows, changes = self._rows_and_changes(table, keys)
        rows = rows.selectExpr("*", "false AS removed", "bigint(NULL) AS version")
        return _filter_by_keys(
            rows if changes is None else rows.unionByName(changes), keys
        )

    def marks(self) -> Mapping[str, Any]:
        """Return the progress markers that jobs have committed along with their tables."""
        return self._manifests.latest().marks

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the named progress marker from :meth:`marks`, or ``default`` if it is not set."""
        return self.marks().get(name, default)

    def commit(
        self,
        *writes: TableWrite,
        marks: Mapping[str, Any] | None = None,
        since: Store | None = None,
    ) -> None:
        """Execute the writes, at most one per table, and publish them atomically with ``marks``.

        Raises :class:`ConcurrentWriteError` if another job changes one of the tables during the commit,
        or has changed one after the ``since`` snapshot was taken.
        """
        table_names = [write.table.name for write in writes]
        if len(set(table_names)) < len(table_names):
            raise ValueError("a commit takes at most one write per table")
        start_manifest = (since or self)._manifests.latest()
        new_snapshots = map_concurrently(
            self.spark,
            lambda write: self._write(write, start_manifest, table_names),
            writes,
        )

        def apply_writes(latest: Manifest) -> Manifest:
            tables = dict(latest.tables)
            for write, snapshot in zip(writes, new_snapshots):
                previous = self._parts(write.table, latest)
                if previous.revision != snapshot.revision - 1:
                    raise ConcurrentWriteError(
                        f"{write.table.name} was changed by another job"
                    )
                if write.mode != "replace":
                    change_dirs = previous.changes + snapshot.changes
                    snapshot = replace(
                        previous,
                        changes=change_dirs,
                        revision=snapshot.revision,
                        sources=snapshot.sources,
                    )
                tables[write.table.name] = snapshot
            return Manifest(tables, {**latest.marks, **(marks or {})})

        self._manifests.publish(apply_writes)
        if table_names:
            log.info("committed %s", ", ".join(table_names))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self.commit(table.replace(rows))
        return self.read(table)

    def compact(self, table: Table, changes_only: bool = False) -> None:
        """Rewrite the table with its changes merged in, or compact only the changes, sorted by the lookup key.

        Changes that a stream commits during compaction are preserved.
        """
        view = self.snapshot()
        initial = view._readable_parts(table)
        output_dir = _new_revision_path(table, initial.revision)
        rows = (
            self._scan(table.change_schema, initial.changes)
            if changes_only
            else view.read(table, bookkeeping=True)
        )
        if key := table.lookup_key:
            self._save(
                rows.repartitionByRange(key).sortWithinPartitions(key),
                table,
                output_dir,
                get_lookup_write_options(key),
            )
        else:
            self._save(rows.hint("rebalance"), table, output_dir)

        def apply_compaction(latest: Manifest) -> Manifest:
            snapshot = self._parts(table, latest)
            n_merged = len(initial.changes)
            if (snapshot.base, snapshot.rows, snapshot.changes[:n_merged]) != (
                initial.base,
                initial.rows,
                initial.changes,
            ):
                raise ConcurrentWriteError(f"{table.name} was rewritten by another job")
            if changes_only:
                snapshot = replace(
                    snapshot, changes=[output_dir, *snapshot.changes[n_merged:]]
                )
            else:
                snapshot = replace(
                    snapshot,
                    base=False,
                    rows=[output_dir],
                    changes=snapshot.changes[n_merged:],
                    sorted=bool(key),
                )
            return replace(latest, tables={**latest.tables, table.name: snapshot})

        self._manifests.publish(apply_compaction)

    def progress_folder(self, stream_name: str) -> str:
        """Return the stream's checkpoint location, which is inside the store so offsets stay with their tables."""
        return self._root.path(f"progress/{stream_name}")

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest commit: old versions and failed or in-flight writes."""
        referenced_dirs = {
            path
            for snapshot in self._manifests.latest().tables.values()
            for path in snapshot.rows + snapshot.changes
        }
        table_dirs = (f"tables/{name}" for name in self._root.children("tables"))
        data_dirs = (
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in self._root.children(table_dir)
        )
        return sorted(
            self._root.path(path) for path in data_dirs if path not in referenced_dirs
        )

    def _write(
        self, write: TableWrite, start_manifest: Manifest, tables_in_commit: list[str]
    ) -> TableSnapshot:
        """Write one data directory and return a snapshot that references only that directory."""
        table = write.table
        revision = start_manifest.revision(write.table.name) + 1
        source_revisions = {
            source.name: start_manifest.revision(source.name)
            + (source.name in tables_in_commit)
            for source in table.sources
        }
        output_dir = _new_revision_path(table, revision)
        if write.mode == "replace":
            self._save(
                _conform_to_schema(write.rows, table, table.schema), table, output_dir
            )
            return TableSnapshot(
                rows=[output_dir],
                revision=revision,
                sources=source_revisions,
                notes=write.notes or {},
            )
        if table.sources and not self.is_current(table):
            raise StaleTableError(
                f"{table.name} must be rebuilt before changes can be merged into it"
            )
        changes = write.rows.withColumn("version", lit(revision))
        self._save(
            _conform_to_schema(changes, table, table.change_schema), table, output_dir
        )
        return TableSnapshot(
            changes=[output_dir], revision=revision, sources=source_revisions
        )

    def _save(
        self,
        rows: DataFrame,
        table: Table,
        output_dir: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        options = {**(options or {}), **table.options, **self.options}
        if (
            self.format == "parquet"
            and self.spark.conf.get(CODEC_SETTING, None) is None
        ):
            # Every table version is retained, so zstd's higher compression ratio is worth the cost.
            options.setdefault("parquet.compression", "zstd")
        with releasing_shuffles(rows.sparkSession):
            rows.write.save(self._root.path(output_dir), self.format, **options)

    def _rows_and_changes(
        self, table: Table, keys: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows and any changes to merge. For a sorted table, push a filter on ``keys`` down to the scan."""
        snapshot = self._readable_parts(table)
        data_dirs = snapshot.rows if table.fold else snapshot.rows + snapshot.changes
        if snapshot.base:
            rows = self.spark.read.schema(table.schema).parquet(
                self._base.path(f"{table.name}.parquet")
            )
            rows = (
                rows.unionByName(self._scan(table.schema, data_dirs))
                if data_dirs
                else rows
            )
        else:
            rows = self._scan(table.schema, data_dirs)
        changes = (
            self._scan(table.change_schema, snapshot.changes)
            if table.fold and snapshot.changes
            else None
        )
        if keys is None or not snapshot.sorted or table.lookup_key not in keys.columns:
            return rows, changes
        key_filter = build_key_filter(keys, table.lookup_key)
        return rows.filter(key_filter), (
            None if changes is None else changes.filter(key_filter)
        )

    def _scan(self, schema: str, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        paths = [self._root.path(name) for name in data_dirs]
        return self.spark.read.load(
            paths, self.format, schema, recursiveFileLookup=True, **self.options
        )

    def _readable_parts(self, table: Table) -> TableSnapshot:
        snapshot = self._parts(table, self._manifests.latest())
        if not snapshot and not table.starts_empty:
            raise FileNotFoundError(
                f"no table {table.name} in {self._root.location} or its base folder"
            )
        if snapshot.base and self._base is None:
            raise FileNotFoundError(
                f"{table.name} builds on a base folder, but the store was opened without one"
            )
        return snapshot

    def _parts(self, table: Table, manifest: Manifest) -> TableSnapshot:
        if table.name in manifest.tables:
            return manifest.tables[table.name]
        return TableSnapshot(
            base=self._base is not None and self._base.exists(f"{table.name}.parquet")
        )


def atomic(job: Callable) -> Callable:
    """Wrap a job whose first argument is a store in a transaction, so it commits against the snapshot it read."""

    @wraps(job)
    def wrapper(store: Store, *args: Any, **options: Any) -> Any:
        with store.transaction() as txn:
            return job(txn, *args, **options)

    return wrapper


def _filter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return rows if keys is None else semi_join(rows, keys)


def _new_revision_path(table: Table, revision: int) -> str:
    return f"tables/{table.name}/{revision:08d}-{uuid.uuid4().hex[:12]}"


def _conform_to_schema(rows: DataFrame, table: Table, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing optional and bookkeeping columns with null."""
    missing_cols = {*table.optional, *table.bookkeeping} - set(rows.columns)
    types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(schema)
    }
    return rows.selectExpr(
        [
            f"CAST({'NULL' if name in missing_cols else name} AS {types[name]}) AS {name}"
            for name in types
        ]
    )
