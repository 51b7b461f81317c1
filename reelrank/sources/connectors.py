"""Import and export tables between the store and any Spark data source, such as a document or search database."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import map_concurrently
from reelrank.sources.files import HadoopDirectory
from reelrank.sources.store import Store, Table

log = logging.getLogger(__name__)

SAVE_MODES = {"create": "errorifexists", "append": "append", "replace": "overwrite"}


class FileCollectionStore:
    """Stores named document collections in a directory, as plain files in a Spark ``format`` that any tool can read.

    The current version of a collection is the latest ``<name>/edition-<number>`` directory with a ``_SUCCESS``
    marker. Replacing a collection writes a new version, so readers never see a partial write, even after a crash.
    Superseded versions are deleted only if this instance wrote them. Others are logged for their owner to remove.
    """

    def __init__(
        self, spark: SparkSession, location: str, format: str = "json", **options: str
    ):
        self._spark = spark
        self._root = HadoopDirectory(spark, location)
        self._format = format
        self._options = options
        self._written: set[str] = set()

    def write(
        self, collections: Mapping[str, DataFrame], replace: bool = False
    ) -> None:
        """Write the given collections, leaving others untouched. Raise if any already exist, unless ``replace`` is set."""
        if existing_names := [
            name for name in collections if self._complete(name) and not replace
        ]:
            raise FileExistsError(
                f"{self._root.location} already has {', '.join(existing_names)}; choose to replace them"
            )
        for name in collections:
            if set(self._root.children(name)) - set(self._editions(name)):
                raise FileExistsError(
                    f"{self._root.path(name)} holds files that are not editions of a collection"
                )
        map_concurrently(
            self._spark, lambda name: self._write(name, collections[name]), collections
        )

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the current version of a collection with the given schema, ignoring any other fields."""
        if not (versions := self._complete(name)):
            raise FileNotFoundError(f"no collection {name} in {self._root.location}")
        return self._spark.read.load(
            self._root.path(versions[-1]), self._format, schema, **self._options
        )

    def _write(self, name: str, df: DataFrame) -> None:
        old_versions = self._complete(name)
        next_number = (
            max(
                (
                    int(version.removeprefix("edition-"))
                    for version in self._editions(name)
                ),
                default=0,
            )
            + 1
        )
        new_version = f"{name}/edition-{next_number:08d}"
        df.write.save(self._root.path(new_version), self._format, **self._options)
        self._written.add(new_version)
        for old_version in old_versions:
            if old_version in self._written:
                self._root.remove(old_version)
            else:
                log.info(
                    "%s is superseded and can be removed", self._root.path(old_version)
                )

    def _editions(self, name: str) -> list[str]:
        return sorted(
            child
            for child in self._root.children(name)
            if re.fullmatch(r"edition-\d{8}", child)
        )

    def _complete(self, name: str) -> list[str]:
        versions = (f"{name}/{version}" for version in self._editions(name))
        return [
            version for version in versions if self._root.exists(f"{version}/_SUCCESS")
        ]


def import_table(
    store: Store, table: Table, format: str, options: Mapping[str, str]
) -> None:
    """Overwrite a stored table with an external collection, ignoring fields that are not in the table's schema."""
    store.commit(
        table.replace(
            store.spark.read.load(format=format, schema=table.schema, **options)
        )
    )


def export_table(
    store: Store,
    table: Table,
    format: str,
    options: Mapping[str, str],
    mode: Literal["create", "append", "replace"] = "create",
) -> None:
    """Export a stored table to an external collection, creating, appending to or replacing it according to ``mode``.

    In replace mode, a database connector handles the overwrite itself. Files at a ``path`` are never overwritten
    in place: a new version is written instead, as described in :class:`FileCollectionStore`.
    """
    options = {
        key.lower() if key.lower() == "path" else key: value
        for key, value in options.items()
    }
    if mode == "replace" and "path" in options:
        location, _, name = options.pop("path").rstrip("/").rpartition("/")
        FileCollectionStore(store.spark, location or ".", format, **options).write(
            {name: store.read(table)}, replace=True
        )
    else:
        store.read(table).write.save(format=format, mode=SAVE_MODES[mode], **options)
