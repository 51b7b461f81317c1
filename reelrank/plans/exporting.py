"""Export the site's tables to an external document store."""

from __future__ import annotations

from reelrank import tables
from reelrank.sources.connectors import FileCollectionStore
from reelrank.sources.store import Store

EXPORTED_TABLES = {
    "movies": tables.DELIVERED_MOVIES,
    "ratings": tables.RATINGS,
    "tags": tables.TAGS,
    "search_documents": tables.SEARCH_DOCUMENTS,
    **{table.name: table for table in tables.STATISTICS_TABLES},
}


def export_site(
    store: Store, destination: FileCollectionStore, replace: bool = False
) -> None:
    """Export the base, search and statistics collections from one store snapshot. The tables must be up to date.

    Movies are exported as last delivered, including duplicates, unless the catalog has changed since.
    """
    snapshot = store.snapshot()
    export_tables = (
        EXPORTED_TABLES
        if snapshot.is_current(tables.DELIVERED_MOVIES)
        else {**EXPORTED_TABLES, "movies": tables.MOVIES}
    )
    destination.write(
        {name: snapshot.read_current(table) for name, table in export_tables.items()},
        replace,
    )
