"""Standalone compaction job. Run it every few minutes alongside the streams so micro-batches need not compact."""

from __future__ import annotations

from reelrank import tables
from reelrank.sources.store import Store

FOLDER_COUNT_THRESHOLD = 16
LARGE_TABLE_BYTES = 256 * 2**20
CHANGE_RATIO_THRESHOLD = 0.1


def compact_tables_if_needed(
    store: Store,
    many_folders: int = FOLDER_COUNT_THRESHOLD,
    large_table_bytes: int = LARGE_TABLE_BYTES,
) -> list[str]:
    """Compact the tables that need it and return their names.

    A table is fully rewritten if it is large and not yet sorted by its lookup key, or if its change files exceed
    both the size and ratio thresholds. Otherwise only its change files are merged, once they span at least
    ``many_folders`` folders.
    """
    compacted = []
    for table in filter(
        store.has, [*tables.TABLES_BY_NAME.values(), *map(tables.ledger, store.marks())]
    ):
        parts, (base_bytes, change_bytes) = store.parts(table), store.sizes(table)
        needs_sort = (
            table.lookup_key and not parts.sorted and base_bytes > large_table_bytes
        )
        needs_rewrite = needs_sort or change_bytes > max(
            large_table_bytes, CHANGE_RATIO_THRESHOLD * base_bytes
        )
        if needs_rewrite or len(parts.changes) >= many_folders:
            store.compact(table, changes_only=not needs_rewrite)
            compacted.append(table.name)
    return compacted
