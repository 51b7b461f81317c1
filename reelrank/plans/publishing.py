"""Build the derived tables that need no model, and keep them in sync with their sources."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reelrank import tables
from reelrank.operators import statistics
from reelrank.operators.catalog import movies_with_tags
from reelrank.operators.changes import fold_tags
from reelrank.operators.content import content_neighbours
from reelrank.operators.skew import anti_join, broadcast_if_small, matching
from reelrank.operators.terms import document_texts, compute_reindex_changes, term_stats
from reelrank.session import materialize, stage
from reelrank.sources.store import Store, TableWrite, atomic


@atomic
def publish_statistics(store: Store) -> None:
    """Rebuild the rating counts, monthly counts, averages and genre lists from a single scan of the ratings."""
    monthly_counts = stage(statistics.monthly_rating_counts(store.read(tables.RATINGS)))
    totals = materialize(statistics.combine_totals(monthly_counts))
    genre_lists = statistics.genre_lists(
        store.read(tables.MOVIES), totals, store.read(tables.GENRE_LABELS)
    )
    store.commit(
        tables.RATING_COUNTS.replace(totals),
        tables.MONTHLY_COUNTS.replace(monthly_counts),
        tables.AVERAGE_SCORES.replace(totals),
        tables.GENRE_LISTS.replace(genre_lists),
    )


@atomic
def publish_content_lists(store: Store, max_neighbours: int | None = None) -> None:
    """Rebuild each movie's list of movies with similar genres, optionally limited to the nearest ``max_neighbours``."""
    store.commit(
        tables.CONTENT_LISTS.replace(
            content_neighbours(store.read(tables.MOVIES), max_neighbours)
        )
    )


@atomic
def publish_search_documents(store: Store) -> None:
    """Rebuild the search corpus from the catalog and its tags."""
    documents = movies_with_tags(
        store.read(tables.MOVIES), store.read(tables.TAGS, bookkeeping=True)
    )
    store.commit(tables.SEARCH_DOCUMENTS.replace(documents))


@atomic
def publish_term_stats(store: Store) -> None:
    """Rebuild the term table from the full catalog and its tags."""
    movies = store.read(tables.MOVIES)
    terms = term_stats(
        document_texts(movies, store.read(tables.TAGS, bookkeeping=True))
    )
    store.commit(
        tables.TERM_STATS.replace(terms), tables.INDEXED_MOVIES.replace(movies)
    )


@atomic
def publish_index(store: Store) -> None:
    """Rebuild the search documents and the term table atomically."""
    publish_search_documents(store)
    publish_term_stats(store)


def refresh_stale_tables(store: Store) -> None:
    """Rebuild the statistics and search tables that have been published but are older than their sources."""
    publishers = {
        tables.STATISTICS_TABLES: publish_statistics,
        (tables.SEARCH_DOCUMENTS,): publish_search_documents,
        (tables.TERM_STATS,): publish_term_stats,
    }
    for derived_tables, publish in publishers.items():
        if any(
            store.has(table) and not store.is_current(table) for table in derived_tables
        ):
            publish(store)


@contextmanager
def in_step(store: Store) -> Iterator[Store]:
    """Open a transaction that runs :func:`refresh_stale_tables` before commit, so readers never see those tables stale."""
    with store.transaction() as txn:
        yield txn
        refresh_stale_tables(txn)


def plan_catalog_writes(
    store: Store, tag_changes: DataFrame, removed_movies: DataFrame | None = None
) -> list[TableWrite]:
    """Return the writes that apply net tag changes, delete movies and keep the derived tables in sync.

    Only the affected movies are read and reindexed, so the derived tables must already be up to date.
    """
    affected_mids = tag_changes.select("mid")
    affected_mids = stage(
        (
            affected_mids
            if removed_movies is None
            else affected_mids.union(removed_movies)
        )
        .dropna()
        .distinct()
    )
    mid_filter = broadcast_if_small(affected_mids, affected_mids.count())
    writes = [tables.TAGS.merge(tag_changes)]
    movies = store.read(tables.MOVIES, mid_filter)
    if store.has(tables.TERM_STATS):
        # Indexing reads the movies several times; without staging, each read would scan the catalog and merge its changes.
        movies = stage(movies)
    tombstones = movies.limit(0).selectExpr("*", "true AS removed")
    if removed_movies is not None:
        tombstones = stage(
            movies.join(removed_movies, "mid", "left_semi").selectExpr(
                "*", "true AS removed"
            )
        )
        movies = anti_join(movies, tombstones.select("mid"))
        writes += [
            table.merge(tombstones)
            for table in (tables.MOVIES, tables.INDEXED_MOVIES)
            if store.has(table)
        ]
        if store.has(tables.GENRE_LISTS):
            writes.append(
                tables.GENRE_LISTS.replace(
                    _remove_from_genre_lists(store, tombstones.select("mid"))
                )
            )

    if store.has(tables.SEARCH_DOCUMENTS) or store.has(tables.TERM_STATS):
        tags = stage(_read_tags_with_changes(store, mid_filter, tag_changes))
        if store.has(tables.SEARCH_DOCUMENTS):
            documents = movies_with_tags(movies, tags).selectExpr(
                "*", "false AS removed"
            )
            writes.append(
                tables.SEARCH_DOCUMENTS.merge(
                    documents.unionByName(tombstones, allowMissingColumns=True)
                )
            )
        if store.has(tables.TERM_STATS):
            writes.append(
                tables.TERM_STATS.merge(
                    compute_reindex_changes(document_texts(movies, tags), affected_mids)
                )
            )
    return writes


def plan_reindex_writes(
    store: Store, catalog: DataFrame, changed_movies: DataFrame
) -> list[TableWrite]:
    """Return the writes that sync the search tables with a new ``catalog``, reindexing only ``changed_movies``.

    A table that is out of sync with the stored catalog and tags is left for :func:`refresh_stale_tables` to rebuild.
    """
    can_update_documents = store.is_current(tables.SEARCH_DOCUMENTS)
    can_update_terms = store.is_current(tables.TERM_STATS) and store.has(
        tables.INDEXED_MOVIES
    )
    can_update_terms = can_update_terms and not store.parts(
        tables.TERM_STATS
    ).notes.get("ahead")
    if not (can_update_documents or can_update_terms):
        return []
    movies = stage(matching(catalog, changed_movies))
    mids = movies.select("mid")
    n_rows, n_movies = mids.selectExpr("count(*)", "count(DISTINCT mid)").first()
    # A merge keeps one document per id, so duplicate ids among the changed movies also require a full rebuild.
    if n_rows > n_movies:
        return []
    tags = stage(
        store.read(tables.TAGS, broadcast_if_small(mids, n_movies), bookkeeping=True)
    )
    writes = (
        [tables.SEARCH_DOCUMENTS.merge(movies_with_tags(movies, tags))]
        if can_update_documents
        else []
    )
    if can_update_terms:
        changes = compute_reindex_changes(document_texts(movies, tags), mids)
        writes += [tables.TERM_STATS.merge(changes), tables.INDEXED_MOVIES.merge(mids)]
    return writes


def _read_tags_with_changes(
    store: Store, mids: DataFrame, tag_changes: DataFrame
) -> DataFrame:
    """Read the tags of the movies in ``mids``, merging the stored changes and then ``tag_changes`` in one pass."""
    history = store.history(tables.TAGS, mids)
    pending_changes = tag_changes.selectExpr(
        "*", f"{store.parts(tables.TAGS).revision + 1}L AS version"
    )
    base_rows = history.filter("version IS NULL").drop("removed", "version")
    return fold_tags(
        base_rows, history.filter("version IS NOT NULL").unionByName(pending_changes)
    )


def _remove_from_genre_lists(store: Store, mids: DataFrame) -> DataFrame:
    """Return the genre lists without the movies in ``mids``, re-ranking only if a list contains one of them."""
    genre_lists = store.read(tables.GENRE_LISTS)
    if (
        genre_lists.selectExpr("explode(recs.mid) AS mid")
        .join(mids, "mid", "left_semi")
        .isEmpty()
    ):
        return genre_lists
    remaining_movies = anti_join(store.read(tables.MOVIES), mids)
    return statistics.genre_lists(
        remaining_movies,
        store.read(tables.AVERAGE_SCORES),
        store.read(tables.GENRE_LABELS),
    )
