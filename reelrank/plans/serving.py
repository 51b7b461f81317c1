"""Batch serving of the site's list requests from the tables in a store."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, struct

from reelrank import tables
from reelrank.operators import (
    blend,
    catalog,
    fuzzy,
    realtime,
    search,
    statistics,
    terms,
)
from reelrank.operators.changes import filter_complete_events
from reelrank.operators.factors import FactorModel, recommend_for_users
from reelrank.operators.lookups import (
    SHELF_LENGTH,
    filter_by_kind,
    get_requesting_users,
    with_account,
)
from reelrank.operators.ranking import with_top_recs, unpack_recs
from reelrank.operators.similarity import sort_neighbour_lists
from reelrank.operators.skew import matching
from reelrank.session import (
    map_concurrently,
    materialize,
    releasing_shuffles,
    get_shuffle_partitions,
    run_concurrently,
    repartition_if_small,
    stage,
)
from reelrank.sources.store import Store, Table

SHELF_COLUMNS = ["rank", "mid", "name", "avg_score"]
RESPONSE_SCHEMA = "seq bigint, kind string, shelf string, rank int, mid bigint, score double, name string, avg_score double"
RESPONSE_COLUMNS = [column.split()[0] for column in RESPONSE_SCHEMA.split(", ")]

# Each search computes document frequencies over its own set of fields, so read the term table without them.
_SEARCH_TERM_STATS = replace(
    tables.TERM_STATS, fold=partial(terms.fold_terms, with_df=False)
)


class Site:
    """Serving layer for the site's movie lists. Request methods process a whole DataFrame of requests at once.

    Results come from published tables when those are up to date. If a table is missing or stale, the rows the
    requests need are computed from the source tables, with the same result. In ``strict`` mode,
    :class:`~reelrank.sources.store.StaleTableError` is raised instead.
    """

    def __init__(self, store: Store, strict: bool = False):
        self.store = store
        self.strict = strict
        # Each search shuffles its own copies of the postings, so run one at a time and retain only the hits.
        self._searching = threading.Lock()

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Site:
        """Create a site backed by the ``<name>.parquet`` tables in ``data_dir``."""
        return cls(Store.scratch(spark, data_dir))

    def requests(self, kind: str) -> DataFrame:
        """Return the pending requests of the given kind."""
        return filter_by_kind(self.store.read(tables.REQUESTS), kind)

    @cached_property
    def users(self) -> DataFrame:
        """The user accounts table."""
        return self.store.read(tables.USERS)

    @cached_property
    def movies(self) -> DataFrame:
        """The movie catalog table."""
        return self.store.read(tables.MOVIES)

    @cached_property
    def ratings(self) -> DataFrame:
        """The ratings table."""
        return self.store.read(tables.RATINGS)

    @cached_property
    def averages(self) -> DataFrame:
        """The rating count and average score of each rated movie (``mid, n, avg_score``)."""
        return self._stored_or(
            tables.AVERAGE_SCORES, lambda: statistics.average_scores(self.ratings)
        ).drop("total")

    @cached_property
    def genre_lists(self) -> DataFrame:
        """The top-rated movies per genre (``genre, recs``)."""
        return self._stored_or(
            tables.GENRE_LISTS,
            lambda: statistics.genre_lists(
                self.movies, self.averages, self.store.read(tables.GENRE_LABELS)
            ),
        )

    def neighbours(self, seeds: DataFrame) -> DataFrame:
        """Return the neighbour lists (``mid, recs``) of the seed movies, sorted by descending similarity."""
        table = tables.MOVIE_NEIGHBOURS
        stored = (
            self.store.read_current(table) if self.strict else self.store.read(table)
        )
        matched = matching(stored, seeds.select("mid"))
        return (
            matched
            if self.store.parts(table).notes.get("computed")
            else sort_neighbour_lists(repartition_if_small(matched))
        )

    def user_lists(self, users: DataFrame) -> DataFrame:
        """Return factor model recommendations (``uid, recs``) for ``users``. May include other users."""

        def compute_from_factors() -> DataFrame:
            user_factors = materialize(
                matching(self.store.read(tables.USER_FACTORS), users.select("uid"))
            )
            with releasing_shuffles(self.store.spark):
                return materialize(
                    recommend_for_users(
                        FactorModel(user_factors, self.store.read(tables.MOVIE_FACTORS))
                    )
                )

        return self._stored_or(tables.USER_LISTS, compute_from_factors)

    def stream_lists(self, users: DataFrame) -> DataFrame:
        """Return the latest real-time recommendations (``uid, recs``) for ``users``. May include other users."""

        def compute_from_events() -> DataFrame:
            scoring_lists = realtime.prepare_scoring_lists(
                self.store.read(tables.MOVIE_NEIGHBOURS)
            )
            return materialize(
                realtime.compute_final_recs(
                    users, self._events(), self.ratings, scoring_lists
                )
            )

        return self._stored_or(tables.STREAM_LISTS, compute_from_events)

    @cached_property
    def index(self) -> DataFrame | None:
        """The stored inverted index (``field, term, mid, tf``), or None if the texts must be tokenised instead."""
        stored = self._stored_or(_SEARCH_TERM_STATS, lambda: None)
        if stored is None:
            return None
        term_counts = stored.select("field", "term", "mid", "tf")
        if not self.store.parts(tables.TERM_STATS).changes:
            return term_counts
        # Rebalance first: staging sorts each partition, and input splits of this compact table hold too many rows.
        return terms.stage_term_counts(term_counts.hint("rebalance", "field", "term"))

    @cached_property
    def documents(self) -> search.Corpus:
        """The BM25-weighted corpus, with all of a movie's fields and tags combined into one document."""
        if self.index is not None:
            return search.compute_bm25_weights(terms.pool_field_counts(self.index))
        texts = terms.document_texts(
            self.movies, self.store.read(tables.TAGS, bookkeeping=True)
        )
        return search.compute_bm25_weights(terms.pooled_term_counts(texts))

    def text_lists(self, seeds: DataFrame) -> DataFrame:
        """Return the top ``num`` movies by text similarity for each seed ``mid``, as ``mid, recs``."""
        with self._searching:
            return materialize(search.more_like_this(seeds, self.documents))

    def hot_movies(self, n: int = statistics.PAGE_LENGTH) -> DataFrame:
        """Return the most rated movies of the latest months, with movie details."""
        monthly = self._stored_or(
            tables.MONTHLY_COUNTS,
            lambda: stage(statistics.monthly_rating_counts(self.ratings)),
        )
        averages = (
            statistics.combine_totals(monthly)
            if "total" in monthly.columns
            else self.averages
        )
        return catalog.with_movie_details(
            statistics.hot_movies(monthly, n), self.movies, averages
        )

    def most_rated_movies(self, n: int = statistics.PAGE_LENGTH) -> DataFrame:
        """Return the most rated movies of all time, with movie details."""
        return statistics.most_rated_movies(self.averages, n).join(self.movies, "mid")

    def new_movies(self, n: int = statistics.PAGE_LENGTH) -> DataFrame:
        """Return the top ``n`` movies by release date string (lexicographic order), with average scores."""
        return self.with_averages(catalog.new_movies(self.movies, n))

    def with_averages(self, page: DataFrame) -> DataFrame:
        """Add ``avg_score`` to a small set of movies without aggregating the ratings of any others."""
        page_ratings = self.ratings.join(page.select("mid"), "mid", "left_semi")
        averages = self._stored_or(
            tables.AVERAGE_SCORES, lambda: statistics.average_scores(page_ratings)
        )
        return catalog.movies_with_score(page, averages)

    def similar_movies(self, requests: DataFrame) -> DataFrame:
        """Return the seed movie's stored nearest neighbours, with details, per request (``seq, mid, num``)."""
        recs = self.neighbours(requests).withColumnRenamed("mid", "seed")
        return self._served(
            with_top_recs(
                requests.selectExpr("seq", "mid AS seed", "num"), recs, "seed"
            )
        )

    def more_like_this(self, requests: DataFrame) -> DataFrame:
        """Return the movies whose text is most similar to the seed movie's, per request (``seq, mid, num``)."""
        recs = self.text_lists(requests).withColumnRenamed("mid", "seed")
        return unpack_recs(
            with_top_recs(
                requests.selectExpr("seq", "mid AS seed", "num"), recs, "seed"
            )
        )

    def genre_recs(self, requests: DataFrame) -> DataFrame:
        """Return the top ``num`` movies of the genre exactly matching ``arg``, per request (``seq, arg, num``)."""
        return unpack_recs(
            with_top_recs(
                requests.selectExpr("seq", "arg AS genre", "num"),
                self.genre_lists,
                "genre",
            )
        )

    def text_search(self, requests: DataFrame) -> DataFrame:
        """Return the top title and synopsis matches for each distinct ``arg``, with name and average score."""
        term_counts = self.index or terms.term_counts(
            terms.catalog_texts(self.movies, search.SEARCH_FIELDS)
        )
        with self._searching:
            hits = stage(
                search.text_search(requests.selectExpr("arg AS query"), term_counts),
                compression="zstd",
            )
        return self._named(hits)

    def genre_search(self, requests: DataFrame) -> DataFrame:
        """Return the movies with a genre that fuzzy-matches each distinct ``arg``, with name and average score."""
        postings = (
            self.index
            or terms.explode_terms(
                terms.catalog_texts(self.movies, ["genres"])
            ).distinct()
        )
        return self._named(
            fuzzy.fuzzy_genre_search(requests.selectExpr("arg AS query"), postings)
        )

    def with_accounts(self, requests: DataFrame) -> DataFrame:
        """Inner-join requests to accounts on ``username`` and return ``seq, mid, num, uid, pref_genres``."""
        return with_account(requests, self.users, "pref_genres").select(
            "seq", "mid", "num", "uid", "pref_genres"
        )

    def hybrid_recs(self, requests: DataFrame) -> DataFrame:
        """Add hybrid recommendations as a ``recs`` column to requests with ``uid, mid, num``."""
        spark = self.store.spark
        seeded = blend.with_seed_movie(requests.filter("num > 0"), self._last_rated())
        seeded = materialize(seeded.repartition(get_shuffle_partitions(spark)))
        seeds = seeded.selectExpr("seed AS mid", "num")
        content_recs, stream_recs = run_concurrently(
            spark, lambda: self.text_lists(seeds), lambda: self.stream_lists(seeded)
        )
        return blend.hybrid_recs(
            seeded, self.neighbours(seeds), content_recs, stream_recs
        )

    def guess_movies(self, requests: DataFrame) -> DataFrame:
        """Return hybrid recommendations with movie details, falling back to a preferred genre if empty."""
        return self._served(
            blend.with_cold_start_fallback(self.hybrid_recs(requests), self.genre_lists)
        )

    def wish_movies(self, requests: DataFrame) -> DataFrame:
        """Return factor model recommendations with movie details, falling back to a preferred genre if empty."""
        model_recs = blend.with_model_recs(
            requests.drop("mid"), self.user_lists(requests)
        )
        return self._served(
            blend.with_cold_start_fallback(model_recs, self.genre_lists)
        )

    def home_shelves(self, requests: DataFrame, n: int = SHELF_LENGTH) -> DataFrame:
        """Build two personalised and three shared shelves per user (``username, shelf, rank, mid, name, avg_score``)."""
        self.averages = materialize(self.averages)
        accounts = get_requesting_users(requests, self.users)
        user_requests = materialize(
            accounts.selectExpr(
                "username", "uid", "pref_genres", "bigint(NULL) AS mid", f"{n} AS num"
            )
        )
        hybrid_recs, model_recs = run_concurrently(
            self.store.spark,
            lambda: self.guess_movies(user_requests),
            lambda: self.wish_movies(user_requests),
        )
        personalised = _union_shelves(["username"], guess=hybrid_recs, wish=model_recs)
        shared = _union_shelves(
            [],
            hot=self.hot_movies(n),
            rate=self.most_rated_movies(n),
            new=self.new_movies(n),
        )
        # At most 3 * n rows, small enough to collect into a single array in a scalar subquery.
        entries = shared.agg(collect_list(struct(*shared.columns))).scalar()
        return personalised.unionByName(
            user_requests.withColumn("entries", entries).selectExpr(
                "username", "inline(entries)"
            )
        )

    def prepare(self, kinds: Sequence[str]) -> None:
        """Initialise the cached properties that request kinds share, before they are served concurrently."""
        for property_name, dependent_kinds in (
            ("index", {"search", "genres"}),
            ("documents", {"like", "guess", "home"}),
        ):
            if dependent_kinds.intersection(kinds):
                getattr(self, property_name)

    def answer(self, kind: str, requests: DataFrame) -> DataFrame:
        """Return ``RESPONSE_COLUMNS`` for requests of one of the ``LIST_REQUEST_KINDS``.

        ``shelf`` is set to the request kind, except for 'home' requests.
        """
        df = (
            _REQUEST_HANDLERS[kind](self, requests)
            .withColumnRenamed("rec_score", "score")
            .withColumn("kind", lit(kind))
        )
        defaults = {"shelf": lit(kind), "score": lit(None).cast("double")}
        df = df.withColumns(
            {
                name: default
                for name, default in defaults.items()
                if name not in df.columns
            }
        )
        return (df if "name" in df.columns else self._named(df)).select(
            RESPONSE_COLUMNS
        )

    def _stored_or(
        self, table: Table, fallback: Callable[[], DataFrame | None]
    ) -> DataFrame | None:
        return (
            self.store.read_current(table)
            if self.strict or self.store.is_current(table)
            else fallback()
        )

    def _events(self) -> DataFrame:
        return filter_complete_events(self.store.read(tables.RATING_EVENTS))

    def _last_rated(self) -> DataFrame:
        if self.strict or self.store.has(tables.RECENT_QUEUES):
            return self.store.read(tables.RECENT_QUEUES).selectExpr(
                "uid", "recent[0].mid AS mid"
            )
        return blend.get_last_rated_movies(self._events())

    def _served(self, recs: DataFrame) -> DataFrame:
        return catalog.hydrate_recs(recs, self.movies, self.averages)

    def _named(self, df: DataFrame) -> DataFrame:
        return catalog.with_movie_details(
            df, self.movies.select("mid", "name"), self.averages
        )


_REQUEST_HANDLERS: dict[str, Callable[[Site, DataFrame], DataFrame]] = {
    "wish": lambda site, requests: site.wish_movies(site.with_accounts(requests)),
    "guess": lambda site, requests: site.guess_movies(site.with_accounts(requests)),
    "same": Site.similar_movies,
    "like": Site.more_like_this,
    "top": Site.genre_recs,
    "search": lambda site, requests: requests.selectExpr("seq", "arg AS query").join(
        site.text_search(requests), "query"
    ),
    "genres": lambda site, requests: requests.selectExpr("seq", "arg AS query").join(
        site.genre_search(requests), "query"
    ),
    "home": lambda site, requests: requests.select("seq", "username").join(
        site.home_shelves(requests), "username"
    ),
}
LIST_REQUEST_KINDS = tuple(_REQUEST_HANDLERS)


def serve_requests(
    store: Store, requests: DataFrame, averages: bool = True
) -> DataFrame:
    """Serve all list requests from a single snapshot of the published tables. Other request kinds are ignored.

    Tables are never recomputed: a required table that is missing or stale raises an error.
    If ``averages`` is false, responses omit ``avg_score`` and searches do not need the statistics tables.
    """
    site = Site(store.snapshot(), strict=True)
    empty_df = store.spark.createDataFrame([], RESPONSE_SCHEMA).limit(0)
    if not averages:
        site.averages = empty_df.selectExpr("mid", "seq AS n", "avg_score")
    kinds = sorted(
        row.kind
        for row in filter_by_kind(requests, *LIST_REQUEST_KINDS)
        .select("kind")
        .distinct()
        .collect()
    )
    site.prepare(kinds)
    responses = map_concurrently(
        store.spark,
        lambda kind: site.answer(kind, filter_by_kind(requests, kind)),
        kinds,
    )
    return reduce(DataFrame.union, responses, empty_df).select(
        RESPONSE_COLUMNS if averages else RESPONSE_COLUMNS[:-1]
    )


def publish_home_shelves(store: Store, requests: DataFrame) -> None:
    """Overwrite the home page shelves table with the shelves of the users who have a 'home' request."""
    store.commit(
        tables.HOME_SHELVES.replace(
            Site(store).home_shelves(filter_by_kind(requests, "home"))
        )
    )


def _union_shelves(key_columns: list[str], **shelves: DataFrame) -> DataFrame:
    labelled = (
        df.selectExpr(*key_columns, f"'{shelf}' AS shelf", *SHELF_COLUMNS)
        for shelf, df in shelves.items()
    )
    return reduce(DataFrame.unionByName, labelled)
