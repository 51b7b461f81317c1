"""Definitions of all site tables: names, schemas and merge functions.

``mid`` is a movie ID, ``uid`` a user ID, ``ts`` a timestamp in epoch seconds and ``seq`` the arrival order.
"""

from functools import partial

from reelrank.functions.lists import RECS_SCHEMA
from reelrank.operators.catalog import MOVIE_TEXT_COLUMNS
from reelrank.operators.changes import fold_by_key, fold_ratings, fold_tags
from reelrank.operators.terms import fold_terms
from reelrank.operators.tuning import TUNING_SCHEMA
from reelrank.sources.store import Table

RATING_SCHEMA = "uid bigint, mid bigint, score double, ts bigint"
_MOVIE_SCHEMA = "mid bigint, " + ", ".join(
    f"{column} string" for column in MOVIE_TEXT_COLUMNS
)
_EVENT_SCHEMA = f"seq bigint, {RATING_SCHEMA}"
_EVENT_POSITION_TYPE = "struct<era:int,seq:bigint>"
_REQUEST_SCHEMA = "seq bigint, kind string, username string, uid bigint, mid bigint, arg string, num int, ts bigint"


def _keyed_table(name: str, schema: str, *key: str, **kwargs) -> Table:
    """Define a table with one row per ``key``, using the first key column as the lookup key."""
    return Table(name, schema, partial(fold_by_key, key=list(key)), key[0], **kwargs)


def _recommendation_table(
    name: str, key: str, *sources: Table, alike: bool = False
) -> Table:
    """Define a table of recommendation lists with small row groups, as readers decode many long lists at once.

    Set ``alike`` when consecutive lists are similar. This disables dictionary encoding, which would hide the
    redundancy from the codec, and caps the rows per row group, since compressed size is then a poor estimate.
    """
    options = {"parquet.block.size": str(16 * 2**20)}
    if alike:
        options |= {
            "parquet.enable.dictionary": "false",
            "parquet.block.row.count.limit": "128",
        }
    return Table(name, f"{key}, recs {RECS_SCHEMA}", sources=sources, options=options)


def _log_table(name: str, schema: str) -> Table:
    """Define an append-only log table that reads as empty before its first commit."""
    return Table(name, schema, starts_empty=True)


# Core site data. Ratings, tags and delivered movie rows have no unique key. Among duplicate ratings of a
# (user, movie) pair, ``rerated`` flags the row that receives score updates. ``first_event`` created the row and
# ``last_event`` set its score, unless it was bulk-loaded. User-submitted tags have a ``seq``.
MOVIES = _keyed_table("movies", _MOVIE_SCHEMA, "mid")
DELIVERED_MOVIES = Table("delivered_movies", _MOVIE_SCHEMA, sources=(MOVIES,))
RATINGS = Table(
    "ratings",
    f"{RATING_SCHEMA}, rerated boolean, first_event {_EVENT_POSITION_TYPE}, last_event {_EVENT_POSITION_TYPE}",
    fold_ratings,
    lookup_key="uid",
    bookkeeping=("rerated", "first_event", "last_event"),
)
COMPACTED_RATINGS = Table("compacted_ratings", f"{RATING_SCHEMA}, n_rows bigint")
TAGS = Table(
    "movie_tags",
    "uid bigint, mid bigint, tag string, ts bigint, seq bigint",
    fold_tags,
    "mid",
    bookkeeping=("seq",),
)
USERS = _keyed_table(
    "app_users",
    "username string, uid bigint, is_first boolean, ts bigint, pref_genres array<string>",
    "username",
)
GENRE_LABELS = Table("genre_labels", "genre string")

# Raw input that has not been applied yet.
RATING_EVENTS = _log_table("rating_events", _EVENT_SCHEMA)
SERVER_LOG = Table("server_log", "seq bigint, line string")
DUMP_LINES = Table("dump_lines", "line_id bigint, file_name string, line string")
REQUESTS = Table("requests", _REQUEST_SCHEMA)

# Popularity statistics.
RATING_COUNTS = _keyed_table(
    "rating_counts", "mid bigint, n bigint", "mid", sources=(RATINGS,)
)
MONTHLY_COUNTS = _keyed_table(
    "monthly_counts",
    "yearmonth int, mid bigint, n bigint",
    "mid",
    "yearmonth",
    sources=(RATINGS,),
)
AVERAGE_SCORES = _keyed_table(
    "average_scores",
    "mid bigint, n bigint, total double, avg_score double",
    "mid",
    sources=(RATINGS,),
)
GENRE_LISTS = _recommendation_table(
    "genre_lists", "genre string", RATINGS, MOVIES, GENRE_LABELS
)
STATISTICS_TABLES = (RATING_COUNTS, MONTHLY_COUNTS, AVERAGE_SCORES, GENRE_LISTS)

# The matrix factorization model, and recommendation lists derived from it or from genres.
USER_FACTORS = Table(
    "user_factors",
    "uid bigint, features array<double>, n_ratings bigint",
    optional=("n_ratings",),
)
MOVIE_FACTORS = Table(
    "movie_factors",
    "mid bigint, features array<double>, n_ratings bigint",
    optional=("n_ratings",),
)
TUNING_RESULTS = Table("tuning_results", TUNING_SCHEMA)
USER_LISTS = _recommendation_table(
    "user_lists", "uid bigint", USER_FACTORS, MOVIE_FACTORS
)
MOVIE_NEIGHBOURS = _recommendation_table(
    "movie_neighbours", "mid bigint", MOVIE_FACTORS
)
CONTENT_LISTS = _recommendation_table("content_lists", "mid bigint", MOVIES, alike=True)

# Search and serving.
SEARCH_DOCUMENTS = _keyed_table(
    "search_documents", f"{_MOVIE_SCHEMA}, tags string", "mid", sources=(MOVIES, TAGS)
)
TERM_STATS = Table(
    "term_stats",
    "field string, term string, mid bigint, tf bigint, dl bigint, df bigint",
    fold_terms,
    optional=("df",),
    sources=(MOVIES, TAGS),
)
INDEXED_MOVIES = _keyed_table("indexed_movies", "mid bigint", "mid")
HOME_SHELVES = Table(
    "home_shelves",
    "username string, shelf string, rank int, mid bigint, name string, avg_score double",
)

# State and output of the rating streams.
RECENT_QUEUES = _keyed_table(
    "recent_queues",
    "uid bigint, recent array<struct<seq:bigint,mid:bigint,score:double>>, era int, n_in_era int",
    "uid",
    starts_empty=True,
    bookkeeping=("era", "n_in_era"),
)
STREAM_LISTS = _keyed_table(
    "stream_lists",
    f"uid bigint, seq bigint, recs {RECS_SCHEMA}",
    "uid",
    starts_empty=True,
)
RATING_JOURNAL = _log_table(
    "rating_journal", "seq bigint, uid bigint, mid bigint, outcome string, line string"
)
RATING_LOG = _log_table("rating_log", SERVER_LOG.schema)
PARSED_EVENTS = _log_table("parsed_events", _EVENT_SCHEMA)
TOPIC_REPORT = _log_table(
    "topic_report",
    "consumer string, topic_partition int, n_recovered bigint, n_repeated bigint",
)

# Dead-letter tables: rejected input and the rejection reason.
REJECTED_LINES = _log_table(
    "rejected_lines", "file_name string, line string, reason string"
)
QUARANTINE = _log_table("quarantine", f"{DUMP_LINES.schema}, reason string")
DELIVERY_REPORT = _log_table(
    "delivery_report", "file_name string, n_accepted bigint, n_rejected bigint"
)
REJECTED_EVENTS = _log_table("rejected_events", f"{_EVENT_SCHEMA}, reason string")
REJECTED_PAYLOADS = _log_table(
    "rejected_payloads", "seq bigint, payload string, reason string"
)
REFUSED_ACCOUNT_REQUESTS = _log_table(
    "refused_account_requests", f"{_REQUEST_SCHEMA}, reason string"
)
REFUSED_TAG_REQUESTS = _log_table(
    "refused_tag_requests", f"{_REQUEST_SCHEMA}, reason string"
)

TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}


def ledger(job: str) -> Table:
    """Define a job's ledger of processed input rows: each ``seq`` and, where order matters, its ordering key's hash."""
    return _log_table(f"ledger_{job}", "seq bigint, subject bigint")
