"""Real-time recommendations: on each rating, score similar unseen movies against the user's recent ratings.

The streaming job and the batch replay share these functions, all of which require complete events. Each task
processes a bounded number of events regardless of user or movie, so hot keys do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, least, lit
from pyspark.sql.types import StructType

from reelrank.functions.dates import utc_day
from reelrank.functions.lists import SCORE_DECIMALS, coalesce_to_empty
from reelrank.kernels.unseen import first_unseen
from reelrank.operators.history import with_previous_value, with_recent_items
from reelrank.operators.ranking import (
    score_order_sql,
    first_n_per_key,
    pack_recs,
    with_rank,
)
from reelrank.operators.similarity import sort_neighbour_lists
from reelrank.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    repartition_by_tile,
    lookup_join,
    matching,
    semi_join,
    tile_lookup,
)
from reelrank.operators.tiles import map_tiles
from reelrank.session import (
    materialize,
    get_parallelism,
    get_shuffle_partitions,
    repartition_scan_if_small,
    stage,
)

QUEUE_LENGTH = 40
MIN_SEQ = -(2**63)

# Join size estimates: each list entry is an id and a similarity, and per-row overhead equals a few entries.
ENTRY_BYTES = 16
ENTRIES_PER_ROW = 6

# Per-task limits for candidate generation: events processed, and seen movies and list entries held in memory.
TILE_EVENTS = 200_000
SEEN_ROWS_PER_TILE = 1_000_000
ENTRIES_PER_TILE = 16_000_000

# Users whose load exceeds this fraction of a tile are salted across several tiles.
USER_SHARE = 0.25

# Per-task memory budget for the close-neighbour lists during scoring, and the size of one event's recent ratings.
SHARD_BYTES = 192 * 2**20
HISTORY_BYTES = 320

# Number of events per task when aggregating and ranking matches.
RANKED_EVENTS = 50_000

CANDIDATE_KEY = ["seq", "uid", "mid"]


@dataclass(frozen=True)
class ScoringSettings:
    """Number of ``candidates`` and ``recent`` ratings to compare, and the thresholds for matches and liked ratings.

    If ``rounded`` is set, similarities are compared at six decimals, which suits freshly computed cosines.
    """

    candidates: int = 20
    recent: int = 20
    min_similarity: float = 0.7
    liked_above: float = 3.0
    rounded: bool = False

    def is_close(self, similarity: str, rounded: bool) -> str:
        """Return the SQL predicate for whether a rated movie is similar enough to match a candidate."""
        return f"{f'round({similarity}, {SCORE_DECIMALS})' if rounded else similarity} > {self.min_similarity}D"


class ListSizes(NamedTuple):
    """Size statistics for the output of :func:`prepare_scoring_lists`.

    ``longest`` is the maximum list length. ``close`` is the total size of the close-neighbour lists in entries,
    including row overhead.
    """

    longest: int
    close: int

    @classmethod
    def of(cls, neighbour_lists: DataFrame) -> ListSizes:
        """Compute both statistics in a single scan."""
        close_entries_sql = f"sum(size(close_mids) + {ENTRIES_PER_ROW}) FILTER (WHERE size(close_mids) > 0)"
        return cls(
            *neighbour_lists.selectExpr(
                "nvl(max(array_size(mids)), 0)", f"nvl({close_entries_sql}, 0)"
            ).first()
        )


def prepare_scoring_lists(
    neighbours: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Materialize the neighbour lists for reuse in scoring.

    ``mids, sims`` are sorted by descending similarity. ``close_mids, close_sims`` hold only the entries
    similar enough to match a rating.
    """
    close_recs = expr(
        f"filter(recs, rec -> {scoring.is_close('rec.score', scoring.rounded)})"
    )
    prepared = materialize(
        sort_neighbour_lists(
            repartition_scan_if_small(neighbours).withColumn("close", close_recs),
            scoring.rounded,
        ).selectExpr(
            "mid",
            "recs.mid AS mids",
            "recs.score AS sims",
            "close.mid AS close_mids",
            "close.score AS close_sims",
        )
    )
    n_entries = prepared.selectExpr(
        f"coalesce(sum(size(mids) + {ENTRIES_PER_ROW}), 0)"
    ).first()[0]
    return broadcast_if_small(prepared, n_entries, ENTRY_BYTES)


def get_recent_ratings(events: DataFrame, n: int = ScoringSettings.recent) -> DataFrame:
    """Return each user's ``n`` latest events, numbered by ``pos`` (1 is the latest). Repeat ratings count separately."""
    return first_n_per_key(events, ["uid"], "seq DESC", n, "pos")


def recent_queues(events: DataFrame, n: int = QUEUE_LENGTH) -> DataFrame:
    """Return ``uid, recent``: :func:`get_recent_ratings` collected into one array of ``seq, mid, score`` per user."""
    latest_events = get_recent_ratings(events.select("seq", "uid", "mid", "score"), n)
    return latest_events.groupBy("uid").agg(
        expr("sort_array(collect_list(struct(seq, mid, score)), false) AS recent")
    )


def update_recent_queues(
    queues: DataFrame, events: DataFrame, era: int = 0, n: int = QUEUE_LENGTH
) -> DataFrame:
    """Merge ``events`` into their users' queues and return those queues, truncated to the latest ``n`` entries.

    The first ``n_in_era`` entries of a queue belong to its ``era``. Events from the same era are merged with
    them by ``seq``, however late they arrive. Events from a later era are prepended.
    """
    existing = queues.selectExpr(
        "uid", "recent AS earlier", f"if(era = {era}, n_in_era, 0) AS n_peers"
    ).hint("merge")
    merged_sql = "sort_array(array_union(recent, coalesce(slice(earlier, 1, n_peers), array())), false) AS merged"
    older_sql = f"coalesce(slice(earlier, n_peers + 1, {n}), array()) AS older"
    joined = (
        recent_queues(events, n)
        .join(existing, "uid", "left")
        .selectExpr("uid", merged_sql, older_sql)
    )
    return joined.selectExpr(
        "uid",
        f"slice(concat(merged, older), 1, {n}) AS recent",
        f"{era} AS era",
        "size(merged) AS n_in_era",
    )


def get_recent_ratings_as_of(
    events: DataFrame, n: int = ScoringSettings.recent, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``seq, uid, recent``: the ``mid, score`` of the user's last ``n`` events as of each event, latest first.

    The event's own ``mid`` or ``score`` column is retained if listed in ``keep``.
    """
    with_history = with_recent_items(
        events.select("seq", "uid", "mid", "score"), "uid", "struct(mid, score)", n
    )
    return with_history.select("seq", "uid", *keep, "recent")


def get_first_seen_seq(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``uid, mid, since``: the ``seq`` at which each user in ``events`` first rated each movie."""
    stored_ratings = matching(ratings, events.select("uid")).select(
        "uid", "mid", lit(MIN_SEQ).alias("seq")
    )
    all_ratings = stored_ratings.unionByName(events.select("uid", "mid", "seq"))
    return stage(all_ratings.groupBy("uid", "mid").agg(expr("min(seq) AS since")))


def find_unseen_candidates(
    triggers: DataFrame,
    neighbour_lists: DataFrame,
    seen: DataFrame,
    n: int = ScoringSettings.candidates,
) -> DataFrame:
    """Return ``seq, rank, uid, cand, sim``: the output of :func:`with_candidates`, exploded to one row per candidate."""
    candidate_lists = with_candidates(
        triggers.select("seq", "uid", "mid"), neighbour_lists, seen, n, keep=["sims"]
    )
    exploded = candidate_lists.selectExpr(
        "seq", "uid", "sims", "posexplode(cands) AS (place, cand)"
    )
    return exploded.selectExpr(
        "seq", "place + 1 AS rank", "uid", "cand", "sims[place] AS sim"
    )


def with_candidates(
    triggers: DataFrame,
    neighbour_lists: DataFrame,
    seen: DataFrame,
    n: int = ScoringSettings.candidates,
    keep: Sequence[str] = (),
    list_sizes: ListSizes | None = None,
) -> DataFrame:
    """Add ``cands``: the top ``n`` movies most similar to each trigger's ``mid`` that its user had not yet seen.

    Array columns of ``neighbour_lists`` named in ``keep`` are filtered to the same positions. Triggers without
    a neighbour list are dropped.

    Only the first ``n`` entries of a list, plus one per movie the user has seen, can contain candidates, so the
    rest is never read. Triggers are co-partitioned with their user's seen movies, and each list is sent once per
    tile that needs it rather than once per trigger. Users with many triggers are salted across several tiles.
    """
    user_rows = triggers.selectExpr("uid", "true AS asks").unionByName(
        seen.selectExpr("uid", "false AS asks")
    )
    user_stats = user_rows.groupBy("uid").agg(
        expr("count_if(asks) AS n_triggers"), expr("count_if(NOT asks) AS n_seen")
    )
    max_list_length = lit((list_sizes or ListSizes.of(neighbour_lists)).longest)
    user_stats = materialize(
        user_stats.withColumn(
            "reach", least(col("n_seen") + n, max_list_length).cast("int")
        )
    )
    user_stats = user_stats.withColumn(
        "load",
        expr(f"n_triggers * greatest(1 / {TILE_EVENTS}, reach / {ENTRIES_PER_TILE})"),
    )
    user_stats = user_stats.withColumn(
        "pieces", expr(f"greatest(ceil(load / {USER_SHARE}D), 1)")
    )
    total_load_sql = (
        f"greatest(sum(load), sum(n_seen * pieces) / {SEEN_ROWS_PER_TILE}, 1)"
    )
    n_tiles, n_hot_users = user_stats.selectExpr(
        f"ceil({total_load_sql})", "count_if(pieces > 1)"
    ).first()
    n_tiles = max(n_tiles, get_parallelism(triggers.sparkSession))
    tile_sql = f"int(pmod(hash(uid) + piece, {n_tiles})) AS tile"

    hot_users = broadcast_if_small(
        user_stats.filter("pieces > 1" if n_hot_users else "false").select(
            "uid", "pieces"
        ),
        n_hot_users,
    )
    replicated_seen = lookup_join(seen, hot_users, "uid", "left").selectExpr(
        "*", "explode(sequence(0L, nvl(pieces, 1) - 1)) AS piece"
    )
    salt = expr("pmod(xxhash64(seq), nvl(pieces, 1))")
    tiled_triggers = (
        lookup_join(triggers, hot_users, "uid", "left")
        .withColumn("piece", salt)
        .selectExpr(*triggers.columns, tile_sql)
    )
    trigger_depths = lookup_join(
        tiled_triggers.select("uid", "mid", "tile"),
        user_stats.select("uid", "reach"),
        "uid",
    )
    list_depths = trigger_depths.groupBy("mid", "tile").agg(expr("max(reach) AS reach"))
    slice_exprs = [f"slice({name}, 1, reach) AS {name}" for name in ("cands", *keep)]
    truncated_lists = lookup_join(
        list_depths, neighbour_lists.selectExpr("mid", "mids AS cands", *keep), "mid"
    ).selectExpr("tile", "mid", *slice_exprs)
    tile_inputs = [
        tiled_triggers,
        truncated_lists,
        replicated_seen.selectExpr("uid", "mid", "since", tile_sql).dropna(),
    ]
    schema = StructType([*triggers.schema, *truncated_lists.drop("tile", "mid").schema])
    return map_tiles(tile_inputs, n_tiles, partial(first_unseen, n=n), schema)


def compute_priority_scores(
    triggers: DataFrame,
    neighbour_lists: DataFrame,
    seen: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    list_sizes: ListSizes | None = None,
) -> DataFrame:
    """Score each trigger's unseen candidates against its ``recent`` ratings, as in :func:`score_matches`.

    A rating matches a candidate if the rated movie is in the candidate's own close-neighbour list.
    """
    n_triggers = triggers.count()
    list_sizes = list_sizes or ListSizes.of(neighbour_lists)
    histories = triggers.selectExpr(
        "seq",
        "uid",
        "mid",
        "recent.mid AS recent_mids",
        "recent.score AS recent_scores",
    )
    candidate_lists = with_candidates(
        histories, neighbour_lists, seen, scoring.candidates, list_sizes=list_sizes
    ).drop("mid")
    return _score_and_rank_candidates(
        _partial_sums_by_event(
            candidate_lists, neighbour_lists, n_triggers, list_sizes.close, scoring
        )
    )


def score_matches(
    matches: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Score and rank candidates, returning ``seq, uid, mid, n_matches, score, rank``.

    ``matches`` has one row with ``sim, rating`` per candidate and matching rating. The score is the mean of
    similarity times rating, plus log10 of the number of liked matches, minus log10 of the number of other matches.
    """
    return _score_and_rank_candidates(_to_partial_sums(matches, scoring))


def get_latest_events(
    queues: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Return ``seq, uid, mid, recent``: each queue's latest event and the recent ratings used to score it."""
    recent_sql = f"slice(recent, 1, {scoring.recent}) AS recent"
    return queues.selectExpr(
        "recent[0].seq AS seq", "uid", "recent[0].mid AS mid", recent_sql
    )


def collect_recs_per_trigger(triggers: DataFrame, scored: DataFrame) -> DataFrame:
    """Return ``uid, seq, recs``: each trigger's scored candidates as one array, which may be empty."""
    joined = triggers.select("uid", "seq").join(
        pack_recs(scored, ["seq"]).hint("merge"), "seq", "left"
    )
    return joined.select("uid", "seq", coalesce_to_empty("recs").alias("recs"))


def compute_current_recs(
    queues: DataFrame,
    neighbour_lists: DataFrame,
    rated_pairs: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    list_sizes: ListSizes | None = None,
) -> DataFrame:
    """Return ``uid, seq, recs``: the recommendations for each queue's latest event, including empty lists.

    ``rated_pairs`` must contain every ``uid, mid`` these users have rated so far. It may contain duplicates and
    is read once. Pass ``list_sizes`` to avoid recomputing it when scoring many batches against the same lists.
    """
    triggers = get_latest_events(queues, scoring)
    seen = stage(rated_pairs.select("uid", "mid").distinct()).withColumn(
        "since", lit(MIN_SEQ)
    )
    return collect_recs_per_trigger(
        triggers,
        compute_priority_scores(triggers, neighbour_lists, seen, scoring, list_sizes),
    )


def compute_final_recs(
    users: DataFrame,
    events: DataFrame,
    ratings: DataFrame,
    neighbour_lists: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Compute the recommendations ``users`` would have after streaming ``events``, scoring only their latest events."""
    queues = materialize(
        matching(recent_queues(events, scoring.recent), users.select("uid"))
    )
    active_users = broadcast_if_small(queues.select("uid"), queues.count())
    rated_pairs = semi_join(
        ratings.select("uid", "mid").union(events.select("uid", "mid")), active_users
    )
    return compute_current_recs(queues, neighbour_lists, rated_pairs, scoring)


def replay_events(
    events: DataFrame,
    ratings: DataFrame,
    neighbour_lists: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Run :func:`compute_priority_scores` for every event, using the user's point-in-time history."""
    triggers = get_recent_ratings_as_of(events, scoring.recent, keep=["mid"])
    return compute_priority_scores(
        triggers, neighbour_lists, get_first_seen_seq(ratings, events), scoring
    )


def compute_daily_hit_rate(events: DataFrame, replayed_recs: DataFrame) -> DataFrame:
    """Compute hit counts and mean reciprocal rank per UTC day.

    A hit means the next movie a user rated was among the recommendations for their previous event.
    """
    trials = (
        with_previous_value(events, "uid", "struct(seq, ts)")
        .filter("previous IS NOT NULL")
        .select(
            expr("previous.seq AS trial"),
            utc_day("previous.ts").alias("event_day"),
            expr("mid AS next_mid"),
        )
    )
    # Join rank 1 to detect non-empty lists; other ranks are only needed when they are hits.
    outcomes = trials.join(
        replayed_recs.hint("merge"),
        expr("seq = trial AND (rank = 1 OR mid = next_mid)"),
        "left",
    )
    n_trials_sql = "count_if(rank IS NULL OR rank = 1)"
    return outcomes.groupBy("event_day").agg(
        expr(f"{n_trials_sql} AS n_trials"),
        expr("count_if(rank = 1) AS n_listed"),
        expr("count_if(mid = next_mid) AS n_hits"),
        expr(f"sum(if(mid = next_mid, 1 / rank, 0D)) / {n_trials_sql} AS mrr"),
    )


def _partial_sums_by_event(
    events: DataFrame,
    neighbour_lists: DataFrame,
    n_events: int,
    n_entries: int,
    scoring: ScoringSettings,
) -> DataFrame:
    """Apply :func:`_to_partial_sums` to the matches of each event's ``cands``, partitioned by event.

    Lists too large to broadcast are split into a few large shards. An event and its history are then shuffled
    once per shard that holds any of its candidates, rather than once per candidate. Each candidate's matches are
    pre-aggregated in the shard before being shuffled back by event.
    """
    close_lists = neighbour_lists.select("mid", "close_mids", "close_sims").filter(
        "size(close_mids) > 0"
    )
    if fits_broadcast(n_entries, ENTRY_BYTES):
        candidates = _by_event(events, n_events).withColumn("mid", explode("cands"))
        return _to_partial_sums(
            _find_matches(candidates.join(broadcast(close_lists), "mid")), scoring
        )

    cores = get_parallelism(events.sparkSession)
    list_bytes = n_entries * ENTRY_BYTES
    # Each extra shard replicates the histories, and each extra block replicates the lists.
    balanced_shards = min(
        cores, math.sqrt(cores * list_bytes / max(n_events * HISTORY_BYTES, 1))
    )
    shards = math.ceil(max(1, list_bytes / SHARD_BYTES, balanced_shards))
    blocks = math.ceil(cores / shards)
    # A user's consecutive histories are nearly identical, so they compress well when shuffled together.
    block_sql = f"int(pmod(xxhash64(uid, spark_partition_id()), {blocks}))"
    n_tiles = blocks * shards
    shard_sql = f"int(pmod(xxhash64(bigint(mid)), {shards}))"
    sharded_events = (
        events.withColumn(
            "shard",
            expr(f"explode(array_distinct(transform(cands, mid -> {shard_sql})))"),
        )
        .withColumn("cands", expr(f"filter(cands, mid -> {shard_sql} = shard)"))
        .withColumn("tile", expr(f"{block_sql} * {shards} + shard"))
    )
    replicated_lists = close_lists.withColumn(
        "tile", expr(f"explode(sequence({shard_sql}, {n_tiles - 1}, {shards}))")
    )
    candidates = repartition_by_tile(sharded_events, n_tiles).withColumn(
        "mid", explode("cands")
    )
    partial_sums = _to_partial_sums(
        _find_matches(tile_lookup(candidates, replicated_lists, ["mid"], n_tiles)),
        scoring,
    )
    return _by_event(
        partial_sums.mapInArrow(_pre_aggregate_batches, partial_sums.schema), n_events
    )


def _find_matches(candidates: DataFrame) -> DataFrame:
    return (
        candidates.selectExpr(
            "*", "explode(array_intersect(close_mids, recent_mids)) AS shared"
        )
        .selectExpr("*", "posexplode(recent_mids) AS (age, rated)")
        .filter("rated = shared")
        .selectExpr(
            *CANDIDATE_KEY,
            "close_sims[int(array_position(close_mids, shared)) - 1] AS sim",
            "recent_scores[age] AS rating",
        )
    )


def _to_partial_sums(matches: DataFrame, scoring: ScoringSettings) -> DataFrame:
    """Map each match to ``n, n_liked, total``, its contribution to the sums used to score its candidate."""
    n_liked_sql = f"if(rating > {scoring.liked_above}D, 1L, 0L) AS n_liked"
    return matches.selectExpr(
        *CANDIDATE_KEY, "1L AS n", n_liked_sql, "sim * rating AS total"
    )


def _pre_aggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums by candidate within each Arrow batch.

    A candidate's rows are contiguous, so per-batch aggregation is enough. Spark's partial aggregation would
    buffer, and spill, the sums for an entire task.
    """
    for batch in batches:
        aggregations = [
            (name, "sum") for name in batch.column_names[len(CANDIDATE_KEY) :]
        ]
        aggregated = (
            pa.table(batch)
            .group_by(CANDIDATE_KEY, use_threads=False)
            .aggregate(aggregations)
        )
        yield from aggregated.rename_columns(batch.column_names).to_batches()


def _score_and_rank_candidates(partial_sums: DataFrame) -> DataFrame:
    score_sql = "sum(total) / sum(n) + log10(greatest(sum(n_liked), 1)) - log10(greatest(sum(n) - sum(n_liked), 1))"
    scored = partial_sums.groupBy(CANDIDATE_KEY).agg(
        expr("int(sum(n)) AS n_matches"), expr(f"{score_sql} AS score")
    )
    return with_rank(scored, ["seq"], score_order_sql())


def _by_event(rows: DataFrame, n_events: int) -> DataFrame:
    """Repartition by ``seq``, scaling the partition count with the number of events.

    An event can have hundreds of matches, so the count is set explicitly to keep AQE from coalescing partitions.
    """
    return rows.repartition(
        max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(n_events / RANKED_EVENTS),
        ),
        "seq",
    )
