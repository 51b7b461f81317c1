"""Approximate nearest-neighbour search for catalogs where scoring every pair is too expensive.

Each method limits its search depth: the number of cells probed, the shortlist length or the postings read.
The depth is tuned automatically and has no upper bound: it grows until it reaches the target recall against exact
results for a sample. Returned scores are always exact, and sampling is hash-based, so reruns are deterministic.
"""

import logging
import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, min_by, size, xxhash64

from reelrank.kernels.products import MatchRule
from reelrank.operators import search
from reelrank.operators.factors import (
    USER_LIST_LENGTH,
    FactorModel,
    recommend_for_users,
)
from reelrank.operators.lookups import SHELF_LENGTH
from reelrank.operators.ranking import unpack_recs
from reelrank.operators.search import Corpus, MoreLikeThisSettings
from reelrank.operators.similarity import SIMILARITY_THRESHOLD
from reelrank.operators.skew import lookup_join, semi_join
from reelrank.operators.tiles import (
    TILE_ROWS,
    top_matches,
    top_matches_broadcast_targets,
    top_matches_multi_probe,
    top_matches_in_cells,
    merge_lists,
    filter_nonzero_vectors,
)
from reelrank.session import materialize, run_concurrently, stage

log = logging.getLogger(__name__)

DEFAULT_RECALL = 0.96
KMEANS_ITERATIONS = 3
MOVIES_PER_SHARD = TILE_ROWS // 2

# The expected sample size is this factor times the square root of the number of keys.
SAMPLE_FACTOR = 12
# Directions are quantized to integer multiples of this step, so centroids do not depend on summation order.
DIRECTION_QUANTIZATION_STEP = 2.0**-20


def approx_similar_pairs(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return ``mid, other, sim`` for about ``recall`` of the pairs with cosine similarity above ``threshold``.

    Uses an inverted file index (IVF; Jegou et al., 2011): N movies are clustered by direction into sqrt(N) cells,
    and each is compared only with the movies in its nearest cells. Pairs are returned in both directions.
    """
    vectors = filter_nonzero_vectors(vectors.select("mid", "features")).withColumn(
        "banned", array("mid")
    )
    n_movies = vectors.count()
    rule = MatchRule(threshold, cosine=True)
    sample = materialize(_sample_by_key(vectors, "mid", n_movies))
    centroids, ground_truth = run_concurrently(
        vectors.sparkSession,
        lambda: _fit_spherical_kmeans(vectors, "mid", math.isqrt(n_movies)),
        lambda: materialize(
            top_matches(sample, vectors, rule).selectExpr(
                "mid", "explode(recs.mid) AS other"
            )
        ),
    )
    depth_sql = "least(nullif(array_position(cells, theirs[0]), 0), nullif(array_position(theirs, cells[0]), 0))"
    for attempt in count():
        assigned = materialize(
            _assign_nearest_cells(vectors, "mid", centroids, 32 * 4**attempt)
        )
        cells = assigned.select("mid", "cells")
        true_pairs = lookup_join(
            lookup_join(ground_truth, cells, "mid"),
            cells.toDF("other", "theirs"),
            "other",
        )
        if n_probes := _min_depth_for_recall(true_pairs, depth_sql, recall):
            break

    log.info(
        "each of %d movies meets those of %d cells out of about %d",
        n_movies,
        n_probes,
        math.isqrt(n_movies),
    )
    queries = assigned.selectExpr(
        "mid",
        "features",
        "array(mid) AS banned",
        f"slice(cells, 1, {n_probes}) AS cells",
    )
    matches = top_matches_multi_probe(
        queries, assigned.selectExpr("mid", "features", "cells[0] AS cell"), rule
    )
    return (
        unpack_recs(matches, mid="other")
        .selectExpr("least(mid, other) AS low", "greatest(mid, other) AS high", "score")
        .groupBy("low", "high")
        .agg(expr("max(score) AS sim"))
        .selectExpr("stack(2, low, high, high, low) AS (mid, other)", "sim")
    )


def user_lists(
    model: FactorModel, n: int = USER_LIST_LENGTH, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return ``uid, recs`` containing about ``recall`` of the users' top ``n`` positive predictions.

    Users are clustered by latent factors, and each is scored only against the cluster's top movies from
    each catalog shard. Users left with fewer than ``n`` recommendations fall back to the full catalog.
    """
    spark = model.users.sparkSession
    rule = MatchRule(0.0, n)
    users = filter_nonzero_vectors(model.users.select("uid", "features"))
    movies = model.movies.select("mid", "features")
    n_users, n_movies = run_concurrently(spark, users.count, movies.count)
    sample = materialize(_sample_by_key(users, "uid", n_users))
    centroids, ground_truth = run_concurrently(
        spark,
        lambda: _fit_spherical_kmeans(users, "uid", math.isqrt(n_users)),
        lambda: materialize(
            top_matches(sample, movies, rule).selectExpr(
                "uid", "explode(recs.mid) AS mid"
            )
        ),
    )
    assigned = materialize(
        _assign_nearest_cells(users, "uid", centroids, 1).selectExpr(
            "uid", "features", "cells[0] AS cell"
        )
    )
    ground_truth = ground_truth.join(assigned.select("uid", "cell"), "uid")

    n_shards = max(1, math.ceil(n_movies / MOVIES_PER_SHARD))
    queries = centroids.selectExpr(
        "mid AS taste", "features", f"explode(sequence(0, {n_shards - 1})) AS cell"
    )
    sharded_movies = movies.withColumn("cell", expr(f"pmod(hash(mid), {n_shards})"))
    for attempt in count():
        shortlist_rule = MatchRule(-math.inf, math.ceil(50 * n * 4**attempt / n_shards))
        matches = top_matches_in_cells(queries, sharded_movies, shortlist_rule)
        shortlists = stage(
            unpack_recs(matches).selectExpr("int(taste) AS cell", "mid", "rank")
        )
        if depth := _min_depth_for_recall(
            ground_truth.join(shortlists, ["cell", "mid"], "left"), "rank", recall
        ):
            break

    depth = max(depth, math.ceil(n / n_shards))
    log.info(
        "each of %d users meets %d movies out of %d",
        n_users,
        min(depth * n_shards, n_movies),
        n_movies,
    )
    candidates = materialize(
        lookup_join(shortlists.filter(col("rank") <= depth), movies, "mid")
    )
    matches = merge_lists(
        top_matches_in_cells(assigned, candidates, rule), ["uid"], n, n_shards
    )
    complete_recs = materialize(matches.filter(size("recs") == n).select("uid", "recs"))
    fallback_users = materialize(
        assigned.join(complete_recs.select("uid"), "uid", "left_anti")
    )
    return complete_recs.unionByName(
        recommend_for_users(FactorModel(fallback_users, movies), n)
    )


def find_approx_text_neighbours(
    corpus: Corpus,
    n: int = SHELF_LENGTH,
    recall: float = DEFAULT_RECALL,
    settings: MoreLikeThisSettings = MoreLikeThisSettings(),
) -> DataFrame:
    """Return ``mid, recs`` containing about ``recall`` of the movies' top ``n`` text neighbours.

    Candidates come only from the *champion lists* of a seed's terms: the movies in each shard where a term has
    the highest weight (Manning et al., 2008, section 7.1.3). A frequent term therefore costs no more than a rare
    one. The depth is divided among the shards, so adding shards does not give a seed more candidates.
    """
    clauses = search.build_more_like_this_clauses(
        corpus.counts, corpus, settings
    ).withColumn("num", lit(n))
    corpus = corpus._replace(
        postings=stage(corpus.postings.select("field", "term", "mid", "weight"))
    )
    sample = _sample_by_key(
        clauses, "query_id", clauses.select("query_id").distinct().count()
    )

    def find_sample_pairs(depth: int | None) -> DataFrame:
        return search.likeness_lists(sample, corpus, depth).selectExpr(
            "mid AS seed", "explode(recs.mid) AS mid"
        )

    ground_truth = stage(find_sample_pairs(None))
    min_hits, depth = recall * ground_truth.count(), math.ceil(8 * n / corpus.shards)
    while semi_join(ground_truth, find_sample_pairs(depth)).count() < min_hits:
        depth *= 2
    log.info(
        "reading %d postings of each term in each of %d shards", depth, corpus.shards
    )
    return search.likeness_lists(clauses, corpus, depth)


def _sample_by_key(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    uniform_hash = xxhash64(key, lit(SAMPLE_FACTOR)) / 2.0**64 + 0.5
    return df.filter(uniform_hash < SAMPLE_FACTOR / math.sqrt(max(n_keys, 1)))


def _min_depth_for_recall(
    ground_truth: DataFrame, depth_sql: str, recall: float
) -> int | None:
    """Return the minimum depth that achieves ``recall``, or None if too many rows are unreachable (null depth)."""
    quantile = f"percentile_disc({recall}D) WITHIN GROUP (ORDER BY coalesce(double({depth_sql}), double('Infinity')))"
    min_depth = ground_truth.selectExpr(quantile).first()[0] or 1
    return None if math.isinf(min_depth) else int(min_depth)


def _fit_spherical_kmeans(vectors: DataFrame, key: str, n_cells: int) -> DataFrame:
    """Fit spherical k-means on all vectors. Return up to ``n_cells`` cluster ids and centroids as ``mid, features``."""
    (n_dims,) = vectors.selectExpr("size(features)").first() or [1]
    max_abs = "greatest(array_max(features), -array_min(features)) AS largest"
    sums = array(
        *(
            expr(
                f"double(sum(floor(features[{i}] / largest / {DIRECTION_QUANTIZATION_STEP}D)))"
            )
            for i in range(n_dims)
        )
    )
    hash_buckets = vectors.groupBy(
        expr(f"pmod(xxhash64({key}), {max(n_cells, 1)})").alias("cell")
    )
    centroids = materialize(
        hash_buckets.agg(min_by("features", key)).toDF("mid", "features")
    )
    for _ in range(KMEANS_ITERATIONS):
        assigned = _assign_nearest_cells(vectors, key, centroids, 1).selectExpr(
            "bigint(cells[0]) AS mid", "features", max_abs
        )
        updated = filter_nonzero_vectors(
            assigned.groupBy("mid").agg(sums.alias("features"))
        ).toDF("mid", "moved")
        centroids = materialize(
            centroids.join(updated, "mid", "left").selectExpr(
                "mid", "nvl(moved, features) AS features"
            )
        )
    return centroids


def _assign_nearest_cells(
    vectors: DataFrame, key: str, centroids: DataFrame, n: int
) -> DataFrame:
    """Return ``key, features, cells`` with the ids of the ``n`` nearest centroids, by descending cosine similarity."""
    queries = vectors.selectExpr(key, "features", "features AS carried")
    nearest = top_matches_broadcast_targets(
        queries, centroids, MatchRule(-math.inf, n, cosine=True)
    )
    return nearest.selectExpr(
        key, "carried AS features", "CAST(recs.mid AS array<int>) AS cells"
    )
