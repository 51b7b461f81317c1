"""Factor model inference: predictions, errors and per-user recommendations from user and movie vector tables."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from reelrank.functions.vectors import dot
from reelrank.kernels.products import MatchRule
from reelrank.operators.skew import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    key_fingerprint,
    fits_broadcast,
    find_hot_keys_multi,
    repartition_by_tile,
    lookup_join,
    tile_lookup,
)
from reelrank.operators.statistics import with_rating_month
from reelrank.operators.tiles import Shipment, top_matches, run_in_waves
from reelrank.session import map_concurrently, materialize, get_parallelism, stage

USER_LIST_LENGTH = 20

# Per-task memory budget for each side's vectors (users or movies) during prediction.
TILE_BYTES = 128 * 2**20

# With at least this many rows per vector replica, nearly all replicas are used, so pruning is not worth the cost.
ROWS_PER_COPY = 4

HotIds = list[list[int]]


class FactorModel(NamedTuple):
    """User (``uid, features``) and movie (``mid, features``) factors. Their dot product is the predicted score."""

    users: DataFrame
    movies: DataFrame


def find_hot_ids(pairs: DataFrame) -> HotIds:
    """Find the skewed user and movie keys whose rows a join must spread across multiple tasks."""
    return find_hot_keys_multi(pairs, ["uid"], ["mid"])


def predict(
    model: FactorModel, pairs: DataFrame, how: str = "left", hot: HotIds | None = None
) -> DataFrame:
    """Add the unclipped ``prediction`` to rows with ``uid, mid``.

    If the user or movie has no vector, the prediction is null, or the row is dropped when ``how`` is "inner".
    Models that score the same rows can reuse one :func:`find_hot_ids` result. Vectors are transferred in single
    precision when that is lossless, as it is for trained factors, and are multiplied in double precision.
    """
    hot_users, hot_movies = hot or find_hot_ids(pairs)
    users, movies = map_concurrently(pairs.sparkSession, Shipment.of, model)
    user_factors = model.users.selectExpr(
        "uid", f"CAST(features AS {users.vector_type}) AS taste"
    )
    movie_factors = model.movies.selectExpr(
        "mid", f"CAST(features AS {movies.vector_type}) AS traits"
    )
    if not fits_broadcast(movies.n_vectors, movies.row_bytes):
        return _predict_in_tiles(
            pairs,
            user_factors,
            movie_factors,
            how,
            hot_users,
            hot_movies,
            users,
            movies,
        )
    joined = lookup_join(
        lookup_join(pairs, user_factors, "uid", how, hot_users),
        broadcast(movie_factors),
        "mid",
        how,
    )
    return joined.select(*pairs.columns, _prediction_column())


def compute_prediction_errors(
    model: FactorModel, ratings: DataFrame, how: str = "left", hot: HotIds | None = None
) -> DataFrame:
    """Run :func:`predict` and add the residual ``err`` (score minus prediction)."""
    return predict(model, ratings, how, hot).withColumn(
        "err", expr("score - prediction")
    )


def rmse(errors: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_rows, n_scored, rmse`` per group. Rows without a prediction count only toward ``n_rows``."""
    return errors.groupBy(*keys).agg(
        expr("count(*) AS n_rows"),
        expr("count(err) AS n_scored"),
        expr("sqrt(avg(err * err)) AS rmse"),
    )


def compute_monthly_rmse(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute coverage and RMSE per ``yearmonth``, plus a total row (``yearmonth`` 0) even for empty input."""
    monthly_errors = (
        compute_prediction_errors(model, with_rating_month(ratings))
        .groupBy("yearmonth")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(err) AS n_scored"),
            expr("sum(err * err) AS squares"),
        )
        .withColumn("yearmonth", expr("explode(array(yearmonth, 0))"))
    )
    zero_total = ratings.sparkSession.sql(
        "SELECT 0 AS yearmonth, 0L AS n_rows, 0L AS n_scored, 0D AS squares"
    )
    return (
        monthly_errors.unionByName(zero_total)
        .groupBy("yearmonth")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_scored) AS n_scored"),
            expr("sqrt(try_divide(sum(squares), sum(n_scored))) AS rmse"),
        )
    )


def recommend_for_users(
    model: FactorModel,
    n: int = USER_LIST_LENGTH,
    seen: DataFrame | None = None,
    round_scores: bool = False,
) -> DataFrame:
    """Return ``uid, recs`` with each user's top ``n`` positive predictions.

    Already rated movies are included unless they are passed as ``uid, mid`` rows in ``seen``. Those
    are excluded before the top-``n`` limit is applied, so users with many ratings still get a full list.
    """
    rule = MatchRule(0.0, n, round_scores=round_scores)
    excluded = None if seen is None else seen.select("uid", "mid")
    users = model.users.select("uid", "features")
    movies = model.movies.select("mid", "features")
    return top_matches(users, movies, rule, excluded).select("uid", "recs")


def _prediction_column() -> Column:
    return dot("taste", "traits").alias("prediction")


def _predict_in_tiles(
    pairs: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    how: str,
    hot_users: list[int],
    hot_movies: list[int],
    users: Shipment,
    movies: Shipment,
) -> DataFrame:
    """Join both factor tables on a grid of user blocks and movie shards, so rows are shuffled without vectors.

    Each vector is replicated to every tile of its block or shard if that yields far fewer replicas than rows.
    Otherwise it is sent only to the tiles that need it, using :func:`~reelrank.operators.tiles.run_in_waves`. A hot
    movie's rows already span all blocks, and a hot user's rows are salted across them. Falls back to
    :func:`_predict_by_shard` when there are many rows per vector but the grid is still too large for full replication.
    """
    spark, n_pairs = pairs.sparkSession, pairs.count()
    n_shards = max(1, math.ceil(movies.n_vectors * movies.row_bytes / TILE_BYTES))
    n_blocks = math.ceil(
        max(
            users.n_vectors * users.row_bytes / TILE_BYTES,
            get_parallelism(spark) / n_shards,
        )
    )
    n_replicas = {"uid": users.n_vectors * n_shards, "mid": movies.n_vectors * n_blocks}
    on_demand_keys = {
        key for key in n_replicas if n_replicas[key] * ROWS_PER_COPY > n_pairs
    }
    if (
        on_demand_keys
        and (users.n_vectors + movies.n_vectors) * ROWS_PER_COPY <= n_pairs
    ):
        return _predict_by_shard(
            pairs, user_factors, movie_factors, how, hot_users, hot_movies, n_shards
        )

    is_hot = key_fingerprint(["uid"]).isin(hot_users)
    block_start = expr(f"int(pmod(xxhash64(bigint(uid)), {n_blocks})) * {n_shards}")
    salted_block_start = expr(
        f"int(pmod(xxhash64(mid, spark_partition_id()), {n_blocks})) * {n_shards}"
    )
    shard = expr(f"int(pmod(xxhash64(bigint(mid)), {n_shards}))")
    tiled_pairs = pairs.withColumn(
        "tile", when(is_hot, salted_block_start).otherwise(block_start) + shard
    )
    tiled_pairs = stage(tiled_pairs) if on_demand_keys else tiled_pairs

    def predict_wave(wave: range) -> DataFrame:
        n_tiles = len(wave) * n_shards
        first_tile = lit(wave.start * n_shards)
        last_tile = lit(wave.stop * n_shards - 1)
        user_tiles = when(is_hot, sequence(first_tile, last_tile)).otherwise(
            sequence(block_start, block_start + n_shards - 1)
        )
        join_sides = (
            (
                "uid",
                user_factors.filter(
                    is_hot | block_start.between(first_tile, last_tile)
                ),
                user_tiles,
            ),
            (
                "mid",
                movie_factors,
                sequence(first_tile + shard, last_tile, lit(n_shards)),
            ),
        )
        wave_pairs = tiled_pairs.filter(col("tile").between(first_tile, last_tile))
        joined = repartition_by_tile(wave_pairs, n_tiles)
        for key, vectors, all_tiles in join_sides:
            if key in on_demand_keys:
                required_tiles = materialize(
                    wave_pairs.groupBy(key).agg(expr("collect_set(tile) AS tiles"))
                )
                required_tiles = broadcast_if_small(
                    required_tiles,
                    required_tiles.count(),
                    NARROW_ROW_BYTES + 4 * max(len(wave), n_shards),
                )
                replicas = (
                    vectors.join(required_tiles, key)
                    .withColumn("tile", explode("tiles"))
                    .drop("tiles")
                )
            else:
                replicas = vectors.withColumn("tile", explode(all_tiles))
            joined = tile_lookup(joined, replicas, [key], n_tiles, how)
        return joined.select(*pairs.columns, _prediction_column())

    # Tile assignment is only stable across reads for staged rows, so unstaged rows must run in a single wave.
    if not on_demand_keys:
        return predict_wave(range(n_blocks))
    n_bytes = (
        min(n_replicas["uid"], n_pairs) * users.row_bytes
        + min(n_replicas["mid"], n_pairs) * movies.row_bytes
    )
    return run_in_waves(spark, n_blocks, n_shards, n_bytes, predict_wave)


def _predict_by_shard(
    pairs: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    how: str,
    hot_users: list[int],
    hot_movies: list[int],
    n_shards: int,
) -> DataFrame:
    """Join user factors first, then join against movie shards, which are replicated only enough to use all cores.

    A sort-merge join keeps each user's rows adjacent, so the compressed shuffle stores a user's vector roughly once
    per shard in which they have ratings. Hot movies are replicated to every tile.
    """
    n_blocks = math.ceil(get_parallelism(pairs.sparkSession) / n_shards)
    n_tiles = n_blocks * n_shards
    is_hot = key_fingerprint(["mid"]).isin(hot_movies)
    shard = expr(f"int(pmod(xxhash64(bigint(mid)), {n_shards}))")
    last_tile = lit(n_tiles - 1)
    pair_tile = when(is_hot, spark_partition_id() % n_tiles).otherwise(
        spark_partition_id() % n_blocks * n_shards + shard
    )
    movie_tiles = when(is_hot, sequence(lit(0), last_tile)).otherwise(
        sequence(shard, last_tile, lit(n_shards))
    )
    tiled_pairs = repartition_by_tile(
        lookup_join(
            pairs, user_factors.hint("merge"), "uid", how, hot_users
        ).withColumn("tile", pair_tile),
        n_tiles,
    )
    joined = tile_lookup(
        tiled_pairs,
        movie_factors.withColumn("tile", explode(movie_tiles)),
        ["mid"],
        n_tiles,
        how,
    )
    return joined.select(*pairs.columns, _prediction_column())
