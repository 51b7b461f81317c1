"""Movie similarity: build neighbour lists from feature vectors and extract edges from stored lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.functions.lists import sort_by_score
from reelrank.kernels.products import MatchRule
from reelrank.operators.ranking import unpack_recs
from reelrank.operators.skew import lookup_join
from reelrank.operators.tiles import top_matches

SIMILARITY_THRESHOLD = 0.6
DEFAULT_NEIGHBOUR_COUNT = 20


def cosine_neighbours(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    limit: int | None = None,
    round_scores: bool = False,
) -> DataFrame:
    """Return ``mid, recs``: for each movie, the other movies with cosine similarity above ``threshold``, highest first.

    Zero vectors have no neighbours. If most pairs are similar, the lists grow with the catalog;
    set ``limit`` to keep only the nearest neighbours.
    """
    movies = vectors.select("mid", "features")
    rule = MatchRule(threshold, limit, cosine=True, round_scores=round_scores)
    queries = movies.withColumn("banned", expr("array(mid)"))
    return top_matches(queries, movies, rule, mutual=True).select("mid", "recs")


def explode_ranked_pairs(sorted_lists: DataFrame) -> DataFrame:
    """Explode neighbour lists sorted by descending score into ``mid, other, rank, sim`` rows."""
    return unpack_recs(sorted_lists, mid="other", score="sim").select(
        "mid", "other", "rank", "sim"
    )


def cosine_pairs(
    vectors: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``mid, other, rank, sim`` for every ordered pair of movies with cosine similarity above ``threshold``."""
    return explode_ranked_pairs(cosine_neighbours(vectors, threshold))


def sort_neighbour_lists(neighbours: DataFrame, rounded: bool = False) -> DataFrame:
    """Sort each neighbour list by descending score, regardless of its stored order."""
    return neighbours.withColumn("recs", sort_by_score("recs", rounded))


def similarity_edges(neighbours: DataFrame) -> DataFrame:
    """Sort stored neighbour lists and explode them into ``mid, other, rank, sim`` edges."""
    return explode_ranked_pairs(sort_neighbour_lists(neighbours))


def with_pair_similarity(
    pairs: DataFrame,
    neighbours: DataFrame,
    source_col: str,
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the score of movie ``target_col`` in the neighbour list of ``source_col``, or 0 if absent."""
    edges = neighbours.selectExpr(
        f"mid AS {source_col}", f"inline(recs) AS ({target_col}, {output_col})"
    )
    joined = lookup_join(pairs, edges, [source_col, target_col], "left")
    return joined.selectExpr(
        *pairs.columns, f"coalesce({output_col}, 0D) AS {output_col}"
    )


def compare_neighbour_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Diff two sets of sorted neighbour lists: kept, added and dropped counts per movie, and each list's top entry."""
    joined = old_lists.selectExpr("mid", "recs.mid AS old").join(
        new_lists.selectExpr("mid", "recs.mid AS new"), "mid", "full"
    )
    return (
        joined.selectExpr(
            "mid", "coalesce(old, array()) AS old", "coalesce(new, array()) AS new"
        )
        .filter("size(old) + size(new) > 0")
        .withColumn("n_kept", expr("bigint(size(array_intersect(old, new)))"))
        .selectExpr(
            "mid",
            "n_kept",
            "size(new) - n_kept AS n_added",
            "size(old) - n_kept AS n_dropped",
            "get(old, 0) AS old_best",
            "get(new, 0) AS new_best",
        )
    )
