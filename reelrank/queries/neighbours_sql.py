"""DuckDB reference SQL for movie similarity from latent factors and stored neighbour lists."""

from reelrank.queries.shared_sql import (
    SIMILARITY_EDGES_CTE,
    FACTOR_EDGES_CTE,
    build_query,
)

FACTOR_MOVIE_NEIGHBOURS = build_query(
    "SELECT mid, other, rank, sim FROM factor_edges", FACTOR_EDGES_CTE
)

SIMILARITY_EDGES = build_query(
    """SELECT e.mid, e.other, e.rank, e.sim, coalesce(back.sim, 0) AS back_sim
       FROM edges e LEFT JOIN edges back ON back.mid = e.other AND back.other = e.mid""",
    SIMILARITY_EDGES_CTE,
)

NEIGHBOUR_LIST_REFRESH = build_query(
    """SELECT mid, count(a.rank + b.rank) AS n_kept,
              count(*) FILTER (a.rank IS NULL) AS n_added, count(*) FILTER (b.rank IS NULL) AS n_dropped,
              max(other) FILTER (a.rank = 1) AS old_best, max(other) FILTER (b.rank = 1) AS new_best
       FROM edges a FULL JOIN factor_edges b USING (mid, other) GROUP BY mid""",
    SIMILARITY_EDGES_CTE,
    FACTOR_EDGES_CTE,
)
