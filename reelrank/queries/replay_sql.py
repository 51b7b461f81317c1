"""DuckDB reference SQL for the real-time scoring of each rating event."""

from reelrank.queries.shared_sql import (
    SIMILARITY_EDGES_CTE,
    VALID_EVENTS_CTE,
    rank_by,
    build_query,
)

HISTORY_CTES = """
history AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq) AS place FROM events),
recent AS (
    SELECT e.seq, e.uid, h.seq AS rated_seq, h.mid, h.score
    FROM history e JOIN history h ON h.uid = e.uid AND h.place BETWEEN e.place - 19 AND e.place),
last_events AS (SELECT uid, max(seq) AS seq, arg_max(mid, seq) AS mid FROM events GROUP BY uid)"""


def scoring_ctes(edges_table: str = "edges") -> str:
    """Build the ``candidates`` and ``listed`` CTEs for the given similarity table."""
    return f"""{HISTORY_CTES},
candidates AS (
    SELECT e.seq, {rank_by("compared DESC, other", "e.seq")}, e.uid, other AS cand, sim
    FROM events e JOIN {edges_table} USING (mid)
    ANTI JOIN ratings r ON r.uid = e.uid AND r.mid = other
    ANTI JOIN events earlier ON earlier.uid = e.uid AND earlier.mid = other AND earlier.seq <= e.seq
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY compared DESC, other) <= 20),
listed AS (
    SELECT *, {rank_by("round(score, 6) DESC, mid", "seq")}
    FROM (SELECT c.seq, c.uid, cand AS mid, CAST(count(*) AS INTEGER) AS n_matches,
                 avg(e.sim * r.score) + log10(greatest(1, count(*) FILTER (r.score > 3)))
                                      - log10(greatest(1, count(*) FILTER (r.score <= 3))) AS score
          FROM candidates c JOIN recent r ON r.seq = c.seq JOIN {edges_table} e ON e.mid = cand AND e.other = r.mid
          WHERE compared > 0.7 GROUP BY c.seq, c.uid, cand))"""


RECENT_RATINGS_AS_OF = build_query(
    """SELECT seq, uid, list({'mid': mid, 'score': score} ORDER BY rated_seq DESC) AS recent
       FROM recent GROUP BY seq, uid""",
    VALID_EVENTS_CTE,
    HISTORY_CTES,
)

UNSEEN_CANDIDATES = build_query(
    "SELECT * FROM candidates", VALID_EVENTS_CTE, SIMILARITY_EDGES_CTE, scoring_ctes()
)

REALTIME_REPLAY = build_query(
    "SELECT seq, rank, uid, mid, n_matches, score FROM listed",
    VALID_EVENTS_CTE,
    SIMILARITY_EDGES_CTE,
    scoring_ctes(),
)

REALTIME_HIT_RATE = build_query(
    """SELECT CAST(make_timestamp(e.ts * 1000000) AS DATE) AS event_day, count(*) AS n_trials,
              count(*) FILTER (e.seq IN (SELECT seq FROM listed)) AS n_listed,
              count(rank) AS n_hits, avg(coalesce(1 / rank, 0)) AS mrr
       FROM history e JOIN history following ON following.uid = e.uid AND following.place = e.place + 1
       LEFT JOIN listed ON listed.seq = e.seq AND listed.mid = following.mid
       GROUP BY 1""",
    VALID_EVENTS_CTE,
    SIMILARITY_EDGES_CTE,
    scoring_ctes(),
)
