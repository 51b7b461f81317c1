"""Expressions for recommendation lists: arrays of ``(mid, score)`` structs sorted by descending score."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

RECS_SCHEMA = "array<struct<mid:bigint,score:double>>"

# Computed scores are rounded to this many decimals for comparison, so that nondeterministic
# floating-point summation order cannot affect tie-breaking. Ties are broken by ascending movie id.
SCORE_DECIMALS = 6


def sort_by_score(recs: str, rounded: bool = True) -> Column:
    """Sort recommendations by descending score. Stored similarities need no rounding and are compared as is."""
    score = f"round(rec.score, {SCORE_DECIMALS})" if rounded else "rec.score"
    return expr(
        f"sort_array(transform({recs}, rec -> struct(-{score} AS worse, rec AS rec))).rec"
    )


def take_first_n(recs: str, n: str | int) -> Column:
    """Return the first ``n`` entries, or an empty array if the list is null or ``n`` is null or less than 1."""
    return expr(
        f"coalesce(slice({recs}, 1, least(greatest({n}, 0), array_size({recs}))), array())"
    )


def coalesce_to_empty(array_col: str) -> Column:
    """Replace a null array with an empty array."""
    return expr(f"coalesce({array_col}, array())")
