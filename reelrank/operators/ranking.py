"""Ranking, top-N selection, and conversion between ranked rows and nested recommendation lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from reelrank.functions.lists import SCORE_DECIMALS, take_first_n
from reelrank.operators.skew import lookup_join


def score_order_sql(score: str = "score") -> str:
    """Return the SQL sort order used by all movie rankings: rounded score descending, then ``mid``."""
    return f"round({score}, {SCORE_DECIMALS}) DESC, mid"


def with_rank(
    df: DataFrame, keys: list[str], order_by: str, rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number per key, sorted by the SQL ``order_by``. Use only when rows per key are bounded."""
    return df.withColumn(
        rank_col,
        expr(f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"),
    )


def first_n_per_key(
    df: DataFrame, keys: list[str], order_by: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by the SQL ``order_by`` and numbered from 1.

    Spark limits each input partition to ``n`` rows per key before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no single task receives all rows of a hot key.
    """
    return with_rank(df, keys, order_by, rank_col).filter(f"{rank_col} <= {n}")


def top_n(df: DataFrame, keys: list[str], n: int, score: str = "score") -> DataFrame:
    """Return the ``n`` highest-scoring movies per key with their ``rank``."""
    return first_n_per_key(df, keys, score_order_sql(score), n)


def first_n_overall(df: DataFrame, order_by: list[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows overall with their ``rank``. Only those rows enter the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def pack_recs(ranked: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    """Collect the output of :func:`top_n` into one ``recs`` array per key, sorted by rank."""
    entry = f"struct(rank, struct(mid, {score} AS score) AS rec)"
    return ranked.groupBy(keys).agg(
        expr(f"sort_array(collect_list({entry})).rec AS recs")
    )


def unpack_recs(
    rec_lists: DataFrame, mid: str = "mid", score: str = "score"
) -> DataFrame:
    """Explode the ranked ``recs`` array into one row per entry: the other columns, ``rank`` and the entry's fields."""
    other_columns = [name for name in rec_lists.columns if name != "recs"]
    aliases = {"mid": mid, "score": score}
    fields = [
        f"rec.{name} AS {aliases.get(name, name)}"
        for name in rec_lists.schema["recs"].dataType.elementType.names
    ]
    exploded = rec_lists.selectExpr(
        *other_columns, "posexplode(coalesce(recs, array())) AS (position, rec)"
    )
    return exploded.selectExpr(*other_columns, "position + 1 AS rank", *fields)


def with_top_recs(
    requests: DataFrame, rec_lists: DataFrame, key: str, output_col: str = "recs"
) -> DataFrame:
    """Add the top ``num`` recommendations for each request's key, or an empty array if there are none."""
    joined = lookup_join(
        requests, rec_lists.selectExpr(key, f"recs AS {output_col}"), key, "left"
    )
    return joined.withColumn(output_col, take_first_n(output_col, "num"))
