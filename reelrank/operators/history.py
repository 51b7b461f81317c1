"""Skew-resistant lookback windows over each key's rows in ``seq`` order.

A plain window sends all rows of a key to one task. Here, hot keys are split into slices of
consecutive ``seq`` values. Each slice is windowed independently and combined with a small summary
carried over from the preceding slices, which gives the same result.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.operators.ranking import first_n_per_key
from reelrank.operators.skew import broadcast_if_small, lookup_join
from reelrank.session import materialize

ROWS_PER_SLICE = 50_000
MAX_SLICES = 20_000


def with_recent_items(
    df: DataFrame, key: str, item_sql: str, n: int, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add ``recent``: the non-null values of ``item_sql`` from the key's current and preceding rows, newest first.

    ``recent`` holds at most ``n`` items. ``key`` must not be null and ``seq`` must be unique per key.
    """
    recent_window = f"ORDER BY seq DESC ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING"
    sliced = _slice_hot_keys(df, key, rows_per_slice)
    if sliced is None:
        return df.withColumn(
            "recent",
            expr(f"collect_list({item_sql}) OVER (PARTITION BY {key} {recent_window})"),
        )

    slice_tails = (
        first_n_per_key(
            sliced.filter("slice >= 0"), [key, "slice"], "seq DESC", n, "age"
        )
        .groupBy(key, "slice")
        .agg(
            expr(
                f"sort_array(collect_list(struct(age, {item_sql} AS item))).item AS ending"
            )
        )
    )
    prior_slices_window = f"PARTITION BY {key} ORDER BY slice DESC ROWS BETWEEN 1 FOLLOWING AND {n} FOLLOWING"
    carryover = slice_tails.selectExpr(
        key,
        "slice",
        f"slice(flatten(collect_list(ending) OVER ({prior_slices_window})), 1, {n}) AS inherited",
    )
    recent_in_slice = expr(
        f"collect_list({item_sql}) OVER (PARTITION BY {key}, slice {recent_window})"
    )
    return (
        sliced.withColumn("recent", recent_in_slice)
        .join(carryover, [key, "slice"], "left")
        .selectExpr(
            *df.columns,
            f"coalesce(slice(concat(recent, inherited), 1, {n}), recent) AS recent",
        )
    )


def with_previous_value(
    df: DataFrame, key: str, item_sql: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add ``previous``: the last non-null value of ``item_sql`` among the key's preceding rows."""

    def last_non_null_sql(value: str, partition_by: str, order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last({value}, true) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    sliced = _slice_hot_keys(df, key, rows_per_slice)
    if sliced is None:
        return df.withColumn("previous", expr(last_non_null_sql(item_sql, key, "seq")))

    carryover = (
        sliced.filter("slice >= 0")
        .groupBy(key, "slice")
        .agg(
            expr(
                f"max_by({item_sql}, seq) FILTER (WHERE ({item_sql}) IS NOT NULL) AS ending"
            )
        )
        .selectExpr(
            key, "slice", f"{last_non_null_sql('ending', key, 'slice')} AS inherited"
        )
    )
    return (
        sliced.withColumn(
            "previous", expr(last_non_null_sql(item_sql, f"{key}, slice", "seq"))
        )
        .join(carryover, [key, "slice"], "left")
        .selectExpr(*df.columns, "coalesce(previous, inherited) AS previous")
    )


def _slice_hot_keys(df: DataFrame, key: str, rows_per_slice: int) -> DataFrame | None:
    """Add ``slice``: a ``seq`` range bucket for hot keys and -1 for the rest. Return None if no key is hot."""
    hot_keys = (
        df.groupBy(key)
        .agg(expr("count(*) AS key_rows"))
        .filter(f"key_rows > {rows_per_slice}")
    )
    n_keys, n_rows = hot_keys.selectExpr("count(*)", "sum(key_rows)").first()
    if not n_keys:
        return None
    with_counts = lookup_join(
        df, broadcast_if_small(materialize(hot_keys), n_keys), key, "left"
    )
    n_slices = min(math.ceil(n_rows / rows_per_slice), MAX_SLICES)
    probabilities = [index / n_slices for index in range(1, n_slices)]
    boundaries = with_counts.filter("key_rows IS NOT NULL").approxQuantile(
        "seq", probabilities, 0.1 / n_slices
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol="seq",
        outputCol="slice",
    )
    return bucketizer.transform(with_counts).selectExpr(
        *df.columns, "if(key_rows IS NULL, -1, int(slice)) AS slice"
    )
