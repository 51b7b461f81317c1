"""Parquet predicate pushdown and data skipping for key lookups on sorted tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelrank.session import IN_LIST_SETTING

MAX_PUSHDOWN_KEYS = 5_000
MAX_ROWS_PER_PAGE = 1_000


def get_lookup_write_options(key: str) -> dict[str, str]:
    """Return Parquet writer options for small, independently readable pages and a Bloom filter on ``key``."""
    return {
        "parquet.page.row.count.limit": str(MAX_ROWS_PER_PAGE),
        "parquet.enable.dictionary": "false",
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def build_key_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches at least the rows whose ``key`` is in ``keys_df``.

    Above ``MAX_PUSHDOWN_KEYS`` it matches every row, since a full scan is just as cheap. Values are chunked because
    Spark pushes an IN list down as equality predicates, which prune pages, only up to the session's threshold.
    """
    values = [
        row[0]
        for row in keys_df.select(key).dropna().distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) > MAX_PUSHDOWN_KEYS:
        return lit(True)
    chunk_size = max(1, int(keys_df.sparkSession.conf.get(IN_LIST_SETTING)))
    return _any_of(
        [
            col(key).isin(values[start : start + chunk_size])
            for start in range(0, len(values), chunk_size)
        ]
    )


def _any_of(conditions: list[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[0::2]) | _any_of(conditions[1::2])
