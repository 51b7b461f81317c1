"""Skew-resistant joins and row expansion for tables with hot keys.

Adaptive query execution (AQE) splits partitions that are large in bytes, which is enough when a hot
key's rows are distinct. Duplicate rows compress so well that AQE would miss the skew, so for tables
that may contain duplicates, hot keys are detected up front and salted.
"""

from __future__ import annotations

from collections.abc import Sequence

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
    xxhash64,
)

from reelrank.session import (
    estimate_size_bytes,
    is_small,
    get_shuffle_partitions,
    stage,
)

BROADCAST_BYTES = 64 * 2**20
NARROW_ROW_BYTES = 64
PARQUET_EXPANSION_FACTOR = 8

HOT_KEY_SHARE = 0.01
# The minimum support that DataFrame.freqItems accepts.
MIN_HOT_KEY_SHARE = 1e-4
COPIES_PER_CHUNK = 100_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with one row per key.

    AQE splits a skewed partition only when both sides of the join come directly from a shuffle,
    and Spark would skip the shuffle for a table that was just aggregated by the join key. Wrapping
    the key in a no-op expression forces that shuffle. If the table turns out to be small, it is
    broadcast as usual and the expression costs nothing.

    ``hot`` holds key fingerprints from :func:`find_hot_keys`. Rows with those keys are salted across
    all partitions, and the matching ``table`` row is replicated for each salt value.
    """
    keys = [on] if isinstance(on, str) else on
    if not hot:
        return rows.join(
            table.withColumns({key: expr(f"greatest({key}, {key})") for key in keys}),
            keys,
            how,
        )
    is_hot = key_fingerprint(keys).isin(*hot)
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(
        "salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    replicated = table.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def repartition_by_tile(rows: DataFrame, n_tiles: int) -> DataFrame:
    """Put each value of the integer column ``tile``, from 0 to ``n_tiles - 1``, in its own partition."""
    return rows.repartitionById(max(n_tiles, 2), "tile")


def tile_lookup(
    rows: DataFrame, table: DataFrame, on: list[str], n_tiles: int, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` within each ``tile``, without reshuffling ``rows``.

    ``rows`` must already be partitioned by :func:`repartition_by_tile`. Each task holds its tile of
    ``table`` in memory, so the caller must bound the tile size.
    """
    return rows.join(
        repartition_by_tile(table, n_tiles).hint("shuffle_hash"), [*on, "tile"], how
    )


def find_hot_keys(rows: DataFrame, *keys: str) -> list[int]:
    """Return a bounded list of key fingerprints that includes every key able to fill a partition of a large table."""
    return find_hot_keys_multi(rows, keys)[0]


def find_hot_keys_multi(rows: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """Like :func:`find_hot_keys`, but for several sets of key columns in a single scan."""
    if is_small(rows):
        return [[] for _ in keys]
    support = max(
        min(HOT_KEY_SHARE, 1 / get_shuffle_partitions(rows.sparkSession)),
        MIN_HOT_KEY_SHARE,
    )
    fingerprints = rows.select(
        [key_fingerprint(key).alias(f"key_{index}") for index, key in enumerate(keys)]
    )
    return list(fingerprints.freqItems(fingerprints.columns, support).first())


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like :func:`matching`, but for ``keys`` that are already distinct or have a broadcast hint."""
    return _filter_by_keys(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of :func:`semi_join`."""
    return _filter_by_keys(rows, keys, "left_anti")


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``keys`` and semi-join ``rows`` to it on all of its columns. Null keys never match."""
    return semi_join(rows, _stage_keys_for_join(keys.distinct(), rows))


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``keys`` and anti-join ``rows`` to it, the complement of :func:`matching`."""
    return anti_join(rows, _stage_keys_for_join(keys.distinct(), rows))


def fits_broadcast(n_rows: int, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Return whether ``n_rows`` fixed-width rows fit the broadcast limit. The default width is a few numeric columns."""
    return n_rows * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, n_rows: int, row_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` fixed-width rows fit the broadcast limit; otherwise the join shuffles.

    Deciding up front avoids a shuffle of the large side, which AQE would already have started
    by the time it has measured the small side.
    """
    return broadcast(rows) if fits_broadcast(n_rows, row_bytes) else rows


def repeat_rows(
    rows: DataFrame, count_col: str = "copies", chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``copy`` index.

    The first ``chunk`` copies of a row are generated in its current partition. Remaining chunks are
    repartitioned across the cluster first, so no single task has to generate a huge number of copies.
    """
    first_chunks = rows.filter(f"{count_col} > 0").withColumn("start", expr("1L"))
    remaining_chunks = (
        rows.filter(f"{count_col} > {chunk}")
        .withColumn(
            "start", expr(f"explode(sequence({chunk + 1}L, {count_col}, {chunk}L))")
        )
        .repartition(get_shuffle_partitions(rows.sparkSession))
    )
    return (
        first_chunks.unionByName(remaining_chunks)
        .withColumn(
            "copy",
            expr(f"explode(sequence(start, least(start + {chunk - 1}, {count_col})))"),
        )
        .drop("start", count_col)
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    needs_shuffle = (
        estimate_size_bytes(keys) * PARQUET_EXPANSION_FACTOR > BROADCAST_BYTES
    )
    return lookup_join(
        rows,
        keys,
        keys.columns,
        how,
        find_hot_keys(rows, *keys.columns) if needs_shuffle else (),
    ).select(rows.columns)


def _stage_keys_for_join(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Stage ``keys`` unless ``rows`` is small.

    Spark knows the size of staged keys at planning time, so a small key set never forces a large table to shuffle.
    """
    return keys if is_small(rows) else stage(keys)


def key_fingerprint(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings, so the two sides of a join can use different integer widths."""
    return xxhash64(*(col(key).cast("string") for key in keys))
