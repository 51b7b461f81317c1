"""Exact top-k matching between two sets of vectors, computed as a tiled matrix product.

Queries (``seekers``) are hashed into blocks and target movies into shards, which avoids hot keys. Each task
multiplies one block by one shard and emits only the top matches, so its memory use does not
depend on the size of either table. A side that has been measured as small can be broadcast
instead, which avoids shuffling the other. A large grid runs in sequential waves, so that only
one wave's replicated vectors are on disk at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from reelrank.functions.lists import RECS_SCHEMA, sort_by_score, take_first_n
from reelrank.kernels.arrays import coalesce_batches
from reelrank.kernels.products import (
    MatchRule,
    Targets,
    match_cells,
    compute_top_matches,
    match_mutually,
    match_vectors,
)
from reelrank.operators.skew import (
    NARROW_ROW_BYTES,
    key_fingerprint,
    fits_broadcast,
    repartition_by_tile,
    lookup_join,
    semi_join,
)
from reelrank.session import (
    CheckpointManager,
    compute_block_count,
    materialize,
    get_parallelism,
    run_concurrently,
    stage,
)

TILE_ROWS = 50_000
SMALLEST_BLOCK = 200
TARGETS_PER_QUERY = 12
MAX_TASKS = 100_000
MERGE_FAN_IN = 32

# Each query is replicated to every shard and gets a list from each, so shards grow when vectors are low-rank:
# up to as many values as a tile of TILE_RANK-dimensional vectors, capped at MAX_WIDENING times the rows.
TILE_RANK = 200
MAX_WIDENING = 4

# Maximum number of shards whose excluded movies are collected into one query row.
SHARDS_PER_BAND = 16

# Shuffle budget per core and wave. Every wave scans both sides, so past MAX_WAVES the waves grow larger instead.
WAVE_BYTES = 128 * 2**20
MAX_WAVES = 16

# Memory budget for each side's vectors in a multi-probe task, and the fraction of it that one cell may use.
PROBED_BYTES = 96 * 2**20
CELL_SHARE = 0.25


class Shipment(NamedTuple):
    """Vector table statistics: row count, maximum ``rank``, and whether ``single`` precision is lossless."""

    n_vectors: int
    rank: int
    single: bool

    @classmethod
    def of(cls, vectors: DataFrame) -> "Shipment":
        """Compute the statistics of the ``features`` column in one scan."""
        lossless_expr = "bool_and(features <=> CAST(CAST(features AS array<float>) AS array<double>))"
        return cls(
            *vectors.selectExpr(
                "count(*)",
                "nvl(max(array_size(features)), 0)",
                f"nvl({lossless_expr}, true)",
            ).first()
        )

    @property
    def vector_type(self) -> str:
        """The narrowest type in which the vectors can be shuffled without losing precision."""
        return "array<float>" if self.single else "array<double>"

    @property
    def row_bytes(self) -> int:
        """The estimated row size in bytes for the longest vector, stored as ``vector_type``."""
        return NARROW_ROW_BYTES + (4 if self.single else 8) * self.rank


def group_round_robin(
    rows: DataFrame, n_tasks: int, number: str, *keys: str
) -> GroupedData:
    """Group rows by the integer column ``number`` and any extra ``keys``, assigning groups to tasks round-robin.

    Hash partitioning would give some tasks several groups and others none, and adaptive execution would coalesce
    partitions that are small in bytes but compute-heavy.
    """
    return rows.repartitionById(min(n_tasks, MAX_TASKS), number).groupBy(number, *keys)


def apply_per_tile(
    rows: DataFrame,
    n_tasks: int,
    kernel: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    *keys: str,
) -> DataFrame:
    """Apply ``kernel`` to rows grouped by ``tile`` and any extra ``keys``, streaming its output batches."""

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(pa.Table.from_batches(list(batches)))

    return group_round_robin(rows, n_tasks, "tile", *keys).applyInArrow(
        run_kernel, schema
    )


def map_tiles(
    sides: Sequence[DataFrame],
    n_tiles: int,
    kernel: Callable[..., Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel`` to one Arrow table per side for each of ``n_tiles`` consecutive values of the column ``tile``.

    Each tile runs in its own task, so unlike a cogroup this needs no sort and cannot spill to disk.
    """
    side_columns = [[name for name in side.columns if name != "tile"] for side in sides]
    aliases = [
        [f"{name}_{number}" for name in names]
        for number, names in enumerate(side_columns)
    ]
    renamed = [
        side.select("tile", *names).toDF("tile", *new_names)
        for side, names, new_names in zip(sides, side_columns, aliases)
    ]
    fields = [field for side in renamed for field in side.schema.fields[1:]]

    def align_schema(number: int) -> DataFrame:
        columns = (
            field.name if field.name in aliases[number] else _placeholder_column(field)
            for field in fields
        )
        return renamed[number].select("tile", lit(number).alias("side"), *columns)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = [[] for _ in side_columns]
        for batch in batches:
            for number, buffer in enumerate(buffers):
                buffer.append(
                    batch.select(aliases[number]).filter(
                        pc.equal(batch["side"], number)
                    )
                )
        if buffers[0]:
            yield from kernel(
                *(
                    pa.Table.from_batches(buffer).rename_columns(names)
                    for buffer, names in zip(buffers, side_columns)
                )
            )
        for buffer in buffers:
            buffer.clear()
        pa.default_memory_pool().release_unused()

    combined = reduce(DataFrame.union, map(align_schema, range(len(sides))))
    return (
        repartition_by_tile(combined, n_tiles)
        .drop("tile")
        .mapInArrow(run_kernel, schema)
    )


def run_in_waves(
    spark: SparkSession,
    blocks: int,
    shards: int,
    n_bytes: int,
    work: Callable[[range], DataFrame],
) -> DataFrame:
    """Run ``work`` over all ``blocks`` of a grid that shuffles ``n_bytes`` in total, and union the results.

    Large grids run in waves: each range of blocks is staged and its shuffle files released before the next starts.
    """
    cores = get_parallelism(spark)
    blocks_in_budget = blocks * cores * WAVE_BYTES // max(n_bytes, 1)
    min_size = min(
        blocks,
        max(blocks_in_budget, math.ceil(cores / shards), math.ceil(blocks / MAX_WAVES)),
    )
    # A slightly larger wave may leave fewer cores idle in its last round of tasks.
    wave_size = min(
        range(min_size, min_size + min_size // 2 + 1),
        key=lambda size: -size * shards % cores,
    )
    if wave_size >= blocks:
        return work(range(blocks))
    results, checkpoints = [], CheckpointManager()
    for start in range(0, blocks, wave_size):
        results.append(
            stage(checkpoints.add(work(range(start, min(start + wave_size, blocks)))))
        )
        checkpoints.release()
    return reduce(DataFrame.union, results)


def top_matches(
    seekers: DataFrame,
    targets: DataFrame,
    rule: MatchRule,
    excluded: DataFrame | None = None,
    tile_rows: int | None = None,
    mutual: bool = False,
) -> DataFrame:
    """Return each query's pass-through columns and its ranked list ``recs``. Queries without a match are dropped.

    ``seekers`` holds the queries, with ``features`` and optionally ``banned``, a short array of movies to exclude.
    Pass larger exclusion sets in ``excluded``, as rows of query key and ``mid``. ``targets`` has
    ``mid, features`` and optionally ``weight``, which ``n_matches`` sums over all matches before
    the limit is applied. Both tables are counted first, so they should be stored or materialized.
    ``tile_rows`` caps both sides of a tile, overriding the sizes derived from the vectors and the cluster.
    ``mutual`` indicates a self-join: the queries are the unweighted targets, each excluding only its own ``mid``.
    """
    spark = seekers.sparkSession
    side_stats = run_concurrently(
        spark, lambda: Shipment.of(seekers), lambda: Shipment.of(targets)
    )
    (n_queries, n_targets), widest_stats = (
        stats.n_vectors for stats in side_stats
    ), min(side_stats, key=lambda stats: stats.single)
    blocks, shards = _plan_grid(spark, n_queries, side_stats[1], rule, tile_rows)

    query_rows, target_rows = (
        df.withColumn("features", col("features").cast(widest_stats.vector_type))
        for df in (
            _prepare_query_rows(seekers, rule),
            _prepare_target_rows(targets if n_queries else targets.limit(0), rule),
        )
    )
    # With one shard every list is already complete, and merging partial lists would cost more than symmetry saves.
    if mutual and rule.limit is None and shards > 1:
        return _symmetric_match_lists(query_rows, target_rows, blocks, shards, rule)
    owner_cols = query_rows.schema["owner"].dataType.names
    keys = (
        owner_cols
        if excluded is None
        else [name for name in excluded.columns if name != "mid"]
    )
    block = pmod(key_fingerprint([f"owner.{key}" for key in keys]), lit(blocks)).cast(
        "int"
    )
    shard = _shard_id(col("mid"), shards)

    def score_wave(wave: range) -> DataFrame:
        left = (
            query_rows
            if len(wave) == blocks
            else query_rows.filter(block.between(wave[0], wave[-1]))
        )
        if excluded is None:
            left = left.withColumn("shard", expr(f"explode(sequence(0, {shards - 1}))"))
        else:
            in_wave = pmod(key_fingerprint(keys), lit(blocks)).between(
                wave[0], wave[-1]
            )
            wave_exclusions = (
                excluded if len(wave) == blocks else excluded.filter(in_wave)
            )
            left = _replicate_with_exclusions(
                left, semi_join(wave_exclusions, targets.select("mid")), shards
            )
        left = left.withColumn("tile", block * shards + col("shard"))
        tiles = sequence(
            shard + wave.start * shards, lit(wave.stop * shards - 1), lit(shards)
        )
        lists = _score_tiles(
            left,
            target_rows.withColumn("tile", explode(tiles)),
            len(wave) * shards,
            rule,
        )
        return (
            lists if shards == 1 else merge_lists(lists, owner_cols, rule.limit, shards)
        )

    # Unbounded lists can be larger than the vectors, so staging them per wave would only add another write.
    if rule.limit is None:
        return score_wave(range(blocks))
    return run_in_waves(
        spark,
        blocks,
        shards,
        (n_queries * shards + n_targets * blocks) * widest_stats.row_bytes,
        score_wave,
    )


def top_matches_broadcast_targets(
    seekers: DataFrame, targets: DataFrame, rule: MatchRule
) -> DataFrame:
    """Compute :func:`top_matches`, broadcasting ``targets`` if they are small enough to avoid shuffling the queries."""
    n_targets, row_bytes = measure_vectors(targets)
    if not (0 < n_targets <= TILE_ROWS and fits_broadcast(n_targets, row_bytes)):
        return top_matches(seekers, targets, rule)
    broadcast_targets = seekers.sparkSession.sparkContext.broadcast(
        _prepare_target_rows(targets, rule).toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_targets = Targets(broadcast_targets.value, rule)
        for batch in batches:
            yield from compute_top_matches(pa.table(batch), local_targets)

    left = _prepare_query_rows(seekers, rule)
    return left.mapInArrow(score_partition, _list_schema(left)).select(
        "owner.*", "recs", "n_matches"
    )


def top_matches_broadcast_queries(
    seekers: DataFrame, targets: DataFrame, rule: MatchRule, excluded: DataFrame
) -> DataFrame:
    """Compute :func:`top_matches` for a query set that is likely small, each query with a unique key in ``excluded``.

    If the queries and their exclusions fit in a broadcast and the targets exceed one tile, the targets are not shuffled.
    """
    n_targets = targets.count()
    if n_targets <= TILE_ROWS or not (
        fits_broadcast(*measure_vectors(seekers)) and fits_broadcast(excluded.count())
    ):
        return top_matches(seekers, targets, rule, excluded)
    left = _with_exclusions(
        *(
            df.withColumn("shard", lit(0))
            for df in (_prepare_query_rows(seekers, rule), excluded)
        )
    )
    query_table, tile_rows = left.toArrow(), TILE_ROWS

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in coalesce_batches(batches, tile_rows):
            yield from compute_top_matches(query_table, Targets(shard, rule))

    lists = (
        _prepare_target_rows(targets, rule)
        .mapInArrow(score_partition, _list_schema(left))
        .select("owner.*", "recs", "n_matches")
    )
    n_lists = n_targets // tile_rows + targets.rdd.getNumPartitions()
    return merge_lists(lists, left.schema["owner"].dataType.names, rule.limit, n_lists)


def top_matches_in_cells(
    seekers: DataFrame, targets: DataFrame, rule: MatchRule, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Like :func:`top_matches`, but score each query only against targets with the same integer ``cell``.

    A query or target may belong to several cells, as long as no pair shares more than one. Oversized cells are
    split into as many tiles as needed. Each query gets one list per tile; combine them with :func:`merge_lists`.
    """
    left = _prepare_query_rows(seekers, rule, "cell")
    right = _prepare_target_rows(targets, rule, "cell")
    cell_members = left.selectExpr("cell", "true AS seeks").unionByName(
        right.selectExpr("cell", "false AS seeks")
    )
    cell_sizes = cell_members.groupBy("cell").agg(
        expr("count_if(seeks) AS seekers"), expr("count_if(NOT seeks) AS targets")
    )
    cell_sizes = materialize(cell_sizes.filter("seekers > 0 AND targets > 0"))
    n_queries, n_targets = cell_sizes.selectExpr(
        "coalesce(sum(seekers), 0)", "coalesce(sum(targets), 0)"
    ).first()
    n_tasks = compute_block_count(
        seekers.sparkSession, n_queries + n_targets, SMALLEST_BLOCK, 4 * tile_rows
    )
    block_rows = min(tile_rows, max(SMALLEST_BLOCK, n_queries // (4 * n_tasks)))
    grids = cell_sizes.selectExpr(
        "cell",
        f"ceil(seekers / {block_rows}) AS blocks",
        f"ceil(targets / {tile_rows}) AS shards",
    )

    tile = expr("int(cell + block * shards + shard)")
    left = lookup_join(left, grids, "cell").selectExpr(
        "*",
        "pmod(xxhash64(owner), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    right = lookup_join(right, grids, "cell").selectExpr(
        "*",
        "pmod(xxhash64(mid), shards) AS shard",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    return _score_tiles(
        left.withColumn("tile", tile),
        right.withColumn("tile", tile),
        n_tasks,
        rule,
        "cell",
    )


def top_matches_multi_probe(
    seekers: DataFrame, targets: DataFrame, rule: MatchRule
) -> DataFrame:
    """Compute :func:`top_matches_in_cells` for queries that each probe an array of distinct ``cells``.

    A shard holds many cells, and a query is replicated once per shard it probes rather than once per cell.
    It still gets one list per cell. Both tables are read several times, so they should be stored or materialized.
    """
    cores, (n_targets, row_bytes) = get_parallelism(
        seekers.sparkSession
    ), measure_vectors(targets)
    tile_rows = max(1, PROBED_BYTES // row_bytes)
    shards = max(math.isqrt(cores), math.ceil(n_targets / tile_rows))
    cell_splits = targets.groupBy("cell").agg(
        expr(f"ceil(count(*) / {CELL_SHARE * tile_rows}D) AS pieces")
    )
    skewed_cells = create_map(
        *(
            lit(value)
            for row in cell_splits.filter("pieces > 1").collect()
            for value in row
        )
    )

    def split_count(cell: Column) -> Column:
        return least(
            coalesce(skewed_cells.cast("map<int, int>")[cell], lit(1)), lit(shards)
        )

    salted_cells = flatten(
        transform("cells", lambda cell: sequence(cell, cell + split_count(cell) - 1))
    )
    probed_shards = array_distinct(
        transform(salted_cells, lambda salted_cell: pmod(salted_cell, lit(shards)))
    )
    left = _prepare_query_rows(seekers, rule, "cells").withColumn(
        "shard", explode(probed_shards)
    )
    target_shard = pmod(
        col("cell") + pmod(F.hash("mid"), split_count(col("cell"))), lit(shards)
    )
    right = _prepare_target_rows(targets, rule, "cell").withColumn(
        "shard", target_shard
    )

    queries_per_shard = dict(left.groupBy("shard").count().collect())
    blocks_per_shard = [
        math.ceil(max(cores // shards, queries_per_shard.get(shard, 1) / tile_rows))
        for shard in range(shards)
    ]
    tile_offsets = [0, *accumulate(blocks_per_shard)]
    start, stop = (get(lit(tile_offsets), col("shard") + step) for step in (0, 1))
    left = left.withColumn("tile", start + pmod(F.hash("owner"), stop - start))
    right = right.withColumn("tile", explode(sequence(start, stop - 1)))
    lists = map_tiles(
        [left, right],
        tile_offsets[-1],
        partial(match_cells, rule=rule),
        _list_schema(left),
    )
    return lists.select("owner.*", "recs", "n_matches")


def merge_lists(
    lists: DataFrame, keys: list[str], limit: int | None, n_lists: int
) -> DataFrame:
    """Merge up to ``n_lists`` ranked lists per query, each with at most ``limit`` entries.

    A tree aggregation truncates at each level, so a row never holds many more than ``MERGE_FAN_IN`` lists. Without
    a limit nothing can be truncated, so the lists are merged in a single step.
    """
    while limit is not None and n_lists > MERGE_FAN_IN:
        n_lists = math.ceil(n_lists / MERGE_FAN_IN)
        salted = lists.withColumn(
            "branch", expr(f"pmod(xxhash64(recs[0].mid, {n_lists}), {n_lists})")
        )
        lists = _merge_list_group(salted, [*keys, "branch"], limit)
    return _merge_list_group(lists, keys, limit)


def filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the rows whose ``features`` vector is nonzero."""
    return vectors.filter("array_max(features) != 0 OR array_min(features) != 0")


def measure_vectors(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the estimated row size in bytes for the longest vector."""
    n_vectors, rank = vectors.selectExpr("count(*)", "max(size(features))").first()
    return n_vectors, NARROW_ROW_BYTES + 8 * (rank or 0)


def _plan_grid(
    spark: SparkSession,
    n_seekers: int,
    targets: Shipment,
    rule: MatchRule,
    tile_rows: int | None,
) -> tuple[int, int]:
    """Choose the number of query blocks and target shards."""
    max_rows = tile_rows or TILE_ROWS
    auto_size = tile_rows is None and rule.limit is not None
    shard_scale = (
        min(max(TILE_RANK / max(targets.rank, 1), 1), MAX_WIDENING) if auto_size else 1
    )
    shards = max(1, math.ceil(targets.n_vectors / (max_rows * shard_scale)))
    # The targets are replicated to every block. With short lists, only a large enough block amortizes that cost.
    break_even_rows = (
        0 if rule.limit is None else targets.n_vectors // TARGETS_PER_QUERY
    )
    blocks = compute_block_count(
        spark, n_seekers, max(SMALLEST_BLOCK, break_even_rows), max_rows
    )
    if auto_size:
        # Tiles have equal run times, so a few more blocks may leave fewer cores idle in the last round of tasks.
        cores = get_parallelism(spark)
        blocks = min(
            math.ceil(blocks * shards / cores) * cores // shards, 2 * blocks - 1
        )
    return blocks, shards


def _symmetric_match_lists(
    seekers: DataFrame, targets: DataFrame, blocks: int, shards: int, rule: MatchRule
) -> DataFrame:
    """Build complete lists from one triangle of the grid, scoring each pair of movie groups once for both sides.

    There are enough groups to keep all cores busy. Two groups are smaller than a block and a shard, which leaves
    each task enough memory for the mirrored matches.
    """
    n_groups = max(
        2 * blocks * shards // (blocks + shards) + 1,
        math.isqrt(2 * get_parallelism(seekers.sparkSession)),
    )
    # A query with a null id is never a target and gets no mirrored matches, so it must be scored against every group.
    low_group = when(col("owner.mid").isNull(), 0).otherwise(
        _shard_id(col("owner.mid"), n_groups)
    )
    left = seekers.withColumn("low", low_group).withColumn(
        "high", expr(f"explode(sequence(low, {n_groups - 1}))")
    )
    right = targets.filter("mid IS NOT NULL").withColumn(
        "high", _shard_id(col("mid"), n_groups)
    )
    right = right.withColumn("low", expr("explode(sequence(0, high))"))
    tile_cols = {
        "tile": expr("int(high * (high + 1) DIV 2 + low)"),
        "mirrored": expr("low < high"),
    }
    left = left.withColumns(tile_cols)
    right = right.withColumns(tile_cols)
    n_tiles = n_groups * (n_groups + 1) // 2
    return merge_lists(
        _score_tiles(left, right, n_tiles, rule, "mirrored", kernel=match_mutually),
        ["mid"],
        None,
        n_groups,
    )


def _list_schema(seekers: DataFrame) -> StructType:
    return StructType(
        [
            seekers.schema["owner"],
            *StructType.fromDDL(f"recs {RECS_SCHEMA}, n_matches bigint"),
        ]
    )


def _merge_list_group(
    lists: DataFrame, keys: list[str], limit: int | None
) -> DataFrame:
    merged = lists.groupBy(keys).agg(
        expr("flatten(collect_list(recs)) AS recs"),
        expr("sum(n_matches) AS n_matches"),
        expr("count(*) AS n"),
    )
    ranked = merged.withColumn(
        "recs", when(col("n") > 1, sort_by_score("recs")).otherwise(col("recs"))
    ).drop("n")
    return (
        ranked
        if limit is None
        else ranked.withColumn("recs", take_first_n("recs", limit))
    )


def _prepare_query_rows(seekers: DataFrame, rule: MatchRule, *keys: str) -> DataFrame:
    owner_cols = ", ".join(
        name for name in seekers.columns if name not in ("features", "banned", *keys)
    )
    banned_expr = (
        "banned"
        if "banned" in seekers.columns
        else "CAST(array() AS array<bigint>) AS banned"
    )
    valid_queries = filter_nonzero_vectors(seekers) if rule.cosine else seekers
    return valid_queries.selectExpr(
        f"struct({owner_cols}) AS owner",
        "CAST(features AS array<double>)",
        banned_expr,
        *keys,
    )


def _prepare_target_rows(targets: DataFrame, rule: MatchRule, *keys: str) -> DataFrame:
    weight_expr = "weight" if "weight" in targets.columns else "0L AS weight"
    valid_targets = filter_nonzero_vectors(targets) if rule.cosine else targets
    return valid_targets.selectExpr(
        "mid", "CAST(features AS array<double>)", weight_expr, *keys
    )


def _shard_id(mid: Column, shards: int) -> Column:
    return pmod(xxhash64(mid.cast("bigint")), lit(shards)).cast("int")


def _replicate_with_exclusions(
    seekers: DataFrame, excluded: DataFrame, shards: int
) -> DataFrame:
    """Replicate each query to every ``shard``, with that shard's excluded movies in ``banned``.

    The join has one row per query and band of shards, so even a heavy rater's row holds at most one band's ids.
    """
    shard = _shard_id(col("mid"), shards)
    bands = seekers.withColumn(
        "shard", expr(f"explode(sequence(0, {shards - 1}, {SHARDS_PER_BAND}))")
    )
    joined = _with_exclusions(
        bands, excluded.withColumn("shard", shard - shard % SHARDS_PER_BAND)
    )
    if shards == 1:
        return joined
    replicated = joined.withColumn(
        "shard",
        expr(
            f"explode(sequence(shard, least(shard + {SHARDS_PER_BAND}, {shards}) - 1))"
        ),
    )
    return replicated.withColumn(
        "banned", F.filter("banned", lambda mid: _shard_id(mid, shards) == col("shard"))
    )


def _with_exclusions(seekers: DataFrame, excluded: DataFrame) -> DataFrame:
    """Append the excluded movies to ``banned``, joining on the query key and ``shard``."""
    join_keys = [name for name in excluded.columns if name not in ("mid", "shard")]
    shard_exclusions = excluded.groupBy(*join_keys, "shard").agg(
        expr("collect_set(mid) AS excluded")
    )
    joined = seekers.select("*", *(f"owner.{key}" for key in join_keys)).join(
        shard_exclusions, [*join_keys, "shard"], "left"
    )
    return joined.selectExpr(
        "owner",
        "features",
        "coalesce(concat(banned, excluded), banned) AS banned",
        "shard",
    )


def _score_tiles(
    left: DataFrame,
    right: DataFrame,
    n_tasks: int,
    rule: MatchRule,
    *keys: str,
    kernel: Callable = match_vectors,
) -> DataFrame:
    if rule.limit is not None and rule.limit < 1:
        raise ValueError("a list needs room for at least one entry")
    placeholder_owner = struct(
        *map(_placeholder_column, left.schema["owner"].dataType)
    ).alias("owner")
    combined = left.select("tile", *keys, "owner", "features", "banned").unionByName(
        right.select(
            "tile",
            *keys,
            placeholder_owner,
            "features",
            _placeholder_column(left.schema["banned"]),
            "mid",
            "weight",
        ),
        allowMissingColumns=True,
    )
    lists = apply_per_tile(
        combined, n_tasks, partial(kernel, rule=rule), _list_schema(combined), *keys
    )
    return lists.select("owner.*", "recs", "n_matches")


def _placeholder_column(column: StructField) -> Column:
    """Return a typed null, or an empty array, since Spark writes runs of null arrays to Arrow in quadratic time."""
    value = "array()" if isinstance(column.dataType, ArrayType) else "NULL"
    return expr(f"CAST({value} AS {column.dataType.simpleString()}) AS {column.name}")
