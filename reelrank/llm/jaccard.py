"""Exact Jaccard self-join on word shingles, using parity sketches.

1. Documents with identical shingle sets are linked to the smallest id, which represents them in later steps.
2. Each set emits some blocks of its sketch as keys. Sets with too few shared keys cannot match and are pruned.
3. Documents that share a key are grouped under one of them, the leader. Keys with the same leader form a single
   group, so a cluster of near-duplicates is compared in a few groups rather than once per key.
4. Each group is searched in tiles of bounded size, filtering by Hamming distance and verifying by exact
   intersection. A tile emits one link per member rather than every matching pair.
5. The links are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reelrank.llm.components import connected_components
from reelrank.llm.frames import (
    blocks,
    map_blocks,
    repartition_texts,
    semi_join_ids,
    anti_join_ids,
)
from reelrank.llm.sketches import NUM_BANDS, ShingleSets, SimilarityCriteria
from reelrank.llm.text import concat_ranges
from reelrank.operators.skew import broadcast_if_small, lookup_join
from reelrank.session import get_shuffle_partitions, stage

TILE_SHINGLES = 400_000
MEMBER_OVERHEAD_SHINGLES = 200
MAX_BUFFERED_KEYS = 1_000_000


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityCriteria = SimilarityCriteria(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row: its shingle set size and its component's smallest id.

    Text is split on ASCII whitespace, and only A-Z are lower-cased. Null or blank text has an empty shingle set
    and matches nothing. Rows with the same id share a component. Rows with a null id are excluded from matching
    and get a null component. ``tile_shingles`` bounds per-task memory and does not affect the result.
    """

    def compute_digests(block: pa.RecordBatch) -> list:
        shingle_sets = ShingleSets(block["text"], similarity.words)
        return [block["doc_id"], shingle_sets.sizes, *shingle_sets.digests()]

    texts = repartition_texts(docs)
    digests = stage(
        map_blocks(
            texts,
            compute_digests,
            "doc_id long, n_shingles long, digest long, check long",
        )
    )
    valid_digests = digests.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_digests.groupBy("digest", "check").agg(
        F.min("doc_id").alias("root")
    )
    exact_links = stage(
        lookup_join(valid_digests, representatives, ["digest", "check"]).select(
            "doc_id", "root"
        )
    )
    exact_duplicates = (
        exact_links.groupBy("doc_id")
        .agg(F.max("root").alias("root"))
        .filter("root < doc_id")
    )

    deduplicated = anti_join_ids(texts.filter("doc_id IS NOT NULL"), exact_duplicates)
    members = stage(
        _assign_candidate_groups(_find_candidates(deduplicated, similarity), similarity)
    )
    links = exact_links.union(
        _find_links_within_groups(members, texts, similarity, tile_shingles)
    )
    roots = connected_components(links).withColumnRenamed("node", "doc_id")
    return digests.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each component and rows with a null id."""
    return anti_join_ids(
        docs, jaccard_components(docs, similarity).filter("doc_id != component_id")
    )


def _find_candidates(texts: DataFrame, similarity: SimilarityCriteria) -> DataFrame:
    """Return ``doc_id, band, keys``: each document's shared keys, for bands with enough of them to allow a match."""

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in blocks(batches):
            row_idx, keys = ShingleSets(block["text"], similarity.words).block_keys(
                similarity
            )
            buffer.append((keys, block["doc_id"].to_numpy()[row_idx]))
            if sum(len(keys) for keys, _ in buffer) >= MAX_BUFFERED_KEYS:
                yield _salt_hot_keys(*map(np.concatenate, zip(*buffer)))
                buffer = []
        if buffer:
            yield _salt_hot_keys(*map(np.concatenate, zip(*buffer)))

    return stage(
        texts.mapInArrow(emit_postings, "key long, salt long, doc_id long")
        .withColumn("holders", count("*").over(Window.partitionBy("key", "salt")))
        .filter("holders > 1")
        .groupBy("doc_id", pmod("key", lit(NUM_BANDS)).cast("int").alias("band"))
        .agg(collect_set("key").alias("keys"))
        .filter(size("keys") > _spare_keys(similarity))
    )


def _salt_hot_keys(keys: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    """Salt hot keys to reduce skew while still detecting them as shared.

    Two postings per key stay unsalted, which is enough for postings from other tasks to count as shared. If at
    least two more remain, they get a common salt, so their own count is also above one.
    """
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    _, starts, counts = np.unique(keys, return_index=True, return_counts=True)
    starts = starts[counts >= 4] + 2
    n_salted = counts[counts >= 4] - 2
    salts = np.zeros(len(keys), np.int64)
    salts[concat_ranges(starts, n_salted)] = np.repeat(doc_ids[starts], n_salted)
    return pa.record_batch({"key": keys, "salt": salts, "doc_id": doc_ids})


def _spare_keys(similarity: SimilarityCriteria) -> Column:
    return lit([similarity.spare_keys(band) for band in range(NUM_BANDS)])[col("band")]


def _assign_candidate_groups(
    candidates: DataFrame, similarity: SimilarityCriteria
) -> DataFrame:
    """Return ``leader, doc_id, weight`` such that matching documents share a leader or one is the other's leader.

    A key's leader is its document with the most shared keys, which is likely the original of a duplicate cluster.
    Each document drops its most frequent keys, up to its spare-key count (prefix filtering), so that a common
    passage does not pull it into a large group.
    """
    postings = candidates.select(
        "doc_id", "band", size("keys").alias("n_shared"), explode("keys").alias("key")
    )
    key_stats = postings.groupBy("key").agg(
        count("*").alias("holders"),
        min_by("doc_id", struct(-col("n_shared"), "doc_id")).alias("leader"),
    )
    prefix_keys = F.slice(
        "keys", 1, (size("keys") - _spare_keys(similarity)).cast("int")
    )
    return (
        lookup_join(postings, key_stats, "key")
        .groupBy("doc_id", "band")
        .agg(sort_array(collect_list(struct("holders", "key", "leader"))).alias("keys"))
        .select(
            explode(array_distinct(prefix_keys["leader"])).alias("leader"),
            "doc_id",
            "band",
        )
        .filter("leader != doc_id")
        .groupBy("leader", "doc_id")
        .agg(
            expr(f"shiftleft(1L, max(band)) + {MEMBER_OVERHEAD_SHINGLES}").alias(
                "weight"
            )
        )
    )


def _find_links_within_groups(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityCriteria,
    tile_shingles: int,
) -> DataFrame:
    """Return ``doc_id, root`` links that connect every matching pair within each group.

    Large groups are split into slices, with the leader replicated to each. Members connected to the leader within
    their slice are transitively connected to each other, so only the remaining members probe the other slices.
    """
    sliced_members = _split_large_groups(members, tile_shingles, "slice", "n_slices")
    leaders = sliced_members.withColumns(
        {"doc_id": col("leader"), "weight": lit(0)}
    ).distinct()
    candidate_ids = members.select(explode(array("leader", "doc_id")).alias("doc_id"))
    slice_docs = stage(
        lookup_join(
            sliced_members.union(leaders),
            semi_join_ids(texts, candidate_ids).distinct(),
            "doc_id",
        )
    )
    slice_links = stage(
        _find_tile_components(
            slice_docs.withColumns({"party": lit(0), "probe": lit(True)}), similarity
        )
    )

    unconnected = slice_links.filter("NOT reaches_leader AND n_slices > 1").select(
        "leader", "doc_id"
    )
    if unconnected.isEmpty():
        return slice_links.select("doc_id", "root")
    probe_side = _split_large_groups(
        slice_docs.join(unconnected, unconnected.columns, "left_semi"),
        tile_shingles,
        "party",
        "n_parties",
    )
    build_side = lookup_join(
        slice_docs, probe_side.select("leader", "n_parties").distinct(), "leader"
    )
    cross_slice_tiles = (
        probe_side.withColumn("slice", expr("explode(sequence(0, n_slices - 1))"))
        .withColumn("probe", lit(True))
        .unionByName(
            build_side.selectExpr(
                "*", "explode(sequence(0, n_parties - 1)) AS party", "false AS probe"
            )
        )
    )
    return slice_links.union(
        _find_tile_components(cross_slice_tiles, similarity)
    ).select("doc_id", "root")


def _split_large_groups(
    members: DataFrame, tile_shingles: int, bucket_col: str, n_buckets_col: str
) -> DataFrame:
    """Hash each leader's members into buckets of about ``tile_shingles`` total weight. Most groups need only one."""
    n_buckets = least(ceil(F.sum("weight") / tile_shingles), count("*"))
    large_groups = stage(
        members.groupBy("leader")
        .agg(n_buckets.alias(n_buckets_col))
        .filter(col(n_buckets_col) > 1)
    )
    with_bucket_counts = lookup_join(
        members,
        broadcast_if_small(large_groups, large_groups.count()),
        "leader",
        "left",
    ).fillna({n_buckets_col: 1})
    return with_bucket_counts.withColumn(
        bucket_col, pmod(xxhash64("doc_id"), n_buckets_col)
    )


def _find_tile_components(
    tiles: DataFrame, similarity: SimilarityCriteria
) -> DataFrame:
    """For each row of a tile, find the smallest id reachable through matches that involve the tile's probe rows."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probe", "descending")])
        doc_ids = tile["doc_id"].to_numpy()
        leaders = tile["leader"].to_numpy()
        shingle_sets = ShingleSets(tile["text"].combine_chunks(), similarity.words)
        roots = shingle_sets.merge_linked(
            doc_ids, int(tile["probe"].to_numpy().sum()), similarity.percent
        )
        columns = [
            leaders,
            tile["n_slices"],
            doc_ids,
            roots,
            np.isin(roots, roots[doc_ids == leaders]),
        ]
        return pa.table(
            columns, names=["leader", "n_slices", "doc_id", "root", "reaches_leader"]
        )

    partition_cols = ["leader", "slice", "party"]
    return (
        tiles.select(*partition_cols, "n_slices", "doc_id", "probe", "text")
        .repartition(get_shuffle_partitions(tiles.sparkSession), *partition_cols)
        .groupBy(*partition_cols)
        .applyInArrow(
            search_tile,
            "leader long, n_slices long, doc_id long, root long, reaches_leader boolean",
        )
    )
