"""Tests for unseen candidate generation: correctness against a linear scan of each list, and shuffle volume."""

import random

import pytest

from reelrank import tables
from reelrank.operators import realtime
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    record_tile_input_sizes,
)

SIMILARITY_LISTS = {
    mid: [
        (other_mid, 1 - other_mid / 200)
        for other_mid in range(10 * mid)
        if other_mid != mid
    ]
    for mid in range(6)
}
EVENTS = [
    (seq, seq % 7 // 5, random.Random(seq).randrange(8), 1.0 + seq % 5, 0)
    for seq in range(200)
]
RATINGS = [(0, mid, 3.0, 0) for mid in range(8, 45)]


@pytest.fixture(scope="module")
def inputs(spark):
    lists_df = realtime.prepare_scoring_lists(
        make_df(spark, SIMILARITY_LISTS.items(), tables.MOVIE_NEIGHBOURS.schema)
    )
    return (
        make_df(spark, EVENTS, tables.RATING_EVENTS.schema),
        make_df(spark, RATINGS, tables.RATING_SCHEMA),
        lists_df,
    )


@pytest.mark.parametrize("tile_events, most_tiles", [(10_000, 2), (200, 4)])
def test_similarity_list_is_shuffled_once_per_tile_not_per_event(
    inputs, monkeypatch, tile_events, most_tiles
):
    expected = []
    for seq, uid, mid, *_ in EVENTS:
        seen = {row[1] for row in RATINGS if row[0] == uid} | {
            row[2] for row in EVENTS[: seq + 1] if row[1] == uid
        }
        unseen = [
            entry for entry in SIMILARITY_LISTS.get(mid, []) if entry[0] not in seen
        ]
        expected += [
            (seq, rank, uid, *entry) for rank, entry in enumerate(unseen[:4], 1)
        ]

    monkeypatch.setattr(realtime, "TILE_EVENTS", tile_events)
    (events_df, ratings_df, lists_df), input_sizes = inputs, record_tile_input_sizes(
        monkeypatch, realtime
    )
    assert_same_rows(
        realtime.find_unseen_candidates(
            events_df, lists_df, realtime.get_first_seen_seq(ratings_df, events_df), 4
        ),
        expected,
    )
    [(n_events, n_lists, _)] = input_sizes
    assert n_events == len(EVENTS) and n_lists <= most_tiles * len(SIMILARITY_LISTS)


def test_ranking_partitions_scale_with_event_count_without_changing_result(
    inputs, monkeypatch
):
    expected = collect_rows(realtime.replay_events(*inputs))
    monkeypatch.setattr(realtime, "RANKED_EVENTS", 20)
    replayed_df = realtime.replay_events(*inputs)
    assert expected and ", 10), REPARTITION_BY_NUM" in get_physical_plan(replayed_df)
    assert_same_rows(replayed_df, expected)


def test_ranking_shuffles_one_row_per_scored_candidate(inputs, monkeypatch):
    expected = collect_rows(realtime.replay_events(*inputs))
    shuffled_counts = []
    original = realtime._by_event
    monkeypatch.setattr(realtime, "fits_broadcast", lambda *_: False)
    monkeypatch.setattr(
        realtime,
        "_by_event",
        lambda df, n: shuffled_counts.append(df.count()) or original(df, n),
    )
    assert_same_rows(realtime.replay_events(*inputs), expected)
    assert shuffled_counts == [len(expected)] and sum(
        n_matches for _, _, _, n_matches, *_ in expected
    ) > len(expected)


@pytest.mark.parametrize("n_files, shuffled", [(1, True), (4, False)])
def test_prepare_scoring_lists_skips_shuffle_with_enough_input_files(
    spark, tmp_path, monkeypatch, n_files, shuffled
):
    neighbours_df = make_df(
        spark, SIMILARITY_LISTS.items(), tables.MOVIE_NEIGHBOURS.schema
    )
    neighbours_df.repartitionByRange(n_files, "mid").write.parquet(
        str(tmp_path / "lists")
    )
    plans, original = [], realtime.materialize
    monkeypatch.setattr(
        realtime,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original(df),
    )
    lists_df = realtime.prepare_scoring_lists(
        spark.read.parquet(str(tmp_path / "lists"))
    )
    assert_same_rows(
        lists_df.selectExpr("mid", "arrays_zip(mids, sims)"), SIMILARITY_LISTS.items()
    )
    assert ["Exchange" in plan for plan in plans] == [shuffled]
