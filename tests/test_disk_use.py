"""Tests for disk usage: shuffle file cleanup and compact table storage."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelrank import session, tables
from reelrank.operators import terms
from reelrank.plans.publishing import publish_content_lists
from reelrank.sources.store import Store
from tests.support import assert_same_rows, make_df, settings

COUNTS = [(mid, 20) for mid in range(5)]


def counts(spark):
    return (
        spark.range(100)
        .selectExpr("id % 5 AS mid")
        .groupBy("mid")
        .count()
        .toDF("mid", "n")
    )


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path for local_dir in local_dirs for path in Path(local_dir).glob("*/shuffle_*")
    }


def remaining_shuffle_files(spark, files_before: set[Path]) -> set[Path]:
    """Return new shuffle files that remain after waiting up to 10 seconds, since Spark deletes them asynchronously."""
    deadline = time.monotonic() + 10
    while (
        remaining := list_shuffle_files(spark) - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def input_size_bytes(df) -> int:
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


@pytest.mark.parametrize("keep", [session.materialize, session.stage])
def test_materialize_and_stage_clean_up_shuffle_files(spark, keep):
    df = counts(spark)
    files_before = list_shuffle_files(spark)
    persisted_df = keep(df)
    assert not remaining_shuffle_files(spark, files_before)
    assert spark.conf.get(session.SHUFFLE_CLEANUP_SETTING, None) is None
    assert_same_rows(persisted_df, COUNTS)
    assert_same_rows(df, COUNTS)


def test_session_config_can_disable_shuffle_cleanup(spark):
    files_before = list_shuffle_files(spark)
    with settings(spark, {session.SHUFFLE_CLEANUP_SETTING: "false"}):
        session.stage(counts(spark))
        assert spark.conf.get(session.SHUFFLE_CLEANUP_SETTING, None) == "false"
    assert list_shuffle_files(spark) - files_before


def test_pooled_term_counts_are_under_half_the_baseline_size(spark):
    word_ids = np.random.default_rng(1).integers(0, 100, (500, 100))
    rows = [
        (mid, "all", " ".join(f"word{word_id}" for word_id in doc_word_ids))
        for mid, doc_word_ids in enumerate(word_ids)
    ]
    texts_df = make_df(spark, rows, "mid bigint, field string, text string")
    baseline_df = session.stage(
        terms.explode_terms(texts_df).groupBy("term", "mid", "field").count()
    )
    compact_df = terms.pooled_term_counts(texts_df)
    assert_same_rows(compact_df, baseline_df)
    assert input_size_bytes(compact_df) < input_size_bytes(baseline_df) / 2


def test_commit_cleans_up_shuffle_files(spark, tmp_path):
    files_before = list_shuffle_files(spark)
    stored_df = Store(spark, str(tmp_path)).replace(tables.RATING_COUNTS, counts(spark))
    assert not remaining_shuffle_files(spark, files_before)
    assert_same_rows(stored_df, COUNTS)


@pytest.mark.parametrize(
    "options, codec", [({}, "ZSTD"), ({"compression": "gzip"}, "GZIP")]
)
def test_store_uses_zstd_compression_unless_overridden(spark, tmp_path, options, codec):
    stored_df = Store(spark, str(tmp_path), options=options).replace(
        tables.RATING_COUNTS, counts(spark).coalesce(1)
    )
    [path] = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == codec
    assert_same_rows(stored_df, COUNTS)


def test_full_content_lists_compress_well_for_movies_with_same_genres(spark, tmp_path):
    mids = np.random.default_rng(2).choice(10**6, 1_500, replace=False).tolist()
    movies = [
        (mid, *[None] * 6, "Drama" if index else "War", None, None)
        for index, mid in enumerate(mids)
    ]
    store = Store(spark, str(tmp_path))
    store.replace(tables.MOVIES, make_df(spark, movies, tables.MOVIES.schema))
    publish_content_lists(store)

    lists_df = store.read(tables.CONTENT_LISTS)
    n_pairs = 1_499 * 1_498
    assert lists_df.selectExpr("sum(size(recs))").first()[0] == n_pairs
    assert input_size_bytes(lists_df) < n_pairs / 10
    footers = [pq.read_metadata(urlparse(uri).path) for uri in lists_df.inputFiles()]
    assert (
        max(
            footer.row_group(group).num_rows
            for footer in footers
            for group in range(footer.num_row_groups)
        )
        <= 128
    )
