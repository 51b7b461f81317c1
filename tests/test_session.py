"""Tests for the storage location of intermediate results and the Spark settings the library changes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reelrank import session


@pytest.mark.parametrize("keep", [session.materialize, session.stage])
def test_materialized_rows_are_written_to_shared_dir_and_survive_source_changes(
    spark, tmp_path, keep
):
    source_path = tmp_path / "numbers.json"
    source_path.write_text('{"id": 1}\n')
    shared_dir = Path(spark.conf.get(session.CHECKPOINT_SETTING))
    existing_paths = {*shared_dir.glob("*/*")}
    materialized_df = keep(spark.read.schema("id bigint").json(str(source_path)))
    source_path.write_text('{"id": 2}\n')
    assert [row.id for row in materialized_df.collect()] == [1]
    assert {*shared_dir.glob("*/*")} - existing_paths


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_configure_does_not_override_user_settings():
    conf = {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session.configure(
        SimpleNamespace(conf=SimpleNamespace(get=conf.get, set=conf.__setitem__))
    )
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "false"
    assert "spark.sql.adaptive.autoBroadcastJoinThreshold" not in conf


def test_block_count_targets_parallelism_within_block_size_limits(spark):
    block_counts = [
        session.compute_block_count(spark, n_rows, 10, 100)
        for n_rows in (0, 25, 200, 10_001)
    ]
    assert block_counts == [1, 2, session.get_parallelism(spark), 101]
