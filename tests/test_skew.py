"""Tests for data skew handling: hot keys are split across tasks without changing results."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from reelrank import session
from reelrank.operators import history, skew
from tests.support import assert_same_rows, make_df, get_physical_plan, settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
SMALL_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Disable broadcasts and other small-table optimizations in both the library and Spark."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(session, "BYTES_PER_CORE", 0)
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a job writes or checkpoints."""
    captured_plans = []

    def patch_method(cls: type, method_name: str) -> None:
        original = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_plan)

    patch_method(DataFrameWriter, "save")
    patch_method(DataFrameWriter, "parquet")
    patch_method(type(spark.range(0)), "checkpoint")
    return captured_plans


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_to_aggregate_splits_hot_key_across_tasks(spark, how):
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "md5(string(id)) AS load"
    )
    with settings(spark, NO_BROADCAST_SETTINGS | SMALL_PARTITION_SETTINGS):
        joined_df = skew.lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", how
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*").alias("n"), F.max("load"))
            .collect()
        )
    assert sum(row.n for row in partition_stats) == 60_000
    assert max(row.n for row in partition_stats) < 6_000


@pytest.mark.parametrize(
    "join, expected", [(skew.matching, 40_000), (skew.not_matching, 20_000)]
)
def test_semi_and_anti_joins_salt_heavily_duplicated_rows(
    spark, large_tables, join, expected
):
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"},
    ):
        filtered_df = join(skewed_df, spark.range(30_000).selectExpr("int(id) AS key"))
        partition_sizes = [
            row["count"]
            for row in filtered_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == expected
    assert max(partition_sizes) < 6_000


def test_broadcasts_only_when_row_count_is_small(spark):
    df = spark.range(10)
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert "Broadcast" in get_physical_plan(
            df.join(skew.broadcast_if_small(df, 10), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(skew.broadcast_if_small(df, 10**7), "id")
        )


def test_repeat_rows_splits_large_counts_across_tasks(spark):
    counts_df = make_df(
        spark,
        [("hot", 95), ("one", 1), ("none", 0), ("edge", 10)],
        "name string, copies bigint",
    )
    repeated_rows = (
        skew.repeat_rows(counts_df, chunk=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (name, index + 1)
        for name, copies in counts_df.collect()
        for index in range(copies)
    ]
    assert_same_rows([row[:2] for row in repeated_rows], expected)
    assert len({row.task for row in repeated_rows if row.name == "hot"}) > 2


@pytest.fixture(scope="module")
def visits() -> list[tuple]:
    """Return ``(seq, key, value)`` rows with two hot keys, one of which has a long gap in its events."""
    rng = random.Random(3)
    keys = (
        rng.choice([1, 1, 1 if 100 < index < 300 else 2, rng.randrange(3, 40)])
        for index in range(400)
    )
    return [
        (7 * index - 500, key, rng.choice([None, None, index]))
        for index, key in enumerate(keys)
    ]


@pytest.mark.parametrize("slice_rows", [3, 25, 10_000])
def test_recent_items_are_independent_of_slice_size(spark, visits, slice_rows):
    visits_df = make_df(spark, visits, "seq bigint, key bigint, value bigint")
    expected = [
        (
            seq,
            key,
            value,
            [
                other_seq
                for other_seq, other_key, _ in reversed(visits)
                if other_key == key and other_seq <= seq
            ][:5],
        )
        for seq, key, value in visits
    ]
    assert_same_rows(
        history.with_recent_items(visits_df, "key", "seq", 5, slice_rows), expected
    )


@pytest.mark.parametrize("slice_rows", [3, 25, 10_000])
def test_previous_value_is_independent_of_slice_size(spark, visits, slice_rows):
    last_value_by_key, expected = {}, []
    for seq, key, value in visits:
        expected.append((seq, key, value, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    visits_df = make_df(spark, visits, "seq bigint, key bigint, value bigint")
    assert_same_rows(
        history.with_previous_value(visits_df, "key", "value", slice_rows), expected
    )
