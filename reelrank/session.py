"""SparkSession configuration, shared scratch storage and partition sizing helpers."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.files import HadoopDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
IN_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Joins rely on adaptive query execution (AQE), which broadcasts a side when runtime statistics
# show it is small, and otherwise splits skewed partitions across several tasks.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Below this size per core, a table has too few row groups to give every core a task.
BYTES_PER_CORE = 16 * 2**20

# Acts as a reference count: a session appears once for each thread that is using shuffle cleanup.
_shuffle_cleanup_sessions: list[SparkSession] = []
_shuffle_cleanup_lock = threading.Lock()


def build_session(
    app_name: str = "reelrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, the one from ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default join and filter pushdown settings without overriding values the user has set."""
    defaults = {**ADAPTIVE_SETTINGS, IN_LIST_SETTING: "200"}
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        del defaults["spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside a new shared temporary directory that lasts until the application ends."""
    return (
        HadoopDirectory(spark, get_shared_dir(spark)).create_temporary("reelrank")
        + f"/{label}"
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query planned in this block when it ends, rather than on garbage collection.

    The setting is scoped to the block because re-executing a DataFrame would have to recompute those files.
    A value explicitly set by the user is never overridden.
    """
    with _shuffle_cleanup_lock:
        manages_setting = (
            spark in _shuffle_cleanup_sessions
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _shuffle_cleanup_sessions.append(spark)
    try:
        yield
    finally:
        if manages_setting:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_sessions.remove(spark)
                if spark not in _shuffle_cleanup_sessions:
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    with releasing_shuffles(rows.sparkSession):
        return rows.select("*").checkpoint()


class CheckpointManager:
    """Tracks checkpoints so they can be deleted after their last use, without waiting for garbage collection."""

    def __init__(self):
        self._made: list[tuple[HadoopDirectory, str]] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` with :func:`materialize`. The result is valid until the next :meth:`release`."""
        checkpointed_df = materialize(rows)
        parent, _, name = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
            .rpartition("/")
        )
        self._made.append((HadoopDirectory(rows.sparkSession, parent), name))
        return checkpointed_df

    def release(self) -> None:
        """Delete the checkpoints written by :meth:`add`. Their DataFrames can no longer be read."""
        while self._made:
            directory, name = self._made.pop()
            directory.remove(name)


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Like :func:`materialize`, but write a temporary Parquet table that lasts until the application ends.

    This suits large, narrow datasets that are read several times: scans are vectorised and pruned, and
    joins are planned from the actual size instead of an estimate. ``options`` are passed to the writer.
    """
    path = create_scratch_path(rows.sparkSession, "staged")
    with releasing_shuffles(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that must not be coalesced: the session setting, or one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or get_parallelism(spark)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is the file size for a scan but a large overestimate for a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is too small to keep every core busy."""
    return (
        estimate_size_bytes(rows) < get_parallelism(rows.sparkSession) * BYTES_PER_CORE
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores for expensive per-row work. Return a large one unchanged."""
    return (
        rows.repartition(get_parallelism(rows.sparkSession)) if is_small(rows) else rows
    )


def repartition_scan_if_small(rows: DataFrame) -> DataFrame:
    """Apply :func:`repartition_if_small` to a plain table scan.

    A scan with at least one file per two cores is not worth a shuffle and is returned unchanged.
    """
    return (
        rows
        if 2 * len(rows.inputFiles()) >= get_parallelism(rows.sparkSession)
        else repartition_if_small(rows)
    )


def compute_block_count(
    spark: SparkSession, n_rows: int, smallest: int, largest: int
) -> int:
    """Return the number of blocks to split ``n_rows`` into: one per core, subject to the block size limits."""
    return max(
        1, min(get_parallelism(spark), n_rows // smallest), math.ceil(n_rows / largest)
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Run an independent Spark action for each item in a thread pool, so that small jobs don't leave cores idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the given callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
