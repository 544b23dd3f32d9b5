"""Session setup, shared scratch space, and helpers to safely truncate lineage and collect small tables."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from threading import RLock
from typing import TypeVar
from urllib.parse import urlparse
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from trustgauge.filesystem import WorkFolder

Result = TypeVar("Result")

# Default configuration for `build_session`. None of these settings affect query results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Payloads compress about 10x and are expensive to parse, so use smaller input partitions than the default.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_scratch_roots: dict[tuple[str, str], str] = {}
_listing_lock = RLock()


def build_session(
    app_name: str = "trustgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. The library itself works with any session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then the machine's temporary folder serves.
    """
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory that is cleaned up when the application exits."""
    shared_dir = get_shared_dir(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _scratch_roots:
        root = WorkFolder(spark, f"{shared_dir}/trustgauge-{uuid4().hex}")
        root.remove_at_exit()
        _scratch_roots[key] = root.location
    return f"{_scratch_roots[key]}/{purpose}-{uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result can be reused without recomputation.

    Unlike a cache, the checkpoint survives executor loss.
    """
    spark = rows.sparkSession
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if (
        checkpoint_dir is None
        or urlparse(get_shared_dir(spark)).path not in checkpoint_dir
    ):
        spark.sparkContext.setCheckpointDir(scratch_location(spark, "checkpoints"))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to a temporary Parquet table and reading it back.

    The write costs more than `checkpoint`, but enables column pruning and gives the planner accurate size
    statistics. Iterative jobs need this, because a checkpoint inherits size estimates that multiply with every join.
    """
    location = scratch_location(rows.sparkSession, "step")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Run `materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run `materialize` and also return aggregate metrics observed during the same write."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Intended for streaming jobs, which must not accumulate scratch files."""
    # Spark can't self-join a cached DataFrame with a known sort order. This coalesce hides the ordering
    # without merging any partitions.
    cached_df = rows.coalesce(2**31 - 1).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise ValueError rather than truncate if it exceeds `limit` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected_rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution can't size.

    Use the session setting if present, otherwise the default parallelism in local mode or 200 on a cluster.
    """
    context = spark.sparkContext
    default = context.defaultParallelism if context.master.startswith("local") else 200
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(default)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to two tasks per core, unless the session sets its own parallelism.

    By default Spark launches one task per directory, and the task overhead far exceeds the cost of the listing.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    # Session config is shared across threads, so hold the lock until this setting is restored.
    with _listing_lock:
        parallelism = spark.conf.get(
            key, str(2 * spark.sparkContext.defaultParallelism)
        )
        with session_settings(spark, {key: parallelism}):
            yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
