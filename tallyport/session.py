"""Spark session setup, broadcast and task size settings, and shared checkpoint storage."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tallyport.sources.folders import escape_glob, resolve_hadoop_path

BROADCAST_BYTES = "spark.tallyport.broadcastBytes"
ROWS_PER_TASK = "spark.tallyport.rowsPerTask"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report generates more classes than the default codegen cache holds, and a stream reuses them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Isolation gives each stream its own class loader, which forces all generated code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the full plan for its listeners after every AQE update, and the default mode is the slowest.
    "spark.sql.ui.explainMode": "simple",
    # Sketches and nested reports need far more compute per byte than Spark's default assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHARED_FOLDER_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for profiling. The library also works with any other session."""
    builder = SparkSession.builder.appName("tallyport").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus ``overrides``, leaving the original unchanged."""
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if defaults.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently to use otherwise idle cores, and return their results.

    Steps inherit the caller's job group. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit for a single group. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            folder = tempfile.mkdtemp(prefix="tallyport-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output path."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and collect small aggregate metrics during the write, avoiding a separate job."""
    metrics = struct(
        *(aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates))
    )
    observed_df = rows.observe(
        "figures", to_json(metrics, {"ignoreNullFields": "false"})
    )
    checkpointed_df = checkpoint(observed_df)
    # Read the metrics from the plan: an Observation would wait for an event that a busy listener bus may drop.
    metrics_json = (
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply("figures")
        .getString(0)
    )
    return checkpointed_df, list(json.loads(metrics_json).values())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique temporary path in the shared folder and delete it on exit."""
    path = new_work_folder(spark, label)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Yield a Parquet copy of ``rows``, read with ``reader`` or the original session, and delete it on exit."""
    with scratch_folder(rows.sparkSession, "staged") as path:
        rows.write.parquet(path)
        yield (reader or rows.sparkSession).read.schema(rows.schema).parquet(
            escape_glob(path)
        )
