"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aforo.session import run_concurrently
from aforo.sinks.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: set[str] = set()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_writers: Counter[SparkSession] = Counter()
_writers_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aforo-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/aforo/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation in plans that scan it in full several times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, this allows column pruning and gives the optimizer accurate size stats.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    _written.add(path)
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the metrics observed during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``.

    Call only when they will not be read again. Any other DataFrame is ignored.
    """
    for df in dfs:
        if (path := _materialized_paths.pop(df, None)) in _written:
            _written.remove(path)
            Location(df.sparkSession, path).remove()


def discard_materialized(spark: SparkSession) -> None:
    """Delete all tables materialized by this process. Call only when no result depends on them."""
    while _written:
        Location(spark, _written.pop()).remove()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on query completion, unless explicitly configured.

    Shuffle files would otherwise remain until garbage collection, even though they are no longer
    needed once the result is materialized.
    """
    with _writers_lock:
        owns_setting = (
            spark in _writers or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _writers_lock:
            if owns_setting:
                _writers[spark] -= 1
                if not _writers[spark]:
                    del _writers[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
