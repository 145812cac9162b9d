"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batch writes.

No job sets a watermark. Records can arrive months after their cut-off date, and dropping late data
would make the stored tables diverge from the output of a batch run.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aforo.sinks.scratch import scratch_path

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``location``.

    On restart, Spark replays the unfinished micro-batch to ``store`` with the same id and rows.
    A new job at the same location therefore resumes without data loss or duplicates.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or scratch_path(spark, "stream"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, using its state store."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``prepare``'s output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all micro-batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like '1 minute', or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with _apply_default_settings(self.spark, _STATE_DEFAULTS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def with_running_totals(
    stream_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Union the input rows with running ``aggregates``, one row per updated key in update mode.

    The aggregates cover all micro-batches so far and come from the state store, so a batch gets
    its history without reading a stored table. Rows are partially aggregated before state updates.
    """
    totals_df = stream_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return stream_df.unionByName(totals_df, allowMissingColumns=True)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A query copies them at start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch for reuse within the context, and unpersist it on exit."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
