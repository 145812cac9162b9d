"""Parquet tables whose writes can be retried after a failure without losing or duplicating rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aforo.operators.dedup import last_per_key
from aforo.sinks.files import Location

BATCH = "lote"


class BatchTable:
    """A table written in numbered batches, each in its own ``lote=<n>`` partition.

    Rewriting a batch overwrites only that partition, so write cost depends on batch size rather
    than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = list(partition_by)
        Location(spark, path).make_folder()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self._partition_by:
            rows = rows.hint("rebalance", *self._partition_by)
        writer = rows.write.partitionBy(self._partition_by)
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id), "overwrite"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before`` to skip one in progress."""
        df = self._spark.read.schema(f"{self._schema}, {BATCH} int").parquet(self._path)
        return df if before is None else df.filter(F.col(BATCH) < before)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, treating batches as upserts."""
        return last_per_key(self.read(), keys, BATCH).drop(BATCH)

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{BATCH}={batch_id}"


class SnapshotTable:
    """A versioned table whose next snapshot is computed from the current one.

    Snapshots alternate between two directories and are committed by writing a version file, so an
    interrupted write leaves the current snapshot intact and active.
    """

    _SLOTS = ("a", "b")

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def version(self) -> int:
        """Return the current version, or -1 before the first write."""
        return self._current()[0]

    def read(self) -> DataFrame:
        version, slot = self._current()
        if version < 0:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(f"{self._path}/{slot}")

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit ``rows`` as a new snapshot. No-op if ``version`` is the current one or older."""
        current_version, active_slot = self._current()
        version = current_version + 1 if version is None else version
        if version > current_version:
            inactive_slot = next(slot for slot in self._SLOTS if slot != active_slot)
            rows.write.parquet(f"{self._path}/{inactive_slot}", "overwrite")
            self._version_file(inactive_slot).write_text(str(version))

    def _current(self) -> tuple[int, str]:
        return max(
            (int(self._version_file(slot).read_text() or -1), slot)
            for slot in self._SLOTS
        )

    def _version_file(self, slot: str) -> Location:
        return Location(self._spark, f"{self._path}/{slot}/_VERSION")
