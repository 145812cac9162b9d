"""Utilities for applying vectorized functions to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aforo.llm.arrays import lengths_to_offsets, find_run_offsets, segment_sums
from aforo.shipping import ship_library

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors and apply ``function`` with ``mapInArrow``.

    Batches are capped at 8 MiB unless the session already sets a limit. With Spark's default, a
    few batches of long texts can exhaust the memory of a small executor.
    """
    spark = rows.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return rows.mapInArrow(partial(_run_and_release_memory, function), schema)


def _run_and_release_memory(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run ``function``, then free unused Arrow memory so reused workers don't stay at peak usage."""
    yield from function(batches)
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries so each slice's last column is about ``slice_bytes``."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(_bytes_per_row(batch.columns[-1]))[:-1]
        for start, end in pairwise(find_run_offsets(byte_offsets // slice_bytes)):
            yield batch.slice(start, end - start)


def _bytes_per_row(column: pa.Array) -> np.ndarray:
    """Return the byte size of each row in a column of strings, numeric lists or string lists."""
    if not pa.types.is_nested(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy()
    lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_primitive(column.type.value_type):
        return lengths * column.type.value_type.byte_width
    return segment_sums(_bytes_per_row(column.flatten()), lengths_to_offsets(lengths))


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key, rows) for each group in batches sorted by the integer columns ``keys``.

    A group that spans several batches is yielded consecutively, once per batch.
    """
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(find_run_offsets(*columns)):
            yield tuple(int(column[start]) for column in columns), batch.slice(
                start, end - start
            )


class ColumnAppender:
    """Helper for appending columns computed from a single ``source`` expression.

    ``inputs`` holds the passthrough columns followed by the source, all under placeholder names to
    avoid collisions with the caller's columns. New columns replace existing ones of the same name.
    """

    def __init__(
        self, rows: DataFrame, source: Column, added_ddl: str, drop: Sequence[str] = ()
    ):
        added_schema = StructType.fromDDL(added_ddl)
        input_df = rows.select(
            "*", source.alias(unique_column_name(rows, "source"))
        ).drop(*added_schema.names, *drop)
        fields = [*input_df.schema.fields[:-1], *added_schema.fields]
        self.names = [field.name for field in fields]
        self.schema = StructType(
            [StructField(f"_{i}", f.dataType) for i, f in enumerate(fields)]
        )
        self.inputs = input_df.toDF(*self.schema.names[: -len(added_schema)], "source")

    @staticmethod
    def extended(
        batch: pa.RecordBatch, new_columns: Sequence[pa.Array | np.ndarray]
    ) -> pa.RecordBatch:
        """Return a batch of ``inputs`` with its source column replaced by ``new_columns``."""
        columns = [*batch.columns[:-1], *new_columns]
        return pa.record_batch(columns, [f"_{i}" for i in range(len(columns))])


def add_columns(
    rows: DataFrame,
    source: Column,
    added_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    drop: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns declared in ``added_ddl`` by applying ``compute`` to ``source``.

    Does not shuffle. Existing columns pass through unless they are listed in ``drop`` or share a
    name with a new column. Spark cannot prune columns across this step, so select them beforehand.
    """
    appender = ColumnAppender(rows, source, added_ddl, drop)

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, slice_bytes):
            yield ColumnAppender.extended(batch, compute(batch.columns[-1]))

    return map_batches(appender.inputs, append_columns, appender.schema).toDF(
        *appender.names
    )


def filter_rows(
    rows: DataFrame, source: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``source`` value satisfies ``predicate``, preserving all columns."""
    flag_col = unique_column_name(rows, "accepted")
    flagged_df = add_columns(
        rows, source, f"{flag_col} boolean", lambda values: [predicate(values)]
    )
    return flagged_df.filter(F.col(flag_col)).drop(flag_col)
