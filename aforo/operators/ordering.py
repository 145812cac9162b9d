"""Row numbering and running totals that never sort a whole table or group in one task.

The sort key range is split into blocks. A window runs within each block, and the totals of the
preceding blocks, themselves a much shorter running total, are joined back. Blocks depend on the
data, not on its physical partitioning, so task retries are deterministic.
A larger table gets more tasks rather than larger ones, whatever the session's shuffle partitions.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName, as_column
from aforo.operators.sizing import is_small, shuffle_partitions

# No window spans more than 2**20 sort key values. Row-level blocks shrink, down to 2**8, when
# needed to give each shuffle partition several blocks.
_LARGEST_BLOCK_BITS, _SMALLEST_BLOCK_BITS = 20, 8
_BLOCKS_PER_PARTITION = 16
_ROWS_PER_TASK = 1 << 18


def add_exclusive_prefix_sum(
    rows: DataFrame,
    value: ColumnOrName,
    order_by: Sequence[str],
    output_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in the same partition.

    ``order_by`` must be non-null integer columns that together are unique within a partition.
    Blocks are ranges of their values, so window size is bounded regardless of skew. A large table's
    sort keys are scanned three times, so materialize ``rows`` first if it is expensive to compute.
    """
    # A small table has so few blocks that one level of blocks is enough.
    shifts, num_tasks = (
        ([_SMALLEST_BLOCK_BITS], None)
        if is_small(rows)
        else _plan_prefix_sum(rows, order_by)
    )
    # Wrap the partition keys in a struct to make the joins null-safe.
    group_cols = {"_group": F.struct(*partition_by)} if partition_by else {}
    prepared = rows.withColumns({"_amount": as_column(value), **group_cols})
    summed = _compute_prefix_sum(
        prepared, list(group_cols), list(order_by), shifts, num_tasks
    )
    return summed.drop("_amount", *group_cols).withColumnRenamed("_earlier", output_col)


def _plan_prefix_sum(
    rows: DataFrame, order_by: Sequence[str]
) -> tuple[list[int | None], int | None]:
    """Return the per-level shifts and the sort task count (None if Spark already uses enough)."""
    bounds = (F.struct(F.min(name), F.max(name)) for name in order_by)
    row_count, *ranges = rows.agg(F.count("*"), *bounds).first()
    bit_widths = [((high or 0) - (low or 0)).bit_length() for low, high in ranges]
    required_tasks = math.ceil(row_count / _ROWS_PER_TASK)
    num_partitions = shuffle_partitions(rows)
    guaranteed_tasks = min(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    num_tasks = max(required_tasks, num_partitions)
    return _compute_level_shifts(bit_widths, num_tasks), (
        num_tasks if required_tasks > guaranteed_tasks else None
    )


def _compute_level_shifts(
    bit_widths: list[int], num_partitions: int
) -> list[int | None]:
    """Return each level's right shift of its last sort column, or None to drop that column.

    The number of levels depends on the value ranges and is usually one or two.
    """
    target_shift = (
        bit_widths[-1] - (num_partitions * _BLOCKS_PER_PARTITION).bit_length()
    )
    shifts = [min(max(target_shift, _SMALLEST_BLOCK_BITS), _LARGEST_BLOCK_BITS)]
    bit_widths = [*bit_widths[:-1], max(bit_widths[-1] - shifts[0], 0)]
    while sum(bit_widths) > _LARGEST_BLOCK_BITS:
        if bit_widths[-1] > _LARGEST_BLOCK_BITS:
            shifts.append(_LARGEST_BLOCK_BITS)
            bit_widths[-1] -= _LARGEST_BLOCK_BITS
        else:
            shifts.append(None)
            bit_widths.pop()
    return shifts


def _compute_prefix_sum(
    rows: DataFrame,
    group_cols: list[str],
    order_by: list[str],
    shifts: list[int | None],
    num_tasks: int | None = None,
) -> DataFrame:
    def sum_preceding(keys: list[str]) -> Column:
        frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        window = frame.partitionBy(*keys).orderBy(*order_by)
        return F.coalesce(F.sum("_amount").over(window), F.lit(0))

    if not shifts:
        return rows.withColumn("_earlier", sum_preceding(group_cols))
    *block_cols, last_col = order_by
    if shifts[0] is not None:
        block_cols.append(f"_block_{len(shifts)}")
        rows = rows.withColumn(block_cols[-1], F.shiftright(last_col, shifts[0]))
    keys = [*group_cols, *block_cols]
    block_totals = rows.groupBy(*keys).agg(F.expr("sum(_amount) AS _amount"))
    running_totals = _compute_prefix_sum(
        block_totals, group_cols, block_cols, shifts[1:]
    )
    offsets = running_totals.selectExpr(*keys, "_earlier AS _offset")
    partitioned = rows.repartition(num_tasks, *keys) if num_tasks else rows
    return (
        partitioned.withColumn("_within", sum_preceding(keys))
        .join(offsets, keys, "left")
        .withColumn("_earlier", F.expr("_offset + _within"))
        .drop("_offset", "_within", f"_block_{len(shifts)}")
    )


def add_row_numbers(
    rows: DataFrame,
    order_by: str,
    output_col: str,
    start: int = 1,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ordered by a unique integer column."""
    numbered = add_exclusive_prefix_sum(
        rows, F.lit(1), [order_by], output_col, partition_by
    )
    return numbered.withColumn(output_col, F.col(output_col) + start)


def add_trailing_window_columns(
    rows: DataFrame,
    window_size: int,
    order_by: str,
    partition_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the columns from ``build_columns``, computed over the preceding ``window_size`` rows.

    Each partition is split into blocks of consecutive rows. The last rows of each block are copied
    into the next so the window can read them, and the copies are dropped afterwards.
    """
    block_size = max(2**_SMALLEST_BLOCK_BITS, window_size)
    numbered = add_row_numbers(
        rows, order_by, "_row", start=0, partition_by=partition_by
    )
    source_block = F.expr(f"_row DIV {block_size}")
    last_block = F.expr(f"(_row + {window_size}) DIV {block_size}")
    window = (
        Window.partitionBy(*partition_by, "_block")
        .orderBy("_row")
        .rowsBetween(-window_size, -1)
    )
    return (
        numbered.withColumn("_block", F.explode(F.sequence(source_block, last_block)))
        .withColumns(build_columns(window))
        .filter(F.col("_block") == source_block)
        .drop("_row", "_block")
    )


def highest(rows: DataFrame, column: str) -> int:
    """Return the maximum existing id, used to assign new ids, or 0 for an empty table."""
    return rows.agg(F.max(column)).first()[0] or 0
