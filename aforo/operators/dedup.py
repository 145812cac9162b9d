"""Deduplication operators.

All are implemented as aggregations, so partial aggregation before the shuffle keeps a hot key
from costing more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null is a valid key."""
    return _one_per_key(rows, keys, order_by, F.min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls first."""
    return _one_per_key(rows, keys, order_by, F.max_by)


def drop_duplicate_rows(rows: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns but ``order_col``, keeping its minimum. Nulls compare equal."""
    keys = [name for name in rows.columns if name != order_col]
    return (
        rows.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(*rows.columns)
    )


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    selected_row = agg_func(values, F.struct(*order_by)).alias("_chosen")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_chosen.*")
