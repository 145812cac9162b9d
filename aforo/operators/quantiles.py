"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.operators.joins import lookup_join
from aforo.operators.ordering import add_exclusive_prefix_sum
from aforo.operators.sizing import materialize_if_large


def median_of_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Return the lower median of the integer ``value_col`` per key, weighted by ``weight_col``.

    ``histogram`` has one row per key and value. Spark's exact percentile would collect a whole
    group in one buffer, so this finds where the cumulative weight reaches half the total instead.
    """
    histogram = materialize_if_large(histogram)
    group_sizes = histogram.groupBy(*keys).agg(F.sum(weight_col).alias("_size"))
    cumulative = add_exclusive_prefix_sum(
        histogram, weight_col, [value_col], "_before", keys
    )
    return (
        lookup_join(cumulative, group_sizes, keys, [value_col])
        .filter(f"2 * _before < _size AND 2 * (_before + {weight_col}) >= _size")
        .select(*keys, F.col(value_col).alias(output_col))
    )
