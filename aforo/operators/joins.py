"""Null-safe equi-joins that tolerate heavily skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import total
from aforo.operators.sizing import is_small, shuffle_partitions, will_be_broadcast
from aforo.sinks.scratch import materialize_with_metrics

_SAMPLED_FRACTION = 0.02
# A key is hot if it would fill more than this fraction of a shuffle partition.
_HOT_KEY_LOAD_FACTOR = 0.5
_MIN_SKEW_ROWS = 10_000
_SALT_COLUMN = "_salt"
_LIST_BYTES = 1 << 20


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join on null-safe equality of ``keys`` and any additional ``conditions``."""
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    nulls_match: bool = True,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, salting hot keys.

    No broadcast is forced. Unless Spark plans one itself or ``rows`` is small, each hot key is
    salted with a hash of ``salt_by`` (columns that vary within a key), and its lookup rows are
    replicated to every salt bucket. The salt is derived from the data, so it is deterministic
    across task retries. Detecting hot keys takes an extra scan of the key columns of ``rows``.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    hot_keys = {} if will_be_broadcast(lookup_df) else find_hot_keys(rows, keys)
    return salted_join(rows, lookup_df, keys, salt_by, hot_keys, how, conditions)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    hot_keys: Mapping[int, list[int]],
    how: str,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join like ``lookup_join`` with precomputed ``hot_keys``, for rows joined repeatedly."""
    if not hot_keys:
        return null_safe_join(rows, lookup_df, keys, how, conditions)
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    cases = (F.when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items())
    num_salts = F.coalesce(*cases, F.lit(1))
    salted = rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(*salt_by), num_salts))
    replicated = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted, replicated, [*keys, _SALT_COLUMN], how, conditions
    ).drop(_SALT_COLUMN)


def cross_join_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join ``rows`` with one string column of ``values``, when the full product is needed.

    The values are measured first. Up to 1 MiB is sent to the tasks as a single array. Larger inputs
    are split into arrays of about that size, and the rows are replicated for each array.
    """
    [name] = values.columns
    materialized, metrics = materialize_with_metrics(
        values, size=total(F.octet_length(name)) + 16 * F.count("*")
    )
    num_buckets = math.ceil(metrics["size"] / _LIST_BYTES)
    values_array = F.collect_list(F.struct(name))
    if num_buckets <= 1:
        joined = rows.withColumn("_values", materialized.agg(values_array).scalar())
    else:
        bucket_id = F.pmod(F.hash(name), num_buckets).alias("_list")
        buckets = materialized.groupBy(bucket_id).agg(values_array.alias("_values"))
        replicated = rows.withColumn(
            "_list", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
        joined = lookup_join(replicated, buckets, ["_list"], rows.columns)
    return joined.select(*rows.columns, F.inline("_values"))


def flag_matches(
    rows: DataFrame,
    lookup_df: DataFrame,
    flag_col: str,
    salt_by: Sequence[str],
    nulls_match: bool = True,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``lookup_df`` on all of its columns."""
    flagged_keys = lookup_df.distinct().withColumn(flag_col, F.lit(True))
    joined = lookup_join(
        rows, flagged_keys, lookup_df.columns, salt_by, nulls_match=nulls_match
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def orphans(rows: DataFrame, parents: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Return rows whose foreign key (the columns of ``parents``) is null or has no parent."""
    keys = parents.columns
    return lookup_join(
        rows, parents.distinct(), keys, salt_by, "left_anti", nulls_match=False
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Detect hot keys in a sample and return their hashes, grouped by number of salt buckets.

    Hot keys affect only the salting, never the join result. Their number is capped at twice the
    shuffle partition count.
    """
    if is_small(rows):
        return {}
    max_keys = math.ceil(shuffle_partitions(rows) / _HOT_KEY_LOAD_FACTOR)
    sample = rows.select(F.xxhash64(*keys).alias("key_hash")).sample(
        _SAMPLED_FRACTION, seed=1
    )
    top_counts = dict(
        sample.rollup("key_hash").count().orderBy(F.desc("count")).take(max_keys + 1)
    )
    return _group_by_salt_count(top_counts, max(1, top_counts.pop(None, 0) / max_keys))


def hot_keys_from_counts(counts: DataFrame, rows: int) -> dict[int, list[int]]:
    """Return hot keys in the ``find_hot_keys`` format from materialized per-key counts.

    ``counts`` has the key columns followed by a count column. ``rows`` is the total row count.
    """
    *keys, count_col = counts.columns
    threshold = max(
        _MIN_SKEW_ROWS, rows * _HOT_KEY_LOAD_FACTOR / shuffle_partitions(counts)
    )
    hot_counts = counts.filter(F.col(count_col) > threshold).select(
        F.xxhash64(*keys), count_col
    )
    return _group_by_salt_count(dict(hot_counts.collect()), threshold)


def _group_by_salt_count(
    counts: Mapping[int, int], threshold: float
) -> dict[int, list[int]]:
    hot_keys = defaultdict(list)
    for key_hash, count in counts.items():
        if count > threshold:
            hot_keys[2 ** math.ceil(1 + math.log2(count / threshold))].append(key_hash)
    return hot_keys
