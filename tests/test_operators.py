"""Compare the operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from aforo.errors import MissingColumns
from aforo.operators.conform import conform_to_schema, union_batches
from aforo.operators.dedup import drop_duplicate_rows, first_per_key, last_per_key
from aforo.operators.joins import (
    hot_keys_from_counts,
    cross_join_values,
    flag_matches,
    find_hot_keys,
    null_safe_join,
    lookup_join,
    orphans,
    salted_join,
)
from aforo.operators.ordering import (
    add_row_numbers,
    add_trailing_window_columns,
    add_exclusive_prefix_sum,
)
from aforo.operators.profile import profile
from aforo.operators.quantiles import median_of_histogram
from aforo.operators.sizing import is_small, materialize_if_large, spread
from tests.support import create_df, get_query_plan, settings, collect_sorted_tuples

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_row_count(rows) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_first_and_last_per_key_keep_whole_rows_including_nulls(spark):
    data = [(3, "a", "z"), (1, "a", None), (2, None, "y"), (4, None, None)]
    df = create_df(spark, "id bigint, key string, value string", data).repartition(3)
    assert collect_sorted_tuples(first_per_key(df, ["key"], "id")) == [
        (None, 2, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_tuples(last_per_key(df, ["key"], "id")) == [
        (None, 4, None),
        ("a", 3, "z"),
    ]


def test_deduplication_and_profiling_treat_nulls_as_equal(spark):
    df = create_df(
        spark, "id bigint, a int, b int", [(2, 1, None), (1, 1, None), (3, 2, 3)]
    )
    assert collect_sorted_tuples(drop_duplicate_rows(df, "id")) == [
        (1, 1, None),
        (3, 2, 3),
    ]
    assert collect_sorted_tuples(profile(df.drop("id"))) == [
        (1, "b", 2, 3, 2, 1),
        (2, "a", 0, 3, 2, 1),
    ]


def test_null_keys_in_joins(spark, either_size):
    df = create_df(
        spark, "id int, key string", [(1, "a"), (2, None), (3, ""), (4, "b")]
    )
    lookup_df = create_df(spark, "key string", [("a",), ("a",), (None,), ("c",)])
    assert collect_sorted_tuples(
        flag_matches(df, lookup_df, "flag", ["id"]).filter("flag"), "id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(orphans(df, lookup_df, ["id"]), "id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert (None, "c") in collect_sorted_tuples(
        null_safe_join(df, lookup_df, ["key"], "full")
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_splits_hot_key_across_partitions(spark, as_if_large, hot_key):
    df = spark.range(90_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    lookup_df = (
        df.select("key").distinct().withColumn("value", F.coalesce("key", F.lit(-1)))
    )
    with settings(spark, NO_COALESCING_CONF):
        joined_df = lookup_join(df, lookup_df, ["key"], ["id"], "inner")
        assert joined_df.filter("value = coalesce(key, -1)").count() == 90_000
        assert get_max_partition_row_count(joined_df) < 20_000


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark, as_if_large):
    df = spark.range(500_000).selectExpr("if(id % 250 = 0, -1, id) AS key")
    assert not find_hot_keys(df, ["key"])
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert [len(keys) for keys in find_hot_keys(df, ["key"]).values()] == [1]


def test_hot_keys_are_salted_from_precomputed_counts_without_sampling(
    spark, as_if_large
):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")
    counts_df = df.groupBy("key").count()
    assert not hot_keys_from_counts(df.limit(300).groupBy("key").count(), 300)
    with settings(spark, NO_COALESCING_CONF):
        hot_keys = hot_keys_from_counts(counts_df, 90_000)
        joined_df = salted_join(df, counts_df, ["key"], ["id"], hot_keys, "inner")
        assert (
            joined_df.count() == 90_000
            and get_max_partition_row_count(joined_df) < 20_000
        )


def test_lookup_join_does_not_broadcast_small_input_that_expands(spark):
    lookup_df = spark.range(50_000).selectExpr(
        "id AS key", "repeat(string(id), 20) AS wide"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        assert is_small(lookup_df)
        joined_df = lookup_join(
            spark.range(10**6).toDF("key"), lookup_df, ["key"], ["key"]
        )
        assert "Broadcast" not in get_query_plan(joined_df)


@pytest.mark.parametrize("list_bytes", [20, 1000])
def test_cross_join_returns_each_combination_once_for_any_chunk_size(
    spark, monkeypatch, list_bytes
):
    monkeypatch.setattr("aforo.operators.joins._LIST_BYTES", list_bytes)
    names = [None, "", "a", "bb"]
    names_df = create_df(spark, "name string", [(name,) for name in names])
    expected = [(number, name) for number in range(3) for name in names]
    assert (
        collect_sorted_tuples(cross_join_values(spark.range(3), names_df)) == expected
    )


def test_prefix_sum_uses_only_window_levels_needed_for_value_range(spark, as_if_large):
    def build_prefix_sums(major_expr: str, minor_expr: str):
        df = spark.range(1000).selectExpr(
            "id", f"{major_expr} AS a", f"{minor_expr} AS b"
        )
        return add_exclusive_prefix_sum(df, F.lit(1), ["a", "b"], "before")

    narrow_range_df = build_prefix_sums("id DIV 10", "id % 10 * 5000")
    wide_range_df = build_prefix_sums(
        "shiftleft(id DIV 10, 50)", "shiftleft(id % 10 - 5, 45)"
    )
    assert get_query_plan(narrow_range_df).count(") Window") == 2
    assert narrow_range_df.union(wide_range_df).filter("before = id").count() == 2000


def test_only_small_inputs_are_broadcast_or_repartitioned(spark, tmp_path):
    df = spark.range(50_000).selectExpr("xxhash64(id) AS id", "id % 2 AS key")
    df.write.parquet(f"{tmp_path}/t")
    large_df = spark.read.parquet(f"{tmp_path}/t")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not is_small(large_df.groupBy("key").count())
        assert is_small(materialize_if_large(large_df.groupBy("key").count()))
        assert spread(large_df, "id") is large_df


def test_row_numbering_handles_sparse_and_negative_ids(spark, either_size):
    rng = random.Random(1)
    ids = {-(2**63), 2**63 - 1, *range(65_530, 65_540), *range(-3, 3)}
    ids |= {
        rng.randrange(-(2**bits), 2**bits) for bits in range(10, 62) for _ in range(5)
    }
    df = create_df(spark, "id bigint", [(id_,) for id_ in ids]).repartition(5)
    numbered_df = add_row_numbers(df, "id", "n", start=7)
    assert collect_sorted_tuples(numbered_df, "n", "id") == list(
        enumerate(sorted(ids), 7)
    )


def test_row_numbering_avoids_single_partition(spark, as_if_large):
    with settings(spark, NO_COALESCING_CONF):
        numbered_df = add_row_numbers(spark.range(0, 4_000_000, 10), "id", "n").filter(
            "n = id / 10 + 1"
        )
        assert numbered_df.count() == 400_000
        assert get_max_partition_row_count(numbered_df) < 120_000


def test_prefix_sum_resets_for_each_partition_key(spark, either_size):
    rng = random.Random(2)
    groups = {
        key: [
            (position, rng.randint(-5, 9))
            for position in sorted(rng.sample(range(10**6), 40))
        ]
        for key in (None, "", "a")
    }
    data = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    df = create_df(spark, "key string, position int, amount int", data)
    expected = [
        (key, position, prefix_sum)
        for key, pairs in groups.items()
        for (position, _), prefix_sum in zip(
            pairs, accumulate((n for _, n in pairs), initial=0)
        )
    ]
    totals_df = add_exclusive_prefix_sum(df, "amount", ["position"], "before", ["key"])
    assert collect_sorted_tuples(totals_df, "key", "position", "before") == expected


def test_prefix_sum_orders_by_multiple_columns(spark, either_size):
    sort_keys = sorted(
        (a, b) for a in (-(2**50), 0, 1, 2**20) for b in (-1, 5, 2**17, 2**30)
    )
    df = create_df(spark, "a bigint, b int", sort_keys[::-1])
    totals_df = add_exclusive_prefix_sum(df, F.lit(2), ["a", "b"], "before")
    assert collect_sorted_tuples(totals_df, "before", "a", "b") == [
        (2 * n, *key) for n, key in enumerate(sort_keys)
    ]


def test_trailing_windows_span_block_boundaries(spark):
    df = spark.range(20_000).withColumn("key", F.col("id") % 2)
    summed_df = add_trailing_window_columns(
        df, 3, "id", ["key"], lambda w: {"sum": F.sum("id").over(w)}
    )
    expected = [
        (n, sum(range(n - 2, -1, -2)[:3]) if n > 1 else None) for n in range(20_000)
    ]
    assert collect_sorted_tuples(summed_df, "id", "sum") == expected


def test_median_of_histogram_returns_lower_median(spark, either_size):
    rng = random.Random(3)
    groups = defaultdict(list, {"pair": [1, 9], "one": [4]})
    for _ in range(400):
        groups[rng.choice([None, "a", "b"])].append(rng.randint(-9, 9) * 100_000)
    value_counts = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram_df = create_df(spark, "key string, value int, n bigint", value_counts)
    expected = {
        key: sorted(values)[(len(values) - 1) // 2] for key, values in groups.items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                median_of_histogram(histogram_df, ["key"], "value", "n", "median")
            )
        )
        == expected
    )


def test_conform_to_schema_selects_and_validates_columns_case_sensitively(spark):
    df = spark.range(1).selectExpr("1 AS Email", "2 AS b", "3 AS email", "4 AS id")
    conformed_df = conform_to_schema(df, "target", ["id", "email", "b"], exclude=["id"])
    assert (conformed_df.columns, collect_sorted_tuples(conformed_df)) == (
        ["email", "b"],
        [(3, 2)],
    )
    with pytest.raises(MissingColumns, match="B, c"):
        conform_to_schema(df, "target", ["B", "c", "email"])


def test_union_batches_matches_columns_by_name(spark):
    first_df = spark.range(1).selectExpr("1 AS a", "2 AS b")
    second_df = spark.range(2).selectExpr("3 AS b")
    assert collect_sorted_tuples(union_batches([first_df, second_df])) == [
        (None, 3),
        (None, 3),
        (1, 2),
    ]


def test_row_numbering_bounds_partition_size_with_few_shuffle_partitions(
    spark, as_if_large
):
    df = spark.range(1_500_000).selectExpr("3 * id AS id")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        numbered_df = add_row_numbers(df, "id", "number", start=0).filter(
            "id = 3 * number"
        )
        assert get_max_partition_row_count(numbered_df) < 500_000
        assert numbered_df.count() == 1_500_000
