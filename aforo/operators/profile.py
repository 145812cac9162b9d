"""Column profiles of a table, each computed in a single scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import fingerprint
from aforo.functions.text import WHITE_SPACE

# 2**14 HyperLogLog registers give a standard error of 0.8%, and near-exact small counts.
SKETCH_BITS = 14
_SKETCH_SHARDS = 64


def column_metrics(
    rows: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, str]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``columna``, with the SQL aggregates from ``build_metrics``."""
    entries = _build_metric_entries(columns, lambda name: build_metrics(f"`{name}`"))
    return (
        rows.groupBy(*group_by)
        .agg(entries.alias("entries"))
        .select(*group_by, F.inline("entries"))
    )


def _build_metric_entries(
    columns: Sequence[str], build_metrics: Callable[[str], Mapping[str, str]]
) -> Column:
    def build_entry(name: str) -> str:
        values = ", ".join(
            f"{sql} AS {metric}" for metric, sql in build_metrics(name).items()
        )
        return f"struct('{name}' AS columna, {values})"

    return F.expr(f"array({', '.join(build_entry(name) for name in columns)})")


def profile(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` columns by null count, with row, column and exact duplicate counts.

    Only fingerprints are shuffled to find duplicates, and their null bitmasks give the null counts.
    """
    columns = rows.columns
    fingerprint_cols = fingerprint(columns)

    def build_null_metric(name: str) -> dict[str, str]:
        return {
            "nulos": f"coalesce(sum(count * bit_get(null_bits, {columns.index(name)})), 0)"
        }

    totals = (
        rows.groupBy(*(column.alias(name) for name, column in fingerprint_cols.items()))
        .count()
        .agg(
            F.expr("coalesce(sum(count), 0) AS filas"),
            F.expr("coalesce(sum(count - 1), 0) AS duplicados"),
            _build_metric_entries(columns, build_null_metric).alias("entries"),
        )
    )
    ranked = "array_sort(transform(entries, e -> struct(-e.nulos AS rank_key, e.columna, e.nulos)))"
    return totals.selectExpr(
        "*", f"posexplode(slice({ranked}, 1, {top_n}))"
    ).selectExpr(
        "pos + 1 AS puesto",
        "col.columna",
        "col.nulos",
        "filas",
        f"{len(columns)} AS columnas",
        "duplicados",
    )


def completeness(
    rows: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Return row, null and blank counts and the maximum length of each string column, per group."""

    def build_metrics(column: str) -> dict[str, str]:
        return {
            "filas": "count(*)",
            "nulos": f"count(*) - count({column})",
            "vacios": f"count_if(trim(LEADING '{WHITE_SPACE}' FROM {column}) = '')",
            "largo_maximo": f"max(length({column}))",
        }

    return column_metrics(rows, columns, build_metrics, group_by)


def cardinalities(
    rows: DataFrame, columns: Sequence[str], ordinal_col: str
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column.

    Sketches are merged per shard of the table first, so no task receives one from every split.
    Values are hashed because the sketch would otherwise ignore empty strings.
    """

    def build_partial_agg(name: str) -> Column:
        sketch = (
            f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {SKETCH_BITS})"
        )
        return F.expr(
            f"struct(count(`{name}`) AS filled, {sketch} AS sketch) AS `{name}`"
        )

    def build_final_aggs(column: str) -> dict[str, str]:
        return {
            "no_nulos": f"coalesce(sum({column}.filled), 0)",
            "distintos": f"hll_sketch_estimate(hll_union_agg({column}.sketch))",
        }

    shards = rows.groupBy(F.pmod(F.shiftright(ordinal_col, 20), _SKETCH_SHARDS))
    return column_metrics(
        shards.agg(*map(build_partial_agg, columns)), columns, build_final_aggs
    )
