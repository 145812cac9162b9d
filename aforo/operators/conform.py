"""Conform DataFrames to a target schema."""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from aforo.errors import MissingColumns

log = logging.getLogger(__name__)


def conform_to_schema(
    rows: DataFrame, target: str, columns: Sequence[str], exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the target's columns in order, raising on missing columns and dropping extra ones.

    ``exclude`` lists columns that the target populates itself. Names are case-sensitive.
    """
    source_cols = rows.columns
    target_cols = [name for name in columns if name not in exclude]
    if missing := [name for name in target_cols if name not in source_cols]:
        raise MissingColumns(target, missing)
    if source_cols == target_cols:
        return rows
    if extra := [name for name in source_cols if name not in target_cols]:
        log.info("Dropping columns that %s does not take: %s", target, ", ".join(extra))
    # Select by position, because Spark resolves 'Email' and 'email' as the same name.
    positional_df = rows.toDF(*(f"_{position}" for position in range(len(source_cols))))
    return positional_df.selectExpr(
        *(f"_{source_cols.index(name)}" for name in target_cols)
    ).toDF(*target_cols)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
