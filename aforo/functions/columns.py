"""Small helpers shared by the expression builders."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    filtered_value = value if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Build a fingerprint of three bigint columns for comparing wide rows for equality.

    ``null_bits`` has bit *i* set if column *i* is null, since the hash ignores nulls. The other
    two form a 128-bit hash, with a collision probability of about 1e-15 across a trillion rows.
    """
    if len(columns) > 63:
        raise ValueError("A fingerprint has null bits for 63 columns at most")
    null_mask = " + ".join(
        f"if(`{name}` IS NULL, {1 << i}L, 0L)" for i, name in enumerate(columns)
    )
    quoted_columns = ", ".join(f"`{name}`" for name in columns)
    return {
        "null_bits": F.expr(null_mask),
        "hash_a": F.expr(f"xxhash64(1, {quoted_columns})"),
        "hash_b": F.expr(f"xxhash64(2, {quoted_columns})"),
    }
