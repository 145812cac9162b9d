"""Quantity parsing and exact percentage calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName, as_column

# Stricter than Spark's cast to double, which also accepts '5d', 'NaN' and hexadecimal.
_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_NUMBER_PARTS = r"\A\s*+([+-]?)(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"
_DOUBLE_PRECISION_DIGITS = 15


def is_numeric(text: ColumnOrName) -> Column:
    """Check whether the text is a decimal with optional sign and exponent; false for null."""
    return F.coalesce(as_column(text).rlike(_NUMBER), F.lit(False))


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the text consists only of ASCII digits; false for null."""
    return F.coalesce(as_column(text).rlike(r"\A[0-9]++\z"), F.lit(False))


def try_quantity(text: ColumnOrName) -> Column:
    """Parse like ``quantity``, but return null on overflow so callers can reject those rows."""
    return F.when(is_numeric(text), _truncate_to_int(as_column(text))).otherwise(0)


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse and truncate toward zero; return null if non-numeric and raise on 32-bit overflow."""
    text = as_column(text)
    overflow = F.raise_error(
        F.concat(F.lit("Quantity outside the 32-bit range: "), text)
    )
    return F.when(text.rlike(_NUMBER), F.coalesce(_truncate_to_int(text), overflow))


def quantity(text: ColumnOrName) -> Column:
    """Return the quantity stored in the model: ``parse_quantity``, or 0 if non-numeric."""
    return F.coalesce(parse_quantity(text), F.lit(0))


def _truncate_to_int(number: Column) -> Column:
    may_lose_precision = F.octet_length(number) > _DOUBLE_PRECISION_DIGITS
    normalized = F.when(may_lose_precision, _strip_fraction(number)).otherwise(number)
    return normalized.try_cast("double").try_cast("int")


def _strip_fraction(number: Column) -> Column:
    """Drop fractional digits, allowing for the exponent, so a double cannot round 2.99...9 to 3."""
    sign, integer, fraction, exponent_text = (
        F.regexp_extract(number, _NUMBER_PARTS, n) for n in range(1, 5)
    )
    exponent = F.coalesce(exponent_text.try_cast("double"), F.lit(0))
    decimal_pos = F.least(
        F.greatest(F.length(integer) + exponent, F.lit(0)), F.lit(2**30)
    ).cast("int")
    return F.format_string(
        "%s0.%s0e%d",
        sign,
        F.left(F.concat(integer, fraction), decimal_pos),
        decimal_pos,
    )


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a decimal(5,2) percentage, rounded half up using exact integer arithmetic."""
    basis_points = (
        f"(20000BD * ({numerator}) + ({denominator})) DIV (2BD * ({denominator}))"
    )
    return f"CAST(({basis_points}) * 0.01BD AS DECIMAL(5, 2))"


def percent(numerator: str, denominator: str) -> Column:
    """Return ``percent_sql`` as a column. Both arguments are column names or SQL expressions."""
    return F.expr(percent_sql(numerator, denominator))
