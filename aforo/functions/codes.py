"""Column expressions for municipality codes and tax IDs (NITs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName, as_column
from aforo.functions.text import extract_digits, empty_to_null

MUNICIPALITY_DIGITS = 5
DEPARTMENT_DIGITS = 2

# The tax authority's check-digit weights, applied to a NIT's digits from right to left.
NIT_WEIGHTS = (3, 7, 13, 17, 19, 23, 29, 37, 41, 43, 47, 53, 59, 67, 71)


def padded_municipality(code: ColumnOrName) -> Column:
    """Left-pad a municipality code with zeros, without truncating longer codes."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(MUNICIPALITY_DIGITS)), "0")


def department_code(municipality: ColumnOrName) -> Column:
    """Extract the department code from a municipality code, e.g. '05' from '5001'."""
    return F.substring(
        F.lpad(municipality, MUNICIPALITY_DIGITS, "0"), 1, DEPARTMENT_DIGITS
    )


def canonical_nit(nit: ColumnOrName) -> Column:
    """Strip a NIT's check-digit suffix, punctuation and leading zeros; return null if empty."""
    return empty_to_null(
        F.ltrim(extract_digits(F.substring_index(nit, "-", 1)), F.lit("0"))
    )


def check_digit(nit: ColumnOrName) -> Column:
    """Compute a NIT's modulo-11 check digit, or null unless the NIT is 1 to 15 ASCII digits."""
    nit, width = as_column(nit), len(NIT_WEIGHTS)
    reversed_digits = F.split(F.rpad(F.reverse(nit), width, "0"), "")
    products = F.zip_with(
        reversed_digits,
        F.lit(list(NIT_WEIGHTS)),
        lambda digit, weight: digit.try_cast("int") * weight,
    )
    digit = F.aggregate(
        products,
        F.lit(0),
        lambda acc, product: (acc + product) % 11,
        lambda remainder: F.when(remainder < 2, remainder).otherwise(11 - remainder),
    )
    return F.when(nit.rlike(rf"\A[0-9]{{1,{width}}}\z"), digit)
