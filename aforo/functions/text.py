"""Normalization of manually entered text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName

NOT_REPORTED = "NO REPORTA"

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_COMBINING_ACCENTS = "\u0301\u0303\u0308"


def strip_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs, line breaks and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(text: ColumnOrName) -> Column:
    """Trim and uppercase text, preserving accents, internal whitespace and nulls."""
    return F.upper(strip_text(text))


def clean_or_default(text: ColumnOrName, default: str = NOT_REPORTED) -> Column:
    """Clean text and replace nulls with ``default``. Blank strings become ''."""
    return F.coalesce(clean_text(text), F.lit(default))


def fold_text(text: ColumnOrName) -> Column:
    """Clean text and remove Spanish diacritics, both precomposed and combining."""
    return F.translate(clean_text(text), "ÁÉÍÓÚÜÑ" + _COMBINING_ACCENTS, "AEIOUUN")


def extract_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def join_labels(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate, in order, the labels whose condition is true; return '' if there are none."""
    return F.concat_ws(
        separator, *(F.when(cond, label) for label, cond in conditions.items())
    )
