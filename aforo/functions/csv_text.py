"""Strict parsing of CSV lines.

Spark's CSV reader tolerates stray and unclosed quotes, so it cannot flag those lines as malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName, as_column

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def is_well_formed(line: ColumnOrName, field_count: int) -> Column:
    """Check that the line has exactly ``field_count`` fields, each unquoted or fully quoted."""
    return as_column(line).rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{field_count - 1}}}\z")


def split_fields(line: ColumnOrName) -> Column:
    """Split a well-formed line into unquoted fields, converting empty fields to null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        unquoted = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '""'), unquoted)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.transform(fields, unquote)
