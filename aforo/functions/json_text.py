"""Strict JSON parsing and serialization for string columns."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName, as_column
from aforo.functions.dates import ISO_DAY

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_END_SENTINEL = uuid4().hex
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_REFORMATTED_NUMBER = r":(?<!\d:)\s*+(?:-0|-?\d++[.eE])"
_MILLISECONDS_PER_DAY = 86_400_000
_EPOCH = date(1970, 1, 1)


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse exactly one JSON value matching ``schema``; return null for any other input.

    ``from_json`` alone ignores trailing content, accepts a single object as an array and returns
    partial results. Wrapping the input in an envelope makes each case detectable. Input that
    escapes the envelope adds a key or closes it early, and cannot forge the random end sentinel.
    """
    envelope = F.concat(
        F.lit('{"parts":{"items":['), text, F.lit(f'],"{_END_SENTINEL}":[]}}}}')
    )
    envelope_schema = f"parts map<string, array<{schema}>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        items = parsed.parts["items"]
        is_valid = (
            F.map_keys(parsed.parts) == F.lit(["items", _END_SENTINEL])
        ) & parsed.corrupt.isNull()
        return F.when(is_valid & (F.size(items) == 1), F.get(items, 0))

    # Bind the result to a lambda variable so it can be inspected without parsing it again.
    return F.get(
        F.transform(
            F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
            unwrap,
        ),
        0,
    )


def parse_records(text: ColumnOrName) -> Column:
    """Parse a JSON array of objects into an array of string maps; return null for other input."""
    parsed = F.array(parse_json_strict(text, "array<map<string,string>>"))
    return F.get(F.filter(parsed, lambda records: F.forall(records, F.isnotnull)), 0)


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote the numeric literals in valid JSON if Spark would reformat any, e.g. 1.50 as 1.5."""
    text = as_column(text)
    next_number_pattern = rf'\G((?:{_STRING}|[^"\d-])*+)({_NUMBER})(?!\s*+:)'
    quoted = F.regexp_replace(text, next_number_pattern, '$1"$2"')
    return F.when(text.rlike(_REFORMATTED_NUMBER), quoted).otherwise(text)


def parse_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a variant map, preserving JSON types; return null otherwise."""
    return parse_json_strict(text, "map<string,variant>")


def text_value(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; return null otherwise."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer; return null otherwise."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def date_value(value: Column) -> Column:
    """Convert a variant to a date if it is 'yyyy-MM-dd' or integer epoch milliseconds (UTC)."""
    text = text_value(value)
    epoch_days = F.floor(integer_value(value) / _MILLISECONDS_PER_DAY)
    in_range = epoch_days.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return F.when(text.rlike(rf"\A{ISO_DAY}\z"), text.try_cast("date")).when(
        in_range, F.date_from_unix_date(epoch_days.try_cast("int"))
    )


def row_to_json(columns: Sequence[ColumnOrName]) -> Column:
    """Serialize each row as a JSON object, preserving column order and null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
