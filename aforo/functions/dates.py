"""Cut-off date parsing and freshness classification."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName, as_column
from aforo.functions.text import WHITE_SPACE

# Prefix of cut-off dates in the source data.
CUTOFF_LABEL = "Fecha corte REPS: "

# Freshness labels and their age thresholds in days.
CURRENT = "Información Vigente"
AGEING = "Requiere Actualización"
OUTDATED = "Información Desactualizada"
AGEING_AFTER_DAYS = 180
OUTDATED_AFTER_DAYS = 365

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR = r"(?!0000)\d{4}"
_ONE_TO_TWELVE = r"(?:0?[1-9]|1[0-2])"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?"
_SLASH_DATE_PATTERN = r"(?s)(\d+)/(\d+)/(\d+).*"
ISO_DAY = rf"{_YEAR}-\d\d-\d\d"


class DateFormat(NamedTuple):
    """A regex matching a full date string, and a function converting it to year-month-day.

    The input to ``to_iso`` may have trailing whitespace.
    """

    pattern: str
    to_iso: Callable[[Column], Column]


def _named_month_to_iso(text: Column) -> Column:
    month = F.find_in_set(F.lower(F.substring(text, 1, 3)), F.lit(_MONTH_NAMES))
    after_month = F.ltrim(F.substr(text, F.lit(4)))
    after_day = F.ltrim(F.substr(after_month, F.lit(3)))
    day = F.rtrim(F.substring(after_month, 1, 2))
    return F.concat_ws("-", F.substring(after_day, 1, 4), month.cast("string"), day)


ISO = DateFormat(
    rf"{ISO_DAY}(?:(?:T| ++){_TIME_OF_DAY})?", lambda text: F.substring(text, 1, 10)
)
NAMED_MONTH = DateFormat(
    rf"[A-Za-z]{{3}} ++\d\d? ++{_YEAR} ++{_ONE_TO_TWELVE}:[0-5]\d[AaPp][Mm]",
    _named_month_to_iso,
)
MONTH_FIRST = DateFormat(
    rf"{_ONE_TO_TWELVE}/\d\d?/{_YEAR}",
    lambda text: F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2"),
)
DAY_FIRST = DateFormat(
    rf"\d\d?/{_ONE_TO_TWELVE}/{_YEAR}",
    lambda text: F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$2-$1"),
)
CUTOFF_FORMATS = (ISO, NAMED_MONTH, MONTH_FIRST, DAY_FIRST)


def cutoff_date(
    text: ColumnOrName,
    label: str = CUTOFF_LABEL,
    forms: Sequence[DateFormat] = CUTOFF_FORMATS,
) -> Column:
    """Strip ``label`` and parse the date with the first matching format; return null if invalid.

    The format is selected by regex instead of trying each parser in turn, because Spark's date
    parsers throw an exception on every mismatch and depend on the session time zone.
    """
    date_text = F.ltrim(F.replace(text, F.lit(label)), F.lit(WHITE_SPACE))
    candidates = (
        F.when(
            date_text.rlike(rf"\A{fmt.pattern}\p{{IsWhite_Space}}*+\z"),
            fmt.to_iso(date_text),
        )
        for fmt in forms
    )
    return F.coalesce(*candidates).try_cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(timestamp, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer month index, where consecutive months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return F.add_months(F.lit(date(2000, 1, 1)), as_column(month_index) - 2000 * 12)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def freshness_sql(cutoff: str, as_of: date | None) -> str:
    """Build SQL for the freshness label on ``as_of``, or on the query date if it is None.

    Null and future cut-off dates count as current.
    """
    as_of_sql = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
    age_days = f"coalesce(datediff({as_of_sql}, {cutoff}), 0)"
    return (
        f"CASE WHEN {age_days} <= {AGEING_AFTER_DAYS} THEN '{CURRENT}' "
        f"WHEN {age_days} <= {OUTDATED_AFTER_DAYS} THEN '{AGEING}' ELSE '{OUTDATED}' END"
    )


def freshness(cutoff: str, as_of: date | None) -> Column:
    """Return ``freshness_sql`` as a column expression."""
    return F.expr(freshness_sql(cutoff, as_of))
