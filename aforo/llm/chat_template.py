r"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``<turn>role<text>words</turn>`` followed by a newline. Within roles and
texts, backslashes are doubled and delimiters are escaped with a backslash after the ``<``, as in
``<\/turn>``. Escaped content therefore never contains a delimiter, and the escaping is reversible.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aforo.functions.columns import ColumnOrName
from aforo.llm.batches import SLICE_BYTES, Batches, map_batches, text_of

OPENING = "<turn>"
DIVIDER = "<text>"
CLOSING = "</turn>"

_MARKER_LOOKAHEAD = (
    f"<(?={'|'.join(marker[1:] for marker in (OPENING, DIVIDER, CLOSING))})"
)
_TURN_PATTERN = f"(?s){OPENING}(.*?){DIVIDER}(.*?){CLOSING}\n"
_LAST_SECTION = 2**63 - 1
_RENDERED_SCHEMA = "section long, part long, formatted string, loss_spans array<struct<start: long, end: long>>"


def escape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, rf"\\|{_MARKER_LOOKAHEAD}", r"$0\\")


def unescape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    section_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render turns as ``conv_id``, ``section``, ``part``, ``formatted`` and ``loss_spans``.

    ``turns_df`` has ``conv_id``, an integer ``turn``, an optional ``step`` within the turn, ``role``
    and ``text``. Loss spans are zero-based, end-exclusive code point ranges covering the escaped
    texts of ``trained_roles``.

    Each conversation produces one row unless it is very large. Each range of ``section_turns`` turn
    numbers forms a section that can be processed in a separate task, and sections are split at turn
    boundaries into parts of about ``part_chars`` characters. Concatenating the rows in section and
    part order gives the full conversation.

    Null roles and texts become empty strings. Null turns sort last, ties are broken by role and
    text, and duplicate rows are preserved. Rows with a null ``conv_id`` form a single conversation.
    Other columns are ignored.
    """
    turn = F.col("turn").cast("long")
    step = F.col("step") if "step" in turns_df.columns else F.lit(0)
    section = F.expr(f"coalesce(bigint(turn) DIV {section_turns}, {_LAST_SECTION})")
    sorted_df = (
        turns_df.select(
            "conv_id", section, turn, step, text_of("role"), text_of("text")
        )
        .toDF("conv_id", "section", "turn", "step", "role", "text")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "step", "role", "text")
        .select(
            "conv_id",
            "section",
            F.col("role").isin(*trained_roles).alias("trained"),
            escape("role").alias("role"),
            escape("text").alias("text"),
        )
    )
    schema = StructType(
        [sorted_df.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, buffered_chars = [], 0
        for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
            for part, (formatted, spans) in enumerate(
                _render_parts(section_rows, part_chars)
            ):
                buffer.append(
                    dict(
                        zip(arrow_schema.names, (*section_key, part, formatted, spans))
                    )
                )
                buffered_chars += len(formatted)
                if buffered_chars >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(sorted_df, render_partition, schema)


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse formatted text into an array of structs with the unescaped ``role`` and ``text``."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(formatted: ColumnOrName, spans: ColumnOrName) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""

    def extract_span(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return unescape(F.substring(formatted, start.cast("int"), length.cast("int")))

    return F.array_join(F.transform(spans, extract_span), "")


def _render_parts(
    section_rows: Iterable[tuple], part_chars: int
) -> Iterator[tuple[str, list[tuple]]]:
    rendered_turns, spans, length = [], [], 0
    for *_, is_trained, role, text in section_rows:
        header = f"{OPENING}{role}{DIVIDER}"
        if is_trained:
            spans.append((length + len(header), length + len(header) + len(text)))
        rendered_turns.append(f"{header}{text}{CLOSING}\n")
        length += len(rendered_turns[-1])
        if length >= part_chars:
            yield "".join(rendered_turns), spans
            rendered_turns, spans, length = [], [], 0
    if rendered_turns:
        yield "".join(rendered_turns), spans
