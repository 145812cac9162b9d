"""Checksums for verifying that conversation formatting is lossless."""

import hashlib
from collections.abc import Iterable
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aforo.llm.batches import Batches, map_batches
from aforo.llm.chat_template import parse_turns, extract_loss_text

_CHECKSUM_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 4096


def conversation_checksums(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the text and loss mask of ``format_conversations``.

    ``turns_sha256`` hashes the role, newline, text and newline of each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the unescaped text in the loss mask, which has ``loss_chars`` code points.
    ``formatted_chars`` is the total formatted length. SHA-256 is sequential, so all parts of a
    conversation are streamed through a single task, one part at a time.
    """
    newline = F.lit("\n")
    transcript = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parts_df = (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .withColumn("turns", parse_turns("formatted"))
        .select(
            "conv_id",
            F.size("turns").alias("n_turns"),
            F.array_join(transcript, "").alias("transcript"),
            extract_loss_text("formatted", "loss_spans").alias("under_loss"),
            F.length("formatted").alias("formatted_chars"),
        )
    )
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_CHECKSUM_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def checksum_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        checksums = (
            (conv_id, *_compute_checksums(parts))
            for conv_id, parts in groupby(rows, itemgetter(0))
        )
        for chunk in batched(checksums, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return map_batches(parts_df, checksum_partition, schema)


def _compute_checksums(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, part_turns, transcript, loss_text, part_chars in parts:
        turns_hash.update(transcript.encode())
        loss_hash.update(loss_text.encode())
        n_turns += part_turns
        loss_chars += len(loss_text)
        formatted_chars += part_chars
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
