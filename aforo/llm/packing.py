"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Each task streams its documents through a fixed number of open windows (bins). A piece goes into
the best-fitting window; if it fits none, the fullest window is emitted and a new one is opened.
Only windows that are still open at the end are shuffled. They are repacked in merge passes with
bounded fan-in until a single task remains, which redistributes the contents of its emptiest
windows to fill the others.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aforo.llm.arrays import to_binary_array
from aforo.llm.batches import Batches, map_batches, quoted_col, slice_batches, text_of
from aforo.llm.tables import read_corpus_table
from aforo.llm.tokenization import ENCODING_SLICE_BYTES, Codec, load_codec
from aforo.sinks.scratch import materialize_with_metrics

_ID_BYTES = 4
_TASKS_PER_MERGE = 8
_PIECES_PER_BATCH = 1024
# A sequence id encodes the pass number, the partition id and a per-task sequence counter.
_TASK_BITS, _COUNT_BITS = 26, 32

_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "left_by": pa.int64(),
    }
)
_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length

    def take_back(self, max_tokens: int) -> Piece:
        """Remove and return up to ``max_tokens`` tokens from the start of the last piece."""
        head, tail = self.pieces.pop().cut(max_tokens)
        self.pieces += [tail] if tail.length else []
        self.room += head.length
        return head


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit packer for sequences of ``capacity`` tokens, with at most ``open_windows`` open.

    A document is split when it exceeds the capacity, or to fill a window that would otherwise be
    emitted with more than ``max_padding`` unused tokens. Set ``max_padding`` to the capacity to
    avoid splitting documents that fit in one sequence.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"Cannot pack with {self}")

    def pack(
        self, pieces: Iterable[Piece], last: bool = False
    ) -> Iterator[tuple[Window, bool]]:
        """Yield ``(window, is_open)`` pairs. The final task sets ``last`` to close all windows."""
        fullest_first: list[Window] = []
        for piece in pieces:
            while piece.length >= self.capacity:
                head, piece = piece.cut(self.capacity)
                yield Window(0, [head]), False
            if piece.length:
                yield from (
                    (window, False) for window in self._place(piece, fullest_first)
                )
        while fullest_first:
            window = fullest_first.pop(0)
            while last and fullest_first and window.room > self.max_padding:
                window.add(fullest_first[-1].take_back(window.room))
                if not fullest_first[-1].pieces:
                    fullest_first.pop()
            yield window, not last

    def _place(self, piece: Piece, windows: list[Window]) -> Iterator[Window]:
        if len(windows) == self.open_windows and windows[-1].room < piece.length:
            fullest = windows.pop(0)
            if fullest.room > self.max_padding:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest
        best_fit_idx = bisect_left(windows, piece.length, key=_get_remaining_capacity)
        window = (
            windows.pop(best_fit_idx)
            if best_fit_idx < len(windows)
            else Window(self.capacity)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=_get_remaining_capacity)
        else:
            yield window


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    separator: int = 1,
    rule: BestFitPacker = BestFitPacker(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize documents, append the ``separator`` id to each, and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document),
    ``doc_tokens``, ``ids`` (little-endian uint32), ``length`` (token count), ``sequence_id`` and
    ``offset`` in that sequence. Every token is in exactly one piece, and sequences have no gaps.
    Sequence ids are unique but not consecutive, and depend on the input partitioning.

    A null or empty text yields only the separator. Each row is a document, even if its integer
    ``key`` is null or duplicated. Other columns are ignored, and empty input yields no pieces.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(codec.encoder)
    pending = docs.select(
        quoted_col(key).cast("long").alias("doc_id"), text_of(text).alias("text")
    )
    read = partial(_tokenize_documents, encoder, separator)
    pass_outputs, num_partitions = [], None
    while True:
        pack_fn = partial(
            _pack_partition,
            read,
            partial(rule.pack, last=num_partitions == 1),
            len(pass_outputs),
        )
        packed, metrics = materialize_with_metrics(
            map_batches(pending, pack_fn, from_arrow_schema(_PACKED_PIECE_SCHEMA)),
            last_task=F.max("left_by"),
        )
        if metrics["last_task"] is None:
            return reduce(DataFrame.union, [*pass_outputs, packed]).drop("left_by")
        pass_outputs.append(packed.where("left_by IS NULL"))
        num_partitions = metrics["last_task"] // _TASKS_PER_MERGE + 1
        pending = (
            packed.where("left_by IS NOT NULL")
            .repartitionById(
                num_partitions, F.expr(f"int(left_by DIV {_TASKS_PER_MERGE})")
            )
            .sortWithinPartitions("sequence_id", "offset")
        )
        read = _read_stored_pieces


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, padding: int = 0
) -> DataFrame:
    """Concatenate pieces from ``pack_documents`` into ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` is right-padded to ``capacity`` with the ``padding`` id, unless the token count is a
    power of two. Each aggregation group holds one sequence, so its size is bounded by the capacity.
    """
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_ids = F.rpad(
        "ids", capacity * _ID_BYTES, F.lit(padding.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each piece.

    The schema matches ``pack_documents``, with ``ids`` replaced by the checksum ``ids_crc32``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, load_codec(tokenizer)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _tokenize_documents(
    encoder: Broadcast, separator: int, batches: Batches
) -> Iterator[Piece]:
    for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        terminated_ids = np.insert(ids.astype("<u4"), offsets[1:], separator)
        encoded_docs = to_binary_array(
            terminated_ids, offsets + np.arange(len(offsets))
        )
        for doc_id, token_bytes in zip(
            batch["doc_id"].to_pylist(), encoded_docs.to_pylist()
        ):
            yield Piece(
                doc_id, 0, len(token_bytes) // _ID_BYTES, memoryview(token_bytes)
            )


def _read_stored_pieces(batches: Batches) -> Iterator[Piece]:
    for batch in batches:
        for *metadata, ids in zip(*(batch[name].to_pylist() for name in Piece._fields)):
            yield Piece(*metadata, memoryview(ids))


def _pack_partition(
    read: Callable[[Batches], Iterator[Piece]],
    pack: Callable[[Iterator[Piece]], Iterator[tuple[Window, bool]]],
    pass_number: int,
    batches: Batches,
) -> Batches:
    """Pack one partition's pieces, setting ``left_by`` to the partition id for open windows."""
    partition_id = TaskContext.get().partitionId()
    first_id = (pass_number << _TASK_BITS | partition_id) << _COUNT_BITS

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, (window, is_open) in enumerate(pack(read(batches)), first_id):
            offset = 0
            left_by = partition_id if is_open else None
            for piece in window.pieces:
                yield *piece[:-1], bytes(
                    piece.ids
                ), piece.length, sequence_id, offset, left_by
                offset += piece.length

    for chunk in batched(iter_rows(), _PIECES_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_PACKED_PIECE_SCHEMA
        )
