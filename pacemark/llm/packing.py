"""Pack documents into fixed-length training sequences using bounded-space online bin packing.

Each task keeps a fixed number of windows (bins) open and assigns every piece to the best-fitting one.
If a piece fits in none, the fullest window is emitted. Windows still open at the end are merged, first
within the task and then with the leftovers of other tasks. Only the cross-task merge requires a shuffle.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pacemark.llm.tokens import ENCODE_SLICE_BYTES, TOKEN_DTYPE, Encoder
from pacemark.llm.workers import map_batches, text_slices, sanitized_text
from pacemark.sources.files import stash

_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)
_TASKS_PER_MERGE = 64
_MIN_FREE_FRACTION_TO_MERGE = 0.01
_WINDOWS_PER_BATCH = 256

# A sequence id stores the partition id above these low bits. The highest of the low bits flags a merged sequence.
_SEQUENCE_BITS = 36

_LENGTH = attrgetter("length")
_ROOM = attrgetter("room")


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * TOKEN_DTYPE.itemsize : stop * TOKEN_DTYPE.itemsize]
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            len(ids) // TOKEN_DTYPE.itemsize,
            ids,
        )


class Window:
    """A bin that accumulates the pieces of one sequence."""

    def __init__(self, capacity: int):
        self.pieces: list[Piece] = []
        self.room = capacity
        self.leftover = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length

    def top_up(self, piece: Piece) -> Piece:
        """Fill the window with a prefix of an oversized piece and return the remainder."""
        free_tokens = self.room
        self.add(piece.part(0, free_tokens))
        return piece.part(free_tokens, piece.length)


def pack(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens and return one row per piece.

    A piece is a slice of ``length`` tokens beginning at ``start`` in document ``doc_id``, which has ``doc_tokens``
    in total. Its tokens are stored in ``ids`` and placed at ``offset`` in sequence ``sequence_id``. A document is
    split only if it is longer than a sequence, or to fill a window that would otherwise need more than
    ``max_padding`` padding tokens. With ``max_padding=capacity``, a document that fits in a sequence is never split.

    Every row is packed independently, including duplicates and rows with null ids. A null or empty text becomes a
    single EOS token. Ties go to the least recently updated window. Empty input produces no pieces. Sequence ids
    are unique but not consecutive, and depend on how ``docs`` is partitioned.
    """
    if min(capacity, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding must not be negative"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_online(
            _tokenize_into_pieces(batches, encoder, capacity),
            capacity,
            open_windows,
            max_padding,
        )
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        return _windows_to_batches(
            _merge_local_leftovers(windows, capacity, max_padding), first_id
        )

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pieces = [Piece(**row) for row in group.select(Piece._fields).to_pylist()]
        first_id = group["sequence_id"][0].as_py() | 1 << (_SEQUENCE_BITS - 1)
        return pa.Table.from_batches(
            _windows_to_batches(
                merge_leftovers(pieces, capacity, max_padding), first_id
            )
        )

    schema = from_arrow_schema(_PACKED_PIECE_SCHEMA).toDDL()
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    packed = stash(map_batches(texts, pack_partition, schema))
    # Each group holds at most ``_TASKS_PER_MERGE * open_windows`` windows, regardless of corpus size.
    merged = (
        packed.where("leftover")
        .withColumn(
            "tasks",
            expr(f"shiftright(sequence_id, {_SEQUENCE_BITS}) DIV {_TASKS_PER_MERGE}"),
        )
        .groupBy("tasks")
        .applyInArrow(merge_group, schema)
    )
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble ``pack`` output into sequences, with ``ids`` padded to ``capacity`` and piece ``lengths`` for masking."""
    padding = lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * TOKEN_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_online(
    pieces: Iterable[Piece], capacity: int, open_windows: int, max_padding: int
) -> Iterator[Window]:
    """Pack by best fit with at most ``open_windows`` open windows. Any still open are yielded last, as leftovers."""
    windows: list[Window] = []
    for piece in pieces:
        best_index = bisect_left(windows, piece.length, key=_ROOM)
        if best_index == open_windows and piece.length < capacity:
            fullest = windows.pop(0)
            if fullest.room > max_padding:
                piece = fullest.top_up(piece)
            yield fullest
            best_index = bisect_left(windows, piece.length, key=_ROOM)
        window = (
            windows.pop(best_index) if best_index < len(windows) else Window(capacity)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=_ROOM)
        else:
            yield window
    for window in windows:
        window.leftover = True
        yield window


def merge_leftovers(
    pieces: list[Piece], capacity: int, max_padding: int
) -> Iterator[Window]:
    """Fill windows one at a time, greedily adding the longest piece that still fits."""
    pieces = sorted(pieces, key=_LENGTH)
    while pieces:
        window = Window(capacity)
        while num_fitting := bisect_right(pieces, window.room, key=_LENGTH):
            window.add(pieces.pop(num_fitting - 1))
        if pieces and window.room > max_padding:
            insort(pieces, window.top_up(pieces.pop(0)), key=_LENGTH)
        yield window


def _merge_local_leftovers(
    windows: Iterable[Window], capacity: int, max_padding: int
) -> Iterator[Window]:
    """Merge one task's leftovers. Windows that still have significant free space (usually one) remain leftovers."""
    pieces = []
    for window in windows:
        if window.leftover:
            pieces += window.pieces
        else:
            yield window
    for window in merge_leftovers(pieces, capacity, max_padding):
        window.leftover = window.room > min(
            max_padding, _MIN_FREE_FRACTION_TO_MERGE * capacity
        )
        yield window


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[Piece]:
    for batch in batches:
        for chunk in text_slices(batch["text"], ENCODE_SLICE_BYTES):
            encoded = encoder(batch["text"][chunk]).to_pylist()
            for doc_id, ids in zip(
                batch["doc_id"][chunk].to_pylist(), encoded, strict=True
            ):
                num_tokens = len(ids) // TOKEN_DTYPE.itemsize
                full_doc = Piece(doc_id, num_tokens, 0, num_tokens, ids)
                yield from (
                    full_doc.part(start, start + capacity)
                    for start in range(0, num_tokens, capacity)
                )


def _windows_to_batches(
    windows: Iterable[Window], first_id: int
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(zip(count(first_id), windows), _WINDOWS_PER_BATCH):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, sequence_id, offset, window.leftover))
                offset += piece.length
        yield pa.record_batch(list(zip(*rows, strict=True)), _PACKED_PIECE_SCHEMA)
