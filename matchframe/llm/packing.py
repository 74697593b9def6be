"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of open windows (bins). Each piece goes to the best-fitting window; if none
fits, the fullest is emitted to make room. Only the windows still open at the end are shuffled, to be merged
with those of neighbouring partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, islice, repeat
from operator import attrgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import Batches
from matchframe.llm.frames import limit_arrow_batch_bytes, checkpoint_to_storage
from matchframe.llm.token_streams import ID_TYPE, TokenStream

CAPACITY = 1024
PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
]
_NUMERIC_COLUMNS = [*PIECE_COLUMNS[:-1], "merge_group"]
_SCHEMA = ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
_LONGEST_FIRST = [
    (name, "descending") for name in ("length", "doc_id", "start", "doc_tokens", "ids")
]
_PARTITIONS_PER_MERGE = 64
# Keep batches small: texts, token ids and pieces are all in memory at once, in both the JVM and Python.
_BATCH_BYTES = 3_500_000
_PIECES_PER_BATCH = 500
_FREE_SPACE_KEY = attrgetter("room")


@dataclass
class Piece:
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    def __len__(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        byte_offset = length * ID_TYPE.itemsize
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:byte_offset])
        return head, Piece(
            self.doc_id, self.start + length, self.doc_tokens, self.ids[byte_offset:]
        )


@dataclass
class Window:
    """A sequence being packed, with ``room`` tokens of free space."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        length = min(self.room, len(piece))
        head, remainder = piece.cut(length)
        self.pieces.append(head)
        self.room -= length
        return remainder


class BestFitPacker:
    """Best-fit bin packer holding at most ``open_windows`` windows, sorted fullest first.

    If a window would be emitted with more than ``max_padding`` tokens of free space, a piece is split to fill it.
    """

    def __init__(self, capacity: int, open_windows: int, max_padding: int):
        self._capacity = capacity
        self._open_windows = open_windows
        self._max_padding = max_padding
        self.windows: list[Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces in input order, yielding windows as they close."""
        for piece in pieces:
            while len(piece):
                window = self._window_for(len(piece))
                if window.room >= len(piece) or window.room > self._max_padding:
                    piece = window.take(piece)
                if window.room and not len(piece):
                    insort(self.windows, window, key=_FREE_SPACE_KEY)
                else:
                    yield window

    def drain(self) -> Iterator[Window]:
        """Flush open windows, filling the fullest from the emptiest so that only the last can be underfilled."""
        while self.windows:
            window = self.windows.pop(0)
            while window.room > self._max_padding and self.windows:
                source_window = self.windows.pop()
                piece = source_window.pieces.pop()
                source_window.room += len(piece)
                if len(remainder := window.take(piece)):
                    source_window.take(remainder)
                if source_window.pieces:
                    self.windows.append(source_window)
            yield window

    def _window_for(self, length: int) -> Window:
        """Pop the best fit, else open a window if under the limit or the piece would fill it, else pop the fullest."""
        best_idx = bisect_left(self.windows, length, key=_FREE_SPACE_KEY)
        if best_idx < len(self.windows):
            return self.windows.pop(best_idx)
        if length >= self._capacity or len(self.windows) < self._open_windows:
            return Window(self._capacity)
        return self.windows.pop(0)


def pack(
    docs: DataFrame,
    tokens: TokenStream | None,
    capacity: int = CAPACITY,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset.

    Texts are tokenized with ``tokens``. If it is None, ``docs`` must already have a binary ``ids`` column.

    Returns one row of :data:`PIECE_COLUMNS` per piece: ``length`` of its document's ``doc_tokens`` tokens, beginning
    at ``start`` and placed at ``offset`` in sequence ``sequence_id``. Every token is in exactly one piece, and
    sequences have no gaps. All but one sequence per 64 partitions are within ``max_padding`` tokens of ``capacity``.
    A higher ``max_padding`` splits fewer documents.

    Long documents span as many sequences as needed. Null or empty ``ids`` produce no pieces. Duplicate rows and rows
    with a null ``doc_id`` are packed normally. Ties between windows go to the least recently used.
    Other columns are ignored, so their names can't conflict. Empty input returns no rows.
    """
    if not 0 <= max_padding < capacity or open_windows < 1:
        raise ValueError(
            "padding must be from 0 to below the capacity, and there must be an open window"
        )

    def pack_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        packer = BestFitPacker(capacity, open_windows, max_padding)
        merge_group = partition_id // _PARTITIONS_PER_MERGE
        yield from _rows(
            packer.place(_documents_to_pieces(batches)),
            count((2 * partition_id) << 32),
            merge_group,
        )
        yield from _rows(packer.windows, repeat(None), merge_group)

    def merge_open_windows(unassigned: pa.Table) -> pa.Table:
        merge_group = unassigned["merge_group"][0].as_py()
        packer = BestFitPacker(capacity, open_windows, max_padding)
        windows = chain(
            packer.place(_rows_to_pieces(unassigned.sort_by(_LONGEST_FIRST))),
            packer.drain(),
        )
        return pa.Table.from_batches(
            _rows(windows, count((2 * merge_group + 1) << 32), merge_group)
        )

    if tokens:
        packed = tokens.tokenize(docs, pack_partition, _SCHEMA)
    else:
        packed = docs.select("doc_id", "ids").mapInArrow(pack_partition, _SCHEMA)
    # Checkpoint so assignments can't change if a task is recomputed with a different row order.
    with limit_arrow_batch_bytes(docs.sparkSession, _BATCH_BYTES):
        packed = checkpoint_to_storage(packed)
    merged = (
        packed.filter(F.isnull("sequence_id"))
        .groupBy("merge_group")
        .applyInArrow(merge_open_windows, _SCHEMA)
    )
    return packed.filter(F.isnotnull("sequence_id")).union(merged).select(PIECE_COLUMNS)


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, padding to ``capacity`` unless ``n_tokens`` is a power of 2."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated.alias("ids")
    )
    padded = F.rpad(
        "ids",
        capacity * ID_TYPE.itemsize,
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def _documents_to_pieces(batches: Batches) -> Iterator[Piece]:
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), batch["ids"].fill_null(b"").to_pylist()
        ):
            yield Piece(doc_id, 0, len(ids) // ID_TYPE.itemsize, memoryview(ids))


def _rows_to_pieces(table: pa.Table) -> Iterator[Piece]:
    return (
        Piece(row["doc_id"], row["start"], row["doc_tokens"], memoryview(row["ids"]))
        for row in table.to_pylist()
    )


def _rows(
    windows: Iterable[Window], sequence_ids: Iterable[int | None], merge_group: int
) -> Batches:
    def iter_records() -> Iterator[tuple]:
        for window, sequence_id in zip(windows, sequence_ids):
            offset = 0
            for piece in window.pieces:
                yield piece.doc_id, piece.start, len(
                    piece
                ), piece.doc_tokens, sequence_id, offset, merge_group, piece.ids
                offset += len(piece)

    records = iter_records()
    while batch_records := list(islice(records, _PIECES_PER_BATCH)):
        *numeric_columns, ids = zip(*batch_records)
        # Copy to bytes because PyArrow never releases a memoryview it has converted.
        columns = [
            *[pa.array(column, pa.int64()) for column in numeric_columns],
            pa.array([bytes(view) for view in ids]),
        ]
        yield pa.record_batch(columns, [*_NUMERIC_COLUMNS, "ids"])
