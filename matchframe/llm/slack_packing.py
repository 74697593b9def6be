"""Bin packing of whole documents into sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so packing is planned on a length histogram, whose size is bounded by the
sequence capacity regardless of corpus size. Each bin starts with the longest remaining piece (Fleszar and Hindi, 2002),
and a bitset subset sum finds the best fill. That pattern is repeated for as many bins as the remaining pieces allow.
Each piece is then assigned a position from its rank among pieces of the same length.

The plan is global, so the number of sequences doesn't depend on how the corpus is partitioned.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.batches import (
    Batches,
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    limit_batches_to_slice_size,
)
from matchframe.llm.frames import checkpoint_to_storage, checkpoint_ids
from matchframe.llm.token_streams import ID_TYPE, TokenStream
from matchframe.sources.constants import create_literal_df

CAPACITY = 2048
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, part int, rank_in_part bigint, ids binary"
_RUNS_SCHEMA = "length bigint, first_rank bigint, pieces bigint, per_bin bigint, first_bin bigint, first_offset bigint"


def pack_tightly(
    docs: DataFrame, token_stream: TokenStream | None, capacity: int = CAPACITY
) -> DataFrame:
    """Pack documents into sequences, splitting only those longer than ``capacity``.

    Texts are tokenized with ``token_stream``; if it is None, rows must already have binary ``ids``. The only other
    column read is ``doc_id``, so extra columns can't cause name collisions. A long document is split into pieces of
    ``capacity`` tokens, of which the first may be shorter.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token in the document, its
    ``length``, its token ``ids`` and their checksum ``ids_crc32``, and its ``offset`` in sequence ``sequence_id``.
    Sequences are numbered from 0 and have no gaps. They are ordered by longest piece, so shuffle them before training.

    Null text is treated as empty; null or empty ``ids`` produce no pieces, and empty input returns no rows. Duplicate
    rows and rows with a null ``doc_id`` are packed normally. Pieces of equal length are placed in input order.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def split_docs(batches: Batches) -> Batches:
        return _split_documents(batches, capacity, TaskContext.get().partitionId())

    # Checkpoint the pieces so their ranks can't change if a task is rerun with a different row order.
    with limit_batches_to_slice_size(docs.sparkSession):
        pieces = (
            token_stream.tokenize(docs, split_docs, _PIECES_SCHEMA)
            if token_stream
            else docs["doc_id", "ids"].mapInArrow(split_docs, _PIECES_SCHEMA)
        )
        pieces = checkpoint_to_storage(pieces.withColumn("ids_crc32", F.crc32("ids")))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("held"))
    rank_offset = F.sum("held").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("held")
    counts = checkpoint_ids(counts.withColumn("in_earlier_parts", rank_offset))

    histogram = dict(counts.groupBy("length").agg(F.sum("held")).collect())
    runs = create_literal_df(
        docs.sparkSession, list(_runs(histogram, capacity)), _RUNS_SCHEMA
    )
    rank_in_run = (
        F.col("in_earlier_parts") + F.col("rank_in_part") - F.col("first_rank")
    )
    candidates = (
        pieces.join(counts, ["length", "part"])
        .join(F.broadcast(runs), "length")
        .withColumn("place", rank_in_run)
    )
    return candidates.filter("place >= 0 AND place < pieces").selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "first_bin + place div per_bin AS sequence_id",
        "first_offset + place % per_bin * length AS offset",
        "ids",
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) with the number of bins that use it.

    After each pattern, some length has fewer pieces left than one bin used, and less than half its previous count.
    There are therefore fewer than ``3 * capacity`` patterns, regardless of the counts in ``histogram``.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * n_bins for length, count in pattern.items()}
        )
        yield pattern, n_bins


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the count of each ``available`` length that gives the largest total within ``capacity``.

    Bit ``n`` of the bitset is set if ``n`` is a reachable sum of the lengths seen so far. Earlier lengths are
    preferred, so passing the longest first saves short pieces for gaps that nothing else can fill.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in _binary_split_counts(available, capacity):
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_counts(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into groups of 1, 2, 4 and so on, which can be combined into any count that fits."""
    for length, count in available.items():
        count = min(count, capacity // length)
        group_size = 1
        while count > 0:
            yield length, min(group_size, count)
            count = count - group_size
            group_size = 2 * group_size


def _runs(histogram: Mapping[int, int], capacity: int) -> Iterator[dict[str, int]]:
    """Yield the plan as runs, each mapping consecutive ranks of one length to the same offsets in consecutive bins."""
    next_rank, first_bin = Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank_range = {
                "length": length,
                "first_rank": next_rank[length],
                "pieces": count * n_bins,
            }
            yield {
                **rank_range,
                "per_bin": count,
                "first_bin": first_bin,
                "first_offset": offset,
            }
            next_rank[length] += count * n_bins
            offset += count * length
        first_bin += n_bins


def _split_documents(batches: Batches, capacity: int, partition_id: int) -> Batches:
    """Split one partition's documents without copying their token ids, and rank the pieces within each length."""
    next_rank = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        data, offsets = bytes_and_offsets(batch["ids"].fill_null(b""))
        doc_lengths = np.diff(offsets).astype(np.int64) // ID_TYPE.itemsize
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        histogram = np.bincount(lengths, minlength=len(next_rank))
        ranks = (
            lengths.argsort(kind="stable").argsort()
            - lengths_to_offsets(histogram)[lengths]
            + next_rank[lengths]
        )
        next_rank += histogram
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices).cast(pa.int64()),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "part": np.full(len(doc_indices), partition_id, np.int32),
                "rank_in_part": ranks,
                "ids": binary_array(
                    data, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }
        )
