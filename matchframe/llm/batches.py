"""Helpers for processing Arrow batches of documents in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from matchframe.llm.frames import limit_arrow_batch_bytes

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 * 2**20


def limit_batches_to_slice_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at :data:`SLICE_BYTES` for actions in this context; :func:`slice_batches` needs no more."""
    return limit_arrow_batch_bytes(spark, SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices holding about ``target_bytes`` of ``text_col`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            [*run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate_runs(
    lookup_table: pa.Array, indices: np.ndarray | pa.Array, run_offsets: np.ndarray
) -> pa.Array:
    """Take ``indices`` from a binary ``lookup_table`` and concatenate values between consecutive ``run_offsets``."""
    data, offsets = bytes_and_offsets(lookup_table.take(indices))
    return binary_array(data, offsets[run_offsets])


def python_values(values: pa.Array) -> list:
    """Convert an Arrow array to a list, several times faster than ``to_pylist``. Numeric lists become NumPy arrays."""
    return values.to_numpy(zero_copy_only=False).tolist()
