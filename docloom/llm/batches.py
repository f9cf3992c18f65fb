"""Arrow batches as flat numpy arrays, for the operators that do their arithmetic inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**18


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``size`` bytes of ``text``, so that work arrays don't grow with the batch."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        cuts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the bounds between the values, from 0 to the total."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shifts + np.arange(len(shifts))


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))
