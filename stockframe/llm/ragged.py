"""Ragged arrays stored as a flat NumPy array plus offsets, with zero-copy conversion to and from Arrow.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and ``offsets`` starts at 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def filter_values(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row. ``values`` is reordered in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return filter_values(values, offsets, is_first[:-1])


def from_binary(
    cells: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View an Arrow string or binary array as rows of ``dtype``. The array must not contain nulls."""
    is_large = pa.types.is_large_string(cells.type) or pa.types.is_large_binary(
        cells.type
    )
    _, offsets_buffer, data_buffer = cells.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        cells.offset + len(cells) + 1,
    )
    offsets = offsets[cells.offset :].astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_lists(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to values and offsets. Null lists become empty rows."""
    lengths = cells.value_lengths().fill_null(0).to_numpy()
    return cells.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_rows(
    table: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``indices``, concatenate the lists at those positions in ``table``."""
    values, list_offsets = from_lists(table.take(indices))
    return values, list_offsets[offsets]


def spans(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of whole rows with at most ``max_values`` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_rows(
    values: np.ndarray, offsets: np.ndarray, row_slice: slice
) -> tuple[np.ndarray, np.ndarray]:
    slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
    return (
        values[slice_offsets[0] : slice_offsets[-1]],
        slice_offsets - slice_offsets[0],
    )


def iter_slices(cells: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split a string or binary array into slices of about ``target_bytes`` to bound intermediate array sizes."""
    return (
        cells[row_slice] for row_slice in spans(from_binary(cells)[1], target_bytes)
    )
