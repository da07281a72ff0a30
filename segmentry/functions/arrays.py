"""Array helpers and conversions between Arrow and numpy, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CACHE_BLOCK_VALUES = 2**17


def flat(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Flatten a list column into a single array of its elements."""
    return (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).flatten()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return np.asarray(flat(column)).reshape(len(column), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_vector_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices


def places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices, like ``np.unique`` but sorting only distinct values."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(np.asarray(encoded.dictionary), return_inverse=True)
    return distinct, inverse[np.asarray(encoded.indices)]


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position in that list, for flattened lists of the given lengths."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(lengths) - lengths)[parent_indices],
    )


def iter_cache_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Yield consecutive row slices sized to fit in the CPU cache."""
    step = max(_CACHE_BLOCK_VALUES // values_per_row, 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
