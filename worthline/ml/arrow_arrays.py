"""Convert arrays between Arrow and NumPy without importing pandas.

PyArrow's standard conversions import pandas, which then uses a third of a worker's memory. PyArrow
itself is imported lazily, since tree-training workers load this module but never need PyArrow.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    import pyarrow as pa


def as_numpy(numbers: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow array to NumPy, with nulls as NaN. Treat the result as read-only."""
    return (
        numbers.to_numpy(zero_copy_only=False)
        if numbers.null_count
        else np.from_dlpack(numbers)
    )


def to_arrow_array(numbers: np.ndarray) -> pa.Array:
    """Convert a 1-D numeric NumPy array to an Arrow array."""
    import pyarrow as pa

    buffer = pa.py_buffer(np.ascontiguousarray(numbers))
    return pa.Array.from_buffers(
        pa.from_numpy_dtype(numbers.dtype), len(numbers), [None, buffer]
    )


def to_singleton_binary_array(content: bytes) -> pa.Array:
    """Wrap ``content`` in a single-element Arrow binary array."""
    import pyarrow as pa

    _, offsets = to_arrow_array(np.array([0, len(content)], np.int32)).buffers()
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, pa.py_buffer(content)])
