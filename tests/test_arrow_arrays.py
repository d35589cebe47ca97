import numpy as np
import pyarrow as pa
import pytest

from worthline.ml.arrow_arrays import (
    to_arrow_array,
    as_numpy,
    to_singleton_binary_array,
)


@pytest.mark.parametrize("values", [[1, 2, 3], [0.5, 1.5, None], [1, None, 3], [0.5]])
def test_as_numpy_matches_pyarrow_on_sliced_arrays(values):
    sliced_array = pa.array(values)[1:]
    expected = sliced_array.to_numpy(zero_copy_only=False)
    np.testing.assert_array_equal(as_numpy(sliced_array), expected, strict=True)


def test_array_construction_matches_pyarrow():
    for values in (np.arange(9.0)[::2], np.arange(3, dtype=np.int32), np.empty(0)):
        assert to_arrow_array(values) == pa.array(values)
    for content in (b"", b"a\0b"):
        assert to_singleton_binary_array(content) == pa.array([content])
