import numpy as np
import pytest

from barloom.operators.overlaps import compress_windows, decompress_windows

_FLOAT32_INFO = np.finfo(np.float32)
EDGE_CASE_FLOATS = np.array(
    [
        0,
        -0.0,
        1,
        np.nan,
        np.inf,
        -np.inf,
        _FLOAT32_INFO.max,
        _FLOAT32_INFO.min,
        _FLOAT32_INFO.smallest_subnormal,
    ],
    "f4",
)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (1, 60, 8), (5, 1, 3), (2, 2, 1), (256, 45, 12)]
)
def test_compression_round_trip_is_bit_exact(shape):
    rng = np.random.default_rng(2)
    random_bit_patterns = rng.integers(0, 2**32, shape, np.uint32).view(np.float32)
    for windows in (
        random_bit_patterns,
        rng.choice(EDGE_CASE_FLOATS, shape),
        rng.random(shape, np.float32),
        np.ones(shape, "f4"),
    ):
        restored = decompress_windows(compress_windows(windows))
        assert (restored.shape, restored.dtype) == (shape, np.float32)
        assert restored.tobytes() == windows.tobytes()
