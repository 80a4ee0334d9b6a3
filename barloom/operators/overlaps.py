"""Lossless predictive compression of consecutive, overlapping windows.

Adjacent windows contain the same bars with slightly different scaling, so their bytes differ and
a general-purpose compressor finds no repeats. Instead, each feature is linearly predicted from the
previous window, and only the coefficients and the residuals of the float bit patterns are stored.
All values round-trip bit for bit; poorly predicted values just take more space.
"""

import zlib

import numpy as np

_WORD_DTYPE = np.dtype("<u4")
_HEADER_WORDS = 3


def compress_windows(windows: np.ndarray) -> bytes:
    """Compress a float32 array of shape (window, bar, feature)."""
    windows = np.ascontiguousarray(windows.swapaxes(1, 2), np.float32)
    overlap = windows[:-1, :, 1:]
    predicted = np.zeros_like(windows)
    with np.errstate(all="ignore"):
        coefficients = _fit_linear_predictors(
            overlap.astype(np.float64), windows[1:, :, :-1]
        )
        predicted[1:, :, :-1] = _predict(overlap, *coefficients)
    residuals = windows.view(np.int32) - predicted.view(np.int32)
    # ZigZag encoding moves the sign to the lowest bit, so the upper bytes of small residuals are zero.
    sections = (
        np.array(windows.shape, np.int32),
        coefficients,
        (residuals << 1) ^ (residuals >> 31),
    )
    words = np.concatenate(
        [section.ravel().view(np.uint32) for section in sections], dtype=_WORD_DTYPE
    )
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        compressor.compress(
            words.view(np.uint8).reshape(-1, _WORD_DTYPE.itemsize).T.tobytes()
        )
        + compressor.flush()
    )


def decompress_windows(compressed: bytes) -> np.ndarray:
    """Restore the original windows from the output of ``compress_windows``."""
    byte_planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(
        _WORD_DTYPE.itemsize, -1
    )
    shape, words = np.split(
        np.stack(byte_planes, axis=1).view(_WORD_DTYPE).ravel().astype(np.uint32),
        [_HEADER_WORDS],
    )
    num_windows, num_features, num_bars = shape.tolist()
    coefficients, zigzag_residuals = np.split(
        words, [2 * (num_windows - 1) * num_features]
    )
    slopes, intercepts = coefficients.view(np.float32).reshape(
        2, num_windows - 1, num_features, 1
    )
    bits = ((zigzag_residuals >> 1) ^ -(zigzag_residuals & 1)).reshape(
        num_windows, num_features, num_bars
    )
    windows = bits.view(np.float32)
    with np.errstate(all="ignore"):
        for overlap, next_bits, slope, intercept in zip(
            windows[:-1, :, 1:], bits[1:, :, :-1], slopes, intercepts
        ):
            next_bits += _predict(overlap, slope, intercept).view(np.uint32)
    return windows.swapaxes(1, 2)


def _fit_linear_predictors(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    """Fit least-squares slopes and intercepts that predict ``current - previous`` from ``previous`` along the last axis."""
    sum_kwargs = {"axis": -1, "keepdims": True}
    delta = current - previous
    num_bars = previous.shape[-1]
    mean = previous.sum(**sum_kwargs) / num_bars
    centred = previous - mean
    slope = np.nan_to_num(
        (centred * delta).sum(**sum_kwargs) / (centred * centred).sum(**sum_kwargs)
    )
    return np.stack([slope, delta.sum(**sum_kwargs) / num_bars - slope * mean]).astype(
        np.float32
    )


def _predict(
    previous: np.ndarray, slope: np.ndarray, intercept: np.ndarray
) -> np.ndarray:
    # The encoder and decoder must match bit for bit on any machine, so avoid axis reductions and NaN outputs.
    previous = previous.astype(np.float64)
    predicted = (previous + (previous * slope + intercept)).astype(np.float32)
    predicted[np.isnan(predicted)] = 0
    return predicted
