"""Compute indicators over a sliding frame of the latest 400 bars, matching a live terminal.

Every moving average restarts with each frame, including those inside ADX, so frames cannot
share running state. Spark partitions the series into overlapping blocks, and each block's
frames are evaluated with vectorized NumPy operations.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from barloom.operators.bars import INDICATOR_INPUTS, POLLED_SERIES, POLLED_BAR_KEY
from barloom.operators.groups import GroupBatch, map_groups
from barloom.operators.indicators import (
    EPSILON,
    MACD_FAST_SPAN,
    MACD_SLOW_SPAN,
    MAIN_SPAN,
    OSCILLATOR_SPAN,
    PRICE_SPANS,
    VOLUME_BARS,
)
from barloom.operators.relational import with_columns, newest, select_columns, top
from barloom.operators.series import SeriesSpec, running_max, total
from barloom.operators.smoothing import decay_factor
from barloom.sources.schemas import EMA_SPANS, INDICATOR_COLUMNS

FRAME_BARS = 400

_FRAMES_PER_BATCH = 32
_OUTPUT_SCHEMA = "frame_bars int, " + ", ".join(
    f"{name} double" for name in INDICATOR_COLUMNS
)


def get_latest_frame(bars: DataFrame) -> DataFrame:
    """Return the latest 400 bars of each series, ranked by ``place`` (1 is the most recent)."""
    return top(bars, POLLED_SERIES.keys, "bar_ts DESC", FRAME_BARS)


def compute_trailing_indicators(bars: DataFrame) -> DataFrame:
    """Compute indicators for every bar over the frame ending at that bar."""
    blocks = select_columns(
        POLLED_SERIES.blocks(bars, before=FRAME_BARS - 1),
        *POLLED_BAR_KEY,
        *INDICATOR_INPUTS,
        "block",
        "is_own",
    )
    return _evaluate_frames(
        blocks, POLLED_SERIES.block_keys, "bar_ts", "is_own", POLLED_BAR_KEY
    )


def compute_latest_indicators(frames: DataFrame) -> DataFrame:
    """Compute indicators for the latest bar of each series, given the output of ``get_latest_frame``."""
    return _evaluate_frames(
        frames, POLLED_SERIES.keys, "bar_ts", "place = 1", POLLED_BAR_KEY
    )


def compute_published_indicators(
    series: SeriesSpec, polls: DataFrame, wanted: str = "true"
) -> DataFrame:
    """Compute point-in-time indicators for each publication (a poll that delivers a newer bar).

    ``series`` orders the polls by poll_id. A bar is only revised or backfilled after a bar at
    least as recent has been published. A frame therefore depends only on the polls since the
    400th most recent publication, so blocks can be partitioned by publication count.
    """
    polls = series.scan(polls, newest_ts=running_max("bar_ts", before=True))
    polls = select_columns(
        polls, "*", is_published="coalesce(bar_ts > newest_ts, true)", is_wanted=wanted
    )
    polls = series.scan(polls, position=total("int(is_published)"))

    # Between publications, only the last version of each of the latest 400 bars can appear in a frame.
    interval_keys = (*series.keys, "position", "is_published")
    polls = newest(
        polls,
        (*interval_keys, "bar_ts"),
        "poll_id",
        ("poll_id", "is_wanted", *INDICATOR_INPUTS),
    )
    polls = top(polls, interval_keys, "bar_ts DESC", FRAME_BARS)

    blocks = series.blocks(polls, before=FRAME_BARS - 1)
    keep_columns = (*series.keys, "bar_ts", "poll_id")
    return _evaluate_frames(
        blocks,
        series.block_keys,
        "poll_id",
        "is_own AND is_published AND is_wanted",
        keep_columns,
    )


def _evaluate_frames(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    wanted: str,
    keep_columns: Sequence[str],
) -> DataFrame:
    return map_groups(
        with_columns(rows, is_wanted=wanted),
        keys,
        order_by,
        _frame_kernel,
        (*keep_columns, "close_price"),
        _OUTPUT_SCHEMA,
    )


def _frame_kernel(pack: GroupBatch) -> Iterator[tuple[np.ndarray, dict]]:
    target_indices = np.flatnonzero(pack["is_wanted"])
    if len(target_indices):
        links, frames = _build_point_in_time_frames(
            pack["bar_ts"].astype(np.int64), pack["is_wanted"]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            indicators = _compute_frame_indicators(
                _compute_average_inputs(pack, *links.T), frames
            )
        yield target_indices, indicators


def _build_point_in_time_frames(
    timestamps: np.ndarray, is_target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the frame as of each target row, which must deliver a newer bar.

    Only revised and late-arriving bars are processed individually. A *link* pairs a row index
    with that of the previous bar, or -1 if there is none. Returns all links and each frame's
    link indices, oldest first and left-padded with -1.
    """
    num_rows = len(timestamps)
    # Link r pairs row r with its previous bar, link num_rows + r has no predecessor, and corrected links come last.
    previous_indices = np.arange(-1, num_rows - 1)
    corrected_links = []
    seen_timestamps = []
    latest_versions = []
    active_links = array("i", [-1] * FRAME_BARS)
    frames = []
    is_newest = np.append(True, timestamps[1:] > np.maximum.accumulate(timestamps)[:-1])
    for start, end in pairwise([-1, *np.flatnonzero(~is_newest).tolist(), num_rows]):
        if start >= 0:
            bar_index = bisect_left(seen_timestamps, timestamps[start])
            if seen_timestamps[bar_index] != timestamps[start]:
                seen_timestamps.insert(bar_index, timestamps[start])
                latest_versions.insert(bar_index, start)
                active_links.insert(FRAME_BARS + bar_index, -1)
            latest_versions[bar_index] = start
            for i in range(bar_index, min(bar_index + 2, len(latest_versions))):
                active_links[FRAME_BARS + i] = 2 * num_rows + len(corrected_links)
                corrected_links.append(
                    (latest_versions[i], latest_versions[i - 1] if i else -1)
                )
        if start + 1 < end:
            previous_indices[start + 1] = latest_versions[-1] if latest_versions else -1
            seen_timestamps.extend(timestamps[start + 1 : end].tolist())
            latest_versions.extend(range(start + 1, end))
            active_links.extend(range(start + 1, end))
            recent_links = active_links[-(end - start + FRAME_BARS - 2) :]
            windows = np.ndarray(
                (end - start - 1, FRAME_BARS),
                np.int32,
                recent_links,
                strides=(recent_links.itemsize,) * 2,
            )
            frames.append(windows[is_target[start + 1 : end]])

    links = np.column_stack(
        [
            np.tile(np.arange(num_rows), 2),
            np.append(previous_indices, np.full(num_rows, -1)),
        ]
    )
    links = np.vstack([links, np.array(corrected_links, np.int64).reshape(-1, 2)])
    frames = np.concatenate(frames)
    frames[:, 0] = np.where(frames[:, 0] < 0, -1, num_rows + links[frames[:, 0], 0])
    return links, frames


def _compute_average_inputs(
    pack: GroupBatch, current: np.ndarray, previous: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each link's moving-average inputs, with a trailing zero for the padding index (-1)."""
    high, low, close, volume = (pack[name] for name in INDICATOR_INPUTS)
    has_previous = previous >= 0
    close_change, up_move, down_move = (
        has_previous * (prices[current] - prices[previous])
        for prices in (close, high, -low)
    )
    gap = np.maximum(
        np.abs(high[current] - close[previous]), np.abs(low[current] - close[previous])
    )
    inputs = {
        "bar": np.ones(len(current)),
        "close": close[current],
        "gain": np.maximum(close_change, 0),
        "loss": np.maximum(-close_change, 0),
        "range": np.maximum(
            high[current] - low[current], np.where(has_previous, gap, -np.inf)
        ),
        "advance": up_move * (up_move > np.maximum(down_move, 0)),
        "decline": down_move * (down_move > np.maximum(up_move, 0)),
        "volume": volume[current],
    }
    return {name: np.append(values, 0.0) for name, values in inputs.items()}


def _compute_frame_indicators(
    inputs: dict[str, np.ndarray], frames: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute indicators for the last bar of each frame. Undefined values are NaN."""
    age = np.arange(FRAME_BARS - 1, -1, -1)
    weights = {
        (span, 0): decay_factor(span) ** age for span in (*PRICE_SPANS, OSCILLATOR_SPAN)
    }
    weights |= {
        (span, 1): weights[span, 0] * (age > 0) for span in (MAIN_SPAN, OSCILLATOR_SPAN)
    }
    weights |= {"all": age >= 0, "volume": age < VOLUME_BARS}
    weight_matrix = np.array(list(weights.values()))
    input_matrix = np.column_stack(list(inputs.values()))
    adx_weights = np.column_stack([weights[OSCILLATOR_SPAN, lag] for lag in (0, 1)])

    # ADX needs the directional index (DX) at every bar of a frame. Its common factors cancel,
    # leaving the ratio of two cumulative sums.
    net_dm = inputs["advance"] - inputs["decline"]
    gross_dm = (
        inputs["advance"]
        + inputs["decline"]
        + EPSILON * (inputs["range"] + EPSILON * inputs["bar"]) / 100
    )
    weighted_sums, dx_sums = [], []
    for start in range(0, len(frames), _FRAMES_PER_BATCH):
        batch = frames[start : start + _FRAMES_PER_BATCH]
        weighted_sums.append(weight_matrix @ input_matrix.take(batch, axis=0))
        net_cumsum, gross_cumsum = (
            np.cumsum(dm.take(batch) * weights[OSCILLATOR_SPAN, 0], axis=1)
            for dm in (net_dm, gross_dm)
        )
        dx_sums.append(
            np.divide(
                np.abs(net_cumsum), gross_cumsum, out=net_cumsum, where=batch >= 0
            )
            @ adx_weights
        )
    totals = {
        key: dict(zip(inputs, input_sums))
        for key, input_sums in zip(
            weights, np.concatenate(weighted_sums).transpose(1, 2, 0)
        )
    }

    def ema(name: str, span: int = OSCILLATOR_SPAN, lag: int = 0) -> np.ndarray:
        return totals[span, lag][name] / totals[span, lag]["bar"]

    rsi = [
        100 - 100 / (1 + ema("gain", lag=lag) / (ema("loss", lag=lag) + EPSILON))
        for lag in (0, 1)
    ]
    adx = [
        100 * np.concatenate(dx_sums)[:, lag] / totals[OSCILLATOR_SPAN, lag]["bar"]
        for lag in (0, 1)
    ]
    close = inputs["close"][frames[:, -1]]
    volume = inputs["volume"][frames[:, -1]]
    mean_volume = (
        totals["volume"]["volume"]
        / VOLUME_BARS
        * (totals["volume"]["bar"] == VOLUME_BARS)
    )
    return {
        "frame_bars": totals["all"]["bar"],
        **{f"ema_{span}": ema("close", span) for span in EMA_SPANS},
        "ema_princ": ema("close", MAIN_SPAN),
        "ema_princ_slope": ema("close", MAIN_SPAN) - ema("close", MAIN_SPAN, lag=1),
        "rsi_val": rsi[0],
        "rsi_velocidad": rsi[0] - rsi[1],
        "macd_val": ema("close", MACD_FAST_SPAN) - ema("close", MACD_SLOW_SPAN),
        "di_plus": 100 * ema("advance") / (ema("range") + EPSILON),
        "di_minus": 100 * ema("decline") / (ema("range") + EPSILON),
        "adx_val": adx[0],
        "adx_diff": adx[0] - adx[1],
        "atr_act": ema("range"),
        "atr_rel": np.where(close != 0, ema("range") / close, np.nan),
        "volumen_relativo": np.where(mean_volume != 0, volume / mean_volume, np.nan),
    }
