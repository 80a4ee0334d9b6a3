"""Reference implementation of feature windows and labels, built one sample at a time."""

from collections.abc import Callable

import numpy as np

from barloom.plans.perception_sql import HISTORY_BARS
from barloom.sources.schemas import EMA_COLUMNS
from tests.support import Tables, group_rows, pick_columns

FEATURE_COLUMNS = (
    *EMA_COLUMNS,
    "di_plus",
    "di_minus",
    "adx_val",
    "rsi_val",
    "macd_val",
    "atr_rel",
)


def history_series(tables: Tables) -> list[list[dict]]:
    return list(group_rows(tables.sql(HISTORY_BARS), "symbol", order="bar_ts").values())


def matrix(bars: list[dict], features: tuple[str, ...]) -> np.ndarray:
    return np.array(
        [[bar[feature] for feature in features] for bar in bars], dtype=float
    )


def standardized(window: np.ndarray) -> np.ndarray:
    return (
        (window - window.mean(axis=0))
        / (window.std(axis=0) + 1e-8)
        * (np.ptp(window, axis=0) > 0)
    )


def rebased(window: np.ndarray) -> np.ndarray | None:
    base = window[0, 0]
    return np.hstack([(window[:, :6] - base) / base, window[:, 6:]]) if base else None


def samples(
    tables: Tables,
    features: tuple[str, ...] = FEATURE_COLUMNS,
    length: int = 45,
    horizon: int = 3,
    atr_multiple: float | None = 2.274,
    scale: Callable = standardized,
) -> list[dict]:
    """Build training samples, each with the timestamp at which its label is known. Defaults to the z-score dataset."""
    rows = []
    for bars in history_series(tables):
        values = matrix(bars, features)
        for index in range(length, len(bars) - horizon):
            bar = bars[index]
            label_bar = bars[index + horizon]
            window = values[index - length : index]
            if np.isnan(window).any() or (scaled := scale(window)) is None:
                continue
            forward_return = (label_bar["close_price"] - bar["close_price"]) / bar[
                "close_price"
            ]
            threshold = (
                0.001
                if atr_multiple is None
                else atr_multiple * matrix([bar], ("atr_rel",)).item()
            )
            label = (
                1
                if forward_return > threshold
                else 2 if forward_return < -threshold else 0
            )
            rows.append(
                pick_columns(bar, "symbol", "bar_ts")
                | {"x": scaled, "label": label, "settled_ts": label_bar["bar_ts"]}
            )
    return rows


def split(rows: list[dict], train_fraction: float) -> tuple[list[dict], list[dict]]:
    train, holdout = [], []
    for series in group_rows(rows, "symbol", order="bar_ts").values():
        split_index = int(train_fraction * len(series))
        train = train + series[:split_index]
        holdout = holdout + series[split_index:]
    return train, holdout
