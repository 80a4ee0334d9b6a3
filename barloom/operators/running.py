"""Update indicators incrementally from fixed-size state, matching a computation over the full series."""

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barloom.operators.bars import POLLED_SERIES, RANGE_COLUMNS
from barloom.operators.indicators import (
    AVERAGES,
    EPSILON,
    MACD_FAST_SPAN,
    MACD_SLOW_SPAN,
    MAIN_SPAN,
    OSCILLATOR_SPAN,
    PRICE_SPANS,
    VOLUME_BARS,
    with_indicators,
)
from barloom.operators.relational import select_columns, aggregate_by, top
from barloom.operators.series import ROW_INDEX
from barloom.operators.smoothing import decay_factor
from barloom.session import materialize
from barloom.sources.schemas import EMA_SPANS


def compute_indicator_states(bars: DataFrame) -> DataFrame:
    """Return each polled series' latest ``bar_ts`` and its ``RunningIndicators`` state, as JSON in ``indicators``."""
    # The averages read the bars twice, so materialize to avoid repeating the shuffle and row numbering.
    indexed_bars = materialize(POLLED_SERIES.scan(bars, position=ROW_INDEX))
    recent_bars = top(
        with_indicators(indexed_bars, AVERAGES),
        POLLED_SERIES.keys,
        "bar_ts DESC",
        VOLUME_BARS - 1,
    )
    state_exprs = {
        "bars": "max(position) + 1",
        "averages": f"max_by(struct({', '.join(AVERAGES)}), bar_ts)",
        "prices": f"max_by(struct({', '.join(RANGE_COLUMNS)}), bar_ts)",
        "volumes": "sort_array(collect_list(struct(bar_ts, tick_volume))).tick_volume",
    }
    states = aggregate_by(
        recent_bars, POLLED_SERIES.keys, bar_ts="max(bar_ts)", **state_exprs
    )
    return select_columns(
        states,
        *POLLED_SERIES.keys,
        "bar_ts",
        indicators=f"to_json(struct({', '.join(state_exprs)}))",
    )


@dataclass
class RunningIndicators:
    """Indicator state for one series: bar count, latest averages and prices, and recent volumes."""

    bars: int = 0
    averages: dict[str, float] = field(default_factory=dict)
    prices: dict[str, float] = field(default_factory=dict)
    volumes: list[int] = field(default_factory=list)

    def extend(self, bars: pd.DataFrame) -> dict[str, np.ndarray]:
        """Update the state with new bars and return their indicators, with NaN where undefined.

        The bars must have a positive close and volume.
        """
        # Index 0 of the price and average arrays holds the bar preceding this batch.
        high, low, close = (
            np.append(self.prices.get(name, np.nan), bars[name])
            for name in RANGE_COLUMNS
        )
        change, up_move, down_move = (
            np.nan_to_num(np.diff(prices)) for prices in (close, high, -low)
        )
        true_range = np.fmax(high[1:], close[:-1]) - np.fmin(low[1:], close[:-1])

        ema = {
            span: self._average(f"ema_{span}", close[1:], span) for span in PRICE_SPANS
        }
        gain = self._average("mean_gain", np.maximum(change, 0))
        loss = self._average("mean_loss", np.maximum(-change, 0))
        rsi = 100 - 100 / (1 + gain / (loss + EPSILON))
        atr = self._average("atr_act", true_range)
        di_plus = (
            100
            * self._average(
                "mean_advance", up_move * (up_move > np.maximum(down_move, 0))
            )
            / (atr + EPSILON)
        )
        di_minus = (
            100
            * self._average(
                "mean_decline", down_move * (down_move > np.maximum(up_move, 0))
            )
            / (atr + EPSILON)
        )
        adx = self._average(
            "adx_val",
            (100 * np.abs(di_plus - di_minus) / (di_plus + di_minus + EPSILON))[1:],
        )

        padding = np.full(VOLUME_BARS - 1 - len(self.volumes), np.nan)
        volumes = np.concatenate([padding, self.volumes, bars["tick_volume"]])
        mean_volumes = np.lib.stride_tricks.sliding_window_view(
            volumes, VOLUME_BARS
        ).mean(axis=1)
        self.bars += len(bars)
        self.prices = dict(zip(RANGE_COLUMNS, (high[-1], low[-1], close[-1])))
        self.volumes = [
            *self.volumes,
            *bars["tick_volume"].iloc[-VOLUME_BARS:].tolist(),
        ][1 - VOLUME_BARS :]

        indicators = {
            **{f"ema_{span}": ema[span] for span in EMA_SPANS},
            **{
                "ema_princ": ema[MAIN_SPAN],
                "macd_val": ema[MACD_FAST_SPAN] - ema[MACD_SLOW_SPAN],
                "rsi_val": rsi,
            },
            **{
                "di_plus": di_plus,
                "di_minus": di_minus,
                "adx_val": adx,
                "atr_act": atr,
                "atr_rel": atr / close,
            },
        }
        return {name: values[1:] for name, values in indicators.items()} | {
            "ema_princ_slope": np.diff(ema[MAIN_SPAN]),
            "rsi_velocidad": np.diff(rsi),
            "adx_diff": np.diff(adx),
            "volumen_relativo": volumes[VOLUME_BARS - 1 :] / mean_volumes,
        }

    def _average(
        self, name: str, values: np.ndarray, span: int = OSCILLATOR_SPAN
    ) -> np.ndarray:
        """Update the named EMA and return its previous value (NaN if none), followed by one result per input."""
        weights = 1 - decay_factor(span) ** np.arange(
            self.bars, self.bars + len(values) + 1
        )
        seeded = pd.Series(np.append(self.averages.get(name, 0.0) * weights[0], values))
        averages = seeded.ewm(span=span, adjust=False).mean().to_numpy() / np.where(
            weights, weights, np.nan
        )
        self.averages[name] = averages[-1]
        return averages
