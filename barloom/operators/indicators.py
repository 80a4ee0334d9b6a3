"""The technical indicators over whole series, in built-in expressions only."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from barloom.functions.literals import number
from barloom.operators.bars import POLLED_SERIES
from barloom.operators.relational import select_columns
from barloom.operators.smoothing import (
    WARM_UP_ROWS,
    ExponentialAverage,
    with_exponential_averages,
)
from barloom.sources.schemas import EMA_SPANS, INDICATOR_COLUMNS

MAIN_SPAN = 20
MACD_FAST_SPAN = 12
MACD_SLOW_SPAN = 26
PRICE_SPANS = (*EMA_SPANS, MACD_FAST_SPAN, MACD_SLOW_SPAN)
OSCILLATOR_SPAN = 14
VOLUME_BARS = 20
# Keeps the oscillators' ratios defined in a flat market.
EPSILON = 1e-9

_PREVIOUS_CLOSE = f"lag(close_price) {POLLED_SERIES.over()}"
_MEAN_VOLUME = f"avg(tick_volume) {POLLED_SERIES.over(1 - VOLUME_BARS, 0)}"
_BAR_DELTAS = {
    "close_step": f"close_price - {_PREVIOUS_CLOSE}",
    "high_rise": f"high_price - lag(high_price) {POLLED_SERIES.over()}",
    "low_fall": f"lag(low_price) {POLLED_SERIES.over()} - low_price",
    "true_range": f"""greatest(
        high_price - low_price, abs(high_price - {_PREVIOUS_CLOSE}), abs(low_price - {_PREVIOUS_CLOSE}))""",
    "volumen_relativo": f"IF(position >= {VOLUME_BARS - 1}, try_divide(tick_volume, {_MEAN_VOLUME}), NULL)",
}

_PRICE_AVERAGES = {
    f"ema_{span}": ExponentialAverage("close_price", span) for span in PRICE_SPANS
}
_PRICE_INDICATORS = {
    "ema_princ": f"ema_{MAIN_SPAN}",
    "macd_val": f"ema_{MACD_FAST_SPAN} - ema_{MACD_SLOW_SPAN}",
}

_oscillator_average = partial(
    ExponentialAverage, span=OSCILLATOR_SPAN, is_carried=False
)
_DELTA_AVERAGES = {
    "mean_gain": _oscillator_average("greatest(close_step, 0D)"),
    "mean_loss": _oscillator_average("greatest(-close_step, 0D)"),
    "atr_act": _oscillator_average("true_range"),
    "mean_advance": _oscillator_average(
        "IF(high_rise > greatest(low_fall, 0D), high_rise, 0D)"
    ),
    "mean_decline": _oscillator_average(
        "IF(low_fall > greatest(high_rise, 0D), low_fall, 0D)"
    ),
}
_OSCILLATORS = {
    "rsi_val": f"100 - 100 / (1 + mean_gain / (mean_loss + {number(EPSILON)}))",
    "atr_rel": "try_divide(atr_act, close_price)",
    "di_plus": f"100 * mean_advance / (atr_act + {number(EPSILON)})",
    "di_minus": f"100 * mean_decline / (atr_act + {number(EPSILON)})",
}

_TREND_AVERAGES = {
    "adx_val": _oscillator_average(
        f"100 * abs(di_plus - di_minus) / (di_plus + di_minus + {number(EPSILON)})"
    )
}

# Indicators that are the change of another one from the bar before.
_DIFF_SOURCE_COLUMNS = {
    "ema_princ_slope": "ema_princ",
    "rsi_velocidad": "rsi_val",
    "adx_diff": "adx_val",
}

# With the values of these averages at one bar, a series can be continued from that bar.
AVERAGES = (*_PRICE_AVERAGES, *_DELTA_AVERAGES, *_TREND_AVERAGES)


def with_indicators(
    bars: DataFrame, wanted: Collection[str] = INDICATOR_COLUMNS
) -> DataFrame:
    """Add the ``wanted`` indicators, ``true_range`` or ``AVERAGES`` to polled bars."""
    levels = {_DIFF_SOURCE_COLUMNS.get(name, name) for name in wanted}
    averages, formulas = {}, {}
    if levels & {*_PRICE_AVERAGES, *_PRICE_INDICATORS}:
        averages, formulas = averages | _PRICE_AVERAGES, formulas | _PRICE_INDICATORS
    if levels & {*_DELTA_AVERAGES, *_OSCILLATORS, *_TREND_AVERAGES}:
        averages, formulas = averages | _DELTA_AVERAGES, formulas | _OSCILLATORS

    warms_up = not all(average.is_carried for average in averages.values())
    rows = select_columns(
        POLLED_SERIES.blocks(
            bars, before=WARM_UP_ROWS if warms_up else VOLUME_BARS - 1
        ),
        "*",
        **_BAR_DELTAS,
    )
    if averages:
        rows = select_columns(
            with_exponential_averages(POLLED_SERIES, rows, **averages), "*", **formulas
        )
    if levels & {*_TREND_AVERAGES}:
        rows = with_exponential_averages(POLLED_SERIES, rows, **_TREND_AVERAGES)
    changes = {
        name: f"{level} - lag({level}) {POLLED_SERIES.over()}"
        for name, level in _DIFF_SOURCE_COLUMNS.items()
        if name in wanted
    }
    return (
        select_columns(rows, "*", **changes)
        .filter("is_own")
        .selectExpr(*bars.columns, *wanted)
    )
