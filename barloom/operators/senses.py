"""Signals for history bars, as SQL expressions and transforms over ``HISTORY_SERIES.blocks`` that can share one pass."""

from itertools import pairwise

from pyspark.sql import DataFrame

from barloom.functions.signals import FAN_IS_INCOMPLETE, FAN_WIDTH
from barloom.operators.bars import HISTORY_SERIES
from barloom.operators.relational import select_columns
from barloom.operators.structure import HALF_BARS, with_structure
from barloom.sources.schemas import EMA_COLUMNS

STABILITY_BARS = 10
DIVERGENCE_BARS = 30
EFFORT_BARS = 45

IS_HIGH_CONFIDENCE = "confidence > 0.65D"
IS_LOW_CONFIDENCE = "confidence < 0.5D"

FAN_INPUTS = (*EMA_COLUMNS, "ema_princ_slope")
ENERGY_INPUTS = ("adx_diff", "di_plus", "di_minus", "macd_val", "ema_10")
DIVERGENCE_INPUTS = ("rsi_val", "macd_val")
EFFORT_INPUTS = ("atr_act", "atr_rel", "volumen_relativo")

_RISING, _FALLING = (
    " AND ".join(f"{fast} {operator} {slow}" for fast, slow in pairwise(EMA_COLUMNS))
    for operator in "><"
)
FAN_SIGNALS = {
    "fan_status": f"""CASE WHEN {FAN_IS_INCOMPLETE} THEN NULL
                           WHEN {_RISING} THEN 'expanded_bullish'
                           WHEN {_FALLING} THEN 'expanded_bearish'
                           ELSE 'tangled' END""",
    "expansion_ratio": f"{FAN_WIDTH} / close_price",
    "slope_angle": "degrees(atan(ema_princ_slope))",
    "confluence": """CASE int(sign(close_price - ema_320) * sign(ema_princ_slope))
                         WHEN 0 THEN 'flat' WHEN 1 THEN 'aligned' WHEN -1 THEN 'pullback' END""",
}

_DI_GAP = "round(di_plus - di_minus, 6)"
_MACD_CROSS = """CASE WHEN macd_val > 0 AND macd_before <= 0 THEN 1
                      WHEN macd_val < 0 AND macd_before >= 0 THEN -1 ELSE 0 END"""
# Previous-bar values required by ENERGY_SIGNALS.
ENERGY_LAG_COLUMNS = {
    "rise_before": "adx_diff",
    "gap_before": _DI_GAP,
    "macd_before": "macd_val",
    "ema_before": "ema_10",
}
ENERGY_SIGNALS = {
    "ignition": "(adx_diff > 0 AND adx_diff > rise_before) IS TRUE",
    "di_gap": _DI_GAP,
    "gap_widening": f"(abs({_DI_GAP}) > abs(gap_before)) IS TRUE",
    "macd_cross": _MACD_CROSS,
    "resonance": f"({_MACD_CROSS} * (ema_10 - ema_before) > 0) IS TRUE",
}


def with_stability(blocks: DataFrame, window_bars: int = STABILITY_BARS) -> DataFrame:
    """Add ``stability_index``, the fraction of the last ``window_bars`` bars in the current bar's regime."""
    windowed = select_columns(
        blocks,
        "*",
        recent=f"collect_list(regime_id) {HISTORY_SERIES.over(1 - window_bars, 0)}",
    )
    same_regime_count = "size(recent) - size(array_remove(recent, regime_id))"
    return select_columns(
        windowed,
        *blocks.columns,
        stability_index=f"({same_regime_count}) / size(recent)",
    )


def with_structure_breaks(blocks: DataFrame, half_bars: int = HALF_BARS) -> DataFrame:
    """Add the ``with_structure`` columns and ``structure_break``, the new structure on bars where it changes."""
    has_changed = f"NOT structure <=> lag(structure) {HISTORY_SERIES.over()}"
    return select_columns(
        with_structure(HISTORY_SERIES, blocks, half_bars),
        "*",
        structure_break=f"IF({has_changed}, structure, NULL)",
    )


def with_divergence(
    blocks: DataFrame, lookback_bars: int = DIVERGENCE_BARS
) -> DataFrame:
    """Add bearish or bullish ``divergence`` and its detail columns for new extremes that RSI or MACD does not confirm."""
    lookback_window = HISTORY_SERIES.over(-lookback_bars, -1)
    # Negating the price lets max() find the lowest bar too; bar_ts breaks ties in favor of the latest.
    highest, lowest = (
        f"max(struct({sign} * close_price AS height, bar_ts, rsi_val, macd_val)) {lookback_window}"
        for sign in (1, -1)
    )
    direction = f"""CASE WHEN position < {lookback_bars} THEN NULL
                         WHEN close_price > highest.height THEN 1
                         WHEN -close_price > lowest.height THEN -1 END"""
    extremes = select_columns(blocks, "*", highest=highest, lowest=lowest)
    return select_columns(
        select_columns(
            extremes,
            "*",
            direction=direction,
            old="IF(close_price > highest.height, highest, lowest)",
        ),
        *blocks.columns,
        pivot_ts="old.bar_ts",
        rsi_diverges="(direction * rsi_val < direction * old.rsi_val) IS TRUE",
        macd_diverges="(direction * macd_val < direction * old.macd_val) IS TRUE",
        divergence="IF(rsi_diverges OR macd_diverges, IF(direction > 0, 'bearish', 'bullish'), NULL)",
    )


def with_effort(blocks: DataFrame, window_bars: int = EFFORT_BARS) -> DataFrame:
    """Add the price move in ATRs and ``turbulence`` (relative ATR over its trailing mean), with a flag for each."""
    windowed = select_columns(
        blocks,
        "*",
        step=f"close_price - lag(close_price) {HISTORY_SERIES.over()}",
        usual=f"avg(atr_rel) {HISTORY_SERIES.over(-window_bars, -1)}",
    )
    return select_columns(
        windowed,
        *blocks.columns,
        move_atr="IF(atr_act > 0, abs(step) / atr_act, NULL)",
        turbulence="IF(usual > 0, atr_rel / usual, NULL)",
        hollow_move="(round(move_atr, 9) > 1 AND volumen_relativo < 1) IS TRUE",
        is_turbulent="(round(turbulence, 9) > 2) IS TRUE",
    )
