"""Market structure, momentum and volatility features computed from historical bars.

Bars are deduplicated to their latest version, which is kept only if its close is positive.
Window frames are row-based, not time-based.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.operators import senses
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, get_history_bars
from barloom.operators.relational import newest, select_columns
from barloom.operators.series import previous_value
from barloom.operators.structure import HALF_BARS
from barloom.operators.windows import compute_rolling_z_scores
from barloom.sinks.output import Output
from barloom.sources.tables import read_table

_STANDARDIZED = {
    "z_atr_rel": "atr_rel",
    "z_slope": "ema_princ_slope",
    "z_rsi_velocity": "rsi_velocidad",
    "z_volume": "volumen_relativo",
}
_MAP_PARTS = {
    "regime": ("regime_id", "confidence", "stability_index", "is_conscious"),
    "structure": (
        "fan_status",
        "expansion_ratio",
        "slope_angle",
        "confluence",
        "structure_break",
    ),
    "momentum": ("ignition", "di_gap", "resonance", "divergence"),
    "volatility": ("turbulence", "is_turbulent", "hollow_move"),
}


@job
def normalized_sensors(
    spark: SparkSession, tables_dir: str, window_bars: int = 45
) -> DataFrame:
    """Normalize indicators: scale bounded ones to [0, 1] and convert the rest to 45-bar rolling z-scores."""
    bars = _load_bars(spark, tables_dir, "rsi_val", "adx_val", *_STANDARDIZED.values())
    scaled = select_columns(
        bars, "*", norm_rsi="rsi_val / 100", norm_adx="adx_val / 100"
    )
    return compute_rolling_z_scores(
        scaled, (*BAR_KEY, "norm_rsi", "norm_adx"), window_bars, _STANDARDIZED
    )


@job
def fan_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the EMA fan's ordering, width, slope angle and alignment with the long-term trend."""
    return select_columns(
        _load_bars(spark, tables_dir, *senses.FAN_INPUTS),
        *BAR_KEY,
        **senses.FAN_SIGNALS,
    )


@job
def structure_breaks(
    spark: SparkSession, tables_dir: str, half_bars: int = HALF_BARS
) -> DataFrame:
    """Find bars where the last 15 closes have a higher high and low than the previous 15, or a lower high and low.

    Only the first bar of each consecutive run is returned, as a possible start of a trend.
    """
    blocks = HISTORY_SERIES.blocks(_load_bars(spark, tables_dir), before=2 * half_bars)
    breaks = senses.with_structure_breaks(blocks, half_bars).filter(
        "is_own AND structure_break IS NOT NULL"
    )
    return breaks.selectExpr(
        *BAR_KEY, "structure", "old_high", "old_low", "new_high", "new_low"
    )


@job
def trend_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag accelerating ADX, a widening +DI/-DI gap, and MACD zero crossings confirmed by the fast EMA."""
    bars = _load_bars(spark, tables_dir, *senses.ENERGY_INPUTS)
    bars = HISTORY_SERIES.scan(
        bars,
        **{
            name: previous_value(expr)
            for name, expr in senses.ENERGY_LAG_COLUMNS.items()
        },
    )
    return select_columns(bars, *BAR_KEY, **senses.ENERGY_SIGNALS)


@job
def momentum_divergence(
    spark: SparkSession, tables_dir: str, lookback_bars: int = senses.DIVERGENCE_BARS
) -> DataFrame:
    """Find new 30-bar price highs and lows where RSI or MACD is weaker than at the previous extreme.

    Divergence is bearish at a high and bullish at a low, since the move may be losing momentum.
    """
    blocks = HISTORY_SERIES.blocks(
        _load_bars(spark, tables_dir, *senses.DIVERGENCE_INPUTS), before=lookback_bars
    )
    divergences = senses.with_divergence(blocks, lookback_bars).filter(
        "is_own AND divergence IS NOT NULL"
    )
    return divergences.selectExpr(
        *BAR_KEY, "divergence AS kind", "pivot_ts", "rsi_diverges", "macd_diverges"
    )


@job
def effort_turbulence(
    spark: SparkSession, tables_dir: str, window_bars: int = senses.EFFORT_BARS
) -> DataFrame:
    """Flag moves of more than one ATR on low volume, and relative ATR above twice its rolling mean.

    Both indicate that a price move is unreliable.
    """
    blocks = HISTORY_SERIES.blocks(
        _load_bars(spark, tables_dir, *senses.EFFORT_INPUTS), before=window_bars
    )
    flagged = senses.with_effort(blocks, window_bars).filter("is_own")
    return flagged.selectExpr(
        *BAR_KEY, "move_atr", "turbulence", "hollow_move", "is_turbulent"
    )


@job
def perception_map(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``map``: regime, structure, momentum and volatility features per bar, computed in a single pass.

    Signals are masked to null while regime confidence is low, but those bars are still included in later
    window frames. The latest record per symbol is also written to ``newest`` as JSON, nested by feature group.
    """
    input_columns = (
        *senses.FAN_INPUTS,
        *senses.ENERGY_INPUTS,
        *senses.DIVERGENCE_INPUTS,
        *senses.EFFORT_INPUTS,
    )
    max_lookback = max(
        2 * HALF_BARS, senses.DIVERGENCE_BARS, senses.EFFORT_BARS, senses.STABILITY_BARS
    )
    blocks = HISTORY_SERIES.blocks(
        _load_bars(spark, tables_dir, "regime_id", "confidence", *input_columns),
        before=max_lookback,
    )
    lag_exprs = {
        name: f"lag({expr}) {HISTORY_SERIES.over()}"
        for name, expr in senses.ENERGY_LAG_COLUMNS.items()
    }
    features = senses.with_stability(select_columns(blocks, "*", **lag_exprs))
    features = senses.with_effort(
        senses.with_divergence(senses.with_structure_breaks(features))
    ).filter("is_own")
    features = select_columns(
        features,
        "*",
        **senses.FAN_SIGNALS,
        **senses.ENERGY_SIGNALS,
        is_conscious=senses.IS_HIGH_CONFIDENCE,
    )

    regime_columns, *signal_groups = _MAP_PARTS.values()
    masked_exprs = {
        name: f"IF(is_conscious, {name}, NULL)"
        for group in signal_groups
        for name in group
    }
    output = Output(spark, output_dir)
    bars = select_columns(
        features.fillna("none", ["structure_break", "divergence"]),
        *BAR_KEY,
        *regime_columns,
        **masked_exprs,
    )
    bars = output.save("map", bars)
    struct_exprs = {
        group: f"struct({', '.join(names)})" for group, names in _MAP_PARTS.items()
    }
    output.save_json(
        "newest",
        select_columns(
            newest(bars, HISTORY_SERIES.keys, "bar_ts"), *BAR_KEY, **struct_exprs
        ),
    )
    return bars


def _load_bars(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return get_history_bars(read_table(spark, tables_dir, "market_history"), *columns)
