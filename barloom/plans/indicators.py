"""Technical indicator jobs for the bars polled from the terminal.

Each series is keyed by symbol and timeframe. Bars are deduplicated to their latest polled
version, and time gaps between bars are ignored.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import TIMEFRAME_SECONDS, format_utc_timestamp
from barloom.functions.literals import number
from barloom.operators.bars import (
    INDICATOR_INPUTS,
    POLLED_BAR_KEY,
    RANGE_COLUMNS,
    get_latest_polled_bars,
)
from barloom.operators.frames import get_latest_frame, compute_trailing_indicators
from barloom.operators.indicators import EPSILON, with_indicators
from barloom.operators.relational import select_columns
from barloom.operators.series import as_of, last_non_null
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources.schemas import EMA_COLUMNS, INDICATOR_COLUMNS
from barloom.sources.tables import read_table


@job
def latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest 400 bars of each series; ``bars_back`` is 0 for the most recent.

    The live feed computes its indicators from this frame. Bars are ordered by event time, not arrival time.
    """
    columns = ("open_price", *RANGE_COLUMNS, "tick_volume", "spread")
    frame = get_latest_frame(
        get_latest_polled_bars(read_table(spark, tables_dir, "bars"), *columns)
    )
    return frame.selectExpr(*POLLED_BAR_KEY, "place - 1 AS bars_back", *columns)


@job
def ema_fan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute six exponential moving averages (EMAs) of the close, the main EMA (span 20) and its slope.

    The spans double from 10 to 320 bars, so the ordering of the EMAs shows the trend across those time scales.
    """
    return _compute_indicator_columns(
        spark, tables_dir, *EMA_COLUMNS, "ema_princ", "ema_princ_slope"
    )


@job
def rsi_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) and its change from the previous bar.

    RSI compares the average gain in the close with the average loss (span 14) on a scale of 0 to 100.
    """
    return _compute_indicator_columns(spark, tables_dir, "rsi_val", "rsi_velocidad")


@job
def macd_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the MACD line: the 12-bar EMA of the close minus the 26-bar EMA.

    Its sign gives the direction of recent price momentum relative to the trend.
    """
    return _compute_indicator_columns(spark, tables_dir, "macd_val")


@job
def true_range_atr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each bar's true range and its average (ATR), in price units and relative to the close.

    The true range includes any gap from the previous close. ATR is the unit of
    volatility for noise thresholds, labels and stops.
    """
    return _compute_indicator_columns(
        spark, tables_dir, "true_range", "atr_act", "atr_rel"
    )


@job
def adx_dmi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute +DI, -DI, the average directional index (ADX) and its change from the previous bar.

    ADX measures trend strength regardless of direction.
    """
    return _compute_indicator_columns(
        spark, tables_dir, "di_plus", "di_minus", "adx_val", "adx_diff"
    )


@job
def relative_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each bar's volume divided by its 20-bar moving average; null until a series has 20 bars."""
    bars = with_indicators(_load_polled_bars(spark, tables_dir), ["volumen_relativo"])
    return bars.selectExpr(*POLLED_BAR_KEY, "tick_volume", "volumen_relativo")


@job
def indicator_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``market`` table: every bar with all 18 indicators computed over its full series."""
    market = with_indicators(_load_polled_bars(spark, tables_dir)).selectExpr(
        *POLLED_BAR_KEY,
        f"{format_utc_timestamp('bar_ts')} AS market_time",
        "close_price",
        *INDICATOR_COLUMNS,
    )
    return Output(spark, output_dir).save("market", market)


@job
def trailing_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all 18 indicators over a trailing 400-bar window, matching the live feed.

    Long-span averages differ noticeably from their full-series values, so use these to test live behavior.
    """
    frames = compute_trailing_indicators(_load_polled_bars(spark, tables_dir))
    return frames.selectExpr(
        *POLLED_BAR_KEY, "frame_bars", "close_price", *INDICATOR_COLUMNS
    )


@job
def htf_context_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each minute bar to the latest 15-minute bar completed as of the minute bar's close.

    This as-of join adds the higher-timeframe trend without look-ahead bias.
    """
    polls = read_table(spark, tables_dir, "bars")

    def get_bars_with_end_time(timeframe: str, *columns: str) -> DataFrame:
        bars = get_latest_polled_bars(
            polls.filter(f"timeframe = '{timeframe}'"), *columns
        )
        return select_columns(
            bars,
            "*",
            ends_at=f"timestamp_seconds(unix_seconds(bar_ts) + {TIMEFRAME_SECONDS[timeframe]})",
        )

    trend_columns = ("ema_320", "rsi_val", "adx_val")
    htf_fields = ", ".join(
        [
            "bar_ts AS htf_ts",
            "close_price AS htf_close",
            *(f"{name} AS htf_{name}" for name in trend_columns),
        ]
    )
    htf_bars = with_indicators(
        get_bars_with_end_time("M15", *INDICATOR_INPUTS), trend_columns
    )
    htf_bars = materialize(
        select_columns(htf_bars, "symbol", "ends_at", context=f"struct({htf_fields})")
    )
    joined = as_of(
        get_bars_with_end_time("M1", "close_price"),
        htf_bars,
        ("symbol",),
        "ends_at",
        known=last_non_null("context"),
    )
    return joined.selectExpr("symbol", "bar_ts", "close_price", "known.*")


@job
def cost_veto(
    spark: SparkSession, tables_dir: str, max_spread_share: float = 0.1
) -> DataFrame:
    """Return the minute bars whose spread exceeds ``max_spread_share`` of the ATR (10% by default)."""
    polls = read_table(spark, tables_dir, "bars").filter("timeframe = 'M1'")
    bars = with_indicators(
        get_latest_polled_bars(polls, *INDICATOR_INPUTS, "spread"), ["atr_act"]
    )
    wide_spread_bars = bars.filter(
        f"spread - {number(max_spread_share)} * atr_act > {number(EPSILON)}"
    )
    return wide_spread_bars.selectExpr("symbol", "bar_ts", "spread", "atr_act")


def _load_polled_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return get_latest_polled_bars(
        read_table(spark, tables_dir, "bars"), *INDICATOR_INPUTS
    )


def _compute_indicator_columns(
    spark: SparkSession, tables_dir: str, *names: str
) -> DataFrame:
    return with_indicators(_load_polled_bars(spark, tables_dir), names).selectExpr(
        *POLLED_BAR_KEY, *names
    )
