"""Deduplicate repeated, late and corrected input records to one row per bar."""

from pyspark.sql import DataFrame

from barloom.functions.clock import TIMEFRAME_SECONDS, period_start, to_utc_date
from barloom.functions.signals import REGIME_EXPRS
from barloom.operators.relational import newest, select_columns, aggregate_by
from barloom.operators.series import SeriesSpec, arrival_series, window

# A series has at most 1,440 bars per day, which bounds the size of each window partition.
HISTORY_SERIES = SeriesSpec(("symbol",), "bar_ts", "day")
POLLED_SERIES = SeriesSpec(("symbol", "timeframe"), "bar_ts", "day")
MINUTE_POLL_SERIES = arrival_series("symbol", "poll_id")

HAS_PRICE = "close_price > 0"

BAR_KEY = ("symbol", "bar_ts")
POLLED_BAR_KEY = ("symbol", "timeframe", "bar_ts")
RANGE_COLUMNS = ("high_price", "low_price", "close_price")
INDICATOR_INPUTS = (*RANGE_COLUMNS, "tick_volume")
POLL_COLUMNS = ("poll_id", *INDICATOR_INPUTS)

# Bars built from ticks retain their first and last tick so that these aggregates can merge partial bars.
TICK_BAR_AGGREGATES = {
    "first_tick": "min(first_tick)",
    "last_tick": "max(last_tick)",
    "high_price": "max(high_price)",
    "low_price": "min(low_price)",
    "tick_volume": "sum(tick_volume)",
    "spread": "min(spread)",
}
TICK_BAR_PRICES = {"open_price": "first_tick.bid", "close_price": "last_tick.bid"}


def get_history_bars(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each history bar, dropping the bar if that version has no positive close.

    The result has symbol, bar_ts, close_price, day and ``columns``, which may include the bar's
    ``regime_id`` and that regime's ``confidence``.
    """
    return (
        get_latest_bar_versions(history_df, *columns).filter(HAS_PRICE).drop("versions")
    )


def get_latest_bar_versions(history_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like ``get_history_bars``, but keep bars without a price and add a ``versions`` count."""
    latest_exprs = {
        name: f"max_by({name}, row_id)" for name in ("close_price", *columns)
    }
    regime_exprs = {
        name: expr for name, expr in REGIME_EXPRS.items() if name in latest_exprs
    }
    latest_df = aggregate_by(
        select_columns(history_df, "*", **regime_exprs),
        ("bar_ts", "symbol"),
        **latest_exprs,
        versions="count(*)",
    )
    return select_columns(
        latest_df, *BAR_KEY, *latest_exprs, "versions", day=to_utc_date("bar_ts")
    )


def build_history_blocks(
    history_df: DataFrame, *columns: str, before: int = 0, after: int = 0
) -> DataFrame:
    """Build ``HISTORY_SERIES.blocks`` over the same bars as ``get_history_bars``, optimized for many raw ``columns``.

    Deduplication runs in the task that numbers each symbol's daily rows, which avoids an extra shuffle.
    """
    selected_columns = list(dict.fromkeys([*BAR_KEY, "close_price", *columns]))
    versions_df = select_columns(
        history_df, "row_id", *selected_columns, day=to_utc_date("bar_ts")
    )
    is_latest = f"NOT lead(bar_ts) OVER ({window(HISTORY_SERIES.slice_keys, 'bar_ts, row_id')}) <=> bar_ts"
    bars_df = select_columns(versions_df, "*", is_last=is_latest).filter(
        f"is_last AND {HAS_PRICE}"
    )
    return HISTORY_SERIES.blocks(
        bars_df.select(*selected_columns, "day"), before, after
    )


def get_latest_polled_bars(polls_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest poll of each terminal bar, with symbol, timeframe, bar_ts, day and ``columns``."""
    latest_df = newest(polls_df, ("epoch_s", "symbol", "timeframe"), "poll_id", columns)
    bar_ts_expr = "timestamp_seconds(epoch_s)"
    return select_columns(
        latest_df,
        "symbol",
        "timeframe",
        f"{bar_ts_expr} AS bar_ts",
        *columns,
        day=to_utc_date(bar_ts_expr),
    )


def get_minute_polls(polls_df: DataFrame) -> DataFrame:
    """Return all minute bar polls with the columns required by the live feed."""
    return select_columns(
        polls_df.filter("timeframe = 'M1'"),
        "symbol",
        *POLL_COLUMNS,
        bar_ts="timestamp_seconds(epoch_s)",
    )


def build_partial_minute_bars(ticks_df: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated ticks into partial bid bars per symbol and minute using ``TICK_BAR_AGGREGATES``."""
    single_tick_bars_df = select_columns(
        ticks_df,
        "symbol",
        bar_ts=period_start("tick_ts", TIMEFRAME_SECONDS["M1"]),
        first_tick="struct(tick_ts, tick_id, bid)",
        last_tick="first_tick",
        high_price="bid",
        low_price="bid",
        tick_volume="1L",
        spread="ask - bid",
    )
    return aggregate_by(single_tick_bars_df, BAR_KEY, **TICK_BAR_AGGREGATES)
