"""Compute equity curves and drawdowns from daily summaries.

Every close changes equity, but only intraday closes add a point to the curve. Each day is
summarized by four metrics relative to its opening equity: ``net`` P&L, the ``high`` and
``low`` points, and ``fall``, the maximum intraday drawdown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.amounts import to_decimal
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.series import window

_DAILY_EQUITY_AGGREGATES = {
    "net": "max_by(gain, bar_ts)",
    "high": "max(point)",
    "low": "min(point)",
    "fall": "max(fall)",
}


def with_daily_drawdown(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each day's ``opening`` equity, ``opening_peak`` and maximum drawdown (``deepest``)."""
    opening_df = select_columns(
        daily_df, "*", opening=f"coalesce(sum(net) {_prior_days_window(keys)}, 0)"
    )
    peak_df = select_columns(
        opening_df,
        "*",
        opening_peak=f"greatest(max(opening + high) {_prior_days_window(keys)}, 0)",
    )
    return select_columns(
        peak_df, "*", deepest="greatest(fall, opening_peak - opening - low, 0)"
    )


def summarize_daily_equity(
    ledger: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate a ledger into daily ``net``, ``high``, ``low`` and ``fall``, plus any extra ``aggregates``."""
    return aggregate_by(
        _compute_equity_points(ledger, keys),
        [*keys, "day"],
        **_DAILY_EQUITY_AGGREGATES,
        **aggregates,
    )


def compute_equity_curve(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute equity, peak, drawdown and max_drawdown at every close where ``ends_day`` is false."""
    day_keys = [*keys, "day"]
    points = _compute_equity_points(closes, keys)
    daily_df = aggregate_by(points, day_keys, **_DAILY_EQUITY_AGGREGATES)
    opening_df = select_columns(
        with_daily_drawdown(daily_df, keys),
        *day_keys,
        "opening",
        "opening_peak",
        deepest_before=f"max(deepest) {_prior_days_window(keys)}",
    )
    points = select_columns(
        points, "*", worst=f"min(point) {_intraday_window(keys)}"
    ).filter("NOT ends_day")
    peak_expr = "greatest(opening_peak, opening + best)"
    return select_columns(
        points.join(opening_df.hint("shuffle_hash"), day_keys),
        *keys,
        "bar_ts",
        equity="double(opening + point)",
        peak=f"double({peak_expr})",
        drawdown=f"double({peak_expr} - opening - point)",
        max_drawdown="double(greatest(deepest_before, fall, opening_peak - opening - worst))",
    )


def _compute_equity_points(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = _intraday_window(keys)
    points = select_columns(
        ledger,
        "*",
        gain=f"coalesce(sum({to_decimal('final_pnl')}) {running_window}, 0)",
    )
    points = select_columns(
        points, "*", point="IF(ends_day OR final_pnl IS NULL, NULL, gain)"
    )
    points = select_columns(points, "*", best=f"max(point) {running_window}")
    return select_columns(points, "*", fall=f"max(best - point) {running_window}")


def _intraday_window(keys: Sequence[str]) -> str:
    return f"OVER ({window([*keys, 'day'], 'bar_ts')} ROWS UNBOUNDED PRECEDING)"


def _prior_days_window(keys: Sequence[str]) -> str:
    return f"OVER ({window(list(keys), 'day')} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
