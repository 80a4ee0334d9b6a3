"""Simulate opening and closing order clusters from prices and trading decisions.

A cluster's exit depends on when it opened, so the rules need a state machine rather than
a window expression. Each new day closes all positions and resets the loss limit, so days
are independent and are processed in vectorized batches of hundreds. A day needs only the
next day's first row, for its final price; that row is copied into it with ``ends_day`` set.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.amounts import PNL_DECIMALS, to_decimal, round_to_cents
from barloom.functions.clock import to_utc_date
from barloom.functions.literals import text
from barloom.functions.signals import decision_direction, direction_to_side
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES
from barloom.operators.groups import FOLD_STATE, fold_groups_vectorized
from barloom.operators.relational import with_columns, select_columns, aggregate_by
from barloom.operators.series import SeriesSpec, total
from barloom.rules import (
    EXIT_BASKET_TARGET,
    EXIT_END_OF_DAY,
    FLASH_CRASH,
    EXIT_LOW_CONVICTION,
    EXIT_TAKE_PROFIT,
    EXIT_TRAILING_STOP,
    EXIT_TREND_REVERSAL,
    TradingRules,
)

# Output columns for a closed cluster, as SQL expressions over a ledger row.
CLOSE_COLUMNS = {
    "side": direction_to_side("first_direction"),
    "orders": "orders",
    "razon": "razon",
    "final_pnl": "final_pnl",
    "win": "final_pnl > 0",
    "regimen": f"IF(razon = {text(EXIT_LOW_CONVICTION)}, regime_id, 0)",
}
IS_CLOSE = "razon IS NOT NULL"
# A row's status is captured before the basket and conviction rules run, so it does not reflect those exits.
PNL_AFTER_STATUS = f"IF(razon IN ({text(EXIT_BASKET_TARGET)}, {text(EXIT_LOW_CONVICTION)}), final_pnl, 0D)"

# Null defaults for the columns that carry state from earlier micro-batches on each key's first row.
NO_SAVED_STATE = {"realized_earlier": "double(NULL)", FOLD_STATE: "string(NULL)"}

# Kernels encode each exit reason as its 1-based index in this tuple; 0 means no exit.
EXIT_REASONS = (
    EXIT_END_OF_DAY,
    FLASH_CRASH,
    EXIT_TREND_REVERSAL,
    EXIT_TAKE_PROFIT,
    EXIT_TRAILING_STOP,
    EXIT_LOW_CONVICTION,
    EXIT_BASKET_TARGET,
)
_DAY_END, _, _TREND_INVERSION, _TARGET, _TRAILING, _LOST_CONVICTION, _BASKET_TARGET = (
    range(1, len(EXIT_REASONS) + 1)
)

_CLOSE_FIELD_TYPES = {
    "opened_at": "bigint",
    "first_direction": "int",
    "orders": "int",
    "final_pnl": "double",
}
CLOSE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _CLOSE_FIELD_TYPES.items()
)


class AccountState:
    """Vectorized state for many trading days. Open orders are stored as sums, priced relative to the first entry."""

    def __init__(self, days: int):
        self.orders, self.net_units, self.first_direction, self.opened_at = np.zeros(
            (4, days), np.int64
        )
        self.first_price, self.net_cost, self.peak, self.daily_pnl = np.zeros((4, days))
        self.blocked_until = np.full(days, -np.inf)

    def step(
        self,
        rules: TradingRules,
        timestamp: np.ndarray,
        price: np.ndarray,
        forced_exit: np.ndarray,
        trend: np.ndarray,
        consensus: np.ndarray,
        direction: np.ndarray,
        cooldown: np.ndarray,
        basket_hit: np.ndarray,
    ) -> tuple:
        """Advance each day by one bar: apply price exits, capture status, apply basket and conviction exits, place orders."""
        is_open = self.orders > 0
        pnl = (self.net_units * (price - self.first_price) - self.net_cost).round(
            PNL_DECIMALS
        ) * is_open + 0.0
        peak_pnl = np.maximum(self.peak, pnl)
        # Later rules take precedence over earlier ones.
        exit_code = (
            self.first_direction * consensus < rules.conviction_floor
        ) * _LOST_CONVICTION
        exit_code[basket_hit] = _BASKET_TARGET
        exit_code[
            (peak_pnl > rules.trailing_from) & (pnl < rules.trailing_share * peak_pnl)
        ] = _TRAILING
        exit_code[pnl >= rules.profit_target] = _TARGET
        exit_code[self.first_direction * trend < 0] = _TREND_INVERSION
        exit_code = np.where(forced_exit, forced_exit, exit_code) * is_open

        no_exit = exit_code == 0
        include_in_status = no_exit | (exit_code >= _LOST_CONVICTION)
        daily_pnl = (self.daily_pnl + pnl * (exit_code > _DAY_END)).round(PNL_DECIMALS)
        status_fields = (
            self.orders * include_in_status,
            pnl * include_in_status + 0.0,
            np.where(include_in_status, self.daily_pnl, daily_pnl),
        )
        close_fields = exit_code, self.opened_at, self.first_direction, self.orders, pnl
        self.orders, self.peak, self.daily_pnl = (
            self.orders * no_exit,
            peak_pnl * no_exit,
            daily_pnl,
        )
        self.blocked_until = np.where(no_exit, self.blocked_until, timestamp + cooldown)

        within_limits = (self.orders < rules.max_orders) & (
            daily_pnl > rules.daily_loss_limit
        )
        self._place(
            timestamp,
            price,
            direction * (within_limits & (timestamp >= self.blocked_until)),
        )
        return *status_fields, *close_fields, self.net_units

    def _place(
        self, timestamp: np.ndarray, price: np.ndarray, direction: np.ndarray
    ) -> None:
        is_open = self.orders > 0
        self.opened_at = np.where(is_open, self.opened_at, timestamp)
        self.first_direction = np.where(is_open, self.first_direction, direction)
        self.first_price = np.where(is_open, self.first_price, price)
        self.net_units = self.net_units * is_open + direction
        self.net_cost = self.net_cost * is_open + direction * (price - self.first_price)
        self.orders = self.orders + (direction != 0)


def get_exit_code(reason: str) -> int:
    return EXIT_REASONS.index(reason) + 1


def with_day_end_rows(rows: DataFrame, day_column: str, previous_day: str) -> DataFrame:
    """Copy the first row of each new day into the previous day, with ``ends_day`` set."""
    exploded_df = select_columns(
        rows,
        "*",
        ends_day=f"explode(IF({previous_day} != {day_column}, array(true, false), array(false)))",
    )
    return with_columns(
        exploded_df, **{day_column: f"IF(ends_day, {previous_day}, {day_column})"}
    )


def build_trading_days(consensus: DataFrame, *columns: str) -> DataFrame:
    """Select the simulation inputs and any extra ``columns`` from the consensus, and add day-end rows."""
    columns = list(
        dict.fromkeys(
            [
                *BAR_KEY,
                "day",
                "close_price",
                "regime_id",
                "vote_sum",
                "consenso",
                *columns,
            ]
        )
    )
    days_df = with_day_end_rows(
        select_columns(consensus, *columns, previous_day=to_utc_date("previous_ts")),
        "day",
        "previous_day",
    )
    return days_df.drop("previous_day")


def simulate_trading(
    days: DataFrame,
    rules: TradingRules,
    *,
    keys: Sequence[str] = HISTORY_SERIES.keys,
    partition_by: Sequence[str] | None = None,
    may_open: str = "true",
    forced_exit: str = "0",
    trend: str = "0D",
    cooldown_micros: str = "0",
    basket_hit: str = "false",
) -> DataFrame:
    """Build a ledger from ``build_trading_days`` output, adding each row's account status and any close it triggers.

    ``net_orders`` is open buys minus open sells after the row. There is one account per ``keys``.
    ``partition_by`` is passed to ``fold_groups_vectorized``. The other keyword arguments are SQL expressions;
    ``forced_exit`` is a code from ``get_exit_code`` or 0, and a null ``trend`` disables the trend reversal exit.
    """
    input_exprs = (
        "unix_micros(bar_ts)",
        "close_price",
        f"IF(ends_day, {_DAY_END}, {forced_exit})",
        trend,
        "consenso",
        f"IF({may_open} AND NOT ends_day, {decision_direction(rules)}, 0)",
        cooldown_micros,
        basket_hit,
    )
    output_schema = f"open_orders int, floating_pnl double, daily_pnl double, razon int, {CLOSE_SCHEMA}, net_orders int"
    ledger_df = fold_groups_vectorized(
        days,
        (*keys, "day"),
        "bar_ts",
        AccountState,
        input_exprs,
        output_schema,
        (rules,),
        partition_by=partition_by,
    )
    close_exprs = {name: f"IF(razon > 0, {name}, NULL)" for name in _CLOSE_FIELD_TYPES}
    return with_columns(
        ledger_df,
        **close_exprs,
        razon=f"get(array({', '.join(map(text, EXIT_REASONS))}), razon - 1)",
    )


def extract_closes(ledger_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per closed cluster in a ``simulate_trading`` ledger."""
    return select_columns(
        ledger_df.filter(IS_CLOSE),
        *keys,
        *BAR_KEY,
        opened_ts="timestamp_micros(opened_at)",
        **CLOSE_COLUMNS,
    )


def with_pnl_totals(series: SeriesSpec, ledger_df: DataFrame) -> DataFrame:
    """Add cumulative ``realized`` PnL and ``total_pnl``, and round the status amounts to cents.

    An optional ``realized_earlier`` column carries over realized PnL from rows that are no longer present.
    """
    realized_expr = to_decimal("final_pnl")
    if "realized_earlier" in ledger_df.columns:
        realized_expr = f"coalesce({to_decimal('realized_earlier')}, {realized_expr})"
    return with_columns(
        series.scan(ledger_df, realized=total(realized_expr)),
        floating_pnl=round_to_cents("floating_pnl"),
        daily_pnl=round_to_cents("daily_pnl"),
        total_pnl=round_to_cents(
            f"realized - {to_decimal(PNL_AFTER_STATUS)} + {to_decimal('floating_pnl')}"
        ),
    )


def extract_bar_status(totals_df: DataFrame) -> DataFrame:
    """Return one status row per bar from ``with_pnl_totals`` output."""
    return totals_df.filter("NOT ends_day").selectExpr(
        *BAR_KEY, "open_orders", "floating_pnl", "daily_pnl", "total_pnl"
    )


def build_checkpoint_state(
    ledger_df: DataFrame,
    keys: Sequence[str],
    order: str,
    closed_pnl: str,
    /,
    **columns: str,
) -> DataFrame:
    """Build one checkpoint row per key, with cumulative realized PnL and the latest state and ``columns``."""
    realized_expr = to_decimal(f"coalesce(realized_earlier, {closed_pnl}, 0D)")
    latest_exprs = {
        name: f"max_by({expr}, {order})"
        for name, expr in {FOLD_STATE: FOLD_STATE, **columns}.items()
    }
    return aggregate_by(
        ledger_df,
        keys,
        realized_earlier=f"double(sum({realized_expr}))",
        **latest_exprs,
    )
