"""Manage one position at a time based on market structure.

Swings and zones are window expressions over closing prices. Only the position itself needs a
state machine. Positions close by the day's last bar, so each day can be folded independently.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.amounts import PNL_DECIMALS
from barloom.functions.signals import direction_to_side
from barloom.operators.bars import HISTORY_SERIES
from barloom.operators.groups import fold_groups_vectorized
from barloom.operators.relational import select_columns
from barloom.operators.series import last_non_null
from barloom.operators.structure import (
    DEFAULT_ZONE_RULES,
    ZoneRules,
    confirmed_peak_sql,
    sharp_move_sql,
)
from barloom.session import materialize

ATR_STOP_DISTANCE = (
    "IF(atr_act > 0 AND sl_factor_atr > 0, atr_act * sl_factor_atr, NULL)"
)

_OUTCOME_SCHEMA = (
    "closes boolean, is_stopped boolean, opened_at bigint, held_direction int, entry_price double, "
    "initial_stop double, final_stop double, partial_price double, stop_moves int, break_even_at bigint, "
    "partial_at bigint, pnl double"
)


@dataclass(frozen=True)
class ManagementRules:
    """Position management settings. Durations are in bars, and sharp moves are measured in ATRs."""

    swing_bars: int = 3
    break_even_after: int = 15
    partial_share: float = 0.5
    zones: ZoneRules = DEFAULT_ZONE_RULES


DEFAULT_MANAGEMENT_RULES = ManagementRules()


class PositionState:
    """A one-unit long or short position, vectorized across days. Prices are signed by direction, so higher is always a gain."""

    def __init__(self, days: int):
        self.direction, self.opened_at, self.age, self.stop_moves = np.zeros(
            (4, days), np.int64
        )
        self.entry, self.target, self.stop, self.initial_stop = np.zeros((4, days))
        self.break_even_at, self.partial_at, self.partial_level = np.full(
            (3, days), np.nan
        )

    def step(
        self,
        rules: ManagementRules,
        timestamp: np.ndarray,
        price: np.ndarray,
        is_last: np.ndarray,
        signal: np.ndarray,
        first_stop: np.ndarray,
        target: np.ndarray,
        new_low: np.ndarray,
        new_high: np.ndarray,
    ) -> tuple:
        """Advance each day by one bar: close or manage the open position, or open one if there is none."""
        is_open = self.direction != 0
        signed_price = self.direction * price
        should_close = is_open & ((signed_price <= self.stop) | is_last)
        outcome = should_close, *self._outcome(rules, signed_price)
        self._manage(
            rules,
            timestamp,
            signed_price,
            np.where(self.direction > 0, new_low, -new_high),
        )

        side = signal * ~(is_last | np.isnan(first_stop))
        new_position = {
            "direction": side,
            "opened_at": timestamp,
            "age": 0,
            "stop_moves": 0,
        }
        new_position |= {"entry": side * price, "target": side * target}
        new_position |= dict.fromkeys(("stop", "initial_stop"), side * first_stop)
        new_position |= dict.fromkeys(
            ("break_even_at", "partial_at", "partial_level"), np.nan
        )
        vars(self).update(
            {
                name: np.where(is_open, getattr(self, name), value)
                for name, value in new_position.items()
            }
        )
        self.direction = self.direction * ~should_close
        return outcome

    def _manage(
        self,
        rules: ManagementRules,
        timestamp: np.ndarray,
        signed_price: np.ndarray,
        swing: np.ndarray,
    ) -> None:
        self.age = self.age + 1
        should_take_partial = np.isnan(self.partial_at) & (signed_price >= self.target)
        self.partial_at = np.where(should_take_partial, timestamp, self.partial_at)
        self.partial_level = np.where(
            should_take_partial, signed_price, self.partial_level
        )
        should_trail_stop = (
            (self.age > rules.swing_bars) & (self.stop < swing) & (swing < signed_price)
        )
        self.stop, self.stop_moves = (
            np.where(should_trail_stop, swing, self.stop),
            self.stop_moves + should_trail_stop,
        )
        is_break_even_due = (self.age >= rules.break_even_after) | ~np.isnan(
            self.partial_at
        )
        should_set_break_even = (
            is_break_even_due & (self.stop < self.entry) & (self.entry < signed_price)
        )
        self.stop = np.where(should_set_break_even, self.entry, self.stop)
        self.break_even_at = np.where(
            should_set_break_even, timestamp, self.break_even_at
        )

    def _outcome(self, rules: ManagementRules, signed_price: np.ndarray) -> tuple:
        mean_exit = signed_price + rules.partial_share * np.where(
            np.isnan(self.partial_at), 0, self.partial_level - signed_price
        )
        prices = (
            self.direction * signed_level
            for signed_level in (
                self.entry,
                self.initial_stop,
                self.stop,
                self.partial_level,
            )
        )
        events = self.stop_moves, self.break_even_at, self.partial_at
        pnl = (mean_exit - self.entry).round(PNL_DECIMALS)
        return (
            signed_price <= self.stop,
            self.opened_at,
            self.direction,
            *prices,
            *events,
            pnl,
        )


def with_trade_levels(bars: DataFrame, rules: ManagementRules) -> DataFrame:
    """Add stop, target and swing levels to history bars that have a signal ``direction`` and ATR columns.

    ``first_stop`` is the latest swing if it is on the loss side of the price, and otherwise uses the ATR
    stop distance. ``target`` is the latest opposing zone if it is on the profit side. ``new_low`` and
    ``new_high`` are the swings confirmed by the current bar. Swings and zones never expire.
    """
    window_clause = HISTORY_SERIES.over()
    blocks = HISTORY_SERIES.blocks(
        bars, before=max(2 * rules.swing_bars, rules.zones.move_bars + 1), after=1
    )
    swings_df = select_columns(
        blocks,
        "*",
        is_last=f"NOT lead(day) {window_clause} <=> day",
        new_high=confirmed_peak_sql(HISTORY_SERIES, "close_price", rules.swing_bars),
        new_low=f"-{confirmed_peak_sql(HISTORY_SERIES, '-close_price', rules.swing_bars)}",
        move=sharp_move_sql(HISTORY_SERIES, "atr_act", rules.zones),
    )
    move_origin_expr = f"IF(move != lag(move, 1, 0) {window_clause}, lag(close_price, {rules.zones.move_bars}) {window_clause}, NULL)"
    zone_exprs = {
        "new_supply": f"IF(move < 0, {move_origin_expr}, NULL)",
        "new_demand": f"IF(move > 0, {move_origin_expr}, NULL)",
    }
    zones_df = materialize(
        select_columns(swings_df, "*", **zone_exprs).filter("is_own")
    )
    forward_fills = {
        f"last_{level}": last_non_null(f"new_{level}")
        for level in ("low", "high", "supply", "demand")
    }
    levels_df = select_columns(
        HISTORY_SERIES.scan(zones_df, **forward_fills),
        "*",
        swing="IF(direction > 0, last_low, last_high)",
        zone="IF(direction > 0, last_supply, last_demand)",
    )
    return select_columns(
        levels_df,
        *bars.columns,
        "is_last",
        "new_low",
        "new_high",
        first_stop=f"IF(direction * (close_price - swing) > 0, swing, close_price - direction * {ATR_STOP_DISTANCE})",
        target="IF(direction * (zone - close_price) > 0, zone, NULL)",
    )


def manage_positions(bars: DataFrame, rules: ManagementRules) -> DataFrame:
    """Return one row per simulated position. A signal opens a position if none is open and a stop can be set."""
    level_columns = ("first_stop", "target", "new_low", "new_high")
    inputs = (
        "unix_micros(bar_ts)",
        "close_price",
        "is_last",
        "direction",
        *level_columns,
    )
    levels_df = with_trade_levels(bars, rules)
    passthrough_columns = ("bar_ts", "close_price")
    outcomes = fold_groups_vectorized(
        levels_df,
        HISTORY_SERIES.slice_keys,
        HISTORY_SERIES.order,
        PositionState,
        inputs,
        _OUTCOME_SCHEMA,
        (rules,),
        keep=passthrough_columns,
    )
    return outcomes.filter("closes").selectExpr(
        "symbol",
        "timestamp_micros(opened_at) AS opened_ts",
        f"{direction_to_side('held_direction')} AS side",
        "entry_price",
        "initial_stop",
        "final_stop",
        "stop_moves",
        "timestamp_micros(break_even_at) AS break_even_ts",
        "timestamp_micros(partial_at) AS partial_ts",
        "partial_price",
        "bar_ts AS closed_ts",
        "close_price AS exit_price",
        "IF(is_stopped, 'stop', 'day_end') AS exit_reason",
        "pnl",
    )
