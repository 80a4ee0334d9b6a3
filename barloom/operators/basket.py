"""Compute the combined PnL of all symbols and close every position when it reaches the basket target.

The basket exit couples a day's symbols only through the times at which the target is reached (*hits*). Given
those, each symbol's day is simulated independently. Each hit depends on earlier ones, so hits are found in one
sequential pass over the day, vectorized across symbols. Days are independent and are distributed across tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.amounts import PNL_DECIMALS, to_decimal
from barloom.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY
from barloom.functions.signals import decision_direction
from barloom.operators.account import AccountState, simulate_trading
from barloom.operators.bars import HISTORY_SERIES
from barloom.operators.groups import GroupBatch, map_groups_stateful
from barloom.operators.relational import (
    with_columns,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.operators.series import window
from barloom.rules import TradingRules
from barloom.session import materialize


class PortfolioState:
    """Vectorized state: basket PnL and its baseline per day, and one account (lane) per day and symbol. PnL is in cents."""

    def __init__(self, target: float, rules: TradingRules):
        self.target = target
        self.rules = rules
        self.accounts = AccountState(0)
        self.day_numbers, self.lane_numbers = {}, {}
        self.basket, self.base, self.price, self.worth = np.zeros((4, 0))
        self.day = np.zeros(0, np.int64)

    def __call__(self, batch: GroupBatch) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield one row index and the basket PnL for each hit in the batch."""
        day_ids, account_ids = self._admit(batch)
        columns = (
            day_ids,
            account_ids,
            batch["close_price"],
            batch["consenso"],
            batch["direction"],
        )
        minutes = zip(
            batch["moment"][batch.starts], pairwise([*batch.starts, len(batch)])
        )
        hit_pnl = np.concatenate(
            [
                self._minute(time_of_day, *(column[start:end] for column in columns))
                for time_of_day, (start, end) in minutes
            ]
        )
        hit_indices = np.flatnonzero(~np.isnan(hit_pnl))
        yield hit_indices, {"basket": hit_pnl[hit_indices] / 100}

    def _admit(self, batch: GroupBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's day and account IDs, initializing empty state for new ones."""
        day_ids = _encode_keys(batch.rows["day"], self.day_numbers)
        account_ids = _encode_keys(batch.rows["lane"], self.lane_numbers)
        num_new_days = len(self.day_numbers) - len(self.base)
        num_new_accounts = len(self.lane_numbers) - len(self.day)
        self.basket, self.base = (
            np.pad(values, (0, num_new_days)) for values in (self.basket, self.base)
        )
        self.day, self.price, self.worth = (
            np.pad(values, (0, num_new_accounts))
            for values in (self.day, self.price, self.worth)
        )
        for name, initial_values in vars(AccountState(num_new_accounts)).items():
            setattr(
                self.accounts,
                name,
                np.append(getattr(self.accounts, name), initial_values),
            )
        self.day[account_ids] = day_ids
        return day_ids, account_ids

    def _minute(
        self,
        at: int,
        days: np.ndarray,
        account_ids: np.ndarray,
        price: np.ndarray,
        *votes,
    ) -> np.ndarray:
        """Process one minute's bars. Return the basket PnL on one bar of each day with a hit, and NaN elsewhere."""
        self.price[account_ids] = price
        # Status is captured before the basket rule runs, so a hit does not affect it.
        next_state, account_pnl = self._tried(
            account_ids, at, *votes, np.zeros(len(account_ids), bool)
        )
        np.add.at(self.basket, days, account_pnl - self.worth[account_ids])
        self.worth[account_ids] = account_pnl
        hit_pnl = np.full(len(account_ids), np.nan)
        is_hit = (self.basket[days] - self.base[days]) / 100 >= self.target
        if is_hit.any():
            hit_days, first_indices = np.unique(days[is_hit], return_index=True)
            hit_pnl[np.flatnonzero(is_hit)[first_indices]] = self.base[hit_days] = (
                self.basket[hit_days]
            )
            next_state, _ = self._tried(account_ids, at, *votes, is_hit)
            idle_ids = np.setdiff1d(
                np.flatnonzero(np.isin(self.day, hit_days)),
                account_ids,
                assume_unique=True,
            )
            self._adopt(
                idle_ids,
                self._tried(idle_ids, at, np.nan, 0, np.ones(len(idle_ids), bool))[0],
            )
        self._adopt(account_ids, next_state)
        return hit_pnl

    def _tried(
        self, account_ids: np.ndarray, at: int, consensus, direction, is_hit: np.ndarray
    ) -> tuple:
        """Step a copy of the given accounts at their latest prices. Return the copy and its status PnL in cents."""
        accounts = AccountState(0)
        vars(accounts).update(
            {name: values[account_ids] for name, values in vars(self.accounts).items()}
        )
        _, floating_pnl, daily_pnl, *_ = accounts.step(
            self.rules,
            at,
            self.price[account_ids],
            0,
            0,
            consensus,
            direction,
            0,
            is_hit,
        )
        return accounts, _to_cents(daily_pnl) + _to_cents(floating_pnl)

    def _adopt(self, account_ids: np.ndarray, accounts: AccountState) -> None:
        for name, values in vars(accounts).items():
            getattr(self.accounts, name)[account_ids] = values


def compute_basket_pnl(ledger_df: DataFrame) -> DataFrame:
    """Return total realized and floating PnL (``basket``) and the count of new symbols (``joined``) per day and bar_ts.

    Summing each symbol's PnL deltas avoids forward-filling its value
    to minutes in which only other symbols have bars.
    """
    pnl_expr = f"bround({to_decimal('daily_pnl')}, 2) + bround({to_decimal('floating_pnl')}, 2)"
    status_df = select_columns(
        ledger_df.filter("NOT ends_day"),
        *HISTORY_SERIES.slice_keys,
        "bar_ts",
        worth=pnl_expr,
    )
    lagged_df = select_columns(
        status_df,
        "*",
        earlier=f"lag(worth) OVER ({window(HISTORY_SERIES.slice_keys, 'bar_ts')})",
    )
    deltas_df = aggregate_by(
        lagged_df,
        ["day", "bar_ts"],
        change="sum(worth - coalesce(earlier, 0))",
        joined="count_if(earlier IS NULL)",
    )
    return select_columns(
        deltas_df,
        "day",
        "bar_ts",
        "joined",
        basket=f"sum(change) OVER ({window(['day'], 'bar_ts')})",
    )


def find_basket_hits(days: DataFrame, target: float, rules: TradingRules) -> DataFrame:
    """Return day, bar_ts and basket each time the basket PnL has gained ``target`` since midnight or the last hit.

    The ``build_trading_days`` output is read once regardless of the number of hits, and the result is
    materialized. Each task retains the account state for its days, but not their bars.
    """
    bars_df = select_columns(
        days.filter("NOT ends_day"),
        *("day", "bar_ts", "close_price", "consenso"),
        direction=decision_direction(rules),
        lane="concat(unix_date(day), ' ', symbol)",
        moment=f"pmod(unix_micros(bar_ts), {SECONDS_PER_DAY * MICROS_PER_SECOND})",
    )
    state_factory = partial(PortfolioState, target, rules)
    return materialize(
        map_groups_stateful(
            bars_df,
            ["day"],
            "moment",
            state_factory,
            ["day", "bar_ts"],
            "basket double",
        )
    )


def simulate_with_basket_hits(
    days: DataFrame, hits: DataFrame, rules: TradingRules
) -> DataFrame:
    """Build a ledger from ``build_trading_days`` output, closing all of a day's clusters at each of its ``hits``.

    A symbol with no bar at a hit, but an earlier one that day, gets a forward-filled price row with ``is_bar`` false.
    """
    symbol_hits_df = (
        days.select(HISTORY_SERIES.slice_keys)
        .distinct()
        .join(hits.select("day", "bar_ts"), "day")
    )
    timeline_df = union_by_name(
        select_columns(days, "*", is_bar="true"),
        select_columns(symbol_hits_df, "*", is_bar="false", ends_day="false"),
    )
    day_window = f"OVER ({window(HISTORY_SERIES.slice_keys, 'bar_ts, NOT is_bar')})"
    timeline_df = with_columns(
        timeline_df,
        is_hit=f"NOT is_bar OR lead(bar_ts) {day_window} <=> bar_ts",
        is_needed=f"is_bar OR lag(bar_ts) {day_window} < bar_ts",
        close_price=f"last(close_price, true) {day_window}",
    )
    return simulate_trading(
        timeline_df.filter("is_needed AND close_price IS NOT NULL"),
        rules,
        basket_hit="is_hit",
    )


def _encode_keys(keys: pa.Array, numbers: dict) -> np.ndarray:
    """Encode keys as integer IDs, adding each unseen key to ``numbers`` with the next available ID."""
    encoded = keys.dictionary_encode()
    key_ids = [
        numbers.setdefault(key, len(numbers)) for key in encoded.dictionary.to_pylist()
    ]
    return np.array(key_ids)[encoded.indices.to_numpy()]


def _to_cents(amount: np.ndarray) -> np.ndarray:
    """Convert to whole cents, matching the status rounding: to six decimal places, then half-even to two."""
    fraction, whole = np.modf(amount)
    return 100 * whole + np.rint(
        np.rint(fraction * 10**PNL_DECIMALS) / 10 ** (PNL_DECIMALS - 2)
    )
