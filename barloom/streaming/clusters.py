"""Vectorized risk management state machines that process arrays of messages.

Unlike historical data with its many short days, a session has a few long segments, so the computation is
vectorized across candidate order clusters: each decision is simulated for a few rows as if it had opened one.
This finds the exit of nearly every candidate, and the actual clusters are selected by jumping from exit to exit.
"""

import math
from collections.abc import Callable

import numpy as np

from barloom.functions.amounts import PNL_DECIMALS
from barloom.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY
from barloom.rules import (
    EXIT_END_OF_DAY,
    EXIT_LOW_CONVICTION,
    EXIT_TAKE_PROFIT,
    EXIT_TRAILING_STOP,
    TradingRules,
)

# Model confidence thresholds below which a profitable cluster, or any cluster, is closed.
PROTECT_PROFIT_THRESHOLD = 0.40
LOW_CONFIDENCE_THRESHOLD = 0.30

# Confidence-based exit reasons.
EXIT_LOW_CONFIDENCE = "EUTANASIA"
EXIT_SIGNAL_REVERSAL = "REVERSION"
EXIT_PROFIT_PROTECTION = "PROTECCION"

# A PnL bound computed from aggregates must be at least this far below 0 to rule out rounding error.
_ROUNDING_MARGIN = 1e-3
# Initial lookahead for every candidate cluster. It grows geometrically for actual clusters that stay open longer.
_INITIAL_SCAN_ROWS = 16
_SCAN_GROWTH_FACTOR = 8
# Exit reasons indexed by code, in order of precedence; 0 means no exit.
_RULE_EXIT_REASONS = np.array(
    [None, EXIT_END_OF_DAY, EXIT_TAKE_PROFIT, EXIT_TRAILING_STOP, EXIT_LOW_CONVICTION]
)
_CONFIDENCE_EXIT_REASONS = np.array(
    [None, EXIT_LOW_CONFIDENCE, EXIT_SIGNAL_REVERSAL, EXIT_PROFIT_PROTECTION]
)

ColumnArrays = dict[str, np.ndarray]


class Cluster:
    """Aggregate state of open one-unit orders. Prices are relative to the first entry to keep the sums small."""

    def __init__(self):
        self.orders = self.net_units = self.first_direction = 0
        self.first_price = self.net_cost = 0.0

    def add_several(
        self,
        order_count: int,
        first_direction: int,
        first_price: float,
        net_units: int,
        net_notional: float,
    ) -> None:
        """Add pre-aggregated orders. Sell orders count as negative in ``net_units`` and ``net_notional``."""
        if not self.orders:
            self.first_direction, self.first_price, self.net_units, self.net_cost = (
                first_direction,
                first_price,
                0,
                0.0,
            )
        self.orders += order_count
        self.net_units += net_units
        self.net_cost += net_notional - net_units * self.first_price

    def pnl(self, price: float) -> float:
        return (
            round(
                self.net_units * (price - self.first_price) - self.net_cost,
                PNL_DECIMALS,
            )
            + 0.0
        )

    def holdings(self, price: np.ndarray, *new_orders: np.ndarray) -> ColumnArrays:
        """Compute the running state and ``pnl`` along each matrix row, with ``new_orders`` as in ``add_several``."""
        order_count, first_direction, first_price, net_units, net_notional = new_orders
        first_direction = first_direction[:, :1]
        first_price = first_price[:, :1]
        initial_units = 0
        initial_cost = 0.0
        if self.orders:
            first_direction = self.first_direction
            first_price = self.first_price
            initial_units = self.net_units
            initial_cost = self.net_cost
        position = {
            "orders": self.orders + order_count.cumsum(axis=1),
            "net_units": initial_units + net_units.cumsum(axis=1),
        }
        position["net_cost"] = initial_cost + (
            net_notional - net_units * first_price
        ).cumsum(axis=1)
        position["pnl"] = (
            position["net_units"] * (price - first_price) - position["net_cost"]
        ).round(PNL_DECIMALS) + 0.0
        return position | {
            "first_direction": first_direction,
            "first_price": first_price,
        }

    def follow(
        self,
        is_entry: np.ndarray,
        simulate: Callable[["Cluster", np.ndarray], ColumnArrays],
    ) -> ColumnArrays:
        """Advance the state and return the open cluster's values for each row, or zeros where none is open.

        A row flagged in ``is_entry`` starts a cluster unless one is already open. Given a cluster and a matrix
        of row indices, ``simulate`` returns the ``holdings`` and exit ``reason`` codes along each matrix row.
        """
        last_index = len(is_entry) - 1
        starts = np.flatnonzero(is_entry)
        empty_cluster = type(self)()

        def scan_window(
            cluster: Cluster, starts: np.ndarray, window_size: int
        ) -> tuple[ColumnArrays, np.ndarray]:
            indices = np.minimum(starts[:, None] + np.arange(window_size), last_index)
            values = {
                name: np.broadcast_to(value, indices.shape)
                for name, value in simulate(cluster, indices).items()
            }
            is_end = (values["reason"] > 0) | (indices == last_index)
            return values, is_end.any(axis=1) * (is_end.argmax(axis=1) + 1)

        def scan_until_exit(cluster: Cluster, start: int) -> int:
            window_size, length = _INITIAL_SCAN_ROWS, 0
            while not length:
                window_size = min(
                    window_size * _SCAN_GROWTH_FACTOR, len(is_entry) - start
                )
                values, (length,) = scan_window(cluster, np.array([start]), window_size)
                for name, value in values.items():
                    ledger[name][start : start + length] = value[0, :length]
            return length

        candidate_values, lengths = scan_window(
            empty_cluster, starts, _INITIAL_SCAN_ROWS
        )
        ledger = {
            name: np.zeros(len(is_entry), value.dtype)
            for name, value in candidate_values.items()
        }
        successors = np.searchsorted(starts, starts + lengths).tolist()
        is_selected = np.zeros(len(starts), dtype=bool)
        candidate = (
            np.searchsorted(starts, scan_until_exit(self, 0)) if self.orders else 0
        )
        while candidate < len(starts):
            is_selected[candidate] = True
            exceeds_window = successors[candidate] == candidate
            candidate = (
                np.searchsorted(
                    starts,
                    starts[candidate]
                    + scan_until_exit(empty_cluster, starts[candidate]),
                )
                if exceeds_window
                else successors[candidate]
            )
        selected, offsets = np.nonzero(
            np.arange(_INITIAL_SCAN_ROWS) < (lengths * is_selected)[:, None]
        )
        for name, value in candidate_values.items():
            ledger[name][starts[selected] + offsets] = value[selected, offsets]

        for name in vars(self).keys() & ledger.keys():
            setattr(
                self,
                name,
                (
                    getattr(empty_cluster, name)
                    if ledger["reason"][last_index]
                    else ledger[name][last_index].item()
                ),
            )
        return ledger


class ManagedCluster(Cluster):
    """An order cluster that applies all trading rules except the daily loss limit."""

    def __init__(self):
        super().__init__()
        self.opened_at, self.peak = None, 0.0

    def step(
        self,
        rules: TradingRules,
        timestamps: np.ndarray,
        price: np.ndarray,
        is_day_end: np.ndarray,
        is_quote: np.ndarray,
        consensus: np.ndarray,
        direction: np.ndarray,
    ) -> tuple:
        """Process quotes, consensus values and decisions, returning the open orders, PnL and exit details after each."""

        def simulate(cluster: ManagedCluster, indices: np.ndarray) -> ColumnArrays:
            prices = price[indices]
            quote_mask = is_quote[indices]
            requested = direction[indices]
            placed = requested * (
                cluster.orders + np.abs(requested).cumsum(axis=1) <= rules.max_orders
            )
            position = cluster.holdings(
                prices, np.abs(placed), placed, prices, placed, placed * prices
            )
            peak = np.maximum(
                np.maximum.accumulate(position["pnl"] * quote_mask, axis=1),
                cluster.peak,
            )
            reason = _first_matching_condition(
                quote_mask & is_day_end[indices],
                quote_mask & (position["pnl"] >= rules.profit_target),
                quote_mask
                & (peak > rules.trailing_from)
                & (position["pnl"] < rules.trailing_share * peak),
                position["first_direction"] * consensus[indices]
                < rules.conviction_floor,
            )
            opened_at = (
                cluster.opened_at if cluster.orders else timestamps[indices[:, :1]]
            )
            return position | {"peak": peak, "opened_at": opened_at, "reason": reason}

        position = self.follow((direction != 0) & (rules.max_orders > 0), simulate)
        no_exit = position["reason"] == 0
        cluster_columns = (
            position[name] for name in ("opened_at", "first_direction", "orders")
        )
        status = position["orders"] * no_exit, position["pnl"] * no_exit + 0.0
        return (
            *status,
            _RULE_EXIT_REASONS[position["reason"]],
            *cluster_columns,
            np.where(no_exit, np.nan, position["pnl"]),
        )

    def glides(
        self, rules: TradingRules, has_day_end: bool, order_count: int, *bounds: float
    ) -> bool:
        """Skip a block and return True if its price and consensus ``bounds`` rule out an exit and it adds no order."""
        if has_day_end or (order_count and self.orders < rules.max_orders):
            return False
        if not self.orders:
            return True
        pnls = [self.pnl(price) for price in bounds[:2] if not math.isnan(price)]
        peak = max([self.peak, *pnls])
        if peak > rules.trailing_from and any(
            pnl < rules.trailing_share * peak for pnl in pnls
        ):
            return False
        has_low_conviction = any(
            self.first_direction * consensus < rules.conviction_floor
            for consensus in bounds[2:]
        )
        if has_low_conviction or any(pnl >= rules.profit_target for pnl in pnls):
            return False
        self.peak = peak
        return True

    def identity(self) -> int | None:
        """Return the cluster's open time, which fully determines its state, or None if no orders are open."""
        return self.opened_at if self.orders else None


class BarAccount(ManagedCluster):
    """A single symbol's order cluster that also tracks realized PnL and enforces the daily loss limit."""

    def __init__(self):
        super().__init__()
        self.day = None
        self.daily_pnl = 0.0
        self.realized = 0.0

    def trade(
        self, rules: TradingRules, timestamps: np.ndarray, *signals: np.ndarray
    ) -> ColumnArrays:
        """Return each bar's status and exit details, given its timestamp, price, consensus and signal direction."""
        days = timestamps // (SECONDS_PER_DAY * MICROS_PER_SECOND)
        by_day = zip(
            *(
                np.split(column, np.flatnonzero(np.diff(days)) + 1)
                for column in (days, timestamps, *signals)
            )
        )
        ledgers = [self._trade_day(rules, int(day[0]), *bars) for day, *bars in by_day]
        return {
            name: np.concatenate([ledger[name] for ledger in ledgers])
            for name in ledgers[0]
        }

    def _trade_day(
        self, rules: TradingRules, day: int, *bars: np.ndarray
    ) -> ColumnArrays:
        """Simulate one trading day, expanding each bar into a quote, a consensus and a decision message."""
        timestamps, price, consensus, direction = (column.repeat(3) for column in bars)
        message_type, initial_state = np.arange(len(timestamps)) % 3, dict(vars(self))
        is_day_end = (np.arange(len(timestamps)) == 0) & (day != self.day)
        direction = direction * (message_type == 2)
        messages = (
            timestamps,
            price,
            is_day_end,
            message_type == 0,
            np.where(message_type == 1, consensus, np.nan),
            direction,
        )
        while True:
            open_orders, floating_pnl, *exit_columns = self.step(rules, *messages)
            exit_pnl = np.nan_to_num(exit_columns[-1])
            daily_pnl = (
                self.daily_pnl * (day == self.day) + np.cumsum(exit_pnl * ~is_day_end)
            ).round(PNL_DECIMALS)
            rejected_indices = np.flatnonzero(
                (daily_pnl <= rules.daily_loss_limit) & (direction != 0)
            )
            if not len(rejected_indices):
                break
            direction[rejected_indices[0] :] = 0
            vars(self).update(initial_state)
        realized_pnl = (self.realized + np.cumsum(exit_pnl)).round(PNL_DECIMALS)
        self.day, self.daily_pnl, self.realized = day, daily_pnl[-1], realized_pnl[-1]

        status = {
            "open_orders": open_orders,
            "floating_pnl": floating_pnl,
            "daily_pnl": daily_pnl,
            "total_pnl": realized_pnl + floating_pnl,
        }
        exit_indices = np.flatnonzero(message_type == 0) + np.isnan(
            exit_columns[-1][::3]
        )
        names = ("razon", "opened_at", "first_direction", "orders", "final_pnl")
        exits = {
            name: values[exit_indices] for name, values in zip(names, exit_columns)
        }
        return {name: values[::3] for name, values in status.items()} | exits


class ConfidenceExit(Cluster):
    """An order cluster whose exits are driven by the model's vote and confidence."""

    def step(
        self,
        is_quote: np.ndarray,
        price: np.ndarray,
        vote: np.ndarray,
        confidence: np.ndarray,
        *new_orders: np.ndarray,
    ) -> tuple:
        """Evaluate each quote, then add the orders that follow it. Return the PnL, exit reason and open order count."""
        # Shift the orders by one row so they are applied just before the next row's quote.
        is_quote, price, vote, confidence = (
            np.pad(column, (0, 1)) for column in (is_quote, price, vote, confidence)
        )
        new_orders = [np.pad(column, (1, 0)) for column in new_orders]

        def simulate(cluster: Cluster, indices: np.ndarray) -> ColumnArrays:
            position = cluster.holdings(
                price[indices], *(column[indices] for column in new_orders)
            )
            is_profitable = position["pnl"] > 0
            reason = _first_matching_condition(
                ~is_profitable & (confidence[indices] < LOW_CONFIDENCE_THRESHOLD),
                is_profitable
                & (np.sign(vote[indices]) == -position["first_direction"]),
                is_profitable
                & (
                    (vote[indices] == 0)
                    | (confidence[indices] < PROTECT_PROFIT_THRESHOLD)
                ),
            )
            return position | {"reason": reason * is_quote[indices]}

        position = self.follow(new_orders[0] > 0, simulate)
        pnl = np.where(is_quote & (position["orders"] > 0), position["pnl"], np.nan)
        return (
            pnl[:-1],
            _CONFIDENCE_EXIT_REASONS[position["reason"][:-1]],
            (position["orders"] * (position["reason"] == 0))[:-1],
        )

    def glides(
        self,
        has_low_confidence: bool,
        low: float,
        high: float,
        max_long_pnl: float,
        max_short_pnl: float,
        *new_orders,
    ) -> bool:
        """Skip a block of quotes, add its orders and return True if it cannot trigger an exit.

        ``max_long_pnl`` and ``max_short_pnl`` are the highest PnL of the new orders alone at any quote
        that would close a profitable long or short cluster, respectively.
        """
        max_existing_pnl = max(self.pnl(low), self.pnl(high)) if self.orders else 0.0
        max_new_pnl = (
            max_long_pnl
            if (self.first_direction if self.orders else new_orders[1]) > 0
            else max_short_pnl
        )
        if (
            has_low_confidence
            or max_existing_pnl + max_new_pnl
            > -_ROUNDING_MARGIN * bool(max_existing_pnl or max_new_pnl)
        ):
            return False
        self.add_several(*new_orders)
        return True

    def identity(self) -> int:
        """Return the order count, which identifies where the cluster started because every decision adds an order."""
        return self.orders


def _first_matching_condition(*conditions: np.ndarray) -> np.ndarray:
    """Return the 1-based index of the first true condition for each element, or 0 if none is true."""
    return np.select(conditions, range(1, len(conditions) + 1))
