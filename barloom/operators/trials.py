"""Backtest many parameter combinations of the trading rules in one pass over the signals.

Signals are not replicated per trial. They are shuffled by symbol and day, once per set of about
500 trials; each day gets one header row that lists its trials; and the kernel simulates all
trials of many days together, one bar at a time, as (day x trial) arrays.

The backtest rules differ from the live ones: conviction is checked first and on the raw vote
sum, the trailing stop activates later, clusters never mix sides, and there is no loss limit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.amounts import PNL_DECIMALS, to_decimal
from barloom.functions.clock import to_utc_date
from barloom.functions.literals import number, text
from barloom.functions.signals import direction_to_side
from barloom.operators.account import with_day_end_rows
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES
from barloom.operators.drawdown import with_daily_drawdown
from barloom.operators.groups import Kernel, GroupBatch, map_groups
from barloom.operators.relational import select_columns, union_by_name, aggregate_by

TRIAL_PARAMS = (
    "umbral_disparo",
    "umbral_cierre",
    "tp_cluster",
    "trailing_pct",
    "max_ordenes",
)
TRAILING_ACTIVATION_PNL = 150.0
# Listed in order of precedence.
CLOSE_REASONS = ("day_end", "conviction", "target", "trailing")

# Avoids division by zero in the efficiency of a trial with no drawdown.
_EPSILON = 1e-9
_TRIALS_PER_SET = 512
_LANES_PER_BATCH = 8192
_MIN_LANES_PER_DAY = 64
_CLOSES_PER_BATCH = 65_536


def build_trial_days(signals: DataFrame) -> DataFrame:
    """Add day-end rows to the signals so that each day can be simulated independently."""
    columns = (*BAR_KEY, "day", "close_price", "vote_sum")
    days = with_day_end_rows(
        select_columns(signals, *columns, previous_day=to_utc_date("previous_ts")),
        "day",
        "previous_day",
    )
    return days.drop("previous_day")


@dataclass(frozen=True)
class TrialRun:
    """A backtest of multiple trials over the output of ``build_trial_days``.

    ``trials`` has a trial_id and the ``TRIAL_PARAMS`` columns. If it has a symbol column, trials
    are per symbol; otherwise all symbols share them. ``count`` is the number of trials per symbol.
    """

    days: DataFrame
    trials: DataFrame
    count: int

    def closes(self) -> DataFrame:
        """Return one row per trial and closed cluster."""
        added_schema = "trial_id bigint, opened_ts timestamp, direction tinyint, orders int, reason tinyint, final_pnl double"
        return self._fold(_closes_kernel, BAR_KEY, added_schema).selectExpr(
            "trial_id",
            *BAR_KEY,
            "opened_ts",
            f"{direction_to_side('direction')} AS side",
            "orders",
            f"array({', '.join(map(text, CLOSE_REASONS))})[reason] AS razon",
            "final_pnl",
        )

    def scores(self) -> DataFrame:
        """Return one row per symbol and trial. The kernel emits daily aggregates instead of individual closes."""
        keys = ("symbol", "trial_id")
        amount_columns = ("net", "high", "low", "fall")
        added_schema = "trial_id bigint, closes bigint, " + ", ".join(
            f"{name} double" for name in amount_columns
        )
        days = self._fold(_summary_kernel, HISTORY_SERIES.slice_keys, added_schema)
        days = with_daily_drawdown(
            select_columns(
                days,
                *keys,
                "day",
                "closes",
                **{name: to_decimal(name) for name in amount_columns},
            ),
            keys,
        )
        scores = aggregate_by(
            days,
            keys,
            closes="sum(closes)",
            total_pnl="double(sum(net))",
            max_drawdown="double(max(deepest))",
        )
        return select_columns(
            scores, "*", efficiency=f"total_pnl / (max_drawdown + {number(_EPSILON)})"
        )

    def _fold(
        self, kernel: Kernel, passthrough_columns: Sequence[str], added_schema: str
    ) -> DataFrame:
        num_sets = max(math.ceil(self.count / _TRIALS_PER_SET), 1)
        join_keys = (
            ["symbol", "trial_set"]
            if "symbol" in self.trials.columns
            else ["trial_set"]
        )
        trial_sets = aggregate_by(
            select_columns(
                self.trials, "*", trial_set=f"int(pmod(xxhash64(trial_id), {num_sets}))"
            ),
            join_keys,
            trials=f"collect_list(struct(bigint(trial_id) AS trial_id, {', '.join(TRIAL_PARAMS)}))",
        )
        days = select_columns(
            self.days, "*", trial_set=f"explode(sequence(0, {num_sets - 1}))"
        )
        group_keys = [*HISTORY_SERIES.slice_keys, "trial_set"]
        headers = (
            days.filter("NOT ends_day")
            .select(*group_keys, "ends_day")
            .distinct()
            .join(trial_sets, join_keys)
        )
        days_per_batch = (
            _LANES_PER_BATCH * num_sets // max(self.count, _MIN_LANES_PER_DAY)
        )
        return map_groups(
            union_by_name(days, headers),
            group_keys,
            "bar_ts",
            kernel,
            passthrough_columns,
            added_schema,
            days_per_batch,
        )


def flag_best_trials(scores: DataFrame, trial_column: str) -> DataFrame:
    """Add ``is_best`` to flag each symbol's most efficient trial, breaking ties by the lowest ``trial_column``."""
    rank_expr = f"row_number() OVER (PARTITION BY symbol ORDER BY efficiency DESC, {trial_column})"
    return select_columns(scores, "*", is_best=f"{rank_expr} = 1")


@dataclass(frozen=True)
class _ClosedClusters:
    """The clusters closed in one simulation step, as parallel arrays."""

    lanes: np.ndarray
    """Indices into the flattened (day x trial) arrays."""
    rows: np.ndarray
    opened_rows: np.ndarray
    units: np.ndarray
    """The signed order count, negative for sell clusters."""
    reasons: np.ndarray
    pnl: np.ndarray


class _VectorizedSimulator:
    """Simulates a batch of days, sorted by descending length so that the active days always form a prefix."""

    def __init__(self, pack: GroupBatch):
        self.pack = pack
        lengths = np.diff(pack.starts, append=len(pack)) - 1
        # The header has a null bar_ts and sorts first. A day without a header contains only a day-end row.
        has_header = (
            pack.rows["trials"].is_valid().to_numpy(zero_copy_only=False)[pack.starts]
        )
        longest_first = np.argsort(-lengths[has_header], kind="stable")
        self.headers = pack.starts[has_header][longest_first]
        self.lengths = lengths[has_header][longest_first]

        # Pad every day to the maximum trial count. Padding lanes have NaN parameters and never open an order.
        trial_lists = pack.rows["trials"].take(self.headers)
        counts = trial_lists.value_lengths().to_numpy()
        trials = trial_lists.flatten()
        self.width = counts.max(initial=0)
        self.is_used = np.arange(self.width) < counts[:, None]
        self.trial_ids = np.zeros(self.is_used.shape, dtype=np.int64)
        self.trial_ids[self.is_used] = trials.field("trial_id").to_numpy()
        self.settings = np.full((len(TRIAL_PARAMS), *self.is_used.shape), np.nan)
        self.settings[:, self.is_used] = [
            trials.field(name).to_numpy() for name in TRIAL_PARAMS
        ]

    def __iter__(self) -> Iterator[_ClosedClusters]:
        """Yield closed clusters bar by bar. Each lane tracks its open orders by side, count and summed entry price."""
        prices = self.pack["close_price"]
        votes = self.pack["vote_sum"]
        day_ends = self.pack["ends_day"]
        state = np.zeros((5, *self.is_used.shape))
        for step, num_active in enumerate(
            np.searchsorted(-self.lengths, -np.arange(self.lengths.max(initial=0)))
        ):
            fire_threshold, min_conviction, take_profit, trailing_ratio, max_orders = (
                self.settings[:, :num_active]
            )
            side, orders, cost, peak_pnl, opened_row = state[:, :num_active]
            rows = self.headers[:num_active, None] + 1 + step
            price = prices[rows]
            vote = votes[rows]
            day_end = day_ends[rows]

            pnl = np.round(side * (orders * price - cost), PNL_DECIMALS)
            np.maximum(peak_pnl, pnl, out=peak_pnl)
            low_conviction = side * vote < min_conviction
            hit_target = pnl >= take_profit
            hit_trailing_stop = (peak_pnl > TRAILING_ACTIVATION_PNL) & (
                pnl < trailing_ratio * peak_pnl
            )
            lanes = np.flatnonzero(
                (orders > 0)
                & (day_end | low_conviction | hit_target | hit_trailing_stop)
            )
            if len(lanes):
                days = lanes // self.width
                conditions = [
                    day_end.take(days),
                    low_conviction.take(lanes),
                    hit_target.take(lanes),
                    hit_trailing_stop.take(lanes),
                ]
                reasons = np.argmax(conditions, axis=0)
                units = side.take(lanes) * orders.take(lanes)
                yield _ClosedClusters(
                    lanes,
                    rows.take(days),
                    opened_row.take(lanes),
                    units,
                    reasons,
                    pnl.take(lanes) + 0.0,
                )
                state.reshape(len(state), -1)[:, lanes] = 0

            direction = np.where(vote > 0, 1.0, -1.0)
            should_open = (
                (np.abs(vote) >= fire_threshold)
                & (orders < max_orders)
                & (side != -direction)
            )
            np.copyto(opened_row, rows, where=should_open & (orders == 0))
            np.copyto(side, direction, where=should_open)
            cost += should_open * price
            orders += should_open


def _closes_kernel(pack: GroupBatch) -> Iterator[tuple[np.ndarray, dict]]:
    simulator = _VectorizedSimulator(pack)
    timestamps = pack["bar_ts"]

    def build_batch(steps: list[_ClosedClusters]) -> tuple[np.ndarray, dict]:
        closes = _ClosedClusters(
            *map(np.concatenate, zip(*(vars(step).values() for step in steps)))
        )
        return closes.rows, {
            "trial_id": simulator.trial_ids.take(closes.lanes),
            "opened_ts": timestamps[closes.opened_rows.astype(np.int64)],
            "direction": np.sign(closes.units),
            "orders": np.abs(closes.units),
            "reason": closes.reasons,
            "final_pnl": closes.pnl,
        }

    pending, num_closes = [], 0
    for step in simulator:
        pending.append(step)
        num_closes += len(step.lanes)
        if num_closes >= _CLOSES_PER_BATCH:
            yield build_batch(pending)
            pending, num_closes = [], 0
    if pending:
        yield build_batch(pending)


def _summary_kernel(pack: GroupBatch) -> Iterator[tuple[np.ndarray, dict]]:
    simulator = _VectorizedSimulator(pack)
    closes, net, max_drawdown = np.zeros((3, simulator.is_used.size))
    high, low = np.full((2, simulator.is_used.size), np.nan)
    for step in simulator:
        closes[step.lanes] += 1
        net[step.lanes] += step.pnl
        lanes = step.lanes[step.reasons != CLOSE_REASONS.index("day_end")]
        running_pnl = net[lanes]
        high[lanes] = peak_pnl = np.fmax(high[lanes], running_pnl)
        low[lanes] = np.fmin(low[lanes], running_pnl)
        max_drawdown[lanes] = np.maximum(max_drawdown[lanes], peak_pnl - running_pnl)
    summary = {
        "trial_id": simulator.trial_ids,
        "closes": closes,
        "net": net,
        "high": high,
        "low": low,
        "fall": max_drawdown,
    }
    used_lanes = np.flatnonzero(simulator.is_used)
    yield simulator.headers.repeat(simulator.width)[used_lanes], {
        name: values.take(used_lanes) for name, values in summary.items()
    }
