"""Simulate trading with a cooldown after each close, while still processing each day separately.

A cooldown can span midnight, so each day depends on the previous one, but only through the
number of leading bars that are still blocked. Each day is therefore simulated for every
candidate count. A sequential scan of those outcomes, a few per day, resolves the actual
count for each day, and a final simulation with that count produces the closes.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.clock import MICROS_PER_SECOND
from barloom.operators.account import (
    IS_CLOSE,
    extract_closes,
    simulate_trading,
    build_trading_days,
)
from barloom.operators.groups import GroupBatch, map_groups
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.series import window
from barloom.rules import TradingRules
from barloom.session import materialize

_ACCOUNT_KEY = ("block_s", "symbol")
_ACCOUNT_DAY_KEY = (*_ACCOUNT_KEY, "day")
_COOLDOWN_MICROS = f"bigint(block_s) * {MICROS_PER_SECOND}"
_MIN_TIMESTAMP = np.iinfo(np.int64).min


def simulate_cooldown_closes(
    consensus: DataFrame, cooldowns: tuple[int, ...], rules: TradingRules
) -> DataFrame:
    """Simulate each cooldown (in seconds) independently and return the closes, keyed by ``block_s``."""
    bars = build_trading_days(consensus, "previous_ts")
    bars = select_columns(
        bars,
        "*",
        block_s=f"explode(array({', '.join(map(str, cooldowns))}))",
        at="unix_micros(bar_ts)",
    )
    day_window = window(_ACCOUNT_DAY_KEY, "at")
    over_full_day = (
        f"OVER ({day_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    bars = select_columns(
        bars,
        "*",
        bar_no=f"row_number() OVER ({day_window})",
        first_at=f"first(at) {over_full_day}",
        last_at_before=f"unix_micros(first(previous_ts) {over_full_day})",
    )
    # The previous close is either an end-of-day close at this day's first bar, or no later than the preceding bar.
    bars = select_columns(
        bars,
        "*",
        after_day_end=f"int(count_if(at < first_at + {_COOLDOWN_MICROS}) {over_full_day})",
        at_most_otherwise=f"int(count_if(at < last_at_before + {_COOLDOWN_MICROS}) {over_full_day})",
    )
    bars = materialize(bars.drop("previous_ts", "first_at", "last_at_before"))

    candidate_counts = (
        "explode(array_union(sequence(0, at_most_otherwise), array(after_day_end)))"
    )
    outcomes = aggregate_by(
        _simulate_with_cooldown(
            select_columns(bars, "*", blocked_bars=candidate_counts), rules
        ),
        (*_ACCOUNT_DAY_KEY, "blocked_bars"),
        last_blocked_at=f"coalesce(max(IF(bar_no <= blocked_bars, at, NULL)), {_MIN_TIMESTAMP})",
        pause_ends_at=f"coalesce(max(IF({IS_CLOSE}, at + {_COOLDOWN_MICROS}, NULL)), {_MIN_TIMESTAMP})",
    )
    selected = map_groups(
        outcomes,
        _ACCOUNT_KEY,
        "struct(day, blocked_bars)",
        _select_outcomes_kernel,
        _ACCOUNT_DAY_KEY,
        "blocked_bars int",
    )
    return extract_closes(
        _simulate_with_cooldown(
            bars.join(selected.hint("shuffle_hash"), list(_ACCOUNT_DAY_KEY)), rules
        ),
        "block_s",
    )


def _simulate_with_cooldown(bars: DataFrame, rules: TradingRules) -> DataFrame:
    bars = bars.drop("after_day_end", "at_most_otherwise")
    keys = (*_ACCOUNT_KEY, "blocked_bars")
    return simulate_trading(
        bars,
        rules,
        keys=keys,
        may_open="bar_no > blocked_bars",
        cooldown_micros=_COOLDOWN_MICROS,
    )


def _select_outcomes_kernel(outcomes: GroupBatch) -> Iterator[tuple[np.ndarray, dict]]:
    """Select each day's outcome with the most blocked bars that all fall within the active cooldown."""
    last_blocked_at = outcomes["last_blocked_at"]
    cooldown_ends_at = outcomes["pause_ends_at"]
    _, day_offsets, counts = np.unique(
        outcomes["day"], return_index=True, return_counts=True
    )
    selected, blocked_until = [], _MIN_TIMESTAMP + 1
    for offset, count in zip(day_offsets, counts):
        selected.append(
            offset
            + np.searchsorted(last_blocked_at[offset : offset + count], blocked_until)
            - 1
        )
        blocked_until = max(blocked_until, cooldown_ends_at[selected[-1]])
    yield np.array(selected), {"blocked_bars": outcomes["blocked_bars"][selected]}
