"""Daily champion/challenger model selection using a sequential sign test."""

import math

from pyspark.sql import DataFrame

from barloom.operators.bars import HISTORY_SERIES
from barloom.operators.groups import fold_rows
from barloom.operators.relational import select_columns, union_by_name, aggregate_by


class _PromotionState:
    """Tracks the champion (0 or 1) and each model's wins (bars only it predicted correctly) since the last promotion."""

    def __init__(self):
        self.in_charge, self.wins = 0, (0, 0)

    def step(self, z_threshold: float, *daily_wins: int) -> tuple[int, int, bool, int]:
        losses = self.wins[self.in_charge]
        wins = self.wins[1 - self.in_charge]
        is_promoted = wins - losses > z_threshold * math.sqrt(wins + losses)
        if is_promoted:
            self.in_charge, self.wins = 1 - self.in_charge, (0, 0)
        self.wins = tuple(map(sum, zip(self.wins, daily_wins)))
        return wins, losses, is_promoted, self.in_charge


def run_daily_promotion_tests(bars: DataFrame, z_threshold: float) -> DataFrame:
    """Return the challenger's rival_wins, rival_losses and ``promoted`` flag, and the resulting champion (``in_charge``).

    A bar's ``winner`` is the only model (0 or 1) that predicted it correctly. The outcome is known on
    ``settled_on`` and counts from the next day. The test runs on one row per symbol and day, not per bar.
    """
    outcomes = select_columns(
        bars.filter("winner IS NOT NULL"), "symbol", "winner", day="settled_on"
    )
    win_exprs = {f"wins_{model}": f"count_if(winner = {model})" for model in (0, 1)}
    daily_wins = aggregate_by(
        union_by_name(bars.select(HISTORY_SERIES.slice_keys), outcomes),
        HISTORY_SERIES.slice_keys,
        **win_exprs,
    )
    result_ddl = (
        "rival_wins bigint, rival_losses bigint, promoted boolean, in_charge int"
    )
    return fold_rows(
        daily_wins,
        HISTORY_SERIES.keys,
        "day",
        _PromotionState,
        list(win_exprs),
        result_ddl,
        settings=(z_threshold,),
    ).drop(*win_exprs)
