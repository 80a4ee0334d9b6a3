"""Trading rule thresholds and the identifiers used in job output."""

from dataclasses import dataclass

REGIMES = range(7)
TREND_REGIMES = (5, 6)

# Expert ids.
MOMENTUM_EXPERT = "momentum_v1"
GUARDIAN_EXPERT = "guardian_vestibular_v1"
RSI_EXPERT = "rsi_v1"
CHAMPION_MODEL = "pattern_v1"
CHALLENGER_MODEL = "pattern_v2"
VISUAL_ALPHA_MODEL = "ia_visual_alpha_v1"
TREE_MODEL = "trees_v1"

# Reasons for closing a cluster of orders.
EXIT_END_OF_DAY = "FIN_DIA_EOD"
EXIT_TAKE_PROFIT = "OBJETIVO_OPTUNA"
EXIT_TRAILING_STOP = "TRAILING_OPTUNA"
EXIT_LOW_CONVICTION = "CONVICCION_BAJA_OPTUNA"
FLASH_CRASH = "FLASH_CRASH"
EXIT_TREND_REVERSAL = "INVERSION_REGIMEN"
EXIT_BASKET_TARGET = "OBJETIVO_CESTA"


@dataclass(frozen=True)
class TradingRules:
    """Order entry and exit parameters. Amounts are in price units, assuming one-unit orders."""

    fire_threshold: float = 0.75
    """Minimum absolute vote sum that triggers a decision."""
    veto_damping: float = 0.1
    """Multiplier applied in a noisy market to votes cast before the guardian's."""
    guardian_stable_vote: int = 1
    """The guardian's vote in a stable market. If 1, a stable market alone is a buy signal."""
    guardian_last: bool = False
    """If True, the guardian votes last and damps all other experts; otherwise it votes right after momentum."""
    vote_lag: int = 0
    """If 1, each bar uses the previous bar's votes and stability flag."""
    conviction_floor: float = 0.2837
    """A cluster closes when the consensus in its direction falls below this value."""
    profit_target: float = 236.11
    trailing_from: float = 100.0
    """Peak PnL above which the trailing stop is activated."""
    trailing_share: float = 0.7979
    """Fraction of peak PnL that a cluster must retain once the trailing stop is active."""
    max_orders: int = 10
    daily_loss_limit: float = -10000.0
    """New orders are blocked while the day's realized PnL is at or below this value."""

    def __post_init__(self):
        if self.vote_lag not in (0, 1):
            raise ValueError(f"vote_lag must be 0 or 1, not {self.vote_lag}")


DEFAULT_RULES = TradingRules()
