"""Per-bar signal expressions: market regime, noise filter and the built-in experts' votes."""

from barloom.functions.literals import number
from barloom.functions.statistics import argmax
from barloom.rules import TradingRules
from barloom.sources.schemas import EMA_COLUMNS, REGIME_PROBABILITY_COLUMNS

# A bar is noisy when its relative ATR reaches the threshold. Trending regimes have higher thresholds.
NOISE_THRESHOLDS_BY_REGIME = {5: 0.0015, 6: 0.0018}
DEFAULT_NOISE_THRESHOLD = 0.0008

ADX_TREND_THRESHOLD = 25
NEUTRAL_RSI = 50

REGIME_PROBABILITIES = f"array({', '.join(f'coalesce({name}, 0D)' for name in REGIME_PROBABILITY_COLUMNS)})"
REGIME_EXPRS = {
    "regime_id": argmax(REGIME_PROBABILITIES),
    "confidence": f"array_max({REGIME_PROBABILITIES})",
}

FAN_IS_INCOMPLETE = " OR ".join(f"{ema_col} IS NULL" for ema_col in EMA_COLUMNS)
FAN_WIDTH = f"IF({FAN_IS_INCOMPLETE}, NULL, greatest({', '.join(EMA_COLUMNS)}) - least({', '.join(EMA_COLUMNS)}))"


def noise_filter_exprs(regime: str) -> dict[str, str]:
    """Return expressions that compare ``atr_rel`` with the current regime's noise threshold."""
    cases = " ".join(
        f"WHEN {regime_id} THEN {number(value)}"
        for regime_id, value in NOISE_THRESHOLDS_BY_REGIME.items()
    )
    threshold = f"CASE {regime} {cases} ELSE {number(DEFAULT_NOISE_THRESHOLD)} END"
    is_stable = f"(coalesce(atr_rel, 0D) < {threshold})"
    return {
        "noise_limit": threshold,
        "noise_level": "bround(coalesce(atr_rel, 0D), 6)",
        "is_stable": is_stable,
        "action_potential": f"IF({is_stable}, 1D, 0.1D)",
    }


def momentum_vote(price: str, previous_price: str) -> dict[str, str]:
    """Vote in the direction of the price move when ADX shows a strong trend and RSI agrees; ADX sets the confidence."""
    vote = f"""CASE WHEN adx_val > {ADX_TREND_THRESHOLD} AND {price} > {previous_price} AND rsi_val > {NEUTRAL_RSI} THEN 1
                    WHEN adx_val > {ADX_TREND_THRESHOLD} AND {price} < {previous_price} AND rsi_val < {NEUTRAL_RSI} THEN -1
                    ELSE 0 END"""
    return {"voto": vote, "confianza": f"IF({vote} = 0, 0D, rint(adx_val) / 100)"}


def guardian_vote(is_stable: str) -> dict[str, str]:
    """Vote 0 (block trading) with full confidence in a noisy market, otherwise 1 (allow trading)."""
    return {
        "voto": f"IF({is_stable} IS FALSE, 0, 1)",
        "confianza": f"IF({is_stable} IS FALSE, 1D, 0D)",
    }


def consensus_exprs(weighted_sum: str) -> dict[str, str]:
    """Return expressions for the vote sum used in decisions and the two-decimal consensus used in reporting."""
    vote_sum = f"round({weighted_sum}, 6)"
    return {"vote_sum": vote_sum, "consenso": f"bround({vote_sum}, 2)"}


def decision_direction(rules: TradingRules) -> str:
    """Return the sign of ``vote_sum`` (1 or -1) if its magnitude reaches the firing threshold, otherwise 0."""
    return f"IF(abs(vote_sum) >= {number(rules.fire_threshold)}, IF(vote_sum > 0, 1, -1), 0)"


def signal_quality(strength: str, rules: TradingRules) -> str:
    """Return a score that is 0.5 at the firing threshold and approaches 1 as the signal strengthens."""
    return f"1 - {number(rules.fire_threshold)} / (abs({strength}) + {number(rules.fire_threshold)})"


def direction_to_side(direction: str) -> str:
    return f"CASE WHEN {direction} > 0 THEN 'BUY' WHEN {direction} < 0 THEN 'SELL' END"


def side_to_direction(side: str) -> str:
    return f"CASE {side} WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 ELSE 0 END"


def format_vote(vote: str) -> str:
    return f"CASE WHEN {vote} > 0 THEN 'OK' WHEN {vote} < 0 THEN 'X' ELSE '-' END"
