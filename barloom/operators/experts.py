"""Define experts and generate their votes. An expert is any rule that maps a bar to a vote."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.signals import guardian_vote, momentum_vote, noise_filter_exprs
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, get_history_bars
from barloom.operators.series import previous_value
from barloom.rules import GUARDIAN_EXPERT, MOMENTUM_EXPERT, RSI_EXPERT, TradingRules

# Experts vote in rank order. In a noisy market, the guardian down-weights the votes cast before its own.
GUARDIAN_RANK = 0


@dataclass(frozen=True)
class Expert:
    """A voting rule defined by SQL strings or Column expressions, which may call a pandas UDF.

    Expressions can reference the history columns listed in ``reads``, plus ``close_price``,
    ``previous_close``, ``regime_id`` and ``regime_in_force`` (the previous bar's regime).
    """

    experto_id: str
    voto: str | Column
    """Vote: 1 to buy, -1 to sell, 0 for neutral."""
    confianza: str | Column
    """Confidence, from 0 to 1."""
    meta: str | Column = "NULL"
    reads: Sequence[str] = ()
    rank: int = GUARDIAN_RANK + 1

    def part(self, name: str, data_type: str) -> Column:
        expr = getattr(self, name)
        return (
            (F.expr(expr) if isinstance(expr, str) else expr)
            .cast(data_type)
            .alias(name)
        )

    def with_vote(self, bars: DataFrame, history: DataFrame, column: str) -> DataFrame:
        return bars.withColumn(column, self.part("voto", "int"))


MOMENTUM = Expert(
    MOMENTUM_EXPERT,
    **momentum_vote("close_price", "previous_close"),
    reads=("adx_val", "rsi_val"),
    rank=-2,
)
GUARDIAN = Expert(
    GUARDIAN_EXPERT,
    **guardian_vote(noise_filter_exprs("regime_in_force")["is_stable"]),
    reads=("atr_rel",),
    rank=GUARDIAN_RANK,
)
RSI_REVERSAL = Expert(
    RSI_EXPERT,
    voto="CASE WHEN rsi_val > 70 THEN -1 WHEN rsi_val < 30 THEN 1 ELSE 0 END",
    confianza="least(abs(coalesce(rsi_val, 50D) - 50) / 50, 1D)",
    meta="CASE WHEN rsi_val > 70 THEN 'overbought' WHEN rsi_val < 30 THEN 'oversold' END",
    reads=("rsi_val",),
    rank=-1,
)
DEFAULT_EXPERTS = (MOMENTUM, GUARDIAN, RSI_REVERSAL)


def guardian(rules: TradingRules) -> Expert:
    """Return the guardian expert with the stable-market vote configured in ``rules``."""
    return replace(GUARDIAN, voto=f"{rules.guardian_stable_vote} * {GUARDIAN.voto}")


def get_bars_with_context(history: DataFrame, *columns: str) -> DataFrame:
    """Return history bars with ``columns``, plus the previous bar's close and regime for use by experts."""
    bars = get_history_bars(history, "regime_id", *columns)
    bars = HISTORY_SERIES.scan(
        bars,
        previous_close=previous_value("close_price"),
        previous_regime=previous_value("regime_id"),
    )
    return bars.selectExpr("*", "coalesce(previous_regime, 0) AS regime_in_force")


def generate_votes(
    bars: DataFrame, experts: Sequence[Expert], explained: bool = True
) -> DataFrame:
    """Generate one vote per bar and expert in a single pass. Include ``meta`` only if ``explained`` is true."""
    validate_unique_ids([expert.experto_id for expert in experts])
    return bars.select(
        *BAR_KEY,
        F.inline(
            F.array(*(_build_vote_struct(expert, explained) for expert in experts))
        ),
    )


def validate_unique_ids(ids: Sequence[str]) -> None:
    if len(set(ids)) != len(ids):
        raise ValueError(f"Expert ids must differ: {ids}")


def _build_vote_struct(expert: Expert, explained: bool) -> Column:
    fields = (
        expert.part("voto", "int"),
        expert.part("confianza", "double"),
        expert.part("meta", "string"),
    )
    return F.struct(
        F.lit(expert.experto_id).alias("experto_id"),
        *(fields if explained else fields[:-1]),
    )
