"""Per-bar signals derived from the market history: regime, noise and expert votes.

Bars are deduplicated to their latest version, which is kept only if its close is positive.
"Previous" means the symbol's preceding bar, regardless of the time gap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.signals import (
    REGIME_PROBABILITIES,
    momentum_vote,
    noise_filter_exprs,
    direction_to_side,
)
from barloom.functions.statistics import approx_quantiles
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, get_history_bars
from barloom.operators.experts import (
    DEFAULT_EXPERTS,
    Expert,
    get_bars_with_context,
    generate_votes,
)
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.senses import (
    IS_HIGH_CONFIDENCE,
    IS_LOW_CONFIDENCE,
    STABILITY_BARS,
    with_stability,
)
from barloom.operators.series import SeriesSpec, running_max
from barloom.sinks.output import Output
from barloom.sources.schemas import REGIME_PROBABILITY_COLUMNS
from barloom.sources.tables import read_table


@job
def regime_pulses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each bar's most probable regime and its probability, breaking ties by lowest regime ID.

    Regime 0 is a range, 5 a trend and 6 an explosive trend. Missing probabilities are treated as 0.
    """
    return get_history_bars(
        read_table(spark, tables_dir, "market_history"), "regime_id", "confidence"
    ).drop("day")


@job
def noise_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each bar as stable or noisy using the noise threshold of the previous bar's regime.

    A bar is noisy when its relative ATR reaches that threshold. This determines the guardian expert's vote.
    """
    bars = get_bars_with_context(
        read_table(spark, tables_dir, "market_history"), "atr_rel"
    )
    return select_columns(
        bars, *BAR_KEY, "regime_in_force", **noise_filter_exprs("regime_in_force")
    )


@job
def momentum_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the momentum expert's vote for every bar, including neutral votes.

    The vote follows the last price move when ADX is above 25 and RSI confirms it (above 50 up, below 50 down).
    """
    bars = get_bars_with_context(
        read_table(spark, tables_dir, "market_history"), "adx_val", "rsi_val"
    )
    return select_columns(
        bars, *BAR_KEY, **momentum_vote("close_price", "previous_close")
    )


@job
def expert_panel_signals(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    panel: Sequence[Expert] = DEFAULT_EXPERTS,
) -> DataFrame:
    """Write every vote of a panel of experts to ``votes`` and return the buy and sell signals."""
    history = read_table(spark, tables_dir, "market_history")
    bars = get_bars_with_context(
        history, *(column for expert in panel for column in expert.reads)
    )
    signals = (
        Output(spark, output_dir)
        .save("votes", generate_votes(bars, panel))
        .filter("voto != 0")
    )
    return signals.selectExpr(
        *BAR_KEY,
        "experto_id",
        "voto",
        f"{direction_to_side('voto')} AS side",
        "confianza",
        "meta",
    )


@job
def regime_consistency(
    spark: SparkSession, tables_dir: str, window_bars: int = STABILITY_BARS
) -> DataFrame:
    """Compute each bar's regime stability over the last ``window_bars`` bars, and the regime's run length.

    A regime that changes from bar to bar is a poor basis for weighting the experts.
    """
    bars = get_history_bars(
        read_table(spark, tables_dir, "market_history"), "regime_id"
    )
    lag_1, lag_2 = (
        f"lag(regime_id, {offset}) {HISTORY_SERIES.over()}" for offset in (1, 2)
    )
    blocks = select_columns(
        HISTORY_SERIES.blocks(bars, before=max(window_bars - 1, 2)),
        "*",
        changed=f"(regime_id != {lag_1}) IS TRUE",
        is_erratic=f"(regime_id != {lag_1} AND regime_id != {lag_2} AND {lag_1} != {lag_2}) IS TRUE",
    )
    change_count_expr = (
        f"int(count_if(changed) {HISTORY_SERIES.over(2 - window_bars, 0)})"
    )
    stability = select_columns(
        with_stability(blocks, window_bars), "*", regime_changes=change_count_expr
    ).filter("is_own")
    # Run length is unbounded, so carry each run's start position across block boundaries.
    runs = SeriesSpec(HISTORY_SERIES.keys, "position", "block").scan(
        stability, run_start=running_max("IF(changed, position, 0)")
    )
    return runs.selectExpr(
        *BAR_KEY,
        "regime_id",
        "regime_changes",
        "stability_index",
        "position - run_start + 1 AS run_bars",
        "is_erratic",
    )


@job
def regime_clarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each bar's regime certainty by the maximum and the entropy of its regime probabilities."""
    bars = get_history_bars(
        read_table(spark, tables_dir, "market_history"),
        "confidence",
        *REGIME_PROBABILITY_COLUMNS,
    )
    bars = select_columns(
        bars, "*", positive=f"filter({REGIME_PROBABILITIES}, p -> p > 0)"
    )
    bars = select_columns(
        bars, "*", mass="aggregate(positive, 0D, (mass, p) -> mass + p)"
    )
    return select_columns(
        bars,
        *BAR_KEY,
        "confidence",
        entropy="IF(mass > 0, aggregate(positive, 0D, (entropy, p) -> entropy - p / mass * ln(p / mass)), NULL)",
        is_clear=IS_HIGH_CONFIDENCE,
        is_weak=IS_LOW_CONFIDENCE,
    )


@job
def noise_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 of the relative ATR per regime, for recalibrating the noise thresholds."""
    bars = get_history_bars(
        read_table(spark, tables_dir, "market_history"), "regime_id", "atr_rel"
    )
    bars_with_atr = bars.filter("atr_rel IS NOT NULL")
    regime_stats = aggregate_by(
        bars_with_atr,
        ["regime_id"],
        bars="count(*)",
        atr=approx_quantiles("atr_rel", 0.5, 0.9, 0.99),
    )
    return select_columns(
        regime_stats,
        "regime_id",
        "bars",
        atr_p50="atr[0]",
        atr_p90="atr[1]",
        atr_p99="atr[2]",
    )
