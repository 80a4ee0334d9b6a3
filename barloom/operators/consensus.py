"""Compute the weighted consensus of all experts for each bar.

A plug-in's vote stays in effect until it votes again. Joining each bar to each expert's current
vote would multiply the row count by the number of experts. Instead, each vote is converted to a
delta of the weighted sum for each of the seven regimes (the ``shift_*`` columns). Each bar then
uses the cumulative sum of the deltas for its own regime.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.clock import to_utc_date
from barloom.functions.literals import number, text
from barloom.functions.signals import (
    consensus_exprs,
    decision_direction,
    momentum_vote,
    noise_filter_exprs,
    direction_to_side,
)
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.series import as_of, last_non_null, previous_value, total
from barloom.operators.votes import EXPERT_VOTE_SERIES
from barloom.rules import GUARDIAN_EXPERT, MOMENTUM_EXPERT, REGIMES, TradingRules
from barloom.session import materialize

CONSENSUS_INPUTS = ("regime_id", "adx_val", "rsi_val", "atr_rel")

# Maps each cumulative sum column added to a bar to its source delta column.
CUMULATIVE_VOTE_SUMS = {
    "plugins": "joined",
    **{f"standing_{regime}": f"shift_{regime}" for regime in REGIMES},
}

# Weights are rounded to multiples of 1 / _WEIGHT_SCALE. Doubles add these exactly, so cumulative sums never drift.
_WEIGHT_SCALE = number(2**40)
PLUG_IN_WEIGHT = f"rint(weight * {_WEIGHT_SCALE}) / {_WEIGHT_SCALE}"


def get_vote_changes(votes: DataFrame) -> DataFrame:
    """Filter ``get_latest_votes`` output to changed votes. ``replaced`` is the expert's previous vote, or null if none."""
    lagged_df = EXPERT_VOTE_SERIES.scan(
        select_columns(votes, "*", day=to_utc_date("bar_ts")),
        replaced=previous_value("voto"),
    )
    return lagged_df.filter("NOT voto <=> replaced")


def compute_vote_deltas(votes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the count of first-time plug-in voters and each regime's weighted vote delta per symbol and bar_ts.

    ``votes`` may be the output of either ``get_latest_votes`` or ``get_vote_changes``.
    """
    if "replaced" not in votes.columns:
        votes = get_vote_changes(votes)
    changes_df = select_columns(votes, "*", change="voto - coalesce(replaced, 0)")
    weight_exprs = {
        f"weight_{regime}": f"max(IF(regime = '{regime}', {PLUG_IN_WEIGHT}, NULL))"
        for regime in REGIMES
    }
    weighted_df = changes_df.join(
        aggregate_by(weights, ["experto_id"], **weight_exprs), "experto_id", "left"
    )
    delta_exprs = {
        f"shift_{regime}": f"sum(change * coalesce(weight_{regime}, 1D))"
        for regime in REGIMES
    }
    return aggregate_by(
        weighted_df, BAR_KEY, joined="count_if(replaced IS NULL)", **delta_exprs
    )


def with_consensus(
    bars: DataFrame,
    deltas_df: DataFrame | None,
    weights: DataFrame,
    rules: TradingRules,
) -> DataFrame:
    """Add ``vote_sum``, ``consenso`` and the ``with_ballots`` columns to bars that have the ``CONSENSUS_INPUTS``."""
    ballots_df = with_ballots(bars, deltas_df, weights, lagged=rules.vote_lag > 0)
    return select_columns(ballots_df, "*", **consensus_exprs(weighted_sum(rules)))


def with_ballots(
    bars: DataFrame,
    deltas_df: DataFrame | None,
    weights: DataFrame,
    lagged: bool = False,
) -> DataFrame:
    """Add the ``ballot`` struct used by ``weighted_sum`` and, if ``lagged``, the previous bar's ballot.

    The voters are momentum, the guardian and any plug-ins in ``deltas_df``. The result retains the
    intermediate columns previous_ts, previous_close, regime_in_force, momentum_vote, is_stable
    and the ``CUMULATIVE_VOTE_SUMS``.
    """
    cumulative_sums = {
        name: total(delta_column) for name, delta_column in CUMULATIVE_VOTE_SUMS.items()
    }
    regime_sums_sql = ", ".join(f"standing_{regime}" for regime in REGIMES)
    if deltas_df is None:
        deltas_df = bars.select(*BAR_KEY).filter("false")
        cumulative_sums = {}
        regime_sums_sql = ", ".join("0D" for _ in REGIMES)
    enriched_df = as_of(
        bars,
        deltas_df,
        ("symbol",),
        "bar_ts",
        previous_ts=last_non_null("IF(is_probe, bar_ts, NULL)", before=True),
        previous_close=last_non_null("close_price", before=True),
        previous_regime=last_non_null("regime_id", before=True),
        **cumulative_sums,
    )
    enriched_df = select_columns(
        enriched_df,
        "*",
        regime_in_force="coalesce(previous_regime, 0)",
        momentum_vote=momentum_vote("close_price", "previous_close")["voto"],
        is_stable=noise_filter_exprs("previous_regime")["is_stable"],
        ballot=f"struct(momentum_vote AS momentum, is_stable AS is_stable, array({regime_sums_sql}) AS standing)",
    )
    if lagged:
        enriched_df = HISTORY_SERIES.scan(
            materialize(enriched_df), ballot_before=previous_value("ballot")
        )
    return with_weights(
        enriched_df,
        weights,
        momentum_weight=MOMENTUM_EXPERT,
        guardian_weight=GUARDIAN_EXPERT,
    )


def get_effective_ballot_column(rules: TradingRules) -> str:
    return "ballot_before" if rules.vote_lag else "ballot"


def weighted_sum(
    rules: TradingRules, early_terms: Sequence[str] = (), late_terms: Sequence[str] = ()
) -> str:
    """Build the SQL expression for the weighted vote sum over ``with_ballots`` output.

    In a stable market the guardian adds its own vote; in a noisy one it damps the preceding votes.
    ``early_terms`` are added to the momentum term, and ``late_terms`` to the plug-in term.
    """
    ballot_column = get_effective_ballot_column(rules)
    pre_guardian_sum = (
        f"({' + '.join([f'{ballot_column}.momentum * momentum_weight', *early_terms])})"
    )
    post_guardian_sum = (
        f"({' + '.join([f'{ballot_column}.standing[regime_id]', *late_terms])})"
    )
    if rules.guardian_last:
        pre_guardian_sum = f"({pre_guardian_sum} + {post_guardian_sum})"
        post_guardian_sum = "0D"
    stable_sum = f"{pre_guardian_sum} + {rules.guardian_stable_vote} * guardian_weight"
    return f"coalesce(IF({ballot_column}.is_stable, {stable_sum}, {pre_guardian_sum} * {number(rules.veto_damping)}) + {post_guardian_sum}, 0D)"


def build_consensus_lookup(weights: DataFrame, rules: TradingRules) -> np.ndarray:
    """Return (vote_sum, consenso, direction) indexed by [momentum + 1, is_stable], for regime 0 without plug-ins."""
    if rules.vote_lag:
        raise ValueError(
            "A stream acts on each bar's own votes; vote_lag is for the batch jobs"
        )
    ballot_expr = "struct(id DIV 2 - 1 AS momentum, id % 2 = 1 AS is_stable, array(0D) AS standing)"
    ballots_df = select_columns(
        weights.sparkSession.range(6, numPartitions=1),
        "id",
        regime_id="0",
        ballot=ballot_expr,
    )
    ballots_df = with_weights(
        ballots_df,
        weights,
        momentum_weight=MOMENTUM_EXPERT,
        guardian_weight=GUARDIAN_EXPERT,
    )
    lookup_df = select_columns(
        ballots_df,
        "id",
        **consensus_exprs(weighted_sum(rules)),
        direction=decision_direction(rules),
    )
    return np.array(sorted(lookup_df.collect()))[:, 1:].reshape(3, 2, -1)


def with_weights(bars: DataFrame, weights: DataFrame, /, **experts: str) -> DataFrame:
    """Add a column with each named expert's weight in the bar's regime (default 1). At most seven rows are broadcast."""
    valid_weights_df = weights.filter(
        f"regime IN ({', '.join(text(str(regime)) for regime in REGIMES)})"
    )
    weight_exprs = {
        name: f"max(IF(experto_id = {text(expert)}, weight, NULL))"
        for name, expert in experts.items()
    }
    regime_weights_df = aggregate_by(
        select_columns(valid_weights_df, "*", regime_id="try_cast(regime AS INT)"),
        ["regime_id"],
        **weight_exprs,
    )
    weighted_df = bars.join(regime_weights_df.hint("broadcast"), "regime_id", "left")
    return select_columns(
        weighted_df,
        *bars.columns,
        **{name: f"coalesce({name}, 1D)" for name in experts},
    )


def decisions(consensus: DataFrame, rules: TradingRules, *columns: str) -> DataFrame:
    """Return a decision row, with any extra ``columns``, for each bar whose vote sum triggers a trading signal."""
    return consensus.filter(f"{decision_direction(rules)} != 0").selectExpr(
        *BAR_KEY,
        f"{direction_to_side('vote_sum')} AS side",
        "close_price AS price_at_entry",
        "regime_id",
        "consenso",
        *columns,
    )
