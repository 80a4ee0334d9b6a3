"""Retrospective analysis jobs: evaluate decision outcomes and expert performance."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import SECONDS_PER_DAY, to_utc_date, week_start
from barloom.functions.literals import number, text
from barloom.functions.signals import REGIME_PROBABILITIES
from barloom.operators.account import IS_CLOSE, simulate_trading, build_trading_days
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, get_history_bars
from barloom.operators.consensus import get_effective_ballot_column, decisions
from barloom.operators.relational import select_columns, union_by_name, aggregate_by
from barloom.operators.series import window
from barloom.operators.votes import get_latest_votes, build_vote_intervals, pivot_votes
from barloom.operators.windows import ATR_LABEL, FAST_LABEL, LabelSpec, label_to_vote
from barloom.plans.trading import build_history_consensus
from barloom.rules import (
    CHALLENGER_MODEL,
    CHAMPION_MODEL,
    DEFAULT_RULES,
    GUARDIAN_EXPERT,
    MOMENTUM_EXPERT,
    TradingRules,
)
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources.reputation import format_files
from barloom.sources.schemas import REGIME_PROBABILITY_COLUMNS
from barloom.sources.tables import read_table

_REPUTATION_KEY = ("regime", "experto_id")


@job
def expert_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the hit rate of buy and sell votes against the three-bar forward return, per expert and regime.

    ``mean_reward`` is the mean return from following those votes.
    """
    bars = _load_bars_with_outcome(spark, tables_dir, FAST_LABEL, "regime_id")
    directional_votes = (
        get_latest_votes(read_table(spark, tables_dir, "expert_votes"))
        .filter("voto != 0")
        .join(bars, list(BAR_KEY))
    )
    return aggregate_by(
        select_columns(directional_votes, "*", reward="voto * outcome"),
        ["experto_id", "regime_id"],
        calls="count(*)",
        hits="count_if(reward > 0)",
        hit_rate="count_if(reward > 0) / count(*)",
        mean_reward="avg(reward)",
    )


@job
def champion_challenger(
    spark: SparkSession,
    tables_dir: str,
    champion: str = CHAMPION_MODEL,
    challenger: str = CHALLENGER_MODEL,
) -> DataFrame:
    """Compare champion and challenger accuracy per symbol and week, on the bars that both voted on.

    A vote is correct if it matches the bar's volatility-scaled label. ``promote`` is true only
    if the challenger is strictly more accurate.
    """
    votes = read_table(spark, tables_dir, "expert_votes")
    paired_votes = pivot_votes(votes, champion=champion, challenger=challenger)
    labeled_votes = select_columns(
        paired_votes.dropna().join(
            _load_bars_with_outcome(spark, tables_dir, ATR_LABEL, "atr_rel"),
            list(BAR_KEY),
        ),
        "*",
        week_start=week_start("day"),
        truth=label_to_vote(ATR_LABEL.label("outcome")),
    )
    return aggregate_by(
        labeled_votes,
        ["symbol", "week_start"],
        bars="count(*)",
        champion_accuracy="count_if(champion = truth) / count(*)",
        challenger_accuracy="count_if(challenger = truth) / count(*)",
        promote="count_if(challenger = truth) > count_if(champion = truth)",
    )


@job
def decision_memory(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``memory``: each decision with its bar's signals and its cluster's outcome.

    Use this table to analyze which market conditions led to profitable trades.
    """
    signal_columns = ("adx_val", "rsi_val", "atr_rel", "is_stable", "momentum_vote")
    consensus = build_history_consensus(
        spark, tables_dir, rules, *REGIME_PROBABILITY_COLUMNS
    )
    ledger = simulate_trading(
        build_trading_days(consensus, *REGIME_PROBABILITY_COLUMNS, *signal_columns),
        rules,
    )

    # Each day is sorted in descending time order, so the last close in the frame is the next one chronologically.
    over_later_rows = f"OVER ({window(HISTORY_SERIES.slice_keys, 'bar_ts DESC')} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    close_event = f"IF({IS_CLOSE}, struct(bar_ts AS closed_ts, razon, final_pnl, opened_at), NULL)"
    ledger = select_columns(
        ledger, "*", ending=f"last({close_event}, true) {over_later_rows}"
    ).filter("NOT ends_day")
    outcome_columns = (
        f"IF(ending.opened_at <= unix_micros(bar_ts), ending.{name}, NULL) AS {name}"
        for name in ("closed_ts", "razon", "final_pnl")
    )
    decision_log = decisions(
        ledger,
        rules,
        f"{REGIME_PROBABILITIES} AS regime_probs",
        *signal_columns,
        *outcome_columns,
    )
    return Output(spark, output_dir).save("memory", decision_log)


@job
def reputation_learning(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    prior_trades: float = 20.0,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Update each expert's weight per regime from the outcomes of the clusters it supported.

    An expert supports a cluster if its active vote matched the cluster's direction at entry.
    The new weight is the initial weight times twice the expert's cumulative hit rate, so it ranges
    from 0 to twice the initial weight. The hit rate is smoothed with ``prior_trades``
    pseudo-observations at 50%, which limits the effect of a few lucky trades.

    Returns and writes ``weights``, one row per regime, expert and day with closed clusters. Also
    writes ``reputation_files``, a full snapshot as of the end of each such day.
    """
    initial_weights = read_table(spark, tables_dir, "expert_weights")
    daily_results = aggregate_by(
        _get_cluster_supporters(spark, tables_dir, rules),
        [*_REPUTATION_KEY, "trade_date"],
        wins="count_if(final_pnl > 0)",
        losses="count_if(final_pnl < 0)",
    )
    running_wins, running_trades = (
        f"sum({count}) OVER ({window(_REPUTATION_KEY, 'trade_date')})"
        for count in ("wins", "wins + losses")
    )
    hit_rate = f"({running_wins} + {number(prior_trades / 2)}) / ({running_trades} + {number(prior_trades)})"
    learned_weights = select_columns(
        daily_results.join(initial_weights, list(_REPUTATION_KEY), "left"),
        "trade_date",
        *_REPUTATION_KEY,
        "wins",
        "losses",
        given_weight="coalesce(weight, 1D)",
        weight=f"round(coalesce(weight, 1D) * 2 * {hit_rate}, 6)",
    )
    output = Output(spark, output_dir)
    learned_weights = output.save("weights", learned_weights)
    output.save(
        "reputation_files",
        _build_daily_weight_snapshots(learned_weights, initial_weights),
    )
    return learned_weights


def _load_bars_with_outcome(
    spark: SparkSession, tables_dir: str, label_spec: LabelSpec, *columns: str
) -> DataFrame:
    """Load history bars with their forward return as ``outcome``, dropping bars without one."""
    bars = get_history_bars(read_table(spark, tables_dir, "market_history"), *columns)
    blocks = select_columns(
        HISTORY_SERIES.blocks(bars, after=label_spec.horizon),
        "*",
        outcome=label_spec.forward_return,
    )
    return blocks.filter("is_own AND outcome IS NOT NULL")


def _get_cluster_supporters(
    spark: SparkSession, tables_dir: str, rules: TradingRules
) -> DataFrame:
    """Return one row per closed cluster and expert whose vote matched its direction at entry."""
    days = build_trading_days(
        build_history_consensus(spark, tables_dir, rules),
        get_effective_ballot_column(rules),
        "previous_ts",
    )
    ledger = materialize(simulate_trading(days, rules))
    close_events = select_columns(
        ledger.filter(IS_CLOSE),
        "symbol",
        "first_direction",
        "final_pnl",
        trade_date=to_utc_date("bar_ts"),
        bar_ts="timestamp_micros(opened_at)",
    )
    context_columns = {
        "regime": "string(regime_id)",
        "heard_ts": "previous_ts" if rules.vote_lag else "bar_ts",
    }
    bars = select_columns(
        ledger.filter("NOT ends_day"),
        *BAR_KEY,
        f"{get_effective_ballot_column(rules)}.*",
        **context_columns,
    )
    clusters = materialize(close_events.join(bars.drop("standing"), list(BAR_KEY)))

    guardian_vote = f"int(is_stable) * {rules.guardian_stable_vote}"
    vote_map = f"map({text(MOMENTUM_EXPERT)}, momentum, {text(GUARDIAN_EXPERT)}, {guardian_vote})"
    built_in_votes = clusters.selectExpr(
        "*", f"explode({vote_map}) AS (experto_id, standing_vote)"
    )
    # Collect each day's clusters into an array and filter it before exploding, so only matching pairs become rows.
    dated_clusters = select_columns(clusters, "*", day=to_utc_date("heard_ts"))
    days = aggregate_by(
        dated_clusters, HISTORY_SERIES.slice_keys, opened="collect_list(struct(*))"
    )
    intervals = build_vote_intervals(
        get_latest_votes(read_table(spark, tables_dir, "expert_votes"))
    ).filter("voto != 0")
    intervals = intervals.join(
        aggregate_by(clusters, HISTORY_SERIES.keys, last_ts="max(bar_ts)"), "symbol"
    ).filter("from_ts <= last_ts")
    intervals = select_columns(
        intervals,
        "*",
        day=f"explode(sequence({to_utc_date('from_ts')}, {to_utc_date('least(until_ts, last_ts)')}))",
    )
    supports_cluster = "one.first_direction = voto AND one.heard_ts >= from_ts AND (one.heard_ts < until_ts) IS NOT FALSE"
    plug_in_supporters = intervals.join(days, HISTORY_SERIES.slice_keys).selectExpr(
        "experto_id", f"inline(filter(opened, one -> {supports_cluster}))"
    )
    return union_by_name(
        built_in_votes.filter("standing_vote = first_direction"), plug_in_supporters
    )


def _build_daily_weight_snapshots(
    learned_weights: DataFrame, initial_weights: DataFrame
) -> DataFrame:
    """Build a reputation file per trade date, forward-filling each initial or learned weight until its next update."""
    changes = select_columns(
        union_by_name(
            learned_weights.select("trade_date", *_REPUTATION_KEY, "weight"),
            initial_weights,
        ),
        "*",
        until=f"lead(trade_date) OVER ({window(_REPUTATION_KEY, 'trade_date')})",
    )
    snapshot_days = learned_weights.selectExpr("trade_date AS day").distinct()
    bounded_changes = changes.withColumn(
        "span",
        snapshot_days.selectExpr(
            "struct(min(day) AS first_day, max(day) AS last_day)"
        ).scalar(),
    )
    effective_days = (
        "sequence(coalesce(trade_date, span.first_day), coalesce(until, span.last_day))"
    )
    entries = (
        select_columns(bounded_changes, "*", day=f"explode({effective_days})")
        .filter("NOT day <=> until")
        .join(snapshot_days, "day", "semi")
    )
    next_midnight = f"timestamp_seconds((version_id + 1) * {SECONDS_PER_DAY})"
    return format_files(
        select_columns(
            entries, "*", version_id="bigint(unix_date(day))", saved_at=next_midnight
        )
    )
