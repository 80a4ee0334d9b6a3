"""Historical trading pipeline: consensus, decisions, order clusters, PnL and the journal.

Symbols are independent of each other, and every job processes all of them in a single run.
"""

from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barloom.catalog import job
from barloom.functions import journal
from barloom.functions.amounts import to_decimal
from barloom.functions.clock import format_utc_timestamp
from barloom.functions.literals import number, text
from barloom.functions.signals import (
    FAN_WIDTH,
    consensus_exprs,
    decision_direction,
    direction_to_side,
    signal_quality,
)
from barloom.operators.account import (
    IS_CLOSE,
    PNL_AFTER_STATUS,
    extract_closes,
    extract_bar_status,
    get_exit_code,
    simulate_trading,
    build_trading_days,
    with_pnl_totals,
)
from barloom.operators.bars import (
    BAR_KEY,
    HAS_PRICE,
    HISTORY_SERIES,
    get_history_bars,
    get_latest_bar_versions,
)
from barloom.operators.consensus import (
    CONSENSUS_INPUTS,
    decisions,
    compute_vote_deltas,
    weighted_sum,
    with_ballots,
    with_consensus,
)
from barloom.operators.cooldown import simulate_cooldown_closes
from barloom.operators.drawdown import (
    with_daily_drawdown,
    summarize_daily_equity,
    compute_equity_curve,
)
from barloom.operators.experts import MOMENTUM, generate_votes, guardian
from barloom.operators.relational import select_columns, union_by_name, aggregate_by
from barloom.operators.seats import EMPTY_SEATS, Seats
from barloom.operators.series import window
from barloom.operators.votes import HAS_CONFIDENCE, get_latest_votes, aggregate_votes
from barloom.rules import (
    DEFAULT_RULES,
    FLASH_CRASH,
    EXIT_LOW_CONVICTION,
    TREND_REGIMES,
    TradingRules,
)
from barloom.session import materialize, run_concurrently
from barloom.sinks.output import Output
from barloom.sources.schemas import EMA_COLUMNS
from barloom.sources.tables import read_table

# Consensus columns needed by a run's output tables, in addition to those used for trading.
RUN_COLUMNS = ("plugins", "previous_close", "regime_in_force", *CONSENSUS_INPUTS)

_CONSENSUS_COLUMNS = (
    *BAR_KEY,
    "close_price",
    "regime_id",
    "int(plugins) AS plugins",
    "vote_sum",
    "consenso",
)
_RULE_VARIANTS = {
    "guardian_stable_vote": (1, 0),
    "guardian_last": (False, True),
    "vote_lag": (0, 1),
}


def build_history_consensus(
    spark: SparkSession,
    tables_dir: str,
    rules: TradingRules,
    *columns: str,
    seats: Seats = EMPTY_SEATS,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Compute the consensus for every historical bar, including extra history ``columns`` and experts from ``seats``.

    Pass ``changes`` to reuse an existing ``get_vote_changes`` result for the plug-in experts.
    """
    history, votes, weights = _read_input_tables(spark, tables_dir)
    bars = get_history_bars(history, *CONSENSUS_INPUTS, *columns, *seats.reads)
    vote_deltas = compute_vote_deltas(
        get_latest_votes(votes) if changes is None else changes, weights
    )
    bars_with_votes = with_ballots(
        bars, vote_deltas, weights, lagged=rules.vote_lag > 0
    )
    return select_columns(
        seats.with_terms(bars_with_votes, history, weights),
        "*",
        **consensus_exprs(seats.weighted_sum(rules)),
    )


def build_history_ledger(
    spark: SparkSession, tables_dir: str, rules: TradingRules
) -> DataFrame:
    """Simulate trading and return the account status and closes for every historical bar."""
    return simulate_trading(
        build_trading_days(build_history_consensus(spark, tables_dir, rules)), rules
    )


def counted_consensus(
    spark: SparkSession, tables_dir: str, rules: TradingRules
) -> tuple:
    """Return the consensus, plug-in votes, expert weights, and counts of used and dropped input rows."""
    history, votes, weights = _read_input_tables(spark, tables_dir)
    count_bars = partial(
        _materialize_with_metrics,
        get_latest_bar_versions(history, *CONSENSUS_INPUTS),
        rows="sum(versions)",
        superseded="sum(versions - 1)",
        without_price=f"count_if(({HAS_PRICE}) IS NOT TRUE)",
        used=f"count_if({HAS_PRICE})",
    )
    count_votes = partial(
        _materialize_with_metrics,
        aggregate_votes(votes),
        rows="sum(votes)",
        unusable="sum(votes - usable)",
        superseded="sum(greatest(usable - 1, 0))",
        used="count_if(usable > 0)",
    )
    (bars, bar_counts), (votes, vote_counts) = run_concurrently(
        spark, [count_bars, count_votes]
    )
    valid_votes = votes.filter("usable > 0").drop("votes", "usable")
    consensus = with_consensus(
        bars.filter(HAS_PRICE),
        compute_vote_deltas(valid_votes, weights),
        weights,
        rules,
    )
    return consensus, valid_votes, weights, {"bars": bar_counts, "votes": vote_counts}


def publish_run(
    output: Output,
    consensus: DataFrame,
    votes: DataFrame,
    rules: TradingRules,
    *columns: str,
) -> DataFrame:
    """Simulate trading, write the run's tables and journal from one materialized ledger, and return that ledger.

    The ledger retains any extra ``columns``. It is sorted before materialization, so the journal files are sorted too.
    """
    ledger = materialize(
        simulate_trading(build_trading_days(consensus, *RUN_COLUMNS, *columns), rules)
    )
    totals = _with_previous_status(with_pnl_totals(HISTORY_SERIES, ledger))
    totals = materialize(
        totals.repartitionByRange(*BAR_KEY).sortWithinPartitions(*BAR_KEY, "day")
    )
    bars = totals.filter("NOT ends_day")
    events = select_columns(
        _build_journal(totals, rules), "*", market_time=format_utc_timestamp("bar_ts")
    )
    save_tables = partial(
        output.save_all,
        votes=union_by_name(
            generate_votes(bars, (MOMENTUM, guardian(rules)), explained=False), votes
        ),
        consensus=bars.selectExpr(*_CONSENSUS_COLUMNS),
        decisions=decisions(bars, rules),
        closes=extract_closes(totals),
        status=extract_bar_status(totals),
    )
    csv_rows = events.selectExpr(
        "symbol AS Symbol", *journal.CSV_COLUMNS, "step AS Step"
    )
    run_concurrently(
        output.spark, [save_tables, partial(output.save_csv, "journal", csv_rows)]
    )
    return totals


@job
def history_replay(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the history through regimes, experts, consensus and risk rules to build the trading journal.

    Writes the tables ``votes``, ``consensus``, ``decisions``, ``closes`` and ``status``, the
    ``journal`` as CSV sorted by symbol, bar and step, and a ``report`` of dropped input
    rows. Returns the journal.
    """
    output = Output(spark, output_dir)
    consensus, plugin_votes, _, counts = counted_consensus(spark, tables_dir, rules)
    totals = publish_run(output, consensus, plugin_votes, rules)
    output.report(**counts)
    return _build_journal(totals, rules)


@job
def weighted_consensus(
    spark: SparkSession,
    tables_dir: str,
    rules: TradingRules = DEFAULT_RULES,
    seats: Seats = EMPTY_SEATS,
) -> DataFrame:
    """Combine the experts' latest votes at each bar, weighted by their reputation in the bar's regime.

    A plug-in's vote is forward-filled until its next vote; ``plugins`` counts those that have voted so far.
    """
    return build_history_consensus(spark, tables_dir, rules, seats=seats).selectExpr(
        *_CONSENSUS_COLUMNS
    )


@job
def trade_decisions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    seats: Seats = EMPTY_SEATS,
) -> DataFrame:
    """Write ``decisions``: a buy or sell on every bar whose vote sum reaches the threshold.

    Decisions repeat while the threshold is met. The risk rules determine whether each one opens an order.
    """
    consensus = build_history_consensus(spark, tables_dir, rules, seats=seats)
    return Output(spark, output_dir).save("decisions", decisions(consensus, rules))


@job
def order_intents(
    spark: SparkSession, tables_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Derive order intents from each bar's own votes (no forward fill), weighted by confidence and reputation.

    ``experts`` lists the experts whose weighted vote matches the intent's direction. ``quality``
    rises from 0.5 at the threshold towards 1.
    """
    bars = get_history_bars(
        read_table(spark, tables_dir, "market_history"), "regime_id"
    )
    votes = get_latest_votes(
        read_table(spark, tables_dir, "expert_votes").filter(HAS_CONFIDENCE),
        "confianza",
    )
    bar_votes = select_columns(
        votes.join(bars, list(BAR_KEY)), "*", regime="string(regime_id)"
    )
    weighted_votes = bar_votes.join(
        read_table(spark, tables_dir, "expert_weights"),
        ["regime", "experto_id"],
        "left",
    )
    bar_signals = aggregate_by(
        select_columns(
            weighted_votes, "*", pull="voto * confianza * coalesce(weight, 1D)"
        ),
        [*BAR_KEY, "regime_id"],
        excitation="round(sum(pull), 6)",
        buyers="collect_list(IF(pull > 0, experto_id, NULL))",
        sellers="collect_list(IF(pull < 0, experto_id, NULL))",
    )
    return select_columns(
        bar_signals.filter(f"abs(excitation) > {number(rules.fire_threshold)}"),
        *BAR_KEY,
        "regime_id",
        side=direction_to_side("excitation"),
        excitation="excitation",
        experts="sort_array(IF(excitation > 0, buyers, sellers))",
        quality=signal_quality("excitation", rules),
    )


@job
def entry_triggers(
    spark: SparkSession, tables_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Find the first confirmed entry bar in each run of consecutive same-side decisions within a day.

    An entry is confirmed when RSI moves in the decision's direction, volume is above its mean and the
    moving-average fan widens. ``waiting_cost`` is the adverse price move between intent and trigger.
    """
    bars = build_history_consensus(
        spark, tables_dir, rules, "rsi_velocidad", "volumen_relativo", *EMA_COLUMNS
    )
    day_window = f"OVER ({window(HISTORY_SERIES.slice_keys, 'bar_ts')})"
    bars = select_columns(
        bars, "*", direction=decision_direction(rules), fan_width=FAN_WIDTH
    )
    bars = select_columns(
        bars,
        "*",
        starts_run=f"direction != lag(direction, 1, 0) {day_window}",
        confirms=f"direction * rsi_velocidad > 0 AND volumen_relativo > 1 AND fan_width > lag(fan_width) {day_window}",
    )
    decision_runs = aggregate_by(
        select_columns(
            bars, "*", intent_ts=f"max(IF(starts_run, bar_ts, NULL)) {day_window}"
        ).filter("direction != 0"),
        [*HISTORY_SERIES.slice_keys, "intent_ts", "direction"],
        bars="count(*)",
        intent_price="min_by(close_price, bar_ts)",
        trigger_ts="min(bar_ts) FILTER (WHERE confirms)",
        trigger_price="min_by(close_price, bar_ts) FILTER (WHERE confirms)",
    )
    triggers = select_columns(
        decision_runs,
        "*",
        side=direction_to_side("direction"),
        waiting_cost="direction * (trigger_price - intent_price)",
    )
    return triggers.drop("day", "direction")


@job
def cluster_closes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    seats: Seats = EMPTY_SEATS,
) -> DataFrame:
    """Write ``closes``: one row per order cluster closed by profit target, trailing stop, low conviction or end of day.

    Each decision adds a one-unit order to the symbol's cluster, subject to the order and loss
    limits. A close exits every order in the cluster at the bar's price.
    """
    ledger = simulate_trading(
        build_trading_days(
            build_history_consensus(spark, tables_dir, rules, seats=seats)
        ),
        rules,
    )
    return Output(spark, output_dir).save("closes", extract_closes(ledger))


@job
def account_status(
    spark: SparkSession, tables_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return open orders and floating, daily and total PnL at each bar, before that bar's consensus is applied."""
    return extract_bar_status(
        with_pnl_totals(
            HISTORY_SERIES, materialize(build_history_ledger(spark, tables_dir, rules))
        )
    )


@job
def daily_trading_summary(
    spark: SparkSession, tables_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize trading by symbol and day, with cumulative PnL. An end-of-day close is booked on the day it ends."""
    daily_stats = aggregate_by(
        build_history_ledger(spark, tables_dir, rules),
        HISTORY_SERIES.slice_keys,
        bars="count_if(NOT ends_day)",
        decisions=f"count_if(NOT ends_day AND {decision_direction(rules)} != 0)",
        closes="count(razon)",
        wins="count_if(final_pnl > 0)",
        intraday=f"coalesce(sum({to_decimal('final_pnl')}) FILTER (WHERE NOT ends_day), 0)",
        at_day_end=f"coalesce(sum({to_decimal('final_pnl')}) FILTER (WHERE ends_day), 0)",
        lowest=f"min(daily_pnl + {PNL_AFTER_STATUS})",
    )
    return select_columns(
        daily_stats,
        "symbol",
        "day AS trade_date",
        "bars",
        "decisions",
        "closes",
        "wins",
        intraday_pnl="double(intraday)",
        eod_pnl="double(at_day_end)",
        cumulative_pnl=f"double(sum(intraday + at_day_end) OVER ({window(HISTORY_SERIES.keys, 'day')}))",
        limit_hit=f"round(lowest, 6) <= {number(rules.daily_loss_limit)}",
    )


@job
def equity_drawdown(
    spark: SparkSession, tables_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each symbol's equity curve, running peak and drawdown. End-of-day closes affect equity but add no row."""
    closes = build_history_ledger(spark, tables_dir, rules).filter(IS_CLOSE)
    return compute_equity_curve(
        materialize(closes.selectExpr(*BAR_KEY, "day", "ends_day", "final_pnl")),
        HISTORY_SERIES.keys,
    )


@job
def cooldown_closes(
    spark: SparkSession,
    tables_dir: str,
    pauses: tuple[int, ...] = (10, 600),
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate closes with a cooldown: each close blocks new orders for ``block_s`` seconds of market time.

    Each duration in ``pauses`` is simulated independently to show the effect of delaying re-entry.
    """
    return simulate_cooldown_closes(
        build_history_consensus(spark, tables_dir, rules), pauses, rules
    )


@job
def emergency_exits(
    spark: SparkSession,
    tables_dir: str,
    flash_atr_rel: float = 0.003,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate closes with two kill switches: a volatility spike, and a trend against the cluster's direction.

    Both are checked before the profit target, and no order opens on a bar with a volatility spike.
    """
    trading_days = build_trading_days(
        build_history_consensus(spark, tables_dir, rules, "ema_princ_slope"),
        "atr_rel",
        "ema_princ_slope",
    )
    is_volatility_spike = f"(atr_rel > {number(flash_atr_rel)}) IS TRUE"
    ledger = simulate_trading(
        trading_days,
        rules,
        may_open=f"NOT {is_volatility_spike}",
        forced_exit=f"IF({is_volatility_spike}, {get_exit_code(FLASH_CRASH)}, 0)",
        trend=f"IF(regime_id IN {TREND_REGIMES}, ema_princ_slope, NULL)",
    )
    return extract_closes(ledger)


@job
def consensus_rule_comparison(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``comparison``: each symbol's trades, PnL and drawdown under eight consensus rule variants.

    They differ in whether a stable market counts as a buy vote, whether noise damps every expert or
    only momentum, and whether votes lag by one bar. Votes are aggregated once for all eight.
    """
    history, votes, weights = _read_input_tables(spark, tables_dir)
    vote_deltas = compute_vote_deltas(get_latest_votes(votes), weights)
    bars_with_votes = with_ballots(
        get_history_bars(history, *CONSENSUS_INPUTS), vote_deltas, weights, lagged=True
    )
    variant_structs = []
    for values in product(*_RULE_VARIANTS.values()):
        overrides = dict(zip(_RULE_VARIANTS, values))
        columns = overrides | consensus_exprs(weighted_sum(replace(rules, **overrides)))
        variant_structs.append(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in columns.items())})"
        )
    keys = (*HISTORY_SERIES.keys, *_RULE_VARIANTS)
    consensus = bars_with_votes.selectExpr(
        "*", f"inline(array({', '.join(variant_structs)}))"
    )
    count_exprs = {
        "buys": f"count_if(NOT ends_day AND {decision_direction(rules)} > 0)",
        "sells": f"count_if(NOT ends_day AND {decision_direction(rules)} < 0)",
        "closes": "count(razon)",
        "wins": "count_if(final_pnl > 0)",
    }
    daily_equity = summarize_daily_equity(
        simulate_trading(
            build_trading_days(consensus, *_RULE_VARIANTS), rules, keys=keys
        ),
        keys,
        **count_exprs,
    )
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    comparison = aggregate_by(
        with_daily_drawdown(daily_equity, keys),
        keys,
        **sum_exprs,
        total_pnl="double(sum(net))",
        max_drawdown="double(max(deepest))",
    )
    return Output(spark, output_dir).save("comparison", comparison)


def _read_input_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    table_names = ("market_history", "expert_votes", "expert_weights")
    return run_concurrently(
        spark, (partial(read_table, spark, tables_dir, name) for name in table_names)
    )


def _materialize_with_metrics(
    versions: DataFrame, **counts: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        versions.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in counts.items())
        )
    )
    return materialized_df, {name: observation.get.get(name) or 0 for name in counts}


def _with_previous_status(totals: DataFrame) -> DataFrame:
    """Add the previous row's floating and total PnL.

    A price-triggered close never occurs on the first row of a trading day, so a per-day window is sufficient.
    """
    day_window = f"OVER ({window(HISTORY_SERIES.slice_keys, 'bar_ts')})"
    return select_columns(
        totals,
        "*",
        floating_before=f"lag(floating_pnl) {day_window}",
        total_before=f"lag(total_pnl) {day_window}",
    )


def _build_journal(totals: DataFrame, rules: TradingRules) -> DataFrame:
    """Explode each bar into ordered events: price-triggered close, status, low-conviction close, decision.

    Each row carries the most recently reported regime and status: steps 1 and 2 use the
    previous bar's regime, and step 1 also uses its PnL.
    """

    def build_event_expr(step: int, condition: str, name: str, detail: str) -> str:
        regime_col = "regime_in_force" if step <= 2 else "regime_id"
        floating_col, total_col = (
            ("floating_before", "total_before")
            if step == 1
            else ("floating_pnl", "total_pnl")
        )
        fields = f"""{step} AS step, {regime_col} AS regimen, {text(name)} AS evento, {detail} AS detalle,
                     {floating_col} AS pnl_flotante, {total_col} AS pnl_total_historico"""
        return f"IF({condition}, struct({fields}), NULL)"

    close_detail = journal.close_detail("final_pnl", "razon")
    decision_detail = journal.decision_detail(direction_to_side("vote_sum"), "consenso")
    event_exprs = (
        build_event_expr(
            1,
            f"razon != {text(EXIT_LOW_CONVICTION)}",
            journal.CLOSE_EVENT,
            close_detail,
        ),
        build_event_expr(
            2,
            "open_orders > 0",
            journal.STATUS_EVENT,
            journal.status_detail("open_orders"),
        ),
        build_event_expr(
            3, f"razon = {text(EXIT_LOW_CONVICTION)}", journal.CLOSE_EVENT, close_detail
        ),
        build_event_expr(
            4,
            f"NOT ends_day AND {decision_direction(rules)} != 0",
            journal.DECISION_EVENT,
            decision_detail,
        ),
    )
    events = select_columns(
        totals, *BAR_KEY, event=f"explode(array({', '.join(event_exprs)}))"
    ).filter("event IS NOT NULL")
    return events.selectExpr(*BAR_KEY, "event.*")
