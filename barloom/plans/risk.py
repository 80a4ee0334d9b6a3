"""Position sizing, stops and portfolio analytics downstream of the trading pipeline. They do not affect its trades."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.amounts import to_decimal
from barloom.functions.literals import number, text
from barloom.functions.signals import (
    decision_direction,
    direction_to_side,
    signal_quality,
)
from barloom.operators.account import (
    extract_closes,
    simulate_trading,
    build_trading_days,
)
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, get_history_bars
from barloom.operators.basket import compute_basket_pnl
from barloom.operators.consensus import decisions
from barloom.operators.correlation import (
    compute_correlations,
    compute_daily_returns,
    count_exposed_peers,
)
from barloom.operators.crossings import find_first_crossings
from barloom.operators.management import (
    ATR_STOP_DISTANCE,
    DEFAULT_MANAGEMENT_RULES,
    ManagementRules,
    manage_positions,
    with_trade_levels,
)
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.series import as_of, total
from barloom.plans.trading import build_history_consensus, build_history_ledger
from barloom.rules import DEFAULT_RULES, EXIT_LOW_CONVICTION, TradingRules
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources.tables import read_table

# Per-close terms that are summed into trade statistics, and the Kelly metrics derived from those sums.
_TRADE_STATS_AGGREGATES = {
    "closes": "1",
    "wins": "int(final_pnl > 0)",
    "losses": "int(final_pnl < 0)",
    "won": to_decimal("greatest(final_pnl, 0D)"),
    "lost": to_decimal("greatest(-final_pnl, 0D)"),
}
_KELLY_EDGE_EXPR = "hit_rate - (1 - hit_rate) / payoff"
_KELLY_COLUMNS = {
    "hit_rate": "try_divide(wins, closes)",
    "payoff": "try_divide(double(won), wins) / try_divide(double(lost), losses)",
    "kelly_fraction": f"IF({_KELLY_EDGE_EXPR} < 0, 0D, {_KELLY_EDGE_EXPR})",
}


@job
def kelly_by_regime(
    spark: SparkSession, tables_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Kelly fraction per regime from the hit rate and payoff ratio of the clusters opened in it.

    The fraction is the share of capital to risk in that regime, or 0 if its trades show no edge.
    """
    closes = _closes_with_entry_regime(
        materialize(build_history_ledger(spark, tables_dir, rules))
    )
    trade_stats = aggregate_by(
        closes,
        ["regime_id"],
        **{name: f"sum({expr})" for name, expr in _TRADE_STATS_AGGREGATES.items()},
    )
    return select_columns(
        trade_stats, "regime_id", "closes", "wins", "losses", **_KELLY_COLUMNS
    )


@job
def kelly_order_sizes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    base_lots: float = 0.01,
    full_lots: float = 0.1,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Size each decision by signal quality and its regime's point-in-time Kelly fraction, and write ``orders``.

    The fraction uses all earlier closes, across symbols, of clusters opened in that regime. ``quality``
    increases with the consensus from 0.5 at the threshold towards 1. The size is ``full_lots`` times
    fraction and quality, or ``base_lots`` until the regime has both a win and a loss.
    """
    ledger = materialize(build_history_ledger(spark, tables_dir, rules))
    join_keys = ["regime_id", "bar_ts"]
    trade_decisions = decisions(ledger.filter("NOT ends_day"), rules)
    # Pre-aggregate across symbols so each regime's running totals have one row per minute.
    minute_aggregates = {
        f"new_{name}": f"sum({expr})" for name, expr in _TRADE_STATS_AGGREGATES.items()
    }
    minute_stats = aggregate_by(
        _closes_with_entry_regime(ledger), join_keys, **minute_aggregates
    )
    running_totals = {name: total(f"new_{name}") for name in _TRADE_STATS_AGGREGATES}
    prior_stats = as_of(
        trade_decisions.select(*join_keys).distinct(),
        minute_stats,
        ("regime_id",),
        "bar_ts",
        strict=True,
        **running_totals,
    )
    orders = select_columns(
        trade_decisions.join(prior_stats, join_keys),
        *BAR_KEY,
        *("side", "regime_id", "consenso", "closes"),
        **_KELLY_COLUMNS,
        quality=signal_quality("consenso", rules),
        lots=f"coalesce(kelly_fraction * quality * {number(full_lots)}, {number(base_lots)})",
    )
    return Output(spark, output_dir).save("orders", orders)


@job
def atr_stops(
    spark: SparkSession, tables_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute an ATR stop-loss for each decision and find the first same-day close price that triggers it.

    The stop is placed ``sl_factor_atr`` ATRs from the entry price. Each decision is evaluated independently.
    """
    bars = select_columns(
        build_history_consensus(spark, tables_dir, rules, "atr_act", "sl_factor_atr"),
        *BAR_KEY,
        "day",
        direction=decision_direction(rules),
        side=direction_to_side("vote_sum"),
        price_at_entry="close_price",
        stop_distance=ATR_STOP_DISTANCE,
        stop_price="round(close_price - direction * stop_distance, 8)",
    )
    return find_first_crossings(
        bars,
        HISTORY_SERIES.slice_keys,
        (*BAR_KEY, "side", "price_at_entry", "stop_distance", "stop_price"),
        wanted="direction != 0",
        level="stop_price",
        from_above="direction > 0",
        low="price_at_entry",
        high="price_at_entry",
    ).drop("hit_number")


@job
def structural_trade_management(
    spark: SparkSession,
    tables_dir: str,
    rules: TradingRules = DEFAULT_RULES,
    management: ManagementRules = DEFAULT_MANAGEMENT_RULES,
) -> DataFrame:
    """Simulate one position at a time with exits based on market structure, returning one row per position.

    The stop starts behind the last swing point and trails new ones. It moves to breakeven
    once the position is in profit and has been open long enough. Half the position is closed
    at the last opposing zone, from which the price moved sharply in the opposite direction.
    """
    consensus = build_history_consensus(
        spark, tables_dir, rules, "atr_act", "sl_factor_atr"
    )
    columns = (*BAR_KEY, "day", "close_price", "atr_act", "sl_factor_atr")
    return manage_positions(
        materialize(
            select_columns(consensus, *columns, direction=decision_direction(rules))
        ),
        management,
    )


@job
def survival_filter(
    spark: SparkSession,
    tables_dir: str,
    min_reward_risk: float = 1.5,
    rules: TradingRules = DEFAULT_RULES,
    management: ManagementRules = DEFAULT_MANAGEMENT_RULES,
) -> DataFrame:
    """Run pre-trade risk checks on each decision: account limits and minimum reward-to-risk ratio.

    The stop is placed behind the last swing point and the target at the last opposing zone. ``verdict``
    is approved or the first failed check: no_room, daily_drawdown, no_stop, no_target or poor_ratio.
    Orders closed on the same bar, e.g. on a consensus reversal, do not count towards the order limit.
    """
    atr_columns = ("atr_act", "sl_factor_atr")
    days = build_trading_days(
        build_history_consensus(spark, tables_dir, rules, *atr_columns), *atr_columns
    )
    bars = select_columns(
        simulate_trading(days, rules).filter("NOT ends_day"),
        *BAR_KEY,
        *atr_columns,
        "day",
        "close_price",
        orders_left=f"IF(razon <=> {text(EXIT_LOW_CONVICTION)}, 0, open_orders)",
        day_pnl="round(daily_pnl + floating_pnl, 6)",
        direction=decision_direction(rules),
    )
    return select_columns(
        with_trade_levels(materialize(bars), management).filter("direction != 0"),
        *BAR_KEY,
        side=direction_to_side("direction"),
        price_at_entry="close_price",
        stop_price="first_stop",
        target_price="target",
        reward_risk="try_divide(target - close_price, close_price - first_stop)",
        verdict=f"""CASE WHEN orders_left >= {rules.max_orders} THEN 'no_room'
                         WHEN day_pnl <= {number(rules.daily_loss_limit)} THEN 'daily_drawdown'
                         WHEN first_stop IS NULL THEN 'no_stop'
                         WHEN target IS NULL THEN 'no_target'
                         WHEN reward_risk < {number(min_reward_risk)} THEN 'poor_ratio'
                         ELSE 'approved' END""",
    )


@job
def symbol_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily correlation of minute returns for each symbol pair with at least 30 overlapping returns.

    A return requires a bar exactly one minute earlier. The correlation is null if either series is constant.
    """
    return compute_correlations(
        compute_daily_returns(
            get_history_bars(read_table(spark, tables_dir, "market_history"))
        )
    )


@job
def correlated_exposure(
    spark: SparkSession,
    tables_dir: str,
    min_correlation: float = 0.7,
    base_lots: float = 0.01,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Size each decision as ``base_lots / (1 + peers)`` to limit repeated exposure to the same market move.

    ``peers`` counts the symbols that have open orders and were correlated with this one on the previous day.
    """
    ledger = materialize(
        build_history_ledger(spark, tables_dir, rules).filter("NOT ends_day")
    )
    activity = aggregate_by(
        ledger,
        HISTORY_SERIES.slice_keys,
        holding="collect_list(IF(open_orders > 0, bar_ts, NULL))",
        deciding=f"collect_list(IF({decision_direction(rules)} != 0, bar_ts, NULL))",
    )
    returns = compute_daily_returns(
        get_history_bars(read_table(spark, tables_dir, "market_history"))
    )
    decisions_with_peers = decisions(ledger, rules).join(
        count_exposed_peers(returns, activity, min_correlation), list(BAR_KEY), "left"
    )
    return select_columns(
        decisions_with_peers.fillna(0, "peers"),
        *BAR_KEY,
        "side",
        "peers",
        lots=f"{number(base_lots)} / (1 + peers)",
    )


@job
def basket_target(
    spark: SparkSession,
    tables_dir: str,
    account: float = 400_000.0,
    target_percent: float = 2.0,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find when each day's realized plus unrealized portfolio PnL first reaches ``target_percent`` of the account."""
    basket_pnl = compute_basket_pnl(build_history_ledger(spark, tables_dir, rules))
    target_filter = f"FILTER (WHERE basket >= {number(account * target_percent / 100)})"
    return aggregate_by(
        select_columns(
            basket_pnl, "bar_ts", "joined", trade_date="day", basket="double(basket)"
        ),
        ["trade_date"],
        symbols="sum(joined)",
        hit_ts=f"min(bar_ts) {target_filter}",
        hit_pnl=f"min_by(basket, bar_ts) {target_filter}",
        peak_pnl="max(basket)",
        last_pnl="max_by(basket, bar_ts)",
    )


def _closes_with_entry_regime(ledger: DataFrame) -> DataFrame:
    """Join each close to the regime_id of its cluster's entry bar."""
    entry_regimes = ledger.filter("NOT ends_day").selectExpr(
        "symbol", "bar_ts AS opened_ts", "regime_id"
    )
    return extract_closes(ledger).join(entry_regimes, ["symbol", "opened_ts"])
