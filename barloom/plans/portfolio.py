"""Portfolio-level jobs: a basket take-profit across all symbols, and net exposure by risk factor."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.operators.account import extract_closes, build_trading_days
from barloom.operators.bars import HISTORY_SERIES, get_history_bars
from barloom.operators.basket import find_basket_hits, simulate_with_basket_hits
from barloom.operators.correlation import compute_daily_returns, risk_factors
from barloom.operators.relational import with_columns, select_columns, aggregate_by
from barloom.plans.trading import build_history_consensus, build_history_ledger
from barloom.rules import DEFAULT_RULES, TradingRules
from barloom.session import materialize, run_concurrently
from barloom.sinks.output import Output
from barloom.sources.tables import read_table


@job
def basket_exit_closes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    account: float = 400_000.0,
    target_percent: float = 2.0,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest with an additional basket take-profit at ``target_percent`` of the account and write ``closes``.

    The portfolio gain is measured from midnight or the previous hit and checked after the price rules.
    A hit closes all clusters, winning or losing, at their latest price, and trading resumes on the same
    bar. ``hits`` records each hit's timestamp and basket PnL.
    """
    days = materialize(
        build_trading_days(build_history_consensus(spark, tables_dir, rules))
    )
    hits = find_basket_hits(days, account * target_percent / 100, rules)
    tables = Output(spark, output_dir).save_all(
        closes=extract_closes(simulate_with_basket_hits(days, hits, rules)),
        hits=select_columns(hits, trade_date="day", hit_ts="bar_ts", basket="basket"),
    )
    return tables["closes"]


@job
def risk_factor_exposure(
    spark: SparkSession,
    tables_dir: str,
    min_correlation: float = 0.7,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Net each day's final positions within each connected component of strongly correlated symbols.

    A component is identified by its first symbol, the ``factor``. A symbol that moves inversely to it has
    ``direction`` -1, so its long positions offset the factor's. Currencies are not converted.
    """
    positions = aggregate_by(
        build_history_ledger(spark, tables_dir, rules).filter("NOT ends_day"),
        HISTORY_SERIES.slice_keys,
        net_orders="max_by(net_orders, bar_ts)",
        exposure="max_by(net_orders * close_price, bar_ts)",
    )
    returns = compute_daily_returns(
        get_history_bars(read_table(spark, tables_dir, "market_history"))
    )
    tasks = [
        partial(materialize, positions),
        partial(risk_factors, returns, min_correlation),
    ]
    materialized_positions, factors = run_concurrently(spark, tasks)
    exposures = materialized_positions.join(factors, HISTORY_SERIES.slice_keys, "left")
    exposures = with_columns(
        exposures, factor="coalesce(factor, symbol)", direction="coalesce(direction, 1)"
    )
    aggregates = {
        "factor_net": "sum(direction * exposure)",
        "factor_gross": "sum(abs(exposure))",
    }
    factor_totals = materialize(
        aggregate_by(exposures, ["day", "factor"], members="count(*)", **aggregates)
    )
    return exposures.join(factor_totals, ["day", "factor"]).selectExpr(
        "day AS trade_date",
        "symbol",
        "factor",
        "members",
        "direction",
        "net_orders",
        "exposure",
        *aggregates,
    )
