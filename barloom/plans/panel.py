"""Expert panel evaluation: leave-one-out PnL attribution and champion/challenger model promotion."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.amounts import to_decimal
from barloom.functions.literals import text
from barloom.functions.signals import decision_direction
from barloom.operators.account import simulate_trading, build_trading_days
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, get_history_bars
from barloom.operators.consensus import get_vote_changes
from barloom.operators.experts import RSI_REVERSAL
from barloom.operators.promotion import run_daily_promotion_tests
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.seats import (
    BUCKET_DAY_KEY,
    RUN_KEY,
    Seats,
    compute_leave_one_out_consensus,
)
from barloom.operators.votes import EXPERT_VOTE_SERIES, get_latest_votes, pivot_votes
from barloom.operators.windows import ATR_LABEL, label_to_vote
from barloom.plans.trading import build_history_consensus
from barloom.rules import CHALLENGER_MODEL, CHAMPION_MODEL, DEFAULT_RULES, TradingRules
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources.tables import read_table

RSI_PANEL = Seats((RSI_REVERSAL,))


@job
def expert_contribution(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    seats: Seats = RSI_PANEL,
) -> DataFrame:
    """Write ``contribution``: trade count and PnL per symbol, with the full panel and with each expert left out.

    The panel consists of momentum, the guardian, the plug-ins and any rule-based experts or saved models in
    ``seats``. ``changed_bars`` counts the decisions that differ. Orders left open are ignored.
    """
    votes, weights = (
        read_table(spark, tables_dir, name)
        for name in ("expert_votes", "expert_weights")
    )
    vote_changes = materialize(get_vote_changes(get_latest_votes(votes)))
    consensus = build_history_consensus(
        spark, tables_dir, rules, seats=seats, changes=vote_changes
    )
    baseline = materialize(
        select_columns(consensus, "*", panel_direction=decision_direction(rules))
    )
    # The end-of-day row closes all orders regardless of its consensus, so all runs can share the same trading days.
    days = build_trading_days(baseline, *baseline.columns)
    passthrough_columns = ("close_price", "ends_day", "panel_direction")
    ablation_runs = compute_leave_one_out_consensus(
        days, vote_changes, weights, seats, rules, *passthrough_columns
    )

    def summarize_ledger(
        ledger: DataFrame, keys: tuple[str, ...], suffix: str, **extra_aggregates: str
    ) -> DataFrame:
        aggregates = {
            f"closes_{suffix}": "count(razon)",
            f"pnl_{suffix}": f"coalesce(sum({to_decimal('final_pnl')}), 0)",
        }
        return aggregate_by(ledger, keys, **extra_aggregates, **aggregates)

    changed_bars_expr = (
        f"count_if(NOT ends_day AND {decision_direction(rules)} != panel_direction)"
    )
    ablation_ledgers = simulate_trading(
        ablation_runs, rules, keys=RUN_KEY, partition_by=BUCKET_DAY_KEY
    )
    ablation_stats = summarize_ledger(
        ablation_ledgers,
        EXPERT_VOTE_SERIES.keys,
        "without",
        changed_bars=changed_bars_expr,
    )
    baseline_ledger = simulate_trading(build_trading_days(baseline), rules)
    comparison = ablation_stats.join(
        summarize_ledger(baseline_ledger, HISTORY_SERIES.keys, "with"), "symbol"
    ).selectExpr(
        *(*EXPERT_VOTE_SERIES.keys, "changed_bars", "closes_with", "closes_without"),
        *(f"double({column}) AS {column}" for column in ("pnl_with", "pnl_without")),
        "double(pnl_with - pnl_without) AS contribution",
    )
    return Output(spark, output_dir).save("contribution", comparison)


@job
def model_promotion(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    champion: str = CHAMPION_MODEL,
    challenger: str = CHALLENGER_MODEL,
    sigmas: float = 2.0,
) -> DataFrame:
    """Write the per-bar votes of each symbol's active model to ``votes``, and model promotions to ``swaps``.

    A sign test runs at the start of each day on the bars whose outcome has become known since the last swap.
    The inactive model is promoted if its lead exceeds ``sigmas`` standard deviations. There is no look-ahead.
    """
    output = Output(spark, output_dir)
    model_ids = f"array({text(champion)}, {text(challenger)})"
    history, votes = (
        read_table(spark, tables_dir, name)
        for name in ("market_history", "expert_votes")
    )
    blocks = HISTORY_SERIES.blocks(
        get_history_bars(history, "atr_rel"), after=ATR_LABEL.horizon
    )
    outcome_exprs = {
        "outcome": ATR_LABEL.forward_return,
        "settled_on": f"lead(day, {ATR_LABEL.horizon}) {HISTORY_SERIES.over()}",
    }
    bars = select_columns(blocks, "*", **outcome_exprs).filter("is_own")
    bars = bars.join(
        pivot_votes(votes, champion=champion, challenger=challenger),
        list(BAR_KEY),
        "left",
    )
    correct_model_expr = f"CASE {label_to_vote(ATR_LABEL.label('outcome'))} WHEN champion THEN 0 WHEN challenger THEN 1 END"
    winner_expr = f"IF(outcome IS NOT NULL AND champion != challenger, {correct_model_expr}, NULL)"
    bars = materialize(
        select_columns(
            bars,
            *BAR_KEY,
            "day",
            "settled_on",
            "champion",
            "challenger",
            winner=winner_expr,
        )
    )

    sign_tests = materialize(run_daily_promotion_tests(bars, sigmas))
    count_columns = ("rival_wins", "rival_losses")
    swap_exprs = {
        "trade_date": "day",
        "old_model": f"{model_ids}[1 - in_charge]",
        "new_model": f"{model_ids}[in_charge]",
    }
    vote_exprs = {
        "model_id": f"{model_ids}[in_charge]",
        "voto": "IF(in_charge = 0, champion, challenger)",
    }
    return output.save_all(
        swaps=select_columns(
            sign_tests.filter("promoted"), "symbol", *count_columns, **swap_exprs
        ),
        votes=select_columns(
            bars.join(sign_tests, HISTORY_SERIES.slice_keys),
            *BAR_KEY,
            *count_columns,
            "promoted",
            **vote_exprs,
        ),
    )["votes"]
