from dataclasses import replace
from datetime import timedelta
from statistics import fmean

import pytest

from barloom.operators.bars import get_history_bars
from barloom.operators.correlation import compute_correlations, compute_daily_returns
from barloom.plans import risk, risk_sql
from barloom.plans.perception_sql import HISTORY_BARS
from barloom.plans.trading_sql import TRADE_DECISIONS, WEIGHTED_CONSENSUS
from barloom.rules import DEFAULT_RULES
from barloom.sources.tables import read_table
from tests.made_up import MINUTE, START, history_from_closes
from tests.plain.charts import managed_positions, trade_plans
from tests.plain.trading import direction_to_side, trade
from tests.support import (
    Tables,
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
)

KEY = ("symbol", "bar_ts")
PAIR_KEY = ("trade_date", "symbol_a", "symbol_b")


@pytest.fixture(scope="module")
def consensus(tables):
    return tables.sql(WEIGHTED_CONSENSUS)


def test_atr_stops(spark, tables):
    assert_rows_equal(
        risk.atr_stops(spark, tables.path), tables.sql(risk_sql.ATR_STOPS), KEY
    )


def test_symbol_correlation(spark, tables):
    assert_rows_equal(
        risk.symbol_correlation(spark, tables.path),
        tables.sql(risk_sql.SYMBOL_CORRELATION),
        PAIR_KEY,
    )


def test_correlations_are_independent_of_tile_size(spark, tables):
    returns_df = compute_daily_returns(
        get_history_bars(read_table(spark, tables.path, "market_history"))
    )
    assert_rows_equal(
        compute_correlations(returns_df, tile_symbols=1),
        tables.sql(risk_sql.SYMBOL_CORRELATION),
        PAIR_KEY,
    )


def test_correlation_is_null_when_returns_are_constant_over_shared_minutes(
    spark, tmp_path
):
    doubling_prices = [2.0**minute for minute in range(40)]
    volatile_prices = [3 + minute % 7 for minute in range(40)]
    history = history_from_closes(
        {"doubling": [*doubling_prices, 7.0], "jumpy": volatile_prices}
    )
    (pair,) = collect_records(
        risk.symbol_correlation(
            spark, Tables.create(tmp_path, market_history=history).path
        )
    )
    assert (pair["shared_minutes"], pair["correlation"]) == (39, None)


def test_correlated_exposure(spark, tables, consensus):
    correlated_pairs = {
        (
            pair["trade_date"] + timedelta(days=1),
            frozenset([pair["symbol_a"], pair["symbol_b"]]),
        )
        for pair in tables.sql(risk_sql.SYMBOL_CORRELATION)
        if abs(round(pair["correlation"] or 0, 6)) >= 0.7
    }
    open_positions = group_rows(
        [status for status in trade(consensus)[1] if status["open_orders"]], "bar_ts"
    )
    expected = []
    for decision in tables.sql(TRADE_DECISIONS):
        pairs = (
            frozenset([decision["symbol"], position["symbol"]])
            for position in open_positions[decision["bar_ts"]]
        )
        peer_count = sum(
            (decision["bar_ts"].date(), pair) in correlated_pairs for pair in pairs
        )
        expected.append(
            pick_columns(decision, *KEY, "side")
            | {"peers": peer_count, "lots": 0.01 / (1 + peer_count)}
        )
    assert_rows_equal(risk.correlated_exposure(spark, tables.path), expected, KEY)


def closes_by_regime(consensus: list[dict]) -> dict[int, list[dict]]:
    regime_by_bar = {
        (bar["symbol"], bar["bar_ts"]): bar["regime_id"] for bar in consensus
    }
    closes = [
        close | {"regime_id": regime_by_bar[close["symbol"], close["opened_ts"]]}
        for close in trade(consensus)[0]
    ]
    return group_rows(closes, "regime_id")


def compute_trade_stats(closes: list[dict]) -> dict:
    wins, losses = (
        [abs(close["final_pnl"]) for close in closes if sign * close["final_pnl"] > 0]
        for sign in (1, -1)
    )
    hit_rate = len(wins) / len(closes) if closes else None
    payoff = fmean(wins) / fmean(losses) if wins and losses else None
    kelly = payoff and max(0, hit_rate - (1 - hit_rate) / payoff)
    counts = {"closes": len(closes), "wins": len(wins), "losses": len(losses)}
    return counts | {"hit_rate": hit_rate, "payoff": payoff, "kelly_fraction": kelly}


def test_kelly_by_regime(spark, tables, consensus):
    expected = [
        {"regime_id": regime} | compute_trade_stats(closes)
        for regime, closes in closes_by_regime(consensus).items()
    ]
    assert_rows_equal(risk.kelly_by_regime(spark, tables.path), expected, ["regime_id"])


def test_orders_are_sized_from_earlier_closes_only(spark, tables, consensus):
    closes, expected = closes_by_regime(consensus), []
    for decision in tables.sql(TRADE_DECISIONS):
        stats = compute_trade_stats(
            [
                close
                for close in closes[decision["regime_id"]]
                if close["bar_ts"] < decision["bar_ts"]
            ]
        )
        quality = abs(decision["consenso"]) / (abs(decision["consenso"]) + 0.75)
        kelly = stats["kelly_fraction"]
        sizing = {
            "quality": quality,
            "lots": 0.01 if kelly is None else 0.1 * kelly * quality,
        }
        stats = pick_columns(stats, "closes", "hit_rate", "payoff", "kelly_fraction")
        expected.append(
            pick_columns(decision, *KEY, "side", "regime_id", "consenso")
            | stats
            | sizing
        )
    assert_rows_equal(risk.kelly_order_sizes(spark, tables.path), expected, KEY)


def test_order_sizes_match_hand_computed_values(spark, tmp_path):
    # One order at a time: a win of 300 on the second bar, then a trailing stop at -100 on the fourth.
    history = history_from_closes({"A": [1000, 1300, 1410, 1200, 1200]})
    tables = Tables.create(
        tmp_path, market_history=history, expert_votes=[], expert_weights=[]
    )
    orders_df = risk.kelly_order_sizes(
        spark, tables.path, rules=replace(DEFAULT_RULES, max_orders=1)
    ).orderBy("bar_ts")
    assert [order.closes for order in orders_df.collect()] == [0, 0, 1, 1, 2]
    assert [order.lots for order in orders_df.collect()] == pytest.approx(
        [0.01] * 4 + [(1 / 2 - 1 / 2 / 3) * 4 / 7 * 0.1]
    )


def test_basket_target(spark, tables, consensus):
    expected = []
    statuses = [
        status | {"day": status["bar_ts"].date()} for status in trade(consensus)[1]
    ]
    for day, rows in group_rows(statuses, "day").items():
        pnl_by_symbol, basket_pnl = {}, {}
        for bar_ts, updates in group_rows(rows, "bar_ts", order="bar_ts").items():
            pnl_by_symbol |= {
                status["symbol"]: status["daily_pnl"] + status["floating_pnl"]
                for status in updates
            }
            basket_pnl[bar_ts] = round(sum(pnl_by_symbol.values()), 2)
        hit_ts = next(
            (bar_ts for bar_ts, pnl in basket_pnl.items() if pnl >= 2000), None
        )
        summary = {
            "hit_pnl": basket_pnl.get(hit_ts),
            "peak_pnl": max(basket_pnl.values()),
            "last_pnl": basket_pnl[max(basket_pnl)],
        }
        expected.append(
            {"trade_date": day, "symbols": len(pnl_by_symbol), "hit_ts": hit_ts}
            | summary
        )
    assert_rows_equal(
        risk.basket_target(spark, tables.path, account=100_000),
        expected,
        ["trade_date"],
    )


@pytest.fixture(scope="module")
def charts(tables):
    bars = tables.sql(
        f"""
        SELECT consensus.*, atr_act, sl_factor_atr
        FROM ({WEIGHTED_CONSENSUS}) consensus JOIN ({HISTORY_BARS}) USING (symbol, bar_ts)"""
    )
    return list(group_rows(bars, "symbol", order="bar_ts").values())


def test_survival_filter(spark, tables, charts):
    expected = []
    for bars in charts:
        closes, statuses = trade(bars)
        close_times = {close["bar_ts"] for close in closes}
        for index, direction, stop, target in trade_plans(bars):
            price = bars[index]["close_price"]
            status = statuses[index]
            reward_risk = (
                None
                if None in (stop, target)
                else abs(target - price) / abs(price - stop)
            )
            verdicts = {
                "no_room": status["open_orders"] == 10
                and status["bar_ts"] not in close_times,
                "daily_drawdown": status["daily_pnl"] + status["floating_pnl"]
                <= -10000,
                "no_stop": stop is None,
                "no_target": target is None,
                "poor_ratio": reward_risk is not None and reward_risk < 1.5,
                "approved": True,
            }
            plan = {
                "side": direction_to_side(direction),
                "price_at_entry": price,
                "stop_price": stop,
                "target_price": target,
            }
            plan |= {
                "reward_risk": reward_risk,
                "verdict": max(verdicts, key=verdicts.get),
            }
            expected.append(pick_columns(status, *KEY) | plan)
    assert {"approved", "poor_ratio", "no_target", "no_room"} <= {
        decision["verdict"] for decision in expected
    }
    assert_rows_equal(risk.survival_filter(spark, tables.path), expected, KEY)


def test_structural_trade_management(spark, tables, charts):
    expected = [position for bars in charts for position in managed_positions(bars)]
    for event in ("stop_moves", "break_even_ts", "partial_ts"):
        assert any(position[event] for position in expected)
    assert_rows_equal(
        risk.structural_trade_management(spark, tables.path),
        expected,
        ("symbol", "opened_ts"),
        2e-6,
    )


def test_consensus_reversal_is_not_blocked_by_order_limit(spark, tmp_path):
    # The guardian expert buys on eleven bars. On the twelfth a higher-weighted expert sells, closing all ten orders.
    vote = {
        "vote_id": 1,
        "symbol": "A",
        "bar_ts": START + 11 * MINUTE,
        "experto_id": "bear",
        "voto": -1,
    }
    weight = {"regime": "0", "experto_id": "bear", "weight": 3.0}
    history = history_from_closes({"A": [100] * 12})
    tables = Tables.create(
        tmp_path, market_history=history, expert_votes=[vote], expert_weights=[weight]
    )
    verdicts = (
        risk.survival_filter(spark, tables.path)
        .orderBy("bar_ts")
        .select("side", "verdict")
        .collect()
    )
    assert verdicts == [("BUY", "no_stop")] * 10 + [
        ("BUY", "no_room"),
        ("SELL", "no_stop"),
    ]


def test_stop_uses_swing_low_regardless_of_age(spark, tmp_path):
    history = history_from_closes({"A": [100, 100, 100, 97] + [100] * 2000})
    tables = Tables.create(
        tmp_path, market_history=history, expert_votes=[], expert_weights=[]
    )
    stops = [
        row.stop_price
        for row in risk.survival_filter(spark, tables.path).orderBy("bar_ts").collect()
    ]
    assert stops == [None] * 6 + [97] * 1998
