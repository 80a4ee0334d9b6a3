from bisect import bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from barloom.plans import hindsight, hindsight_sql
from barloom.plans.perception_sql import HISTORY_BARS, MOMENTUM_VOTES, NOISE_GATE
from barloom.plans.trading_sql import TRADE_DECISIONS, WEIGHTED_CONSENSUS
from barloom.sinks.output import Output
from barloom.sources.reputation import parse_files
from tests.plain.trading import trade
from tests.support import assert_rows_equal, group_rows, collect_records

PERCEIVED_DECISIONS = f"""
    SELECT decision.*, probabilities AS regime_probs, adx_val, rsi_val, atr_rel, is_stable, voto AS momentum_vote
    FROM ({TRADE_DECISIONS}) decision
    JOIN ({HISTORY_BARS}) USING (symbol, bar_ts)
    JOIN ({NOISE_GATE}) USING (symbol, bar_ts)
    JOIN ({MOMENTUM_VOTES}) USING (symbol, bar_ts)
"""


@pytest.fixture(scope="module")
def closes(tables):
    return trade(tables.sql(WEIGHTED_CONSENSUS))[0]


def test_expert_scorecard_matches_sql(spark, tables):
    expected = tables.sql(hindsight_sql.EXPERT_SCORECARD)
    assert_rows_equal(
        hindsight.expert_scorecard(spark, tables.path),
        expected,
        ("experto_id", "regime_id"),
        1e-12,
    )


def test_champion_challenger_matches_sql(spark, tables):
    expected = tables.sql(hindsight_sql.CHAMPION_CHALLENGER)
    assert_rows_equal(
        hindsight.champion_challenger(spark, tables.path),
        expected,
        ("symbol", "week_start"),
    )


def test_decision_memory_joins_each_decision_to_its_cluster_close(
    spark, tables, closes
):
    closes_by_symbol = group_rows(closes, "symbol")
    expected = []
    for decision in tables.sql(PERCEIVED_DECISIONS):
        symbol_closes = closes_by_symbol[decision["symbol"]]
        close = next(
            (
                close
                for close in symbol_closes
                if close["opened_ts"] <= decision["bar_ts"] < close["bar_ts"]
            ),
            {},
        )
        outcome = {
            "closed_ts": close.get("bar_ts"),
            "razon": close.get("razon"),
            "final_pnl": close.get("final_pnl"),
        }
        expected.append(decision | outcome)
    assert_rows_equal(
        hindsight.decision_memory(spark, tables.path), expected, ("symbol", "bar_ts")
    )


def find_supporting_votes(tables, closes: list[dict]) -> list[dict]:
    decisions = {
        (row["symbol"], row["bar_ts"]): row for row in tables.sql(PERCEIVED_DECISIONS)
    }
    votes = tables.sql("""
        FROM expert_votes WHERE experto_id IS NOT NULL AND bar_ts IS NOT NULL AND voto IN (-1, 0, 1)
        ORDER BY bar_ts, vote_id""")
    votes_by_symbol = {
        symbol: group_rows(rows, "experto_id")
        for symbol, rows in group_rows(votes, "symbol").items()
    }
    supporting_votes = []
    for close in closes:
        entry_decision = decisions[close["symbol"], close["opened_ts"]]
        votes_at_entry = [
            ("momentum_v1", entry_decision["momentum_vote"]),
            ("guardian_vestibular_v1", entry_decision["is_stable"]),
        ]
        for expert, expert_votes in votes_by_symbol.get(close["symbol"], {}).items():
            if prior_count := bisect_right(
                expert_votes, close["opened_ts"], key=lambda vote: vote["bar_ts"]
            ):
                votes_at_entry.append((expert, expert_votes[prior_count - 1]["voto"]))
        result = {
            "trade_date": close["bar_ts"].date(),
            "regime": str(entry_decision["regime_id"]),
            "pnl": close["final_pnl"],
        }
        direction = 1 if close["side"] == "BUY" else -1
        supporting_votes += [
            result | {"experto_id": expert}
            for expert, vote in votes_at_entry
            if vote == direction
        ]
    return supporting_votes


def test_reputations_are_updated_from_supported_trades_and_saved_as_files(
    spark, tables, closes, tmp_path
):
    initial_weights = {
        (row["regime"], row["experto_id"]): row["weight"]
        for row in tables.rows("expert_weights")
    }
    key = ("trade_date", "regime", "experto_id")
    expected = []
    expected_files = {}
    weights = dict(initial_weights)
    total_wins = Counter()
    total_losses = Counter()
    for (day, regime, expert), results in group_rows(
        find_supporting_votes(tables, closes), *key, order="trade_date"
    ).items():
        wins, losses = (
            sum(sign * result["pnl"] > 0 for result in results) for sign in (1, -1)
        )
        weight_key = (regime, expert)
        total_wins[weight_key], total_losses[weight_key] = (
            total_wins[weight_key] + wins,
            total_losses[weight_key] + losses,
        )
        weights[weight_key] = (
            initial_weights.get(weight_key, 1)
            * 2
            * (total_wins[weight_key] + 10)
            / (total_wins[weight_key] + total_losses[weight_key] + 20)
        )
        update = {
            "wins": wins,
            "losses": losses,
            "given_weight": initial_weights.get(weight_key, 1),
            "weight": weights[weight_key],
        }
        expected.append(dict(zip(key, (day, *weight_key))) | update)
        expected_files[day + timedelta(days=1)] = dict(weights)
    assert_rows_equal(
        hindsight.reputation_learning(spark, tables.path, str(tmp_path)),
        expected,
        key,
        1e-6,
    )

    saved_files = group_rows(
        collect_records(
            parse_files(Output(spark, str(tmp_path)).load("reputation_files"))
        ),
        "saved_at",
    )
    assert {saved_at.date() for saved_at in saved_files} == expected_files.keys()
    for saved_at, rows in saved_files.items():
        saved_weights = {
            (row["regime"], row["experto_id"]): row["weight"] for row in rows
        }
        assert saved_weights == pytest.approx(expected_files[saved_at.date()], abs=1e-6)
