"""Tests for expert registration, contribution analysis and model promotion."""

import json
import math
import random
from bisect import bisect_right
from dataclasses import replace

import pytest

from barloom import cli
from barloom.operators.experts import GUARDIAN_RANK, Expert
from barloom.operators.seats import (
    EXPERTS_PER_BUCKET,
    Seats,
    compute_leave_one_out_consensus,
)
from barloom.operators.votes import get_latest_votes
from barloom.plans.hindsight_sql import LATEST_VOTES
from barloom.plans.panel import expert_contribution, model_promotion
from barloom.plans.perception_sql import HISTORY_BARS, MOMENTUM_VOTES, NOISE_GATE
from barloom.plans.trading import build_history_consensus, weighted_consensus
from barloom.plans.training_sql import FORWARD_LABELS
from barloom.rules import DEFAULT_RULES, GUARDIAN_EXPERT, MOMENTUM_EXPERT, RSI_EXPERT
from barloom.sources.tables import read_table
from tests.made_up import DAY, MINUTE, START, history_from_closes
from tests.plain.trading import round_half_even, trade
from tests.support import (
    Tables,
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
    read_saved_rows,
    get_shuffled_columns,
)

KEY = ("symbol", "bar_ts")
MODELS = ("pattern_v1", "pattern_v2")


def leave_one_out_consensus(
    excluded_expert: str | None, bars: list[dict], votes: dict, weights: dict
) -> list[dict]:
    """Compute one symbol's consensus term by term with the RSI expert registered, optionally excluding one expert."""
    rows = []
    for bar in bars:
        rsi = 50 if bar["rsi_val"] is None else bar["rsi_val"]
        damping = 1 if bar["is_stable"] or excluded_expert == GUARDIAN_EXPERT else 0.1
        terms = [
            (MOMENTUM_EXPERT, bar["voto"] * damping),
            (RSI_EXPERT, ((rsi < 30) - (rsi > 70)) * damping),
        ]
        terms.append((GUARDIAN_EXPERT, bar["is_stable"]))
        for expert, expert_votes in votes.items():
            if num_votes := bisect_right(
                expert_votes, bar["bar_ts"], key=lambda vote: vote["bar_ts"]
            ):
                terms.append((expert, expert_votes[num_votes - 1]["voto"]))
        regime = str(bar["regime_id"])
        vote_sum = round(
            sum(
                vote * weights.get((regime, expert), 1.0)
                for expert, vote in terms
                if expert != excluded_expert
            ),
            6,
        )
        signal = (vote_sum >= 0.75) - (vote_sum <= -0.75)
        rows.append(
            bar
            | {
                "vote_sum": vote_sum,
                "consenso": round_half_even(vote_sum, 2),
                "fired": signal,
                "terms": terms,
            }
        )
    return rows


def reference_contributions(tables: Tables) -> list[dict]:
    weights = {
        (row["regime"], row["experto_id"]): row["weight"]
        for row in tables.rows("expert_weights")
    }
    votes = group_rows(
        tables.sql(f"FROM ({LATEST_VOTES}) WHERE bar_ts IS NOT NULL"),
        "symbol",
        order="bar_ts",
    )
    from_clause = f"({HISTORY_BARS}) NATURAL JOIN ({MOMENTUM_VOTES}) JOIN ({NOISE_GATE}) USING (symbol, bar_ts)"
    history = tables.sql(
        f"SELECT symbol, bar_ts, close_price, regime_id, rsi_val, voto, is_stable FROM {from_clause}"
    )
    rows = []
    for symbol, bars in group_rows(history, "symbol", order="bar_ts").items():
        consensus_args = bars, group_rows(votes[symbol], "experto_id"), weights
        baseline = leave_one_out_consensus(None, *consensus_args)
        for expert in dict(baseline[-1]["terms"]):
            runs = {
                "with": baseline,
                "without": leave_one_out_consensus(expert, *consensus_args),
            }
            changed_bars = sum(
                bar_with["fired"] != bar_without["fired"]
                for bar_with, bar_without in zip(*runs.values())
            )
            row = {"symbol": symbol, "experto_id": expert, "changed_bars": changed_bars}
            for run, consensus in runs.items():
                pnls = [close["final_pnl"] for close in trade(consensus)[0]]
                row |= {
                    f"closes_{run}": len(pnls),
                    f"pnl_{run}": round(math.fsum(pnls), 6),
                }
            rows.append(
                row | {"contribution": round(row["pnl_with"] - row["pnl_without"], 6)}
            )
    return rows


def reference_promotions(tables: Tables) -> list[dict]:
    votes = {
        (vote["symbol"], vote["bar_ts"], vote["experto_id"]): vote["voto"]
        for vote in tables.sql(LATEST_VOTES)
    }
    rows = []
    for symbol, bars in group_rows(
        tables.sql(FORWARD_LABELS), "symbol", order="bar_ts"
    ).items():
        outcomes = []
        for bar, horizon_bar in zip(bars, bars[15:]):
            model_votes = [
                votes.get((symbol, bar["bar_ts"], model)) for model in MODELS
            ]
            correct_models = [
                model
                for model, vote in zip(MODELS, model_votes)
                if vote == [0, 1, -1][bar["label_atr"]]
            ]
            outcomes += [(horizon_bar["bar_ts"].date(), *correct_models)] * (
                None not in model_votes and len(correct_models) == 1
            )
        (champion, challenger), last_swap_date, day = (
            MODELS,
            bars[0]["bar_ts"].date(),
            None,
        )
        for bar in bars:
            if bar["bar_ts"].date() != day:
                day = bar["bar_ts"].date()
                winners = [
                    model
                    for settled_date, model in outcomes
                    if last_swap_date <= settled_date < day
                ]
                wins = winners.count(challenger)
                losses = winners.count(champion)
                if promoted := wins - losses > 2 * math.sqrt(wins + losses):
                    champion, challenger, last_swap_date = challenger, champion, day
            promotion_result = {
                "rival_wins": wins,
                "rival_losses": losses,
                "promoted": promoted,
                "model_id": champion,
            }
            rows.append(
                pick_columns(bar, *KEY)
                | promotion_result
                | {"voto": votes.get((symbol, bar["bar_ts"], champion))}
            )
    return rows


def make_alternating_winner_tables(days: int) -> dict[str, list[dict]]:
    """Generate a flat market where neutral is always correct. The challenger is more accurate in early and late days."""
    rng, history, votes = random.Random(2), [], []
    for day in range(days):
        for minute in range(20):
            bar = {"symbol": "A", "bar_ts": START + (day * DAY + minute) * MINUTE}
            history.append(
                bar | {"row_id": len(history), "close_price": 100, "atr_rel": 0.001}
            )
            for model in MODELS:
                is_wrong = rng.random() < (
                    0.8 if model == MODELS[3 <= day < 9] else 0.1
                )
                if rng.random() < 0.9:
                    votes.append(
                        bar
                        | {
                            "vote_id": len(votes),
                            "experto_id": model,
                            "voto": int(is_wrong),
                        }
                    )
    return {"market_history": history, "expert_votes": votes}


def make_edge_case_vote_tables(experts: int) -> dict[str, list[dict]]:
    """Generate bars around midnight, with votes that are duplicated, revised, incomplete or have no matching bar."""
    rng = random.Random(4)
    prices = [None, *range(900, 1100, 10)]
    vote_values = [-1, -1, 0, 1, 1, None]
    timestamps = [
        START + (day * DAY + 180 + minute) * MINUTE
        for day in range(8)
        for minute in range(-3, 3)
    ]
    bars = [
        {"symbol": symbol, "bar_ts": ts}
        for symbol in ("A", "UNVOTED")
        for ts in timestamps[6:18] + timestamps[36:42]
    ]
    history = [
        bar
        | {
            "row_id": row_id,
            "close_price": rng.choice(prices),
            "prob_regimen_5": row_id % 2,
        }
        for row_id, bar in enumerate(bars + bars[:4])
    ]
    voters = [("A", f"plug_{index}") for index in range(experts)] + [
        ("A", MOMENTUM_EXPERT),
        ("A", None),
        ("B", "x"),
    ]
    vote_keys = [
        (*voter, ts)
        for voter in voters
        for ts in rng.choices([None, *timestamps], k=25)
    ]
    votes = [
        dict(
            zip(("symbol", "experto_id", "bar_ts"), vote_key),
            vote_id=vote_id,
            voto=rng.choice(vote_values),
        )
        for vote_id, vote_key in enumerate(
            vote_keys + [("A", "too_late", timestamps[42])] * 3
        )
    ]
    weights = [{"regime": "5", "experto_id": "plug_0", "weight": 2.5}]
    return {
        "market_history": history,
        "expert_votes": votes + votes[::7],
        "expert_weights": weights,
    }


def test_expert_contribution_matches_leave_one_out_reference(spark, tables):
    expected = reference_contributions(tables)
    assert any(
        row["experto_id"] == RSI_EXPERT and row["contribution"] for row in expected
    )
    assert_rows_equal(
        expert_contribution(spark, tables.path),
        expected,
        ("symbol", "experto_id"),
        1e-7,
    )


def test_edge_case_votes_are_read_once_for_all_runs(spark, tmp_path, stored_plans):
    tables = Tables.create(tmp_path, **make_edge_case_vote_tables(experts=3))
    assert_rows_equal(
        expert_contribution(spark, tables.path),
        reference_contributions(tables),
        ("symbol", "experto_id"),
        1e-7,
    )
    assert sum("vote_id" in plan for plan in stored_plans()) == 1


@pytest.mark.parametrize("experts", [0, 3 * EXPERTS_PER_BUCKET])
def test_bars_are_replicated_per_expert_only_after_last_shuffle(
    spark, tmp_path, stored_plans, experts
):
    tables = Tables.create(tmp_path, **make_edge_case_vote_tables(experts))
    assert_rows_equal(
        expert_contribution(spark, tables.path),
        reference_contributions(tables),
        ("symbol", "experto_id"),
        1e-7,
    )
    price_shuffles = [
        columns
        for columns in get_shuffled_columns(stored_plans())
        if "close_price" in columns
    ]
    assert price_shuffles and not any(
        "experto_id" in columns for columns in price_shuffles
    )


def test_day_with_many_experts_is_spread_across_partitions(spark, tmp_path):
    tables = Tables.create(
        tmp_path, **make_edge_case_vote_tables(20 * EXPERTS_PER_BUCKET)
    )
    votes_df, weights_df = (
        read_table(spark, tables.path, name)
        for name in ("expert_votes", "expert_weights")
    )
    day_df = build_history_consensus(spark, tables.path, DEFAULT_RULES).filter(
        "symbol = 'A' AND day = '2021-03-15'"
    )
    runs_df = compute_leave_one_out_consensus(
        day_df, get_latest_votes(votes_df), weights_df, Seats(), DEFAULT_RULES
    )
    partitions = (
        runs_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    sizes = [partition["count"] for partition in partitions]
    assert max(sizes) < 0.4 * sum(sizes)


@pytest.mark.parametrize("empty", ["market_history", "expert_votes", "expert_weights"])
def test_expert_contribution_handles_empty_table(spark, tmp_path, empty):
    tables = Tables.create(
        tmp_path, **make_edge_case_vote_tables(experts=2) | {empty: []}
    )
    assert_rows_equal(
        expert_contribution(spark, tables.path),
        reference_contributions(tables),
        ("symbol", "experto_id"),
        1e-7,
    )


@pytest.mark.parametrize(
    ("rank", "in_noise"), [(GUARDIAN_RANK - 1, -0.3), (GUARDIAN_RANK + 1, -3.0)]
)
def test_registered_expert_is_damped_only_when_ranked_before_guardian(
    spark, tmp_path, rank, in_noise
):
    history = [
        bar | {"atr_rel": noise, "macd_val": -1}
        for bar, noise in zip(history_from_closes({"A": [5, 5]}), (0, 1))
    ]
    weights = [{"regime": "0", "experto_id": "macd", "weight": 3}]
    tables = Tables.create(
        tmp_path, market_history=history, expert_votes=[], expert_weights=weights
    )
    seats = Seats(
        [Expert("macd", "sign(macd_val)", "1", reads=["macd_val"], rank=rank)]
    )
    consensus_df = weighted_consensus(spark, tables.path, seats=seats).sort("bar_ts")
    assert [bar.vote_sum for bar in consensus_df.collect()] == [-2.0, in_noise]
    with pytest.raises(ValueError, match="must differ"):
        seats.plus(replace(seats.experts[0], experto_id=MOMENTUM_EXPERT))


def test_experts_can_be_registered_from_cli(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)
    (tmp_path / "experts.json").write_text(
        json.dumps([{"experto_id": "bear", "voto": "-99", "confianza": "1"}])
    )
    path_args = ["--tables", tables.path, "--output", str(tmp_path)]
    cli.main(
        ["trade_decisions", *path_args, "--experts", str(tmp_path / "experts.json")]
    )
    assert [row["side"] for row in read_saved_rows(spark, tmp_path, "decisions")] == [
        "SELL"
    ] * len(tables.sql(HISTORY_BARS))


def test_model_promotion(spark, tables):
    assert_rows_equal(
        model_promotion(spark, tables.path), reference_promotions(tables), KEY
    )


def test_model_promotion_swaps_both_ways_without_lookahead(spark, tmp_path):
    long_tables, short_tables = (
        Tables.create(tmp_path / str(days), **make_alternating_winner_tables(days))
        for days in (20, 9)
    )
    rows = collect_records(
        model_promotion(spark, long_tables.path, str(tmp_path / "output"))
    )
    assert_rows_equal(rows, reference_promotions(long_tables), KEY)
    swaps = sorted(
        read_saved_rows(spark, tmp_path / "output", "swaps"),
        key=lambda swap: swap["trade_date"],
    )
    assert [(swap["old_model"], swap["new_model"]) for swap in swaps[:2]] == [
        MODELS,
        MODELS[::-1],
    ]
    assert {swap["trade_date"] for swap in swaps} == {
        row["bar_ts"].date() for row in rows if row["promoted"]
    }
    early_rows = [row for row in rows if row["bar_ts"] < START + 9 * DAY * MINUTE]
    assert_rows_equal(model_promotion(spark, short_tables.path), early_rows, KEY)
