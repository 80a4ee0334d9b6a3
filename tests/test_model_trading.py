"""Tests for trading with saved models: voting alongside the other experts and vetoing live decisions."""

import random
from threading import Barrier

import numpy as np
import pytest

from barloom.models.compression import Compressor
from barloom.plans import learning, model_trading
from barloom.plans.model_trading import model_trading_run, noise_model_veto
from barloom.plans.trading_sql import WEIGHTED_CONSENSUS
from barloom.rules import VISUAL_ALPHA_MODEL
from barloom.sinks.output import Output
from barloom.sources.tables import read_table
from barloom.streaming.trading import live_trading_run
from tests.made_up import history_from_closes
from tests.plain.indicators import live_feed
from tests.plain.trading import round_half_even, direction_to_side, trade
from tests.plain.windows import FEATURE_COLUMNS
from tests.support import (
    appended,
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
    read_saved_rows,
)

KEY = ("symbol", "bar_ts")


def make_rsi_signal_history() -> list[dict]:
    """Generate synthetic bars spanning two days, in which an extreme RSI precedes each price jump."""
    rng, prices, rsi_values = random.Random(1), [5000.0], []
    for _ in range(150):
        direction = rng.choice((1, -1))
        rsi_values += [
            50,
            50,
            50,
            50,
            50,
            50 + 40 * direction,
            50 + 40 * direction,
            50 + 40 * direction,
            50,
            50,
        ]
        prices += [prices[-1]] * 9 + [prices[-1] + 60 * direction]
    default_features = dict.fromkeys(FEATURE_COLUMNS, 1.0) | {"atr_rel": 0.001}
    return [
        default_features | bar | {"rsi_val": rsi}
        for bar, rsi in zip(history_from_closes({"HOT": prices[1:]}), rsi_values)
    ]


def test_model_learns_and_trades_on_synthetic_signal(spark, tables, tmp_path):
    weights = [
        *tables.rows("expert_weights"),
        {"regime": "0", "experto_id": VISUAL_ALPHA_MODEL, "weight": 2.5},
    ]
    weights = list(
        {(row["regime"], row["experto_id"]): row for row in weights}.values()
    )
    input_tables = tables.replacing(
        "market_history", make_rsi_signal_history(), tmp_path / "history"
    )
    input_tables = input_tables.replacing("expert_weights", weights, tmp_path / "input")
    output_dir = tmp_path / "output"
    rows = collect_records(model_trading_run(spark, input_tables.path, str(output_dir)))

    votes = group_rows(
        collect_records(
            learning.model_votes(spark, input_tables.path, model_dir=str(output_dir))
        ),
        *KEY
    )
    bars = []
    for bar in input_tables.sql(WEIGHTED_CONSENSUS):
        (vote,) = votes[bar["symbol"], bar["bar_ts"]] or [{}]
        vote_sum = round(bar["vote_sum"] + 2.5 * vote.get("voto", 0), 6)
        vote_fields = {"panel_sum": bar["vote_sum"], "model_vote": vote.get("voto")}
        vote_fields |= {"model_confidence": vote.get("confianza")}
        consensus_fields = {
            "vote_sum": vote_sum,
            "consenso": round_half_even(vote_sum, 2),
        }
        consensus_fields |= {
            "side": direction_to_side(vote_sum) if abs(vote_sum) >= 0.75 else None
        }
        bars.append(
            pick_columns(bar, *KEY, "close_price", "regime_id")
            | vote_fields
            | consensus_fields
        )
    closes, statuses = (group_rows(records, *KEY) for records in trade(bars))
    for bar in bars:
        (close,), (status,) = (
            closes[bar["symbol"], bar["bar_ts"]] or [{}],
            statuses[bar["symbol"], bar["bar_ts"]],
        )
        bar |= {
            name: close.get(name) for name in ("razon", "final_pnl")
        } | pick_columns(status, "open_orders", "total_pnl")
    assert_rows_equal(rows, bars, KEY)

    output = Output(spark, str(output_dir))
    model_votes = [row["model_vote"] for row in rows]
    class_counts = {
        "buy": model_votes.count(1),
        "sell": model_votes.count(-1),
        "neutral": model_votes.count(0),
    }
    assert output.last_report()["model_votes"] == class_counts
    assert (
        model_votes.count(None) == 44
        and min(model_votes.count(1), model_votes.count(-1)) > 100
    )
    assert (
        output.load("model_votes").dtypes
        == read_table(spark, tables.path, "expert_votes").dtypes
    )
    assert all(
        map(output.has, ("consensus", "decisions", "closes", "status", "journal"))
    )


def test_consensus_and_model_training_run_concurrently(
    spark, tables, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=20)

    def wait_then_abort(*_):
        barrier.wait()
        raise InterruptedError

    monkeypatch.setattr(model_trading, "counted_consensus", wait_then_abort)
    monkeypatch.setattr(model_trading, "direction_model", wait_then_abort)
    with pytest.raises(InterruptedError):
        model_trading_run(spark, tables.path, str(tmp_path))


def test_live_decisions_are_vetoed_on_high_reconstruction_error(
    spark, tables, tmp_path
):
    published = [
        bar
        for bar in live_feed(tables.in_arrival_order("bars"))
        if bar["close_price"] > 0
    ]
    history = [bar | {"row_id": row_id} for row_id, bar in enumerate(published[::2])]
    input_tables = tables.replacing("market_history", history, tmp_path / "input")
    learning.reconstruction_error(
        spark, input_tables.path, str(tmp_path / "fit"), noise_one_in=3
    )
    rows = collect_records(
        noise_model_veto(
            spark, input_tables.path, str(tmp_path / "veto"), str(tmp_path / "fit")
        )
    )

    model = Compressor.load(Output(spark, str(tmp_path / "fit")))
    live_trading_run(spark, input_tables.path, str(tmp_path / "output"))
    sides = {
        (row["symbol"], row["bar_ts"]): row["side"]
        for row in appended(spark, tmp_path, "decisions")
    }
    expected = []
    for bar in published:
        features = np.array(
            [
                bar[name]
                for name in ("ema_princ_slope", "macd_val", *model.features[2:])
            ],
            dtype=float,
        )
        features[:2] /= bar["close_price"]
        z_scores = (features - model.means) / model.deviations
        basis = np.array(model.components)
        metrics = {
            "energy": np.mean(z_scores**2),
            "error": np.mean((z_scores - z_scores @ basis.T @ basis) ** 2),
        }
        side = sides.get((bar["symbol"], bar["bar_ts"]))
        is_noise = metrics["error"] >= model.noise_threshold
        row = {"side": side, "threshold": model.noise_threshold, "is_noise": is_noise}
        row |= {"verdict": side and ("vetoed" if is_noise else "passed")}
        expected.append(
            pick_columns(bar, *KEY)
            | row
            | (dict.fromkeys(metrics) if np.isnan(features).any() else metrics)
        )
    # Exclude the bar that set the threshold, since rounding may put it on either side.
    rows, expected = (
        [
            row
            for row in records
            if abs((row["error"] or 0) - model.noise_threshold) > 1e-6
        ]
        for records in (rows, expected)
    )
    assert_rows_equal(rows, expected, KEY, 1e-6)

    report = Output(spark, str(tmp_path / "veto")).last_report()
    passed, vetoed = (
        read_saved_rows(spark, tmp_path / "veto", name) for name in ("passed", "vetoed")
    )
    assert (
        report["scored"] + report["unscored"] == len(published)
        and report["unscored"] > 0
    )
    assert len(passed) + len(vetoed) == len(sides) and 0 < report["vetoed"] == len(
        vetoed
    ) < len(passed)


def test_no_vetoes_when_history_is_too_short_for_a_threshold(spark, tables, tmp_path):
    input_tables = tables.replacing(
        "market_history", tables.rows("market_history")[:50], tmp_path / "input"
    )
    outcomes = (
        noise_model_veto(spark, input_tables.path)
        .select("threshold", "verdict")
        .distinct()
        .collect()
    )
    assert set(outcomes) == {(None, None), (None, "passed")}
