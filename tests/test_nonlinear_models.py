"""Tests for the random forest and autoencoder on synthetic nonlinear data and the sample tables."""

import random
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from barloom.models.autoencoder import Autoencoder
from barloom.models.classifier import Classifier
from barloom.models.compression import Compressor
from barloom.operators.seats import ModelExpert, Seats
from barloom.operators.windows import ZSCORE_SAMPLES, training_samples
from barloom.plans.learning import market_state_codes, tree_model_votes
from barloom.plans.panel import expert_contribution
from barloom.plans.perception_sql import HISTORY_BARS
from barloom.sinks.output import Output
from barloom.sources.schemas import (
    EMA_COLUMNS,
    INDICATOR_COLUMNS,
    REGIME_PROBABILITY_COLUMNS,
)
from barloom.sources.tables import read_table
from tests.made_up import history_from_closes
from tests.plain import windows
from tests.support import (
    Tables,
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
)

KEY = ("symbol", "bar_ts")
PROBABILITY_COLUMNS = ("p_neutral", "p_buy", "p_sell")


def make_xor_history() -> list[dict]:
    """Generate bars whose price jumps up when RSI and MACD agree in direction, and down otherwise."""
    rng, prices, indicators = random.Random(4), [5000.0], []
    for _ in range(500):
        rsi, macd = rng.choice((1, -1)), rng.choice((1, -1))
        indicators += [(50, 0)] * 5 + [(50 + 40 * rsi, macd)] * 3 + [(50, 0)] * 2
        prices += [prices[-1]] * 9 + [prices[-1] + 60 * rsi * macd]
    defaults = dict.fromkeys(windows.FEATURE_COLUMNS, 1.0) | {"atr_rel": 0.001}
    bars = history_from_closes({"HOT": prices[1:]})
    return [
        defaults | bar | {"rsi_val": rsi, "macd_val": macd}
        for bar, (rsi, macd) in zip(bars, indicators)
    ]


def pairwise_auc(rows: list[dict]) -> float:
    """Return the fraction of (buy, sell) sample pairs that the model ranks correctly."""
    buy_scores, sell_scores = (
        [row["p_buy"] - row["p_sell"] for row in rows if row["label"] == label]
        for label in (1, 2)
    )
    return np.greater.outer(buy_scores, sell_scores).mean()


def make_nonlinear_df(spark, num_rows: int):
    x = np.random.default_rng(0).uniform(-1, 1, num_rows)
    return spark.createDataFrame(
        pd.DataFrame({"a": x, "b": x + x**3, "c": np.cos(3 * x), "d": 7.0})
    )


def test_forest_outperforms_linear_model_on_xor_and_changes_trades(
    spark, default_sizes, tmp_path
):
    tables = Tables.create(
        tmp_path / "input",
        market_history=make_xor_history(),
        expert_votes=[],
        expert_weights=[],
    )
    rows_by_model = group_rows(
        collect_records(tree_model_votes(spark, tables.path, str(tmp_path))), "model"
    )
    assert (
        pairwise_auc(rows_by_model["trees"]) > 0.9
        and pairwise_auc(rows_by_model["linear"]) < 0.7
    )

    seats = Seats([ModelExpert("forest", str(tmp_path / "trees"))])
    (forest,) = collect_records(
        expert_contribution(spark, tables.path, seats=seats).where(
            "experto_id = 'forest'"
        )
    )
    assert (
        forest["closes_without"] == 0
        and forest["closes_with"] > 400
        and forest["changed_bars"] > 1200
    )


def test_both_models_predict_every_class_on_held_out_samples(
    spark, sample_tables, default_sizes, tmp_path
):
    tables = sample_tables("sf0.1")
    output = Output(spark, str(tmp_path))
    _, held_out = windows.split(windows.samples(tables, scale=len), 0.9)
    samples_df = training_samples(
        read_table(spark, tables.path, "market_history"), ZSCORE_SAMPLES, pooled=True
    )
    rows_by_model = group_rows(
        collect_records(tree_model_votes(spark, tables.path, str(tmp_path))), "model"
    )
    for name in ("trees", "linear"):
        rows, report = rows_by_model[name], output.last_report()[name]
        assert_rows_equal(
            *(
                [pick_columns(row, *KEY, "label") for row in records]
                for records in (rows, held_out)
            ),
            KEY,
        )
        probs = windows.matrix(rows, PROBABILITY_COLUMNS)
        votes = [row["voto"] for row in rows]
        assert (probs >= 0).all() and np.allclose(probs.sum(axis=1), 1)
        assert votes == np.array([0, 1, -1])[probs.argmax(axis=1)].tolist()
        assert (
            min(map(votes.count, (0, 1, -1))) >= 0.01 * len(rows)
            and pairwise_auc(rows) > 0.55
        )
        assert [report[f"{kind}_votes"] for kind in ("neutral", "buy", "sell")] == list(
            map(votes.count, (0, 1, -1))
        )
        loss = -np.log([row[PROBABILITY_COLUMNS[row["label"]]] for row in rows]).mean()
        assert report["held_out_loss"] == pytest.approx(loss)

        model = Classifier.load(
            Output(spark, str(tmp_path / name)), asdict(ZSCORE_SAMPLES.window)
        )
        reloaded_probs = {
            (row["symbol"], row["bar_ts"]): row["probabilities"]
            for row in collect_records(model.score(samples_df))
        }
        assert np.allclose(
            [reloaded_probs[row["symbol"], row["bar_ts"]] for row in rows], probs
        )
    assert (
        output.load("votes").dtypes
        == read_table(spark, tables.path, "expert_votes").dtypes
    )
    assert output.load("votes").count() == len(held_out)


def test_aggregated_gradient_matches_finite_differences(spark):
    df = make_nonlinear_df(spark, 300)
    rng = np.random.default_rng(1)
    model = Autoencoder.untrained(Compressor.fit(df, df.columns, 2))
    weights = model.weights + rng.normal(0, 0.2, len(model.weights))
    _, gradient = model.having(weights).mean_loss(df)
    for step in rng.normal(0, 1e-6, (3, len(weights))):
        loss_plus, loss_minus = (
            model.having(weights + sign * step).mean_loss(df)[0] for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(gradient @ step, rel=1e-5)


def test_autoencoder_outperforms_pca_on_nonlinear_data(spark, default_sizes):
    df = make_nonlinear_df(spark, 2000).coalesce(2)
    encoded_pdf = (
        Autoencoder.fit(df, df.columns, size=1, passes=40)
        .with_codes(df, ["a"])
        .toPandas()
    )
    assert encoded_pdf["error"].mean() < 0.2 * encoded_pdf["linear_error"].mean()


def test_market_state_codes_have_lower_reconstruction_error_than_pca(
    spark, sample_tables, default_sizes, tmp_path
):
    tables = sample_tables("sf0.1")
    features = (*INDICATOR_COLUMNS, *REGIME_PROBABILITY_COLUMNS)
    is_complete = " AND ".join(
        [
            *(f"{name} IS NOT NULL" for name in features),
            *(f"{name} > 0" for name in EMA_COLUMNS),
        ]
    )
    bars = tables.sql(
        f"FROM ({HISTORY_BARS}) WHERE {is_complete} ORDER BY symbol, bar_ts"
    )
    is_price_feature = [
        name.startswith("ema_") or name in ("macd_val", "atr_act") for name in features
    ]
    states = windows.matrix(bars, features) / np.where(
        is_price_feature, windows.matrix(bars, ("close_price",)), 1
    )
    states = (states - states.mean(axis=0)) / states.std(axis=0)
    components = np.linalg.svd(states, full_matrices=False)[2][:3]

    actual = (
        market_state_codes(spark, tables.path, str(tmp_path))
        .orderBy(*KEY)
        .toArrow()
        .to_pydict()
    )
    assert list(zip(actual["symbol"], actual["bar_ts"])) == [
        (bar["symbol"], bar["bar_ts"]) for bar in bars
    ]
    assert np.allclose(
        actual["error"], ((actual["rebuilt"] - states) ** 2).mean(axis=1), atol=1e-7
    )
    assert np.allclose(
        actual["linear_error"],
        ((states @ components.T @ components - states) ** 2).mean(axis=1),
        atol=1e-7,
    )
    assert np.mean(actual["error"]) <= 0.9 * np.mean(actual["linear_error"])

    model = Autoencoder.load(Output(spark, str(tmp_path)))
    report = Output(spark, str(tmp_path)).last_report()
    assert np.allclose(model.encoder.forward(states)[0], actual["code"], atol=1e-7)
    assert np.allclose(
        model.decoder.forward(np.array(actual["code"]))[0], actual["rebuilt"]
    )
    assert report["mean_error"] == pytest.approx(np.mean(actual["error"]))


@pytest.mark.parametrize("job", [market_state_codes, tree_model_votes])
def test_history_without_complete_bars_returns_no_rows(spark, tmp_path, job):
    assert (
        job(
            spark,
            Tables.create(
                tmp_path, market_history=history_from_closes({"A": [1, 2]})
            ).path,
        ).count()
        == 0
    )
