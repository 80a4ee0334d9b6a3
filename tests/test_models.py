import json
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from barloom.models import discriminant
from barloom.models.classifier import Classifier, ModelError, fit_logistic
from barloom.models.compression import Compressor
from barloom.operators.windows import ZSCORE_SAMPLES
from barloom.plans import learning, search
from barloom.plans.perception_sql import HISTORY_BARS
from barloom.plans.search_sql import TRIAL_SIGNALS
from barloom.plans.training import fan_training_set
from barloom.sinks.output import Output
from barloom.sources import bus
from barloom.sources.schemas import EMA_COLUMNS, INDICATOR_COLUMNS
from barloom.streaming.perception import model_vote_stream
from tests.plain import bus as plain_bus
from tests.plain import trading, windows
from tests.plain.indicators import latest_bars_by_series, last_bar
from tests.support import (
    appended,
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
    run_in_installments,
    read_saved_rows,
)

KEY = ("symbol", "bar_ts")
PROBABILITY_COLUMNS = ("p_neutral", "p_buy", "p_sell")


@pytest.fixture
def long_history(sample_tables, default_sizes):
    """Sample tables with over 30,000 training samples, enough to evaluate a model."""
    return sample_tables("sf0.1")


@pytest.fixture(scope="module")
def model_dir(spark, tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("direction_model"))
    learning.direction_model_fit(spark, tables.path, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def vote_on(spark, model_dir):
    """Return a function that scores one raw window with the saved coefficients, outside Spark."""
    (model,) = PipelineModel.load(
        f"{Output(spark, model_dir).current('model').path}/pipeline"
    ).stages
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()

    def score_window(window: np.ndarray) -> dict:
        inputs = ZSCORE_SAMPLES.window.pool(
            windows.standardized(window)[None].astype(np.float32)
        )[0]
        exp_logits = np.exp(weights @ inputs + intercepts)
        probs = exp_logits / exp_logits.sum()
        prediction = {"predicted": probs.argmax(), "voto": [0, 1, -1][probs.argmax()]}
        return (
            dict(zip(PROBABILITY_COLUMNS, probs))
            | prediction
            | {"confianza": round(probs.max(), 2)}
        )

    return score_window


@pytest.mark.parametrize(
    ("job", "definition", "share"),
    [
        (learning.fan_model_fit, (EMA_COLUMNS, 30, 15, None, windows.rebased), 0.8),
        (
            learning.mixed_model_fit,
            ((*EMA_COLUMNS, "rsi_val", "atr_rel"), 60, 15, 1.5, windows.rebased),
            0.8,
        ),
        (
            learning.direction_model_fit,
            (windows.FEATURE_COLUMNS, 45, 3, 2.274, len),
            0.9,
        ),
    ],
    ids=["fan", "mixed", "direction"],
)
def test_model_outperforms_class_priors_on_held_out_samples(
    spark, long_history, tmp_path, job, definition, share
):
    training, held_out = windows.split(
        windows.samples(long_history, *definition), share
    )
    rows = collect_records(job(spark, long_history.path, str(tmp_path)))
    assert_rows_equal(
        [pick_columns(row, *KEY, "label") for row in rows],
        [pick_columns(row, *KEY, "label") for row in held_out],
        KEY,
    )

    probs = windows.matrix(rows, PROBABILITY_COLUMNS)
    labels = np.array([row["label"] for row in rows])
    assert (probs >= 0).all() and np.allclose(probs.sum(axis=1), 1)
    assert [row["predicted"] for row in rows] == probs.argmax(axis=1).tolist()
    priors = np.bincount([sample["label"] for sample in training]) / len(training)
    loss = -np.log(probs[np.arange(len(rows)), labels]).mean()
    assert loss < -np.log(priors[labels]).mean()
    margins = probs[:, 1] - probs[:, 2]
    assert (margins[labels == 1, None] > margins[labels == 2]).mean() > 0.65

    report = Output(spark, str(tmp_path)).last_report()
    assert (report["training_samples"], report["held_out_samples"]) == (
        len(training),
        len(held_out),
    )
    assert report["held_out_accuracy"] == pytest.approx(
        (probs.argmax(axis=1) == labels).mean()
    )
    if losses := report.get("held_out_loss_per_epoch"):
        should_stop = [
            epoch - np.argmin(losses[: epoch + 1]) >= 3 for epoch in range(len(losses))
        ]
        assert not any(should_stop[:-1]) and (should_stop[-1] or len(losses) == 15)
        assert losses[-1] == pytest.approx(loss)
    else:
        assert report["iterations"] > 0


def test_regime_classifier_outperforms_majority_baseline(spark, long_history, tmp_path):
    bars = long_history.sql(HISTORY_BARS)
    samples = [
        bar
        for bar in bars
        if bar["confidence"] > 0
        and None not in pick_columns(bar, *INDICATOR_COLUMNS).values()
    ]
    training, held_out = windows.split(samples, 0.8)
    rows = collect_records(
        learning.regime_classifier(spark, long_history.path, str(tmp_path))
    )
    assert_rows_equal(
        [pick_columns(row, *KEY, "regime_id") for row in rows],
        [pick_columns(bar, *KEY, "regime_id") for bar in held_out],
        KEY,
    )
    assert all(1 / 7 <= row["clarity"] <= 1 for row in rows)

    majority_regime = Counter(bar["regime_id"] for bar in training).most_common(1)[0][0]
    accuracy_gain = np.mean(
        [
            (row["predicted"] == row["regime_id"])
            - (majority_regime == row["regime_id"])
            for row in rows
        ]
    )
    assert accuracy_gain >= 0.05
    with pytest.raises(ModelError, match="expects"):
        learning.model_votes(spark, long_history.path, model_dir=str(tmp_path))


def test_live_regimes_apply_indicator_rule_learned_from_history(
    spark, tables, tmp_path
):
    series = latest_bars_by_series(
        [poll for poll in tables.in_arrival_order("bars") if poll["timeframe"] == "M1"]
    ).values()
    bars = [
        last_bar(polls[max(end - 400, 0) : end])
        for polls in series
        for end in range(1, len(polls) + 1)
    ]
    bars = [
        bar | {"regime_id": 5 if bar["adx_val"] > 35 else 0}
        for bar in bars
        if None not in bar.values()
    ]
    history = [
        bar | {"row_id": row_id, f"prob_regimen_{bar['regime_id']}": 1.0}
        for row_id, bar in enumerate(bars)
    ]
    labeled_tables = tables.replacing("market_history", history, tmp_path / "input")
    predictions = {
        (row["symbol"], row["bar_ts"]): row
        for row in collect_records(learning.live_regimes(spark, labeled_tables.path))
    }
    assert len(predictions) == len(bars)
    _, held_out = windows.split(bars, 0.8)
    assert (
        np.mean(
            [
                predictions[bar["symbol"], bar["bar_ts"]]["regime_id"]
                == bar["regime_id"]
                for bar in held_out
            ]
        )
        > 0.9
    )


def test_reloaded_model_preserves_probabilities_including_unseen_class(spark, tmp_path):
    samples_df = spark.range(200).selectExpr(
        "id", "id % 2 AS label", "array(float(id % 2 + sin(id)), 1F) AS inputs"
    )
    model = Classifier(fit_logistic(samples_df, 2, 3)[0], {"width": 2})
    output = Output(spark, str(tmp_path))
    model.save(output)
    scores = collect_records(model.score(samples_df))
    assert all(0 < row["probabilities"][2] < 0.1 for row in scores)
    assert_rows_equal(
        Classifier.load(output, {"width": 2}).score(samples_df), scores, ["id"]
    )


def test_model_fits_from_saved_training_set_without_source_tables(
    spark, tables, tmp_path
):
    _, held_out = windows.split(
        collect_records(fan_training_set(spark, tables.path, str(tmp_path)).drop("x")),
        0.8,
    )
    scored_df = learning.fan_model_fit(
        spark, str(tmp_path / "no tables"), training_set_dir=str(tmp_path)
    )
    assert_rows_equal(scored_df.select(*KEY, "label"), held_out, KEY)


def test_model_votes_match_saved_model(spark, tables, model_dir, vote_on):
    expected = []
    for bars in windows.history_series(tables):
        values = np.nan_to_num(windows.matrix(bars, windows.FEATURE_COLUMNS))
        previous_vote = None
        for end in range(45, len(bars) + 1):
            vote = pick_columns(
                vote_on(values[end - 45 : end]),
                *PROBABILITY_COLUMNS,
                "voto",
                "confianza",
            )
            expected.append(
                pick_columns(bars[end - 1], *KEY)
                | vote
                | {"lagged_voto": previous_vote}
            )
            previous_vote = vote["voto"]
    assert_rows_equal(
        learning.model_votes(spark, tables.path, model_dir=model_dir),
        expected,
        KEY,
        tolerance=1e-6,
    )


def test_model_vote_stream_preserves_window_across_restarts(
    spark, tables, model_dir, vote_on, tmp_path
):
    def reference_votes(messages: list[dict]):
        quotes = [message for message in messages if message["topic"] == bus.MARKET]
        fields = [
            dict.fromkeys(windows.FEATURE_COLUMNS, 0)
            | {key.lower(): quote[key] for key in quote}
            for quote in quotes
        ]
        values = windows.matrix(fields, windows.FEATURE_COLUMNS)
        for end, quote in enumerate(quotes[44:], start=45):
            vote = pick_columns(
                vote_on(values[end - 45 : end]), "predicted", "voto", "confianza"
            )
            yield quote, {"market_time": quote.get("Timestamp")} | vote

    rows = run_in_installments(
        spark, model_vote_stream, tables, "bus_messages", tmp_path, model_dir=model_dir
    )
    assert_rows_equal(rows, plain_bus.run(reference_votes, tables), ["msg_id"])
    for message in appended(spark, tmp_path, "messages"):
        assert json.loads(message["payload"])["meta"].startswith(
            f"class {message['predicted']}, probability"
        )


def test_model_threshold_search_uses_previous_bar_vote(
    spark, tables, model_dir, tmp_path
):
    scores_df = search.model_threshold_search(
        spark, tables.path, str(tmp_path), model_dir
    )
    lagged_votes = {
        (vote["symbol"], vote["bar_ts"]): previous["voto"]
        for votes in group_rows(
            read_saved_rows(spark, tmp_path, "votes"), "symbol", order="bar_ts"
        ).values()
        for previous, vote in zip(votes, votes[1:])
    }
    signals = tables.sql(TRIAL_SIGNALS)
    signals = [
        bar
        | {
            "vote_sum": bar["momentum_vote"]
            + lagged_votes[bar["symbol"], bar["bar_ts"]]
        }
        for bar in signals
    ]
    bar_counts = Counter(bar["symbol"] for bar in signals)
    expected = trading.search(signals, tables.rows("threshold_trials"))
    expected = [
        score | {"signal_bars": bar_counts[score["symbol"]]} for score in expected
    ]
    assert_rows_equal(scores_df, expected, ("symbol", "trial_id"))


@pytest.mark.parametrize("damage", ["missing", "unreadable"])
def test_model_vote_stream_raises_on_missing_or_unreadable_model(
    spark, tables, tmp_path, damage
):
    if damage == "unreadable":
        (tmp_path / "model" / "v1").mkdir(parents=True)
        (tmp_path / "model" / "v1" / "inputs.json").write_text("{}")
    with pytest.raises(ModelError, match="No readable model"):
        model_vote_stream(spark, tables.path, model_dir=str(tmp_path))


def test_shadow_models_train_only_on_settled_samples_from_previous_week(
    spark, tables, tmp_path
):
    samples = [
        sample | {"day": sample["bar_ts"].date()}
        for sample in windows.samples(tables, scale=len)
    ]
    expected = []
    for day, test_samples in group_rows(samples, "day").items():
        recent_samples = (
            sample for sample in samples if day - timedelta(days=7) <= sample["day"]
        )
        labels = [
            sample["label"]
            for sample in recent_samples
            if sample["settled_ts"].date() < day
        ]
        if labels:
            majority_class = np.bincount(labels).argmax()
            majority_accuracy = np.mean(
                [sample["label"] == majority_class for sample in test_samples]
            )
            metrics = {
                "train_samples": len(labels),
                "test_samples": len(test_samples),
                "majority_accuracy": majority_accuracy,
            }
            expected.append({"trade_date": day} | metrics)
    rows = collect_records(
        learning.shadow_retraining(spark, tables.path, str(tmp_path))
    )
    assert_rows_equal(
        [pick_columns(row, *expected[0]) for row in rows], expected, ["trade_date"]
    )
    assert {row["trade_date"] for row in rows} <= {
        model["trade_date"] for model in read_saved_rows(spark, tmp_path, "models")
    }


def test_shadow_models_with_full_week_are_competitive_with_majority_baseline(
    spark, long_history
):
    days = collect_records(learning.shadow_retraining(spark, long_history.path))
    eligible_days = [
        day
        for day in days
        if day["train_samples"] >= 10_000 and day["test_samples"] >= 1_000
    ]
    assert eligible_days and all(
        day["accuracy"] >= day["majority_accuracy"] - 0.03 for day in eligible_days
    )


@pytest.mark.parametrize("broadcast_models", [0, 3])
def test_discriminant_fits_separate_model_per_group(spark, broadcast_models):
    rng = np.random.default_rng(3)
    rows = []
    for group, centroids in enumerate([np.eye(3), -np.eye(3), np.eye(3)[:2]]):
        for index, label in enumerate(rng.integers(len(centroids), size=400).tolist()):
            inputs = [*(5 * centroids[label] + rng.normal(size=3)).tolist(), 7.0]
            rows.append((group, label, inputs, index < 300))
    samples_df = spark.createDataFrame(
        rows, "team int, label tinyint, inputs array<float>, is_training boolean"
    )
    models = discriminant.fit(
        discriminant.compute_moments(samples_df.filter("is_training"), ["team"], 4),
        ["team"],
    )
    held_out_df = samples_df.filter("NOT is_training")
    predictions = collect_records(
        discriminant.with_predictions(held_out_df, models, ["team"], broadcast_models)
    )
    for team_rows in group_rows(predictions, "team").values():
        assert np.mean([row["predicted"] == row["label"] for row in team_rows]) > 0.97


def test_reconstruction_error_matches_pca(spark, tables, tmp_path):
    feature_columns = (
        "ema_princ_slope",
        "macd_val",
        "rsi_val",
        "rsi_velocidad",
        "di_plus",
        "di_minus",
    )
    feature_columns += ("adx_val", "adx_diff", "atr_rel", "volumen_relativo")
    bars = [
        bar
        for bar in tables.sql(HISTORY_BARS)
        if None not in pick_columns(bar, *feature_columns).values()
    ]
    features = windows.matrix(bars, feature_columns)
    features[:, :2] /= windows.matrix(bars, ("close_price",))
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    components = np.linalg.svd(z_scores, full_matrices=False).Vh[:3]
    energies = (z_scores**2).mean(axis=1)
    errors = ((z_scores - z_scores @ components.T @ components) ** 2).mean(axis=1)

    rows = collect_records(
        learning.reconstruction_error(spark, tables.path, str(tmp_path))
    )
    expected = [
        pick_columns(bar, *KEY) | {"energy": energy, "error": error}
        for bar, energy, error in zip(bars, energies, errors)
    ]
    assert_rows_equal(
        [pick_columns(row, *expected[0]) for row in rows], expected, KEY, tolerance=1e-7
    )
    noise_errors, inlier_errors = (
        [row["error"] for row in rows if row["is_noise"] == flag]
        for flag in (True, False)
    )
    assert len(noise_errors) == len(rows) // 100 and min(noise_errors) >= max(
        inlier_errors
    )
    model = Compressor.load(Output(spark, str(tmp_path)))
    assert model.noise_threshold == min(noise_errors)
    assert model.means == pytest.approx(features.mean(axis=0))
    assert model.deviations == pytest.approx(features.std(axis=0))


def test_constant_feature_adds_no_energy_or_error(spark):
    df = spark.range(500).selectExpr(
        "0.1D AS still", "sin(id) AS a", "3 * sin(id) + 1e6 AS b"
    )
    metrics = (
        Compressor.fit(df, df.columns, 1)
        .with_errors(df)
        .selectExpr("avg(energy)", "max(error)")
        .first()
    )
    assert tuple(metrics) == pytest.approx((2 / 3, 0), abs=1e-9)
