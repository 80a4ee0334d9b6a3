"""Jobs that train models on market history, save them and generate votes from their predictions.

A fitted model is saved as ``model`` in the job's output folder, and scoring always uses
the saved copy.
"""

from collections.abc import Callable
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import to_utc_date
from barloom.functions.literals import text
from barloom.models import discriminant
from barloom.models.autoencoder import Autoencoder
from barloom.models.classifier import (
    MODEL_SUBDIR,
    Classifier,
    with_balanced_weights,
    fit_forest,
    fit_logistic,
    fit_network,
)
from barloom.models.compression import Compressor
from barloom.operators.bars import (
    BAR_KEY,
    HISTORY_SERIES,
    INDICATOR_INPUTS,
    get_history_bars,
    get_latest_polled_bars,
)
from barloom.operators.frames import compute_trailing_indicators
from barloom.operators.groups import sum_vectors_by_key
from barloom.operators.relational import select_columns, union_by_name, aggregate_by
from barloom.operators.sampling import split_by_time, flag_top_fraction
from barloom.operators.series import previous_value
from barloom.operators.windows import (
    BUY,
    CLASSES,
    FAN_SAMPLES,
    MIXED_SAMPLES,
    NEUTRAL,
    SELL,
    ZSCORE_SAMPLES,
    WindowSpec,
    label_to_vote,
    is_long_history,
    build_live_windows,
    training_samples,
    with_pooled_inputs,
)
from barloom.plans.training import (
    fan_training_set,
    load_training_set,
    mixed_training_set,
)
from barloom.rules import REGIMES, TREE_MODEL
from barloom.session import materialize, run_concurrently
from barloom.sinks.output import Output, write_parquet
from barloom.sources.schemas import (
    EMA_COLUMNS,
    INDICATOR_COLUMNS,
    REGIME_PROBABILITY_COLUMNS,
)
from barloom.sources.tables import read_table

_TOP_PROBABILITY = "array_max(probabilities)"
MODEL_VOTE = {
    "voto": label_to_vote("predicted"),
    "confianza": f"round({_TOP_PROBABILITY}, 2)",
}

_CLASS_PROBABILITIES = {
    "p_neutral": f"probabilities[{NEUTRAL}]",
    "p_buy": f"probabilities[{BUY}]",
    "p_sell": f"probabilities[{SELL}]",
}

# Normalize distances by ATR and apply an asinh transform so that one model fits all price levels.
_DISTANCES = (
    *(f"close_price - {ema_column}" for ema_column in EMA_COLUMNS),
    "ema_princ_slope",
    "macd_val",
)
_SIGNED_REGIME_INPUTS = (
    *(
        f"asinh(coalesce(try_divide({distance}, atr_act), 0D))"
        for distance in _DISTANCES
    ),
    "rsi_val - 50",
    "rsi_velocidad",
    "di_plus - di_minus",
)
_REGIME_INPUTS = (
    *_SIGNED_REGIME_INPUTS,
    *(f"abs({feature})" for feature in _SIGNED_REGIME_INPUTS),
    "di_plus + di_minus",
    "adx_val",
    "adx_diff",
    "asinh(atr_rel * 10000)",
    "asinh(volumen_relativo)",
)

# Input features for the reconstruction error model.
MARKET_STATE_FEATURES = (
    "ema_princ_slope / close_price AS relative_slope",
    "macd_val / close_price AS relative_macd",
    "rsi_val",
    "rsi_velocidad",
    "di_plus",
    "di_minus",
    "adx_val",
    "adx_diff",
    "atr_rel",
    "volumen_relativo",
)

# Indicators expressed in price units.
_PRICE_SCALED_COLUMNS = (
    *EMA_COLUMNS,
    "ema_princ",
    "ema_princ_slope",
    "macd_val",
    "atr_act",
)


class _FitResult(NamedTuple):
    model: Classifier
    samples: DataFrame
    figures: dict


def direction_model(
    spark: SparkSession, tables_dir: str, output: Output, model_dir: str | None
) -> Classifier:
    """Load the direction model from ``model_dir`` if given; otherwise from ``output``, fitting it first if missing."""
    if model_dir is None and not output.has(MODEL_SUBDIR):
        return _fit_direction_model(spark, tables_dir, output).model
    return Classifier.load(
        Output(spark, model_dir) if model_dir else output, asdict(ZSCORE_SAMPLES.window)
    )


def predict_history_votes(history: DataFrame, model: Classifier) -> DataFrame:
    """Return the model's class probabilities and vote for every live window in the history."""
    scored = model.score(
        build_live_windows(history, ZSCORE_SAMPLES.window, pooled=True)
    )
    return select_columns(scored, *BAR_KEY, **_CLASS_PROBABILITIES, **MODEL_VOTE)


def to_plug_in_votes(votes: DataFrame, expert_id: str) -> DataFrame:
    """Convert a model's votes to the plug-in vote schema."""
    return select_columns(
        votes,
        "shiftrightunsigned(xxhash64(symbol, bar_ts), 1) AS vote_id",
        *BAR_KEY,
        *(f"{text(expert_id)} AS experto_id", "voto", "confianza"),
        meta="concat('buy ', round(p_buy, 4), ', sell ', round(p_sell, 4))",
    )


@job
def fan_model_fit(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    training_set_dir: str | None = None,
) -> DataFrame:
    """Fit a neutral/buy/sell classifier on the EMA fan windows and score each symbol's latest 20% as a holdout.

    Windows are loaded from ``training_set_dir`` if given; otherwise they are built and saved first.
    """
    output = Output(spark, output_dir)
    window = FAN_SAMPLES.window
    samples = _load_stored_samples(
        fan_training_set, window, tables_dir, output, training_set_dir
    )
    fit_result = _fit_logistic(
        output, samples, window.pooled_width, len(CLASSES), asdict(window)
    )
    return _select_prediction_columns(_evaluate_model(output, *fit_result))


@job
def mixed_model_fit(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    training_set_dir: str | None = None,
    max_epochs: int = 15,
    patience: int = 3,
    steps_per_epoch: int = 4,
) -> DataFrame:
    """Fit a small neural network on the mixed windows, with early stopping on each symbol's latest 20%.

    Windows are loaded from ``training_set_dir`` if given; otherwise they are built and saved first.
    Holdout loss is evaluated every ``steps_per_epoch`` optimizer steps.
    """
    output = Output(spark, output_dir)
    window = MIXED_SAMPLES.window
    samples = _load_stored_samples(
        mixed_training_set, window, tables_dir, output, training_set_dir
    )
    training = samples.filter("is_training")
    held_out = samples.filter("NOT is_training")
    schedule = (max_epochs, patience, steps_per_epoch)
    pipeline, losses = fit_network(
        training, held_out, window.pooled_width, len(CLASSES), *schedule
    )
    model = _save_model(output, pipeline, asdict(window))
    return _select_prediction_columns(
        _evaluate_model(output, model, samples, {"held_out_loss_per_epoch": losses})
    )


@job
def direction_model_fit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the production model on z-score windows built from the history and score each symbol's latest 20%."""
    output = Output(spark, output_dir)
    return _select_prediction_columns(
        _evaluate_model(output, *_fit_direction_model(spark, tables_dir, output))
    )


@job
def tree_model_votes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    trees: int = 32,
    depth: int = 7,
) -> DataFrame:
    """Fit a random forest and a logistic regression on the production samples; return their votes on the latest 10%.

    Class weights are balanced because buy and sell labels are rare, so an unweighted model almost always
    predicts neutral. The models are saved in ``trees`` and ``linear``, and either folder can be passed as
    another job's ``model_dir``. The forest's ``votes`` are written with the plug-in vote schema.
    """
    output = Output(spark, output_dir)
    window = ZSCORE_SAMPLES.window
    samples = _build_direction_samples(spark, tables_dir)
    fit_args = (
        with_balanced_weights(samples.filter("is_training"), len(CLASSES)),
        window.pooled_width,
        len(CLASSES),
    )

    def save_and_score(name: str, pipeline: PipelineModel) -> DataFrame:
        model = _save_model(
            Output(spark, (output.folder / name).path), pipeline, asdict(window)
        )
        return select_columns(
            model.score(samples.filter("NOT is_training")), "*", model=text(name)
        )

    fit_tasks = [
        lambda: save_and_score("trees", fit_forest(*fit_args, trees, depth)),
        lambda: save_and_score("linear", fit_logistic(*fit_args)[0]),
    ]
    votes = materialize(
        select_columns(
            union_by_name(*run_concurrently(spark, fit_tasks)),
            "*",
            **_CLASS_PROBABILITIES,
            **MODEL_VOTE,
        )
    )
    output.save("votes", to_plug_in_votes(votes.filter("model = 'trees'"), TREE_MODEL))
    output.report(**_compute_holdout_metrics(votes))
    return votes.select("model", *BAR_KEY, "label", *_CLASS_PROBABILITIES, "voto")


@job
def model_votes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``votes``: the production model's current and previous vote for every window in the history.

    The model is loaded from ``model_dir`` if given; otherwise one is fitted unless the output already has one.
    """
    output = Output(spark, output_dir)
    model = direction_model(spark, tables_dir, output, model_dir)
    votes = materialize(
        predict_history_votes(read_table(spark, tables_dir, "market_history"), model)
    )
    lagged_votes = HISTORY_SERIES.scan(
        select_columns(votes, "*", day=to_utc_date("bar_ts")),
        lagged_voto=previous_value("voto"),
    )
    return output.save("votes", lagged_votes.drop("day"))


@job
def shadow_retraining(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    training_days: int = 7,
) -> DataFrame:
    """Run walk-forward validation: test each day with a model fitted on the preceding ``training_days`` days.

    To avoid leakage, a sample only trains models for days after its label is known. All daily models
    are fitted in one pass over the samples and saved in ``models``, partitioned by trade_date.
    """
    spec = ZSCORE_SAMPLES
    label_end_date = f"lead(day, {spec.target.horizon}) {HISTORY_SERIES.over()}"
    history = read_table(spark, tables_dir, "market_history")
    samples = training_samples(
        history, spec, pooled=True, trade_date="day", settled_on=label_end_date
    )
    samples = materialize(samples.drop(*BAR_KEY))

    last_model_date = f"date_add(trade_date, {training_days})"
    daily_moments = discriminant.compute_moments(
        samples, ["trade_date", "settled_on"], spec.window.pooled_width
    )
    training_moments = daily_moments.filter(
        f"settled_on < {last_model_date}"
    ).selectExpr(
        f"explode(sequence(date_add(settled_on, 1), {last_model_date})) AS trade_date",
        "sums",
    )
    models = materialize(
        discriminant.fit(
            sum_vectors_by_key(training_moments, ["trade_date"]), ["trade_date"]
        )
    )
    Output(spark, output_dir).publish(
        "models", lambda folder: write_parquet(models, folder.path, "trade_date")
    )
    return aggregate_by(
        discriminant.with_predictions(samples, models, ["trade_date"]),
        ["trade_date"],
        train_samples=f"max({' + '.join(f'class_counts[{label}]' for label in CLASSES)})",
        test_samples="count(*)",
        majority_accuracy="count_if(label = majority) / count(*)",
        accuracy="count_if(label = predicted) / count(*)",
    )


@job
def regime_classifier(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a regime classifier for live bars using only price and indicators, and score each symbol's latest 20%."""
    output = Output(spark, output_dir)
    held_out = _evaluate_model(output, *_fit_regimes(spark, tables_dir, output))
    return select_columns(
        held_out,
        *BAR_KEY,
        regime_id="label",
        predicted="int(predicted)",
        clarity=_TOP_PROBABILITY,
    )


@job
def live_regimes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``regimes``: the predicted regime for each polled minute bar with no missing indicators.

    The classifier is loaded from ``model_dir`` if given; otherwise one is fitted on the history first.
    """
    output = Output(spark, output_dir)
    if model_dir:
        model = Classifier.load(
            Output(spark, model_dir), {"expressions": _REGIME_INPUTS}
        )
    else:
        model = _fit_regimes(spark, tables_dir, output).model
    polls = read_table(spark, tables_dir, "bars").filter("timeframe = 'M1'")
    scored = model.score(
        _with_regime_inputs(
            compute_trailing_indicators(
                get_latest_polled_bars(polls, *INDICATOR_INPUTS)
            ),
            *BAR_KEY,
        )
    )
    return output.save(
        "regimes",
        select_columns(
            scored, *BAR_KEY, regime_id="int(predicted)", clarity=_TOP_PROBABILITY
        ),
    )


@job
def reconstruction_error(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    code_size: int = 3,
    noise_one_in: int = 100,
) -> DataFrame:
    """Flag the bars with the highest reconstruction error as noise (the top 1% by default).

    Each bar's ten market state features are reduced to ``code_size`` dimensions and reconstructed.
    A high error means the indicators deviate from their usual correlations, so the bar should not
    be traded. The model is saved with its scaling parameters and noise threshold.
    """
    bars = get_history_bars(
        read_table(spark, tables_dir, "market_history"), *INDICATOR_COLUMNS
    )
    states = materialize(bars.selectExpr(*BAR_KEY, *MARKET_STATE_FEATURES).dropna())
    model = Compressor.fit(states, states.drop(*BAR_KEY).columns, code_size)
    errors = materialize(
        model.with_errors(states).selectExpr(*BAR_KEY, "energy", "error")
    )
    flagged, threshold = flag_top_fraction(
        errors, "error", BAR_KEY, noise_one_in, "is_noise"
    )
    replace(model, noise_threshold=threshold).save(Output(spark, output_dir))
    return flagged


@job
def market_state_codes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    code_size: int = 3,
    passes: int = 20,
) -> DataFrame:
    """Encode each bar's 18 indicators and 7 regime probabilities in ``code_size`` dimensions with a small autoencoder.

    Regimes introduce nonlinear relationships between indicators that linear compression cannot capture.
    Each row has the latent ``code``, the standardized reconstruction (``rebuilt``), its ``error``, and
    the best linear model's error (``linear_error``) as a baseline. Training runs for ``passes`` epochs.
    Bars with missing features are dropped.
    """
    output = Output(spark, output_dir)
    features = (*INDICATOR_COLUMNS, *REGIME_PROBABILITY_COLUMNS)
    bars = get_history_bars(
        read_table(spark, tables_dir, "market_history"), *features
    ).dropna()
    normalized_features = {
        name: f"{name} / close_price" if name in _PRICE_SCALED_COLUMNS else name
        for name in features
    }
    states = materialize(
        select_columns(
            bars.filter(f"least({', '.join(EMA_COLUMNS)}) > 0"),
            *BAR_KEY,
            **normalized_features,
        )
    )
    Autoencoder.fit(states, features, code_size, passes).save(output)
    codes = output.save("codes", Autoencoder.load(output).with_codes(states, BAR_KEY))
    metrics = select_columns(
        codes,
        bars="count(*)",
        mean_error="avg(error)",
        mean_linear_error="avg(linear_error)",
    )
    output.report(**metrics.first().asDict())
    return codes


def _load_stored_samples(
    build_training_set: Callable,
    window: WindowSpec,
    tables_dir: str,
    output: Output,
    training_set_dir: str | None,
) -> DataFrame:
    if training_set_dir:
        samples = load_training_set(output.spark, training_set_dir)
    else:
        samples = build_training_set(output.spark, tables_dir, output.folder.path)
    return split_by_time(with_pooled_inputs(samples, window), 0.8)


def _fit_regimes(spark: SparkSession, tables_dir: str, output: Output) -> _FitResult:
    bars = get_history_bars(
        read_table(spark, tables_dir, "market_history"),
        "regime_id",
        "confidence",
        *INDICATOR_COLUMNS,
    )
    samples = _with_regime_inputs(
        bars.filter("confidence > 0"), *BAR_KEY, "regime_id AS label"
    )
    input_spec = {"expressions": _REGIME_INPUTS}
    return _fit_logistic(
        output,
        split_by_time(samples, 0.8),
        len(_REGIME_INPUTS),
        len(REGIMES),
        input_spec,
    )


def _with_regime_inputs(bars: DataFrame, *passthrough_columns: str) -> DataFrame:
    feature_array = f"CAST(array({', '.join(_REGIME_INPUTS)}) AS ARRAY<FLOAT>)"
    return select_columns(
        bars.dropna(subset=INDICATOR_COLUMNS),
        *passthrough_columns,
        inputs=feature_array,
    )


def _build_direction_samples(
    spark: SparkSession, tables_dir: str, spread: bool = False
) -> DataFrame:
    history = read_table(spark, tables_dir, "market_history")
    samples = training_samples(
        history, ZSCORE_SAMPLES, pooled=True, spread=spread and is_long_history(history)
    )
    return split_by_time(samples, 0.9)


def _compute_holdout_metrics(votes: DataFrame) -> dict[str, dict]:
    """Return each model's vote counts by class, mean log loss and class-balanced log loss."""
    vote_conditions = {
        "neutral_votes": "voto = 0",
        "buy_votes": "voto > 0",
        "sell_votes": "voto < 0",
    }
    label_metrics = aggregate_by(
        votes,
        ["model", "label"],
        samples="count(*)",
        loss="avg(-ln(greatest(probabilities[label], 1e-15D)))",
        **{
            name: f"count_if({condition})"
            for name, condition in vote_conditions.items()
        },
    )
    losses = {
        "held_out_loss": "sum(loss * samples) / sum(samples)",
        "balanced_held_out_loss": "avg(loss)",
    }
    metrics = aggregate_by(
        label_metrics,
        ["model"],
        **losses,
        **{name: f"sum({name})" for name in vote_conditions},
    )
    return {
        model: dict(zip(metrics.columns[1:], values))
        for model, *values in metrics.collect()
    }


def _fit_direction_model(
    spark: SparkSession, tables_dir: str, output: Output
) -> _FitResult:
    samples = _build_direction_samples(spark, tables_dir, spread=True)
    window = ZSCORE_SAMPLES.window
    return _fit_logistic(
        output, samples, window.pooled_width, len(CLASSES), asdict(window)
    )


def _fit_logistic(
    output: Output,
    samples: DataFrame,
    num_features: int,
    num_classes: int,
    input_spec: dict,
) -> _FitResult:
    pipeline, iterations = fit_logistic(
        samples.filter("is_training"), num_features, num_classes
    )
    return _FitResult(
        _save_model(output, pipeline, input_spec), samples, {"iterations": iterations}
    )


def _save_model(
    output: Output, pipeline: PipelineModel, input_spec: dict
) -> Classifier:
    Classifier(pipeline, input_spec).save(output)
    return Classifier.load(output, input_spec)


def _evaluate_model(
    output: Output, model: Classifier, samples: DataFrame, fit_metrics: dict
) -> DataFrame:
    """Report training and holdout accuracy, and return the scored holdout set."""
    scored = model.score(samples)
    accuracy = select_columns(
        scored,
        training_samples="count_if(is_training)",
        training_accuracy="avg(int(predicted = label)) FILTER (WHERE is_training)",
        held_out_samples="count_if(NOT is_training)",
        held_out_accuracy="avg(int(predicted = label)) FILTER (WHERE NOT is_training)",
    )
    output.report(**accuracy.first().asDict(), **fit_metrics)
    return scored.filter("NOT is_training")


def _select_prediction_columns(scored: DataFrame) -> DataFrame:
    return select_columns(
        scored, *BAR_KEY, "label", "predicted", **_CLASS_PROBABILITIES
    )
