"""Hyperparameter search jobs for trading thresholds and for window and label settings."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from barloom.catalog import job
from barloom.functions.literals import text
from barloom.functions.signals import momentum_vote
from barloom.models import discriminant
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, get_history_bars
from barloom.operators.label_trials import (
    LABEL_COUNTS,
    draw_trial_samples,
    count_labels_per_block,
)
from barloom.operators.proposals import sample_uniform_trials, mutate_best_trials
from barloom.operators.relational import select_columns, union_by_name, aggregate_by
from barloom.operators.series import as_of, last_non_null, total
from barloom.operators.trials import (
    TRIAL_PARAMS,
    TrialRun,
    flag_best_trials,
    build_trial_days,
)
from barloom.operators.votes import get_latest_votes
from barloom.operators.windows import (
    ZSCORE_SAMPLES,
    LabelSpec,
    SampleSpec,
    build_labelled_blocks,
)
from barloom.plans.learning import direction_model, predict_history_votes
from barloom.rules import CHAMPION_MODEL
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources.tables import collect_settings, read_table

# The model needs 45 bars for its first vote, and trading starts two bars after that.
WARM_UP_BARS = 46
MAX_LABEL_TRIALS = 1_000

# Maximum distance of a second-round trial from its parent, as a fraction of the parameter range. Halves each round.
_INITIAL_SEARCH_RADIUS = 0.3


@job
def trial_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the signal shared by all trials: the chart model's latest vote before the bar plus the momentum vote.

    Each symbol's first 46 bars are skipped as warm-up. No weights or veto are applied.
    """
    signals = _load_signals(spark, tables_dir)
    return signals.selectExpr(
        *BAR_KEY, "close_price", "model_vote", "momentum_vote", "vote_sum"
    )


@job
def trial_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the clusters closed in each trial's backtest.

    These are the trades used to compute the ``threshold_search`` scores.
    """
    return _load_trial_run(spark, tables_dir, _load_signals(spark, tables_dir)).closes()


@job
def threshold_search(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each trial per symbol by its PnL-to-drawdown ratio, and write ``scores`` and ``best``.

    Dividing by the maximum drawdown favours settings with steady returns. Orders left open are ignored.
    """
    run = _load_trial_run(spark, tables_dir, _load_signals(spark, tables_dir))
    return _save_scores(
        Output(spark, output_dir),
        flag_best_trials(run.scores(), "trial_id"),
        run.trials,
    )


@job
def model_threshold_search(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the threshold search on the production model's predictions, and also write those to ``votes``."""
    output = Output(spark, output_dir)
    history = read_table(spark, tables_dir, "market_history")
    votes = output.save(
        "votes",
        predict_history_votes(
            history, direction_model(spark, tables_dir, output, model_dir)
        ),
    )
    run = _load_trial_run(spark, tables_dir, _build_signals(history, votes))
    bar_counts = aggregate_by(
        run.days, ["symbol"], signal_bars="count_if(NOT ends_day)"
    )
    scores = flag_best_trials(run.scores(), "trial_id").join(bar_counts, "symbol")
    columns = (
        "symbol",
        "trial_id",
        "signal_bars",
        "closes",
        "total_pnl",
        "max_drawdown",
        "efficiency",
        "is_best",
    )
    return _save_scores(output, scores.selectExpr(*columns), run.trials)


@job
def adaptive_threshold_search(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    waves: tuple[int, ...] = (100, 60, 40),
    seed: int = 42,
) -> DataFrame:
    """Tune each symbol's thresholds with an evolutionary search, and write ``scores`` and ``best``.

    ``waves`` gives the number of trials per round. The first round samples the search space uniformly.
    Each later round mutates the symbol's ten best trials so far, within a shrinking radius.
    """
    days = materialize(build_trial_days(_load_signals(spark, tables_dir)))
    scored_rounds = []
    for round_index, num_trials in enumerate(waves):
        trial_ids = range(
            sum(waves[:round_index]) + 1, sum(waves[: round_index + 1]) + 1
        )
        if scored_rounds:
            trials = mutate_best_trials(
                union_by_name(*scored_rounds),
                trial_ids,
                _INITIAL_SEARCH_RADIUS / 2 ** (round_index - 1),
                seed,
            )
        else:
            trials = sample_uniform_trials(
                days.select("symbol").distinct(), trial_ids, seed
            )
        trials = materialize(select_columns(trials, "*", round_no=str(round_index + 1)))
        scores = (
            TrialRun(days, trials, num_trials)
            .scores()
            .selectExpr("symbol", "trial_id", "efficiency")
        )
        scored_rounds.append(materialize(trials.join(scores, ["symbol", "trial_id"])))

    output = Output(spark, output_dir)
    all_trials = union_by_name(*scored_rounds).selectExpr(
        "symbol", "trial_id AS trial_no", "round_no", *TRIAL_PARAMS, "efficiency"
    )
    saved_scores = output.save("scores", flag_best_trials(all_trials, "trial_no"))
    output.save("best", saved_scores.filter("is_best"))
    return saved_scores


@job
def label_search(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Find the window length, horizon and label threshold with the best validation accuracy.

    Each trial trains a model on 135,000 random samples and validates it on another 15,000. All trials
    share one pass over the history. Writes ``scores`` and reports the best settings.
    """
    output = Output(spark, output_dir)
    trials = read_table(spark, tables_dir, "label_trials")
    settings = {
        trial.trial_id: trial
        for trial in collect_settings(trials, MAX_LABEL_TRIALS, "label trials")
    }
    specs = {
        trial_id: _build_sample_spec(trial) for trial_id, trial in settings.items()
    }
    blocks = materialize(
        build_labelled_blocks(
            read_table(spark, tables_dir, "market_history"), list(specs.values())
        )
    )
    label_counts = materialize(count_labels_per_block(blocks, list(specs)))
    accuracy = _compute_validation_accuracy(
        materialize(draw_trial_samples(blocks, label_counts, specs, seed))
    )

    scores = aggregate_by(
        union_by_name(trials.select("trial_id"), label_counts, accuracy),
        ["trial_id"],
        samples="coalesce(sum(members), 0)",
        **{name: f"coalesce(sum({name}), 0)" for name in LABEL_COUNTS},
        val_accuracy="max(val_accuracy)",
        majority_accuracy="max(majority_accuracy)",
    )
    scores = materialize(scores)
    best_trial_expr = "min_by(trial_id, struct(-val_accuracy, trial_id)) FILTER (WHERE val_accuracy IS NOT NULL)"
    best_id, best_accuracy = scores.selectExpr(
        best_trial_expr, "max(val_accuracy)"
    ).first()
    output.report(
        best=None if best_id is None else settings[best_id].asDict(),
        val_accuracy=best_accuracy,
    )
    return output.save(
        "scores",
        select_columns(
            scores, "*", is_best="false" if best_id is None else f"trial_id = {best_id}"
        ),
    )


def _build_signals(history: DataFrame, model_votes: DataFrame) -> DataFrame:
    bars = as_of(
        get_history_bars(history, "adx_val", "rsi_val"),
        model_votes.selectExpr(*BAR_KEY, "voto"),
        HISTORY_SERIES.keys,
        "bar_ts",
        strict=True,
        position=total("int(is_probe)", before=True),
        previous_ts=last_non_null("IF(is_probe, bar_ts, NULL)", before=True),
        previous_close=last_non_null("close_price", before=True),
        standing_vote=last_non_null("voto"),
    )
    return select_columns(
        bars.filter(f"position >= {WARM_UP_BARS}"),
        "*",
        model_vote="coalesce(standing_vote, 0)",
        momentum_vote=momentum_vote("close_price", "previous_close")["voto"],
        vote_sum="model_vote + momentum_vote",
    )


def _load_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    votes = read_table(spark, tables_dir, "expert_votes").filter(
        f"experto_id = {text(CHAMPION_MODEL)}"
    )
    return _build_signals(
        read_table(spark, tables_dir, "market_history"), get_latest_votes(votes)
    )


def _load_trial_run(
    spark: SparkSession, tables_dir: str, signals: DataFrame
) -> TrialRun:
    trials = read_table(spark, tables_dir, "threshold_trials")
    return TrialRun(materialize(build_trial_days(signals)), trials, trials.count())


def _save_scores(output: Output, scores: DataFrame, trials: DataFrame) -> DataFrame:
    saved_scores = output.save("scores", scores)
    output.save("best", saved_scores.filter("is_best").join(trials, "trial_id"))
    return saved_scores


def _build_sample_spec(trial: Row) -> SampleSpec:
    window = replace(ZSCORE_SAMPLES.window, length=trial.ventana)
    return SampleSpec(
        window, LabelSpec.volatility_scaled(trial.horizonte, trial.mult_atr)
    )


def _compute_validation_accuracy(samples: DataFrame) -> DataFrame:
    group_keys = ["trial_id"]
    moments = discriminant.compute_moments(
        samples, group_keys, ZSCORE_SAMPLES.window.pooled_width, weight="training_draws"
    )
    return aggregate_by(
        discriminant.with_predictions(
            samples.filter("validation_draws > 0"),
            discriminant.fit(moments, group_keys),
            group_keys,
        ),
        group_keys,
        val_accuracy="sum(IF(label = predicted, validation_draws, 0)) / sum(validation_draws)",
        majority_accuracy="sum(IF(label = majority, validation_draws, 0)) / sum(validation_draws)",
    )
