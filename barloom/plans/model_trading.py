"""Trading jobs that use saved models: the direction model as an expert and the noise model as a veto."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import to_utc_date
from barloom.functions.literals import number
from barloom.functions.signals import (
    consensus_exprs,
    decision_direction,
    direction_to_side,
)
from barloom.models.classifier import MODEL_SUBDIR
from barloom.models.compression import Compressor
from barloom.operators.account import extract_closes
from barloom.operators.bars import (
    BAR_KEY,
    HAS_PRICE,
    MINUTE_POLL_SERIES,
    get_minute_polls,
)
from barloom.operators.consensus import (
    CONSENSUS_INPUTS,
    decisions,
    with_consensus,
    with_weights,
)
from barloom.operators.frames import compute_published_indicators
from barloom.operators.relational import select_columns, union_by_name
from barloom.plans.learning import (
    MARKET_STATE_FEATURES,
    to_plug_in_votes,
    direction_model,
    predict_history_votes,
    reconstruction_error,
)
from barloom.plans.trading import RUN_COLUMNS, counted_consensus, publish_run
from barloom.rules import DEFAULT_RULES, VISUAL_ALPHA_MODEL, TradingRules
from barloom.session import materialize, run_concurrently
from barloom.sinks.output import Output
from barloom.sources.tables import read_table


@job
def model_trading_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest with the production model as an additional expert that is exempt from the noise veto.

    Loads the model from ``model_dir``, or trains one on the first run if no directory is given.
    Writes ``model_votes`` in the plug-in vote schema, plus all ``history_replay`` outputs. Returns
    each bar with its vote sums before and after the model vote, decision, close and account status.
    """
    output = Output(spark, output_dir)

    def compute_panel_consensus() -> tuple:
        panel, *other_results = counted_consensus(spark, tables_dir, rules)
        trading_columns = (*BAR_KEY, "day", "previous_ts", "close_price", "vote_sum")
        return materialize(panel.select(*trading_columns, *RUN_COLUMNS)), *other_results

    def write_model_votes() -> DataFrame:
        model = direction_model(spark, tables_dir, output, model_dir)
        votes = predict_history_votes(
            read_table(spark, tables_dir, "market_history"), model
        )
        return output.save("model_votes", to_plug_in_votes(votes, VISUAL_ALPHA_MODEL))

    # Training runs many short stages that leave cores idle, so compute the panel consensus concurrently.
    (panel, plug_in_votes, weights, counts), votes = run_concurrently(
        spark, [compute_panel_consensus, write_model_votes]
    )
    panel = with_weights(
        panel.withColumnRenamed("vote_sum", "panel_sum"),
        weights,
        model_weight=VISUAL_ALPHA_MODEL,
    )
    joined = panel.join(
        select_columns(
            votes, *BAR_KEY, model_vote="voto", model_confidence="confianza"
        ),
        list(BAR_KEY),
        "left",
    )
    sum_exprs = consensus_exprs("panel_sum + coalesce(model_vote, 0) * model_weight")
    extra_columns = ("panel_sum", "model_vote", "model_confidence")
    all_votes = union_by_name(plug_in_votes, votes.select(*plug_in_votes.columns))
    totals = publish_run(
        output,
        select_columns(joined, "*", **sum_exprs),
        all_votes,
        rules,
        *extra_columns,
    )

    class_counts = select_columns(
        votes,
        buy="count_if(voto > 0)",
        sell="count_if(voto < 0)",
        neutral="count_if(voto = 0)",
    )
    output.report(**counts, model_votes=class_counts.first().asDict())
    close_columns = ("razon", "final_pnl")
    bars = totals.filter("NOT ends_day").drop(*close_columns)
    return bars.join(
        extract_closes(totals).select(*BAR_KEY, *close_columns), list(BAR_KEY), "left"
    ).selectExpr(
        *(*BAR_KEY, "close_price", "regime_id", *extra_columns, *sum_exprs),
        *(
            f"{direction_to_side(decision_direction(rules))} AS side",
            *close_columns,
            "open_orders",
            "total_pnl",
        ),
    )


@job
def noise_model_veto(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Score live minute bars with the noise model and veto decisions on bars with high reconstruction error.

    Loads the model that ``reconstruction_error`` saved in ``model_dir``, or trains one on the history
    on the first run if no directory is given. Writes decisions to ``passed`` or ``vetoed``. Bars with
    a missing feature are not scored and never trigger a veto.
    """
    output = Output(spark, output_dir)
    if model_dir is None and not output.has(MODEL_SUBDIR):
        reconstruction_error(spark, tables_dir, output.folder.path)
    model = Compressor.load(Output(spark, model_dir) if model_dir else output)

    polls = MINUTE_POLL_SERIES.sliced_evenly(
        get_minute_polls(read_table(spark, tables_dir, "bars"))
    )
    bars = select_columns(
        compute_published_indicators(MINUTE_POLL_SERIES, polls).filter(HAS_PRICE),
        "*",
        regime_id="0",
        day=to_utc_date("bar_ts"),
    )
    columns = (*BAR_KEY, "day", "close_price", *CONSENSUS_INPUTS)
    scored = model.with_errors(
        bars.selectExpr(*dict.fromkeys([*columns, *MARKET_STATE_FEATURES]))
    )
    scored = materialize(scored.select(*columns, "energy", "error"))
    verdicts = select_columns(
        with_consensus(
            scored, None, read_table(spark, tables_dir, "expert_weights"), rules
        ),
        *(
            *BAR_KEY,
            "close_price",
            "regime_id",
            "vote_sum",
            "consenso",
            "energy",
            "error",
        ),
        side=direction_to_side(decision_direction(rules)),
        threshold=(
            "double(NULL)"
            if model.noise_threshold is None
            else number(model.noise_threshold)
        ),
        is_noise="(error >= threshold) IS TRUE",
        verdict="IF(side IS NULL, NULL, IF(is_noise, 'vetoed', 'passed'))",
    )
    verdicts = materialize(verdicts)
    trade_decisions = decisions(verdicts, rules, "error", "verdict")
    output.save_all(
        **{
            name: trade_decisions.filter(f"verdict = '{name}'").drop("verdict")
            for name in ("passed", "vetoed")
        }
    )
    count_exprs = {
        "scored": "count(error)",
        "unscored": "count_if(error IS NULL)",
        "vetoed": "count_if(verdict = 'vetoed')",
    }
    output.report(**select_columns(verdicts, **count_exprs).first().asDict())
    return verdicts.select(
        *BAR_KEY, "side", "energy", "error", "threshold", "is_noise", "verdict"
    )
