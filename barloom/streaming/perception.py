"""Signal detection and voting streams. Each appends its replies to ``messages`` as bus messages."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.literals import text
from barloom.functions.signals import (
    REGIME_EXPRS,
    guardian_vote,
    momentum_vote,
    noise_filter_exprs,
)
from barloom.operators.relational import with_columns, select_columns, top
from barloom.operators.series import last_non_null, previous_value
from barloom.operators.windows import ZSCORE_SAMPLES, extract_windows
from barloom.plans.learning import MODEL_VOTE, direction_model
from barloom.rules import CHAMPION_MODEL, GUARDIAN_EXPERT, MOMENTUM_EXPERT
from barloom.sources import bus
from barloom.sources.schemas import MARKET_FIELDS, REGIME_PROBABILITY_COLUMNS
from barloom.streaming.ordered import OrderedStream
from barloom.streaming.runner import CATCH_UP_TRIGGER, Pace, TableStream, TableWrites
from barloom.streaming.sessions import (
    MESSAGE_KEY,
    SESSIONS,
    last_per_topic,
    on,
    only_on,
    subscribe,
)

_VOTE_COLUMNS = ("market_time", "experto_id", "voto", "confianza")


@job
def regime_pulse_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish a pulse with the most probable regime for each market message."""
    stream = TableStream(spark, tables_dir, "bus_messages", output_dir, pace)
    market_messages = subscribe(
        stream.rows,
        {bus.MARKET: ("Timestamp", "Close_Price", *REGIME_PROBABILITY_COLUMNS)},
    )
    columns = ("market_time", "close_price", "regime_id", "confidence")
    return _publish_stateless_replies(
        stream, select_columns(market_messages, "*", **REGIME_EXPRS), bus.PULSE, columns
    )


@job
def guardian_vote_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish a guardian vote for each noise filter result: veto if the market is unstable, otherwise approve."""
    stream = TableStream(spark, tables_dir, "bus_messages", output_dir, pace)
    noise_results = subscribe(stream.rows, {bus.NOISE: ("Timestamp", "is_stable")})
    votes = select_columns(
        noise_results,
        "*",
        experto_id=text(GUARDIAN_EXPERT),
        **guardian_vote("is_stable"),
    )
    return _publish_stateless_replies(stream, votes, bus.VOTE, _VOTE_COLUMNS)


@job
def noise_gate_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Check each market message against the noise threshold of the latest regime published in its session."""
    stream = OrderedStream(spark, tables_dir, "bus_messages", output_dir, pace)
    messages_table = stream.appended("messages")
    columns = (
        "market_time",
        "regime_id",
        "noise_level",
        "is_stable",
        "action_potential",
    )

    def process_batch(batch: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        enriched = SESSIONS.scan(
            batch,
            announced=last_non_null(only_on(bus.CONSENSUS, "coalesce(regime_id, 0)")),
        )
        noise_results = with_columns(
            enriched.filter(f"is_new AND {on(bus.MARKET)}"),
            market_time="coalesce(market_time, 'N/A')",
            regime_id="coalesce(announced, 0)",
            **noise_filter_exprs("announced"),
        )
        return {
            messages_table: bus.build_replies(noise_results, bus.NOISE, columns)
        }, last_per_topic(batch)

    fields_by_topic = {
        bus.MARKET: ("Timestamp", "ATR_Rel"),
        bus.CONSENSUS: ("regime_id",),
    }
    stream.run_in_order(
        subscribe(stream.rows, fields_by_topic), SESSIONS, process_batch
    )
    return messages_table.read().selectExpr(*MESSAGE_KEY, *columns)


@job
def momentum_vote_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Vote on each market message using ADX, RSI and the price change since the session's previous market message."""
    stream = OrderedStream(spark, tables_dir, "bus_messages", output_dir, pace)
    messages_table = stream.appended("messages")
    price_expr = "coalesce(close_price, 0D)"

    def process_batch(batch: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        enriched = SESSIONS.scan(
            batch, previous_price=previous_value(price_expr)
        ).filter("is_new")
        votes = select_columns(
            enriched,
            "*",
            experto_id=text(MOMENTUM_EXPERT),
            **momentum_vote(price_expr, "previous_price"),
        )
        return {
            messages_table: bus.build_replies(votes, bus.VOTE, _VOTE_COLUMNS)
        }, last_per_topic(batch)

    fields_by_topic = {bus.MARKET: ("Timestamp", "Close_Price", "ADX_Val", "RSI_Val")}
    stream.run_in_order(
        subscribe(stream.rows, fields_by_topic), SESSIONS, process_batch
    )
    return messages_table.read().selectExpr(*MESSAGE_KEY, *_VOTE_COLUMNS)


@job
def model_vote_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each session's last 45 market messages with the production model and publish the votes.

    The model is loaded from ``model_dir`` if given; otherwise one is trained on the first run.
    """
    stream = OrderedStream(spark, tables_dir, "bus_messages", output_dir, pace)
    model = direction_model(spark, tables_dir, stream.output, model_dir)
    window = ZSCORE_SAMPLES.window
    messages_table = stream.appended("messages")

    def process_batch(batch: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        blocks = SESSIONS.blocks(batch, before=window.length - 1)
        scoring_filter = f"is_own AND is_new AND position >= {window.length - 1}"
        windows = extract_windows(
            blocks,
            SESSIONS.block_keys,
            window,
            scoring_filter,
            (*bus.ENVELOPE_COLUMNS, "market_time"),
            pooled=True,
        )
        meta_expr = "concat('class ', predicted, ', probability ', round(array_max(probabilities), 4))"
        votes = select_columns(
            model.score(windows),
            "*",
            experto_id=text(CHAMPION_MODEL),
            meta=meta_expr,
            **MODEL_VOTE,
        )
        next_state = top(batch, SESSIONS.keys, "msg_id DESC", window.length - 1).drop(
            "place"
        )
        return {
            messages_table: bus.build_replies(
                votes, bus.VOTE, (*_VOTE_COLUMNS, "meta", "predicted")
            )
        }, next_state

    feature_fields = [
        field for field in MARKET_FIELDS if bus.column_name(field) in window.features
    ]
    stream.run_in_order(
        subscribe(stream.rows, {bus.MARKET: ("Timestamp", *feature_fields)}),
        SESSIONS,
        process_batch,
    )
    return messages_table.read().selectExpr(
        *MESSAGE_KEY, "market_time", "predicted", "voto", "confianza"
    )


def _publish_stateless_replies(
    stream: TableStream, replies: DataFrame, topic: str, columns: tuple[str, ...]
) -> DataFrame:
    """Publish replies that depend only on their input message, deduplicated by ``msg_id``."""
    messages_table = stream.appended("messages")

    def process_batch(batch: DataFrame, _: int) -> TableWrites:
        return {messages_table: bus.build_replies(batch, topic, columns)}

    stream.run_once_each(
        replies.selectExpr(*bus.ENVELOPE_COLUMNS, *columns), "msg_id", process_batch
    )
    return messages_table.read().selectExpr(*MESSAGE_KEY, *columns)
