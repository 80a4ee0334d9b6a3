"""The two risk management streams, which group a session's orders into clusters and close them.

Both are state machines, and the number of messages per session or day is unbounded. However,
some messages leave no open orders regardless of prior state. The first such reset in each slice
starts a segment (the ``stretch`` column) that can be folded independently. A session may have
no resets at all, so long segments are folded in chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.amounts import to_decimal, round_to_cents
from barloom.functions.literals import number, text
from barloom.functions.signals import side_to_direction
from barloom.operators.account import (
    CLOSE_COLUMNS,
    CLOSE_SCHEMA,
    IS_CLOSE,
    NO_SAVED_STATE,
    PNL_AFTER_STATUS,
    build_checkpoint_state,
    with_day_end_rows,
    with_pnl_totals,
)
from barloom.operators.groups import FOLD_STATE, fold_rows
from barloom.operators.pieces import CHUNK_ID, fold_in_chunks
from barloom.operators.relational import with_columns, select_columns, aggregate_by
from barloom.operators.series import (
    RunningAggregate,
    SeriesSpec,
    running_max,
    last_non_null,
    running_min,
    total,
    window,
)
from barloom.rules import CHAMPION_MODEL, DEFAULT_RULES, TradingRules
from barloom.session import materialize
from barloom.sources import bus
from barloom.streaming.clusters import (
    LOW_CONFIDENCE_THRESHOLD,
    PROTECT_PROFIT_THRESHOLD,
    ConfidenceExit,
    ManagedCluster,
)
from barloom.streaming.ordered import OrderedStream
from barloom.streaming.runner import CATCH_UP_TRIGGER, Pace, TableWrites
from barloom.streaming.sessions import MESSAGE_KEY, SESSIONS, on, only_on, subscribe

_PRICE = "coalesce(close_price, price_at_entry, 0D)"
# Aggregates that reduce multiple decisions to the arguments of Cluster.add_several.
_NEW_ORDERS = {
    "new_orders": "count_if(direction != 0)",
    "first_direction": "coalesce(min_by(direction, msg_id) FILTER (WHERE direction != 0), 0)",
    "first_price": "coalesce(min_by(price, msg_id) FILTER (WHERE direction != 0), 0D)",
    "net_units": "sum(direction)",
    "outlay": "sum(direction * price)",
}


@job
def risk_manager_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the trading rules per session, writing a message to ``results`` per close and to ``status`` per quote.

    A new day starts when a market message's date sorts after the previous one's.
    """
    stream = OrderedStream(spark, tables_dir, "bus_messages", output_dir, pace)
    results_table = stream.appended("results")
    status_table = stream.appended("status")
    close_columns = ("market_time", "opened_msg_id", *CLOSE_COLUMNS)
    status_columns = (
        "market_time",
        "open_orders",
        "floating_pnl",
        "daily_pnl",
        "total_pnl",
    )

    def process_batch(rows: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        ledger = materialize(
            _apply_daily_loss_limit(
                materialize(_build_ledger_without_loss_limit(rows, rules)), rules
            )
        )
        closes = with_columns(
            ledger.filter(IS_CLOSE), opened_msg_id="opened_at", **CLOSE_COLUMNS
        )
        totals = with_pnl_totals(
            SeriesSpec(SESSIONS.keys, "turn", SESSIONS.slice), ledger
        )
        writes = {
            results_table: bus.build_replies(closes, bus.RESULT, close_columns),
            status_table: bus.build_replies(
                totals.filter(f"{on(bus.MARKET)} AND NOT ends_day"),
                bus.STATUS,
                status_columns,
            ),
        }
        day_state = {
            "msg_id": "msg_id",
            "market_date": "coalesce(market_date, date_before)",
            "day_earlier": "day_pnl",
        }
        return writes, build_checkpoint_state(
            ledger, SESSIONS.keys, "turn", "final_pnl", **day_state
        )

    fields_by_topic = {
        bus.MARKET: ("Timestamp", "Close_Price"),
        bus.CONSENSUS: ("Timestamp", "Close_Price", "regime_id", "consenso_actual"),
        bus.DECISION: ("action", "price_at_entry"),
    }
    market_date = only_on(
        bus.MARKET, "substring_index(nullif(market_time, ''), ' ', 1)"
    )
    empty_state = {"day_earlier": "double(NULL)", **NO_SAVED_STATE}
    messages = select_columns(
        subscribe(stream.rows, fields_by_topic),
        "*",
        market_date=market_date,
        **empty_state,
    )
    stream.run_in_order(messages, SESSIONS, process_batch)
    return results_table.read().selectExpr(*MESSAGE_KEY, *close_columns)


@job
def confidence_exit_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    model: str = CHAMPION_MODEL,
) -> DataFrame:
    """Close a session's cluster when the model loses confidence or reverses direction, and write to ``status``.

    Returns one row per quote received while orders are open. No order limit or end-of-day close applies.
    """
    stream = OrderedStream(spark, tables_dir, "bus_messages", output_dir, pace)
    status_table = stream.appended("status")
    status_columns = ("floating_pnl", "razon", "open_orders", "realized_pnl")
    closed_pnl = f"IF({IS_CLOSE}, floating_pnl, NULL)"

    def process_batch(rows: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        ledger = materialize(_build_confidence_ledger(_quotes_with_orders(rows)))
        totals = SESSIONS.scan(
            ledger,
            realized=total(to_decimal(f"coalesce(realized_earlier, {closed_pnl})")),
        )
        status_rows = select_columns(
            totals.filter("floating_pnl IS NOT NULL"),
            "*",
            realized_pnl="double(realized)",
        )
        rounded_pnl = {
            "floating_pnl": round_to_cents("floating_pnl"),
            "daily_pnl": round_to_cents("realized"),
        }
        vote_state = {
            "msg_id": "tail.msg_id",
            "voto": "tail.vote",
            "confianza": "tail.confidence",
        }
        writes = {
            status_table: bus.build_replies(
                status_rows, bus.STATUS, ("market_time", *status_columns), **rounded_pnl
            )
        }
        return writes, build_checkpoint_state(
            ledger, SESSIONS.keys, "msg_id", closed_pnl, **vote_state
        )

    fields_by_topic = {
        bus.MARKET: ("Timestamp", "Close_Price"),
        bus.VOTE: ("experto_id", "voto", "confianza"),
        bus.DECISION: ("action", "price_at_entry"),
    }
    messages = with_columns(
        subscribe(stream.rows, fields_by_topic).filter(
            f"NOT {on(bus.VOTE)} OR experto_id = {text(model)}"
        ),
        voto=only_on(bus.VOTE, "coalesce(voto, 0)"),
        confianza=only_on(bus.VOTE, "coalesce(confianza, 0D)"),
        **NO_SAVED_STATE,
    )
    stream.run_in_order(messages.drop("experto_id"), SESSIONS, process_batch)
    return status_table.read().selectExpr(*MESSAGE_KEY, *status_columns)


def _last_reset_slice(reset_predicate: str) -> RunningAggregate:
    """Build a running aggregate for the slice of the latest preceding message matching ``reset_predicate``."""
    return running_max(f"IF({reset_predicate}, slice, NULL)", before=True)


def _quotes_with_orders(rows: DataFrame) -> DataFrame:
    """Enrich each quote with the model's latest vote and an aggregate of the decisions that follow it in its slice.

    This saves the state machine from processing votes and decisions individually. A group with no leading
    quote uses its first message instead. ``tail`` holds the vote and confidence as of the group's last message.
    """
    enriched = select_columns(
        SESSIONS.scan(
            rows,
            last_vote=last_non_null("voto"),
            last_confidence=last_non_null("confianza"),
            last_quote=running_max(only_on(bus.MARKET, "msg_id")),
        ),
        "*",
        vote="coalesce(last_vote, 0)",
        confidence="coalesce(last_confidence, 0D)",
        price=_PRICE,
        direction=side_to_direction("action"),
    )
    is_reset = f"{on(bus.MARKET)} AND confidence < {number(LOW_CONFIDENCE_THRESHOLD)}"
    head_columns = [name for name in bus.ENVELOPE_COLUMNS if name not in SESSIONS.keys]
    head_columns += ["market_time", "price", "vote", "confidence", *NO_SAVED_STATE]
    return aggregate_by(
        SESSIONS.scan(enriched, stretch=_last_reset_slice(is_reset)).fillna(
            -1, "stretch"
        ),
        [*SESSIONS.slice_keys, "stretch", "is_new", "last_quote"],
        head=f"min_by(struct({', '.join(head_columns)}), msg_id)",
        tail="max(struct(msg_id, vote, confidence))",
        **_NEW_ORDERS,
    ).selectExpr(*SESSIONS.slice_keys, "stretch", "head.*", "tail", *_NEW_ORDERS)


def _build_confidence_ledger(quotes: DataFrame) -> DataFrame:
    keys = ("session_id", "stretch")
    is_quote = on(bus.MARKET)
    over_preceding = f"OVER ({window([*keys, 'piece'], 'msg_id')} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    chunk_pnl = f"coalesce(price * sum(net_units) {over_preceding} - sum(outlay) {over_preceding}, 0D)"
    quotes = materialize(
        select_columns(
            select_columns(quotes, "*", piece=CHUNK_ID), "*", own_pnl=chunk_pnl
        )
    )

    def max_exit_pnl(direction: int) -> str:
        would_close = f"sign(vote) != {direction} OR confidence < {number(PROTECT_PROFIT_THRESHOLD)}"
        return f"max(own_pnl) FILTER (WHERE {is_quote} AND ({would_close}))"

    def fold(rows: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
        inputs = (is_quote, "price", "vote", "confidence", *_NEW_ORDERS)
        output_schema = "floating_pnl double, razon string, open_orders int"
        return fold_rows(
            rows,
            chunk_keys,
            "msg_id",
            ConfidenceExit,
            inputs,
            output_schema,
            vectorized=True,
        )

    chunk_aggregates = {
        "gives_up": f"any({is_quote} AND confidence < {number(LOW_CONFIDENCE_THRESHOLD)})",
        **_min_max_aggregates(price=only_on(bus.MARKET, "price")),
        "best_long": max_exit_pnl(1),
        "best_short": max_exit_pnl(-1),
        "new_orders": "sum(new_orders)",
        "first_direction": "coalesce(min_by(first_direction, msg_id) FILTER (WHERE new_orders > 0), 0)",
        "first_price": "coalesce(min_by(first_price, msg_id) FILTER (WHERE new_orders > 0), 0D)",
        "net_units": "sum(net_units)",
        "outlay": "sum(outlay)",
    }
    return fold_in_chunks(
        quotes, keys, "msg_id", fold, ConfidenceExit, chunk_aggregates
    )


def _min_max_aggregates(**values: str) -> dict[str, str]:
    return {
        f"{agg}_{name}": f"{agg}({expr})"
        for name, expr in values.items()
        for agg in ("min", "max")
    }


def _build_ledger_without_loss_limit(rows: DataFrame, rules: TradingRules) -> DataFrame:
    """Build the ledger without the daily loss limit, the only rule that carries state across segments."""
    consensus = only_on(bus.CONSENSUS, "coalesce(consenso_actual, 0D)")
    with_dates = SESSIONS.scan(
        rows,
        date_before=last_non_null("market_date", before=True),
        doubted_at=running_max(
            f"IF(abs({consensus}) < {number(rules.conviction_floor)}, msg_id, NULL)"
        ),
        ordered_at=running_max(f"IF({on(bus.DECISION)} OR NOT is_new, msg_id, NULL)"),
    )
    with_dates = select_columns(
        with_dates, "*", starts_day="int((market_date > date_before) IS TRUE)"
    )
    no_open_orders = "ordered_at IS NULL OR ordered_at < doubted_at"
    segmented = SESSIONS.scan(
        with_dates, day=total("starts_day"), stretch=_last_reset_slice(no_open_orders)
    ).fillna(-1, "stretch")
    segmented = with_day_end_rows(
        select_columns(segmented.drop("doubted_at", "ordered_at"), "*", piece=CHUNK_ID),
        "day",
        "day - starts_day",
    )
    direction = f"IF(price_at_entry IS NULL, 0, {side_to_direction('action')})"

    def fold(messages: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
        inputs = ("msg_id", _PRICE, "ends_day", on(bus.MARKET), consensus, direction)
        output_schema = (
            f"open_orders int, floating_pnl double, razon string, {CLOSE_SCHEMA}"
        )
        return fold_rows(
            messages,
            chunk_keys,
            "msg_id",
            ManagedCluster,
            inputs,
            output_schema,
            (rules,),
            vectorized=True,
        )

    chunk_aggregates = {
        "ends_day": "any(ends_day)",
        "orders": f"count_if({direction} != 0)",
        **_min_max_aggregates(price=only_on(bus.MARKET, _PRICE), consensus=consensus),
    }
    keys = ("session_id", "day", "stretch")
    return fold_in_chunks(
        materialize(segmented),
        keys,
        "msg_id",
        fold,
        ManagedCluster,
        chunk_aggregates,
        settings=(rules,),
    )


def _apply_daily_loss_limit(ledger: DataFrame, rules: TradingRules) -> DataFrame:
    """Apply the loss limit to a built ledger: a close that reaches it halts trading for the rest of the day."""
    daily_series = SeriesSpec(("session_id", "day"), SESSIONS.order, SESSIONS.slice)
    running_totals = daily_series.scan(
        ledger,
        day_sum=total(
            to_decimal("coalesce(day_earlier, IF(ends_day, NULL, final_pnl))")
        ),
    )
    breach = f"IF(day_sum <= {number(rules.daily_loss_limit)}, struct(msg_id, day_sum), NULL)"
    halted_values = {
        "open_orders": "0",
        "floating_pnl": "0D",
        "razon": "NULL",
        "final_pnl": "NULL",
        FOLD_STATE: "NULL",
    }
    return with_columns(
        daily_series.scan(running_totals, halt=running_min(breach, before=True)),
        **{
            name: f"IF(halt IS NULL, {name}, {value})"
            for name, value in halted_values.items()
        },
        daily_pnl=f"double(coalesce(halt.day_sum, day_sum - {to_decimal(PNL_AFTER_STATUS)}))",
        day_pnl="double(coalesce(halt.day_sum, day_sum))",
        turn="struct(msg_id, day)",
    )
