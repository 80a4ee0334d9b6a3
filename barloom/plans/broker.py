"""Build reports from the order gateway's log and price trading decisions against quotes."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import MICROS_PER_SECOND, to_utc_date
from barloom.functions.literals import text
from barloom.operators.excursions import with_excursions
from barloom.operators.positions import (
    POSITION_STATUS,
    EXPOSURE_METRICS,
    merge_positions,
    build_partial_positions,
    compute_exposure_deltas,
)
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.series import as_of, running_max, total
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources import bus
from barloom.sources.gateway import (
    IS_CLOSING,
    IS_DONE,
    IS_OPENING,
    IS_VALID_TICK,
    BOT_MAGIC_NUMBER,
)
from barloom.sources.tables import read_table

# Gateway reason codes for close-all requests: nothing to close, close failed, and no reason given.
NO_POSITIONS = "SIN_POSICIONES"
CLOSING_FAILED = "FALLO_MT5"
DEFAULT_REASON = "Brain Trigger"

_QUOTE_STRUCT = "struct(tick_ts, tick_id, bid, ask)"
_QUOTE_SLICE_SECONDS = 300
_MINUTE_MICROS = 60 * MICROS_PER_SECOND


@job
def execution_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    magic: int = BOT_MAGIC_NUMBER,
) -> DataFrame:
    """Write ``reports`` (one result message per filled order) and ``unfilled`` (refused and unanswered orders)."""
    open_replies = read_table(spark, tables_dir, "broker_replies").filter(
        f"magic = {magic} AND {IS_OPENING}"
    )
    reply_struct = (
        "struct(symbol, ticket, order_kind AS side, price, lots, sent_at, retcode)"
    )
    requests = aggregate_by(
        open_replies,
        ["request_id"],
        fill=f"min_by({reply_struct}, reply_id) FILTER (WHERE {IS_DONE})",
        last_try=f"max_by({reply_struct}, reply_id)",
        status="IF(count(retcode) > 0, 'refused', 'unanswered')",
    )
    filled = requests.filter("fill IS NOT NULL").selectExpr(
        "request_id", "fill.*", "'executed' AS status"
    )
    columns = (
        "request_id",
        "symbol",
        "ticket",
        "side",
        "price",
        "lots",
        "status",
        "sent_at",
    )
    message = bus.payload(
        ticket="ticket", action="side", price="price", volume="lots", status="status"
    )
    saved_tables = Output(spark, output_dir).save_all(
        reports=select_columns(
            filled, *columns, topic=text(bus.RESULT), payload=message
        ),
        unfilled=requests.filter("fill IS NULL").selectExpr(
            "request_id", "last_try.*", "status"
        ),
    )
    return saved_tables["reports"].selectExpr(*columns)


@job
def liquidation_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    magic: int = BOT_MAGIC_NUMBER,
) -> DataFrame:
    """Write ``reports``: one result message per close-all request, aggregated over its positions and retries.

    Each position is counted once, using the profit from the first reply that closed it.
    """
    close_replies = read_table(spark, tables_dir, "broker_replies").filter(
        f"magic = {magic} AND {IS_CLOSING}"
    )
    tickets = aggregate_by(
        close_replies,
        ["request_id", "ticket"],
        earliest="min(struct(reply_id, symbol, reason))",
        profit=f"min_by(coalesce(profit, 0D), reply_id) FILTER (WHERE {IS_DONE})",
    )
    requests = aggregate_by(
        tickets,
        ["request_id"],
        earliest="min(earliest)",
        positions="count(ticket)",
        closed_positions="count(profit)",
        profit="double(bround(sum(CAST(profit AS DECIMAL(28, 12))), 2))",
    )
    is_failed = "positions > 0 AND closed_positions = 0"
    reports = select_columns(
        requests,
        "request_id",
        "earliest.symbol",
        "positions",
        "closed_positions",
        status=f"IF({is_failed}, 'error_cierre', 'closed')",
        final_pnl="IF(positions = 0, 0D, profit)",
        razon=f"""CASE WHEN positions = 0 THEN {text(NO_POSITIONS)}
                       WHEN {is_failed} THEN {text(CLOSING_FAILED)}
                       ELSE coalesce(earliest.reason, {text(DEFAULT_REASON)}) END""",
    )
    message = bus.payload(status="status", final_pnl="final_pnl", razon="razon")
    saved_reports = Output(spark, output_dir).save(
        "reports", select_columns(reports, "*", topic=text(bus.RESULT), payload=message)
    )
    return saved_reports.selectExpr(*reports.columns)


@job
def order_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price each recorded order with an as-of join to the latest received quote: ask for buys, bid for sells.

    Quotes are ranked by event time, so a late-arriving tick never replaces a more recent one.
    """
    messages = read_table(spark, tables_dir, "bus_messages").filter(
        bus.topic_predicate([bus.DECISION])
    )
    orders = bus.decode(messages, {bus.DECISION: ["action"]}).filter(
        "action IN ('BUY', 'SELL')"
    )
    orders = materialize(
        orders.selectExpr(
            "msg_id", "symbol", "received_at", "action AS side"
        ).distinct()
    )
    join_keys = ["symbol", "received_at"]
    second_expr = "timestamp_seconds(unix_seconds(received_at))"

    # For seconds with no orders, only the latest tick is needed.
    order_seconds = select_columns(
        orders, "symbol", second=second_expr, is_busy="true"
    ).distinct()
    ticks = select_columns(
        read_table(spark, tables_dir, "ticks").filter(IS_VALID_TICK),
        "*",
        second=second_expr,
    )
    quotes = select_columns(
        ticks.join(order_seconds, ["symbol", "second"], "left"),
        "symbol",
        received_at="IF(is_busy, received_at, second)",
        offered=_QUOTE_STRUCT,
    )
    latest_quotes = as_of(
        orders.select(*join_keys).distinct(),
        aggregate_by(quotes, join_keys, offered="max(offered)"),
        ("symbol",),
        "received_at",
        slice_seconds=_QUOTE_SLICE_SECONDS,
        quote=running_max("offered"),
    )
    return select_columns(
        orders.join(latest_quotes, join_keys),
        "msg_id",
        "symbol",
        "side",
        "quote.tick_id",
        "quote.tick_ts",
        order_price="IF(side = 'BUY', quote.ask, quote.bid)",
    )


@job
def currency_exposure(
    spark: SparkSession, tables_dir: str, magic: int = BOT_MAGIC_NUMBER
) -> DataFrame:
    """Mark the bot's open positions to market at the end of every minute with ticks, netted per currency.

    Buys are valued at the bid and sells at the ask of the latest quote received by then, falling back
    to the entry price. The currency is the symbol's last three characters. Only deltas are
    aggregated, so the cost does not grow with how long positions stay open.
    """
    ledger = merge_positions(
        build_partial_positions(read_table(spark, tables_dir, "broker_replies"), magic)
    )
    boundary_exprs = {
        f"{event}_ts": _ceil_to_minute(f"unix_micros({event}_at)")
        for event in ("opened", "closed")
    }
    positions = select_columns(
        ledger.dropna(subset=["lots", "entry_price"]), "*", **boundary_exprs
    )
    ticks = select_columns(
        read_table(spark, tables_dir, "ticks"),
        "*",
        mark_ts=_ceil_to_minute("unix_micros(received_at)"),
        minute_end=_ceil_to_minute("unix_micros(received_at) + 1"),
    )
    latest_valid_quote = f"max({_QUOTE_STRUCT}) FILTER (WHERE {IS_VALID_TICK})"
    quotes = materialize(
        aggregate_by(
            ticks, ["symbol", "mark_ts", "minute_end"], offered=latest_valid_quote
        )
    )

    deltas = compute_exposure_deltas(
        positions.filter("(closed_ts > opened_ts) IS NOT FALSE"),
        quotes.drop("minute_end"),
    )
    sum_exprs = {f"{name}_change": f"sum({name}_change)" for name in EXPOSURE_METRICS}
    deltas = select_columns(deltas, "*", currency="right(symbol, 3)")
    deltas = materialize(aggregate_by(deltas, ["currency", "mark_ts"], **sum_exprs))
    mark_times = select_columns(
        quotes, mark_ts="minute_end", day=to_utc_date("minute_end")
    ).distinct()
    date_ranges = aggregate_by(
        deltas.filter("positions_change > 0"),
        ["currency"],
        first_day=f"min({to_utc_date('mark_ts')})",
    )
    date_ranges = date_ranges.withColumn(
        "last_day", mark_times.selectExpr("max(day)").scalar()
    ).filter("first_day <= last_day")
    time_spine = (
        select_columns(
            date_ranges, "currency", day="explode(sequence(first_day, last_day))"
        )
        .join(mark_times, "day")
        .drop("day")
    )
    exposure = as_of(
        time_spine,
        deltas,
        ("currency",),
        "mark_ts",
        **{name: total(f"{name}_change") for name in EXPOSURE_METRICS},
    )
    amount_exprs = {
        name: f"double({name})" for name in ("net_lots", "net_value", "floating_pnl")
    }
    return select_columns(
        exposure.filter("positions > 0"),
        "mark_ts",
        "currency",
        "positions",
        "unquoted",
        **amount_exprs,
    )


@job
def position_excursions(
    spark: SparkSession, tables_dir: str, magic: int = BOT_MAGIC_NUMBER
) -> DataFrame:
    """Compute each position's maximum favorable and adverse excursion and maximum drawdown, per unit.

    Buys are valued at the bid and sells at the ask of every valid quote, in event-time order.
    This shows whether stop and target levels match actual price movement.
    """
    ledger = merge_positions(
        build_partial_positions(read_table(spark, tables_dir, "broker_replies"), magic)
    )
    positions = materialize(
        select_columns(
            ledger.filter("entry_price IS NOT NULL"), "*", status=POSITION_STATUS
        )
    )
    quotes = (
        read_table(spark, tables_dir, "ticks")
        .filter(IS_VALID_TICK)
        .drop("received_at")
        .distinct()
    )
    return with_excursions(positions, quotes, "ticket", "symbol", "side", "status")


def _ceil_to_minute(micros: str) -> str:
    return f"timestamp_micros({micros} + pmod(-({micros}), {_MINUTE_MICROS}))"
