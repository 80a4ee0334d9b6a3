"""Reconstruct the trading robot's broker positions from gateway replies and track their exposure over time."""

from pyspark.sql import DataFrame

from barloom.functions.clock import to_utc_date
from barloom.operators.relational import select_columns, union_by_name, aggregate_by
from barloom.operators.series import SeriesSpec, running_max, previous_value, total
from barloom.session import materialize
from barloom.sources.gateway import IS_CLOSING, IS_DONE, IS_OPENING

# Each field group comes from the first reply matching a condition. Entries are (id column, condition, columns).
_POSITION_FIELD_GROUPS = (
    ("first_id", "true", {"symbol": "symbol"}),
    (
        "opening_id",
        IS_OPENING,
        {
            "side": "order_kind",
            "lots": "lots",
            "opened_at": "sent_at",
            "entry_price": "price",
        },
    ),
    (
        "closing_id",
        IS_CLOSING,
        {"closed_at": "sent_at", "exit_price": "price", "profit": "profit"},
    ),
)
POSITION_STATUS = "CASE WHEN closing_id IS NULL THEN 'open' WHEN opening_id IS NULL THEN 'orphan' ELSE 'closed' END"
_MARK_SERIES = SeriesSpec(("symbol",), "mark_ts", "day")


def _to_decimal(amount: str) -> str:
    """Cast to decimal so that adding and later subtracting an amount cancels exactly."""
    return f"CAST({amount} AS DECIMAL(27, 14))"


# Each open position's contribution to its symbol's holdings, followed by their mark-to-market valuation.
_HOLDING_AMOUNTS = {
    "open": "1",
    "bought": _to_decimal("IF(side = 'BUY', lots, 0D)"),
    "sold": _to_decimal("IF(side = 'SELL', lots, 0D)"),
    "cost": _to_decimal("IF(side = 'BUY', lots, -lots) * entry_price"),
}
_MARKET_VALUE = "IF(quote IS NULL, double(cost), bought * quote.bid - sold * quote.ask)"
EXPOSURE_METRICS = {
    "positions": "open",
    "unquoted": "IF(quote IS NULL, open, 0)",
    "net_lots": _to_decimal("bought - sold"),
    "net_value": _to_decimal(_MARKET_VALUE),
    "floating_pnl": _to_decimal(f"{_MARKET_VALUE} - cost"),
}


def build_partial_positions(replies: DataFrame, magic: int) -> DataFrame:
    """Convert each of the robot's fills to a partially populated position record."""
    fills = replies.filter(
        f"magic = {magic} AND {IS_DONE} AND ({IS_OPENING} OR {IS_CLOSING})"
    )
    id_exprs = {
        id_column: f"IF({condition}, reply_id, NULL)"
        for id_column, condition, _ in _POSITION_FIELD_GROUPS
    }
    return select_columns(
        fills,
        "ticket",
        **id_exprs,
        **{
            name: sql
            for *_, columns in _POSITION_FIELD_GROUPS
            for name, sql in columns.items()
        },
    )


def merge_positions(partial_positions: DataFrame) -> DataFrame:
    """Return one row per ticket, keeping the earliest version of each field group. The result can be merged again."""
    id_exprs = {
        id_column: f"min({id_column})" for id_column, *_ in _POSITION_FIELD_GROUPS
    }
    field_exprs = {
        name: f"min_by({name}, {id_column})"
        for id_column, _, columns in _POSITION_FIELD_GROUPS
        for name in columns
    }
    return aggregate_by(partial_positions, ["ticket"], **id_exprs, **field_exprs)


def compute_exposure_deltas(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute ``<name>_change`` for each of ``EXPOSURE_METRICS``, per symbol and event timestamp ``mark_ts``.

    A position is open from ``opened_ts`` (inclusive) to ``closed_ts`` (exclusive). ``quotes`` has one row per
    symbol and mark_ts, with the latest quote in ``offered``. Positions are never expanded to one row per minute.
    """
    endpoints_expr = "array(struct(opened_ts AS mark_ts, 1 AS sign), struct(closed_ts AS mark_ts, -1 AS sign))"
    position_events = positions.selectExpr("*", f"inline({endpoints_expr})").filter(
        "mark_ts IS NOT NULL"
    )
    position_events = select_columns(
        position_events,
        "symbol",
        "mark_ts",
        **{
            name: f"IF(sign > 0, {sql}, -{sql})"
            for name, sql in _HOLDING_AMOUNTS.items()
        },
    )
    sum_exprs = {f"{name}_change": f"sum({name})" for name in _HOLDING_AMOUNTS}
    events = aggregate_by(
        union_by_name(position_events, quotes),
        ["symbol", "mark_ts"],
        **sum_exprs,
        offered="max(offered)",
    )
    running_totals = {name: total(f"{name}_change") for name in _HOLDING_AMOUNTS}
    holdings = _MARK_SERIES.scan(
        select_columns(events, "*", day=to_utc_date("mark_ts")),
        **running_totals,
        quote=running_max("offered"),
    )
    exposure = materialize(
        select_columns(
            holdings, *_MARK_SERIES.slice_keys, "mark_ts", **EXPOSURE_METRICS
        )
    )
    lagged_df = _MARK_SERIES.scan(
        exposure,
        **{f"{name}_before": previous_value(name) for name in EXPOSURE_METRICS},
    )
    delta_exprs = {
        f"{name}_change": f"{name} - coalesce({name}_before, 0)"
        for name in EXPOSURE_METRICS
    }
    return select_columns(lagged_df, "symbol", "mark_ts", **delta_exprs)
