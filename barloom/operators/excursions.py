"""Compute each position's price excursions using a segment tree over quotes.

A range join would cost O(positions x quotes), and a position may stay open indefinitely. Instead,
each symbol's quotes are indexed and recursively grouped into nodes of ``fan_out`` children, with
each node storing its children's summaries. A position is then a range query over quote indices
that reads part of at most two nodes per level, regardless of how long it was open.
"""

from pyspark.sql import DataFrame

from barloom.functions.signals import side_to_direction
from barloom.operators.relational import select_columns, union_by_name, aggregate_by
from barloom.operators.series import SeriesSpec, total
from barloom.session import materialize

_EVENT_SERIES = SeriesSpec(("symbol",), "moment", "slice")
_NODE_KEY = ["symbol", "level", "node"]
_MAX_LONG = 2**63 - 1
# Event types, in tie-breaking order for equal timestamps.
_OPENING, _CLOSING, _QUOTE = range(3)
_IS_QUOTE = f"(moment.kind = {_QUOTE})"
# Signed mark-to-market value per unit for each side, before accounting for the entry price.
_MARK_PRICE_BY_SIDE = {"buy": "bid", "sell": "-ask"}
# Merge the summaries of two consecutive ranges. Ties keep the earlier extreme.
_MERGE_EXTREMES = """(a, b) -> struct(
    greatest(a.high, b.high) AS high, IF(b.high > a.high, b.high_ts, a.high_ts) AS high_ts,
    least(a.low, b.low) AS low, IF(b.low < a.low, b.low_ts, a.low_ts) AS low_ts,
    greatest(a.fall, b.fall, a.high - b.low) AS fall)"""


def with_excursions(
    positions: DataFrame, quotes: DataFrame, *keep_columns: str, fan_out: int = 64
) -> DataFrame:
    """Return each position's ``keep_columns`` with its quote count and price excursions.

    ``quotes`` must be deduplicated and valid. A position covers its symbol's quotes from opened_at
    (inclusive) to closed_at (exclusive), or with no end if still open. ``positions`` is read twice.
    """
    events = _build_indexed_events(positions, quotes)
    bound_exprs = {
        "first": "min_by(number, moment.kind)",
        "beyond": "max_by(number, moment.kind)",
    }
    position_events = select_columns(
        events.filter(f"NOT {_IS_QUOTE}"), "*", ticket="moment.id"
    )
    ranges = materialize(
        positions.join(
            aggregate_by(position_events, ["ticket"], **bound_exprs), "ticket"
        )
    )
    max_range_length = ranges.selectExpr("coalesce(max(beyond - first), 0)").first()[0]

    summary_template = "struct({0} AS high, tick_ts AS high_ts, {0} AS low, tick_ts AS low_ts, 0D AS fall)"
    leaf_exprs = {
        side: summary_template.format(mark_price)
        for side, mark_price in _MARK_PRICE_BY_SIDE.items()
    }
    children = select_columns(
        events.filter(_IS_QUOTE), "symbol", "number", **leaf_exprs
    )
    levels = []
    while not levels or fan_out ** len(levels) <= max_range_length:
        levels.append(materialize(_build_tree_nodes(children, len(levels), fan_out)))
        children = select_columns(
            levels[-1],
            "symbol",
            number="node",
            **{side: _merge_summaries(side) for side in _MARK_PRICE_BY_SIDE},
        )

    segments = _decompose_ranges(ranges, len(levels), fan_out).join(
        union_by_name(*levels), _NODE_KEY
    )
    segments = select_columns(
        segments,
        "ticket",
        "start",
        own="slice(IF(side = 'BUY', buy, sell), int(skipped) + 1, int(taken))",
    )
    segments = select_columns(
        segments, "ticket", part=f"struct(start, {_merge_summaries('own')} AS summary)"
    )
    position_summaries = aggregate_by(
        segments, ["ticket"], parts="sort_array(collect_list(part)).summary"
    )
    signed_entry_price = f"{side_to_direction('side')} * entry_price"
    return select_columns(
        ranges.join(
            select_columns(
                position_summaries, "ticket", whole=_merge_summaries("parts")
            ),
            "ticket",
            "left",
        ),
        *keep_columns,
        quotes="greatest(beyond - first, 0)",
        best_gain=f"whole.high - {signed_entry_price}",
        best_ts="whole.high_ts",
        worst_gain=f"whole.low - {signed_entry_price}",
        worst_ts="whole.low_ts",
        max_giveback="whole.fall",
    )


def _build_indexed_events(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union open, close and quote events, adding the count of the symbol's earlier quotes as ``number``."""

    def build_event_key(event_type: int, timestamp_column: str, id_column: str) -> str:
        return f"struct(coalesce(unix_micros({timestamp_column}), {_MAX_LONG}) AS at, {event_type} AS kind, {id_column} AS id)"

    open_close_expr = f"explode(array({build_event_key(_OPENING, 'opened_at', 'ticket')}, {build_event_key(_CLOSING, 'closed_at', 'ticket')}))"
    quote_events = select_columns(
        quotes,
        "symbol",
        "tick_ts",
        "bid",
        "ask",
        moment=build_event_key(_QUOTE, "tick_ts", "tick_id"),
    )
    events = _EVENT_SERIES.sliced_evenly(
        union_by_name(
            quote_events, select_columns(positions, "symbol", moment=open_close_expr)
        )
    )
    return materialize(
        _EVENT_SERIES.scan(events, number=total(f"int({_IS_QUOTE})", before=True))
    )


def _build_tree_nodes(children: DataFrame, level: int, fan_out: int) -> DataFrame:
    keyed_children = select_columns(
        children, "*", level=str(level), node=f"number DIV {fan_out}"
    )
    nodes = aggregate_by(
        keyed_children,
        _NODE_KEY,
        children=f"sort_array(collect_list(struct(number, {', '.join(_MARK_PRICE_BY_SIDE)})))",
    )
    return select_columns(
        nodes, *_NODE_KEY, **{side: f"children.{side}" for side in _MARK_PRICE_BY_SIDE}
    )


def _decompose_ranges(ranges: DataFrame, num_levels: int, fan_out: int) -> DataFrame:
    """For each range and partially covered node, return the slice of fully covered children and its start index."""
    widths = ", ".join(f"{fan_out**level}L" for level in range(num_levels))
    level_ranges = ranges.selectExpr(
        "*", f"posexplode(array({widths})) AS (level, width)"
    )
    level_ranges = select_columns(
        level_ranges, "*", low="(first + width - 1) DIV width", high="beyond DIV width"
    ).filter("low < high")
    boundary_nodes = select_columns(
        level_ranges,
        "*",
        node=f"explode(array_distinct(array(low DIV {fan_out}, (high - 1) DIV {fan_out})))",
    )
    start_expr = f"greatest(low, node * {fan_out})"
    end_expr = f"least(high, (node + 1) * {fan_out})"
    slice_exprs = {
        "start": f"{start_expr} * width",
        "skipped": f"{start_expr} % {fan_out}",
        "taken": f"{end_expr} - {start_expr}",
    }
    return select_columns(
        boundary_nodes, *_NODE_KEY, "ticket", "side", **slice_exprs
    ).filter(f"taken < {fan_out}")


def _merge_summaries(summaries: str) -> str:
    return f"aggregate(slice({summaries}, 2, size({summaries})), {summaries}[0], {_MERGE_EXTREMES})"
