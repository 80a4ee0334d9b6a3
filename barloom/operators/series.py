"""Ordered computations that avoid processing a whole series in a single task.

A window partitioned by symbol sends that symbol's entire history to one core. The two
operators here produce the same results from bounded partitions:

* ``SeriesSpec.scan`` computes running aggregates (sum, min/max, last non-null, lag). It works
  within *slices*, such as days, and propagates one summary row per slice to the others.
* ``SeriesSpec.blocks`` prepares rolling windows. It numbers the rows, splits them into
  fixed-size *blocks* and replicates rows near a boundary into the adjacent block.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.clock import SECONDS_PER_DAY, period_index
from barloom.operators.relational import (
    with_columns,
    select_columns,
    union_by_name,
    aggregate_by,
    top,
)
from barloom.session import block_rows, materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by a SQL template for each step of a scan."""

    value: str
    summary: str
    """Aggregates ``{value}`` over a slice; may use the series' ``{order}``."""
    across: str
    """Computes a slice's carry-over from the ``{summary}`` rows in the ``{window}`` of its series."""
    inside: str
    """Computes the running ``{value}`` within the ``{window}`` of one slice."""
    merge: str
    """Combines ``{inside}`` with ``{carried}``."""


def _cumulative_window(before: bool) -> str:
    return f"OVER ({{window}} ROWS BETWEEN UNBOUNDED PRECEDING AND {'1 PRECEDING' if before else 'CURRENT ROW'})"


def _build_running_aggregate(
    function: str, value: str, before: bool, merge: str
) -> RunningAggregate:
    return RunningAggregate(
        value,
        summary=function + "({value})",
        across=function + "({summary}) " + _cumulative_window(before=True),
        inside=function + "({value}) " + _cumulative_window(before),
        merge=merge,
    )


def total(value: str, before: bool = False) -> RunningAggregate:
    """Build a running sum that defaults to 0. With ``before``, exclude the current row."""
    return _build_running_aggregate(
        "sum", value, before, "coalesce({inside}, 0) + coalesce({carried}, 0)"
    )


def running_max(value: str, before: bool = False) -> RunningAggregate:
    return _build_running_aggregate(
        "max", value, before, "greatest({inside}, {carried})"
    )


def running_min(value: str, before: bool = False) -> RunningAggregate:
    return _build_running_aggregate("min", value, before, "least({inside}, {carried})")


def last_non_null(value: str, before: bool = False) -> RunningAggregate:
    """Build an aggregate that forward-fills the most recent non-null value."""
    return RunningAggregate(
        value,
        summary="max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)",
        across="last({summary}, true) " + _cumulative_window(before=True),
        inside="last({value}, true) " + _cumulative_window(before),
        merge="coalesce({inside}, {carried})",
    )


def previous_value(value: str) -> RunningAggregate:
    """Build an aggregate that returns the previous row's value, even if it is null."""
    return RunningAggregate(
        value,
        summary="max_by({value}, {order})",
        across="lag({summary}) OVER ({window})",
        inside="lag(named_struct('value', {value})) OVER ({window})",
        merge="IF({inside} IS NULL, {carried}, {inside}.value)",
    )


ROW_INDEX = total("1", before=True)
SERIES_LENGTH = RunningAggregate(
    "1",
    summary="count({value})",
    across="sum({summary}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    inside="NULL",
    merge="{carried}",
)


@dataclass(frozen=True)
class SeriesSpec:
    """The columns that partition and order rows into series.

    Rows with equal ``keys`` form a series, ordered by ``slice`` and then by ``order``.
    None of these columns may be null, and a slice must be small enough for one task.
    """

    keys: tuple[str, ...]
    order: str
    slice: str

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, self.slice]

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, "block"]

    def scan(self, rows: DataFrame, /, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates over each full series. ``rows`` is read twice."""
        slice_window = window(self.slice_keys, self.order)
        series_window = window(self.keys, self.slice)
        summary_exprs = {}
        carry_exprs = {}
        local_exprs = {}
        result_exprs = {}
        for name, aggregate in columns.items():
            carry_col = f"_carried_{name}"
            local_col = f"_inside_{name}"
            summary_exprs[f"_{name}"] = aggregate.summary.format(
                value=aggregate.value, order=self.order
            )
            carry_exprs[carry_col] = aggregate.across.format(
                summary=f"_{name}", window=series_window
            )
            local_exprs[local_col] = aggregate.inside.format(
                value=aggregate.value, window=slice_window
            )
            result_exprs[name] = aggregate.merge.format(
                inside=local_col, carried=carry_col
            )
        # Filter up front: the join below would infer this filter on only one branch, preventing shuffle reuse.
        rows = rows.filter(f"{self.slice} IS NOT NULL")
        carryovers = select_columns(
            aggregate_by(rows, self.slice_keys, **summary_exprs),
            *self.slice_keys,
            **carry_exprs,
        )
        joined = select_columns(rows, "*", **local_exprs).join(
            carryovers.hint("shuffle_hash"), self.slice_keys
        )
        return select_columns(joined, *rows.columns, **result_exprs)

    def blocks(self, rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Split rows into overlapping blocks that include ``before`` preceding and ``after`` following rows.

        Adds a zero-based ``position`` (unless already present), ``block`` and ``is_own``,
        which is false on overlap rows. Apply window functions with ``over``, then filter on ``is_own``.
        """
        block_size = block_rows(rows.sparkSession)
        if "position" not in rows.columns:
            rows = self.scan(rows, position=ROW_INDEX)
        block_ids = f"sequence(greatest(position - {after}, 0) DIV {block_size}, (position + {before}) DIV {block_size})"
        return select_columns(
            select_columns(rows, "*", block=f"explode({block_ids})"),
            "*",
            is_own=f"block = position DIV {block_size}",
        )

    def over(self, first: int | None = None, last: int | None = None) -> str:
        """Build the OVER clause for blocks, with frame offsets ``first`` to ``last`` relative to the current row.

        Omit ``first`` to start the frame at the beginning of the block; omit both for lag and lead.
        """
        frame = (
            ""
            if last is None
            else f" ROWS BETWEEN {_format_frame_bound(first)} AND {_format_frame_bound(last)}"
        )
        return f"OVER ({window(self.block_keys, 'position')}{frame})"

    def sliced_evenly(self, rows: DataFrame, distinct: bool = False) -> DataFrame:
        """Add the slice column when the ordering has no natural periods, such as IDs with gaps.

        Rows are range-partitioned and sorted, and each partition is split into fixed-size slices.
        Range boundaries come from a random sample, so the result is materialized immediately to give
        every consumer the same slices. With ``distinct``, the same sort also deduplicates the rows.
        """
        sort_key = [*self.keys, self.order]
        partitioned = rows.repartitionByRange(*sort_key)
        if distinct:
            partitioned = top(
                partitioned,
                list(dict.fromkeys([*sort_key, *rows.columns])),
                self.order,
                1,
            ).drop("place")
        ordered = partitioned.sortWithinPartitions(*sort_key)
        slice_id = f"monotonically_increasing_id() DIV {block_rows(rows.sparkSession)}"
        return materialize(with_columns(ordered, **{self.slice: slice_id}))


def arrival_series(key: str, arrival_id: str) -> SeriesSpec:
    """Define a series per key in arrival order. Use ``sliced_evenly`` to add its slice column first."""
    return SeriesSpec((key,), arrival_id, "slice")


def as_of(
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, ...],
    time: str,
    /,
    *,
    strict: bool = False,
    slice_seconds: int = SECONDS_PER_DAY,
    **columns: RunningAggregate,
) -> DataFrame:
    """Perform an as-of join, giving each ``left`` row running aggregates over ``right`` up to its ``time``.

    Each side must have at most one row per key and time. With ``strict``, ``right`` rows at the
    same timestamp are excluded. The aggregates may also reference columns of ``left``.
    """
    timeline = union_by_name(
        select_columns(left, "*", is_probe="true"),
        select_columns(right, "*", is_probe="false"),
    )
    timeline = select_columns(
        timeline,
        "*",
        moment=f"2 * unix_micros({time}) + int(is_probe != {strict})",
        period=period_index(time, slice_seconds),
    )
    scanned = SeriesSpec(keys, "moment", "period").scan(timeline, **columns)
    return scanned.filter("is_probe").selectExpr(*left.columns, *columns)


def window(keys: tuple[str, ...] | list[str], order: str) -> str:
    """Build the SQL for a window specification."""
    return (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
        if keys
        else f"ORDER BY {order}"
    )


def _format_frame_bound(offset: int | None) -> str:
    if offset is None:
        return "UNBOUNDED PRECEDING"
    return (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        if offset
        else "CURRENT ROW"
    )
