"""Find the first time a price returns to a level, without a self-join on later rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.operators.groups import GroupBatch, map_groups
from barloom.operators.relational import (
    with_columns,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.operators.series import SeriesSpec
from barloom.session import materialize


def find_first_crossings(
    rows: DataFrame,
    group_keys: Sequence[str],
    keep: Sequence[str],
    *,
    wanted: str,
    level: str,
    from_above: str,
    low: str,
    high: str,
    number: str = "0L",
) -> DataFrame:
    """For each row matching ``wanted``, find the first later bar in its bounded group that reaches ``level``.

    The keyword arguments are SQL expressions. If ``from_above`` is true, the level is reached when
    ``low <= level``, otherwise when ``high >= level``. Adds the matching bar's ``hit_ts``,
    ``hit_price`` and ``hit_number`` (its ``number``); all are null if there is no match.
    """
    columns = dict.fromkeys([*group_keys, "bar_ts", *keep])
    probe_exprs = {
        "_wanted": wanted,
        "_level": level,
        "_from_above": f"({from_above}) IS TRUE",
    }
    input_df = select_columns(
        rows, *columns, **probe_exprs, _low=low, _high=high, _number=number
    )
    output_schema = "hit_ts timestamp, hit_price double, hit_number bigint"
    return map_groups(
        input_df, group_keys, "bar_ts", _crossing_kernel, keep, output_schema
    )


def find_first_crossings_in_series(
    series: SeriesSpec, bars: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """For each bar with a ``level``, find the first later bar that reaches it anywhere in the series.

    ``bars`` has position, block, low_price, high_price, ``level`` and ``from_above``, and is read
    several times. The search checks the bar's own block, then the min/max prices of later blocks,
    then the bars of the first matching block. Adds ``return_ts`` and ``bars_to_return``.
    """
    probe_columns = list(
        dict.fromkeys(
            [*series.keys, "bar_ts", "position", "level", "from_above", *keep]
        )
    )

    def find_crossings(
        rows: DataFrame, group_keys: Sequence[str], number: str
    ) -> DataFrame:
        low = "coalesce(low_price, double('Infinity'))"
        high = "coalesce(high_price, double('-Infinity'))"
        probe_exprs = {
            "wanted": "level IS NOT NULL",
            "level": "level",
            "from_above": "from_above",
        }
        return find_first_crossings(
            rows,
            group_keys,
            probe_columns,
            **probe_exprs,
            low=low,
            high=high,
            number=f"coalesce({number}, 0)",
        )

    same_block_df = materialize(find_crossings(bars, series.block_keys, "position"))
    block_aggregates = {
        "bar_ts": "min(bar_ts)",
        "low_price": "min(low_price)",
        "high_price": "max(high_price)",
    }
    unmatched_df = with_columns(
        same_block_df.filter("hit_ts IS NULL"), bar_ts=_add_micros("bar_ts", 1)
    ).select(*probe_columns)
    block_lookup_df = find_crossings(
        union_by_name(
            unmatched_df, aggregate_by(bars, series.block_keys, **block_aggregates)
        ),
        series.keys,
        "block",
    )
    block_lookup_df = materialize(
        with_columns(
            block_lookup_df, block="hit_number", bar_ts=_add_micros("hit_ts", -1)
        )
    )

    probe_df = block_lookup_df.filter("block IS NOT NULL").select(
        *probe_columns, "block"
    )
    candidate_bars = bars.select(
        *series.block_keys, "bar_ts", "position", "low_price", "high_price"
    )
    later_block_df = find_crossings(
        union_by_name(
            probe_df, candidate_bars.join(probe_df, series.block_keys, "semi")
        ),
        series.block_keys,
        "position",
    )
    result_df = union_by_name(
        same_block_df.filter("hit_ts IS NOT NULL"),
        later_block_df,
        block_lookup_df.filter("block IS NULL"),
    )
    return select_columns(
        result_df, *keep, return_ts="hit_ts", bars_to_return="hit_number - position"
    )


def find_first_at_or_below(
    values: np.ndarray, starts: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is at or below its level, or ``len(values)`` if none.

    Uses binary lifting over a sparse table to skip ranges whose minimum is above the level.
    """
    range_minima = [np.append(values, -np.inf)]
    while 2 ** len(range_minima) <= len(values):
        previous_minima = range_minima[-1]
        step = 2 ** (len(range_minima) - 1)
        range_minima.append(
            np.minimum(
                previous_minima,
                np.append(previous_minima[step:], np.full(step, -np.inf)),
            )
        )
    indices = starts.copy()
    for power in reversed(range(len(range_minima))):
        indices += (range_minima[power][indices] > levels) * 2**power
    return indices


def _add_micros(timestamp_expr: str, micros: int) -> str:
    return f"timestamp_micros(unix_micros({timestamp_expr}) + {micros})"


def _crossing_kernel(pack: GroupBatch) -> Iterator[tuple[np.ndarray, dict]]:
    rows = np.flatnonzero(pack["_wanted"])
    level = pack["_level"][rows]
    from_above = pack["_from_above"][rows]
    low = pack["_low"]
    high = pack["_high"]
    hit_indices = np.where(
        from_above,
        find_first_at_or_below(low, rows + 1, level),
        find_first_at_or_below(-high, rows + 1, -level),
    )
    is_unmatched = (hit_indices == len(pack)) | np.isnan(level)
    hit_indices[is_unmatched] = 0
    yield (
        rows,
        {
            "hit_ts": pa.array(pack["bar_ts"][hit_indices], mask=is_unmatched),
            "hit_price": pa.array(
                np.where(from_above, low[hit_indices], high[hit_indices]),
                mask=is_unmatched,
            ),
            "hit_number": pa.array(pack["_number"][hit_indices], mask=is_unmatched),
        },
    )
