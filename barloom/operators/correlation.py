"""Compute daily correlations between symbols using tiled matrix multiplication.

A self-join of minute returns would produce one row per symbol pair and minute. Instead, each
symbol's returns for a day form one vector, the day's symbols are hash-partitioned into tiles
of bounded size, and each task multiplies two tiles. Only the results are emitted as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.clock import MICROS_PER_SECOND, TIMEFRAME_SECONDS
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES
from barloom.operators.graphs import connected_components, find_local_roots
from barloom.operators.groups import GroupBatch, map_groups
from barloom.operators.relational import with_columns, select_columns, aggregate_by
from barloom.operators.series import previous_value
from barloom.session import materialize

MIN_SHARED_MINUTES = 30
TILE_SYMBOLS = 256

_TILE_PAIR_KEY = ("day", "first_tile", "second_tile")
# A variance below this fraction of the sum of squares has lost too much precision to cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Collect the ``returns`` between consecutive one-minute bars, and their ``minutes``, per symbol and day."""
    bars = HISTORY_SERIES.scan(
        bars,
        previous_ts=previous_value("bar_ts"),
        previous_close=previous_value("close_price"),
    )
    minute_micros = TIMEFRAME_SECONDS["M1"] * MICROS_PER_SECOND
    consecutive_bars = bars.filter(
        f"unix_micros(bar_ts) - unix_micros(previous_ts) = {minute_micros}"
    )
    returns_expr = "collect_list(struct(bar_ts, (close_price - previous_close) / previous_close AS change))"
    daily_df = aggregate_by(
        consecutive_bars, HISTORY_SERIES.slice_keys, moves=returns_expr
    ).filter(f"size(moves) >= {MIN_SHARED_MINUTES}")
    return select_columns(
        daily_df,
        *HISTORY_SERIES.slice_keys,
        minutes="moves.bar_ts",
        returns="moves.change",
    )


def compute_correlations(
    returns: DataFrame, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Compute the daily Pearson correlation for each symbol pair with enough shared minutes."""
    output_schema = "symbol_b string, shared_minutes bigint, correlation double"
    pairs = map_groups(
        _replicate_to_tile_pairs(returns, tile_symbols),
        _TILE_PAIR_KEY,
        "symbol",
        _pair_kernel,
        ("day", "symbol"),
        output_schema,
    )
    return pairs.withColumnsRenamed({"day": "trade_date", "symbol": "symbol_a"})


def count_exposed_peers(
    returns: DataFrame,
    activity: DataFrame,
    threshold: float,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Count each decision's ``peers``: symbols with open orders that correlated with its symbol the previous day.

    Decisions without peers are omitted. ``activity`` has the timestamp arrays ``deciding`` and
    ``holding`` per symbol and day.
    """
    active_df = activity.filter("size(deciding) + size(holding) > 0")
    daily_df = with_columns(returns, day="date_add(day, 1)").join(
        active_df, HISTORY_SERIES.slice_keys
    )
    tiles = _replicate_to_tile_pairs(daily_df, tile_symbols)
    kernel = partial(_peer_kernel, threshold)
    counts = map_groups(
        tiles,
        _TILE_PAIR_KEY,
        "symbol",
        kernel,
        ["symbol"],
        "bar_ts timestamp, peers int",
    )
    return aggregate_by(counts, BAR_KEY, peers="int(sum(peers))")


def risk_factors(
    returns: DataFrame, threshold: float, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Map each symbol to the smallest symbol in its connected component of strong daily correlations.

    That symbol is the ``factor`` and has no row of its own. Each symbol has two nodes, itself and its
    inverse, so signs need no separate pass: ``direction`` is -1 if a symbol is connected only to its
    factor's inverse. Each tile pair emits one edge per node rather than one per symbol pair.
    """
    output_schema = "inverse boolean, root string, root_inverse boolean"
    kernel = partial(_spanning_forest_kernel, threshold)
    forest = map_groups(
        _replicate_to_tile_pairs(returns, tile_symbols),
        _TILE_PAIR_KEY,
        "symbol",
        kernel,
        ("day", "symbol"),
        output_schema,
    )
    edges = select_columns(
        forest,
        a="struct(day, symbol, inverse)",
        b="struct(day, root AS symbol, root_inverse AS inverse)",
    )
    components = connected_components(edges).filter("NOT id.inverse")
    factor_exprs = {
        "factor": "component_id.symbol",
        "direction": "IF(component_id.inverse, -1, 1)",
    }
    return select_columns(components, "id.day", "id.symbol", **factor_exprs)


def _replicate_to_tile_pairs(daily_df: DataFrame, tile_symbols: int) -> DataFrame:
    """Replicate each (symbol, day) row to every tile pair that includes its tile."""
    daily_df = materialize(daily_df)
    tiled_df = daily_df.join(
        aggregate_by(daily_df, ["day"], tiles=f"ceil(count(*) / {tile_symbols})"), "day"
    )
    tiled_df = select_columns(
        tiled_df,
        *daily_df.columns,
        tile="pmod(xxhash64(symbol), tiles)",
        other="explode(sequence(0, tiles - 1))",
    )
    return select_columns(
        tiled_df,
        *daily_df.columns,
        "tile",
        first_tile="least(tile, other)",
        second_tile="greatest(tile, other)",
    )


def _to_minute_matrix(
    timestamps: pa.Array, time_axis: np.ndarray, values: np.ndarray | float = 1.0
) -> np.ndarray:
    """Convert timestamp lists to a (symbol x minute) matrix with ``values`` at those timestamps and 0 elsewhere."""
    matrix = np.zeros((len(timestamps), len(time_axis)))
    row_indices = np.repeat(
        np.arange(len(timestamps)), timestamps.value_lengths().to_numpy()
    )
    matrix[row_indices, np.searchsorted(time_axis, timestamps.flatten().to_numpy())] = (
        values
    )
    return matrix


def _correlate_tile_pair(
    pack: GroupBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices (a < b), shared minute count and correlation of each symbol pair in a tile pair."""
    minutes = pack.rows["minutes"]
    time_axis = np.unique(minutes.flatten().to_numpy())
    present = _to_minute_matrix(minutes, time_axis)
    returns = _to_minute_matrix(
        minutes, time_axis, pack.rows["returns"].flatten().to_numpy()
    )
    counts = present @ present.T
    sums = returns @ present.T
    squares = returns**2 @ present.T
    products = returns @ returns.T

    tile = pack["tile"]
    in_tile_pair = (tile[:, None] != tile) | (
        pack["first_tile"][0] == pack["second_tile"][0]
    )
    a, b = np.nonzero(np.triu(in_tile_pair & (counts >= MIN_SHARED_MINUTES), 1))
    shared_minutes = counts[a, b]
    sum_sq_dev_a = squares[a, b] - sums[a, b] ** 2 / shared_minutes
    sum_sq_dev_b = squares[b, a] - sums[b, a] ** 2 / shared_minutes
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (
            products[a, b] - sums[a, b] * sums[b, a] / shared_minutes
        ) / np.sqrt(sum_sq_dev_a * sum_sq_dev_b)

    for pair in np.flatnonzero(
        (sum_sq_dev_a < _CANCELLATION_TOLERANCE * squares[a, b])
        | (sum_sq_dev_b < _CANCELLATION_TOLERANCE * squares[b, a])
    ):
        pair_returns = returns[[a[pair], b[pair]]][
            :, present[a[pair]] * present[b[pair]] > 0
        ]
        correlation[pair] = (
            np.corrcoef(pair_returns - pair_returns[:, :1])[0, 1]
            if np.ptp(pair_returns, axis=1).all()
            else np.nan
        )
    return a, b, shared_minutes, np.clip(correlation, -1, 1)


def _pair_kernel(pack: GroupBatch) -> Iterator[tuple[np.ndarray, dict]]:
    a, b, shared_minutes, correlation = _correlate_tile_pair(pack)
    yield a, {
        "symbol_b": pack.rows["symbol"].take(b),
        "shared_minutes": shared_minutes,
        "correlation": correlation,
    }


def _spanning_forest_kernel(
    threshold: float, pack: GroupBatch
) -> Iterator[tuple[np.ndarray, dict]]:
    a, b, _, correlation = _correlate_tile_pair(pack)
    is_correlated = np.abs(np.round(correlation, 6)) >= threshold
    src = 2 * a[is_correlated]
    dst = 2 * b[is_correlated] + (correlation[is_correlated] < 0)
    roots = find_local_roots(
        2 * len(pack), np.append(src, src ^ 1), np.append(dst, dst ^ 1)
    )
    nodes = np.flatnonzero(roots != np.arange(len(roots)))
    root_symbols = pack.rows["symbol"].take(roots[nodes] // 2)
    yield nodes // 2, {
        "inverse": nodes % 2 == 1,
        "root": root_symbols,
        "root_inverse": roots[nodes] % 2 == 1,
    }


def _peer_kernel(
    threshold: float, pack: GroupBatch
) -> Iterator[tuple[np.ndarray, dict]]:
    a, b, _, correlation = _correlate_tile_pair(pack)
    adjacency = np.zeros((len(pack), len(pack)))
    adjacency[a, b] = adjacency[b, a] = np.abs(np.round(correlation, 6)) >= threshold
    holding_times = pack.rows["holding"]
    decision_times = pack.rows["deciding"]
    time_axis = np.union1d(
        holding_times.flatten().to_numpy(), decision_times.flatten().to_numpy()
    )
    peer_counts = (
        adjacency @ _to_minute_matrix(holding_times, time_axis)
    ) * _to_minute_matrix(decision_times, time_axis)
    symbol_indices, minute_indices = np.nonzero(peer_counts)
    yield symbol_indices, {
        "bar_ts": time_axis[minute_indices],
        "peers": peer_counts[symbol_indices, minute_indices],
    }
