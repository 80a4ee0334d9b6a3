"""Exact-size uniform sampling, chronological splits and top-fraction selection without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.clock import to_utc_date
from barloom.functions.literals import number
from barloom.functions.statistics import QUANTILE_ACCURACY, approx_quantiles
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.series import SERIES_LENGTH, ROW_INDEX, SeriesSpec, total
from barloom.session import materialize, get_shuffle_partitions

_CELL_SLICES = 4096
_INDEX_BUCKET = 256
_DRAWS_PER_ROW = 4096
_SKETCH_MARGIN = 20 / QUANTILE_ACCURACY


def sample_with_replacement(
    cells: DataFrame,
    group_col: str,
    cell_keys: Sequence[str],
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Draw exactly ``num_draws`` independent uniform samples per group, using only population counts.

    ``cells`` has one row per group and cell, with its count in ``members``, and is read
    several times. Cumulative counts assign each cell a range of population indices, and each
    draw hashes the seed, group and ``draw_no`` to an index. The result identifies the sampled
    cell and the member's zero-based ``rank`` within it.
    """
    cell_expr = f"struct({', '.join(cell_keys)})"
    cells = select_columns(
        cells,
        group_col,
        "members",
        cell=cell_expr,
        slice=f"pmod(xxhash64({cell_expr}), {_CELL_SLICES})",
    )
    cells = cells.filter("members > 0")
    index_ranges = select_columns(
        SeriesSpec((group_col,), "cell", "slice").scan(
            cells, start=total("members", before=True)
        ),
        "*",
        bucket=f"explode(sequence(start DIV {_INDEX_BUCKET}, (start + members - 1) DIV {_INDEX_BUCKET}))",
    )

    populations = aggregate_by(cells, [group_col], population="sum(members)")
    draw_batches = select_columns(
        populations,
        "*",
        first_draw=f"explode(sequence(1, {num_draws}, {_DRAWS_PER_ROW}))",
    )
    draws = select_columns(
        draw_batches.repartition(
            get_shuffle_partitions(cells.sparkSession), group_col, "first_draw"
        ),
        "*",
        draw_no=f"explode(sequence(first_draw, least(first_draw + {_DRAWS_PER_ROW - 1}, {num_draws})))",
    )
    index_expr = f"pmod(xxhash64(bigint({seed}), {group_col}, draw_no), population)"
    sampled_indices = select_columns(
        draws,
        group_col,
        "draw_no",
        index=index_expr,
        bucket=f"{index_expr} DIV {_INDEX_BUCKET}",
    )
    matched = sampled_indices.join(
        index_ranges.hint("shuffle_hash"), [group_col, "bucket"]
    )
    matched = matched.filter("index >= start AND index < start + members")
    return matched.selectExpr(
        group_col, "draw_no", "cell.*", "int(index - start) AS rank"
    )


def split_by_time(
    samples: DataFrame, train_fraction: float, max_broadcast_symbols: int = 100_000
) -> DataFrame:
    """Materialize the samples and add ``is_training``, true for the oldest ``train_fraction`` per symbol.

    Only the keys are ranked, giving one cutoff timestamp per symbol. Up to ``max_broadcast_symbols``
    cutoffs are broadcast; above that, a shuffle join is used and its result is also materialized.
    """
    samples = materialize(samples)
    ranked_keys = HISTORY_SERIES.scan(
        select_columns(samples, *BAR_KEY, day=to_utc_date("bar_ts")),
        place=ROW_INDEX,
        length=SERIES_LENGTH,
    )
    first_held_out = ranked_keys.filter(
        f"place = floor({number(train_fraction)} * length)"
    )
    cutoffs = materialize(select_columns(first_held_out, "symbol", cut_ts="bar_ts"))

    def with_training_flag(cutoffs: DataFrame) -> DataFrame:
        joined = samples.join(cutoffs, "symbol", "left")
        return select_columns(
            joined, *samples.columns, is_training="(bar_ts < cut_ts) IS NOT FALSE"
        )

    return (
        with_training_flag(cutoffs.hint("broadcast"))
        if cutoffs.count() <= max_broadcast_symbols
        else materialize(with_training_flag(cutoffs))
    )


def flag_top_fraction(
    rows: DataFrame,
    score_col: str,
    keys: Sequence[str],
    denominator: int,
    flag_col: str,
) -> tuple[DataFrame, float | None]:
    """Flag exactly the floor(n / denominator) highest-scoring rows, and also return the lowest flagged score.

    A quantile sketch with bounded rank error prunes most rows. The rest are ranked
    exactly, with the unique ``keys`` breaking ties. ``rows`` is read several times.
    """
    lower_quantile = max(1 - 1 / denominator - _SKETCH_MARGIN, 0)
    row_count, lower_bound = rows.selectExpr(
        "count(*)", f"{approx_quantiles(score_col, lower_quantile)}[0]"
    ).first()
    if row_count < denominator:
        return select_columns(rows, "*", **{flag_col: "false"}), None
    sort_key = f"struct(-{score_col} AS deficit, {', '.join(keys)})"
    ranking = SeriesSpec((), "standing", "slice")
    candidates = ranking.sliced_evenly(
        select_columns(
            rows.filter(f"{score_col} >= {number(lower_bound)}"), standing=sort_key
        )
    )
    ranked = ranking.scan(candidates, place=ROW_INDEX)
    cutoff = materialize(
        ranked.filter(f"place = {row_count // denominator - 1}").select("standing")
    )
    flagged = select_columns(
        rows.withColumn("last_in", cutoff.scalar()),
        *rows.columns,
        **{flag_col: f"{sort_key} <= last_in"},
    )
    return flagged, -cutoff.first().standing.deficit
