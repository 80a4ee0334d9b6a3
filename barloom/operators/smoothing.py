"""Exponential moving averages (EMAs) over full series, computed in parallel by block.

An EMA with span s weights the value i rows back by q^i, where q = (s - 1) / (s + 1),
and divides by the sum of the weights. Scaling each value by q^(block midpoint - position)
turns the weighted sum into a plain running sum within the block. Earlier history is
included in one of two ways:

* Carry-over: the average adds the sums of all preceding blocks, one value per block.
* Warm-up: an oscillator's average decays fast enough that the overlap rows before the block
  suffice at double precision. This lets averages of averages share one pass.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.literals import number
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.series import SeriesSpec, window
from barloom.session import block_rows

# At a span of 14, rows before the warm-up have a combined weight below 1e-47.
WARM_UP_ROWS = 768

# e^-746 underflows to 0 as a double, so blocks that have decayed this far contribute nothing.
_UNDERFLOW_EXPONENT = 746


@dataclass(frozen=True)
class ExponentialAverage:
    value: str
    span: int
    is_carried: bool = True
    """Whether to carry over sums from preceding blocks instead of using warm-up rows."""


def decay_factor(span: int) -> float:
    return (span - 1) / (span + 1)


def seed_column(name: str) -> str:
    """Return the name of the optional input column that seeds an average with a known value.

    It may be set on a series' first row, where it holds the average up to that row.
    """
    return f"known_{name}"


def with_exponential_averages(
    series: SeriesSpec, blocks: DataFrame, /, **averages: ExponentialAverage
) -> DataFrame:
    """Add exponential averages to the result of ``series.blocks(rows, before=WARM_UP_ROWS)``.

    Results are valid on each block's ``is_own`` rows and on the overlap row immediately before them.
    """
    block_size = block_rows(blocks.sparkSession)
    factors = {}
    for span in sorted({average.span for average in averages.values()}):
        log_decay = number(math.log(decay_factor(span)))
        factors[f"_scale_{span}"] = (
            f"pow({number(decay_factor(span))}, (block + 0.5D) * {block_size} - position)"
        )
        factors[f"_weights_{span}"] = (
            f"expm1((position + 1) * {log_decay}) / expm1({log_decay})"
        )

    block_sums = {}
    carry_exprs = {}
    running_sums = {}
    result_exprs = {}
    for name, average in averages.items():
        value, span = average.value, average.span
        if seed_column(name) in blocks.columns:
            value = f"coalesce({seed_column(name)} * _weights_{span}, {value})"
        term = f"({value}) * _scale_{span}"
        weighted_sum = f"_sum_{name}"
        if average.is_carried:
            term = f"IF(is_own, {term}, 0D)"
            weighted_sum = f"(_carry_{name} + _sum_{name})"
            block_sums[name] = f"sum({term})"
            carry_exprs[f"_carry_{name}"] = _carryover_sum(
                series, name, span, block_size
            )
        running_sums[f"_sum_{name}"] = f"sum({term}) {series.over(last=0)}"
        result_exprs[name] = f"{weighted_sum} / _scale_{span} / _weights_{span}"

    scaled = select_columns(blocks, "*", **factors)
    summed = select_columns(scaled, "*", **running_sums)
    if carry_exprs:
        carryovers = select_columns(
            aggregate_by(scaled, series.block_keys, **block_sums),
            *series.block_keys,
            **carry_exprs,
        )
        summed = summed.join(carryovers.hint("shuffle_hash"), series.block_keys)
    return select_columns(summed, *blocks.columns, **result_exprs)


def _carryover_sum(
    series: SeriesSpec, block_sum: str, span: int, block_size: int
) -> str:
    """Build SQL that accumulates preceding blocks' sums, rescaled to the current block in half-block steps."""
    half_block_decay = number(decay_factor(span) ** (block_size / 2))
    lookback_blocks = (
        math.ceil(_UNDERFLOW_EXPONENT / -math.log(decay_factor(span)) / block_size) + 1
    )
    lookback_window = f"OVER ({window(series.keys, 'block')} ROWS BETWEEN {lookback_blocks} PRECEDING AND 1 PRECEDING)"
    return f"aggregate(collect_list({block_sum}) {lookback_window}, 0D, (older, newer) -> (older + newer) * {half_block_decay} * {half_block_decay})"
