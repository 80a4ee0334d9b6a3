"""Market structure detection: swings, support and resistance, chart patterns, and supply and demand zones.

There is no lookahead: each detection is timestamped at the bar that completes it and uses no later bar.
Each pattern is defined for one direction only; applying the same rule to negated prices
detects its inverse.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.literals import number, text
from barloom.operators.bars import POLLED_SERIES, POLLED_BAR_KEY
from barloom.operators.crossings import find_first_crossings_in_series
from barloom.operators.relational import select_columns
from barloom.operators.series import SeriesSpec, window
from barloom.session import materialize

# Price distances are measured in units of the mean high-low range over this many bars.
UNIT_BARS = 14
HALF_BARS = 15

_VIEW_SERIES = SeriesSpec(
    (*POLLED_SERIES.keys, "view"), POLLED_SERIES.order, POLLED_SERIES.slice
)


@dataclass(frozen=True)
class PatternRules:
    """Pattern detection thresholds. Lengths are in bars and distances in units of the mean bar range."""

    lookback: int = 100
    min_history: int = 50
    swing_bars: int = 3
    tolerance: float = 0.5
    """Maximum price distance between peaks that count as the same level."""
    level_touches: int = 3
    min_depth: float = 2.0
    """Minimum depth of the valley between the peaks of a reversal pattern."""
    min_head: float = 1.0
    """Minimum height of the head above both shoulders."""
    pole_bars: int = 10
    min_pole: float = 4.0
    flag_bars: int = 6
    max_flag_share: float = 0.5
    """Maximum flag height as a fraction of the pole height."""


@dataclass(frozen=True)
class ZoneRules:
    """Zone detection thresholds. Lengths are in bars and distances in units of the mean bar range."""

    move_bars: int = 5
    min_move: float = 3.0


DEFAULT_PATTERN_RULES = PatternRules()
DEFAULT_ZONE_RULES = ZoneRules()


def confirmed_peak_sql(series: SeriesSpec, price: str, swing_bars: int) -> str:
    """Build SQL over blocks for the price of the peak confirmed by the current bar, or null if none.

    A peak is ``swing_bars`` back, higher than that many preceding bars and at least as high as every bar since.
    """
    peak = f"lag({price}, {swing_bars}) {series.over()}"
    before_peak = series.over(-2 * swing_bars, -swing_bars - 1)
    after_peak = series.over(1 - swing_bars, 0)
    is_peak = (
        f"{peak} > max({price}) {before_peak} AND {peak} >= max({price}) {after_peak}"
    )
    return f"IF(position >= {2 * swing_bars} AND {is_peak}, {peak}, NULL)"


def sharp_move_sql(series: SeriesSpec, unit: str, rules: ZoneRules) -> str:
    """Build SQL over blocks for a sharp move's direction (1 or -1, else 0), using ``unit`` at the move's start."""
    start_price, start_unit = (
        f"lag({value}, {rules.move_bars}) {series.over()}"
        for value in ("close_price", unit)
    )
    is_sharp_move = f"{start_unit} > 0 AND abs(close_price - {start_price}) >= {number(rules.min_move)} * {start_unit}"
    return f"IF({is_sharp_move}, int(sign(close_price - {start_price})), 0)"


def with_structure(series: SeriesSpec, blocks: DataFrame, half_bars: int) -> DataFrame:
    """Add the max and min close of the last two half-windows, and ``structure``: up if both rose, down if both fell."""
    recent_window = series.over(1 - half_bars, 0)
    extremes = select_columns(
        blocks,
        "*",
        new_high=f"max(close_price) {recent_window}",
        new_low=f"min(close_price) {recent_window}",
    )
    lag_exprs = {
        f"old_{bound}": f"lag(new_{bound}, {half_bars}) {series.over()}"
        for bound in ("high", "low")
    }
    structure = f"""CASE WHEN position < {2 * half_bars - 1} THEN NULL
                         WHEN new_high > old_high AND new_low > old_low THEN 'up'
                         WHEN new_high < old_high AND new_low < old_low THEN 'down' END"""
    return select_columns(
        select_columns(extremes, "*", **lag_exprs), "*", structure=structure
    )


def detect_chart_patterns(bars: DataFrame, rules: PatternRules) -> DataFrame:
    """Return one row per bar and ``pattern`` completed on that bar.

    ``bias`` is the direction that the pattern suggests, ``level`` its key price (support or
    resistance, neckline or flag boundary) and ``span_bars`` the number of bars since it began.
    """
    is_flag = f"""(unit > 0 AND pole >= {number(rules.min_pole)} * unit AND close > flag_top
                   AND flag_top - flag_bottom <= {number(rules.max_flag_share)} * pole)"""
    # Keep only bars that confirm a swing or flag, then collect the swings in each one's lookback, oldest first.
    events = _build_mirrored_blocks(bars, rules).filter(
        f"peak IS NOT NULL OR valley IS NOT NULL OR {is_flag}"
    )
    lookback_window = f"OVER ({window(_VIEW_SERIES.block_keys, 'position')} RANGE {rules.lookback - rules.swing_bars - 1} PRECEDING)"
    swings = {
        f"{kind}s": f"collect_list(IF({kind} IS NULL, NULL, struct(position AS at, {kind} AS price))) {lookback_window}"
        for kind in ("peak", "valley")
    }
    tolerance = f"{number(rules.tolerance)} * unit"
    events = select_columns(
        select_columns(events, "*", **swings).filter(
            f"is_own AND position >= {rules.min_history - 1}"
        ),
        "*",
        touches=f"filter(peaks, other -> abs(other.price - peak) <= {tolerance})",
        second="try_element_at(peaks, -2)",
        third="try_element_at(peaks, -3)",
    )

    def pattern_sql(
        names: tuple[str, str], condition: str, bias: int, level: str, span: str | int
    ) -> str:
        name = f"IF(view > 0, {text(names[0])}, {text(names[1])})"
        fields = f"{name} AS pattern, {bias} * view AS bias, view * {level} AS level, int({span}) AS span_bars"
        return f"IF({condition}, struct({fields}), NULL)"

    def bars_since_sql(swing: str) -> str:
        return f"position - {swing}.at + {rules.swing_bars}"

    def reversal_sql(
        names: tuple[str, str], first_peak: str, extra_condition: str = "true"
    ) -> str:
        neckline = f"array_min(filter(valleys, dip -> dip.at > {first_peak}.at AND dip.at < position).price)"
        is_same_level = f"abs({first_peak}.price - peak) <= {tolerance}"
        has_min_depth = f"least(peak, {first_peak}.price) - {neckline} >= {number(rules.min_depth)} * unit"
        return pattern_sql(
            names,
            f"{is_same_level} AND {extra_condition} AND {has_min_depth}",
            -1,
            neckline,
            bars_since_sql(first_peak),
        )

    has_min_touches = f"size(touches) >= {rules.level_touches}"
    has_head = (
        f"second.price - greatest(peak, third.price) > {number(rules.min_head)} * unit"
    )
    candidates = (
        pattern_sql(
            ("resistance", "support"),
            has_min_touches,
            -1,
            "array_max(touches.price)",
            bars_since_sql("touches[0]"),
        ),
        reversal_sql(("double_top", "double_bottom"), "second"),
        reversal_sql(
            ("head_and_shoulders", "inverse_head_and_shoulders"), "third", has_head
        ),
        pattern_sql(
            ("bull_flag", "bear_flag"),
            is_flag,
            1,
            "flag_top",
            rules.flag_bars + 1 + rules.pole_bars,
        ),
    )
    matches = select_columns(
        events, *POLLED_BAR_KEY, found=f"explode(array({', '.join(candidates)}))"
    )
    return matches.filter("found IS NOT NULL").selectExpr(*POLLED_BAR_KEY, "found.*")


def detect_zones_with_retests(bars: DataFrame, rules: ZoneRules) -> DataFrame:
    """Return one row per zone: the price range of the bar where a sharp move began, and its first retest.

    A rise creates a ``demand`` zone below the price and a fall creates a ``supply`` zone above it.
    ``strength`` is the size of the move in units of the mean bar range.
    """
    blocks = POLLED_SERIES.blocks(bars, before=UNIT_BARS + rules.move_bars)
    mean_range = f"avg(high_price - low_price) {POLLED_SERIES.over(1 - UNIT_BARS, 0)}"
    blocks_with_unit = select_columns(
        blocks, "*", unit=f"IF(position >= {UNIT_BARS - 1}, {mean_range}, NULL)"
    )

    def origin_value_sql(column: str) -> str:
        return f"lag({column}, {rules.move_bars}) {POLLED_SERIES.over()}"

    zone_exprs = {
        "formed_ts": "bar_ts",
        "kind": "IF(move > 0, 'demand', 'supply')",
        "origin_ts": origin_value_sql("bar_ts"),
        "zone_low": origin_value_sql("low_price"),
        "zone_high": origin_value_sql("high_price"),
        "strength": f"try_divide(abs(close_price - {origin_value_sql('close_price')}), {origin_value_sql('unit')})",
    }
    moves = select_columns(
        blocks_with_unit, "*", move=sharp_move_sql(POLLED_SERIES, "unit", rules)
    )
    bars_with_zones = select_columns(
        moves, "*", move_before=f"lag(move, 1, 0) {POLLED_SERIES.over()}", **zone_exprs
    ).filter("is_own")
    starts_zone = "move NOT IN (0, move_before)"
    bars_with_zones = select_columns(
        bars_with_zones,
        *POLLED_SERIES.block_keys,
        *("bar_ts", "position", "low_price", "high_price"),
        **{name: f"IF({starts_zone}, {name}, NULL)" for name in zone_exprs},
        level=f"IF({starts_zone}, IF(move > 0, zone_high, zone_low), NULL)",
        from_above="move > 0",
    )
    return find_first_crossings_in_series(
        POLLED_SERIES, materialize(bars_with_zones), (*POLLED_SERIES.keys, *zone_exprs)
    )


def _build_mirrored_blocks(bars: DataFrame, rules: PatternRules) -> DataFrame:
    """Build blocks of original (view 1) and negated (view -1) prices, with swing points and flag metrics."""
    overlap_rows = (
        rules.lookback
        + 2 * rules.swing_bars
        + rules.pole_bars
        + rules.flag_bars
        + UNIT_BARS
    )
    views = select_columns(
        select_columns(
            POLLED_SERIES.blocks(bars, before=overlap_rows),
            "*",
            view="explode(array(1, -1))",
        ),
        *POLLED_BAR_KEY,
        "position",
        "block",
        "is_own",
        "view",
        top="IF(view > 0, high_price, -low_price)",
        bottom="IF(view > 0, low_price, -high_price)",
        close="view * close_price",
    )
    lag_window = _VIEW_SERIES.over()
    flag_window = _VIEW_SERIES.over(-rules.flag_bars, -1)
    pole_end_offset = rules.flag_bars + 1
    return select_columns(
        views,
        "*",
        unit=f"avg(top - bottom) {_VIEW_SERIES.over(1 - UNIT_BARS, 0)}",
        peak=confirmed_peak_sql(_VIEW_SERIES, "top", rules.swing_bars),
        valley=f"-{confirmed_peak_sql(_VIEW_SERIES, '-bottom', rules.swing_bars)}",
        pole=f"lag(close, {pole_end_offset}) {lag_window} - lag(close, {pole_end_offset + rules.pole_bars}) {lag_window}",
        flag_top=f"max(top) {flag_window}",
        flag_bottom=f"min(bottom) {flag_window}",
    )
