"""Detect chart patterns and liquidity zones in bars polled from the terminal, per symbol and timeframe."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.literals import number
from barloom.operators.bars import POLLED_SERIES, RANGE_COLUMNS, get_latest_polled_bars
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.series import ROW_INDEX
from barloom.operators.structure import (
    DEFAULT_PATTERN_RULES,
    DEFAULT_ZONE_RULES,
    HALF_BARS,
    PatternRules,
    ZoneRules,
    detect_chart_patterns,
    with_structure,
    detect_zones_with_retests,
)
from barloom.rules import DEFAULT_RULES
from barloom.session import materialize
from barloom.sources.tables import read_table


@job
def chart_pattern_scan(
    spark: SparkSession, tables_dir: str, rules: PatternRules = DEFAULT_PATTERN_RULES
) -> DataFrame:
    """Detect support, resistance, double top, head-and-shoulders and flag patterns over a 100-bar lookback.

    Returns one row per bar and pattern it completes, including inverse patterns, with the
    pattern's directional bias and key price.
    """
    return detect_chart_patterns(
        get_latest_polled_bars(read_table(spark, tables_dir, "bars"), *RANGE_COLUMNS),
        rules,
    )


@job
def liquidity_zones(
    spark: SparkSession, tables_dir: str, rules: ZoneRules = DEFAULT_ZONE_RULES
) -> DataFrame:
    """Detect the price zones where sharp moves originated, with an alert on each zone's first retest.

    Resting orders tend to cluster where a large move began, so a retest is worth monitoring. Zones
    never expire: ``return_ts`` is null only if the zone has not been retested yet.
    """
    return detect_zones_with_retests(
        get_latest_polled_bars(read_table(spark, tables_dir, "bars"), *RANGE_COLUMNS),
        rules,
    )


@job
def zone_pattern_confluence(
    spark: SparkSession,
    tables_dir: str,
    fire_threshold: float = DEFAULT_RULES.fire_threshold,
    resonant_threshold: float = 0.6,
    zones: ZoneRules = DEFAULT_ZONE_RULES,
    patterns: PatternRules = DEFAULT_PATTERN_RULES,
) -> DataFrame:
    """Return each liquidity zone retest, with a lower entry threshold if the chart confirms the zone's bias.

    Demand zones are bullish and supply zones bearish. The bias is confirmed by matching structure in the
    last 30 closes or by a matching pattern completed on the retest bar (the longest if there are several).
    """
    bars = get_latest_polled_bars(read_table(spark, tables_dir, "bars"), *RANGE_COLUMNS)
    bars = materialize(POLLED_SERIES.scan(bars, position=ROW_INDEX))
    retests = detect_zones_with_retests(bars, zones).filter("return_ts IS NOT NULL")
    bars_with_structure = with_structure(
        POLLED_SERIES, POLLED_SERIES.blocks(bars, before=2 * HALF_BARS), HALF_BARS
    ).filter("is_own")
    structures = select_columns(
        bars_with_structure.filter("structure IS NOT NULL"),
        *POLLED_SERIES.keys,
        "structure",
        return_ts="bar_ts",
    )
    join_keys = [*POLLED_SERIES.keys, "return_ts"]
    chart_patterns = select_columns(
        detect_chart_patterns(bars, patterns), "*", return_ts="bar_ts"
    )
    chart_patterns = aggregate_by(
        chart_patterns,
        [*join_keys, "bias"],
        pattern="max(struct(span_bars, pattern)).pattern",
    )
    enriched_retests = select_columns(
        retests, "*", bias="IF(kind = 'demand', 1, -1)"
    ).join(structures, join_keys, "left")
    return select_columns(
        enriched_retests.join(chart_patterns, [*join_keys, "bias"], "left").fillna(
            "none", "structure"
        ),
        *POLLED_SERIES.keys,
        *("origin_ts", "return_ts", "kind", "structure"),
        structure_agrees="structure = IF(bias > 0, 'up', 'down')",
        pattern="pattern",
        resonance="structure_agrees OR pattern IS NOT NULL",
        fire_threshold=f"IF(resonance, {number(resonant_threshold)}, {number(fire_threshold)})",
    )
