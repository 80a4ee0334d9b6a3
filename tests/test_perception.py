import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.operators.experts import MOMENTUM, Expert
from barloom.plans import perception, perception_sql, sensors, sensors_sql
from tests.support import (
    assert_near_quantile,
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
    read_saved_rows,
)

KEY = ("symbol", "bar_ts")
VOTE_KEY = (*KEY, "experto_id")


@pytest.mark.parametrize(
    "name",
    [
        "regime_pulses",
        "noise_gate",
        "momentum_votes",
        "regime_consistency",
        "regime_clarity",
    ],
)
def test_perception_job_matches_reference_sql(spark, tables, name):
    assert_rows_equal(
        getattr(perception, name)(spark, tables.path),
        tables.sql(getattr(perception_sql, name.upper())),
        KEY,
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalized_sensors",
        "fan_structure",
        "structure_breaks",
        "trend_energy",
        "momentum_divergence",
        "effort_turbulence",
    ],
)
def test_sensor_job_matches_reference_sql(spark, tables, name):
    assert_rows_equal(
        getattr(sensors, name)(spark, tables.path),
        tables.sql(getattr(sensors_sql, name.upper())),
        KEY,
    )


def test_panel_returns_signals_and_stores_every_vote(spark, tables, tmp_path):
    signals_df = perception.expert_panel_signals(spark, tables.path, str(tmp_path))
    assert_rows_equal(
        signals_df, tables.sql(perception_sql.EXPERT_PANEL_SIGNALS), VOTE_KEY
    )
    assert len(read_saved_rows(spark, tmp_path, "votes")) == 3 * len(
        tables.sql(perception_sql.REGIME_PULSES)
    )


def test_adding_pandas_udf_expert_does_not_affect_other_experts(spark, tables):
    @F.pandas_udf("int")
    def is_above_average(close: pd.Series, average: pd.Series) -> pd.Series:
        return (close > average).astype(int)

    udf_expert = Expert(
        "trend_v9", is_above_average("close_price", "ema_80"), "0.5", reads=("ema_80",)
    )
    signals = collect_records(
        perception.expert_panel_signals(
            spark, tables.path, panel=(MOMENTUM, udf_expert)
        )
    )
    actual, baseline = (
        group_rows(rows, "experto_id")
        for rows in (signals, tables.sql(perception_sql.EXPERT_PANEL_SIGNALS))
    )
    assert_rows_equal(actual["momentum_v1"], baseline["momentum_v1"], KEY)
    assert len(actual["trend_v9"]) == len(
        tables.sql(f"FROM ({perception_sql.HISTORY_BARS}) WHERE close_price > ema_80")
    )


def test_panel_rejects_duplicate_expert_ids(spark, tables):
    with pytest.raises(ValueError, match="must differ"):
        perception.expert_panel_signals(spark, tables.path, panel=(MOMENTUM, MOMENTUM))


def test_noise_quantiles_are_within_rank_tolerance(spark, tables):
    bars_by_regime = group_rows(
        tables.sql(f"FROM ({perception_sql.HISTORY_BARS}) WHERE atr_rel IS NOT NULL"),
        "regime_id",
    )
    rows = collect_records(perception.noise_quantiles(spark, tables.path))
    assert {row["regime_id"]: row["bars"] for row in rows} == {
        regime: len(bars) for regime, bars in bars_by_regime.items()
    }
    for row in rows:
        for percentile in (50, 90, 99):
            values = [bar["atr_rel"] for bar in bars_by_regime[row["regime_id"]]]
            assert_near_quantile(row[f"atr_p{percentile}"], values, percentile / 100)


def test_perception_map_joins_sensors_and_nulls_them_at_low_regime_confidence(
    spark, tables, tmp_path
):
    sensor_cols = "fan_status expansion_ratio slope_angle confluence ignition di_gap resonance".split()
    sensor_cols += "turbulence is_turbulent hollow_move".split()
    sparse_exprs = {
        "structure_break": "coalesce(structure, 'none')",
        "divergence": "coalesce(kind, 'none')",
    }
    masked_exprs = (
        f"if(is_conscious, {sql}, NULL) AS {name}"
        for name, sql in (dict(zip(sensor_cols, sensor_cols)) | sparse_exprs).items()
    )
    query_names = (
        "FAN_STRUCTURE",
        "STRUCTURE_BREAKS",
        "TREND_ENERGY",
        "MOMENTUM_DIVERGENCE",
        "EFFORT_TURBULENCE",
    )
    expected = tables.sql(
        f"""
        SELECT symbol, bar_ts, regime_id, confidence, stability_index, confidence > 0.65 AS is_conscious,
            {", ".join(masked_exprs)}
        FROM ({perception_sql.REGIME_PULSES})
        JOIN ({perception_sql.REGIME_CONSISTENCY}) USING (symbol, bar_ts, regime_id)
        {" ".join(f"LEFT JOIN ({getattr(sensors_sql, name)}) USING (symbol, bar_ts)" for name in query_names)}"""
    )
    assert {row["is_conscious"] for row in expected} == {True, False}
    for _ in range(2):
        assert_rows_equal(
            sensors.perception_map(spark, tables.path, str(tmp_path)), expected, KEY
        )

    files = (tmp_path / "newest" / "v2").glob("*.json")
    snapshots = group_rows(
        [
            json.loads(line)
            for file in files
            for line in file.read_text("utf-8").splitlines()
        ],
        "symbol",
    )
    for symbol, (*_, latest) in group_rows(expected, "symbol", order="bar_ts").items():
        (snapshot,) = snapshots[symbol]
        flattened = (
            snapshot["regime"]
            | snapshot["structure"]
            | snapshot["momentum"]
            | snapshot["volatility"]
        )
        assert_rows_equal(
            [pick_columns(snapshot, *KEY) | flattened],
            [latest | {"bar_ts": f"{latest['bar_ts']:%F %T}"}],
            KEY,
        )
