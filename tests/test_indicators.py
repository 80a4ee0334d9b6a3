import pytest

from barloom.plans import indicators, indicators_sql
from barloom.sinks.output import Output
from barloom.sources.tables import SchemaError
from tests.plain.indicators import latest_bars_by_series, last_bar
from tests.support import assert_rows_equal, collect_records, read_saved_rows

KEY = ("symbol", "timeframe", "bar_ts")
TOLERANCE = 2e-9


@pytest.mark.parametrize(
    "name",
    [
        "latest_bars",
        "ema_fan",
        "rsi_velocity",
        "macd_line",
        "true_range_atr",
        "adx_dmi",
        "relative_volume",
    ],
)
def test_indicator_matches_sql(spark, tables, name):
    expected = tables.sql(getattr(indicators_sql, name.upper()))
    assert_rows_equal(
        getattr(indicators, name)(spark, tables.path), expected, KEY, TOLERANCE
    )


@pytest.mark.parametrize("name", ["htf_context_join", "cost_veto"])
def test_minute_bar_job_matches_sql(spark, tables, name):
    expected = tables.sql(getattr(indicators_sql, name.upper()))
    assert_rows_equal(
        getattr(indicators, name)(spark, tables.path),
        expected,
        ("symbol", "bar_ts"),
        TOLERANCE,
    )


def test_market_table_is_written_and_overwritten_on_rerun(spark, tables, tmp_path):
    first_run = collect_records(
        indicators.indicator_table(spark, tables.path, str(tmp_path))
    )
    assert_rows_equal(
        first_run, tables.sql(indicators_sql.INDICATOR_TABLE), KEY, TOLERANCE
    )
    indicators.indicator_table(spark, tables.path, str(tmp_path))
    assert_rows_equal(
        read_saved_rows(spark, tmp_path, "market"), first_run, KEY, TOLERANCE
    )


def test_market_table_is_not_written_on_schema_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("id AS poll_id", "'1.5' AS close_price").write.parquet(
        str(tmp_path / "bars.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="symbol should be string but is missing.*close_price should be double",
    ):
        indicators.indicator_table(spark, str(tmp_path), str(tmp_path / "output"))
    assert not Output(spark, str(tmp_path / "output")).has("market")


def test_trailing_indicators_are_recomputed_per_window_frame(spark, tables):
    expected = []
    for (_, timeframe), bars in latest_bars_by_series(
        tables.in_arrival_order("bars")
    ).items():
        for end in range(1, len(bars) + 1):
            frame = bars[max(end - 400, 0) : end]
            expected.append(
                last_bar(frame) | {"timeframe": timeframe, "frame_bars": len(frame)}
            )
    assert_rows_equal(
        indicators.trailing_indicators(spark, tables.path), expected, KEY, TOLERANCE
    )
