"""Tests for the market data, vote and reply streams, each fed in three installments with restarts."""

import json

import pytest

from barloom.plans.trading_sql import TRADE_DECISIONS, WEIGHTED_CONSENSUS
from barloom.sources import bus
from barloom.sources.schemas import MARKET_FIELDS
from barloom.streaming import feeds, feeds_sql, trading
from barloom.streaming.perception import regime_pulse_stream
from tests.plain.indicators import latest_bars_by_series, last_bar, live_feed
from tests.plain.trading import live_consensus, trade
from tests.support import (
    appended,
    assert_rows_equal,
    group_rows,
    pick_columns,
    run_in_installments,
)

BAR_KEY = ("symbol", "bar_ts")
POLLED_BAR_KEY = ("symbol", "timeframe", "bar_ts")
TOLERANCE = 2e-9


@pytest.fixture
def run(spark, tables, tmp_path):
    return lambda job, table, **settings: run_in_installments(
        spark, job, tables, table, tmp_path, **settings
    )


@pytest.fixture(scope="module")
def published(tables):
    return live_feed(tables.in_arrival_order("bars"))


def market_fields(row: dict) -> dict:
    numeric_fields = {
        field: row[field.lower()]
        for field in MARKET_FIELDS
        if row.get(field.lower()) is not None
    }
    return {"Timestamp": f"{row['bar_ts']:%F %T}"} | numeric_fields


def test_history_feed_publishes_every_row_for_downstream_jobs(
    spark, tables, run, tmp_path
):
    expected = [
        pick_columns(row, "row_id", "symbol")
        | {
            "sequence_id": sequence_id,
            "topic": bus.MARKET,
            "market_time": f"{row['bar_ts']:%F %T}",
        }
        | {"payload": market_fields(row)}
        for rows in group_rows(
            tables.in_arrival_order("market_history"), "symbol"
        ).values()
        for sequence_id, row in enumerate(rows, start=1)
    ]
    messages = run(feeds.history_feed_stream, "market_history").toArrow().to_pylist()
    assert_rows_equal(
        [message | {"payload": json.loads(message["payload"])} for message in messages],
        expected,
        ["row_id"],
    )

    (tmp_path / "bus_messages.parquet").symlink_to(tmp_path / "output" / "messages")
    assert regime_pulse_stream(spark, str(tmp_path)).count() == len(expected)


def test_live_feed_uses_bars_as_of_each_poll(spark, run, published, tmp_path):
    assert_rows_equal(
        run(feeds.live_feed_stream, "bars"), published, BAR_KEY, TOLERANCE
    )
    for message in appended(spark, tmp_path, "messages"):
        assert json.loads(message["payload"]) == market_fields(message)


def test_higher_timeframe_context_matches_reference(tables, run):
    series = latest_bars_by_series(
        [poll for poll in tables.in_arrival_order("bars") if poll["timeframe"] == "M15"]
    )
    expected = [
        last_bar(bars[-400:]) | {"frame_bars": len(bars[-400:])}
        for bars in series.values()
    ]
    assert_rows_equal(
        run(feeds.htf_context_upsert, "bars", in_order=False),
        expected,
        ["symbol"],
        TOLERANCE,
    )


@pytest.mark.parametrize("in_order", [True, False], ids=["in order", "shuffled"])
def test_market_table_upsert_handles_late_and_revised_bars(tables, run, in_order):
    market_df = run(feeds.indicator_upsert_stream, "bars", in_order=in_order)
    assert_rows_equal(
        market_df,
        tables.sql(feeds_sql.INDICATOR_UPSERT_STREAM),
        POLLED_BAR_KEY,
        TOLERANCE,
    )


def test_tick_bars_aggregate_each_valid_tick_exactly_once(spark, tables, run, tmp_path):
    bars = run(feeds.tick_bars_stream, "ticks", in_order=False)
    assert_rows_equal(bars, tables.sql(feeds_sql.TICK_BARS_STREAM), POLLED_BAR_KEY)
    invalid_ticks = tables.sql(
        "SELECT DISTINCT * FROM ticks WHERE (bid > 0 AND ask >= bid) IS NOT TRUE"
    )
    assert_rows_equal(
        appended(spark, tmp_path, "quarantine"), invalid_ticks, ["tick_id"]
    )


def test_replay_stream_trades_only_rows_with_newer_bar_timestamp(
    spark, tables, run, tmp_path
):
    rows = tables.in_arrival_order("market_history")
    accepted = []
    latest_ts = {}
    for row in rows:
        if (row["close_price"] or 0) > 0 and (
            row["symbol"] not in latest_ts or row["bar_ts"] > latest_ts[row["symbol"]]
        ):
            latest_ts[row["symbol"]] = row["bar_ts"]
            accepted.append(row)
    filtered_tables = tables.replacing(
        "market_history", accepted, tmp_path / "accepted"
    )
    closes, statuses = trade(filtered_tables.sql(WEIGHTED_CONSENSUS))

    assert_rows_equal(
        run(trading.history_replay_stream, "market_history"), closes, BAR_KEY
    )
    assert_rows_equal(appended(spark, tmp_path, "status"), statuses, BAR_KEY)
    assert_rows_equal(
        appended(spark, tmp_path, "decisions"),
        filtered_tables.sql(TRADE_DECISIONS),
        BAR_KEY,
    )
    ignored_count = sum(
        counts["without_price"] + counts["not_newer"]
        for counts in appended(spark, tmp_path, "ignored")
    )
    assert ignored_count == len(rows) - len(accepted)


def test_live_trading_matches_reference(spark, tables, run, published, tmp_path):
    tradable_bars = [
        bar | {"previous_close": previous_bar.get("close_price")}
        for bars in group_rows(
            [bar for bar in published if bar["close_price"] > 0], "symbol"
        ).values()
        for previous_bar, bar in zip([{}, *bars], bars)
    ]
    closes, statuses = trade(
        live_consensus(tradable_bars, tables.rows("expert_weights"))
    )
    assert closes
    assert_rows_equal(run(trading.live_trading_run, "bars"), closes, BAR_KEY)
    assert_rows_equal(appended(spark, tmp_path, "status"), statuses, BAR_KEY)
