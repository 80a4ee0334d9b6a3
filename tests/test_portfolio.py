"""Tests for cross-symbol portfolio jobs and tick-level position excursions."""

import math
import random
from datetime import timedelta

import pytest

from barloom.operators import basket
from barloom.operators.bars import get_history_bars
from barloom.operators.correlation import compute_daily_returns, risk_factors
from barloom.plans.broker import position_excursions
from barloom.plans.broker_sql import POSITION_EXCURSIONS
from barloom.plans.portfolio import basket_exit_closes, risk_factor_exposure
from barloom.plans.risk import basket_target
from barloom.plans.risk_sql import SYMBOL_CORRELATION
from barloom.plans.trading_sql import WEIGHTED_CONSENSUS
from barloom.session import materialize
from barloom.sources.tables import read_table
from tests.made_up import START, history_from_closes
from tests.plain import portfolio as plain
from tests.support import (
    Tables,
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
    read_saved_rows,
)

KEY = ("symbol", "bar_ts")
FILL = {"request_id": 1, "magic": 123456, "retcode": 10009}


@pytest.fixture(scope="module")
def consensus(tables):
    return tables.sql(WEIGHTED_CONSENSUS)


def triplicate_symbols(tables: Tables, output_dir) -> Tables:
    """Return tables with three copies of each symbol, since the synthetic data alone misses the basket target."""

    def replicate_rows(table_name: str, id_col: str) -> list[dict]:
        rows = tables.rows(table_name)
        return [
            row | {id_col: 3 * row[id_col] + n, "symbol": row["symbol"] + "'" * n}
            for n in range(3)
            for row in rows
        ]

    inputs = {
        "market_history": replicate_rows("market_history", "row_id"),
        "expert_votes": replicate_rows("expert_votes", "vote_id"),
    }
    return Tables.create(
        output_dir, **inputs, expert_weights=tables.rows("expert_weights")
    )


def test_basket_exit_matches_sequential_reference(spark, tables, tmp_path):
    tables = triplicate_symbols(tables, tmp_path / "input")
    closes, hits = plain.trade_basket(tables.sql(WEIGHTED_CONSENSUS), 8000)
    assert hits
    assert_rows_equal(
        basket_exit_closes(spark, tables.path, str(tmp_path)), closes, KEY
    )
    assert_rows_equal(read_saved_rows(spark, tmp_path, "hits"), hits, ["hit_ts"])
    first_hit_times = {
        daily_hits[0]["hit_ts"]
        for daily_hits in group_rows(hits, "trade_date").values()
    }
    assert first_hit_times == {
        day["hit_ts"] for day in collect_records(basket_target(spark, tables.path))
    } - {None}


def test_many_target_hits_per_day_need_no_extra_passes(
    spark, tables, consensus, tmp_path, monkeypatch
):
    materialized_dfs = []

    def materialize_once(df):
        assert not materialized_dfs
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(basket, "materialize", materialize_once)
    closes, hits = plain.trade_basket(consensus, 20)
    assert max(map(len, group_rows(hits, "trade_date").values())) > 10
    assert_rows_equal(
        basket_exit_closes(spark, tables.path, str(tmp_path), account=1000), closes, KEY
    )
    assert_rows_equal(read_saved_rows(spark, tmp_path, "hits"), hits, ["hit_ts"])


def test_target_hit_closes_losing_and_stale_symbols_then_trading_resumes(
    spark, tmp_path
):
    # The first bar for LATE comes after the first two target hits.
    history = history_from_closes(
        {
            "UP": [100, 130, 160, 200, 240],
            "DOWN": [50, 49],
            "LATE": [None] * 5 + [10, 99],
        }
    )
    tables = Tables.create(
        tmp_path, market_history=history, expert_votes=[], expert_weights=[]
    )
    closes_df = basket_exit_closes(spark, tables.path, account=8900, target_percent=1)
    rows = sorted(
        (row["bar_ts"].minute, row["symbol"], row["orders"], row["final_pnl"])
        for row in collect_records(closes_df)
    )
    assert rows == [
        (2, "DOWN", 2, -1),
        (2, "UP", 2, 90),
        (4, "UP", 2, 120),
        (6, "LATE", 1, 89),
        (6, "UP", 1, 0),
    ]
    assert {row["razon"] for row in collect_records(closes_df)} == {"OBJETIVO_CESTA"}


def test_positions_are_netted_across_transitively_correlated_symbols(
    spark, tables, consensus
):
    expected = plain.factor_exposure(consensus, tables.sql(SYMBOL_CORRELATION))
    assert max(row["members"] for row in expected) > 1
    assert_rows_equal(
        risk_factor_exposure(spark, tables.path),
        expected,
        ("trade_date", "symbol"),
        1e-6,
    )


@pytest.mark.parametrize(
    ("steps", "inverse"), [(4, {"S1", "S3"}), (6, set())], ids=["chain", "half circle"]
)
def test_risk_factors_propagate_membership_and_sign_across_tiles(
    spark, tmp_path, steps, inverse
):
    """Each symbol's returns are phase-shifted 30 degrees from the previous one's, and every other symbol is inverted.

    With six steps the correlations form a cycle with conflicting signs, so no symbol has a unique direction.
    """
    closes = {"LONE": [100 + minute % 2 for minute in range(65)]}
    for step in range(steps):
        prices = closes[f"S{step}"] = [100.0]
        for minute in range(64):
            prices.append(
                prices[-1]
                * (
                    1
                    + (-1) ** step
                    * math.cos(minute * math.pi / 8 + step * math.pi / 6)
                    / 100
                )
            )
    tables = Tables.create(tmp_path, market_history=history_from_closes(closes))
    returns_df = compute_daily_returns(
        get_history_bars(read_table(spark, tables.path, "market_history"))
    )
    actual = {
        row.symbol: (row.factor, row.direction)
        for row in risk_factors(returns_df, 0.7, tile_symbols=2).collect()
    }
    assert actual == {
        f"S{step}": ("S0", -1 if f"S{step}" in inverse else 1)
        for step in range(1, steps)
    }


def test_position_excursions(spark, tables):
    assert_rows_equal(
        position_excursions(spark, tables.path),
        tables.sql(POSITION_EXCURSIONS),
        ["ticket"],
    )


def test_excursions_match_hand_computed_values(spark, tmp_path):
    bids = [50, 10, 12, 9, 12, 11, 9, 0.5]
    ticks = [
        {
            "tick_id": -second,
            "symbol": "A",
            "tick_ts": START + timedelta(seconds=second),
            "bid": bid,
            "ask": bid + 1,
        }
        | {"received_at": START}
        for second, bid in enumerate(bids)
    ]
    fills = [(1, "BUY", 1), (1, "CLOSE_ALL", 7), (2, "SELL", 3), (3, "BUY", 8)]
    replies = [
        FILL
        | {
            "reply_id": reply_id,
            "ticket": ticket,
            "order_kind": kind,
            "symbol": "A",
            "price": 10,
        }
        | {"sent_at": START + timedelta(seconds=second)}
        for reply_id, (ticket, kind, second) in enumerate(fills)
    ]
    tables = Tables.create(tmp_path, ticks=ticks * 2, broker_replies=replies)
    long_row, short_row, unquoted_row = collect_records(
        position_excursions(spark, tables.path).orderBy("ticket")
    )
    metrics = ("quotes", "best_gain", "worst_gain", "max_giveback")
    assert [
        tuple(pick_columns(row, *metrics).values()) for row in (long_row, short_row)
    ] == [(6, 2, -1, 3), (5, 8.5, -3, 3)]
    assert (long_row["best_ts"].second, long_row["worst_ts"].second) == (2, 3)
    assert tuple(pick_columns(unquoted_row, *metrics).values()) == (0, None, None, None)
