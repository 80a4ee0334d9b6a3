"""Tests that ordered streams process rows in ID order, regardless of file order, and never silently drop rows."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barloom.catalog import get_all_jobs
from barloom.operators.groups import fold_rows
from barloom.operators.pieces import SLICES_PER_CHUNK
from barloom.session import BLOCK_ROWS_SETTING
from barloom.sources import bus
from barloom.streaming import risk
from barloom.streaming.perception import momentum_vote_stream
from barloom.streaming.runner import Pace
from tests.made_up import START
from tests.plain import bus as plain
from tests.support import (
    Tables,
    appended,
    assert_rows_equal,
    collect_records,
    run_on_shuffled_files,
    write_rows,
)

BAR_KEY = ("symbol", "bar_ts")


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("history_feed_stream", "market_history", ["row_id"]),
        ("history_replay_stream", "market_history", BAR_KEY),
        ("live_feed_stream", "bars", BAR_KEY),
        ("live_trading_run", "bars", BAR_KEY),
    ],
)
def test_shuffled_micro_batches_match_single_batch(
    spark, tables, tmp_path, name, table, key
):
    job = get_all_jobs()[name]
    expected = collect_records(job(spark, tables.path, str(tmp_path / "at once")))
    job_kwargs = (
        {"model_dir": str(tmp_path / "at once")} if name == "model_vote_stream" else {}
    )
    assert_rows_equal(
        run_on_shuffled_files(spark, job, tables, table, tmp_path, **job_kwargs),
        expected,
        key,
        2e-9,
    )
    assert len(list((tmp_path / "output" / "seen").glob("batch=*"))) == 3
    assert not (tmp_path / "output" / "passed").exists()


def test_late_row_fails_stream_until_quarantined(spark, tmp_path):
    quote = {
        "session_id": 1,
        "symbol": "HOT",
        "topic": bus.MARKET,
        "received_at": START,
        "payload": "{}",
    }
    source_dir = tmp_path / "bus_messages.parquet"
    source_dir.mkdir()

    def write_and_run(name: str, *msg_ids: int, trigger: Pace = Pace()) -> list[int]:
        write_rows(
            source_dir / f"{name}.parquet",
            "bus_messages",
            [quote | {"msg_id": msg_id} for msg_id in msg_ids],
        )
        votes_df = momentum_vote_stream(
            spark, str(tmp_path), str(tmp_path / "output"), trigger
        )
        return sorted(vote.msg_id for vote in votes_df.collect())

    assert write_and_run("first", 1, 3) == [1, 3]
    with pytest.raises(
        StreamingQueryException, match="1 rows came after their successors.*'msg_id': 2"
    ):
        write_and_run("second", 1, 2, 4)
    assert write_and_run("third", 5, trigger=Pace(set_aside_late=True)) == [1, 3, 4, 5]
    assert [
        [row["msg_id"] for row in appended(spark, tmp_path, name)]
        for name in ("passed", "late")
    ] == [[1], [2]]


def make_long_running_session(length: int) -> list[dict]:
    """Generate a session with no consensus messages or model-triggered exits, and a long price slump midway."""
    rng, price = random.Random(7), 1000.0
    events = [(bus.VOTE, {"experto_id": "pattern_v1", "voto": 1, "confianza": 0.34})]
    for step in range(length):
        price += rng.choice((-2.5, -0.25, 0.25, 3)) + {
            length // 3: -900,
            2 * length // 3: 900,
        }.get(step, 0)
        order = {
            "action": "SELL" if rng.random() < 0.1 else "BUY",
            "price_at_entry": price,
        }
        quote = {"Timestamp": "2021-01-01 10:00:00", "Close_Price": price}
        events.append(
            (bus.DECISION, order)
            if step % 9 == 0 or step == length // 3 - 1
            else (bus.MARKET, quote)
        )
    return [
        {
            "msg_id": msg_id,
            "session_id": 1,
            "symbol": "HOT",
            "received_at": START + timedelta(milliseconds=msg_id),
        }
        | {"topic": topic, "payload": json.dumps(fields)}
        for msg_id, (topic, fields) in enumerate(events)
    ]


@pytest.mark.parametrize(
    ("job", "process"),
    [
        (risk.confidence_exit_stream, plain.confidence_exits),
        (risk.risk_manager_stream, plain.risk_reports),
    ],
    ids=["confidence exit", "risk manager"],
)
def test_session_without_split_points_is_folded_in_bounded_chunks(
    spark, default_sizes, tmp_path, monkeypatch, job, process
):
    spark.conf.set(BLOCK_ROWS_SETTING, "16")
    tables = Tables.create(tmp_path, bus_messages=make_long_running_session(6000))
    max_group_sizes = []

    def fold_rows_spy(df, keys, *args, **kwargs):
        max_group_sizes.append(
            df.groupBy(*keys).count().selectExpr("max(count)").first()[0]
        )
        return fold_rows(df, keys, *args, **kwargs)

    monkeypatch.setattr(risk, "fold_rows", fold_rows_spy)
    expected = [row for row in plain.run(process, tables) if "razon" in row]
    assert sum(row["razon"] is not None for row in expected) > 20
    assert_rows_equal(job(spark, tables.path), expected, ["msg_id"])
    assert max(max_group_sizes) <= 16 * SLICES_PER_CHUNK
