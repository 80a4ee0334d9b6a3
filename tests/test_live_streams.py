"""Tests for streams that use Spark's state store, watermarks and timers, and the tick filter that feeds one of them."""

import json
import re
import threading
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barloom.operators.bars import INDICATOR_INPUTS, get_latest_polled_bars
from barloom.operators.running import compute_indicator_states
from barloom.sinks.folders import Folder
from barloom.sinks.increments import AppendTable, UpsertTable
from barloom.sinks.output import Output
from barloom.sources import bus
from barloom.sources.schemas import INDICATOR_COLUMNS
from barloom.sources.tables import read_table
from barloom.streaming.alarms import silence_alarm_stream
from barloom.streaming.alarms_sql import SILENCE_ALARM_STREAM
from barloom.streaming.matching import pulse_vote_stream
from barloom.streaming.quotes import late_tick_stream, quote_trading_run
from barloom.streaming.quotes_sql import LATE_TICK_STREAM
from barloom.streaming.runner import Pace, TableStream
from tests import made_up
from tests.made_up import START
from tests.plain import live as plain
from tests.plain.indicators import latest_bars_by_series, last_bar
from tests.support import (
    Tables,
    appended,
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
    run_in_installments,
    run_on_shuffled_files,
    get_shuffled_columns,
    write_rows,
)

BAR_KEY = ("symbol", "bar_ts")
ALARM_KEY = ("session_id", "source", "last_seen_at")
ANSWER_KEY = ("pulse_msg_id", "vote_msg_id")
parametrize_delivery_modes = pytest.mark.parametrize(
    "run", [run_in_installments, run_on_shuffled_files], ids=["restarts", "shuffled"]
)


class FakeBus:
    """Writes synthetic messages, given as (seconds after START, session, topic), and runs a job after each file."""

    def __init__(self, spark, job, base_dir):
        self.spark = spark
        self.job = job
        self.folder = base_dir
        self.sent = []
        (base_dir / "bus_messages.parquet").mkdir()

    def deliver(self, *messages: tuple, again: tuple[int, ...] = ()) -> list[dict]:
        first_msg_id = len(self.sent)
        for seconds, session_id, topic in messages:
            envelope = {
                "msg_id": len(self.sent),
                "session_id": session_id,
                "symbol": "HOT",
                "topic": topic,
            }
            payload = json.dumps({"regime_id": 5, "experto_id": "a", "voto": 1})
            self.sent.append(
                envelope
                | {"sequence_id": 1, "received_at": at(seconds), "payload": payload}
            )
        rows = self.sent[first_msg_id:] + [self.sent[msg_id] for msg_id in again]
        write_rows(
            self.folder / "bus_messages.parquet" / f"{first_msg_id}.parquet",
            "bus_messages",
            rows,
        )
        return collect_records(
            self.job(self.spark, str(self.folder), str(self.folder / "output"))
        )


def at(seconds: float):
    return START + timedelta(seconds=seconds)


def read_state_store(spark, base_dir, **options) -> list:
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(str(base_dir / "output" / "progress"))
        .collect()
    )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="module")
def quoted(request, tables, tmp_path_factory):
    if request.config.getoption("--tables"):
        return tables
    return tables.replacing(
        "ticks",
        made_up.generate_handover_ticks(),
        tmp_path_factory.mktemp("quoted") / "tables",
    )


@parametrize_delivery_modes
def test_every_tick_is_accepted_quarantined_or_counted_as_duplicate(
    spark, quoted, tmp_path, run
):
    minute_stats = collect_records(
        run(spark, late_tick_stream, quoted, "ticks", tmp_path)
    )
    input_tables = Tables.create(
        tmp_path / "all", ticks=Tables(tmp_path / "input").rows("ticks")
    )
    assert_rows_equal(
        minute_stats, input_tables.sql(LATE_TICK_STREAM), ("symbol", "minute_ts")
    )
    counts = {
        status: sum(row[status] for row in minute_stats)
        for status in ("accepted", "late", "unsound", "repeats")
    }
    assert all(counts.values()) and sum(counts.values()) == len(
        input_tables.rows("ticks")
    )

    ticks = plain.classify_ticks(quoted)
    accepted = [
        tick | {"reason": "accepted"} for tick in appended(spark, tmp_path, "clean")
    ]
    assert_rows_equal(
        accepted + appended(spark, tmp_path, "set_aside"), ticks, ["tick_id"]
    )
    state_table = UpsertTable(
        Folder(spark, str(tmp_path / "output" / "memory")), ["symbol"]
    )
    assert state_table.read().count() == len(group_rows(ticks, "symbol"))


def test_late_ticks_and_finalized_minutes_match_hand_computed_values(spark, tmp_path):
    quotes = [
        ("A", 130, 1),
        ("A", 10, 1),
        ("A", 9.999, 1),
        ("A", 999, 0),
        ("A", 180, 1),
        ("B", 0, 1),
        ("B", 179.9, 1),
    ]
    ticks = [
        {
            "tick_id": tick_id,
            "symbol": symbol,
            "tick_ts": at(seconds),
            "bid": bid,
            "ask": 1,
            "received_at": START,
        }
        for tick_id, (symbol, seconds, bid) in enumerate([*quotes, ("C", 0, None)])
    ]
    minute_stats = late_tick_stream(
        spark, Tables.create(tmp_path, ticks=ticks + ticks[2:3] * 2).path
    )
    assert [
        tuple(row)
        for row in minute_stats.orderBy("symbol", "minute_ts")
        .drop("minute_ts")
        .collect()
    ] == [
        ("A", 1, 1, 0, 2, True),
        ("A", 1, 0, 0, 0, False),
        ("A", 1, 0, 0, 0, False),
        ("A", 0, 0, 1, 0, False),
        ("B", 1, 0, 0, 0, False),
        ("B", 1, 0, 0, 0, False),
        ("C", 0, 0, 1, 0, False),
    ]


def test_live_bars_resume_from_backfill_across_restarts_and_a_failure(
    spark, quoted, tmp_path, monkeypatch
):
    original_write = AppendTable.write

    def fail_write_once(table, batch_id, df):
        if table.folder.path.endswith("closes") and batch_id == 1:
            monkeypatch.undo()
            raise OSError("the cluster went away")
        original_write(table, batch_id, df)

    def run_with_retry(*args):
        try:
            return quote_trading_run(*args)
        except StreamingQueryException:
            return quote_trading_run(*args)

    monkeypatch.setattr(AppendTable, "write", fail_write_once)
    result = run_in_installments(spark, run_with_retry, quoted, "ticks", tmp_path)
    bars, closes, statuses = plain.simulate_quote_trading(quoted)
    assert closes and AppendTable.write is original_write
    assert_rows_equal(
        result, [pick_columns(bar, *result.columns) for bar in bars], BAR_KEY, 5e-9
    )
    saved_bars = appended(spark, tmp_path, "bars")
    assert_rows_equal(
        *(
            [pick_columns(bar, *BAR_KEY, *INDICATOR_COLUMNS) for bar in rows]
            for rows in (saved_bars, bars)
        ),
        BAR_KEY,
        5e-9,
    )
    assert_rows_equal(appended(spark, tmp_path, "closes"), closes, BAR_KEY)
    assert_rows_equal(appended(spark, tmp_path, "status"), statuses, BAR_KEY)
    assert len(appended(spark, tmp_path, "decisions")) == sum(
        bar["side"] is not None for bar in bars
    )

    assert [
        version.name for version in (tmp_path / "output" / "backfill").glob("v*")
    ] == ["v1"]
    assert max(len(str(row.value)) for row in read_state_store(spark, tmp_path)) < 1500


@pytest.mark.parametrize(
    ("copies", "tick_shuffles"), [(2, 2), (9000, 3)], ids=["few repeats", "a flood"]
)
def test_duplicate_ticks_add_a_shuffle_only_at_high_volume(
    spark, tables, tmp_path, stored_plans, copies, tick_shuffles
):
    ticks = made_up.generate_handover_ticks()
    input_tables = tables.replacing(
        "ticks", ticks + ticks[:1] * copies, tmp_path / "tables"
    )
    result = quote_trading_run(spark, input_tables.path)
    assert_rows_equal(
        result,
        [
            pick_columns(bar, *result.columns)
            for bar in plain.simulate_quote_trading(input_tables)[0]
        ],
        BAR_KEY,
        5e-9,
    )
    assert (
        sum("bid" in columns for columns in get_shuffled_columns(stored_plans()))
        == tick_shuffles
    )


@pytest.mark.parametrize(
    "bids", [[], [None, None, 0, 2]], ids=["no ticks", "unsound ticks"]
)
def test_no_trades_without_valid_ticks(spark, tmp_path, bids):
    ticks = [
        {
            "tick_id": tick_id,
            "symbol": "A",
            "tick_ts": at(600 * tick_id),
            "bid": bid,
            "ask": 1,
            "received_at": START,
        }
        for tick_id, bid in enumerate(bids)
    ]
    tables = Tables.create(tmp_path, ticks=ticks * 2, bars=[], expert_weights=[])
    assert quote_trading_run(spark, tables.path).isEmpty()


def test_backfill_scans_polled_prices_once(spark, tables, tmp_path, stored_plans):
    polls = read_table(spark, tables.path, "bars")
    states = Output(spark, str(tmp_path)).save(
        "states",
        compute_indicator_states(get_latest_polled_bars(polls, *INDICATOR_INPUTS)),
    )
    assert len(re.findall("ReadSchema: .*close_price", "".join(stored_plans()))) == 1
    state_by_series = {
        (row.symbol, row.timeframe): json.loads(row.indicators)
        for row in states.collect()
    }
    for key, series in latest_bars_by_series(tables.in_arrival_order("bars")).items():
        assert state_by_series[key]["bars"] == len(series)
        assert state_by_series.pop(key)["averages"]["ema_320"] == pytest.approx(
            last_bar(series)["ema_320"], abs=5e-9
        )
    assert not state_by_series


def test_polling_keeps_both_streams_active_until_one_is_stopped(
    spark, quoted, tmp_path
):
    args = (spark, quoted.path, str(tmp_path / "output"), Pace(poll_seconds=1))
    job_thread = threading.Thread(target=quote_trading_run, args=args, daemon=True)
    job_thread.start()
    _, _, statuses = plain.simulate_quote_trading(quoted)
    deadline = time.monotonic() + 300
    status_dir = tmp_path / "output" / "status"
    while job_thread.is_alive() and time.monotonic() < deadline:
        if any(status_dir.glob("batch=*")) and len(
            appended(spark, tmp_path, "status")
        ) >= len(statuses):
            break
        time.sleep(1)
    streams = spark.streams.active
    streams[0].stop()
    job_thread.join(60)
    assert len(streams) == 2 and not job_thread.is_alive() and not spark.streams.active
    assert_rows_equal(appended(spark, tmp_path, "status"), statuses, BAR_KEY)


@parametrize_delivery_modes
def test_alarms_are_independent_of_delivery_mode(spark, tables, tmp_path, run):
    alarms = run(spark, silence_alarm_stream, tables, "bus_messages", tmp_path)
    assert_rows_equal(alarms, tables.sql(SILENCE_ALARM_STREAM), ALARM_KEY)


def test_messages_from_other_sessions_trigger_alarm_for_silent_session(spark, tmp_path):
    fake_bus = FakeBus(spark, silence_alarm_stream, tmp_path)

    def send_and_get_alarms(*heartbeats: tuple) -> list[tuple]:
        rows = fake_bus.deliver(
            *((*heartbeat, "any topic") for heartbeat in heartbeats)
        )
        return sorted(
            (row["last_seen_at"], row["cleared_at"])
            for row in rows
            if row["session_id"] == 1
        )

    assert send_and_get_alarms((0, 1), (150, 2)) == []
    assert send_and_get_alarms((150.000001, 2)) == [(at(0), None)]
    assert send_and_get_alarms((1000, 2)) == [(at(0), None)]
    assert (
        sum(row["session_id"] == 1 for row in appended(spark, tmp_path, "alarms")) == 1
    )
    # Late heartbeats retract the alarm, and further ones split the gap that replaced it.
    assert send_and_get_alarms((100, 1), (900, 1)) == [(at(100), at(900))]
    assert send_and_get_alarms((250, 1), (500, 1), (-200, 1)) == [
        (at(-200), at(0)),
        (at(250), at(500)),
        (at(500), at(900)),
    ]


@parametrize_delivery_modes
def test_pulse_vote_join_matches_reference(spark, tables, tmp_path, run):
    expected = plain.match_pulse_votes(tables)
    assert {row["in_time"] for row in expected} == {True, False, None}
    assert_rows_equal(
        run(spark, pulse_vote_stream, tables, "bus_messages", tmp_path),
        expected,
        ANSWER_KEY,
    )
    matched_rows = [row for row in expected if row["vote_msg_id"] is not None]
    assert_rows_equal(appended(spark, tmp_path, "answers"), matched_rows, ANSWER_KEY)


def test_message_log_reuses_pulse_and_vote_scans(spark, tables, monkeypatch):
    original_start, queries = TableStream.start, []

    def start_and_capture_query(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(TableStream, "start", start_and_capture_query)
    assert_rows_equal(
        pulse_vote_stream(spark, tables.path),
        plain.match_pulse_votes(tables),
        ANSWER_KEY,
    )
    rows_scanned = sum(
        batch.numInputRows for query in queries for batch in query.recentProgress
    )
    assert 0 < rows_scanned <= 2 * len(tables.rows("bus_messages"))


def test_invalid_messages_are_dropped_before_deduplication_and_join(spark, tmp_path):
    # The payloads are synthetic, and some are deliberately malformed.
    vote = '{"experto_id": "a", "voto": 1}'
    events = [
        (0, bus.PULSE, 1, None),
        (0, bus.PULSE, 1, '{"regime_id": 5}'),
        (1, bus.VOTE, 1, '{"experto_id": "a", "voto": "1"}'),
        (1, bus.VOTE, 1, vote),
        (2, bus.PULSE, None, "{}"),
        (3, bus.VOTE, None, vote),
        (4, bus.VOTE, 1, vote[:-1]),
        (5, bus.PULSE, 1, ""),
        (6, None, 1, vote),
    ]
    envelope = {"session_id": 1, "symbol": "A", "received_at": START}
    messages = [
        envelope | dict(zip(("msg_id", "topic", "sequence_id", "payload"), event))
        for event in events
    ]
    result = pulse_vote_stream(
        spark, Tables.create(tmp_path, bus_messages=messages * 2).path
    )
    assert sorted(result.select(*ANSWER_KEY, "regime_id", "voto").collect()) == [
        (0, 1, 5, 1),
        (2, None, None, None),
    ]


def test_pulse_vote_join_returns_no_rows_for_empty_input(spark, tmp_path):
    assert pulse_vote_stream(
        spark, Tables.create(tmp_path, bus_messages=[]).path
    ).isEmpty()


def test_watermark_evicts_state_and_late_messages_are_recorded(spark, tmp_path):
    fake_bus = FakeBus(spark, pulse_vote_stream, tmp_path)

    def send_and_get_pairs(
        *messages: tuple, again: tuple[int, ...] = ()
    ) -> list[tuple]:
        rows = fake_bus.deliver(
            *((seconds, 1, topic) for seconds, topic in messages), again=again
        )
        return sorted(
            (row["pulse_msg_id"], row["vote_msg_id"], row["delay_s"]) for row in rows
        )

    def read_saved_ids(table: str, column: str) -> list[int]:
        return sorted(row[column] for row in appended(spark, tmp_path, table))

    assert send_and_get_pairs((0, bus.PULSE)) == [(0, None, None)]
    assert send_and_get_pairs((10, bus.VOTE), (10.000001, bus.VOTE), again=(0, 1)) == [
        (0, 1, 10.0)
    ]
    # The votes stop, so the pulses alone advance the watermark.
    assert (
        len(send_and_get_pairs(*((100 * step, bus.PULSE) for step in range(1, 51))))
        == 51
    )
    assert read_saved_ids("unanswered", "pulse_msg_id") == list(range(3, 52))
    assert [
        len(read_state_store(spark, tmp_path, joinSide=side))
        for side in ("left", "right")
    ] == [1, 0]
    assert (
        sum(
            len(read_state_store(spark, tmp_path, operatorId=operator_id))
            for operator_id in (1, 2)
        )
        <= 2
    )

    assert send_and_get_pairs((95, bus.VOTE), (20, bus.PULSE), again=(0, 1))[:3] == [
        (0, 1, 10.0),
        (3, 53, -5.0),
        (4, None, None),
    ]
    assert read_saved_ids("late", "msg_id") == [53, 54]
    assert read_saved_ids("answers", "vote_msg_id") == [1, 1, 2, 53]
