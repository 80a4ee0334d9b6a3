"""Tests for the bus streaming jobs, each fed in three installments with a restart after every one."""

import csv
import json
from datetime import timedelta

import pytest
from barloom.sources import bus
from barloom.sources.schemas import TABLE_SCHEMAS
from barloom.streaming import deciding, perception, risk, safety
from tests.made_up import START
from tests.plain import bus as plain
from tests.support import (
    Tables,
    appended,
    assert_rows_equal,
    group_rows,
    pick_columns,
    run_in_installments,
)

KEY = ["msg_id"]


@pytest.fixture
def run(spark, tables, tmp_path):
    return lambda job, **settings: run_in_installments(
        spark, job, tables, "bus_messages", tmp_path, **settings
    )


@pytest.fixture
def assert_published(spark, tmp_path):
    """Assert that a table holds one message per expected row, with that row's values as its payload."""

    def check(table: str, topic: str, expected: list[dict], **column_overrides: str):
        messages = {
            message["msg_id"]: message for message in appended(spark, tmp_path, table)
        }
        assert len(messages) == len(expected)
        columns = {
            field: column_overrides.get(field, bus.column_name(field))
            for field in bus.TOPIC_FIELDS[topic]
        }
        for row in expected:
            fields = {
                field: row[column]
                for field, column in columns.items()
                if row.get(column) is not None
            }
            assert (
                messages[row["msg_id"]]["topic"],
                json.loads(messages[row["msg_id"]]["payload"]),
            ) == (topic, fields)

    return check


@pytest.mark.parametrize(
    ("job", "process", "topic"),
    [
        (perception.regime_pulse_stream, plain.regime_pulses, bus.PULSE),
        (perception.noise_gate_stream, plain.noise_verdicts, bus.NOISE),
        (perception.guardian_vote_stream, plain.guardian_votes, bus.VOTE),
        (perception.momentum_vote_stream, plain.momentum_votes, bus.VOTE),
    ],
    ids=["regime", "noise", "guardian", "momentum"],
)
def test_perception_stream_matches_reference(
    tables, run, assert_published, job, process, topic
):
    expected = plain.run(process, tables)
    assert_rows_equal(run(job), expected, KEY, tolerance=0)
    assert_published("messages", topic, expected)


def test_executor_matches_reference(tables, run, assert_published):
    expected = plain.run(
        plain.consensus_states, tables, tables.rows("reputation_files")
    )
    assert_rows_equal(run(deciding.executor_stream), expected, KEY)
    assert_published("states", bus.CONSENSUS, expected, consenso_actual="consenso")
    decisions = [row for row in expected if row["side"]]
    assert_published(
        "decisions",
        bus.DECISION,
        decisions,
        action="side",
        price_at_entry="close_price",
        regime="regime_id",
    )


def test_weights_are_cached_until_a_new_file_arrives(spark, tmp_path):
    def append_reputation_file(version_id: int, matrix_json: str):
        file_df = spark.createDataFrame(
            [(version_id, START, matrix_json)], TABLE_SCHEMAS["reputation_files"]
        )
        file_df.coalesce(1).write.parquet(
            str(tmp_path / "reputation_files.parquet"), mode="append"
        )

    append_reputation_file(1, '{"5": {"pattern_v1": 2}}')
    read_weights = deciding.make_reputation_reader(spark, str(tmp_path))
    assert read_weights() is read_weights()
    append_reputation_file(2, r'{"5": {"pattern_v1": 3, "half\ud800": 4}}')
    weights = (
        read_weights().select("version_id", "regime", "experto_id", "weight").collect()
    )
    assert sorted(weights) == [
        (1, "5", "pattern_v1", 2),
        (2, "5", "half?", 4),
        (2, "5", "pattern_v1", 3),
    ]


def test_risk_manager_matches_reference(tables, run, assert_published):
    reports = plain.run(plain.risk_reports, tables)
    closes = [row for row in reports if "razon" in row]
    assert len({close["razon"] for close in closes}) == 4
    assert_rows_equal(run(risk.risk_manager_stream), closes, KEY)
    assert_published("results", bus.RESULT, closes)
    assert_published(
        "status", bus.STATUS, [row for row in reports if "razon" not in row]
    )


def test_loss_limit_persists_across_restarts_until_next_day(spark, tables, tmp_path):
    # A synthetic session that loses 4,000 repeatedly, except when the loss limit blocks trading.
    losing_trade = [
        (bus.DECISION, {"action": "BUY", "price_at_entry": 5000}),
        (bus.CONSENSUS, {"Close_Price": 1000, "consenso_actual": 0}),
    ]
    events = [
        message
        for day, repeats in (("01", 70), ("02", 20))
        for message in [
            (bus.MARKET, {"Timestamp": f"2021-01-{day} 10:00:00", "Close_Price": 1000}),
            *losing_trade,
        ]
        * repeats
    ]
    messages = [
        {"msg_id": msg_id, "session_id": 1, "symbol": "HOT", "received_at": START}
        | {"topic": topic, "payload": json.dumps(fields)}
        for msg_id, (topic, fields) in enumerate(events)
    ]
    input_tables = tables.replacing("bus_messages", messages, tmp_path / "session")
    closes = run_in_installments(
        spark, risk.risk_manager_stream, input_tables, "bus_messages", tmp_path
    )
    assert sorted(close.msg_id for close in closes.collect()) == [
        2,
        5,
        8,
        212,
        215,
        218,
    ]
    statuses = [
        row for row in plain.run(plain.risk_reports, input_tables) if "razon" not in row
    ]
    assert_rows_equal(
        [
            pick_columns(row, *statuses[0])
            for row in appended(spark, tmp_path, "status")
        ],
        statuses,
        KEY,
    )


def test_confidence_exit_matches_reference(spark, tables, run, tmp_path):
    expected = plain.run(plain.confidence_exits, tables)
    assert len({row["razon"] for row in expected}) == 4
    assert_rows_equal(run(risk.confidence_exit_stream), expected, KEY)
    reported = {
        row["msg_id"]: json.loads(row["payload"])["open_orders"]
        for row in appended(spark, tmp_path, "status")
    }
    assert reported == {row["msg_id"]: row["open_orders"] for row in expected}


@pytest.mark.parametrize(
    ("job", "process", "late_topic"),
    [
        (risk.confidence_exit_stream, plain.confidence_exits, bus.MARKET),
        (risk.risk_manager_stream, plain.risk_reports, bus.DECISION),
    ],
    ids=["orders pile up unquoted", "quotes without orders"],
)
def test_risk_streams_handle_late_starting_topic(
    spark, tables, tmp_path, job, process, late_topic
):
    all_messages = tables.in_arrival_order("bus_messages")
    midpoint_id = all_messages[len(all_messages) // 2]["msg_id"]
    messages = [
        message
        for message in all_messages
        if message["topic"] != late_topic or message["msg_id"] > midpoint_id
    ]
    input_tables = tables.replacing("bus_messages", messages, tmp_path / "tapped")
    expected = [row for row in plain.run(process, input_tables) if "razon" in row]
    assert_rows_equal(job(spark, input_tables.path), expected, KEY)


def test_decisions_pause_while_a_monitored_topic_is_silent(
    spark, tables, run, tmp_path
):
    expected, payloads = [], {}
    for messages in group_rows(
        tables.in_arrival_order("bus_messages"), "session_id"
    ).values():
        last_seen = {}
        for message in messages:
            now, side = message["received_at"], (plain.parse_fields(message) or {}).get(
                "action"
            )
            if message["topic"] in bus.MONITORED_TOPICS:
                last_seen[message["topic"]] = max(
                    last_seen.get(message["topic"], now), now
                )
            elif message["topic"] == bus.DECISION and side in ("BUY", "SELL"):
                ages = {
                    topic: (now - seen_at).total_seconds()
                    for topic, seen_at in last_seen.items()
                }
                silent_topics = sorted(
                    topic for topic, age in ages.items() if age > 150
                )
                verdict = {
                    "side": side,
                    "silent_topics": silent_topics,
                    "max_age_s": max(ages.values(), default=None),
                }
                expected.append(
                    pick_columns(message, "msg_id", "session_id")
                    | verdict
                    | {"paused": bool(silent_topics)}
                )
                payloads[message["msg_id"]] = message["payload"]
    assert_rows_equal(run(safety.silence_veto_stream), expected, KEY)
    for table, is_paused in (("decisions", False), ("paused", True)):
        expected_payloads = {
            row["msg_id"]: payloads[row["msg_id"]]
            for row in expected
            if row["paused"] == is_paused
        }
        assert expected_payloads and expected_payloads == {
            row["msg_id"]: row["payload"] for row in appended(spark, tmp_path, table)
        }


def test_silence_veto_matches_hand_computed_values(spark, tmp_path):
    events = [
        (0, bus.DECISION),
        (0, bus.PULSE),
        (150, bus.DECISION),
        (150.5, bus.DECISION),
        (160, bus.PULSE),
    ]
    events += [(20, bus.PULSE), (159, bus.DECISION)]
    messages = [
        {
            "msg_id": msg_id,
            "session_id": 1,
            "symbol": "A",
            "received_at": START + timedelta(seconds=seconds),
        }
        | {
            "topic": topic,
            "payload": '{"action": "BUY"}' if topic == bus.DECISION else None,
        }
        for msg_id, (seconds, topic) in enumerate(events)
    ]
    verdicts = safety.silence_veto_stream(
        spark, Tables.create(tmp_path, bus_messages=messages).path
    )
    assert verdicts.orderBy("msg_id").select(
        "silent_topics", "max_age_s"
    ).collect() == [
        ([], None),
        ([], 150),
        ([bus.PULSE], 150.5),
        ([], -1),
    ]


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (
            '{"voto":1,"experto_id":"a","meta":{"x":{"k":1,"k":2}}}',
            (True, "a", 1, None, None),
        ),
        ('{"meta":[{"k":1,"k":2}],"voto":0,"voto":-1}', (True, None, -1, None, None)),
        ('{"voto":1,"confianza":1e400}', (True, None, 1, None, None)),
        ('{"voto":1,"voto":1}, {}', (False, None, None, None, None)),
    ],
)
def test_invalid_field_does_not_affect_other_fields(spark, payload, expected):
    message_df = spark.createDataFrame(
        [(bus.VOTE, payload)], "topic string, payload string"
    )
    assert (
        tuple(
            bus.decode(
                message_df, {bus.VOTE: ("experto_id", "voto", "confianza", "meta")}
            ).first()
        )[1:]
        == expected
    )
