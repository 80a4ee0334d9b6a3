"""Generate small input tables covering edge cases. All data is synthetic, including the malformed text."""

import json
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from barloom.sources import bus
from barloom.sources.schemas import (
    EMA_SPANS,
    MARKET_COLUMNS,
    MARKET_FIELDS,
    REGIME_PROBABILITY_COLUMNS,
)

# A Saturday evening, shortly before a daylight saving time transition in the test session's time zone.
START = datetime(2021, 3, 13, 21, 0, tzinfo=UTC)
MINUTE, DAY = timedelta(minutes=1), 1440
EXPERTS = (
    "pattern_v1",
    "pattern_v2",
    "Pattern_V1",
    "pattern_v1 ",
    "señal_🚀",
    "momentum_v1",
)

# Symbol -> (initial price, volatility, bar offsets in minutes from START).
SERIES = {
    "HOT": (
        60_000,
        0.002,
        [*range(420), *range(DAY + 100, DAY + 400), *range(400 * DAY, 400 * DAY + 60)],
    ),
    "TWIN": (9_000, 0.001, [*range(60, 400), *range(DAY + 120, DAY + 330)]),
    "ÜMLAUT €": (0.8, 0.0005, [minute for minute in range(100, 330) if minute % 17]),
    "hot": (
        2_500,
        0.01,
        [
            day * DAY + 177 + minute
            for day in range(40)
            for minute in range(0, day % 4 * 4 + 1, 2)
        ],
    ),
    "FLAT": (100, 0, list(range(120, 260))),
    "ONE": (5, 0.001, [10]),
}

_EDGE_CASE_AMOUNTS = [-0.004, 0.125, 2.675, -1234.5]


def generate_all_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    history = _generate_history(rng)
    return {
        "market_history": history,
        "history_csv": _generate_csv_lines(rng, history),
        "expert_votes": _votes(rng, history),
        "expert_weights": _generate_weights(rng),
        "bars": _generate_polls(rng),
        "ticks": _generate_ticks(rng),
        "bus_messages": _generate_messages(rng),
        "broker_replies": _generate_replies(rng),
        "reputation_files": _generate_reputation_files(rng),
        "threshold_trials": _generate_threshold_trials(rng),
        "label_trials": [
            {"trial_id": 7, "ventana": 15, "horizonte": 20, "mult_atr": 0.8},
            {"trial_id": 2, "ventana": 90, "horizonte": 3, "mult_atr": 2.5},
            {"trial_id": 1, "ventana": 15, "horizonte": 800, "mult_atr": 1.0},
        ],
    }


def history_from_closes(closes: dict[str, list[float]]) -> list[dict]:
    """Build minimal history rows from each symbol's close prices at one-minute intervals."""
    bars = [
        (symbol, START + index * MINUTE, close)
        for symbol in closes
        for index, close in enumerate(closes[symbol])
    ]
    return [
        dict(zip(("row_id", "symbol", "bar_ts", "close_price"), (row_id, *bar)))
        for row_id, bar in enumerate(bars)
    ]


def generate_handover_ticks() -> list[dict]:
    """Generate tick series that cross midnight and overlap the polled bars, start after them or have no polled bars."""
    rng, rows = random.Random(12), []
    series = [
        ("HOT", 95_000, 0.0004, 3 * DAY + 440),
        ("STALLS", 1.2, 0.001, DAY + 100),
        ("NEW", 800_000, 0.0003, 100),
    ]
    for symbol, initial_price, volatility, start_minute in series:
        minutes = [
            *range(start_minute, start_minute + 90),
            *range(start_minute + DAY, start_minute + DAY + 40),
        ]
        for minute, price in zip(
            minutes, _random_walk(rng, initial_price, volatility, minutes)
        ):
            for _ in range(rng.choice([0, 1, 3, 4, 6])):
                tick_ts = START + timedelta(
                    minutes=minute,
                    seconds=rng.choice([0, 0, 20, 59.5, -100, -120, -121, -900]),
                )
                bid = round(price * rng.gauss(1, volatility / 4), 5)
                ask = rng.choice(
                    [bid] * 10 + [round(bid * 1.0001, 5)] * 10 + [None, bid / 2]
                )
                tick = {
                    "symbol": symbol,
                    "tick_ts": tick_ts,
                    "bid": bid,
                    "ask": ask,
                    "received_at": tick_ts,
                }
                rows.append((minute - start_minute, tick))
    return _assign_ids_and_shuffle(
        rng,
        [row for _, row in sorted(rows, key=lambda row: row[0])],
        "tick_id",
        repeats=0.05,
    )


def _assign_ids_and_shuffle(
    rng: random.Random, rows: list[dict], id_column: str, repeats: float = 0
) -> list[dict]:
    """Assign increasing IDs with gaps, duplicate each row with probability `repeats` and shuffle the result."""
    next_id = 10**12
    for row in rows:
        row[id_column] = next_id = next_id + rng.choice([1, 1, 7, 10**6])
    rows = rows + [row for row in rows if rng.random() < repeats]
    rng.shuffle(rows)
    return rows


def _random_walk(
    rng: random.Random, price: float, volatility: float, minutes: list[int]
) -> Iterator[float]:
    """Yield prices with autocorrelated drift and returns that are correlated across symbols."""
    drift = 0.0
    for minute in minutes:
        drift = 0.9 * drift + rng.gauss(0, 0.15)
        price *= 1 + volatility * (
            drift + random.Random(minute).gauss(0, 1) + rng.gauss(0, 0.3)
        )
        yield round(price, 5 if price < 10 else 3)


def _generate_market_row(
    rng: random.Random, price: float, emas: dict, randomize: bool
) -> dict:
    def sample_indicator(low: float, high: float, *edge_cases: float) -> float:
        if not randomize:
            return edge_cases[0]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.15
            else round(rng.uniform(low, high), 6)
        )

    for span in EMA_SPANS:
        emas[span] = emas.get(span, price) + 2 / (span + 1) * (
            price - emas.get(span, price)
        )
    row = {
        "close_price": price,
        **{f"ema_{span}": round(ema, 6) for span, ema in emas.items()},
        "ema_princ": round(emas[20], 6),
        "ema_princ_slope": sample_indicator(-2, 2, 0.0),
        "rsi_val": sample_indicator(10, 90, 50.0, 30.0, 70.0),
        "rsi_velocidad": sample_indicator(-9, 9, 0.1),
        "macd_val": sample_indicator(-3, 3, 0.0),
        "di_plus": sample_indicator(5, 50, 20.1),
        "di_minus": sample_indicator(5, 50, 20.1),
        "adx_val": sample_indicator(10, 70, 25.0, 26.5, 27.5),
        "adx_diff": sample_indicator(-2, 2, 0.0),
        "atr_act": round(price * sample_indicator(0.0002, 0.002, 0.0), 5),
        "atr_rel": sample_indicator(
            0.0001, 0.0022, 0.0008, 0.0015, 0.0018, 0.003, 0.0031, 0.0007995, 0.0012345
        ),
        "volumen_relativo": sample_indicator(0.2, 3, 1.0),
        "sl_factor_atr": rng.choice([0.0, 1.5, 2.0, 2.5, 3.0]),
        **{
            name: (
                rng.choice([0.0, 0.1, 0.2, 0.5, 0.65, 0.7, None]) if randomize else None
            )
            for name in REGIME_PROBABILITY_COLUMNS
        },
    }
    if randomize and rng.random() < 0.04:
        row[rng.choice(MARKET_COLUMNS)] = rng.choice([None, 0.0])
    return row


def _generate_history(rng: random.Random) -> list[dict]:
    arrivals = []
    for symbol, (initial_price, volatility, minutes) in SERIES.items():
        emas = {}
        for minute, price in zip(
            minutes, _random_walk(rng, initial_price, volatility, minutes)
        ):
            row = {"symbol": symbol, "bar_ts": START + minute * MINUTE}
            row |= _generate_market_row(rng, price, emas, volatility > 0) | (
                {"ema_10": 0.0} if minute == 70 else {}
            )
            arrivals.append(
                (minute + (rng.randint(2, 300) if rng.random() < 0.03 else 0), row)
            )
            if volatility and rng.random() < 0.04:
                corrected_price = rng.choice(
                    [price, round(price * 1.001, 3), 0.0, -1.0, None]
                )
                arrivals.append((minute + 301, row | {"close_price": corrected_price}))
    arrivals.append((0, {"symbol": "PRICELESS", "bar_ts": START}))
    return _assign_ids_and_shuffle(
        rng,
        [row for _, row in sorted(arrivals, key=lambda arrival: arrival[0])],
        "row_id",
    )


def _generate_csv_lines(rng: random.Random, history: list[dict]) -> list[dict]:
    def make_line(timestamp: str = "2021-03-14 02:30:00", cell: str = "1.5") -> str:
        return ",".join(
            [timestamp, cell, *(str(rng.randint(0, 99)) for _ in range(25)), cell]
        )

    timestamps = [
        " 2020-02-29 00:00:00 ",
        "2021-02-29 00:00:00",
        "2021-3-14 02:30:00",
        "2021-03-14T02:30:00",
        "",
    ]
    timestamps += [
        "2021-03-14 24:00:00",
        "2021-03-14 23:59:60",
        "0000-01-01 00:00:00",
        "2021-03-14 02:30:00.5",
        "timestamp",
    ]
    cells = [
        "",
        "  ",
        " -2. ",
        "+.5",
        "1E-3",
        "1e",
        "1e999",
        "NaN",
        "inf",
        "1d",
        "0x10",
        "1_0",
    ]
    cells += ["１２", "\t1", "1\n", '"1"']
    lines = [
        None,
        "",
        "   ",
        ",".join(["Timestamp", *MARKET_FIELDS]),
        " Timestamp ",
        "Timestamps,1",
        "\t",
        ",",
    ]
    lines += [
        make_line() + ",",
        make_line()[:40],
        make_line() + make_line(),
        make_line(cell="1,5"),
        *map(make_line, timestamps),
    ]
    lines += [make_line(cell=cell) for cell in [*cells, ".", "-", "1 2"]]
    rows = [{"symbol": "HOT", "raw_line": text} for text in lines]
    for existing_bar in rng.choices(history[:15], k=25):
        rows.append(
            {
                "symbol": existing_bar["symbol"],
                "raw_line": make_line(
                    f"{existing_bar['bar_ts']:%F %T}", rng.choice(cells)
                ),
            }
        )
    return _assign_ids_and_shuffle(rng, rows, "line_id")


def _votes(rng: random.Random, history: list[dict]) -> list[dict]:
    rows, current_votes = [], {}
    for bar in sorted(history, key=lambda bar: bar["row_id"]):
        for expert, vote_probability in zip(
            (*EXPERTS, None), (0.8, 0.6, 0.02, 0.02, 0.05, 0.01, 0.02)
        ):
            if bar["symbol"] == "FLAT" or rng.random() > vote_probability:
                continue
            voter_key = (bar["symbol"], expert)
            if voter_key not in current_votes or rng.random() < 0.12:
                current_votes[voter_key] = rng.choice([-1, 0, 1])
            vote = {
                "symbol": bar["symbol"],
                "bar_ts": bar["bar_ts"] - rng.choice([0] * 18 + [1, 2000]) * MINUTE,
                "experto_id": expert,
                "voto": current_votes[voter_key],
                "confianza": rng.choice([0.0, 0.25, 0.5, 0.75, 1.0]),
                "meta": rng.choice([None, 'a note, with "quotes"\nand two lines']),
            }
            invalid_overrides = [
                {"voto": 2},
                {"voto": None},
                {"bar_ts": None},
                {"confianza": 1.01},
                {"confianza": None},
            ]
            rows.append(
                vote | (rng.choice(invalid_overrides) if rng.random() < 0.06 else {})
            )
    return _assign_ids_and_shuffle(rng, rows, "vote_id", repeats=0.05)


def _generate_weights(rng: random.Random) -> list[dict]:
    return [
        {
            "regime": regime,
            "experto_id": expert,
            "weight": rng.choice([0.0, 0.25, 0.285, 0.75, 0.745, 1.05, 1.5]),
        }
        for regime in ("0", "1", "2", "3", "5", "6", "05", "none")
        for expert in (*EXPERTS, "guardian_vestibular_v1", "retired")
        if rng.random() < 0.7
    ]


def _generate_polls(rng: random.Random) -> list[dict]:
    series = [
        (
            "HOT",
            "M1",
            95_000,
            [*range(700), *range(DAY + 170, DAY + 190), *range(3 * DAY, 3 * DAY + 450)],
        ),
        ("HOT", "M15", 95_000, list(range(-450 * 15, 600, 15))),
        ("STALLS", "M1", 1.2, list(range(520))),
        ("STALLS", "M15", 1.2, list(range(30, 200, 15))),
        (
            "SPARSE",
            "M1",
            40,
            [day * DAY + minute for day in range(30) for minute in range(2)],
        ),
        ("ONE", "M15", 7, [0]),
    ]
    arrivals = []
    for symbol, timeframe, initial_price, minutes in series:
        prices = list(_random_walk(rng, initial_price, 0.0005, minutes))
        for index, minute in enumerate(minutes):
            is_flat = symbol == "STALLS" and index >= 60
            for version in range(rng.choice([1] * 9 + [3])):
                close = (
                    prices[60]
                    if is_flat
                    else round(prices[index] * (1 + version / 5000), 5)
                )
                max_deviation = 0 if is_flat else close * 0.0004
                poll = {
                    "symbol": symbol,
                    "timeframe": timeframe,
                    "epoch_s": int((START + minute * MINUTE).timestamp()),
                    "open_price": close,
                    "high_price": round(close + max_deviation * rng.random(), 5),
                    "low_price": round(close - max_deviation * rng.random(), 5),
                    "close_price": 0.0 if symbol == "SPARSE" and index == 30 else close,
                    "tick_volume": 0 if is_flat else rng.randint(0, 50),
                    "spread": rng.choice(
                        [
                            None,
                            0.0,
                            round(max_deviation / 8, 6),
                            round(max_deviation / 4, 6),
                        ]
                    ),
                }
                delay = (
                    rng.choice([0.5, 3, 380, 4000])
                    if version or rng.random() < 0.04
                    else 0
                )
                arrivals.append((minute + delay, poll))
    return _assign_ids_and_shuffle(
        rng,
        [poll for _, poll in sorted(arrivals, key=lambda arrival: arrival[0])],
        "poll_id",
    )


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for step in range(1500):
        received_at = START + timedelta(seconds=300 + step // 3 * 7.25)
        bid = round(100 + rng.gauss(0, 1), 2)
        tick = {
            "symbol": rng.choice(["HOT", "HOT", "TWIN"]),
            "tick_ts": received_at
            - timedelta(milliseconds=rng.choice([0, 0, 0.5, 40, -300, 900_000])),
            "bid": bid,
            "ask": round(bid + rng.choice([0, 0.01, 0.02, 0.3]), 2),
            "received_at": received_at,
        }
        invalid_overrides = [
            {"bid": None},
            {"ask": None},
            {"bid": 0.0},
            {"ask": bid - 1},
        ]
        rows.append(
            tick | (rng.choice(invalid_overrides) if rng.random() < 0.05 else {})
        )
    return _assign_ids_and_shuffle(rng, rows, "tick_id", repeats=0.05)


def _generate_payload(
    rng: random.Random, topic: str, timestamp: str, price: float, direction: int
) -> dict:
    regime = rng.choice([0, 1, 5, 6, 9])
    side = "BUY" if direction > 0 else "SELL"
    market_row = _generate_market_row(rng, price, {}, True)
    return {"Timestamp": timestamp} | {
        bus.MARKET: {field: market_row[field.lower()] for field in MARKET_FIELDS},
        bus.PULSE: {"Close_Price": price, "regime_id": regime, "confidence": 0.4},
        bus.NOISE: {
            "noise_level": 1e-05,
            "is_stable": rng.random() < 0.5,
            "action_potential": 1,
        },
        bus.VOTE: {
            "experto_id": rng.choice(
                [*EXPERTS, "pattern_v1", "pattern_v1", "guardian_vestibular_v1"]
            ),
            "voto": rng.choice([-1, 0, 1, direction, direction, 3]),
            "confianza": rng.choice([0.29, 0.3, 0.39, 0.4, 0.7, 0.8, 1]),
        },
        bus.CONSENSUS: {
            "regime_id": regime,
            "Close_Price": price,
            "consenso_actual": direction * rng.choice([1, 0.9, 0.8, 2, 0.2837, 0.28]),
        },
        bus.DECISION: {
            "action": rng.choice([side] * 8 + ["BUY", "CLOSE_ALL", "buy"]),
            "price_at_entry": price,
            "regime": regime,
            "consenso": rng.choice([1, -0.8, 0.75, 1e-05, 12345678.25]),
        },
        bus.STATUS: {
            "open_orders": rng.choice([0, 0, 1, 10]),
            "floating_pnl": round(rng.gauss(0, 50), 2),
            "daily_pnl": rng.choice([0, -0.01, 12.5]),
            "total_pnl": round(rng.gauss(0, 500), 2),
        },
        bus.RESULT: rng.choice(
            [
                {
                    "win": False,
                    "regimen": 0,
                    "final_pnl": rng.choice(_EDGE_CASE_AMOUNTS),
                    "razon": 'a,"b',
                },
                {
                    "status": "executed",
                    "ticket": 2**40,
                    "action": side,
                    "price": price,
                    "volume": 0.01,
                },
            ]
        ),
    }.get(topic, {})


def _generate_payload_text(rng: random.Random, fields: dict) -> str | None:
    text = json.dumps(fields)
    field = rng.choice(list(fields)[:4])
    if rng.random() > 0.15:
        return text
    malformed = [
        None,
        "",
        "null",
        "7",
        f"[{text}]",
        text[:-1],
        text + " x",
        text + text,
        f"{text},{text}",
        "{'a': 1}",
    ]
    type_mismatches = [
        json.dumps(fields | {field: value})
        for value in (None, "1", "", 1.0, 1, True, [1], {"a": 1})
    ]
    edge_cases = [
        f' {text[:-1]}, "{field}": "last"}}\n',
        text.replace(field, field.upper()),
        '{"x": NaN}',
        "{}",
    ]
    return rng.choice(malformed + type_mismatches + edge_cases)


def _generate_messages(rng: random.Random) -> list[dict]:
    topics = [
        *bus.TOPIC_FIELDS,
        bus.MARKET,
        bus.MARKET,
        bus.VOTE,
        bus.VOTE,
        bus.DECISION,
    ]
    topics += ["heartbeat", "Brain_Decision"]
    sessions = {1: "HOT", 2: "TWIN", 2**40: "UNQUOTED"}
    prices = {
        session: _random_walk(rng, 30_000, 0.002, list(range(3000)))
        for session in sessions
    }
    rows, received_at = [], START
    for step in range(3000):
        session = rng.choice([1, 1, 1, *sessions])
        received_at += timedelta(
            seconds=rng.choice([0, 0.25, 1, 2.5]) + {900: 150, 1800: 400}.get(step, 0)
        )
        market_time = START + (step * 2 - rng.choice([0] * 60 + [DAY])) * MINUTE
        topic = rng.choice(
            [
                topic
                for topic in topics
                if (topic, session) != (bus.PULSE, 2) or step < 2000
            ]
        )
        fields = _generate_payload(
            rng,
            topic,
            f"{market_time:%F %T}",
            next(prices[session]),
            1 if step // 170 % 2 else -1,
        )
        envelope = {
            "session_id": session,
            "symbol": sessions[session],
            "topic": topic,
            "received_at": received_at,
        }
        sequence_id = rng.choice([step // 10] * 10 + [step // 10 - 3, None])
        rows.append(
            envelope
            | {
                "sequence_id": sequence_id,
                "payload": _generate_payload_text(rng, fields),
            }
        )
    rows.append(
        {
            "session_id": 3,
            "symbol": "HOT",
            "topic": bus.MARKET,
            "received_at": received_at,
            "payload": "{",
        }
    )
    return _assign_ids_and_shuffle(rng, rows, "msg_id", repeats=0.05)


def _generate_replies(rng: random.Random) -> list[dict]:
    rows = []
    for request_id in range(120):
        order_kind = rng.choice(["BUY", "SELL", "CLOSE_ALL", "CLOSE_ALL", "buy"])
        for attempt in range(rng.randint(1, 5)):
            reply = {
                "sent_at": START + len(rows) * MINUTE,
                "request_id": request_id,
                "symbol": rng.choice(["HOT", "TWIN"]),
                "magic": rng.choice([123456] * 10 + [7, None]),
                "order_kind": order_kind,
                "reason": rng.choice([None, "manual stop"]),
                "ticket": (
                    None if rng.random() < 0.25 else request_id // 2 + rng.randint(0, 2)
                ),
                "attempt": attempt % 3 + 1,
                "retcode": rng.choice([10009, 10009, 10004, None]),
                "price": rng.choice([None, 99.5, 101.25]),
                "lots": rng.choice([None, 0.01]),
                "profit": rng.choice([None, 0.125, -2.675, 10.01]),
            }
            rows.append(reply)
    return _assign_ids_and_shuffle(rng, rows, "reply_id", repeats=0.1)


def _generate_reputation_files(rng: random.Random) -> list[dict]:
    def make_matrix_json() -> str:
        experts = (*EXPERTS, "guardian_vestibular_v1")
        weights = [0, 0.25, 0.45, 1.55, 2, None, "high", True]
        weights_by_regime = {
            regime: {expert: rng.choice(weights) for expert in experts}
            for regime in "015"
        }
        return json.dumps(weights_by_regime, indent=1)

    texts = [
        make_matrix_json(),
        None,
        make_matrix_json(),
        "",
        make_matrix_json()[:-3],
        make_matrix_json(),
        "{}",
        "[]",
        make_matrix_json() + "}",
        '{"0": {"a": NaN}}',
    ]
    texts += [
        '{"0": 5, "1": "{\\"a\\": 1}", "5": {"a": 9}, "5": {"pattern_v1": 1, "pattern_v1": 3e-1}}',
        make_matrix_json(),
    ]
    timestamps = [
        START + (4 + index - index % 3 // 2) * 4 * MINUTE for index in range(len(texts))
    ]
    return _assign_ids_and_shuffle(
        rng,
        [
            {"saved_at": saved_at, "matrix_json": text}
            for saved_at, text in zip(timestamps, texts)
        ],
        "version_id",
    )


def _generate_threshold_trials(rng: random.Random) -> list[dict]:
    trials = [
        {
            "umbral_disparo": rng.uniform(0.7, 0.95),
            "umbral_cierre": exit_threshold,
            "tp_cluster": rng.uniform(200, 800),
            "trailing_pct": rng.uniform(0.65, 0.85),
            "max_ordenes": rng.randint(5, 25),
        }
        for exit_threshold in (-0.2, -0.1, 0.0, 0.1, 0.4)
    ]
    return _assign_ids_and_shuffle(rng, [*trials, *map(dict, trials)], "trial_id")
