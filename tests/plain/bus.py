"""Reference implementations of the bus processors. Each iterates over one session's messages and yields output rows."""

import json
from collections.abc import Callable, Iterator
from datetime import timedelta
from decimal import Decimal

from barloom.sources.bus import (
    CONSENSUS,
    DECISION,
    MARKET,
    NOISE,
    PULSE,
    RESULT,
    STATUS,
    TOPIC_FIELDS,
    VOTE,
)
from barloom.sources.schemas import REGIME_PROBABILITY_COLUMNS
from tests.plain.trading import (
    PositionBook,
    round_half_even,
    momentum,
    direction_to_side,
)
from tests.support import Tables, group_rows, pick_columns

_JSON_TYPES = {
    "string": (str,),
    "boolean": (bool,),
    "int": (int,),
    "bigint": (int,),
    "double": (int, float),
}
_DIRECTIONS = {"BUY": 1, "SELL": -1}


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_fields(message: dict) -> dict | None:
    """Return the payload fields that match the topic's schema, or None if the payload is not a JSON object."""
    payload = parse_json_object(message["payload"])
    schema = TOPIC_FIELDS.get(message["topic"], {})
    if payload is None:
        return None
    return {
        field: payload[field]
        for field, dtype in schema.items()
        if type(payload.get(field)) in _JSON_TYPES[dtype]
    }


def messages_by_session(tables: Tables) -> dict[int, list[dict]]:
    """Group parseable messages by session, with their payload fields merged in."""
    raw_by_session = group_rows(tables.in_arrival_order("bus_messages"), "session_id")
    return {
        session_id: [
            message | fields
            for message in messages
            if (fields := parse_fields(message)) is not None
        ]
        for session_id, messages in raw_by_session.items()
    }


def run(processor: Callable, tables: Tables, *args) -> list[dict]:
    return [
        pick_columns(message, "msg_id", "session_id") | row
        for messages in messages_by_session(tables).values()
        for message, row in processor(messages, *args)
    ]


def parse_weights(weights_file: dict) -> dict[tuple, float]:
    return {
        (regime, expert): weight
        for regime, expert_weights in (
            parse_json_object(weights_file["matrix_json"]) or {}
        ).items()
        if isinstance(expert_weights, dict)
        for expert, weight in expert_weights.items()
        if type(weight) in (int, float)
    }


def format_shortest_decimal(number: float) -> str:
    digits = f"{Decimal(repr(float(number))):f}"
    return digits if "." in digits else f"{digits}.0"


def regime_pulses(messages: list[dict]) -> Iterator:
    for message in messages:
        if message["topic"] == MARKET:
            probs = [message.get(name, 0.0) for name in REGIME_PROBABILITY_COLUMNS]
            bar = {
                "market_time": message.get("Timestamp"),
                "close_price": message.get("Close_Price"),
            }
            yield message, bar | {
                "regime_id": probs.index(max(probs)),
                "confidence": max(probs),
            }


def noise_verdicts(messages: list[dict]) -> Iterator:
    regime = 0
    for message in messages:
        regime = (
            message.get("regime_id", 0) if message["topic"] == CONSENSUS else regime
        )
        if message["topic"] == MARKET:
            noise_level = message.get("ATR_Rel", 0)
            is_stable = noise_level < {5: 0.0015, 6: 0.0018}.get(regime, 0.0008)
            verdict = {
                "noise_level": round_half_even(noise_level, 6),
                "is_stable": is_stable,
            }
            verdict |= {"action_potential": 1.0 if is_stable else 0.1}
            yield message, {
                "market_time": message.get("Timestamp", "N/A"),
                "regime_id": regime,
            } | verdict


def guardian_votes(messages: list[dict]) -> Iterator:
    for message in messages:
        if message["topic"] == NOISE:
            vote = int(message.get("is_stable", True))
            yield message, _make_vote(
                message, "guardian_vestibular_v1", vote, 1.0 - vote
            )


def momentum_votes(messages: list[dict]) -> Iterator:
    quotes = [message for message in messages if message["topic"] == MARKET]
    prices = [quote.get("Close_Price", 0) for quote in quotes]
    for quote, price, prev_price in zip(quotes, prices, [None, *prices]):
        vote = momentum(price, prev_price, quote.get("ADX_Val"), quote.get("RSI_Val"))
        yield quote, _make_vote(
            quote,
            "momentum_v1",
            vote,
            round_half_even(quote["ADX_Val"], 0) / 100 if vote else 0.0,
        )


def consensus_states(messages: list[dict], files: list[dict]) -> Iterator:
    files = sorted(files, key=lambda file: (file["saved_at"], file["version_id"]))
    votes, weights, last_close_ts = {}, {}, None
    for message in messages:
        if message is messages[0] or message["topic"] == RESULT:
            available_files = [
                file for file in files if file["saved_at"] <= message["received_at"]
            ]
            weights = parse_weights(available_files[-1]) if available_files else {}
        last_close_ts = message["received_at"] if "win" in message else last_close_ts
        if {"experto_id", "voto"} <= message.keys():
            votes[message["experto_id"]] = message["voto"]
        if (
            message["topic"] == PULSE
            and {"Timestamp", "Close_Price", "regime_id"} <= message.keys()
        ):
            weighted_votes = []
            for expert, vote in votes.items():
                is_veto = (expert, vote) == ("guardian_vestibular_v1", 0)
                weight = weights.get((str(message["regime_id"]), expert), 1)
                weighted_votes = (
                    [sum(weighted_votes) * 0.1]
                    if is_veto
                    else [*weighted_votes, vote * weight]
                )
            total = round(sum(weighted_votes), 6) + 0.0
            blocked = last_close_ts is not None and message[
                "received_at"
            ] < last_close_ts + timedelta(seconds=10)
            state = {
                "market_time": message["Timestamp"],
                "regime_id": message["regime_id"],
            }
            state |= {
                "close_price": message["Close_Price"],
                "vote_sum": total,
                "consenso": round_half_even(total, 2),
            }
            should_trade = abs(total) >= 0.75 and not blocked
            yield message, state | {
                "blocked": blocked,
                "side": direction_to_side(total) if should_trade else None,
            }


def risk_reports(messages: list[dict]) -> Iterator:
    """Yield position closes and status rows. Only closes have a ``razon`` field."""
    book, date = PositionBook(), None
    for message in messages:
        price = message.get("Close_Price", 0)
        base_row = {"market_time": message.get("Timestamp")}
        if message["topic"] == MARKET:
            if message.get("Timestamp"):
                prev_date = date
                date = message["Timestamp"].partition(" ")[0]
                if prev_date is not None and date > prev_date:
                    if book.orders:
                        yield message, base_row | book.close(
                            price, "FIN_DIA_EOD", "opened_msg_id"
                        )
                    book.today = 0.0
            if reason := book.orders and book.price_exit(price):
                yield message, base_row | book.close(price, reason, "opened_msg_id")
            yield message, base_row | book.status(price)
        if message["topic"] == CONSENSUS and book.doubts(
            message.get("consenso_actual", 0)
        ):
            yield message, base_row | book.close(
                price,
                "CONVICCION_BAJA_OPTUNA",
                "opened_msg_id",
                message.get("regime_id"),
            )
        if (
            "price_at_entry" in message
            and message.get("action") in _DIRECTIONS
            and book.has_room()
        ):
            book.orders.append(
                (
                    _DIRECTIONS[message["action"]],
                    message["price_at_entry"],
                    message["msg_id"],
                )
            )


def confidence_exits(messages: list[dict]) -> Iterator:
    book, vote, confidence = PositionBook(), 0, 0
    for message in messages:
        if message.get("experto_id") == "pattern_v1":
            vote = message.get("voto", 0)
            confidence = message.get("confianza", 0)
        if message["topic"] == DECISION and message.get("action") in _DIRECTIONS:
            book.orders.append(
                (_DIRECTIONS[message["action"]], message.get("price_at_entry", 0), None)
            )
        if message["topic"] == MARKET and book.orders:
            pnl = book.pnl(message.get("Close_Price", 0))
            exit_conditions = {
                "REVERSION": pnl > 0 and vote * book.orders[0][0] < 0,
                "PROTECCION": pnl > 0 and (vote == 0 or confidence < 0.4),
                "EUTANASIA": pnl <= 0 and confidence < 0.3,
            }
            reason = next(
                (reason for reason, is_met in exit_conditions.items() if is_met), None
            )
            if reason:
                book.close(message.get("Close_Price", 0), reason, "opened_msg_id")
            book_state = {
                "open_orders": len(book.orders),
                "realized_pnl": round(book.realized, 6),
            }
            yield message, {"floating_pnl": pnl, "razon": reason} | book_state


def journal_events(messages: list[dict]) -> Iterator:
    latest = {CONSENSUS: {"regime_id": 0}, STATUS: {}}
    for message in messages:
        latest[message["topic"]] = message
        pnl = (
            f"{round_half_even(message['final_pnl'], 2):.2f}"
            if "final_pnl" in message
            else None
        )
        consensus = (
            format_shortest_decimal(message["consenso"])
            if "consenso" in message
            else None
        )
        event = {
            RESULT: ("CIERRE_COBRADO", f"PnL: {pnl} | Razon: {message.get('razon')}"),
            DECISION: ("DECISION_OPEN", f"{message.get('action')} (Cons: {consensus})"),
            STATUS: message.get("open_orders", 0) > 0
            and ("ESTADO_MERCADO", f"Ordenes: {message['open_orders']}"),
        }.get(message["topic"])
        if event:
            row = {
                "market_time": message.get("Timestamp", "N/A"),
                "regimen": str(latest[CONSENSUS].get("regime_id", "?")),
                "evento": event[0],
                "detalle": event[1],
                "pnl_flotante": latest[STATUS].get("floating_pnl", 0),
                "pnl_total_historico": latest[STATUS].get("total_pnl", 0),
            }
            yield message, row


def build_snapshot(messages: list[dict]) -> dict:
    latest = {MARKET: {}, CONSENSUS: {"regime_id": "N/A"}, DECISION: {"action": "IDLE"}}
    latest |= {STATUS: {"open_orders": 0, "daily_pnl": 0}} | {
        message["topic"]: message for message in messages
    }
    votes = {
        message["experto_id"]: message["voto"]
        for message in messages
        if message["topic"] == VOTE and {"experto_id", "voto"} <= message.keys()
    }
    daily_pnl = latest[STATUS].get("daily_pnl")
    return {
        "market_time": latest[MARKET].get("Timestamp", "---"),
        "regimen": str(latest[CONSENSUS].get("regime_id", "?")),
        "last_action": latest[DECISION].get("action"),
        "consenso": latest[DECISION].get("consenso", 0),
        "open_orders": latest[STATUS].get("open_orders"),
        "daily_pnl": daily_pnl,
        "in_profit": None if daily_pnl is None else daily_pnl >= 0,
        "votes": [
            f"{expert}: {'OK' if vote > 0 else 'X' if vote else '-'} ({vote})"
            for expert, vote in votes.items()
        ],
    }


def _make_vote(message: dict, expert: str, vote: int, confidence: float) -> dict:
    return {
        "market_time": message.get("Timestamp"),
        "experto_id": expert,
        "voto": vote,
        "confianza": confidence,
    }
