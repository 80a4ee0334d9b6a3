"""Reference implementation of the live pipeline, processing one tick, bar or message at a time."""

from datetime import timedelta

from barloom.sources.bus import PULSE, VOTE
from tests.plain.bus import messages_by_session
from tests.plain.indicators import latest_bars_by_series, last_bar
from tests.plain.trading import live_consensus, direction_to_side, trade
from tests.support import Tables, group_rows, pick_columns


def classify_ticks(tables: Tables) -> list[dict]:
    max_times, ticks = {}, []
    for tick in tables.in_arrival_order("ticks"):
        reason = "unsound"
        if None not in (tick["bid"], tick["ask"]) and 0 < tick["bid"] <= tick["ask"]:
            max_time = max_times[tick["symbol"]] = max(
                max_times.get(tick["symbol"], tick["tick_ts"]), tick["tick_ts"]
            )
            reason = (
                "late"
                if max_time - tick["tick_ts"] > timedelta(seconds=120)
                else "accepted"
            )
        ticks.append(tick | {"reason": reason})
    return ticks


def finalized_minute_bars(ticks: list[dict]) -> list[dict]:
    """Aggregate one symbol's accepted ticks into finalized minute bars. Ticks must be sorted by time and ID."""
    ticks = [
        tick | {"epoch_s": int(tick["tick_ts"].timestamp() // 60 * 60)}
        for tick in ticks
    ]
    return [
        pick_columns(bar_ticks[0], "symbol", "epoch_s")
        | {
            "high_price": max(bids),
            "low_price": min(bids),
            "close_price": bids[-1],
            "tick_volume": len(bids),
        }
        for bar_start, bar_ticks in group_rows(ticks, "epoch_s").items()
        if (bids := [tick["bid"] for tick in bar_ticks])
        and ticks[-1]["tick_ts"].timestamp() >= bar_start + 180
    ]


def simulate_quote_trading(tables: Tables) -> tuple[list[dict], list[dict], list[dict]]:
    """Return the live bars enriched with signals and trading events, the position closes and the status rows."""
    polled_bars = latest_bars_by_series(tables.in_arrival_order("bars"))
    bars = []
    accepted_ticks = [
        tick for tick in classify_ticks(tables) if tick["reason"] == "accepted"
    ]
    for symbol, ticks in group_rows(accepted_ticks, "symbol", order="tick_ts").items():
        series = polled_bars[symbol, "M1"]
        for minute_bar in finalized_minute_bars(ticks):
            if not series or minute_bar["epoch_s"] > series[-1]["epoch_s"]:
                prev_close = series[-1]["close_price"] if series else None
                series.append(minute_bar)
                bars.append(
                    last_bar(series)
                    | {
                        "tick_volume": minute_bar["tick_volume"],
                        "previous_close": prev_close,
                    }
                )
    bars = live_consensus(bars, tables.rows("expert_weights"))
    closes, statuses = trade(bars)
    events = group_rows(closes + statuses, "symbol", "bar_ts")
    for bar in bars:
        for event in [
            {"razon": None, "final_pnl": None},
            *events[bar["symbol"], bar["bar_ts"]],
        ]:
            bar |= event
        bar["side"] = (
            direction_to_side(bar["vote_sum"]) if abs(bar["vote_sum"]) >= 0.75 else None
        )
    return bars, closes, statuses


def match_pulse_votes(tables: Tables) -> list[dict]:
    rows = []
    for messages in messages_by_session(tables).values():
        messages_by_topic = group_rows(messages, "topic")
        valid_votes = [
            vote
            for vote in messages_by_topic[VOTE]
            if {"experto_id", "voto"} <= vote.keys()
        ]
        votes_by_sequence = group_rows(
            [vote for vote in valid_votes if vote["sequence_id"] is not None],
            "sequence_id",
        )
        for pulse in messages_by_topic[PULSE]:
            matches = [
                (
                    vote["msg_id"],
                    vote["experto_id"],
                    vote["voto"],
                    delay,
                    vote["msg_id"] < pulse["msg_id"],
                )
                for vote in votes_by_sequence[pulse["sequence_id"]]
                if abs(
                    delay := (
                        vote["received_at"] - pulse["received_at"]
                    ).total_seconds()
                )
                <= 10
            ]
            pulse_row = {
                "pulse_msg_id": pulse["msg_id"],
                "regime_id": pulse.get("regime_id"),
            }
            pulse_row |= pick_columns(pulse, "session_id", "sequence_id")
            vote_columns = ("vote_msg_id", "experto_id", "voto", "delay_s", "in_time")
            rows += [
                pulse_row | dict(zip(vote_columns, values))
                for values in matches or [[None] * len(vote_columns)]
            ]
    return rows
