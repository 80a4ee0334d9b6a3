"""Reference implementation of the technical indicators, computed from their definitions over one window of bars."""

import math
from datetime import UTC, datetime

from barloom.sources.schemas import EMA_SPANS
from tests.support import group_rows


def averages(values: list[float], span: int) -> list[float]:
    decay = (span - 1) / (span + 1)
    weighted_sum = 0.0
    total_weight = 0.0
    result = []
    for value in values:
        weighted_sum = weighted_sum * decay + value
        total_weight = total_weight * decay + 1
        result.append(weighted_sum / total_weight)
    return result


def last_bar(bars: list[dict]) -> dict:
    """Return the timestamp, close price and indicators of the last bar in a window."""
    closes = [bar["close_price"] for bar in bars]
    pairs = list(zip(bars, bars[1:]))
    deltas = [0.0] + [curr["close_price"] - prev["close_price"] for prev, curr in pairs]
    up_moves = [0.0] + [curr["high_price"] - prev["high_price"] for prev, curr in pairs]
    down_moves = [0.0] + [prev["low_price"] - curr["low_price"] for prev, curr in pairs]
    true_ranges = [bar["high_price"] - bar["low_price"] for bar in bars]
    for index, (prev, curr) in enumerate(pairs, start=1):
        gaps = (
            abs(curr[column] - prev["close_price"])
            for column in ("high_price", "low_price")
        )
        true_ranges[index] = max(true_ranges[index], *gaps)

    def compute_di(moves: list[float], opposite_moves: list[float]) -> list[float]:
        smoothed_dm = averages(
            [
                move if move > max(other, 0) else 0
                for move, other in zip(moves, opposite_moves)
            ],
            14,
        )
        return [
            100 * move / (atr_value + 1e-9) for move, atr_value in zip(smoothed_dm, atr)
        ]

    def get_last_diff(values: list[float]) -> float | None:
        return values[-1] - values[-2] if pairs else None

    atr = averages(true_ranges, 14)
    di_plus = compute_di(up_moves, down_moves)
    di_minus = compute_di(down_moves, up_moves)
    adx = averages(
        [
            100 * abs(up - down) / (up + down + 1e-9)
            for up, down in zip(di_plus, di_minus)
        ],
        14,
    )
    gains, losses = (
        averages([max(sign * delta, 0) for delta in deltas], 14) for sign in (1, -1)
    )
    rsi = [
        100 - 100 / (1 + gain / (loss + 1e-9))
        for gain, loss in zip(gains[-2:], losses[-2:])
    ]
    ema = {span: averages(closes, span) for span in (*EMA_SPANS, 12, 26)}
    avg_volume = sum(bar["tick_volume"] for bar in bars[-20:]) / 20
    return {
        "symbol": bars[-1]["symbol"],
        "bar_ts": datetime.fromtimestamp(bars[-1]["epoch_s"], UTC),
        "close_price": closes[-1],
        **{f"ema_{span}": ema[span][-1] for span in EMA_SPANS},
        "ema_princ": ema[20][-1],
        "ema_princ_slope": get_last_diff(ema[20]),
        "rsi_val": rsi[-1],
        "rsi_velocidad": get_last_diff(rsi),
        "macd_val": ema[12][-1] - ema[26][-1],
        "di_plus": di_plus[-1],
        "di_minus": di_minus[-1],
        "adx_val": adx[-1],
        "adx_diff": get_last_diff(adx),
        "atr_act": atr[-1],
        "atr_rel": atr[-1] / closes[-1] if closes[-1] else None,
        "volumen_relativo": (
            bars[-1]["tick_volume"] / avg_volume
            if len(bars) >= 20 and avg_volume
            else None
        ),
    }


def latest_bars_by_series(polls: list[dict]) -> dict[tuple, list[dict]]:
    """Return the latest version of each bar, grouped by symbol and timeframe. Polls must be in arrival order."""
    bars = {
        (poll["symbol"], poll["timeframe"], poll["epoch_s"]): poll for poll in polls
    }
    return group_rows(list(bars.values()), "symbol", "timeframe", order="epoch_s")


def live_feed(polls: list[dict]) -> list[dict]:
    published = []
    for series in group_rows(
        [poll for poll in polls if poll["timeframe"] == "M1"], "symbol"
    ).values():
        by_epoch, max_epoch = {}, -math.inf
        for poll in series:
            by_epoch[poll["epoch_s"]] = poll
            if poll["epoch_s"] > max_epoch:
                max_epoch = poll["epoch_s"]
                row = last_bar([by_epoch[epoch] for epoch in sorted(by_epoch)[-400:]])
                published.append(
                    row
                    | {
                        "poll_id": poll["poll_id"],
                        "market_time": f"{row['bar_ts']:%F %T}",
                    }
                )
    return published
