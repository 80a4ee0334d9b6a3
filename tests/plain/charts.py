"""Reference implementation of chart analysis, using brute-force scans over a single series of bars."""

from collections.abc import Iterator

from tests.plain.trading import direction_to_side
from tests.support import pick_columns

_PATTERN_NAMES = {
    1: ("resistance", "double_top", "head_and_shoulders", "bull_flag"),
    -1: ("support", "double_bottom", "inverse_head_and_shoulders", "bear_flag"),
}


def find_peaks(values: list[float]) -> list[int]:
    return [
        index
        for index in range(3, len(values) - 3)
        if max(values[index - 3 : index])
        < values[index]
        >= max(values[index + 1 : index + 4])
    ]


def unit(bars: list[dict], index: int) -> float:
    total_range = 0.0
    for bar in bars[index - 13 : index + 1]:
        total_range += bar["high_price"] - bar["low_price"]
    return total_range / 14


def find_patterns(bars: list[dict], sign: int) -> Iterator[dict]:
    highs, lows = (
        [sign * bar[column] for bar in bars]
        for column in ("high_price", "low_price")[::sign]
    )
    closes = [sign * bar["close_price"] for bar in bars]
    peaks = find_peaks(highs)
    troughs = find_peaks([-price for price in lows])
    level, double, head_and_shoulders, flag = _PATTERN_NAMES[sign]
    for i in range(49, len(bars)):
        avg_range, matches = unit(bars, i), []
        recent_peaks = [index for index in peaks if i - 99 <= index <= i - 3]
        if recent_peaks and recent_peaks[-1] == i - 3:
            peak_price = highs[i - 3]
            touches = [
                index
                for index in recent_peaks
                if abs(highs[index] - peak_price) <= 0.5 * avg_range
            ]
            if len(touches) >= 3:
                matches.append(
                    (level, -1, max(highs[index] for index in touches), touches[0])
                )
            for name, num_peaks in ((double, 2), (head_and_shoulders, 3)):
                left_peak = (
                    recent_peaks[-num_peaks] if len(recent_peaks) >= num_peaks else None
                )
                trough_prices = [
                    lows[index]
                    for index in troughs
                    if left_peak in touches and left_peak < index < i - 3
                ]
                if (
                    trough_prices
                    and min(peak_price, highs[left_peak]) - min(trough_prices)
                    >= 2 * avg_range
                ):
                    if (
                        name == double
                        or highs[recent_peaks[-2]] - max(peak_price, highs[left_peak])
                        > avg_range
                    ):
                        matches.append((name, -1, min(trough_prices), left_peak))
        pole = closes[i - 7] - closes[i - 17]
        flag_high = max(highs[i - 6 : i])
        if (
            pole >= 4 * avg_range > 0
            and closes[i] > flag_high
            and flag_high - min(lows[i - 6 : i]) <= pole / 2
        ):
            matches.append((flag, 1, flag_high, i - 17))
        for name, bias, price, start in matches:
            pattern = {
                "pattern": name,
                "bias": bias * sign,
                "level": sign * price,
                "span_bars": i - start,
            }
            yield pick_columns(bars[i], "symbol", "timeframe", "bar_ts") | pattern


def find_sharp_moves(
    bars: list[dict], avg_ranges: list[float | None]
) -> dict[int, int]:
    """Return the direction of each sharp move, keyed by the index of the first bar that completes it."""
    moves = {}
    for end in range(5, len(bars)):
        change = bars[end]["close_price"] - bars[end - 5]["close_price"]
        avg_range = avg_ranges[end - 5] or 0
        if abs(change) >= 3 * avg_range > 0:
            moves[end] = 1 if change > 0 else -1
    return {
        end: direction
        for end, direction in moves.items()
        if moves.get(end - 1) != direction
    }


def zones(bars: list[dict]) -> Iterator[dict]:
    avg_ranges = [
        unit(bars, index) if index >= 13 else None for index in range(len(bars))
    ]
    for end, direction in find_sharp_moves(bars, avg_ranges).items():
        origin, later_bars = bars[end - 5], bars[end + 1 :]
        retest_offsets = (
            offset
            for offset, bar in enumerate(later_bars, start=1)
            if (
                bar["low_price"] <= origin["high_price"]
                if direction > 0
                else bar["high_price"] >= origin["low_price"]
            )
        )
        offset = next(retest_offsets, None)
        yield pick_columns(origin, "symbol", "timeframe") | {
            "formed_ts": bars[end]["bar_ts"],
            "kind": "demand" if direction > 0 else "supply",
            "origin_ts": origin["bar_ts"],
            "zone_low": origin["low_price"],
            "zone_high": origin["high_price"],
            "strength": abs(bars[end]["close_price"] - origin["close_price"])
            / avg_ranges[end - 5],
            "return_ts": offset and bars[end + offset]["bar_ts"],
            "bars_to_return": offset,
        }


def find_swings(bars: list[dict]) -> dict[int, dict[int, float]]:
    """Return swing lows for longs (1) and swing highs for shorts (-1), keyed by the confirming bar's index."""
    prices = [bar["close_price"] for bar in bars]
    return {
        side: {
            index + 3: prices[index]
            for index in find_peaks([-side * p for p in prices])
        }
        for side in (1, -1)
    }


def trade_plans(
    bars: list[dict],
) -> Iterator[tuple[int, int, float | None, float | None]]:
    """Yield the bar index, direction, initial stop and target of each entry signal."""
    swings = find_swings(bars)
    moves = find_sharp_moves(bars, [bar["atr_act"] for bar in bars])
    targets = {
        side: {
            end: bars[end - 5]["close_price"] for end in moves if moves[end] == -side
        }
        for side in (1, -1)
    }

    def get_latest_level(levels: dict[int, float], as_of: int) -> float | None:
        return next(
            (levels[index] for index in range(as_of, -1, -1) if index in levels), None
        )

    for i, bar in enumerate(bars):
        if abs(bar["vote_sum"]) >= 0.75:
            side, entry = 1 if bar["vote_sum"] > 0 else -1, bar["close_price"]
            stop = get_latest_level(swings[side], i)
            target = get_latest_level(targets[side], i)
            if stop is None or side * (entry - stop) <= 0:
                has_atr = (bar["atr_act"] or 0) > 0 and (bar["sl_factor_atr"] or 0) > 0
                stop = (
                    entry - side * bar["atr_act"] * bar["sl_factor_atr"]
                    if has_atr
                    else None
                )
            yield i, side, stop, (
                target if target and side * (target - entry) > 0 else None
            )


def managed_positions(bars: list[dict]) -> Iterator[dict]:
    prices = [bar["close_price"] for bar in bars]
    days = [bar["bar_ts"].date() for bar in bars] + [None]
    swings, earliest_start = find_swings(bars), 0
    for start, side, stop, target in trade_plans(bars):
        if start < earliest_start or stop is None or days[start + 1] != days[start]:
            continue
        bar, entry = bars[start], prices[start]
        position = {
            "symbol": bar["symbol"],
            "opened_ts": bar["bar_ts"],
            "side": direction_to_side(side),
            "entry_price": entry,
        }
        position |= {"initial_stop": stop, "stop_moves": 0}
        position |= dict.fromkeys(["break_even_ts", "partial_ts", "partial_price"])

        i = start + 1
        while side * (prices[i] - stop) > 0 and days[i + 1] == days[i]:
            if (
                target
                and not position["partial_ts"]
                and side * (prices[i] - target) >= 0
            ):
                position |= {
                    "partial_ts": bars[i]["bar_ts"],
                    "partial_price": prices[i],
                }
            swing = swings[side].get(i)
            if (
                swing
                and i - 3 > start
                and side * stop < side * swing < side * prices[i]
            ):
                stop, position["stop_moves"] = swing, position["stop_moves"] + 1
            if (
                i - start >= 15 or position["partial_ts"]
            ) and side * stop < side * entry < side * prices[i]:
                stop, position["break_even_ts"] = entry, bars[i]["bar_ts"]
            i += 1

        exit_prices = (position["partial_price"] or prices[i], prices[i])
        position |= {
            "final_stop": stop,
            "closed_ts": bars[i]["bar_ts"],
            "exit_price": prices[i],
        }
        position |= {
            "exit_reason": "day_end" if side * (prices[i] - stop) > 0 else "stop"
        }
        yield position | {
            "pnl": sum(side * (price - entry) / 2 for price in exit_prices)
        }
        earliest_start = i + 1
