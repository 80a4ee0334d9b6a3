"""Reference implementation of the trading rules, tracking open orders over each symbol's bars in time order."""

from dataclasses import dataclass, field
from datetime import timedelta
from decimal import ROUND_HALF_EVEN, Decimal

from tests.support import group_rows, pick_columns


def round_half_even(value: float, places: int) -> float:
    return (
        float(
            Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN)
        )
        + 0.0
    )


def cents(amount: float) -> float:
    return round_half_even(round(amount, 6), 2)


def direction_to_side(direction: float) -> str:
    return "BUY" if direction > 0 else "SELL"


def momentum(
    price: float, prev_price: float | None, adx: float | None, rsi: float | None
) -> int:
    if None in (prev_price, adx, rsi) or adx <= 25:
        return 0
    return (price > prev_price and rsi > 50) - (price < prev_price and rsi < 50)


def live_consensus(bars: list[dict], weights: list[dict]) -> list[dict]:
    """Add the regime 0 consensus of the momentum and guardian experts. Bars need ``previous_close`` and indicators."""
    weights, consensus = {
        row["experto_id"]: row["weight"] for row in weights if row["regime"] == "0"
    }, []
    for bar in bars:
        vote = momentum(
            bar["close_price"], bar["previous_close"], bar["adx_val"], bar["rsi_val"]
        )
        score = vote * weights.get("momentum_v1", 1)
        total = round(
            (
                score + weights.get("guardian_vestibular_v1", 1)
                if bar["atr_rel"] < 0.0008
                else score * 0.1
            ),
            6,
        )
        consensus.append(
            bar
            | {"regime_id": 0, "vote_sum": total, "consenso": round_half_even(total, 2)}
        )
    return consensus


@dataclass
class PositionBook:
    """Tracks realized PnL and open orders, stored as (direction, entry price, entry timestamp or message ID)."""

    orders: list[tuple] = field(default_factory=list)
    peak: float = 0.0
    today: float = 0.0
    realized: float = 0.0

    def pnl(self, price: float) -> float:
        return (
            round(
                sum(direction * (price - entry) for direction, entry, _ in self.orders),
                6,
            )
            + 0.0
        )

    def price_exit(self, price: float) -> str | None:
        self.peak = max(self.peak, self.pnl(price))
        if self.pnl(price) >= 236.11:
            return "OBJETIVO_OPTUNA"
        return (
            "TRAILING_OPTUNA"
            if self.peak > 100 and self.pnl(price) < 0.7979 * self.peak
            else None
        )

    def doubts(self, consensus: float, threshold: float = 0.2837) -> bool:
        return bool(self.orders) and (
            consensus < threshold if self.orders[0][0] > 0 else consensus > -threshold
        )

    def has_room(self) -> bool:
        return len(self.orders) < 10 and round(self.today, 6) > -10000

    def close(
        self, price: float, reason: str, opened_column: str, regime: int | None = 0
    ) -> dict:
        pnl, (direction, _, opened_at), num_orders = (
            self.pnl(price),
            self.orders[0],
            len(self.orders),
        )
        self.orders, self.peak, self.realized, self.today = (
            [],
            0.0,
            self.realized + pnl,
            self.today + pnl,
        )
        return {
            opened_column: opened_at,
            "side": direction_to_side(direction),
            "orders": num_orders,
            "razon": reason,
            "final_pnl": pnl,
            "win": pnl > 0,
            "regimen": regime,
        }

    def status(self, price: float) -> dict:
        return {
            "open_orders": len(self.orders),
            "floating_pnl": cents(self.pnl(price)),
            "daily_pnl": cents(self.today),
            "total_pnl": cents(self.realized + self.pnl(price)),
        }


def trade(
    consensus: list[dict], cooldown_s: int = 0, kill_switches: bool = False
) -> tuple[list[dict], list[dict]]:
    """Simulate trading on consensus rows and return the position closes and status rows."""
    closes, statuses = [], []
    for bars in group_rows(consensus, "symbol", order="bar_ts").values():
        book = PositionBook()
        day = None
        cooldown_end = bars[0]["bar_ts"]
        for bar in bars:
            key = pick_columns(bar, "symbol", "bar_ts")
            price = bar["close_price"]
            close = None
            is_crash = kill_switches and (bar["atr_rel"] or 0) > 0.003
            if bar["bar_ts"].date() != day:
                close = book.orders and book.close(price, "FIN_DIA_EOD", "opened_ts")
                day, book.today = bar["bar_ts"].date(), 0.0
            if book.orders:
                slope = (
                    bar["ema_princ_slope"] or 0
                    if kill_switches and bar["regime_id"] in (5, 6)
                    else 0
                )
                is_reversal = slope < 0 if book.orders[0][0] > 0 else slope > 0
                reason = (
                    "FLASH_CRASH"
                    if is_crash
                    else "INVERSION_REGIMEN" if is_reversal else book.price_exit(price)
                )
                close = reason and book.close(price, reason, "opened_ts")
            statuses.append(key | book.status(price))
            if book.doubts(bar["consenso"]):
                close = book.close(
                    price, "CONVICCION_BAJA_OPTUNA", "opened_ts", bar["regime_id"]
                )
            if close:
                closes.append(key | close)
                cooldown_end = bar["bar_ts"] + timedelta(seconds=cooldown_s)
            if (
                abs(bar["vote_sum"]) >= 0.75
                and book.has_room()
                and bar["bar_ts"] >= cooldown_end
                and not is_crash
            ):
                book.orders.append(
                    (1 if bar["vote_sum"] > 0 else -1, price, bar["bar_ts"])
                )
    return closes, statuses


def trial_closes(bars: list[dict], trial: dict) -> list[dict]:
    """Backtest a trial on one symbol's signals using the evaluation rules and return its position closes."""
    book, closes = PositionBook(), []
    for prev_bar, bar in zip([None, *bars], bars):
        price, vote = bar["close_price"], bar["vote_sum"]
        if book.orders:
            pnl = book.pnl(price)
            book.peak = max(book.peak, pnl)
            exit_conditions = {
                "day_end": bar["bar_ts"].date() != prev_bar["bar_ts"].date(),
                "conviction": book.doubts(vote, trial["umbral_cierre"]),
                "target": pnl >= trial["tp_cluster"],
                "trailing": book.peak > 150 and pnl < trial["trailing_pct"] * book.peak,
            }
            if any(exit_conditions.values()):
                close = bar | book.close(
                    price, max(exit_conditions, key=exit_conditions.get), "opened_ts"
                )
                closes.append(
                    pick_columns(
                        close,
                        "symbol",
                        "bar_ts",
                        "opened_ts",
                        "side",
                        "orders",
                        "razon",
                        "final_pnl",
                    )
                )
        is_opposite_side = book.orders and book.orders[0][0] * vote < 0
        if (
            abs(vote) >= trial["umbral_disparo"]
            and len(book.orders) < trial["max_ordenes"]
            and not is_opposite_side
        ):
            book.orders.append((1 if vote > 0 else -1, price, bar["bar_ts"]))
    return closes


def equity_points(closes: list[dict], eod_reason: str) -> list[dict]:
    """Build one symbol's equity curve from its time-ordered position closes."""
    equity = 0.0
    peak = 0.0
    max_drawdown = 0.0
    points = []
    for close in closes:
        equity = round(equity + close["final_pnl"], 6)
        if close["razon"] != eod_reason:
            peak = max(peak, equity)
            max_drawdown = max(max_drawdown, round(peak - equity, 6))
            point = {
                "equity": equity,
                "peak": peak,
                "drawdown": round(peak - equity, 6),
                "max_drawdown": max_drawdown,
            }
            points.append(pick_columns(close, "symbol", "bar_ts") | point)
    return points


def trial_score(bars: list[dict], trial: dict) -> dict:
    closes = trial_closes(bars, trial)
    pnl = round(sum(close["final_pnl"] for close in closes), 6) + 0.0
    max_drawdown = max(
        (point["drawdown"] for point in equity_points(closes, "day_end")), default=0.0
    )
    return {
        "closes": len(closes),
        "total_pnl": pnl,
        "max_drawdown": max_drawdown,
        "efficiency": pnl / (max_drawdown + 1e-9),
    }


def search(signals: list[dict], trials: list[dict]) -> list[dict]:
    scores = []
    for symbol, bars in group_rows(signals, "symbol", order="bar_ts").items():
        results = [
            {"symbol": symbol, "trial_id": trial["trial_id"]} | trial_score(bars, trial)
            for trial in trials
        ]
        best = min(results, key=lambda score: (-score["efficiency"], score["trial_id"]))
        scores += [score | {"is_best": score is best} for score in results]
    return scores
