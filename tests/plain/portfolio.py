"""Reference portfolio logic: trade all symbols in one chronological loop and find risk factors by graph traversal."""

import math
from collections import defaultdict

from tests.plain.trading import PositionBook, round_half_even
from tests.support import group_rows


def trade_basket(
    consensus: list[dict], target: float, net_orders: dict | None = None
) -> tuple[list, list]:
    """Return the position closes and basket target hits.

    If given, ``net_orders`` is updated in place with each symbol's end-of-day net position and price.
    """
    books = defaultdict(PositionBook)
    latest_bars = {}
    closes = []
    hits = []
    trade_date = None
    for bar_ts, bars in group_rows(consensus, "bar_ts", order="bar_ts").items():

        def close_position(
            symbol: str, reason: str, regime: int = 0, bar_ts=bar_ts
        ) -> None:
            close_row = books[symbol].close(
                latest_bars[symbol]["close_price"], reason, "opened_ts", regime
            )
            closes.append({"symbol": symbol, "bar_ts": bar_ts} | close_row)

        if bar_ts.date() != trade_date:
            trade_date = bar_ts.date()
            baseline_pnl = 0.0
            pnl_by_symbol = {}
        for bar in bars:
            symbol, book = bar["symbol"], books[bar["symbol"]]
            latest_bars[symbol] = bar
            if symbol not in pnl_by_symbol:
                if book.orders:
                    close_position(symbol, "FIN_DIA_EOD")
                book.today = 0.0
            if book.orders and (reason := book.price_exit(bar["close_price"])):
                close_position(symbol, reason)
            status = book.status(bar["close_price"])
            pnl_by_symbol[symbol] = status["daily_pnl"] + status["floating_pnl"]
        basket_pnl = round(sum(pnl_by_symbol.values()), 2)
        if round(basket_pnl - baseline_pnl, 2) >= target:
            baseline_pnl = basket_pnl
            hits.append(
                {"trade_date": trade_date, "hit_ts": bar_ts, "basket": basket_pnl}
            )
            for symbol in pnl_by_symbol:
                if books[symbol].orders:
                    close_position(symbol, "OBJETIVO_CESTA")
        for bar in bars:
            book = books[bar["symbol"]]
            if book.doubts(bar["consenso"]):
                close_position(
                    bar["symbol"], "CONVICCION_BAJA_OPTUNA", bar["regime_id"]
                )
            if abs(bar["vote_sum"]) >= 0.75 and book.has_room():
                book.orders.append(
                    (1 if bar["vote_sum"] > 0 else -1, bar["close_price"], bar_ts)
                )
            if net_orders is not None:
                net_orders[trade_date, bar["symbol"]] = (
                    sum(order[0] for order in book.orders),
                    bar["close_price"],
                )
    return closes, hits


def factor_exposure(consensus: list[dict], correlations: list[dict]) -> list[dict]:
    graph, positions, rows = defaultdict(list), {}, []
    for pair in correlations:
        if abs(round_half_even(pair["correlation"] or 0, 6)) >= 0.7:
            for src, dst in (("symbol_a", "symbol_b"), ("symbol_b", "symbol_a")):
                graph[pair["trade_date"], pair[src]].append(
                    (pair[dst], 1 if pair["correlation"] > 0 else -1)
                )
    trade_basket(consensus, math.inf, positions)
    for (day, symbol), (orders, price) in positions.items():
        visited, stack = set(), [(symbol, 1)]
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += [(dst, node[1] * sign) for dst, sign in graph[day, node[0]]]
        factor = min(visited)[0]
        assignment = {
            "factor": factor,
            "direction": 1 if (factor, 1) in visited else -1,
        }
        rows.append(
            assignment
            | {
                "trade_date": day,
                "symbol": symbol,
                "net_orders": orders,
                "exposure": orders * price,
            }
        )
    for group in group_rows(rows, "trade_date", "factor").values():
        exposures = [row["direction"] * row["exposure"] for row in group]
        for row in group:
            row |= {
                "members": len(group),
                "factor_net": sum(exposures),
                "factor_gross": sum(map(abs, exposures)),
            }
    return rows
