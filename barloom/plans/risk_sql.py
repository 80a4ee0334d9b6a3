"""DuckDB reference queries used by the tests to verify the ATR stop and correlation jobs."""

from barloom.plans.perception_sql import HISTORY_BARS
from barloom.plans.trading_sql import TRADE_DECISIONS

ATR_STOPS = f"""
    WITH history AS ({HISTORY_BARS}), stops AS (
        SELECT symbol, bar_ts, trade_date, side, price_at_entry,
            CASE WHEN atr_act > 0 AND sl_factor_atr > 0 THEN atr_act * sl_factor_atr END AS stop_distance,
            round(price_at_entry + if(side = 'BUY', -stop_distance, stop_distance), 8) AS stop_price
        FROM ({TRADE_DECISIONS}) JOIN history USING (symbol, bar_ts)
    )
    SELECT stops.* EXCLUDE (trade_date), min(later.bar_ts) AS hit_ts, arg_min(close_price, later.bar_ts) AS hit_price
    FROM stops LEFT JOIN history later
        ON later.symbol = stops.symbol AND later.trade_date = stops.trade_date AND later.bar_ts > stops.bar_ts
        AND if(side = 'BUY', close_price <= stop_price, close_price >= stop_price)
    GROUP BY ALL
"""

SYMBOL_CORRELATION = f"""
    WITH history AS ({HISTORY_BARS}), moves AS (
        SELECT now.symbol, now.bar_ts, now.trade_date, (now.close_price - past.close_price) / past.close_price AS r
        FROM history now JOIN history past ON past.symbol = now.symbol AND epoch(past.bar_ts) = epoch(now.bar_ts) - 60
    )
    SELECT a.trade_date, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
        CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
    FROM moves a JOIN moves b ON a.bar_ts = b.bar_ts AND a.symbol < b.symbol
    GROUP BY a.trade_date, a.symbol, b.symbol
    HAVING count(*) >= 30
"""
