"""DuckDB reference queries that the tests use to verify the gateway reports."""

from barloom.plans.perception_sql import round_half_even
from barloom.streaming.records_sql import POSITION_LEDGER_MERGE

EXECUTION_REPORTS = """
    SELECT request_id, symbol, ticket, order_kind AS side, price, lots, 'executed' AS status, sent_at
    FROM broker_replies
    WHERE magic = 123456 AND order_kind IN ('BUY', 'SELL') AND retcode = 10009 AND ticket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reply_id) = 1
"""

LIQUIDATION_REPORTS = f"""
    WITH replies AS (
        SELECT * FROM broker_replies WHERE magic = 123456 AND order_kind = 'CLOSE_ALL'
    ), requests AS (
        SELECT request_id, first(symbol ORDER BY reply_id) AS symbol, first(reason ORDER BY reply_id) AS reason,
            count(DISTINCT ticket) AS positions
        FROM replies GROUP BY request_id
    ), closings AS (
        SELECT * FROM replies WHERE retcode = 10009 AND ticket IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id, ticket ORDER BY reply_id) = 1
    ), closed AS (
        SELECT request_id, count(*) AS tickets, round(sum(coalesce(profit, 0)), 9) AS profit
        FROM closings GROUP BY request_id
    )
    SELECT request_id, symbol, positions, coalesce(tickets, 0) AS closed_positions,
        if(positions > 0 AND tickets IS NULL, 'error_cierre', 'closed') AS status,
        if(positions = 0, 0, {round_half_even("profit", 2)}) AS final_pnl,
        CASE WHEN positions = 0 THEN 'SIN_POSICIONES'
             WHEN tickets IS NULL THEN 'FALLO_MT5'
             ELSE coalesce(reason, 'Brain Trigger') END AS razon
    FROM requests LEFT JOIN closed USING (request_id)
"""

CURRENCY_EXPOSURE = f"""
    WITH marks AS (
        SELECT DISTINCT date_trunc('minute', received_at) + INTERVAL 1 MINUTE AS mark_ts FROM ticks
    ), valued AS (
        SELECT mark_ts, right(symbol, 3) AS currency, entry_price, if(side = 'BUY', lots, -lots) AS held, (
            SELECT if(side = 'BUY', bid, ask) FROM ticks
            WHERE ticks.symbol = ledger.symbol AND bid > 0 AND ask >= bid AND received_at <= mark_ts
            ORDER BY tick_ts DESC, tick_id DESC LIMIT 1
        ) AS quote
        FROM ({POSITION_LEDGER_MERGE}) ledger
        JOIN marks ON opened_at <= mark_ts AND mark_ts < coalesce(closed_at, 'infinity')
        WHERE lots IS NOT NULL AND entry_price IS NOT NULL
    )
    SELECT mark_ts, currency, count(*) AS positions, count(*) - count(quote) AS unquoted, sum(held) AS net_lots,
        sum(held * coalesce(quote, entry_price)) AS net_value,
        sum(held * (coalesce(quote, entry_price) - entry_price)) AS floating_pnl
    FROM valued
    GROUP BY mark_ts, currency
"""

POSITION_EXCURSIONS = f"""
    WITH positions AS (
        SELECT * FROM ({POSITION_LEDGER_MERGE}) WHERE entry_price IS NOT NULL
    ), gains AS (
        SELECT ticket, tick_ts, tick_id, if(side = 'BUY', bid - entry_price, entry_price - ask) AS gain,
            max(gain) OVER (PARTITION BY ticket ORDER BY tick_ts, tick_id) - gain AS giveback
        FROM positions JOIN (SELECT DISTINCT * FROM ticks WHERE bid > 0 AND ask >= bid) USING (symbol)
        WHERE tick_ts >= opened_at AND tick_ts < coalesce(closed_at, 'infinity')
    )
    SELECT ticket, symbol, side, status, count(gain) AS quotes,
        max(gain) AS best_gain, first(tick_ts ORDER BY gain DESC, tick_ts) AS best_ts,
        min(gain) AS worst_gain, first(tick_ts ORDER BY gain, tick_ts) AS worst_ts, max(giveback) AS max_giveback
    FROM positions LEFT JOIN gains USING (ticket)
    GROUP BY ticket, symbol, side, status
"""
