"""DuckDB reference queries that the tests use to verify the final state of the record-keeping streams."""

STALE_MESSAGE_STREAM = """
    WITH messages AS (
        SELECT *, max(sequence_id) OVER (
            PARTITION BY session_id ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM (SELECT DISTINCT msg_id, session_id, topic, sequence_id FROM bus_messages)
    )
    SELECT session_id, topic,
        count(*) FILTER (sequence_id >= coalesce(seen, sequence_id)) AS fresh,
        count(*) FILTER (sequence_id < seen) AS stale,
        count(*) FILTER (sequence_id IS NULL) AS unnumbered,
        greatest(max(seen - sequence_id), 0) AS max_behind
    FROM messages
    GROUP BY session_id, topic
"""

LATEST_VOTES_UPSERT = """
    WITH standing AS (
        SELECT *, min(vote_id) OVER (PARTITION BY symbol, experto_id) AS first_vote_id
        FROM expert_votes
        WHERE experto_id IS NOT NULL AND voto IN (-1, 0, 1)
        QUALIFY row_number() OVER (PARTITION BY symbol, experto_id ORDER BY vote_id DESC) = 1
    )
    SELECT symbol, experto_id, (row_number() OVER (PARTITION BY symbol ORDER BY first_vote_id))::INT AS seat,
        vote_id, bar_ts, voto, confianza, ['X', '-', 'OK'][voto + 2] AS mark
    FROM standing
"""

POSITION_LEDGER_MERGE = """
    WITH fills AS (
        SELECT * FROM broker_replies
        WHERE magic = 123456 AND retcode = 10009 AND ticket IS NOT NULL AND order_kind IN ('BUY', 'SELL', 'CLOSE_ALL')
        QUALIFY row_number() OVER (PARTITION BY ticket, order_kind = 'CLOSE_ALL' ORDER BY reply_id) = 1
    )
    SELECT ticket, if(opening.reply_id IS NULL OR closing.reply_id < opening.reply_id, closing.symbol, opening.symbol)
            AS symbol,
        CASE WHEN closing.reply_id IS NULL THEN 'open' WHEN opening.reply_id IS NULL THEN 'orphan' ELSE 'closed' END
            AS status,
        opening.order_kind AS side, opening.lots, opening.sent_at AS opened_at, opening.price AS entry_price,
        closing.sent_at AS closed_at, closing.price AS exit_price, closing.profit
    FROM (SELECT * FROM fills WHERE order_kind != 'CLOSE_ALL') opening
    FULL JOIN (SELECT * FROM fills WHERE order_kind = 'CLOSE_ALL') closing USING (ticket)
"""
