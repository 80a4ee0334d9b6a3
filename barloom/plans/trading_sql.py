"""DuckDB reference queries used by the tests to verify the consensus, decision and intent jobs."""

from barloom.plans.perception_sql import (
    HISTORY_BARS,
    MOMENTUM_VOTES,
    NOISE_GATE,
    round_half_even,
)
from barloom.sources.schemas import EMA_COLUMNS


def _weight(expert_id_expr: str) -> str:
    return f"""coalesce((SELECT weight FROM expert_weights w
                         WHERE w.regime = bar.regime_id::VARCHAR AND w.experto_id = {expert_id_expr}), 1)"""


WEIGHTED_CONSENSUS = f"""
    WITH history AS ({HISTORY_BARS}), votes AS (
        SELECT *, lead(bar_ts) OVER (PARTITION BY symbol, experto_id ORDER BY bar_ts, vote_id) AS replaced_ts
        FROM expert_votes
        WHERE experto_id IS NOT NULL AND voto IN (-1, 0, 1) AND bar_ts IS NOT NULL
    ), standing AS (
        SELECT bar.symbol, bar.bar_ts, count(*) AS plugins, sum(voto * {_weight("votes.experto_id")}) AS pull
        FROM history bar JOIN votes ON votes.symbol = bar.symbol
            AND votes.bar_ts <= bar.bar_ts AND bar.bar_ts < coalesce(replaced_ts, 'infinity')
        GROUP BY bar.symbol, bar.bar_ts
    ), summed AS (
        SELECT symbol, bar_ts, close_price, regime_id, coalesce(plugins, 0)::INT AS plugins,
            round(voto * {_weight("'momentum_v1'")} * if(is_stable, 1, 0.1)
                  + if(is_stable, {_weight("'guardian_vestibular_v1'")}, 0) + coalesce(pull, 0), 6) AS vote_sum
        FROM history bar
        JOIN ({MOMENTUM_VOTES}) USING (symbol, bar_ts)
        JOIN ({NOISE_GATE}) USING (symbol, bar_ts)
        LEFT JOIN standing USING (symbol, bar_ts)
    )
    SELECT *, {round_half_even("vote_sum", 2)} AS consenso FROM summed
"""

TRADE_DECISIONS = f"""
    SELECT symbol, bar_ts, if(vote_sum > 0, 'BUY', 'SELL') AS side, close_price AS price_at_entry, regime_id, consenso
    FROM ({WEIGHTED_CONSENSUS})
    WHERE abs(vote_sum) >= 0.75
"""

ORDER_INTENTS = f"""
    WITH votes AS (
        SELECT * FROM expert_votes
        WHERE experto_id IS NOT NULL AND voto IN (-1, 0, 1) AND confianza BETWEEN 0 AND 1
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts, experto_id ORDER BY vote_id DESC) = 1
    ), pulls AS (
        SELECT symbol, bar_ts, regime_id, experto_id, voto * confianza * {_weight("votes.experto_id")} AS pull
        FROM ({HISTORY_BARS}) bar JOIN votes USING (symbol, bar_ts)
    ), excited AS (
        SELECT *, round(sum(pull) OVER (PARTITION BY symbol, bar_ts), 6) AS excitation FROM pulls
    )
    SELECT symbol, bar_ts, regime_id, if(excitation > 0, 'BUY', 'SELL') AS side, excitation,
        list(experto_id ORDER BY experto_id) AS experts, abs(excitation) / (abs(excitation) + 0.75) AS quality
    FROM excited
    WHERE abs(excitation) > 0.75 AND pull * excitation > 0
    GROUP BY symbol, bar_ts, regime_id, excitation
"""

ENTRY_TRIGGERS = f"""
    WITH history AS (
        SELECT *, [{", ".join(EMA_COLUMNS)}] AS fan, if(list_count(fan) = 6, list_max(fan) - list_min(fan), NULL) AS width,
            width > lag(width) OVER (PARTITION BY symbol, trade_date ORDER BY n) AS widens
        FROM ({HISTORY_BARS})
    ), fired AS (
        SELECT *, n - row_number() OVER (PARTITION BY symbol, side ORDER BY n) AS run,
            if(side = 'BUY', rsi_velocidad > 0, rsi_velocidad < 0) AND volumen_relativo > 1 AND widens AS confirms
        FROM history JOIN ({TRADE_DECISIONS}) USING (symbol, bar_ts)
    )
    SELECT symbol, min(bar_ts) AS intent_ts, count(*) AS bars, first(close_price ORDER BY n) AS intent_price,
        min(bar_ts) FILTER (confirms) AS trigger_ts, first(close_price ORDER BY n) FILTER (confirms) AS trigger_price,
        side, if(side = 'BUY', trigger_price - intent_price, intent_price - trigger_price) AS waiting_cost
    FROM fired
    GROUP BY symbol, trade_date, side, run
"""
