"""DuckDB reference queries used in tests to verify the expert evaluation jobs."""

from barloom.plans.perception_sql import REGIME_PULSES
from barloom.plans.training_sql import FORWARD_LABELS

LATEST_VOTES = """
    SELECT symbol, bar_ts, experto_id, arg_max(voto, vote_id) AS voto
    FROM expert_votes
    WHERE experto_id IS NOT NULL AND voto IN (-1, 0, 1)
    GROUP BY symbol, bar_ts, experto_id
"""

EXPERT_SCORECARD = f"""
    SELECT experto_id, regime_id, count(*) AS calls, count(*) FILTER (voto * return_3 > 0) AS hits,
        hits / calls AS hit_rate, avg(voto * return_3) AS mean_reward
    FROM ({LATEST_VOTES}) JOIN ({FORWARD_LABELS}) USING (symbol, bar_ts) JOIN ({REGIME_PULSES}) USING (symbol, bar_ts)
    WHERE voto != 0 AND return_3 IS NOT NULL
    GROUP BY experto_id, regime_id
"""

CHAMPION_CHALLENGER = f"""
    WITH votes AS ({LATEST_VOTES})
    SELECT symbol, date_trunc('week', timezone('UTC', bar_ts))::DATE AS week_start, count(*) AS bars,
        avg((champion.voto = [0, 1, -1][label_atr + 1])::INT) AS champion_accuracy,
        avg((challenger.voto = [0, 1, -1][label_atr + 1])::INT) AS challenger_accuracy,
        challenger_accuracy > champion_accuracy AS promote
    FROM ({FORWARD_LABELS})
    JOIN (SELECT * FROM votes WHERE experto_id = 'pattern_v1') champion USING (symbol, bar_ts)
    JOIN (SELECT * FROM votes WHERE experto_id = 'pattern_v2') challenger USING (symbol, bar_ts)
    WHERE return_15 IS NOT NULL
    GROUP BY symbol, week_start
"""
