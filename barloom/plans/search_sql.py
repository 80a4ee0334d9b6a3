"""DuckDB reference query used by the tests to verify the trial signals."""

from barloom.plans.perception_sql import HISTORY_BARS, MOMENTUM_VOTES

TRIAL_SIGNALS = f"""
    WITH model AS (
        SELECT symbol, bar_ts, arg_max(voto, vote_id) AS voto
        FROM expert_votes
        WHERE experto_id = 'pattern_v1' AND voto IN (-1, 0, 1) AND bar_ts IS NOT NULL
        GROUP BY symbol, bar_ts
    ), history AS (
        SELECT * FROM ({HISTORY_BARS}) JOIN ({MOMENTUM_VOTES}) USING (symbol, bar_ts) WHERE n > 46
    )
    SELECT history.symbol, history.bar_ts, close_price, coalesce(model.voto, 0) AS model_vote,
        history.voto AS momentum_vote, model_vote + momentum_vote AS vote_sum
    FROM history ASOF LEFT JOIN model ON history.symbol = model.symbol AND history.bar_ts > model.bar_ts
"""
