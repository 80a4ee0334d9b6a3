"""DuckDB reference queries used by the tests to verify the perception jobs."""

from barloom.sources.schemas import REGIME_PROBABILITY_COLUMNS


def round_half_even(value: str, places: int) -> str:
    """Return SQL that rounds the value's decimal representation using half-even (banker's) rounding."""
    scaled = f"(({value})::VARCHAR::DECIMAL(30, 18) * {10**places})"
    return f"(round({scaled}) - if(abs({scaled}) % 2 = 0.5, sign({scaled}), 0))::DOUBLE / {10**places}"


HISTORY_BARS = f"""
    SELECT *, timezone('UTC', bar_ts)::DATE AS trade_date, row_number() OVER series AS n,
        lag(close_price) OVER series AS previous_close, lag(regime_id, 1, 0) OVER series AS regime_in_force
    FROM (
        SELECT *, [{", ".join(f"coalesce({name}, 0)" for name in REGIME_PROBABILITY_COLUMNS)}] AS probabilities,
            list_max(probabilities) AS confidence, list_position(probabilities, confidence) - 1 AS regime_id
        FROM market_history
        QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, bar_ts)
    )
    WHERE close_price > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_ts)
"""

REGIME_PULSES = (
    f"SELECT symbol, bar_ts, close_price, regime_id, confidence FROM ({HISTORY_BARS})"
)

NOISE_GATE = f"""
    SELECT symbol, bar_ts, regime_in_force,
        (CASE regime_in_force WHEN 5 THEN 0.0015 WHEN 6 THEN 0.0018 ELSE 0.0008 END)::DOUBLE AS noise_limit,
        {round_half_even("coalesce(atr_rel, 0)", 6)} AS noise_level,
        coalesce(atr_rel, 0) < noise_limit AS is_stable,
        if(is_stable, 1.0, 0.1)::DOUBLE AS action_potential
    FROM ({HISTORY_BARS})
"""

MOMENTUM_VOTES = f"""
    SELECT symbol, bar_ts,
        CASE WHEN adx_val > 25 AND close_price > previous_close AND rsi_val > 50 THEN 1
             WHEN adx_val > 25 AND close_price < previous_close AND rsi_val < 50 THEN -1
             ELSE 0 END AS voto,
        if(voto = 0, 0, {round_half_even("adx_val", 0)} / 100) AS confianza
    FROM ({HISTORY_BARS})
"""

EXPERT_PANEL_SIGNALS = f"""
    SELECT symbol, bar_ts, experto_id, voto, if(voto = 1, 'BUY', 'SELL') AS side, confianza, meta
    FROM (
        SELECT symbol, bar_ts, 'momentum_v1' AS experto_id, voto, confianza, NULL AS meta
        FROM ({MOMENTUM_VOTES}) WHERE voto != 0
        UNION ALL
        SELECT symbol, bar_ts, 'guardian_vestibular_v1', 1, 0, NULL FROM ({NOISE_GATE}) WHERE is_stable
        UNION ALL
        SELECT symbol, bar_ts, 'rsi_v1', if(rsi_val > 70, -1, 1), least(abs(rsi_val - 50) / 50, 1),
            if(rsi_val > 70, 'overbought', 'oversold')
        FROM ({HISTORY_BARS}) WHERE rsi_val NOT BETWEEN 30 AND 70
    )
"""

REGIME_CONSISTENCY = f"""
    WITH looked_back AS (
        SELECT symbol, bar_ts, regime_id, n,
            list(regime_id) OVER (PARTITION BY symbol ORDER BY n ROWS 9 PRECEDING) AS recent,
            n - row_number() OVER (PARTITION BY symbol, regime_id ORDER BY n) AS run
        FROM ({HISTORY_BARS})
    )
    SELECT symbol, bar_ts, regime_id,
        len([i FOR i IN range(1, len(recent)) IF recent[i] != recent[i + 1]])::INT AS regime_changes,
        len([other FOR other IN recent IF other = regime_id]) / len(recent) AS stability_index,
        row_number() OVER (PARTITION BY symbol, regime_id, run ORDER BY n) AS run_bars,
        list_unique(list_reverse(recent)[:3]) = 3 AS is_erratic
    FROM looked_back
"""

REGIME_CLARITY = f"""
    SELECT symbol, bar_ts, confidence,
        list_sum([-p / list_sum(positive) * ln(p / list_sum(positive)) FOR p IN positive]) AS entropy,
        confidence > 0.65 AS is_clear, confidence < 0.50 AS is_weak
    FROM (SELECT *, [p FOR p IN probabilities IF p > 0] AS positive FROM ({HISTORY_BARS}))
"""
