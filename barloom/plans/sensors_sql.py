"""DuckDB reference queries used by the tests to verify the sensor jobs."""

from barloom.plans.perception_sql import HISTORY_BARS
from barloom.sources.schemas import EMA_COLUMNS

_SERIES = "series AS (PARTITION BY symbol ORDER BY n)"


def _z_score(value: str) -> str:
    return f"""CASE WHEN n < 45 OR {value} IS NULL THEN NULL
                    WHEN min({value}) OVER recent = max({value}) OVER recent THEN 0
                    ELSE ({value} - avg({value}) OVER recent) / (stddev_pop({value}) OVER recent + 1e-8) END"""


NORMALIZED_SENSORS = f"""
    SELECT symbol, bar_ts, rsi_val / 100 AS norm_rsi, adx_val / 100 AS norm_adx,
        {_z_score("atr_rel")} AS z_atr_rel, {_z_score("ema_princ_slope")} AS z_slope,
        {_z_score("rsi_velocidad")} AS z_rsi_velocity, {_z_score("volumen_relativo")} AS z_volume
    FROM ({HISTORY_BARS})
    WINDOW recent AS (PARTITION BY symbol ORDER BY n ROWS 44 PRECEDING)
"""

FAN_STRUCTURE = f"""
    SELECT symbol, bar_ts,
        CASE WHEN list_count(fan) < 6 THEN NULL
             WHEN list_unique(fan) = 6 AND fan = list_reverse_sort(fan) THEN 'expanded_bullish'
             WHEN list_unique(fan) = 6 AND fan = list_sort(fan) THEN 'expanded_bearish'
             ELSE 'tangled' END AS fan_status,
        CASE WHEN list_count(fan) = 6 THEN (list_max(fan) - list_min(fan)) / close_price END AS expansion_ratio,
        degrees(atan(ema_princ_slope)) AS slope_angle,
        CASE WHEN ema_320 IS NULL OR ema_princ_slope IS NULL THEN NULL
             WHEN close_price = ema_320 OR ema_princ_slope = 0 THEN 'flat'
             WHEN (close_price > ema_320) = (ema_princ_slope > 0) THEN 'aligned'
             ELSE 'pullback' END AS confluence
    FROM (SELECT *, [{", ".join(EMA_COLUMNS)}] AS fan FROM ({HISTORY_BARS}))
"""

STRUCTURE_BREAKS = f"""
    WITH halves AS (
        SELECT symbol, bar_ts, n,
            max(close_price) OVER (series ROWS BETWEEN 29 PRECEDING AND 15 PRECEDING) AS old_high,
            min(close_price) OVER (series ROWS BETWEEN 29 PRECEDING AND 15 PRECEDING) AS old_low,
            max(close_price) OVER (series ROWS 14 PRECEDING) AS new_high,
            min(close_price) OVER (series ROWS 14 PRECEDING) AS new_low,
            CASE WHEN n >= 30 AND new_high > old_high AND new_low > old_low THEN 'up'
                 WHEN n >= 30 AND new_high < old_high AND new_low < old_low THEN 'down' END AS structure
        FROM ({HISTORY_BARS})
        WINDOW {_SERIES}
    )
    SELECT symbol, bar_ts, structure, old_high, old_low, new_high, new_low
    FROM halves
    WINDOW {_SERIES}
    QUALIFY structure != coalesce(lag(structure) OVER series, 'none')
"""

TREND_ENERGY = f"""
    SELECT symbol, bar_ts,
        coalesce(adx_diff > 0 AND adx_diff > lag(adx_diff) OVER series, false) AS ignition,
        round(di_plus - di_minus, 6) AS di_gap,
        coalesce(abs(di_gap) > abs(lag(di_gap) OVER series), false) AS gap_widening,
        CASE WHEN macd_val > 0 AND lag(macd_val) OVER series <= 0 THEN 1
             WHEN macd_val < 0 AND lag(macd_val) OVER series >= 0 THEN -1
             ELSE 0 END AS macd_cross,
        coalesce(macd_cross = 1 AND ema_10 > lag(ema_10) OVER series
                 OR macd_cross = -1 AND ema_10 < lag(ema_10) OVER series, false) AS resonance
    FROM ({HISTORY_BARS})
    WINDOW {_SERIES}
"""

MOMENTUM_DIVERGENCE = f"""
    WITH history AS ({HISTORY_BARS}), extremes AS (
        SELECT *, CASE WHEN close_price > max(close_price) OVER earlier THEN 'bearish'
                       WHEN close_price < min(close_price) OVER earlier THEN 'bullish' END AS kind
        FROM history
        WINDOW earlier AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
        QUALIFY n > 30 AND kind IS NOT NULL
    ), compared AS (
        SELECT now.symbol, now.bar_ts, kind, past.bar_ts AS pivot_ts,
            if(kind = 'bearish', now.rsi_val < past.rsi_val, now.rsi_val > past.rsi_val) IS TRUE AS rsi_diverges,
            if(kind = 'bearish', now.macd_val < past.macd_val, now.macd_val > past.macd_val) IS TRUE AS macd_diverges
        FROM extremes now JOIN history past ON past.symbol = now.symbol AND now.n - past.n BETWEEN 1 AND 30
        QUALIFY row_number() OVER (
            PARTITION BY now.symbol, now.n ORDER BY if(kind = 'bearish', -1, 1) * past.close_price, past.n DESC) = 1
    )
    SELECT * FROM compared WHERE rsi_diverges OR macd_diverges
"""

EFFORT_TURBULENCE = f"""
    SELECT symbol, bar_ts,
        CASE WHEN atr_act > 0 THEN abs(close_price - previous_close) / atr_act END AS move_atr,
        CASE WHEN avg(atr_rel) OVER earlier > 0 THEN atr_rel / avg(atr_rel) OVER earlier END AS turbulence,
        coalesce(round(move_atr, 9) > 1 AND volumen_relativo < 1, false) AS hollow_move,
        coalesce(round(turbulence, 9) > 2, false) AS is_turbulent
    FROM ({HISTORY_BARS})
    WINDOW earlier AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING)
"""
