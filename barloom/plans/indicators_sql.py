"""DuckDB reference queries used in tests to verify the indicator jobs."""

from barloom.sources.schemas import EMA_COLUMNS, EMA_SPANS, INDICATOR_COLUMNS


def _average(value: str, span: int) -> str:
    weight = f"pow({span - 1} / {span + 1}, now.n - past.n)"
    return f"fsum(past.{value} * {weight}) / fsum({weight})"


POLLED_BARS = """
    SELECT *, to_timestamp(epoch_s) AS bar_ts, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY epoch_s) AS n
    FROM (SELECT * FROM bars QUALIFY poll_id = max(poll_id) OVER (PARTITION BY symbol, timeframe, epoch_s))
"""

_WITH_PAST = (
    "past.symbol = now.symbol AND past.timeframe = now.timeframe AND past.n <= now.n"
)

BARS_WITH_INDICATORS = f"""
    WITH steps AS (
        SELECT *,
            close_price - lag(close_price) OVER series AS step,
            high_price - lag(high_price) OVER series AS up,
            lag(low_price) OVER series - low_price AS down,
            greatest(high_price - low_price, abs(high_price - lag(close_price) OVER series),
                     abs(low_price - lag(close_price) OVER series)) AS true_range,
            CASE WHEN n >= 20 THEN tick_volume / nullif(avg(tick_volume) OVER (series ROWS 19 PRECEDING), 0) END
                AS volumen_relativo
        FROM ({POLLED_BARS})
        WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY n)
    ), moves AS (
        SELECT *, if(step > 0, step, 0) AS gain, if(step < 0, -step, 0) AS loss,
            if(up > down AND up > 0, up, 0) AS plus, if(down > up AND down > 0, down, 0) AS minus
        FROM steps
    ), averages AS (
        SELECT now.symbol, now.timeframe, now.n,
            {", ".join(f"{_average('close_price', span)} AS ema_{span}" for span in EMA_SPANS)},
            {_average("close_price", 12)} - {_average("close_price", 26)} AS macd_val,
            100 - 100 / (1 + {_average("gain", 14)} / ({_average("loss", 14)} + 1e-9)) AS rsi_val,
            {_average("true_range", 14)} AS atr_act,
            100 * {_average("plus", 14)} / (atr_act + 1e-9) AS di_plus,
            100 * {_average("minus", 14)} / (atr_act + 1e-9) AS di_minus,
            100 * abs(di_plus - di_minus) / (di_plus + di_minus + 1e-9) AS dx
        FROM moves now JOIN moves past ON {_WITH_PAST}
        GROUP BY now.symbol, now.timeframe, now.n
    ), strength AS (
        SELECT now.symbol, now.timeframe, now.n, {_average("dx", 14)} AS adx_val
        FROM averages now JOIN averages past ON {_WITH_PAST}
        GROUP BY now.symbol, now.timeframe, now.n
    )
    SELECT *, ema_20 AS ema_princ, atr_act / nullif(close_price, 0) AS atr_rel,
        ema_20 - lag(ema_20) OVER series AS ema_princ_slope,
        rsi_val - lag(rsi_val) OVER series AS rsi_velocidad,
        adx_val - lag(adx_val) OVER series AS adx_diff,
        strftime(timezone('UTC', bar_ts), '%Y-%m-%d %H:%M:%S') AS market_time
    FROM moves JOIN averages USING (symbol, timeframe, n) JOIN strength USING (symbol, timeframe, n)
    WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY n)
"""


def build_per_bar_query(*columns: str) -> str:
    return f"SELECT symbol, timeframe, bar_ts, {', '.join(columns)} FROM ({BARS_WITH_INDICATORS})"


EMA_FAN = build_per_bar_query(*EMA_COLUMNS, "ema_princ", "ema_princ_slope")
RSI_VELOCITY = build_per_bar_query("rsi_val", "rsi_velocidad")
MACD_LINE = build_per_bar_query("macd_val")
TRUE_RANGE_ATR = build_per_bar_query("true_range", "atr_act", "atr_rel")
ADX_DMI = build_per_bar_query("di_plus", "di_minus", "adx_val", "adx_diff")
RELATIVE_VOLUME = build_per_bar_query("tick_volume", "volumen_relativo")
INDICATOR_TABLE = build_per_bar_query("market_time", "close_price", *INDICATOR_COLUMNS)

LATEST_BARS = f"""
    SELECT symbol, timeframe, bar_ts, (max(n) OVER (PARTITION BY symbol, timeframe) - n)::INT AS bars_back,
        open_price, high_price, low_price, close_price, tick_volume, spread
    FROM ({POLLED_BARS})
    QUALIFY bars_back < 400
"""

HTF_CONTEXT_JOIN = f"""
    WITH market AS ({BARS_WITH_INDICATORS})
    SELECT m1.symbol, m1.bar_ts, m1.close_price, m15.bar_ts AS htf_ts, m15.close_price AS htf_close,
        m15.ema_320 AS htf_ema_320, m15.rsi_val AS htf_rsi_val, m15.adx_val AS htf_adx_val
    FROM (SELECT * FROM market WHERE timeframe = 'M1') m1
    ASOF LEFT JOIN (SELECT * FROM market WHERE timeframe = 'M15') m15
        ON m1.symbol = m15.symbol AND m1.epoch_s + 60 >= m15.epoch_s + 900
"""

COST_VETO = f"""
    SELECT symbol, bar_ts, spread, atr_act
    FROM ({BARS_WITH_INDICATORS})
    WHERE timeframe = 'M1' AND spread - 0.1 * atr_act > 1e-9
"""
