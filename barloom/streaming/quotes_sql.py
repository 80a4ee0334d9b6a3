"""DuckDB reference query that the tests use to verify the per-minute tick validation counts."""

LATE_TICK_STREAM = """
    WITH distinct_ticks AS (
        SELECT symbol, tick_id, tick_ts, if(bid > 0 AND ask >= bid, tick_ts, NULL) AS sound_ts, count(*) AS copies
        FROM ticks GROUP BY ALL
    ), clocked AS (
        SELECT *, max(sound_ts) OVER (PARTITION BY symbol ORDER BY tick_id) AS clock,
            max(sound_ts) OVER (PARTITION BY symbol) AS final_clock
        FROM distinct_ticks
    )
    SELECT symbol, date_trunc('minute', tick_ts) AS minute_ts,
        count(*) FILTER (sound_ts >= clock - INTERVAL 120 SECOND) AS accepted,
        count(*) FILTER (sound_ts < clock - INTERVAL 120 SECOND) AS late,
        count(*) FILTER (sound_ts IS NULL) AS unsound, sum(copies - 1)::BIGINT AS repeats,
        coalesce(max(final_clock) >= minute_ts + INTERVAL 180 SECOND, false) AS sealed
    FROM clocked
    GROUP BY symbol, minute_ts
"""
