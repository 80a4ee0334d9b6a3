"""DuckDB reference query that the tests use to verify ``silent_sources``."""

SILENT_SOURCES = """
    WITH signs AS (
        SELECT DISTINCT session_id, topic, received_at, max(received_at) OVER (PARTITION BY session_id) AS session_end
        FROM bus_messages
    )
    SELECT session_id, topic, received_at AS silent_from,
        coalesce(lead(received_at) OVER source, session_end) AS silent_until,
        (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_s,
        lead(received_at) OVER source IS NOT NULL AS recovered
    FROM signs
    WHERE topic IN (
        'market_data_stream', 'brain_raw_pulse', 'vestibular_perception', 'brain_consensus_state', 'homeostasis_status')
    WINDOW source AS (PARTITION BY session_id, topic ORDER BY received_at)
    QUALIFY silent_s > 150
"""
