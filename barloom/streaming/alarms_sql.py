"""DuckDB reference query that the tests use to verify the final alarms table."""

SILENCE_ALARM_STREAM = """
    WITH signs AS (
        SELECT session_id, 'session' AS source, received_at FROM bus_messages
        UNION
        SELECT session_id, topic, received_at FROM bus_messages
        WHERE topic IN ('market_data_stream', 'brain_raw_pulse', 'vestibular_perception', 'brain_consensus_state',
                        'homeostasis_status')
    )
    SELECT session_id, source, received_at AS last_seen_at, received_at + INTERVAL 150 SECOND AS alarm_at,
        lead(received_at) OVER (PARTITION BY session_id, source ORDER BY received_at) AS cleared_at
    FROM signs
    QUALIFY coalesce(cleared_at, max(received_at) OVER ()) > alarm_at
"""
