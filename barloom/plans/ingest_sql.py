"""DuckDB reference query used in tests to verify the vote validation job."""

VOTE_VALIDATION = """
    WITH votes AS (
        SELECT *,
            CASE WHEN experto_id IS NULL THEN 'no_expert'
                 WHEN bar_ts IS NULL THEN 'no_time'
                 WHEN voto IS NULL OR voto NOT IN (-1, 0, 1) THEN 'bad_vote'
                 WHEN confianza IS NULL OR confianza < 0 OR confianza > 1 THEN 'bad_confidence' END AS fault
        FROM expert_votes
    ), checked AS (
        SELECT *, max(vote_id) OVER (PARTITION BY symbol, experto_id, bar_ts, fault) AS last_vote_id,
            coalesce(fault, if(vote_id < last_vote_id, 'superseded', 'ok')) AS verdict
        FROM votes
    )
    SELECT experto_id, verdict, count(DISTINCT vote_id) AS votes, count(*) - count(DISTINCT vote_id) AS repeats
    FROM checked
    GROUP BY experto_id, verdict
"""
