"""DuckDB reference queries that the tests use to verify the final tables of the feed streams."""

from barloom.plans.indicators_sql import build_per_bar_query
from barloom.sources.schemas import INDICATOR_COLUMNS

INDICATOR_UPSERT_STREAM = build_per_bar_query(
    "poll_id", "close_price", *INDICATOR_COLUMNS
)

TICK_BARS_STREAM = """
    WITH quotes AS (
        SELECT DISTINCT *, unnest(['M1', 'M15']) AS timeframe, unnest([60, 900]) AS period
        FROM ticks WHERE bid > 0 AND ask >= bid
    )
    SELECT symbol, timeframe, to_timestamp(floor(epoch(tick_ts) / period) * period) AS bar_ts,
        first(bid ORDER BY tick_ts, tick_id) AS open_price, max(bid) AS high_price, min(bid) AS low_price,
        last(bid ORDER BY tick_ts, tick_id) AS close_price, count(*) AS tick_volume, min(ask - bid) AS spread
    FROM quotes
    GROUP BY symbol, timeframe, bar_ts
"""
