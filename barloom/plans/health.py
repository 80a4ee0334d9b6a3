"""Health metrics for data feeds and processes."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import (
    MICROS_PER_SECOND,
    period_index,
    period_start,
    to_utc_date,
)
from barloom.functions.statistics import approx_quantiles
from barloom.operators.relational import select_columns, union_by_name, aggregate_by
from barloom.operators.series import SeriesSpec, previous_value
from barloom.session import materialize
from barloom.sources import bus
from barloom.sources.gateway import IS_VALID_TICK
from barloom.sources.tables import read_table


@job
def silent_sources(
    spark: SparkSession, tables_dir: str, tolerated_seconds: int = 150
) -> DataFrame:
    """Find gaps over ``tolerated_seconds`` in monitored topics, ending at the next message or the session's end.

    While a process is not publishing, the system has incomplete data and trading should pause.
    """
    source_keys = ("session_id", "topic")
    messages = select_columns(
        read_table(spark, tables_dir, "bus_messages"),
        "session_id",
        "received_at",
        topic=f"IF({bus.topic_predicate(bus.MONITORED_TOPICS)}, topic, NULL)",
        period=period_index("received_at", tolerated_seconds),
    )
    # A gap over the threshold cannot fit in one period, so only each period's first and last messages are needed.
    periods = aggregate_by(
        messages,
        [*source_keys, "period"],
        first_at="min(received_at)",
        last_at="max(received_at)",
    )
    periods = materialize(periods)

    monitored_periods = select_columns(
        periods.filter("topic IS NOT NULL"), "*", day=to_utc_date("first_at")
    )
    gaps = SeriesSpec(source_keys, "period", "day").scan(
        monitored_periods, silent_from=previous_value("last_at")
    )
    trailing_gaps = aggregate_by(periods, source_keys, silent_from="max(last_at)")
    all_gaps = union_by_name(
        select_columns(
            gaps, *source_keys, "silent_from", silent_until="first_at", recovered="true"
        ),
        select_columns(
            trailing_gaps,
            "*",
            silent_until="max(silent_from) OVER (PARTITION BY session_id)",
            recovered="false",
        ),
    )
    gap_seconds = (
        f"(unix_micros(silent_until) - unix_micros(silent_from)) / {MICROS_PER_SECOND}"
    )
    outages = all_gaps.filter(
        f"topic IS NOT NULL AND {gap_seconds} > {tolerated_seconds}"
    )
    return outages.selectExpr(
        *source_keys,
        "silent_from",
        "silent_until",
        f"{gap_seconds} AS silent_s",
        "recovered",
    )


@job
def spread_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the approximate p50 and p99 of the spread and feed latency (in milliseconds) per symbol and hour.

    These show when trading is unusually costly or quotes are unusually stale.
    """
    quotes = select_columns(
        read_table(spark, tables_dir, "ticks").filter(IS_VALID_TICK),
        "tick_id",
        "symbol",
        hour_ts=period_start("tick_ts", 3600),
        spread="ask - bid",
        delay="(unix_micros(received_at) - unix_micros(tick_ts)) / 1000",
    ).distinct()
    quantile_exprs = {
        name: approx_quantiles(name, 0.5, 0.99) for name in ("spread", "delay")
    }
    return select_columns(
        aggregate_by(
            quotes, ["symbol", "hour_ts"], quotes="count(*)", **quantile_exprs
        ),
        "symbol",
        "hour_ts",
        "quotes",
        spread_p50="spread[0]",
        spread_p99="spread[1]",
        delay_p50="delay[0]",
        delay_p99="delay[1]",
    )
