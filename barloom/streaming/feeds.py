"""Streams that ingest market data: historical rows, terminal polls and live quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import (
    SECONDS_PER_DAY,
    TIMEFRAME_SECONDS,
    period_start,
    format_utc_timestamp,
)
from barloom.functions.literals import text
from barloom.operators.bars import (
    BAR_KEY,
    MINUTE_POLL_SERIES,
    POLL_COLUMNS,
    POLLED_SERIES,
    POLLED_BAR_KEY,
    RANGE_COLUMNS,
    TICK_BAR_AGGREGATES,
    TICK_BAR_PRICES,
    build_partial_minute_bars,
    get_minute_polls,
    get_latest_polled_bars,
)
from barloom.operators.frames import (
    FRAME_BARS,
    compute_latest_indicators,
    get_latest_frame,
    compute_published_indicators,
)
from barloom.operators.indicators import AVERAGES, VOLUME_BARS, with_indicators
from barloom.operators.relational import (
    with_columns,
    newest,
    select_columns,
    union_by_name,
    aggregate_by,
    top,
)
from barloom.operators.series import ROW_INDEX, arrival_series, total, window
from barloom.operators.smoothing import seed_column
from barloom.session import materialize
from barloom.sources import bus
from barloom.sources.gateway import IS_VALID_TICK
from barloom.sources.schemas import INDICATOR_COLUMNS, MARKET_FIELDS
from barloom.streaming.ordered import OrderedStream
from barloom.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    TableStream,
    TableWrites,
    union_with_stored_rows,
)

HISTORY_ROWS = arrival_series("symbol", "row_id")

_MARKET_TABLE_COLUMNS = tuple(dict.fromkeys([*INDICATOR_COLUMNS, *AVERAGES]))


def publish_bars(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the live feed rows for new polls in ``MINUTE_POLL_SERIES``, and the polls to retain as state."""
    latest_bars = newest(polls, BAR_KEY, "poll_id", POLL_COLUMNS)
    lookback_bars = top(latest_bars, ["symbol"], "bar_ts DESC", FRAME_BARS).drop(
        "place"
    )
    last_poll = newest(polls, ["symbol"], "poll_id", ("bar_ts", *POLL_COLUMNS))
    return (
        compute_published_indicators(MINUTE_POLL_SERIES, polls, wanted="is_new"),
        union_by_name(lookback_bars, last_poll).distinct(),
    )


@job
def history_feed_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish each history row to ``messages`` as a market message with a per-symbol sequence number.

    Late, duplicate and incomplete rows pass through unchanged for downstream consumers to handle.
    """
    stream = OrderedStream(spark, tables_dir, "market_history", output_dir, pace)
    messages_table = stream.appended("messages")
    payload_fields = {field: bus.column_name(field) for field in MARKET_FIELDS}

    def process_batch(batch: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        sequenced_rows = HISTORY_ROWS.scan(
            batch, sequence_id=total("stands_for")
        ).filter("is_new")
        next_state = aggregate_by(
            batch, ["symbol"], row_id="max(row_id)", stands_for="sum(stands_for)"
        )
        return {
            messages_table: _to_market_messages(
                sequenced_rows, "row_id", ["row_id"], **payload_fields
            )
        }, next_state

    stream.run_in_order(
        select_columns(stream.rows, "*", stands_for="1L"),
        HISTORY_ROWS,
        process_batch,
        unique_ids=True,
    )
    return messages_table.read().selectExpr(
        "row_id", "symbol", "sequence_id", "topic", "market_time", "payload"
    )


@job
def live_feed_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish each new minute bar to ``messages``, as first polled, with 18 indicators from the last 400 bars.

    Late and revised bars affect the indicators of subsequent rows but are never published themselves.
    """
    stream = OrderedStream(spark, tables_dir, "bars", output_dir, pace)
    messages_table = stream.appended("messages")

    def process_batch(polls: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        bars, next_state = publish_bars(polls)
        bars = select_columns(
            bars, "*", sequence_id=f"unix_seconds(bar_ts) DIV {TIMEFRAME_SECONDS['M1']}"
        )
        return {
            messages_table: _to_market_messages(
                bars,
                "poll_id",
                ("bar_ts", "poll_id", "close_price", *INDICATOR_COLUMNS),
            )
        }, next_state

    stream.run_in_order(
        get_minute_polls(stream.rows),
        MINUTE_POLL_SERIES,
        process_batch,
        unique_ids=True,
    )
    return messages_table.read().selectExpr(
        *BAR_KEY, "poll_id", "market_time", "close_price", *INDICATOR_COLUMNS
    )


@job
def htf_context_upsert(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert each symbol's latest 15-minute bar into ``context``, with indicators from its last 400 bars."""
    stream = TableStream(spark, tables_dir, "bars", output_dir, pace)
    frames_table = stream.upserted("frames", ["symbol"])
    context_table = stream.upserted("context", ["symbol"])

    def process_batch(polls: DataFrame, batch_id: int) -> TableWrites:
        lookback_bars = materialize(
            get_latest_frame(
                newest(
                    union_with_stored_rows(polls, batch_id, frames_table),
                    POLLED_BAR_KEY,
                    "poll_id",
                )
            )
        )
        latest_indicators = compute_latest_indicators(lookback_bars).selectExpr(
            *BAR_KEY, "frame_bars", "close_price", *INDICATOR_COLUMNS
        )
        return {frames_table: lookback_bars, context_table: latest_indicators}

    polls = stream.rows.filter("timeframe = 'M15'")
    stream.run(
        select_columns(
            polls,
            *POLLED_SERIES.keys,
            *POLL_COLUMNS,
            bar_ts="timestamp_seconds(epoch_s)",
        ),
        process_batch,
    )
    return context_table.read()


@job
def indicator_upsert_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert polled bars into the ``market`` table, recomputing indicators after late and revised bars.

    Each series is recomputed incrementally from its earliest changed bar. The moving averages stored
    with an earlier bar seed the computation, so older history is not needed.
    """
    stream = TableStream(spark, tables_dir, "bars", output_dir, pace)
    market_table = stream.upserted("market", POLLED_BAR_KEY, sorted_by=POLLED_BAR_KEY)
    calendar_table = stream.upserted("calendar", POLLED_SERIES.slice_keys)

    def process_batch(polls: DataFrame, batch_id: int) -> TableWrites:
        bars = materialize(
            select_columns(
                get_latest_polled_bars(polls, *POLL_COLUMNS), "*", is_affected="true"
            )
        )
        if batch_id:
            stored_bars, daily_counts = (
                table.as_of(batch_id - 1, bars.select(*POLLED_SERIES.keys))
                for table in (market_table, calendar_table)
            )
            bars = materialize(_get_bars_to_recompute(bars, stored_bars, daily_counts))
        recomputed_bars = with_indicators(bars, _MARKET_TABLE_COLUMNS).filter(
            "is_affected"
        )
        return {
            market_table: recomputed_bars.selectExpr(
                *POLLED_BAR_KEY, "day", *POLL_COLUMNS, *_MARKET_TABLE_COLUMNS
            ),
            calendar_table: aggregate_by(
                bars, POLLED_SERIES.slice_keys, bars="count(*)"
            ),
        }

    stream.run(stream.rows.drop("open_price", "spread"), process_batch)
    return market_table.read().selectExpr(
        *POLLED_BAR_KEY, "poll_id", "close_price", *INDICATOR_COLUMNS
    )


@job
def tick_bars_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert 1-minute and 15-minute bid bars into ``bars``, applying ticks no matter how late they arrive.

    Ticks with a missing, zero or crossed price are written to ``quarantine``.
    """
    stream = TableStream(spark, tables_dir, "ticks", output_dir, pace)
    bars_table = stream.upserted("bars", POLLED_BAR_KEY, sorted_by=["bar_ts"])
    quarantine_table = stream.appended("quarantine")
    timeframe_map = f"map({', '.join(f'{text(name)}, {seconds}' for name, seconds in TIMEFRAME_SECONDS.items())})"

    def process_batch(ticks: DataFrame, batch_id: int) -> TableWrites:
        minute_bars = build_partial_minute_bars(ticks.filter(IS_VALID_TICK))
        partial_bars = minute_bars.selectExpr(
            "*", f"explode({timeframe_map}) AS (timeframe, seconds)"
        )
        partial_bars = with_columns(
            partial_bars, bar_ts=period_start("bar_ts", "seconds")
        ).drop("seconds")
        merged_bars = aggregate_by(
            union_with_stored_rows(
                partial_bars, batch_id, bars_table, ordered_key="bar_ts"
            ),
            POLLED_BAR_KEY,
            **TICK_BAR_AGGREGATES,
        )
        return {
            bars_table: with_columns(merged_bars, **TICK_BAR_PRICES),
            quarantine_table: ticks.filter(f"({IS_VALID_TICK}) IS NOT TRUE"),
        }

    stream.run_once_each(stream.rows, "tick_id", process_batch)
    return bars_table.read().selectExpr(
        *POLLED_BAR_KEY, "open_price", *RANGE_COLUMNS, "tick_volume", "spread"
    )


def _to_market_messages(
    bars: DataFrame, id_column: str, columns: Sequence[str], **fields: str
) -> DataFrame:
    """Convert bars to bus messages, with one session per symbol."""
    envelope_exprs = {
        "msg_id": id_column,
        "session_id": "xxhash64(symbol)",
        "received_at": "bar_ts",
    }
    messages = select_columns(
        bars, "*", **envelope_exprs, market_time=format_utc_timestamp("bar_ts")
    )
    return bus.build_replies(messages, bus.MARKET, ["market_time", *columns], **fields)


def _get_bars_to_recompute(
    incoming_bars: DataFrame, stored_bars: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Return the bars needed to recompute each series in ``incoming_bars``, with positions and seed values.

    Each range starts at the latest midnight that leaves enough unchanged bars for the volume moving average.
    That start is derived from the bar counts in ``daily_counts`` to avoid scanning the stored table.
    """
    keys = list(POLLED_SERIES.keys)
    earliest_changes = aggregate_by(
        incoming_bars, keys, changed_ts="min(bar_ts)", changed_day="min(day)"
    )
    unchanged_days = daily_counts.join(earliest_changes, keys).filter(
        "day < changed_day"
    )
    unchanged_days = select_columns(
        unchanged_days,
        "*",
        is_needed=f"sum(bars) OVER ({window(keys, 'day DESC')}) - bars < {VOLUME_BARS}",
    )
    restart_points = aggregate_by(
        unchanged_days,
        keys,
        first_day="min(IF(is_needed, day, NULL))",
        skipped="sum(IF(is_needed, 0, bars))",
    )
    restart_points = select_columns(
        earliest_changes.join(restart_points, keys, "left"),
        *keys,
        "changed_ts",
        skipped="coalesce(skipped, 0)",
        restart=f"bigint(unix_date(coalesce(first_day, changed_day))) * {SECONDS_PER_DAY}",
    )
    restart_points = materialize(restart_points)

    recent_bars = stored_bars.filter(_build_restart_predicate(restart_points))
    bar_versions = (
        union_by_name(recent_bars, incoming_bars)
        .join(restart_points, keys)
        .filter("unix_seconds(bar_ts) >= restart")
    )
    columns = ("day", *POLL_COLUMNS, *AVERAGES, "changed_ts", "skipped")
    return select_columns(
        POLLED_SERIES.scan(
            materialize(newest(bar_versions, POLLED_BAR_KEY, "poll_id", columns)),
            place=ROW_INDEX,
        ),
        *POLLED_BAR_KEY,
        "day",
        *POLL_COLUMNS,
        is_affected="bar_ts >= changed_ts",
        position="skipped + place",
        **{
            seed_column(name): f"IF(place = 0 AND skipped > 0, {name}, NULL)"
            for name in AVERAGES
        },
    )


def _build_restart_predicate(restart_points: DataFrame) -> str:
    """Build a Parquet pushdown predicate from at most 65 literal ranges.

    Series are bucketed by restart age so that one late series does not widen the scan for all the others.
    """
    restart_points = restart_points.withColumn(
        "newest", restart_points.selectExpr("max(restart)").scalar()
    )
    bucketed_points = select_columns(
        restart_points, "*", age="floor(log2(newest - restart + 1))"
    )
    buckets = aggregate_by(
        bucketed_points,
        ["age"],
        since="min(restart)",
        low="min(symbol)",
        high="max(symbol)",
    ).collect()
    predicates = (
        f"bar_ts >= timestamp_seconds({bucket.since}) AND symbol BETWEEN {text(bucket.low)} AND {text(bucket.high)}"
        for bucket in buckets
    )
    return " OR ".join(["false", *predicates])
