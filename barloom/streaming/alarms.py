"""Heartbeat monitoring using Spark's keyed state and event-time timeouts.

An *activity interval* is a sequence of heartbeats with no gap longer than the tolerance. Each task
pre-aggregates its messages into intervals, so the stateful operator receives only a few rows per source
regardless of message volume. The state consists of four values and a timeout. Timeouts are triggered
by the watermark, which is the latest received_at across the whole bus.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barloom.catalog import job
from barloom.functions.clock import MICROS_PER_SECOND
from barloom.functions.literals import text
from barloom.operators.relational import (
    with_columns,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.operators.series import window
from barloom.session import materialize
from barloom.sources import bus
from barloom.streaming.runner import CATCH_UP_TRIGGER, Pace, TableStream, TableWrites

_SOURCES_ARRAY_EXPR = (
    f"array({', '.join(map(text, ('session', *bus.MONITORED_TOPICS)))})"
)
_SOURCE_KEY = ["session_id", "source"]
_ALARM_KEY = [*_SOURCE_KEY, "last_seen_at"]
_ACTIVITY_INTERVAL_SCHEMA = "session_id bigint, source int, since bigint, until bigint"
_MONITOR_STATE_SCHEMA = (
    "first bigint, spell_start bigint, last bigint, is_silent boolean"
)
# Event types: a heartbeat gap, a retracted open alarm, and a late interval that may overlap an earlier gap.
_SILENCE, _FALSE_ALARM, _STRAGGLER = range(3)


@job
def silence_alarm_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    tolerated_seconds: int = 150,
) -> DataFrame:
    """Maintain the ``alarms`` table, with one alarm per heartbeat gap in a session or monitored topic.

    Every message counts as a heartbeat. An alarm is raised once other messages advance the watermark past
    the timeout, and is cleared when its source resumes. If late data shows that there was no such gap,
    the alarm stays in the table with ``is_withdrawn`` set and is excluded from the result.
    """
    stream = TableStream(spark, tables_dir, "bus_messages", output_dir, pace)
    alarms_table = stream.upserted("alarms", _ALARM_KEY)
    tolerance = tolerated_seconds * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, batch_id: int) -> TableWrites:
        events_df = materialize(
            with_columns(batch_df, source=f"{_SOURCES_ARRAY_EXPR}[source]")
        )
        changes_df = events_df.where(f"kind != {_STRAGGLER}")
        late_intervals_df = events_df.where(f"kind = {_STRAGGLER}")
        if batch_id and not late_intervals_df.isEmpty():
            existing_df = alarms_table.as_of(
                batch_id - 1, late_intervals_df.select(_SOURCE_KEY)
            ).where("NOT is_withdrawn")
            changes_df = union_by_name(
                changes_df,
                _revise_cleared_alarms(existing_df, late_intervals_df, tolerance),
            )
        timestamp_exprs = {
            "last_seen_at": "since",
            "alarm_at": f"since + {tolerance}",
            "cleared_at": "until",
        }
        timestamp_exprs = {
            name: f"timestamp_micros({micros})"
            for name, micros in timestamp_exprs.items()
        }
        return {
            alarms_table: select_columns(
                changes_df,
                *_SOURCE_KEY,
                **timestamp_exprs,
                is_withdrawn=f"kind = {_FALSE_ALARM}",
            )
        }

    intervals_by_source = _with_bus_watermark(
        _build_activity_intervals(stream.rows, tolerance)
    ).groupBy(_SOURCE_KEY)
    update_state = partial(_update_alarm_state, tolerance)
    timeout_conf = GroupStateTimeout.EventTimeTimeout
    stream.run(
        intervals_by_source.applyInPandasWithState(
            update_state,
            f"{_ACTIVITY_INTERVAL_SCHEMA}, kind int",
            _MONITOR_STATE_SCHEMA,
            "append",
            timeout_conf,
        ),
        process_batch,
    )
    return (
        alarms_table.read()
        .where("NOT is_withdrawn")
        .select(*_ALARM_KEY, "alarm_at", "cleared_at")
    )


def _build_activity_intervals(messages_df: DataFrame, tolerance: int) -> DataFrame:
    """Build activity intervals in microseconds per source and Arrow batch. Intervals may overlap across batches."""

    def aggregate_heartbeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            heartbeats = batch.sort_by(
                [(name, "ascending") for name in batch.schema.names]
            )
            session_ids, sources, timestamps = (
                column.to_numpy() for column in heartbeats.columns
            )
            is_boundary = (
                (np.diff(session_ids) != 0)
                | (np.diff(sources) != 0)
                | (np.diff(timestamps) > tolerance)
            )
            yield heartbeats.filter(np.append(True, is_boundary)).append_column(
                "until", pa.array(timestamps[np.append(is_boundary, True)])
            )

    topic_index_expr = f"IF({bus.topic_predicate(bus.MONITORED_TOPICS)}, int(array_position({_SOURCES_ARRAY_EXPR}, topic)) - 1, NULL)"
    source_expr = f"explode(array_compact(array(0, {topic_index_expr})))"
    return select_columns(
        messages_df, "session_id", source=source_expr, since="unix_micros(received_at)"
    ).mapInArrow(aggregate_heartbeats, _ACTIVITY_INTERVAL_SCHEMA)


def _with_bus_watermark(intervals_df: DataFrame) -> DataFrame:
    """Add a watermark that advances with the intervals but never drops late ones.

    Each row is duplicated. Only the copy has an event time, and it is filtered out after updating the
    watermark. Watermarks have millisecond precision, so microseconds are encoded as milliseconds.
    """
    duplicated_df = select_columns(
        intervals_df, "*", clock="explode(array(timestamp_millis(until), NULL))"
    )
    return duplicated_df.withWatermark("clock", "0 seconds").where("clock IS NULL")


def _update_alarm_state(
    tolerance: int, source: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a source's state with its new activity intervals (none on timeout) and emit change events."""
    intervals = [
        interval
        for pdf in frames
        for interval in zip(pdf["since"].tolist(), pdf["until"].tolist())
    ]
    first_seen, interval_start, prev_last_seen, was_silent = state.getOption or (
        *[intervals[0][0]] * 3,
        False,
    )
    events = [
        (since, until, _STRAGGLER)
        for since, until in intervals
        if first_seen < until and since < interval_start
    ]

    intervals = sorted([*intervals, (first_seen, prev_last_seen)])
    (first_seen, last_seen), gaps = intervals[0], {}
    for since, until in intervals:
        if since - last_seen > tolerance:
            gaps[last_seen], interval_start = since, max(interval_start, since)
        last_seen = max(last_seen, until)

    is_silent = state.getCurrentWatermarkMs() - last_seen > tolerance
    if not is_silent:
        state.setTimeoutTimestamp(last_seen + tolerance)
    elif not was_silent or last_seen > prev_last_seen:
        gaps[last_seen] = None
    if was_silent and last_seen > prev_last_seen and prev_last_seen not in gaps:
        events.append((prev_last_seen, None, _FALSE_ALARM))
    state.update((first_seen, interval_start, last_seen, is_silent))

    events += [(since, until, _SILENCE) for since, until in gaps.items()]
    if events:
        rows = [(*source, *event) for event in events]
        yield pd.DataFrame(
            rows, columns=[*_SOURCE_KEY, "since", "until", "kind"], dtype=object
        )


def _revise_cleared_alarms(
    alarms_df: DataFrame, late_intervals_df: DataFrame, tolerance: int
) -> DataFrame:
    """Recompute cleared alarms in the time range of the late data, returning remaining gaps and retractions."""
    late_bounds_df = aggregate_by(
        late_intervals_df, _SOURCE_KEY, earliest="min(since)", latest="max(until)"
    )
    gaps_df = select_columns(
        alarms_df,
        *_SOURCE_KEY,
        since="unix_micros(last_seen_at)",
        until="unix_micros(cleared_at)",
    )
    gaps_df = materialize(
        gaps_df.join(late_bounds_df, _SOURCE_KEY).where(
            "earliest < until AND since < latest"
        )
    )

    def explode_endpoints(intervals_df: DataFrame, delta: int) -> DataFrame:
        endpoints_expr = f"array(struct(since AS at, {delta} AS change), struct(until AS at, {-delta} AS change))"
        return intervals_df.selectExpr(*_SOURCE_KEY, f"inline({endpoints_expr})")

    deltas_df = aggregate_by(
        union_by_name(
            explode_endpoints(gaps_df, -1), explode_endpoints(late_intervals_df, 1)
        ),
        [*_SOURCE_KEY, "at"],
        change="sum(change)",
    )
    over_clause = f"OVER ({window(_SOURCE_KEY, 'at')})"
    segments_df = select_columns(
        deltas_df,
        *_SOURCE_KEY,
        since="at",
        until=f"lead(at) {over_clause}",
        life=f"sum(change) {over_clause}",
    )
    remaining_gaps_df = segments_df.where(f"life < 0 AND until - since > {tolerance}")
    reconciled_df = remaining_gaps_df.join(
        gaps_df.select(*_SOURCE_KEY, "since"), [*_SOURCE_KEY, "since"], "full"
    )
    return select_columns(
        reconciled_df,
        *_SOURCE_KEY,
        "since",
        "until",
        kind=f"IF(until IS NULL, {_FALSE_ALARM}, {_SILENCE})",
    )
