"""Safe mode: block orders while any monitored topic is stale."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import MICROS_PER_SECOND
from barloom.functions.literals import text
from barloom.operators.relational import with_columns, select_columns, aggregate_by
from barloom.operators.series import running_max
from barloom.session import materialize
from barloom.sources import bus
from barloom.streaming.ordered import OrderedStream
from barloom.streaming.runner import CATCH_UP_TRIGGER, Pace, TableWrites
from barloom.streaming.sessions import MESSAGE_KEY, SESSIONS, only_on


@job
def silence_veto_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    tolerated_seconds: int = 150,
) -> DataFrame:
    """Route buy and sell decisions to ``decisions``, or to ``paused`` while a monitored topic is stale.

    A topic is stale if it has appeared in the session but its last message is older than ``tolerated_seconds``.
    Any message counts as a heartbeat, regardless of payload. Trading resumes automatically, but paused
    decisions are not replayed.
    """
    stream = OrderedStream(spark, tables_dir, "bus_messages", output_dir, pace)
    decisions_table = stream.appended("decisions")
    paused_table = stream.appended("paused")
    last_seen = {
        f"{topic}_at": running_max(only_on(topic, "received_at"))
        for topic in bus.MONITORED_TOPICS
    }
    age_exprs = {
        topic: f"(unix_micros(received_at) - unix_micros({topic}_at)) / {MICROS_PER_SECOND}"
        for topic in sorted(bus.MONITORED_TOPICS)
    }
    stale_topics = ", ".join(
        f"IF({age} > {tolerated_seconds}, {text(topic)}, NULL)"
        for topic, age in age_exprs.items()
    )
    veto_columns = {
        "side": "action",
        "silent_topics": f"array_compact(array({stale_topics}))",
        "max_age_s": f"greatest({', '.join(age_exprs.values())})",
        "paused": "size(silent_topics) > 0",
    }

    def process_batch(rows: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        orders = SESSIONS.scan(rows, **last_seen).filter(
            "is_new AND action IS NOT NULL"
        )
        flagged = materialize(
            select_columns(
                orders, *bus.ENVELOPE_COLUMNS, payload="message", **veto_columns
            )
        )
        last_heartbeats = aggregate_by(
            rows,
            ("session_id", "topic"),
            msg_id="max(msg_id)",
            received_at="max(received_at)",
        )
        return {
            decisions_table: flagged.filter("NOT paused"),
            paused_table: flagged.filter("paused"),
        }, last_heartbeats

    relevant = stream.rows.filter(
        bus.topic_predicate([*bus.MONITORED_TOPICS, bus.DECISION])
    )
    # Only decision payloads need to be parsed.
    relevant = select_columns(
        with_columns(relevant, payload=only_on(bus.DECISION, "payload")),
        "*",
        message="payload",
    )
    decoded = bus.decode(relevant, {bus.DECISION: ["action"]}).drop("is_readable")
    messages = decoded.filter(
        f"{bus.topic_predicate(bus.MONITORED_TOPICS)} OR action IN ('BUY', 'SELL')"
    )
    stream.run_in_order(messages, SESSIONS, process_batch)
    return (
        decisions_table.read()
        .union(paused_table.read())
        .selectExpr(*MESSAGE_KEY, *veto_columns)
    )
