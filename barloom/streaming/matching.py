"""Stream-stream interval join of pulses and votes.

Spark keeps both join sides and the deduplication IDs in its state store until the watermark passes
them. It also drops rows that arrive behind the watermark, so every message is logged and the rare
late arrival is joined against that log instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.catalog import job
from barloom.functions.clock import MICROS_PER_SECOND, period_index
from barloom.operators.relational import (
    with_columns_evaluated_once,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.session import materialize
from barloom.sources import bus
from barloom.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    TableStream,
    TableWrites,
    build_range_predicate,
    deduplicate_batch,
)
from barloom.streaming.sessions import on

_FIELDS_BY_TOPIC = {bus.PULSE: ("regime_id",), bus.VOTE: ("experto_id", "voto")}
_IS_VALID_MESSAGE = f"""is_readable AND ({on(bus.PULSE)} OR
    sequence_id IS NOT NULL AND experto_id IS NOT NULL AND voto IS NOT NULL)"""
_PULSE_COLUMNS = ("pulse_msg_id", "session_id", "sequence_id", "regime_id")
_RESPONSE_COLUMNS = {
    "delay_s": f"(unix_micros(voted_at) - unix_micros(pulsed_at)) / {MICROS_PER_SECOND}",
    "in_time": "vote_msg_id < pulse_msg_id",
}
_MATCH_COLUMNS = (
    "pulse_msg_id",
    "vote_msg_id",
    *_PULSE_COLUMNS[1:],
    *_FIELDS_BY_TOPIC[bus.VOTE],
)


@dataclass(frozen=True)
class JoinTimeBounds:
    """Maximum difference in arrival time between a pulse and its votes."""

    seconds: int

    def pairs(
        self, pulses: DataFrame, votes: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the pulse messages in ``pulses`` with the vote messages in ``votes``, in streaming or batch mode.

        The join key includes a time bucket so that a constant sequence ID does not become a hot key.
        """
        interval = f"INTERVAL {self.seconds} SECONDS"
        bucket_seconds = 2 * self.seconds
        pulses = select_columns(
            _select_pulses(pulses),
            "*",
            period=period_index("pulsed_at", bucket_seconds),
        )
        first_bucket = period_index(f"received_at - {interval}", bucket_seconds)
        votes = select_columns(
            votes.filter(on(bus.VOTE)),
            *(
                "msg_id AS vote_msg_id",
                "received_at AS voted_at",
                *_FIELDS_BY_TOPIC[bus.VOTE],
            ),
            voted_session="session_id",
            voted_packet="sequence_id",
            voted_period=f"explode(array({first_bucket}, {first_bucket} + 1))",
        )
        join_condition = f"""session_id = voted_session AND sequence_id = voted_packet AND period = voted_period
            AND voted_at >= pulsed_at - {interval} AND voted_at <= pulsed_at + {interval}"""
        return select_columns(
            pulses.join(votes, F.expr(join_condition), how),
            *_MATCH_COLUMNS,
            **_RESPONSE_COLUMNS,
        )


@job
def pulse_vote_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    reach_seconds: int = 10,
    grace_seconds: int = 60,
) -> DataFrame:
    """Join each regime pulse with the votes on the same bar and append the matches to ``answers``.

    A vote matches if it arrives within ``reach_seconds`` of the pulse. It is ``in_time`` if it preceded
    the pulse and therefore counted toward its consensus. An unmatched pulse is written to ``unanswered``
    once event time has advanced by ``reach_seconds`` plus ``grace_seconds``. Messages that exceed the
    grace period are recorded in ``late`` but are still matched. The result has one row per match and one
    per pulse that is still unmatched.
    """
    stream = TableStream(spark, tables_dir, "bus_messages", output_dir, pace)
    join_bounds = JoinTimeBounds(reach_seconds)
    answers_table, unanswered_table, late_table = map(
        stream.appended, ("answers", "unanswered", "late")
    )
    log_table = stream.upserted("log", ("msg_id", "received_at"), sorted_by=["msg_id"])
    clock_table = stream.upserted("clock", ["topic"])
    messages = stream.rows.filter(bus.topic_predicate(_FIELDS_BY_TOPIC)).drop("symbol")
    pulses, votes = (
        _decode_topic(messages, topic, grace_seconds) for topic in _FIELDS_BY_TOPIC
    )

    def process_batch(batch: DataFrame, batch_id: int) -> TableWrites:
        batch = materialize(batch)
        joined = batch.filter("msg_id IS NULL")
        incoming = batch.filter("msg_id IS NOT NULL").select(pulses.columns)
        valid_messages = incoming.filter(_IS_VALID_MESSAGE).distinct()
        max_times = aggregate_by(incoming, ["topic"], reached="max(received_at)")
        previous_max_times = [clock_table.as_of(batch_id - 1)] if batch_id else []
        writes = {
            answers_table: joined.filter("vote_msg_id IS NOT NULL").select(
                *_MATCH_COLUMNS, *_RESPONSE_COLUMNS
            ),
            unanswered_table: joined.filter("vote_msg_id IS NULL").select(
                *_PULSE_COLUMNS
            ),
            log_table: valid_messages,
            clock_table: aggregate_by(
                union_by_name(max_times, *previous_max_times),
                ["topic"],
                reached="max(reached)",
            ),
        }
        if batch_id:
            watermark = (
                previous_max_times[0]
                .selectExpr(f"max(reached) - INTERVAL {grace_seconds} SECONDS")
                .scalar()
            )
            # Up to this cutoff, Spark may have dropped either the message or its match on the other join side.
            late_candidates = valid_messages.filter(
                F.expr(f"received_at - INTERVAL {reach_seconds} SECONDS") <= watermark
            )
            if not late_candidates.isEmpty():
                late_candidates = materialize(
                    deduplicate_batch(late_candidates, batch_id, "msg_id", log_table)
                )
                range_predicate = build_range_predicate(
                    late_candidates,
                    "received_at",
                    margin=reach_seconds * MICROS_PER_SECOND,
                )
                history = union_by_name(
                    log_table.as_of(batch_id - 1), valid_messages
                ).filter(range_predicate)
                match_dfs = (
                    writes[answers_table],
                    join_bounds.pairs(late_candidates, history),
                    join_bounds.pairs(history, late_candidates),
                )
                writes |= {
                    answers_table: union_by_name(*match_dfs).distinct(),
                    late_table: late_candidates.filter(
                        F.col("received_at") <= watermark
                    ),
                }
        return writes

    # The join must come first: Spark propagates the watermark only to the first reader of a reused shuffle.
    stream.run(
        union_by_name(
            join_bounds.pairs(
                _deduplicate_valid_messages(pulses),
                _deduplicate_valid_messages(votes),
                "left",
            ),
            pulses,
            votes,
        ),
        process_batch,
    )
    matches = answers_table.read()
    unmatched_pulses = (
        _select_pulses(log_table.read())
        .select(*_PULSE_COLUMNS)
        .join(matches, "pulse_msg_id", "anti")
    )
    return union_by_name(matches, unmatched_pulses)


def _select_pulses(messages: DataFrame) -> DataFrame:
    pulses = messages.filter(on(bus.PULSE))
    return select_columns(
        pulses, "msg_id AS pulse_msg_id", *_PULSE_COLUMNS[1:], pulsed_at="received_at"
    )


def _decode_topic(messages: DataFrame, topic: str, grace_seconds: int) -> DataFrame:
    """Decode one topic's messages. Both topics advance the watermark, in case this one goes idle.

    Deduplication already requires a shuffle by ID. The log reuses it, so each payload is parsed only once.
    """
    watermarked = messages.withWatermark(
        "received_at", f"{grace_seconds} seconds"
    ).withColumnRenamed("topic", "sent_on")
    topic_messages = (
        with_columns_evaluated_once(watermarked, topic="sent_on")
        .filter(on(topic))
        .select(messages.columns)
    )
    return bus.decode(topic_messages, _FIELDS_BY_TOPIC).repartition("msg_id")


def _deduplicate_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages, deduplicated by ``msg_id`` within the watermark."""
    # Block filter pushdown and column pruning so that the shuffle stays identical to the log's and is reused.
    packed = with_columns_evaluated_once(
        messages, content="struct(* EXCEPT (msg_id, received_at))"
    )
    return (
        packed.select("msg_id", "received_at", "content.*")
        .filter(_IS_VALID_MESSAGE)
        .dropDuplicatesWithinWatermark(["msg_id"])
    )
