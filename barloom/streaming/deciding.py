"""Trade decision stream: compute the weighted consensus of the latest votes at each pulse and emit decisions.

Most experts have weight 1, so the sum of their latest votes equals a running sum of vote deltas. Each
pulse is joined only with the experts that have a non-default weight in its reputation file, and the sum
is adjusted for those. The cost therefore does not grow with the number of experts in a session.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.literals import number, text
from barloom.functions.signals import (
    consensus_exprs,
    decision_direction,
    direction_to_side,
)
from barloom.operators.relational import (
    with_columns,
    get_first_and_last_rows,
    select_columns,
    union_by_name,
)
from barloom.operators.series import (
    SeriesSpec,
    running_max,
    last_non_null,
    running_min,
    total,
    window,
)
from barloom.rules import DEFAULT_RULES, GUARDIAN_EXPERT, TradingRules
from barloom.session import materialize
from barloom.sinks.folders import Folder
from barloom.sources import bus
from barloom.sources.reputation import parse_files
from barloom.sources.tables import read_table
from barloom.streaming.ordered import OrderedStream
from barloom.streaming.runner import CATCH_UP_TRIGGER, Pace, TableWrites
from barloom.streaming.sessions import MESSAGE_KEY, SESSIONS, on

_FIELDS_BY_TOPIC = {
    bus.VOTE: ("experto_id", "voto"),
    bus.PULSE: ("Timestamp", "Close_Price", "regime_id"),
    bus.RESULT: ("win",),
}
_ROLE_EXPR = f"""CASE WHEN experto_id IS NOT NULL AND voto IS NOT NULL THEN 'vote'
                 WHEN market_time IS NOT NULL AND close_price IS NOT NULL AND regime_id IS NOT NULL THEN 'pulse'
                 WHEN win IS NOT NULL THEN 'close'
                 WHEN {on(bus.RESULT)} THEN 'result'
                 ELSE 'other' END"""
# Only the first and last message per key affect later micro-batches.
_STATE_KEY = ("session_id", "role", "experto_id")
_EXPERT_SERIES = SeriesSpec(
    ("session_id", "experto_id"), SESSIONS.order, SESSIONS.slice
)
# An expert is early if it first voted before the guardian did.
_EXPERT_GROUP_FILTERS = {"early": "is_early", "late": "NOT is_early"}


def make_reputation_reader(
    spark: SparkSession, tables_dir: str
) -> Callable[[], DataFrame]:
    """Return a cached reader of the current expert weights that reparses the files only when they change."""
    table_folder = Folder(spark, tables_dir) / "reputation_files.parquet"
    read_cached = lru_cache(maxsize=1)(
        lambda _: materialize(
            parse_files(read_table(spark, tables_dir, "reputation_files"))
        )
    )
    return lambda: read_cached(table_folder.stamps())


@job
def executor_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    block_seconds: int = 10,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Append each pulse's consensus to ``states`` and any resulting trade decision to ``decisions``.

    A session loads the latest reputation file on its first message and after each result; missing or
    unparseable weights default to 1. Decisions are suppressed for ``block_seconds`` after a close.
    """
    stream = OrderedStream(spark, tables_dir, "bus_messages", output_dir, pace)
    states_table = stream.appended("states")
    decisions_table = stream.appended("decisions")
    columns = (
        "market_time",
        "regime_id",
        "close_price",
        "vote_sum",
        "consenso",
        "blocked",
        "side",
    )
    read_weights = make_reputation_reader(spark, tables_dir)

    def process_batch(rows: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        pulses = select_columns(
            _aggregate_weighted_votes(rows, read_weights()),
            *rows.drop("role", "experto_id", "voto").columns,
            **consensus_exprs(
                f"early * IF(guardian_vote = 0, {number(rules.veto_damping)}, 1D) + late"
            ),
            blocked=f"(received_at < closed_at + INTERVAL {block_seconds} SECONDS) IS TRUE",
        )
        pulses = materialize(
            select_columns(
                pulses,
                "*",
                side=f"IF(blocked, NULL, {direction_to_side(decision_direction(rules))})",
            )
        )
        decision_fields = {
            "action": "side",
            "price_at_entry": "close_price",
            "regime": "regime_id",
        }
        writes = {
            states_table: bus.build_replies(
                pulses, bus.CONSENSUS, columns, consenso_actual="consenso"
            ),
            decisions_table: bus.build_replies(
                pulses.filter("side IS NOT NULL"),
                bus.DECISION,
                columns,
                **decision_fields,
            ),
        }
        return writes, get_first_and_last_rows(rows, _STATE_KEY, "msg_id")

    parsed_messages = bus.decode(stream.rows, _FIELDS_BY_TOPIC).filter("is_readable")
    messages = with_columns(
        parsed_messages,
        role=_ROLE_EXPR,
        experto_id="IF(voto IS NULL, NULL, experto_id)",
    )
    stream.run_in_order(
        messages.drop("is_readable", "win", "topic"), SESSIONS, process_batch
    )
    return states_table.read().selectExpr(*MESSAGE_KEY, *columns)


def _aggregate_weighted_votes(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Return new pulses with the ``early`` and ``late`` weighted vote sums, ``guardian_vote`` and ``closed_at``."""
    enriched = SESSIONS.scan(
        rows,
        first_message=running_min("struct(msg_id, received_at)"),
        loaded_at=last_non_null("IF(role IN ('close', 'result'), received_at, NULL)"),
        closed_at=last_non_null("IF(role = 'close', received_at, NULL)"),
        guardian_vote=last_non_null(
            f"IF(experto_id = {text(GUARDIAN_EXPERT)}, voto, NULL)"
        ),
    )
    enriched = materialize(enriched.filter("role IN ('vote', 'pulse')"))
    key_columns = (*SESSIONS.slice_keys, SESSIONS.order)
    votes = select_columns(
        enriched.filter("role = 'vote'"),
        *key_columns,
        "experto_id",
        "voto",
        is_ahead="guardian_vote IS NULL",
    )
    pulses = enriched.filter("role = 'pulse' AND is_new")
    weight_overrides = _with_weights_version(pulses, weights).join(
        weights.filter("weight != 1"), ["version_id", "regime"]
    )
    expert_events = union_by_name(
        votes, weight_overrides.select(*key_columns, "experto_id", "weight")
    )
    expert_events = _EXPERT_SERIES.scan(
        expert_events,
        standing=last_non_null("bigint(voto)", before=True),
        is_early=running_max("is_ahead"),
    )
    deltas = {
        "change": "voto - coalesce(standing, 0)",
        "correction": "standing * (weight - 1)",
    }
    deltas = materialize(
        select_columns(expert_events, *key_columns, "is_early", **deltas).filter(
            "change != 0 OR correction != 0"
        )
    )

    running_sums = {
        f"{group}_sum": total(f"IF({predicate}, change, 0)")
        for group, predicate in _EXPERT_GROUP_FILTERS.items()
    }
    message_window = f"OVER ({window(SESSIONS.slice_keys, SESSIONS.order)} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    weighted_sums = {
        group: f"{group}_sum + coalesce(sum(IF({predicate}, correction, 0D)) {message_window}, 0D)"
        for group, predicate in _EXPERT_GROUP_FILTERS.items()
    }
    return select_columns(
        SESSIONS.scan(union_by_name(pulses, deltas), **running_sums),
        "*",
        **weighted_sums,
    ).filter("role = 'pulse'")


def _with_weights_version(pulses: DataFrame, weights: DataFrame) -> DataFrame:
    """Return pulse keys with ``regime`` as a string and the weights ``version_id`` as of the session's last load."""
    versions = weights.selectExpr(
        "sort_array(collect_set(struct(saved_at, version_id)))"
    ).scalar()
    available_versions = "filter(versions, version -> version.saved_at <= coalesce(loaded_at, first_message.received_at))"
    join_key_exprs = {
        "version_id": f"try_element_at({available_versions}, -1).version_id",
        "regime": "string(regime_id)",
    }
    return select_columns(
        pulses.withColumn("versions", versions),
        *SESSIONS.slice_keys,
        SESSIONS.order,
        **join_key_exprs,
    )
