"""Validate, deduplicate and aggregate plug-in votes."""

from pyspark.sql import DataFrame

from barloom.functions.clock import to_utc_date
from barloom.functions.literals import text
from barloom.operators.relational import (
    newest,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.operators.series import SeriesSpec, previous_value

EXPERT_VOTE_SERIES = SeriesSpec(("symbol", "experto_id"), "bar_ts", "day")
VOTE_KEY = ("symbol", "experto_id", "bar_ts")
IS_VALID_VOTE = "experto_id IS NOT NULL AND voto IN (-1, 0, 1)"
IS_USABLE = f"{IS_VALID_VOTE} AND bar_ts IS NOT NULL"
HAS_CONFIDENCE = "confianza BETWEEN 0 AND 1"

_REJECTION_REASON = f"""CASE
    WHEN experto_id IS NULL THEN 'no_expert'
    WHEN bar_ts IS NULL THEN 'no_time'
    WHEN ({IS_VALID_VOTE}) IS NOT TRUE THEN 'bad_vote'
    WHEN ({HAS_CONFIDENCE}) IS NOT TRUE THEN 'bad_confidence'
END"""


def get_latest_votes(votes: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ``voto`` and ``columns`` of the latest usable vote per expert and bar."""
    return newest(votes.filter(IS_USABLE), VOTE_KEY, "vote_id", ("voto", *columns))


def pivot_votes(votes: DataFrame, /, **experts: str) -> DataFrame:
    """Pivot the given experts' latest usable votes to one row per bar and one nullable column per expert."""
    expert_votes = votes.filter(
        f"{IS_USABLE} AND experto_id IN ({', '.join(map(text, experts.values()))})"
    )
    agg_template = "max_by(voto, vote_id) FILTER (WHERE experto_id = {})"
    return aggregate_by(
        expert_votes,
        ["symbol", "bar_ts"],
        **{
            name: agg_template.format(text(expert_id))
            for name, expert_id in experts.items()
        },
    )


def build_vote_intervals(votes: DataFrame) -> DataFrame:
    """Convert ``get_latest_votes`` rows to validity intervals: from_ts to until_ts (null for the current vote)."""
    with_previous = EXPERT_VOTE_SERIES.scan(
        select_columns(votes, "*", day=to_utc_date("bar_ts")),
        before=previous_value("struct(bar_ts, voto)"),
    )
    superseded_votes = select_columns(
        with_previous,
        *EXPERT_VOTE_SERIES.keys,
        "before.voto",
        from_ts="before.bar_ts",
        until_ts="bar_ts",
    )
    current_votes = aggregate_by(
        votes,
        EXPERT_VOTE_SERIES.keys,
        voto="max_by(voto, bar_ts)",
        from_ts="max(bar_ts)",
    )
    return union_by_name(superseded_votes.filter("from_ts IS NOT NULL"), current_votes)


def aggregate_votes(votes: DataFrame) -> DataFrame:
    """Return the ``votes`` count, the ``usable`` count and the latest usable vote per expert and bar."""
    latest_exprs = {
        name: f"max_by({name}, vote_id) FILTER (WHERE {IS_USABLE})"
        for name in ("voto", "confianza")
    }
    return aggregate_by(
        votes,
        VOTE_KEY,
        votes="count(*)",
        usable=f"count_if({IS_USABLE})",
        **latest_exprs,
    )


def validate_votes(votes: DataFrame) -> DataFrame:
    """Deduplicate votes, adding a ``copies`` count and a ``verdict``: a rejection reason, superseded or ok."""
    distinct_votes = select_columns(
        aggregate_by(votes, votes.columns, copies="count(*)"),
        "*",
        fault=_REJECTION_REASON,
    )
    # Join on vote_id, which is unique here, to avoid skew from bars with very many votes.
    latest_ids = aggregate_by(
        votes.filter(f"{_REJECTION_REASON} IS NULL"), VOTE_KEY, vote_id="max(vote_id)"
    )
    flagged_votes = distinct_votes.join(
        select_columns(latest_ids, "vote_id", is_final="true"), "vote_id", "left"
    )
    return select_columns(
        flagged_votes,
        *votes.columns,
        "copies",
        verdict="coalesce(fault, IF(is_final, 'ok', 'superseded'))",
    )
