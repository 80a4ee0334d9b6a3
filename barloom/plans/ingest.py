"""Ingestion jobs for history CSV lines, plug-in votes and reputation files."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.operators.bars import BAR_KEY
from barloom.operators.relational import (
    newest,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.operators.votes import validate_votes
from barloom.session import materialize
from barloom.sinks.increments import UpsertTable
from barloom.sinks.output import Output
from barloom.sources.history_csv import parse_lines
from barloom.sources.reputation import parse_files
from barloom.sources.schemas import MARKET_COLUMNS
from barloom.sources.tables import read_table


@job
def history_csv_import(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse history CSV lines, writing valid ones to ``rows`` and invalid ones to ``quarantine``.

    Returns every line with its parsed values or its ``fault`` code: cell_count, bad_time or bad_number.
    """
    valid_rows, invalid_rows = parse_lines(
        read_table(spark, tables_dir, "history_csv"), store=True
    )
    saved_tables = Output(spark, output_dir).save_all(
        rows=valid_rows, quarantine=invalid_rows
    )
    return union_by_name(*saved_tables.values()).selectExpr(
        "line_id", "symbol", "fault", "bar_ts", *MARKET_COLUMNS
    )


@job
def history_csv_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch's valid CSV lines into the ``history`` table, keyed by symbol and minute.

    The first run seeds the table from market_history; later runs merge into the existing table.
    Merges append only the incoming rows and never rewrite existing ones, so an interrupted run loses no data.
    ``origin`` records this merge's effect on each row: kept, inserted or replaced.
    """
    history = UpsertTable(Output(spark, output_dir).folder / "history", BAR_KEY)
    valid_rows, _ = parse_lines(read_table(spark, tables_dir, "history_csv"))
    if history.newest_batch() is None:
        initial_rows = newest(
            read_table(spark, tables_dir, "market_history"),
            BAR_KEY,
            "row_id",
            MARKET_COLUMNS,
        )
        history.write(
            0, select_columns(initial_rows, "*", delivery="0", was_stored="true")
        )

    batch_id = history.newest_batch() + 1
    incoming_rows = materialize(newest(valid_rows, BAR_KEY, "line_id", MARKET_COLUMNS))
    existing_keys = select_columns(
        history.as_of(batch_id - 1, incoming_rows.select(*BAR_KEY)),
        *BAR_KEY,
        was_stored="true",
    )
    history.write(
        batch_id,
        select_columns(incoming_rows, "*", delivery=str(batch_id)).join(
            existing_keys, list(BAR_KEY), "left"
        ),
    )
    merge_action = f"CASE WHEN delivery < {batch_id} THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END"
    return history.read().selectExpr(
        *BAR_KEY, f"{merge_action} AS origin", *MARKET_COLUMNS
    )


@job
def vote_validation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate plug-in votes, split them into ``clean`` and ``quarantine``, and count verdicts per expert.

    A valid vote has an expert ID, a timestamp, a value of -1, 0 or 1, and a confidence between 0 and
    1. It is superseded by any later valid vote from the same expert on the same bar.
    """
    votes = materialize(validate_votes(read_table(spark, tables_dir, "expert_votes")))
    Output(spark, output_dir).save_all(
        clean=votes.filter("verdict = 'ok'").drop("copies", "verdict"),
        quarantine=votes.filter("verdict NOT IN ('ok', 'superseded')"),
    )
    return aggregate_by(
        votes, ["experto_id", "verdict"], votes="count(*)", repeats="sum(copies - 1)"
    )


@job
def reputation_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all saved reputation files into rows of regime, expert and weight, flagging malformed files."""
    return parse_files(read_table(spark, tables_dir, "reputation_files"))
