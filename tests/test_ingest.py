import math
from collections import Counter
from datetime import UTC, datetime

from barloom.plans import ingest, ingest_sql
from barloom.sources.schemas import MARKET_COLUMNS
from tests.plain.bus import parse_json_object, parse_weights
from tests.support import (
    assert_rows_equal,
    pick_columns,
    collect_records,
    read_saved_rows,
)

KEY = ("symbol", "bar_ts")


def parse_timestamp(cell: str) -> datetime:
    timestamp = datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
    if timestamp.isoformat(" ") != cell:
        raise ValueError(cell)
    return timestamp.replace(tzinfo=UTC)


def read_number(cell: str) -> float | None:
    if cell and not (
        set(cell) <= set("0123456789+-.eE") and math.isfinite(float(cell))
    ):
        raise ValueError(cell)
    return float(cell) if cell else None


def reference_parse_lines(tables) -> list[dict]:
    rows = []
    for line in tables.in_arrival_order("history_csv"):
        cells = [cell.strip(" ") for cell in (line["raw_line"] or "").split(",")]
        if cells == [""] or cells[0] == "Timestamp":
            continue
        error, values = "cell_count", [None] * 28
        if len(cells) == 28:
            try:
                error = "bad_time"
                timestamp = parse_timestamp(cells[0])
                error = "bad_number"
                error, values = None, [timestamp, *map(read_number, cells[1:])]
            except ValueError:
                pass
        rows.append(
            pick_columns(line, "line_id", "symbol")
            | {"fault": error}
            | dict(zip(("bar_ts", *MARKET_COLUMNS), values))
        )
    return rows


def test_import_parses_valid_lines_and_quarantines_invalid_ones(
    spark, tables, tmp_path
):
    expected = reference_parse_lines(tables)
    for _ in range(2):
        assert_rows_equal(
            ingest.history_csv_import(spark, tables.path, str(tmp_path)),
            expected,
            ["line_id"],
            tolerance=0,
        )

    raw_lines = {
        line["line_id"]: line["raw_line"] for line in tables.rows("history_csv")
    }
    invalid_rows = [
        pick_columns(row, "line_id", "symbol", "fault")
        for row in expected
        if row["fault"]
    ]
    quarantined = [
        row | {"raw_line": raw_lines[row["line_id"]]} for row in invalid_rows
    ]
    assert_rows_equal(
        read_saved_rows(spark, tmp_path, "quarantine"), quarantined, ["line_id"]
    )
    assert len(read_saved_rows(spark, tmp_path, "rows")) == len(expected) - len(
        invalid_rows
    )


def test_merge_upserts_batch_and_is_idempotent(spark, tables, tmp_path):
    existing, incoming = (
        {
            (row["symbol"], row["bar_ts"]): pick_columns(row, *KEY, *MARKET_COLUMNS)
            for row in rows
            if not row.get("fault")
        }
        for rows in (
            tables.in_arrival_order("market_history"),
            reference_parse_lines(tables),
        )
    )
    for _ in range(2):
        expected = [
            row
            | {
                "origin": (
                    "kept"
                    if key not in incoming
                    else "replaced" if key in existing else "inserted"
                )
            }
            for key, row in (existing | incoming).items()
        ]
        assert_rows_equal(
            ingest.history_csv_merge(spark, tables.path, str(tmp_path)),
            expected,
            KEY,
            tolerance=0,
        )
        existing |= incoming


def test_merge_preserves_rows_from_earlier_batch(spark, tables, tmp_path):
    first_run = collect_records(
        ingest.history_csv_merge(spark, tables.path, str(tmp_path / "output"))
    )
    line = {"line_id": 1, "symbol": "NEW", "raw_line": "2030-01-01 00:00:00" + "," * 27}
    updated_tables = tables.replacing("history_csv", [line], tmp_path / "input")
    second_run = collect_records(
        ingest.history_csv_merge(spark, updated_tables.path, str(tmp_path / "output"))
    )
    assert Counter(row["origin"] for row in second_run) == {
        "kept": len(first_run),
        "inserted": 1,
    }


def test_vote_validation_accounts_for_every_vote(spark, tables, tmp_path):
    expected = tables.sql(ingest_sql.VOTE_VALIDATION)
    assert_rows_equal(
        ingest.vote_validation(spark, tables.path, str(tmp_path)),
        expected,
        ("experto_id", "verdict"),
    )

    verdict_counts = sum(
        (Counter({row["verdict"]: row["votes"]}) for row in expected), Counter()
    )
    assert len(
        {vote["vote_id"] for vote in read_saved_rows(spark, tmp_path, "clean")}
    ) == verdict_counts.pop("ok")
    del verdict_counts["superseded"]
    assert (
        Counter(
            vote["verdict"] for vote in read_saved_rows(spark, tmp_path, "quarantine")
        )
        == verdict_counts
    )


def test_reputation_load_keeps_valid_entries(spark, tables):
    expected = [
        pick_columns(file, "version_id", "saved_at")
        | {"readable": parse_json_object(file["matrix_json"]) is not None}
        | {"regime": regime, "experto_id": expert, "weight": weight}
        for file in tables.rows("reputation_files")
        for (regime, expert), weight in (
            parse_weights(file) or {(None, None): None}
        ).items()
    ]
    assert_rows_equal(
        ingest.reputation_load(spark, tables.path),
        expected,
        ("version_id", "regime", "experto_id"),
    )
