"""Helpers for building input tables and comparing results."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barloom.sinks.output import Output
from barloom.sources.schemas import TABLE_SCHEMAS
from barloom.streaming.runner import Pace

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Tables:
    """A folder of Parquet input tables, readable without Spark."""

    def __init__(self, folder: Path):
        self.folder, self.path = folder, str(folder)

    @classmethod
    def create(cls, folder: Path, **tables: list[dict]) -> "Tables":
        """Write rows as Parquet tables. Missing columns default to null."""
        folder.mkdir(parents=True, exist_ok=True)
        for name, rows in tables.items():
            write_rows(folder / f"{name}.parquet", name, rows)
        return cls(folder)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def in_arrival_order(self, name: str) -> list[dict]:
        """Return a table's rows, deduplicated and sorted by its first column."""
        id_column = TABLE_SCHEMAS[name].split()[0]
        return [
            row
            for _, row in sorted(
                {row[id_column]: row for row in self.rows(name)}.items()
            )
        ]

    def sql(self, query: str) -> list[dict]:
        return self._database.sql(query).to_arrow_table().to_pylist()

    def without(self, name: str, folder: Path) -> "Tables":
        """Symlink every table except ``name`` into a new folder."""
        folder.mkdir(parents=True)
        for table in set(TABLE_SCHEMAS) - {name}:
            (folder / f"{table}.parquet").symlink_to(self.folder / f"{table}.parquet")
        return Tables(folder)

    def replacing(self, name: str, rows: list[dict], folder: Path) -> "Tables":
        return Tables.create(self.without(name, folder).folder, **{name: rows})

    @cached_property
    def _database(self):
        conn = duckdb.connect()
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if (self.folder / f"{name}.parquet").exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
        return conn


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def run_in_installments(
    spark: SparkSession,
    job: Callable,
    tables: Tables,
    streamed: str,
    folder: Path,
    in_order: bool = True,
    **settings,
) -> DataFrame:
    """Write a table incrementally as three files, restarting the streaming job after each.

    Each file is shuffled and duplicates a few rows from the previous one. With ``in_order``, IDs
    increase across files. The job writes its output to ``folder / "output"``.
    """
    rng = np.random.default_rng(5)
    id_column = TABLE_SCHEMAS[streamed].split()[0]
    rows = sorted(tables.rows(streamed), key=lambda row: row[id_column])
    if not in_order:
        rng.shuffle(rows)
    input_tables = tables.without(streamed, folder / "input")
    (input_tables.folder / f"{streamed}.parquet").mkdir()
    for part in range(3):
        batch = rows[max(part * len(rows) // 3 - 5, 0) : (part + 1) * len(rows) // 3]
        rng.shuffle(batch)
        write_rows(
            input_tables.folder / f"{streamed}.parquet" / f"part-{part}.parquet",
            streamed,
            batch,
        )
        result = job(spark, input_tables.path, str(folder / "output"), **settings)
    return result


def run_on_shuffled_files(
    spark: SparkSession,
    job: Callable,
    tables: Tables,
    streamed: str,
    folder: Path,
    **settings,
) -> DataFrame:
    """Split a table's rows randomly across three files and run the streaming job with one file per micro-batch."""
    rows = tables.rows(streamed)
    np.random.default_rng(6).shuffle(rows)
    source_dir = (
        tables.without(streamed, folder / "input").folder / f"{streamed}.parquet"
    )
    source_dir.mkdir()
    for part in range(3):
        write_rows(source_dir / f"part-{part}.parquet", streamed, rows[part::3])
    return job(
        spark,
        str(source_dir.parent),
        str(folder / "output"),
        Pace(files_per_batch=1),
        **settings,
    )


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def read_saved_rows(spark: SparkSession, folder: Path, name: str) -> list[dict]:
    """Read the rows of a table published by a batch job."""
    return collect_records(Output(spark, str(folder)).load(name))


def appended(spark: SparkSession, folder: Path, name: str) -> list[dict]:
    """Read the rows that a streaming job appended to a table during ``run_in_installments``."""
    return collect_records(
        spark.read.parquet(str(folder / "output" / name)).drop("batch")
    )


def get_shuffled_columns(plans: list[str]) -> list[set[str]]:
    """Return the input columns of each shuffle (Exchange node) in the formatted query plans."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def group_rows(rows: list[dict], *keys: str, order: str | None = None) -> dict:
    """Group rows by the given columns. The group key is a scalar for one column and a tuple for several."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]) if order else rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def pick_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def assert_rows_equal(
    actual: DataFrame | list[dict],
    expected: list[dict],
    key: Sequence[str],
    tolerance: float = 1e-9,
):
    """Assert that rows and columns match and keys are unique, comparing floats with an absolute tolerance."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    actual_by_key, expected_by_key = (
        {tuple(row[name] for name in key): row for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual_by_key) == len(actual), "a key occurs twice in the result"
    assert len(expected_by_key) == len(
        expected
    ), "a key occurs twice in the expectation"
    missing = [
        row for row_key, row in expected_by_key.items() if row_key not in actual_by_key
    ]
    extra = [
        row for row_key, row in actual_by_key.items() if row_key not in expected_by_key
    ]
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} surplus: {extra[:3]}"
    for row_key, row in expected_by_key.items():
        assert actual_by_key[row_key].keys() == row.keys()
        for name, value in row.items():
            got = actual_by_key[row_key][name]
            assert _values_match(
                got, value, tolerance
            ), f"{name} of {row_key} is {got!r}, not {value!r}"


def assert_near_quantile(estimate: float, values: list[float], quantile: float):
    """Assert that the estimate is one of the values, with a rank error of at most ``0.001 * len(values) + 1``."""
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    assert any(
        abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1 for rank in ranks
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, np.ndarray):
        return np.shape(actual) == expected.shape and np.allclose(
            actual, expected, rtol=1e-6, atol=tolerance
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-14, abs_tol=tolerance)
    return actual == expected
