"""Run batch operators on a stream, with state stored in tables.

Keyed streaming state sends all of a key's rows in a micro-batch through one task, so a single
hot symbol or session would bottleneck a whole backfill. Jobs that cannot pre-aggregate a key's
rows use ``foreachBatch`` instead. Each micro-batch is combined with the few earlier rows it
depends on and then goes through the same skew-resistant operators as the batch jobs.

Each batch reads state as of the previous batch and commits to each table at most once,
so a batch that Spark replays after a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.operators.relational import select_columns, aggregate_by
from barloom.session import materialize, run_concurrently
from barloom.sinks.folders import Folder
from barloom.sinks.increments import AppendTable, UpsertTable
from barloom.sinks.output import Output
from barloom.sources.tables import stream_table

TableWrites = dict[AppendTable, DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and late-data settings for a stream."""

    files_per_batch: int | None = None
    """Maximum number of files (or their equivalent in rows) per micro-batch. Defaults to all available files."""
    poll_seconds: int | None = None
    """Keep running and poll for new files at this interval. By default, stop once all available files are processed."""
    set_aside_late: bool = False
    """Let an ordered stream skip late rows, which arrive after their successors were processed, and continue."""

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )

    def run_chain(self, *start_fns: Callable[[], StreamingQuery]) -> None:
        """Run chained streams: sequentially when catching up, or concurrently until one terminates when polling."""
        with ExitStack() as stack:
            queries = []
            for start_fn in start_fns:
                queries.append(start_fn())
                stack.callback(queries[-1].stop)
                if not self.poll_seconds:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(1) for query in queries):
                continue


CATCH_UP_TRIGGER = Pace()


class StreamOutput:
    """A stream's output folder, which holds its tables and its Spark checkpoint."""

    def __init__(self, spark: SparkSession, output_dir: str | None, pace: Pace):
        self.output = Output(spark, output_dir)
        self.progress = self.output.folder / "progress"
        self.pace = pace

    def table_folder(self, name: str) -> Folder:
        """Return a table's folder, raising if it exists without a checkpoint.

        Without a checkpoint, batch IDs restart at 0 and the stream would mistake old batches for its own.
        """
        folder = self.output.folder / name
        if not self.progress.exists() and folder.exists():
            raise FileExistsError(
                f"{folder.path} exists but {self.progress.path} does not; use a new output folder"
            )
        return folder

    def appended(self, name: str, sorted_by: Sequence[str] = ()) -> AppendTable:
        return AppendTable(self.table_folder(name), sorted_by)

    def upserted(
        self, name: str, keys: Sequence[str], sorted_by: Sequence[str] = ()
    ) -> UpsertTable:
        return UpsertTable(self.table_folder(name), keys, sorted_by)

    def start(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], TableWrites]
    ) -> StreamingQuery:
        """Start or resume a query that calls ``process_batch`` on each micro-batch and writes its output."""
        return self._listen(
            rows,
            lambda batch, batch_id: self._store(
                batch_id, process_batch(batch, batch_id)
            ),
        )

    def run(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], TableWrites]
    ) -> None:
        self.start(rows, process_batch).awaitTermination()

    def _listen(
        self, rows: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        writer = rows.writeStream.foreachBatch(batch_handler).trigger(
            **self.pace.trigger
        )
        return writer.option("checkpointLocation", self.progress.path).start()

    def _store(self, batch_id: int, writes: TableWrites) -> None:
        run_concurrently(
            self.output.spark,
            (partial(table.write, batch_id, rows) for table, rows in writes.items()),
        )


class TableStream(StreamOutput):
    """Reads an input table as a stream and writes to the tables in an output folder."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        table: str,
        output_dir: str | None,
        pace: Pace,
    ):
        self.rows = stream_table(spark, tables_dir, table, pace.files_per_batch)
        super().__init__(spark, output_dir, pace)

    def run_once_each(
        self,
        rows: DataFrame,
        id_column: str,
        process_batch: Callable[[DataFrame, int], TableWrites],
    ) -> None:
        """Like ``run``, but deduplicate rows across batches, no matter how late the duplicates arrive.

        IDs are tracked in the ``seen`` upsert table, so each batch reads only a few folders regardless of history length.
        """
        seen_table = self.upserted("seen", [id_column], sorted_by=[id_column])

        def deduplicate_and_process(batch: DataFrame, batch_id: int) -> TableWrites:
            new_rows = materialize(
                deduplicate_batch(batch, batch_id, id_column, seen_table)
            )
            return process_batch(new_rows, batch_id) | {
                seen_table: new_rows.select(id_column)
            }

        self.run(rows, deduplicate_and_process)


def deduplicate_batch(
    batch: DataFrame, batch_id: int, id_column: str, seen_table: UpsertTable
) -> DataFrame:
    """Return the batch's distinct rows, excluding IDs that earlier batches wrote to ``seen_table``.

    IDs increase with arrival order, so filtering to the batch's ID ranges skips nearly all stored data.
    """
    rows = batch.distinct()
    if batch_id == 0:
        return rows
    rows = materialize(rows)
    seen_ids = seen_table.as_of(batch_id - 1).select(id_column)
    return rows.join(
        seen_ids.filter(build_range_predicate(rows, id_column)), id_column, "anti"
    )


def union_with_stored_rows(
    changes: DataFrame,
    batch_id: int,
    table: UpsertTable,
    ordered_key: str | None = None,
) -> DataFrame:
    """Union the changes with the table's existing rows for the same keys, in preparation for a merge.

    Pass the table's sort key as ``ordered_key`` to enable data skipping in the lookup.
    """
    if batch_id == 0:
        return changes
    changes = materialize(changes)
    stored_rows = table.as_of(batch_id - 1, changes.select(*table.keys))
    if ordered_key:
        stored_rows = stored_rows.filter(build_range_predicate(changes, ordered_key))
    return changes.unionByName(stored_rows.select(*changes.columns))


def build_range_predicate(rows: DataFrame, column: str, margin: int = 0) -> str:
    """Build a Parquet pushdown predicate of at most 65 literal ranges that cover the column's values.

    Values are bucketed by the log2 of their distance from the maximum, so a single late row adds its own
    narrow range instead of widening another. Each range is padded on both sides by ``margin``, which is
    in microseconds for timestamps.
    """
    data_type = rows.schema[column].dataType.simpleString()
    to_number, from_number = (
        ("unix_micros", "timestamp_micros")
        if data_type == "timestamp"
        else ("bigint", "bigint")
    )
    values = select_columns(rows, value=f"{to_number}({column})")
    values = values.withColumn("newest", values.selectExpr("max(value)").scalar())
    bucketed = select_columns(
        values, "value", age="floor(log2(double(newest) - value + 1))"
    )
    ranges = aggregate_by(
        bucketed, ["age"], low=f"min(value) - {margin}", high=f"max(value) + {margin}"
    ).collect()
    return " OR ".join(
        [
            "false",
            *(
                f"{column} BETWEEN {from_number}({r.low}) AND {from_number}({r.high})"
                for r in ranges
            ),
        ]
    )
