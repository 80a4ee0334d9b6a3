"""Incremental tables that store each micro-batch or delivery in a ``batch=<n>`` partition.

Writes are idempotent: existing partitions are skipped, so a batch that Spark replays after
a restart is stored exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.sinks.folders import Folder
from barloom.sinks.output import CSV_OPTIONS, write_parquet

_BATCH_DIR_PREFIX = "batch="
_COMPACTION_INTERVAL = 16


class AppendTable:
    """An append-only table, stored as a standard partitioned Parquet table.

    Set ``sorted_by`` to the lookup columns so that Parquet readers can skip non-matching pages.
    """

    def __init__(self, folder: Folder, sorted_by: Sequence[str] = ()):
        self.folder = folder
        self.sorted_by = sorted_by
        self._schema = None

    def write(self, batch_id: int, rows: DataFrame) -> None:
        self._schema = rows.schema
        partition_name = f"{_BATCH_DIR_PREFIX}{batch_id}"
        if not (self.folder / partition_name).exists():
            self.folder.publish(
                partition_name,
                lambda staging_dir: self._store(batch_id, rows, staging_dir.path),
            )

    def newest_batch(self) -> int | None:
        return self.folder.highest_number(_BATCH_DIR_PREFIX)

    def read(self) -> DataFrame:
        """Return the latest snapshot of the table."""
        latest_batch_id = self.newest_batch()
        if latest_batch_id is None:
            raise FileNotFoundError(
                f"No batch has been stored under {self.folder.path}"
            )
        return self.as_of(latest_batch_id)

    def as_of(self, batch_id: int) -> DataFrame:
        """Return a snapshot of the table up to and including ``batch_id``."""
        return self._load(self.folder.path).filter(f"batch <= {batch_id}").drop("batch")

    def _store(self, batch_id: int, rows: DataFrame, path: str) -> None:
        write_parquet(
            rows.sortWithinPartitions(*self.sorted_by) if self.sorted_by else rows, path
        )

    def _load(self, *paths: str) -> DataFrame:
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)


class CsvAppendTable(AppendTable):
    """A human-readable append-only table, stored as CSV files with headers and partitioned by ``keys``."""

    def __init__(self, folder: Folder, *keys: str):
        super().__init__(folder)
        self.keys = keys

    def _store(self, batch_id: int, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(*self.keys).options(**CSV_OPTIONS).csv(path)

    def _load(self, *paths: str) -> DataFrame:
        return self.folder.spark.read.options(multiLine=True, **CSV_OPTIONS).csv(
            list(paths)
        )


class UpsertTable(AppendTable):
    """A merge-on-read table in which new rows replace all earlier rows with the same key.

    Each batch stores only the keys it changes. Every 16th batch also compacts the previous 15,
    every 256th the previous 255, and so on, so the number of partitions to read grows
    logarithmically. Batch 0, usually the large backfill, is never rewritten.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], sorted_by: Sequence[str] = ()
    ):
        super().__init__(folder, sorted_by)
        self.keys = list(keys)

    def as_of(
        self, batch_id: int, lookup_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the snapshot as of ``batch_id``, optionally filtered to the full or partial keys in ``lookup_keys_df``."""
        return self._resolve(get_active_batch_ids(batch_id), lookup_keys_df)

    def _store(self, batch_id: int, rows: DataFrame, path: str) -> None:
        ids_to_compact = sorted(
            set(get_active_batch_ids(batch_id - 1))
            - set(get_active_batch_ids(batch_id))
        )
        if ids_to_compact:
            rows = rows.unionByName(
                self._resolve(ids_to_compact).join(rows, self.keys, "anti")
            )
        super()._store(batch_id, rows, path)

    def _resolve(
        self, batch_ids: Sequence[int], lookup_keys_df: DataFrame | None = None
    ) -> DataFrame:
        def read_batches(ids: Sequence[int]) -> DataFrame:
            df = self._load(
                *(
                    (self.folder / f"{_BATCH_DIR_PREFIX}{batch_id}").path
                    for batch_id in ids
                )
            )
            return (
                df
                if lookup_keys_df is None
                else df.join(lookup_keys_df.distinct(), lookup_keys_df.columns, "semi")
            )

        base_df = read_batches(batch_ids[:1]).drop("batch")
        if len(batch_ids) == 1:
            return base_df
        # The base batch is by far the largest. It is not shuffled as long as the change set is small.
        latest_batch = F.expr(f"max(batch) OVER (PARTITION BY {', '.join(self.keys)})")
        changes_df = read_batches(batch_ids[1:])
        latest_df = (
            changes_df.withColumn("newest", latest_batch)
            .filter("batch = newest")
            .select(*base_df.columns)
        )
        return latest_df.unionByName(base_df.join(changes_df, self.keys, "anti"))


def get_active_batch_ids(batch_id: int) -> list[int]:
    """Return the batch IDs needed to read an upsert table as of ``batch_id``. Superseded batches may be archived."""
    active_ids = [0]
    while batch_id > 0:
        active_ids.append(batch_id)
        compaction_span = 1
        while batch_id % (compaction_span * _COMPACTION_INTERVAL) == 0:
            compaction_span *= _COMPACTION_INTERVAL
        batch_id -= compaction_span
    return sorted(active_ids)
