"""Write and read versioned job outputs."""

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from barloom.session import run_concurrently
from barloom.sinks.folders import Folder

logger = logging.getLogger("barloom")

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_PARQUET_DICTIONARY_OPTION = "parquet.enable.dictionary"
_VERSION_PREFIX = "v"
_REPORT_FILE = "report.json"


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **options
) -> None:
    """Write Parquet, disabling dictionary encoding for double and array columns, which would overflow the dictionary."""
    dictionary_columns = (
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, (DoubleType, ArrayType))
    )
    dictionary_options = {
        _PARQUET_DICTIONARY_OPTION: False,
        **{f"{_PARQUET_DICTIONARY_OPTION}#{name}": True for name in dictionary_columns},
    }
    rows.write.options(**dictionary_options, **options).parquet(
        path, partitionBy=partition_by
    )


class Output:
    """Named datasets in one output directory, versioned as ``<name>/v1``, ``<name>/v2`` and so on.

    A rerun publishes the next version and readers use the latest, so an interrupted run
    leaves the previous version current. If no path is given, a scratch directory is created
    under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path) if path else Folder.scratch(spark)

    def publish(self, name: str, write_fn: Callable[[Folder], None]) -> Folder:
        """Publish the next version of a dataset, calling ``write_fn`` to write its contents."""
        dataset_dir = self.folder / name
        return dataset_dir.publish(
            f"{_VERSION_PREFIX}{(dataset_dir.highest_number(_VERSION_PREFIX) or 0) + 1}",
            write_fn,
        )

    def has(self, name: str) -> bool:
        return (self.folder / name).highest_number(_VERSION_PREFIX) is not None

    def current(self, name: str) -> Folder:
        """Return the directory of a dataset's latest version."""
        dataset_dir = self.folder / name
        version = dataset_dir.highest_number(_VERSION_PREFIX)
        if version is None:
            raise FileNotFoundError(
                f"Nothing has been published under {dataset_dir.path}"
            )
        return dataset_dir / f"{_VERSION_PREFIX}{version}"

    def save(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Publish a Parquet table and read it back. ``options`` are passed to ``write_parquet``."""
        version_dir = self.publish(
            name, lambda folder: write_parquet(rows, folder.path, **options)
        )
        return self.spark.read.schema(rows.schema).parquet(version_dir.path)

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several Parquet tables concurrently."""
        saved_dfs = run_concurrently(
            self.spark, (partial(self.save, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, saved_dfs))

    def save_csv(self, name: str, rows: DataFrame) -> None:
        self.publish(
            name, lambda folder: rows.write.options(**CSV_OPTIONS).csv(folder.path)
        )

    def save_json(self, name: str, rows: DataFrame) -> None:
        options = {
            "timeZone": "UTC",
            "timestampFormat": CSV_OPTIONS["timestampFormat"],
            "ignoreNullFields": False,
        }
        self.publish(
            name, lambda folder: rows.write.options(**options).json(folder.path)
        )

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name).path)

    def report(self, **metrics) -> None:
        """Log a run's metrics and publish them as JSON."""
        report_json = json.dumps(metrics, indent=2)
        logger.info("%s: %s", self.folder.path, report_json)
        self.publish(
            "report", lambda folder: folder.write_text(_REPORT_FILE, report_json)
        )

    def last_report(self) -> dict:
        return json.loads(self.current("report").read_text(_REPORT_FILE))
