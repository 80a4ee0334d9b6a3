"""Read input tables from ``<tables_dir>/<name>.parquet``, which may be a file or a directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from barloom.sinks.folders import Folder
from barloom.sources.schemas import TABLE_SCHEMAS

# Stored types that can be read as a declared type without loss.
_COMPATIBLE_TYPES = {
    "bigint": {"int"},
    "double": {"float"},
    "timestamp": {"timestamp_ntz"},
}
# By default a file stream ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


class SchemaError(ValueError):
    """Raised when an input table has a missing column or an incompatible column type."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Validate a table's stored schema and read it with its declared schema."""
    path = f"{tables_dir}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    _check_schema(name, df.schema, spark.read.parquet(path).schema)
    return df


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Validate a table's stored schema and stream its files, oldest first, with its declared schema."""
    source = Folder(spark, tables_dir) / f"{name}.parquet"
    if not source.exists():
        raise FileNotFoundError(f"There is no table at {source.path}")
    try:
        read_table(spark, tables_dir, name)
    except AnalysisException as error:
        # The directory may not contain any files yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # File streams require a directory or glob, so a single file is passed as a glob that matches only that file.
    path = source.path if source.is_directory() else f"{tables_dir}/{{{name}.parquet}}"
    return stream_files(spark, path, TABLE_SCHEMAS[name], files_per_batch)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a directory, or in all directories matching a glob."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def collect_settings(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small settings table used to build a query plan. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    settings = rows.take(limit + 1)
    if len(settings) > limit:
        raise ValueError(f"One run takes at most {limit} {description}")
    return settings


def _check_schema(
    name: str, declared_schema: StructType, stored_schema: StructType
) -> None:
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    errors = []
    for field in declared_schema:
        expected = field.dataType.simpleString()
        actual = stored_types.get(field.name.lower(), "missing")
        if actual != expected and actual not in _COMPATIBLE_TYPES.get(expected, ()):
            errors.append(f"{field.name} should be {expected} but is {actual}")
    if errors:
        raise SchemaError(f"Table {name}: {'; '.join(errors)}")
