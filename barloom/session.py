"""SparkSession defaults, library configuration and the shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BLOCK_ROWS_SETTING = "spark.barloom.blockRows"
SHARED_DIR_SETTING = "spark.checkpoint.dir"

_DEFAULT_BLOCK_ROWS = 4096
# EMAs scale a block's rows by powers of the decay factor, which must stay within the range of a double.
_MAX_BLOCK_ROWS = 4096


def session_builder(app_name: str = "barloom") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resource sizing."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        # Ordered processing is CPU-intensive, so even a small micro-batch should use all cores.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        # Both the JVM and a Python worker hold several copies of each Arrow batch.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def block_rows(spark: SparkSession) -> int:
    """Return the configured block size: the number of consecutive series rows processed together."""
    block_size = int(spark.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)))
    if not 1 <= block_size <= _MAX_BLOCK_ROWS:
        raise ValueError(
            f"{BLOCK_ROWS_SETTING} must lie between 1 and {_MAX_BLOCK_ROWS}, not {block_size}"
        )
    return block_size


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
