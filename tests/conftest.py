"""Shared fixtures for the Spark session and input tables.

By default, jobs run on small synthetic tables, with settings that split every series
across many blocks, slices and Arrow batches. ``--tables NAME`` runs the same comparisons on
the sample tables in ``$TEST_DATA_DIR/NAME`` instead, with the default settings.
"""

import os
from pathlib import Path

import pytest

from barloom.session import BLOCK_ROWS_SETTING, SHARED_DIR_SETTING, session_builder
from tests import made_up
from tests.support import Tables

SMALL_BATCH_CONF = {
    BLOCK_ROWS_SETTING: "37",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "101",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        metavar="NAME",
        help="compare on this folder of $TEST_DATA_DIR, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    builder = (
        session_builder("barloom tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a half-hour UTC offset with daylight saving, since no result may depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
    )
    if not request.config.getoption("--tables"):
        builder = builder.config(map=SMALL_BATCH_CONF)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def default_sizes(spark):
    """Temporarily restore the default block and batch sizes for tests on larger tables."""
    original_conf = {name: spark.conf.get(name, None) for name in SMALL_BATCH_CONF}
    for name in original_conf:
        spark.conf.unset(name)
    yield
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys):
    """Return a function that lists the physical plans of DataFrames checkpointed or written since its last call."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget

    def print_plan(df):
        df.explain("formatted")
        return df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(print_plan(df))
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(print_plan(df)))
    )
    return lambda: capsys.readouterr().out.split("== Physical Plan ==")[1:]


@pytest.fixture(scope="session")
def sample_tables():
    """Return a function that opens a folder of sample tables by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return lambda name: Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory):
    return Tables.create(
        tmp_path_factory.mktemp("made_up"), **made_up.generate_all_tables()
    )


@pytest.fixture(scope="session")
def tables(request):
    name = request.config.getoption("--tables")
    return (
        request.getfixturevalue("sample_tables")(name)
        if name
        else request.getfixturevalue("made_up_tables")
    )
