import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.operators.windows import (
    FAN_SAMPLES,
    MIXED_SAMPLES,
    ZSCORE_SAMPLES,
    training_samples,
)
from barloom.plans import training
from barloom.plans.training_sql import FORWARD_LABELS
from barloom.sinks.output import Output
from barloom.sources.schemas import EMA_COLUMNS, MARKET_COLUMNS
from barloom.sources.tables import read_table
from tests.plain import windows
from tests.support import Tables, assert_rows_equal, pick_columns, collect_records

KEY = ("symbol", "bar_ts")


def test_forward_labels(spark, tables):
    assert_rows_equal(
        training.forward_labels(spark, tables.path),
        tables.sql(FORWARD_LABELS),
        KEY,
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (training.fan_training_set, (EMA_COLUMNS, 30, 15, None, windows.rebased)),
        (
            training.mixed_training_set,
            ((*EMA_COLUMNS, "rsi_val", "atr_rel"), 60, 15, 1.5, windows.rebased),
        ),
        (
            training.zscore_training_set,
            (windows.FEATURE_COLUMNS, 45, 3, 2.274, windows.standardized),
        ),
    ],
    ids=["fan", "mixed", "zscore"],
)
def test_training_set(spark, tables, made_up_tables, job, definition):
    assert {
        sample["label"] for sample in windows.samples(made_up_tables, *definition)
    } == {0, 1, 2}
    expected = [
        pick_columns(sample, *KEY, "x", "label")
        for sample in windows.samples(tables, *definition)
    ]
    assert_rows_equal(job(spark, tables.path), expected, KEY, tolerance=1e-6)


def test_long_history_writes_one_file_per_partition_without_feature_statistics(
    spark, default_sizes, tmp_path
):
    bars_df = spark.range(120_000).selectExpr(
        "id AS row_id", "string(id % 99) AS symbol", "timestamp(60 * id) AS bar_ts"
    )
    history_df = bars_df.selectExpr("*", *(f"1D AS {name}" for name in MARKET_COLUMNS))
    history_df.write.parquet(f"{tmp_path}/market_history.parquet")
    stored_df = training.mixed_training_set(spark, str(tmp_path), str(tmp_path))
    assert stored_df.count() == 120_000 - 99 * (60 + 15)
    files = list((tmp_path / training.TRAINING_SET).glob("*/*.parquet"))
    assert len(files) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_group = pq.read_metadata(files[0]).row_group(0)
    assert [
        name
        for index, name in enumerate(stored_df.columns)
        if not row_group.column(index).is_stats_set
    ] == ["x"]


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (training.fan_training_set, FAN_SAMPLES),
        (training.mixed_training_set, MIXED_SAMPLES),
        (training.zscore_training_set, ZSCORE_SAMPLES),
    ],
    ids=["fan", "mixed", "zscore"],
)
def test_stored_training_set_is_lossless_and_under_quarter_of_raw_size(
    spark, default_sizes, tmp_path, job, spec
):
    random_walks = 100 + np.random.default_rng(1).normal(
        0, 0.1, (1500, len(MARKET_COLUMNS))
    ).cumsum(axis=0)
    bars = [
        {
            "row_id": index,
            "symbol": "AB"[index % 2],
            "bar_ts": 60_000_000 * index,
            **dict(zip(MARKET_COLUMNS, values)),
        }
        for index, values in enumerate(random_walks)
    ]
    tables = Tables.create(tmp_path / "input", market_history=bars)
    result_df = job(spark, tables.path, str(tmp_path))
    expected_df = training_samples(
        read_table(spark, tables.path, "market_history"), spec
    ).select(*KEY, "x", "label")
    expected = expected_df.orderBy(*KEY).toArrow()
    stored_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / training.TRAINING_SET).glob("*/*.parquet")
    )
    assert (
        stored_bytes
        < 0.25
        * len(expected)
        * spec.window.length
        * len(spec.window.features)
        * np.float32().itemsize
    )
    for samples_df in (result_df, training.load_training_set(spark, str(tmp_path))):
        assert samples_df.orderBy(*KEY).toArrow().equals(expected)


def test_loads_training_set_stored_as_one_row_per_sample(spark, tmp_path):
    columns = (
        "'A' AS symbol",
        "timestamp(60 * id) AS bar_ts",
        "array(array(float(id))) AS x",
        "tinyint(id) AS label",
    )
    samples_df = Output(spark, str(tmp_path)).save(
        training.TRAINING_SET, spark.range(3).selectExpr(*columns)
    )
    assert_rows_equal(
        training.load_training_set(spark, str(tmp_path)),
        collect_records(samples_df),
        KEY,
        tolerance=0,
    )


def test_live_windows_include_current_bar_and_fill_nulls_with_zero(spark, tables):
    expected = []
    for bars in windows.history_series(tables):
        values = np.nan_to_num(windows.matrix(bars, windows.FEATURE_COLUMNS))
        for end in range(45, len(bars) + 1):
            expected.append(
                pick_columns(bars[end - 1], *KEY)
                | {"x": windows.standardized(values[end - 45 : end])}
            )
    assert_rows_equal(
        training.live_window_zscores(spark, tables.path), expected, KEY, tolerance=1e-6
    )


def test_window_sample_is_uniform_and_independent_of_input_order(
    spark, tables, tmp_path
):
    population = [
        pick_columns(sample, *KEY, "label")
        for sample in windows.samples(tables, scale=len)
    ]
    draws = collect_records(training.window_sample(spark, tables.path))
    assert sorted(draw["draw_no"] for draw in draws) == (
        list(range(1, 150_001)) if population else []
    )
    assert all(draw["is_validation"] == (draw["draw_no"] > 135_000) for draw in draws)

    key_funcs = (
        lambda row: row["symbol"],
        lambda row: row["label"],
        lambda row: row["bar_ts"].date(),
        lambda row: (row["symbol"], row["bar_ts"], row["label"]),
    )
    for key_func in key_funcs:
        population_counts = Counter(map(key_func, population))
        sample_counts = Counter(map(key_func, draws))
        assert sample_counts.keys() <= population_counts.keys()
        for key, count in population_counts.items():
            expected_count = 150_000 * count / len(population)
            assert (
                abs(sample_counts[key] - expected_count)
                <= 5 * math.sqrt(expected_count) + 5
            )

    reordered_tables = tables.replacing(
        "market_history", tables.rows("market_history")[::-1], tmp_path / "input"
    )
    assert_rows_equal(
        training.window_sample(spark, reordered_tables.path), draws, ["draw_no"]
    )
