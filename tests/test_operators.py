"""Tests for the general-purpose operators on generated data."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.functions.literals import text
from barloom.operators.crossings import find_first_at_or_below
from barloom.operators.relational import select_columns
from barloom.operators.sampling import flag_top_fraction
from barloom.operators.series import (
    SERIES_LENGTH,
    ROW_INDEX,
    SeriesSpec,
    running_max,
    last_non_null,
    running_min,
    previous_value,
    total,
)
from barloom.operators.smoothing import (
    WARM_UP_ROWS,
    ExponentialAverage,
    with_exponential_averages,
)
from barloom.sources import bus
from tests.plain.bus import parse_fields
from tests.plain.indicators import averages
from tests.support import assert_rows_equal, group_rows, collect_records

SERIES = SeriesSpec(("name",), "turn", "part")
ROWS = st.lists(
    st.tuples(st.sampled_from("aab"), st.booleans(), st.none() | st.integers(-9, 9)),
    max_size=120,
)
spark_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def make_series_df(spark, row_specs):
    """Build a DataFrame from (series name, starts new slice, value) tuples."""
    slice_ids = accumulate(int(starts_slice) for _, starts_slice, _ in row_specs)
    rows = [
        (name, index, slice_id, value)
        for index, ((name, _, value), slice_id) in enumerate(zip(row_specs, slice_ids))
    ]
    return spark.createDataFrame(rows, "name string, turn int, part int, value int")


@spark_hypothesis_settings
@given(ROWS)
def test_scans_match_window_functions_over_full_series(spark, row_specs):
    df = make_series_df(spark, row_specs)
    window_template = "OVER (PARTITION BY name ORDER BY turn {})"
    cumulative = window_template.format("")
    preceding = window_template.format(
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    pairs = {
        "place": (ROW_INDEX, f"count(*) {preceding}"),
        "length": (SERIES_LENGTH, "count(*) OVER (PARTITION BY name)"),
        "summed": (total("value"), f"coalesce(sum(value) {cumulative}, 0)"),
        "highest": (running_max("value", before=True), f"max(value) {preceding}"),
        "lowest": (running_min("value"), f"min(value) {cumulative}"),
        "known": (last_non_null("value"), f"last(value, true) {cumulative}"),
        "known_before": (
            last_non_null("value", before=True),
            f"last(value, true) {preceding}",
        ),
        "lagged": (previous_value("value"), f"lag(value) {cumulative}"),
    }
    scans, window_exprs = (
        {name: pair[index] for name, pair in pairs.items()} for index in (0, 1)
    )
    assert_rows_equal(
        SERIES.scan(df, **scans),
        collect_records(select_columns(df, "*", **window_exprs)),
        ["turn"],
    )


@pytest.mark.parametrize(
    ("before", "after"), [(0, 0), (5, 2), (37, 37), (90, 0), (0, 90)]
)
def test_blocks_support_rolling_frames_of_any_size(spark, before, after):
    rng = random.Random(before)
    df = make_series_df(
        spark,
        [
            (rng.choice("aaab"), rng.random() < 0.2, rng.randrange(999))
            for _ in range(300)
        ],
    )
    blocks_df = SERIES.blocks(df, before, after)
    rolling_df = select_columns(
        blocks_df, "turn", "is_own", near=f"sum(value) {SERIES.over(-before, after)}"
    )
    frame = f"OVER (PARTITION BY name ORDER BY turn ROWS BETWEEN {before} PRECEDING AND {after} FOLLOWING)"
    expected = collect_records(
        select_columns(df, "turn", is_own="true", near=f"sum(value) {frame}")
    )
    assert_rows_equal(rolling_df.filter("is_own"), expected, ["turn"])


def test_even_slices_are_bounded_and_ordered_with_skewed_ids(spark):
    df = spark.range(900).selectExpr(
        "IF(id % 9 = 0, 'cold', 'hot') AS name", "id * id * id * id AS turn"
    )
    for series_rows in group_rows(
        collect_records(SERIES.sliced_evenly(df)), "name", order="turn"
    ).values():
        assert [row["part"] for row in series_rows] == sorted(
            row["part"] for row in series_rows
        )
        assert max(map(len, group_rows(series_rows, "part").values())) <= int(
            spark.conf.get("spark.barloom.blockRows", "4096")
        )


def test_distinct_slices_drop_only_exact_duplicates(spark):
    df = select_columns(
        spark.range(900),
        name="IF(id % 2 = 0, 'a', NULL)",
        turn="id % 25",
        value="nullif(id % 3, 0)",
    )
    deduplicated_df = SERIES.sliced_evenly(df, distinct=True).drop("part")
    assert_rows_equal(deduplicated_df, collect_records(df.distinct()), df.columns)


def test_exponential_averages_stay_precise_across_full_size_blocks(
    spark, default_sizes
):
    df = spark.range(30_000).selectExpr(
        "'a' AS name",
        "id AS turn",
        "id DIV 1440 AS part",
        "IF(id < 9000, 1e5D, 1D) + 900 * sin(id * id) AS value",
    )
    spans = {f"mean_{span}": span for span in (10, 14, 15, 320, 5000)}
    blocks_df = SERIES.blocks(df, before=WARM_UP_ROWS)
    smoothed_df = with_exponential_averages(
        SERIES,
        blocks_df,
        **{name: ExponentialAverage("value", span) for name, span in spans.items()},
    )
    actual = smoothed_df.filter("is_own").orderBy("turn").toArrow().to_pydict()
    for name, span in spans.items():
        assert (
            np.abs(np.subtract(actual[name], averages(actual["value"], span))).max()
            < 3e-9
        )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=70), st.integers(-1, 9))
def test_find_first_at_or_below_matches_linear_search(values, level):
    starts = np.arange(len(values) + 1)
    actual = find_first_at_or_below(
        np.array(values, dtype=float), starts, np.full(len(starts), level)
    )
    expected = [
        next((i for i in range(start, len(values)) if values[i] <= level), len(values))
        for start in starts
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("count", "score"), [(99, "id"), (1999, "0"), (2500, "least(id, 1500)")]
)
def test_flag_top_fraction_is_exact_with_tied_scores(spark, count, score):
    df = spark.range(count).selectExpr("id", f"double({score}) AS score")
    flagged_df, _ = flag_top_fraction(df, "score", ["id"], 100, "top")
    top_rows = flagged_df.filter("top").collect()
    assert [row.score for row in top_rows] == sorted(
        row.score for row in flagged_df.collect()
    )[::-1][: count // 100]


def test_payload_decoding_matches_strict_json_parser(spark):
    # Fuzz a valid payload by replacing, inserting or dropping tokens.
    rng, payloads = random.Random(1), set()
    fuzz_tokens = [
        *"{}[],:-1 \t\ufeff",
        '"voto"',
        '"voto":',
        ',"voto":2',
        '"\\u12"',
        '"\\q"',
        '"\t"',
        '"x',
        "'a'",
        "",
    ]
    fuzz_tokens += [
        "1.0",
        "01",
        "1.",
        ".5",
        "1e",
        "1e2",
        "NaN",
        "tru",
        "true",
        "null",
        "/**/",
        '{"y":1,"y":2}',
    ]
    for _ in range(20_000):
        tokens = [
            "{",
            '"voto"',
            ":",
            "1",
            ",",
            '"extra"',
            ":",
            "[2]",
            ",",
            '"meta"',
            ":",
            '"\\u00f1"',
            "}",
        ]
        for _ in range(2):
            index = rng.randrange(len(tokens))
            tokens[index : index + rng.randrange(2)] = [rng.choice(fuzz_tokens)]
        payloads.add("".join(tokens) + rng.choice(["", "", "", " ", "]", ",{}"]))
    messages = [
        {"topic": bus.VOTE, "payload": payload, "original": payload}
        for payload in payloads
    ]
    decoded_df = bus.decode(
        spark.createDataFrame(messages), {bus.VOTE: ("voto", "meta")}
    )
    for row in collect_records(decoded_df):
        fields = parse_fields({"topic": bus.VOTE, "payload": row["original"]})
        expected = fields or {}
        assert row["is_readable"] == (fields is not None), row["original"]
        assert (row["voto"], row["meta"]) == (
            expected.get("voto"),
            expected.get("meta"),
        ), row["original"]


def test_text_literals_round_trip_special_characters(spark):
    edge_cases = ["it's", "back\\slash\\n", "${env:HOME}", "señal 🚀", '"; --']
    assert list(spark.range(1).selectExpr(*map(text, edge_cases)).first()) == edge_cases
