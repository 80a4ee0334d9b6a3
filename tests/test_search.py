from collections import Counter
from statistics import median

import pytest

from barloom.operators.proposals import SEARCH_SPACE
from barloom.plans import search
from barloom.plans.search_sql import TRIAL_SIGNALS
from barloom.sinks.output import Output
from tests.plain import trading, windows
from tests.support import (
    assert_rows_equal,
    group_rows,
    pick_columns,
    collect_records,
    read_saved_rows,
)


@pytest.fixture(scope="module")
def signals(tables):
    return tables.sql(TRIAL_SIGNALS)


def test_trial_signals(spark, tables, signals):
    assert_rows_equal(
        search.trial_signals(spark, tables.path), signals, ("symbol", "bar_ts")
    )


def test_trial_closes(spark, tables, signals):
    expected = [
        pick_columns(trial, "trial_id") | close
        for bars in group_rows(signals, "symbol", order="bar_ts").values()
        for trial in tables.rows("threshold_trials")
        for close in trading.trial_closes(bars, trial)
    ]
    assert len({close["razon"] for close in expected}) == 4
    assert_rows_equal(
        search.trial_closes(spark, tables.path),
        expected,
        ("trial_id", "symbol", "bar_ts"),
    )


def test_threshold_search_scores_all_trials_and_reports_the_best(
    spark, tables, signals, tmp_path
):
    trials_by_id = {
        trial["trial_id"]: trial for trial in tables.rows("threshold_trials")
    }
    expected = trading.search(signals, list(trials_by_id.values()))
    assert_rows_equal(
        search.threshold_search(spark, tables.path, str(tmp_path)),
        expected,
        ("symbol", "trial_id"),
    )
    best_trials = [
        score | trials_by_id[score["trial_id"]]
        for score in expected
        if score["is_best"]
    ]
    assert_rows_equal(read_saved_rows(spark, tmp_path, "best"), best_trials, ["symbol"])


def test_threshold_search_scores_all_trials_across_multiple_batches(
    spark, tables, signals, tmp_path
):
    base_trials = tables.rows("threshold_trials")[:3]
    trials = [
        base_trials[trial_id % 3] | {"trial_id": trial_id} for trial_id in range(1200)
    ]
    expanded_tables = tables.replacing("threshold_trials", trials, tmp_path / "input")
    expected = [
        score | {"trial_id": trial_id, "is_best": score["is_best"] and trial_id < 3}
        for score in trading.search(signals, trials[:3])
        for trial_id in range(score["trial_id"], len(trials), 3)
    ]
    assert_rows_equal(
        search.threshold_search(spark, expanded_tables.path),
        expected,
        ("symbol", "trial_id"),
    )


def test_adaptive_search_scores_correctly_improves_and_is_deterministic(
    spark, tables, signals
):
    rows = collect_records(search.adaptive_threshold_search(spark, tables.path))
    signals_by_symbol = group_rows(signals, "symbol", order="bar_ts")
    trials_by_symbol = group_rows(rows, "symbol", order="trial_no")
    assert trials_by_symbol.keys() == signals_by_symbol.keys()
    change_sign_counts = Counter()
    for symbol, trials in trials_by_symbol.items():
        assert [trial["trial_no"] for trial in trials] == list(range(1, 201))
        assert [trial["round_no"] for trial in trials] == [1] * 100 + [2] * 60 + [
            3
        ] * 40
        assert [trial for trial in trials if trial["is_best"]] == [
            max(trials, key=lambda trial: trial["efficiency"])
        ]
        for trial in trials:
            assert all(
                low <= trial[param] <= high
                for param, (low, high) in SEARCH_SPACE.items()
            )
            assert (
                trial["efficiency"]
                == trading.trial_score(signals_by_symbol[symbol], trial)["efficiency"]
            )
        first_median, last_median = (
            median(trial["efficiency"] for trial in round_trials)
            for round_trials in (trials[:100], trials[160:])
        )
        change_sign_counts[
            (last_median > first_median) - (last_median < first_median)
        ] += 1
    assert change_sign_counts[1] > change_sign_counts[-1]
    assert_rows_equal(
        search.adaptive_threshold_search(spark, tables.path),
        rows,
        ("symbol", "trial_no"),
        tolerance=0,
    )


def test_label_search_counts_samples_and_meets_majority_class_baseline(
    spark, tables, tmp_path
):
    results = {
        row["trial_id"]: row
        for row in collect_records(
            search.label_search(spark, tables.path, str(tmp_path))
        )
    }
    trials = tables.rows("label_trials")
    assert len(results) == len(trials)
    for trial in trials:
        params = {
            "length": trial["ventana"],
            "horizon": trial["horizonte"],
            "atr_multiple": trial["mult_atr"],
        }
        label_counts = Counter(
            sample["label"] for sample in windows.samples(tables, **params, scale=len)
        )
        row = results[trial["trial_id"]]
        assert [row["n_neutral"], row["n_buy"], row["n_sell"]] == [
            label_counts[0],
            label_counts[1],
            label_counts[2],
        ]
        assert row["samples"] == label_counts.total()
        if label_counts:
            assert row["majority_accuracy"] == pytest.approx(
                max(label_counts.values()) / label_counts.total(), abs=0.025
            )
            assert row["val_accuracy"] >= row["majority_accuracy"] - 0.02
        else:
            assert row["majority_accuracy"] is row["val_accuracy"] is None

    scored_trials = [trial for trial in trials if results[trial["trial_id"]]["samples"]]
    best_trials = sorted(
        scored_trials,
        key=lambda trial: (
            -results[trial["trial_id"]]["val_accuracy"],
            trial["trial_id"],
        ),
    )[:1]
    assert [
        trial for trial in trials if results[trial["trial_id"]]["is_best"]
    ] == best_trials
    assert Output(spark, str(tmp_path)).last_report()["best"] == next(
        iter(best_trials), None
    )
