import pytest

from barloom import cli
from barloom.catalog import get_all_jobs
from barloom.plans.perception_sql import REGIME_PULSES
from barloom.plans.trading_sql import WEIGHTED_CONSENSUS
from tests.support import assert_rows_equal, read_saved_rows


@pytest.fixture
def run(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)
    return lambda job, *options: cli.main(
        [job, "--tables", tables.path, "--output", str(tmp_path), *options]
    )


def test_every_job_is_listed_and_has_help(capsys):
    for args in ([], *([name] for name in get_all_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    help_text = capsys.readouterr().out
    assert all(f"barloom {name} " in help_text for name in get_all_jobs())


def test_job_without_output_tables_is_saved_as_result(spark, tables, run, tmp_path):
    run("regime_pulses")
    assert_rows_equal(
        read_saved_rows(spark, tmp_path, "result"),
        tables.sql(REGIME_PULSES),
        ("symbol", "bar_ts"),
    )


def test_cli_options_override_trading_rules(spark, tables, run, tmp_path):
    run("trade_decisions", "--fire-threshold", "2")
    expected = tables.sql(f"FROM ({WEIGHTED_CONSENSUS}) WHERE abs(vote_sum) >= 2")
    assert len(read_saved_rows(spark, tmp_path, "decisions")) == len(expected)
