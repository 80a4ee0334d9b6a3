"""Check that stored data stays consistent across reruns, failures and batch replays."""

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from barloom.session import SHARED_DIR_SETTING, get_shared_dir
from barloom.sinks.folders import Folder
from barloom.sinks.increments import AppendTable, UpsertTable, get_active_batch_ids
from barloom.sinks.output import Output
from barloom.sources import bus
from barloom.sources.tables import SchemaError
from barloom.streaming.perception import momentum_vote_stream, regime_pulse_stream
from barloom.streaming.runner import Pace, union_with_stored_rows
from tests.made_up import START
from tests.plain import bus as plain
from tests.support import appended, assert_rows_equal, write_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.save("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        output.save(
            "numbers",
            spark.range(100).selectExpr("IF(id = 99, raise_error('lost'), id) AS id"),
        )
    assert output.load("numbers").count() == 3
    output.save("numbers", spark.range(5))
    assert output.load("numbers").count() == 5


def test_output_defaults_to_unique_path_in_shared_dir(spark):
    first_path = Output(spark).folder.path
    second_path = Output(spark).folder.path
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get(SHARED_DIR_SETTING, get_shared_dir(spark))
    )


def test_upserts_remain_correct_after_compaction(spark, tmp_path):
    table, expected = UpsertTable(Folder(spark, str(tmp_path)), ["name"]), {}
    for batch_id in range(18):
        keys = range(20) if batch_id == 0 else {batch_id % 5, 5 + batch_id // 4}
        batch_df = spark.range(20, numPartitions=1).filter(
            f"id IN ({', '.join(map(str, keys))})"
        )
        table.write(
            batch_id,
            batch_df.selectExpr(
                "id AS name", f"explode(array({batch_id}, -{batch_id})) AS value"
            ),
        )
        expected |= dict.fromkeys(keys, batch_id)
    assert get_active_batch_ids(17) == [0, 16, 17]
    assert sorted(map(tuple, table.read().collect())) == sorted(
        (key, sign * value) for key, value in expected.items() for sign in (1, -1)
    )


def test_active_batch_count_stays_small_for_long_running_streams():
    for batch_id in (1, 255, 256, 4095, 1_000_000):
        active_ids = get_active_batch_ids(batch_id)
        assert len(active_ids) <= 76 and set(active_ids) <= {
            *get_active_batch_ids(batch_id - 1),
            batch_id,
        }


def test_deduplicating_late_message_reads_only_active_batches(
    spark, default_sizes, tmp_path, monkeypatch
):
    quote = {
        "session_id": 1,
        "symbol": "HOT",
        "topic": bus.MARKET,
        "received_at": START,
        "payload": "{}",
    }
    source_dir = tmp_path / "bus_messages.parquet"
    output_dir = tmp_path / "output"
    loaded_paths = []
    source_dir.mkdir()
    for msg_id in range(17):
        write_rows(
            source_dir / f"{msg_id}.parquet",
            "bus_messages",
            [quote | {"msg_id": msg_id}],
        )
    regime_pulse_stream(spark, str(tmp_path), str(output_dir), Pace(files_per_batch=1))

    original_load = AppendTable._load
    monkeypatch.setattr(
        AppendTable,
        "_load",
        lambda table, *paths: loaded_paths.extend(paths)
        or original_load(table, *paths),
    )
    write_rows(
        source_dir / "last.parquet",
        "bus_messages",
        [quote | {"msg_id": msg_id} for msg_id in (5, 17)],
    )
    pulses_df = regime_pulse_stream(spark, str(tmp_path), str(output_dir))
    assert sorted(pulse.msg_id for pulse in pulses_df.collect()) == list(range(18))
    assert loaded_paths == [
        f"{output_dir}/{name}" for name in ("seen/batch=0", "seen/batch=16", "messages")
    ]


@pytest.mark.parametrize("failing", [(1, "messages"), (2, "memory")])
def test_failure_between_table_writes_recovers_exactly_once(
    spark, tables, tmp_path, monkeypatch, failing
):
    messages = tables.in_arrival_order("bus_messages")
    source_dir = tmp_path / "input" / "bus_messages.parquet"
    source_dir.mkdir(parents=True)
    midpoint = len(messages) // 2
    write_rows(source_dir / "first.parquet", "bus_messages", messages[:midpoint])
    stream_args = (
        spark,
        str(tmp_path / "input"),
        str(tmp_path / "output"),
        Pace(files_per_batch=1),
    )
    momentum_vote_stream(*stream_args)
    write_rows(
        source_dir / "second.parquet", "bus_messages", messages[midpoint - 100 :][::2]
    )
    write_rows(
        source_dir / "third.parquet", "bus_messages", messages[midpoint - 100 :][1::2]
    )

    original_write = AppendTable.write

    def write_with_failure(table, batch_id, df):
        if (batch_id, table.folder.path.rpartition("/")[2]) == failing:
            raise OSError("the cluster went away")
        original_write(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "write", write_with_failure)
        momentum_vote_stream(*stream_args)

    expected = plain.run(plain.momentum_votes, tables)
    for _ in range(2):
        assert_rows_equal(momentum_vote_stream(*stream_args), expected, ["msg_id"])
    duplicate_ids = {
        message["msg_id"] for message in messages[midpoint - 100 : midpoint]
    }
    skipped_ids = {message["msg_id"] for message in appended(spark, tmp_path, "passed")}
    assert skipped_ids == duplicate_ids & {vote["msg_id"] for vote in expected}


def test_stream_rejects_existing_output_without_checkpoint(spark, tables, tmp_path):
    AppendTable(Folder(spark, str(tmp_path / "messages"))).write(0, spark.range(1))
    with pytest.raises(FileExistsError, match="use a new output folder"):
        momentum_vote_stream(spark, tables.path, str(tmp_path))


def test_stream_rejects_invalid_schema(spark, tmp_path):
    spark.range(1).selectExpr("id AS msg_id").write.parquet(
        str(tmp_path / "bus_messages.parquet")
    )
    with pytest.raises(SchemaError, match="payload should be string but is missing"):
        momentum_vote_stream(spark, str(tmp_path))


def test_late_row_lookup_prunes_unrelated_parquet_pages(spark, tmp_path):
    def measure_bytes_read(action) -> int:
        hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
        bytes_before = sum(
            stats.getBytesRead() for stats in hadoop_fs.getAllStatistics()
        )
        action()
        return (
            sum(stats.getBytesRead() for stats in hadoop_fs.getAllStatistics())
            - bytes_before
        )

    table = UpsertTable(Folder(spark, str(tmp_path)), ["ticket"], sorted_by=["ticket"])
    backfill_df = spark.range(2_000_003, numPartitions=2).selectExpr(
        "id * 7919 % 2000003 AS ticket", "sin(id) AS price"
    )
    table.write(0, backfill_df)
    updates_df = spark.sql(
        "SELECT explode(array(5L, 2000001L, 2000009L)) AS ticket, 0D AS price"
    )
    assert union_with_stored_rows(updates_df, 1, table, "ticket").count() == 5
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    pruned_bytes, full_scan_bytes = (
        measure_bytes_read(union_with_stored_rows(updates_df, 1, table, key).collect)
        for key in ("ticket", None)
    )
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    assert pruned_bytes < 0.1 * full_scan_bytes
