"""Test that compacting a streaming table rewrites its files and preserves its rows."""

from datetime import date

import pytest

from cupel.errors import LostCheckpointError
from cupel.sources import folders
from cupel.streaming import sql
from cupel.streaming.compaction import DatePartitionedTable
from cupel.streaming.queries import weather_stream_compaction
from tests.support import assert_matches_sql, assert_rows

FILE_COLUMNS = ("appended_files", "appended_bytes", "file_count")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: DatePartitionedTable(
        spark, str(tmp_path), "id bigint, sent date", "sent"
    )


@pytest.fixture
def append(spark):
    """Append up to 100 IDs in four files. Even IDs share one date; odd IDs have a null date."""

    def append_batch(
        table: DatePartitionedTable, batch_id: int, predicate: str = "true"
    ) -> None:
        ids_df = spark.range(
            100 * batch_id, 100 * batch_id + 100, numPartitions=4
        ).filter(predicate)
        batch_df = ids_df.selectExpr(
            "id", "if(id % 2 = 0, DATE'2025-02-10', NULL) AS sent"
        )
        table.append(batch_df, batch_id)

    return append_batch


def test_compacts_only_partitions_with_too_many_files(reopen, append, tmp_path):
    table = reopen()
    append(table, 0)
    assert table.compact(target_bytes=1) == []
    assert table.compact() == ["2025-02-10", "none"]
    append(table, 1, "id % 2 = 0")
    assert table.compact() == ["2025-02-10"]
    assert table.compact() == []
    assert_rows(reopen().read().select("id"), zip([*range(100), *range(100, 200, 2)]))
    report = table.file_report().drop("appended_bytes")
    assert_rows(report, [(date(2025, 2, 10), 8, 1), (None, 4, 1)])
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_failed_compaction_and_batch_replay_create_no_duplicates(
    reopen, append, monkeypatch
):
    def fail_write(*_) -> None:
        raise OSError("power cut")

    table = reopen()
    for batch_id in (0, 1):
        append(table, batch_id)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(folders, "create_file", fail_write)
        table.compact()
    assert_rows(reopen().read().select("id"), zip(range(200)))
    table.compact()
    for batch_id in (1, 2):
        append(reopen(), batch_id)
    assert_rows(reopen().read().select("id"), zip(range(300)))
    with pytest.raises(LostCheckpointError):
        append(reopen(), 0)


def test_files_from_previous_process_are_logged_but_not_deleted(
    reopen, append, tmp_path, caplog
):
    append(reopen(), 0)
    original_files = set(tmp_path.rglob("*.parquet"))
    reopen().compact()
    assert original_files < set(tmp_path.rglob("*.parquet"))
    assert caplog.text.count("can be removed") == len(reopen().read().inputFiles()) == 2


def test_weather_stream_continues_after_compaction(spark, any_tables):
    report = weather_stream_compaction(spark, any_tables)
    assert_matches_sql(report.drop(*FILE_COLUMNS), any_tables, sql.RECORDS_BY_DATE)
    assert all(
        min(stats) == stats.file_count == 1 for stats in report[FILE_COLUMNS].collect()
    )
