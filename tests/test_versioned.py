"""Tests for VersionedTable upserts, deletes and time travel."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from cupel.errors import MissingInputError, UsageError
from cupel.sources.tables import create_dataframe
from cupel.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from tests.support import assert_rows

SCHEMA = "id int, name string"
INITIAL_ROWS = [(1, "Ann"), (None, "Nobody")]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), ["id"], snapshot_every=3)


@pytest.fixture
def table(spark, reopen):
    versioned_table = reopen()
    versioned_table.create(create_dataframe(spark, INITIAL_ROWS, SCHEMA))
    return versioned_table


def test_time_travel_across_snapshots_and_deletes(spark, table, reopen):
    rng = random.Random(0)
    expected_states = {0: dict(INITIAL_ROWS)}
    for version in range(2, 16, 2):
        changes = [
            (key, rng.choice([None, "", "Bo"]), rng.random() < 0.3)
            for key in rng.sample([None, 1, 2, 3, 4], 3)
        ]
        table.commit(
            version,
            create_dataframe(spark, changes, f"{SCHEMA}, {TOMBSTONE_COLUMN} boolean"),
        )
        state = expected_states[version - 2] | {key: name for key, name, _ in changes}
        deleted_keys = {key for key, _, is_deleted in changes if is_deleted}
        expected_states[version] = {
            key: name for key, name in state.items() if key not in deleted_keys
        }
    for version, state in expected_states.items():
        assert_rows(reopen().read(version + version % 4 // 2), state.items())
    assert_rows(reopen().read(), expected_states[14].items())


def test_commit_writes_only_changed_rows(spark, table, tmp_path):
    table.commit(1, create_dataframe(spark, [(2, "Bo")], SCHEMA))
    assert spark.read.parquet(str(tmp_path / "rows" / "*" / "version=1")).count() == 1


def test_failed_commit_preserves_previous_version_and_can_be_retried(
    spark, table, reopen
):
    changes_df = create_dataframe(spark, [(1, None)], SCHEMA)
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("int").alias("note")
    )
    with pytest.raises(Exception, match="disk full"):
        table.commit(1, changes_df, {"notes": failing_df})
    assert reopen().versions == [0]
    assert_rows(reopen().read(), INITIAL_ROWS)

    reopen().commit(1, changes_df, {"notes": spark.range(1)})
    assert_rows(reopen().read(), [(1, None), (None, "Nobody")])
    assert_rows(reopen().side_table("notes", "id bigint"), [(0, 1)])


def test_commit_rejects_duplicate_keys(spark, table, reopen):
    with pytest.raises(Exception, match="more than one row"):
        table.commit(1, create_dataframe(spark, [(2, "Bo"), (2, "Cy")], SCHEMA))
    assert reopen().versions == [0]


@pytest.mark.parametrize("version", [1, 2])
def test_concurrent_commit_from_stale_writer_fails(spark, table, reopen, version):
    stale_writer = reopen()
    table.commit(1, create_dataframe(spark, [(1, "Bo")], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.commit(version, create_dataframe(spark, [(1, "Cy")], SCHEMA))
    assert_rows(reopen().read(), [(1, "Bo"), (None, "Nobody")])


def test_commit_and_create_are_idempotent(spark, table, reopen):
    table.commit(1, create_dataframe(spark, [(1, "Bo")], SCHEMA))
    reopen().commit(1, create_dataframe(spark, [(1, "Cy")], SCHEMA))
    reopen().create(create_dataframe(spark, [], SCHEMA))
    assert_rows(reopen().read(), [(1, "Bo"), (None, "Nobody")])


def test_table_with_explicit_schema_starts_empty_and_accumulates_idempotently(
    spark, tmp_path
):
    def accumulate_and_read(version: int, *rows: tuple):
        table = VersionedTable(spark, str(tmp_path), ["id"], "id int, total bigint")
        batch_df = create_dataframe(spark, rows, table.schema)
        table.accumulate(version, batch_df, [F.sum("total").alias("total")])
        return table.read()

    assert_rows(accumulate_and_read(1), [])
    assert_rows(accumulate_and_read(2, (1, 5), (None, 1)), [(1, 5), (None, 1)])
    for _ in range(2):
        assert_rows(
            accumulate_and_read(3, (None, 2), (2, None)), [(1, 5), (None, 3), (2, None)]
        )
    assert_rows(
        VersionedTable(spark, str(tmp_path), ["id"]).read(2), [(1, 5), (None, 1)]
    )


def test_read_ignores_incomplete_snapshot(spark, table, reopen, tmp_path):
    table.commit(1, create_dataframe(spark, [(1, "Bo")], SCHEMA))
    (tmp_path / "snapshots" / "version=1").mkdir()
    assert_rows(reopen().read(), [(1, "Bo"), (None, "Nobody")])


def test_invalid_version_or_missing_table_raises(spark, table, tmp_path):
    table.commit(5, create_dataframe(spark, [], SCHEMA))
    with pytest.raises(UsageError, match="too late"):
        table.commit(4, create_dataframe(spark, [], SCHEMA))
    with pytest.raises(UsageError, match="negative"):
        table.read(-1)
    with pytest.raises(MissingInputError):
        VersionedTable(spark, str(tmp_path / "other"), ["id"]).read()
