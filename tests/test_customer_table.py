"""Test late-arriving updates, restores and deletes on the versioned customer table."""

import pytest

from cupel.errors import UsageError
from cupel.plans.customers.merging import CustomerTable, classify_deletion_outcomes
from cupel.sources import folders, schemas
from cupel.sources.tables import create_dataframe
from tests.support import assert_rows

UPDATES = [
    (1, 1, 1, "Ann B", 1),
    (2, 2, 1, "Spoiled", 9),
    (3, 2, 3, "Cy", 0),
    (4, 3, 2, None, 2),
]


@pytest.fixture
def updates(spark):
    return lambda rows: create_dataframe(spark, rows, schemas.CUSTOMER_UPDATES)


@pytest.fixture
def table(spark, updates, tmp_path) -> CustomerTable:
    customer_table = CustomerTable(spark, str(tmp_path))
    customer_table.load(
        create_dataframe(spark, [(1, "Ann", 0), (2, "Bo", 0)], schemas.CUSTOMERS)
    )
    customer_table.merge(updates(UPDATES))
    return CustomerTable(spark, str(tmp_path))


def test_late_update_is_rejected_and_replay_is_idempotent(table, updates):
    late_update = (9, 1, 7, "Late", 0)
    next_batch_update = (10, 4, 8, "Di", 0)
    for incoming_rows in ([*UPDATES, late_update, next_batch_update], [late_update]):
        with pytest.raises(UsageError, match="batch 1 come too late"):
            table.merge(updates(incoming_rows))
    table.merge(updates(UPDATES[::-1]))
    assert table.versions == [0, 1, 2, 3]


def test_rolled_back_batch_is_reapplied_only_with_redo(table, updates):
    assert table.restore(1) == 4
    table.merge(updates(UPDATES))
    assert_rows(table.read(), [(1, "Ann B", 1, 1), (2, "Bo", 0, 0)])
    for _ in range(2):
        table.merge(updates(UPDATES[3:]), redo=True)
    assert_rows(table.read(), [(1, "Ann B", 1, 1), (2, None, 2, 3)])
    assert table.read(3).count() == 3
    history_df = table.history(detailed=True).filter(
        "version_no > 3 AND committed_at IS NOT NULL"
    )
    assert_rows(
        history_df[
            "version_no", "operation", "batch_no", "restored_version", "table_rows"
        ],
        [(4, "RESTORE", None, 1, 2), (5, "MERGE", 3, None, 2)],
    )
    assert_rows(table.timeline().filter("customer_id = 3"), [(3, "Cy", 0, 2, 4)])


def test_deleted_customers_can_be_reinserted(spark, table, updates):
    deletion = table.delete_unless_in(
        create_dataframe(spark, [(1,), (1,), (None,)], "customer_id bigint")
    )
    table.merge(updates([(5, 4, 3, "Cy D", 1), (6, 4, 4, "Di", 0)]))
    assert_rows(
        classify_deletion_outcomes(table, deletion),
        [
            (1, "kept", "Spoiled", 9, "Spoiled", 9),
            (2, "deleted", None, 2, None, None),
            (3, "returned", "Cy", 0, "Cy D", 1),
            (4, "new", None, None, "Di", 0),
        ],
    )
    history_df = table.history(detailed=True).filter("version_no > 3")
    assert_rows(
        history_df[
            "version_no", "operation", "deleted_rows", "inserted_rows", "table_rows"
        ],
        [(4, "DELETE", 2, 0, 1), (5, "MERGE", None, 2, 3)],
    )


def test_rejected_or_failed_restore_or_delete_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def fail_write(*_) -> None:
        raise OSError("power cut")

    original_rows = table.read().collect()
    with pytest.raises(UsageError, match="negative"):
        table.restore(-1)
    monkeypatch.setattr(folders, "create_file", fail_write)
    with pytest.raises(OSError, match="power cut"):
        table.restore(0)
    with pytest.raises(OSError, match="power cut"):
        table.delete_unless_in(table.read().limit(0))
    assert_rows(CustomerTable(spark, table.path).read(), original_rows)
