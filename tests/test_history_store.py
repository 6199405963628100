"""Tests for the history store and its underlying versioned table."""

from datetime import date

import pytest

from pickmetrics import DataFolder, HistoryStore, schemas
from pickmetrics.definitions import build_sql
from pickmetrics.errors import ConcurrentWriteError, UnexpectedContentError
from pickmetrics.files import Location
from pickmetrics.sources.versioned import (
    FolderRetention,
    TableLayout,
    VersionedTable,
    VersionManifest,
)
from tests.builders import DAY, history_row, table, values
from tests.comparing import assert_same_rows, run_reference_sql

JANUARY = date(2024, 1, 15)


@pytest.fixture
def hours(spark):
    return lambda *rows: table(spark, schemas.HISTORY, rows)


@pytest.fixture
def store(spark, tmp_path, hours):
    store = HistoryStore(spark, str(tmp_path / "new" / "history"))
    store.upsert(hours(history_row(JANUARY), history_row(DAY)))
    return store


def test_missing_store_reads_as_empty(spark, tmp_path, hours):
    assert_same_rows(HistoryStore(spark, str(tmp_path / "absent")).read(), hours())


def test_reading_plain_file_as_store_raises(spark, odd_dir):
    with pytest.raises(UnexpectedContentError, match="kpi_history.parquet"):
        HistoryStore(spark, f"{odd_dir}/kpi_history.parquet").read()


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partition(store, hours):
    files_before = set(store.read().inputFiles())
    store.upsert(
        hours(history_row(DAY, value=None), history_row(DAY, hour=9, value=2.0))
    )
    expected = [(JANUARY, 8, 1.0), (DAY, 8, None), (DAY, 9, 2.0)]
    assert values(store.read(), "pick_date", "hour_from", "utilization") == expected

    (unchanged_file,) = files_before & set(store.read().inputFiles())
    (superseded_folder,) = store.table().superseded_folders()
    assert "pick_month=2024-01-01" in unchanged_file
    assert superseded_folder.endswith("pick_month=2024-03-01")


def test_upsert_replaces_row_across_partitions_when_date_changes(store, hours):
    for day in (None, JANUARY, DAY):
        store.upsert(hours(history_row(DAY, pick_date=day)))
        assert values(store.read(), "pick_date") == [JANUARY, day]


def test_read_snapshot_is_isolated_from_later_writes(store, hours):
    snapshot_df = store.read()
    store.upsert(hours(history_row(DAY, value=2.0)))
    assert values(snapshot_df, "utilization") == [1.0, 1.0]


def test_interrupted_upsert_leaves_history_unchanged(store, hours, monkeypatch):
    def interrupt(*_, **__):
        raise InterruptedError

    updates_df = hours(history_row(JANUARY, value=2.0), history_row(DAY, value=2.0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionManifest, "publish", interrupt)
        store.upsert(updates_df)
    assert values(store.read(), "utilization") == [1.0, 1.0]
    store.upsert(updates_df)
    assert values(store.read(), "utilization") == [2.0, 2.0]


def test_read_for_comparison_prunes_month_partitions(store, hours):
    store.upsert(
        hours(
            *map(history_row, [date(2022, 12, 31), date(2023, 1, 1), date(2024, 4, 1)])
        )
    )
    pruned_df = store.read_for_comparison(DAY, DAY)
    assert values(pruned_df, "pick_date") == [date(2023, 1, 1), JANUARY, DAY]


def test_log_import_preserves_newer_results(spark, store):
    log_rows = [
        history_row(DAY, hour, value=row_no, row_no=row_no)
        for row_no, hour in enumerate([9, 9, 9, 8])
    ]
    store.adopt(table(spark, schemas.HISTORY_LOG, log_rows))
    assert values(store.read(), "hour_from", "utilization") == [
        (8, 1.0),
        (8, 1.0),
        (9, 2.0),
    ]


def test_merge_updates_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    folder = DataFolder(spark, odd_dir)
    store = HistoryStore(spark, str(tmp_path))
    store.adopt(folder.history_log)
    for batches in ([3, 0], [-1, 2], [1, 0]):
        store.merge_updates(
            folder.history_updates.filter(f"batch_seq IN {tuple(batches)}")
        )
    assert_same_rows(
        store.read(), run_reference_sql(build_sql("history_after_updates"), odd_dir)
    )


def test_only_later_batch_replaces_recomputed_row(spark, store, hours):
    def merge_and_read(batch_seq, row_no):
        update = history_row(value=batch_seq, batch_seq=batch_seq, row_no=row_no)
        store.merge_updates(table(spark, schemas.HISTORY_UPDATES, [update]))
        return values(store.read().filter(f"pick_date = '{DAY}'"), "utilization")

    assert merge_and_read(7, row_no=1) == [7]
    store.upsert(hours(history_row(value=0.5)))
    assert [merge_and_read(*batch) for batch in [(6, 2), (7, 1), (7, 3)]] == [[0.5]] * 3
    assert merge_and_read(8, row_no=4) == [8]


def test_day_partitions_override_month_rows_until_month_is_rewritten(store, hours):
    previous_day = date(2024, 3, 4)
    daily_store = store.by_day()
    store.upsert(hours(history_row(previous_day)))
    files_before = set(store.read().inputFiles())
    daily_store.upsert(hours(history_row(DAY, value=2.0)))
    (added_file,) = set(store.read().inputFiles()) ^ files_before
    assert "pick_month=2024-03-01/pick_day=2024-03-05" in added_file
    assert values(store.read(), "pick_date", "utilization") == [
        (JANUARY, 1),
        (previous_day, 1),
        (DAY, 2),
    ]

    daily_store.upsert(hours(history_row(previous_day, pick_date=None)))
    assert values(store.read(), "pick_date") == [JANUARY, DAY, None]
    assert values(store.read_for_comparison(DAY, DAY), "utilization") == [1, 2]
    store.upsert(
        hours(history_row(DAY, hour=9, value=3.0), history_row(previous_day, value=4.0))
    )
    assert values(daily_store.read(), "utilization") == [1, 2, 3, 4]
    assert not any("pick_day" in path for path in store.read().inputFiles())


def test_retention_deletes_only_superseded_folders_written_by_same_job(store, hours):
    store.by_day().upsert(hours(history_row(value=2.0)))
    job_store = store.by_day(FolderRetention(versions=1))
    job_store.upsert(hours(history_row(value=3.0), history_row(JANUARY, value=3.0)))
    (other_run_folder,) = store.table().superseded_folders()

    job_store.upsert(hours(history_row(value=4.0)))
    snapshot_df = store.read()
    job_store.upsert(hours(history_row(value=5.0)))
    assert len(superseded := store.table().superseded_folders()) == 2
    assert other_run_folder in superseded
    assert [values(df, "utilization") for df in (snapshot_df, store.read())] == [
        [3, 4],
        [3, 5],
    ]


def test_concurrent_write_from_stale_version_is_rejected(spark, tmp_path, hours):
    def open_table():
        return VersionedTable(spark, str(tmp_path), TableLayout(schemas.HISTORY))

    first_writer = open_table()
    stale_writer = open_table()
    first_writer.replace([], hours(history_row(value=1.0)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace([], hours(history_row(value=2.0)))
    with pytest.raises(ValueError, match="2024-03-01"):
        open_table().replace(["2024-01-01"], hours(history_row(value=3.0)))
    assert values(open_table().read(), "utilization") == [1.0]
    assert not list(tmp_path.rglob("*_draft*"))


def test_manifest_loads_latest_version(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    for version in range(20):
        manifest = VersionManifest(location)
        assert manifest.content.get("count", 0) == version
        manifest.publish(count=version + 1)
