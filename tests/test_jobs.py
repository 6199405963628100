"""End-to-end tests for the batch jobs, through the Python API and the CLI."""

import json
from datetime import date, datetime
from string import Template

import pytest

from pickmetrics import DataFolder, HistoryStore, ReportArchive, run_daily, schemas
from pickmetrics.cli import main
from pickmetrics.definitions import build_sql
from pickmetrics.errors import IncompleteReportError
from pickmetrics.files import Location
from pickmetrics.plans.backfill import backfill_comparisons, backfill_history
from pickmetrics.plans.daily import publish_day
from pickmetrics.plans.late_days import get_booking_watermark, rerun_late_days
from pickmetrics.plans.multi_site import read_site_table, run_all_sites
from pickmetrics.sources import reports
from pickmetrics.sources.history_text import GERMAN_FIELDS, load_history
from tests.builders import DAY, pick, sources, values
from tests.comparing import assert_same_rows, run_reference_sql

# A Sunday with no picks, followed by two working days.
DAYS = [date(2024, 3, 3), date(2024, 3, 4), DAY]


@pytest.fixture(scope="module")
def folder(spark, odd_dir):
    return DataFolder(spark, odd_dir)


@pytest.fixture
def store(spark, tmp_path):
    return HistoryStore(spark, str(tmp_path / "history"))


@pytest.fixture
def archive(spark, tmp_path):
    return ReportArchive(spark, str(tmp_path / "reports"))


@pytest.fixture(scope="module")
def undisturbed(spark, folder, tmp_path_factory):
    """Return the baseline history and comparisons from one uninterrupted run per day."""
    root = tmp_path_factory.mktemp("undisturbed")
    store = HistoryStore(spark, f"{root}/history")
    archive = ReportArchive(spark, f"{root}/reports")
    store.adopt(folder.history_log)
    for day in DAYS:
        publish_day(folder.sources(), day, store, archive)
    return store.read(), archive.read("comparison")


@pytest.fixture
def command(spark, folder, tmp_path):
    """Return a CLI runner that expands ``$out`` to a temp dir and ``$data`` to edge-case data."""

    def run_cli(command_line):
        input_args = (
            "--picks $data/pick_history.parquet --articles $data/article_master.parquet"
        )
        arg_templates = map(
            Template, command_line.replace("$inputs", input_args).split()
        )
        return main(
            [arg.substitute(out=tmp_path, data=folder.path) for arg in arg_templates]
        )

    return run_cli


def test_first_run_on_monday_reports_previous_friday(spark, store, archive, tmp_path):
    picks = [pick(date_packed=packed) for packed in (20240301, 20240303, 20240304)]
    result = run_daily(
        sources(spark, picks), date(2024, 3, 4), store.path, f"{tmp_path}/reports"
    )

    assert (result.report_day, result.positions) == (date(2024, 3, 1), 1)
    assert result.report_path == str(tmp_path / "reports" / "report_stamp=20240301")
    assert values(store.read(), "pick_date") == [result.report_day] * 23
    row_counts = {
        name: df.count() for name, df in archive.read_report(result.report_day).items()
    }
    assert row_counts == {"detail": 1, "summary": 8, "hourly": 23, "comparison": 6}


def test_interrupted_and_retried_runs_match_uninterrupted_runs(
    folder, store, archive, undisturbed, monkeypatch
):
    def interrupt_comparison_write(
        spark, writer, path, original_save=reports.save_in_place
    ):
        if path.endswith("comparison"):
            raise InterruptedError
        original_save(spark, writer, path)

    store.adopt(folder.history_log)
    for day in DAYS[:2]:
        publish_day(folder.sources(), day, store, archive)
    for day in DAYS[1:]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(reports, "save_in_place", interrupt_comparison_write)
            publish_day(folder.sources(), day, store, archive)
        with pytest.raises(IncompleteReportError):
            archive.read_report(day)
        publish_day(folder.sources(), day, store, archive)

    expected_history_df, expected_comparisons_df = undisturbed
    assert_same_rows(store.read(), expected_history_df)
    assert_same_rows(archive.read("comparison"), expected_comparisons_df)


def test_backfill_matches_daily_runs(folder, store, archive, undisturbed):
    store.adopt(folder.history_log)
    backfill_comparisons(folder.sources(), DAYS[0], DAYS[-1], store.read(), archive)
    backfill_history(folder.sources(), DAYS[0], DAYS[-1], store)

    expected_history_df, expected_comparisons_df = undisturbed
    assert_same_rows(store.read(), expected_history_df)
    assert_same_rows(archive.read("comparison"), expected_comparisons_df)


def test_backfill_rejects_reversed_date_range(folder, store):
    with pytest.raises(ValueError, match="lies before"):
        backfill_history(folder.sources(), DAYS[-1], DAYS[0], store)


def test_late_data_rerun_resumes_from_watermark(spark, store):
    booked_at = datetime(2024, 3, 7, 12)
    now = datetime(2024, 3, 9)
    picks = [
        pick(),
        pick(booked_at=booked_at),
        pick(date_packed=20240304, booked_at=booked_at),
    ]
    first_run_df = rerun_late_days(
        sources(spark, picks), store, now, datetime(2024, 3, 6)
    )
    positions_added = values(
        first_run_df.filter("hour_from = 8"), "pick_date", "positions_added"
    )
    assert positions_added == [(date(2024, 3, 4), 1), (DAY, 0)]
    assert rerun_late_days(sources(spark, picks), store, now).count() == 0

    picks.append(pick(rack="002", booked_at=datetime(2099, 1, 1)))
    third_run_df = rerun_late_days(sources(spark, picks), store, now)
    assert values(
        third_run_df.filter("hour_from = 8"), "positions_per_list", "positions_added"
    ) == [(2, 1)]
    assert get_booking_watermark(store) == now

    picks.append(pick(date_packed=20240301, booked_at=datetime(2024, 3, 9, 6)))
    fourth_run_df = rerun_late_days(sources(spark, picks), store, datetime(2024, 3, 10))
    assert date(2024, 3, 1) in values(fourth_run_df, "pick_date")


def test_late_days_command_requires_now_option(command, capsys):
    with pytest.raises(SystemExit):
        command("late-days $inputs --history $out/history")
    assert "required: --now" in capsys.readouterr().err


def test_site_tables_preserve_partitions_not_covered_by_later_run(
    spark, store, tmp_path
):
    root = str(tmp_path / "tables")
    first_picks = [pick(), pick(site="D1"), pick(date_packed=20240304)]
    run_all_sites(sources(spark, first_picks), store, root)
    run_all_sites(
        sources(spark, [pick(site="D1"), pick(site="D1", rack="002")]), store, root
    )

    counts_df = read_site_table(spark, root, "summary").filter("metric = 'positions'")
    expected = [(date(2024, 3, 4), "MOK", 1), (DAY, "D1", 2), (DAY, "MOK", 1)]
    assert values(counts_df, "pick_date", "segment", "value") == expected
    assert read_site_table(spark, root, "comparison", DAY, "D1").count() == 6
    assert_same_rows(read_site_table(spark, root, "hourly"), store.read())


def test_daily_command(command, folder, store, archive):
    log_args = "--input $data/kpi_history.parquet"
    assert (
        command(f"migrate {log_args} --history $out/history --rejects $out/rejects")
        == 0
    )
    output_args = "--history $out/history --reports $out/reports"
    lookup_args = "--lookup $data/tour_lookup.parquet"
    assert (
        command(f"daily --run-date 2024-03-06 $inputs {lookup_args} {output_args}") == 0
    )
    assert_same_rows(
        store.read(),
        run_reference_sql(build_sql("history_after_daily_run"), folder.path),
    )
    assert archive.finished() == ["20240305"]


def test_date_range_commands_accept_settings_file(
    spark, command, store, archive, tmp_path, caplog
):
    (tmp_path / "settings.json").write_text(json.dumps({"last_hour": 23}))
    common_args = (
        "$inputs --first-day 2024-03-03 --last-day 2024-03-04 --history $out/history"
    )
    lookup_args = "--lookup $data/tour_lookup.parquet"
    assert (
        command(f"backfill {common_args} {lookup_args} --settings $out/settings.json")
        == 0
    )
    assert store.read().count() == 48
    assert (
        command(f"export-reports {common_args} {lookup_args} --reports $out/reports")
        == 0
    )
    assert archive.finished() == ["20240304"]
    assert command(f"reissue-comparisons {common_args} --reports $out/comparisons") == 0
    assert ReportArchive(spark, f"{tmp_path}/comparisons").finished() == [
        "20240303",
        "20240304",
    ]
    assert command(f"all-sites {common_args} {lookup_args} --output $out/tables") == 0
    assert store.read().count() > 48
    time_args = "--since 2024-03-12 --now 2024-04-01"
    assert (
        command(f"late-days $inputs {lookup_args} --history $out/history {time_args}")
        == 0
    )
    assert get_booking_watermark(store) > datetime(2024, 3, 12)
    assert sum(message.endswith("lookup rows: 04") for message in caplog.messages) == 4


def test_history_commands(spark, command, store, tmp_path):
    history_args = "--history $out/history"
    migrate_command = f"migrate --lines $data/history_lines.parquet {history_args} --rejects $out/rejects"
    assert command(migrate_command) == 0
    assert command(f"rebuild --input $data/position_sheets.parquet {history_args}") == 0
    assert (
        command(f"merge-updates --input $data/history_updates.parquet {history_args}")
        == 0
    )
    assert set(values(store.table().read(), "origin")) == {"text", "run", "update"}

    assert command(f"save-history {history_args} --output $out/copy.parquet") == 0
    rejected_count = spark.read.parquet(f"{tmp_path}/rejects").count()
    assert command(migrate_command) == 0
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == rejected_count > 0
    assert_same_rows(store.read(), load_history(spark, str(tmp_path / "copy.parquet")))


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_saved_history_can_be_migrated_to_new_store(
    spark, command, folder, store, tmp_path, suffix
):
    store.adopt(folder.history_log.replace("", None, "segment"))
    assert (
        command(f"save-history --history $out/history --output $out/copy.{suffix}") == 0
    )
    output_args = "--history $out/new --rejects $out/rejects"
    assert command(f"migrate --input $out/copy.{suffix} {output_args}") == 0
    assert_same_rows(HistoryStore(spark, f"{tmp_path}/new").read(), store.read())


@pytest.mark.parametrize("option", ["--input", "--header von;bis; --lines"])
def test_migrate_skips_german_header(spark, command, store, tmp_path, option):
    row = f"8;9;{'1.5;' * 9}2024-03-05;MOK;"
    (tmp_path / "old.csv").write_bytes(
        f"{';'.join(GERMAN_FIELDS)}\r\n{row}id\r\n{row}\r\n".encode()
    )
    output_args = "--history $out/history --rejects $out/rejects"
    assert command(f"migrate {option} $out/old.csv {output_args}") == 0
    stored_df = store.read()
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert values(stored_df, "history_id", "pick_date", "positions_per_list") == [
        ("id", DAY, 1.5)
    ]
    assert values(rejects_df, "line_text", "verdict") == [(row, "no_id")]


def test_quarantine_preserves_rows_recovers_from_interruption_and_never_overwrites(
    spark, command, folder, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    command_line = "quarantine --picks $data/pick_history.parquet --output $out/picks"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_unless_taken", interrupt)
        command(command_line)
    assert [command(command_line), command(command_line)] == [0, 1]
    accepted_df, excluded_df = (
        spark.read.parquet(f"{tmp_path}/picks/outcome={outcome}")
        for outcome in ("accepted", "excluded")
    )
    assert excluded_df.columns == [*schemas.BOOKED_PICKS.names, "verdict"]
    assert set(values(accepted_df, "verdict")) == {"accepted"} - set(
        values(excluded_df, "verdict")
    )
    assert_same_rows(accepted_df.union(excluded_df).drop("verdict"), folder.picks)


def test_superseded_command_lists_only_replaced_folders(command, folder, store, capsys):
    store.adopt(folder.history_log)
    store.upsert(folder.history().filter("history_id = '2024-03-04_MOK_9_10'"))
    assert command("superseded --table $out/history") == 0
    (superseded_folder,) = capsys.readouterr().out.split()
    assert not any(superseded_folder in path for path in store.read().inputFiles())


def test_query_command(spark, command, folder, tmp_path):
    assert (
        command("query --name report_calendar --data $data --output $out/calendar") == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "calendar")).count()
        == folder.report_runs.count()
    )


def test_invalid_input_exits_with_error_message(command, store, caplog):
    assert (
        command(
            "merge-updates --input $data/kpi_history.parquet --history $out/history"
        )
        == 1
    )
    assert caplog.messages[-1].endswith("lacks required columns: batch_seq")
    assert store.table().partitions == []
