"""Tests for lookup files, history files and report exports."""

import csv
import math
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from pickmetrics import ReportArchive, schemas
from pickmetrics.errors import (
    UnexpectedContentError,
    MissingColumnsError,
    IncompleteReportError,
    UnsupportedFormatError,
)
from pickmetrics.operators.tours import validate_lookup
from pickmetrics.sources.history_text import (
    import_history_lines,
    load_history,
    read_history_lines,
    save_history,
)
from pickmetrics.sources.tables import read_lookup
from tests.builders import DAY, history_row, position, table, values
from tests.comparing import assert_same_rows
from tests.odd_tables import EDGE_CASE_STRINGS

NEXT_DAY = date(2024, 3, 6)


def write_text_file(folder: Path, name: str, text: str) -> str:
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def read_exported_rows(folder: str) -> list[dict]:
    """Read an exported table's rows in file order using the standard library CSV reader."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_lookup_validation_preserves_raw_strings(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}TOUR_KEY,Laufmeter_in_Regalen,Tour_Kategorie"
    lines = [header, "01,1.5,P ", "01,1.5,P ", "1,x,", ",2,N", "02,1,N", "02,2,N"]
    path = write_text_file(tmp_path, "tours.CSV", "\r\n".join(lines))
    validated_df = validate_lookup(read_lookup(spark, path))
    assert values(validated_df, *validated_df.columns) == [
        ("01", 1.5, "P ", 2, "ok"),
        ("02", 1.0, "N", 1, "conflict"),
        ("02", 2.0, "N", 1, "conflict"),
        ("1", None, None, 1, "ok"),
        (None, 2.0, "N", 1, "no_key"),
    ]


def test_lookup_requires_key_and_meters_but_not_category(spark, tmp_path):
    lookup_df = read_lookup(
        spark, write_text_file(tmp_path, "short.csv", "shelf_meters,tour_key\n2,01\n")
    )
    assert lookup_df.collect() == [("01", 2.0, None)]
    with pytest.raises(MissingColumnsError, match="tour_key, shelf_meters"):
        read_lookup(
            spark, write_text_file(tmp_path, "wrong.csv", "tour_category\nGK\n")
        )


def test_missing_files_do_not_raise(spark, tmp_path):
    missing_path = str(tmp_path / "absent.csv")
    assert [read_lookup(spark, path) for path in (None, "", missing_path)] == [None] * 3
    assert_same_rows(
        load_history(spark, missing_path), table(spark, schemas.HISTORY, [])
    )
    assert_same_rows(
        read_history_lines(spark, missing_path), table(spark, schemas.HISTORY_LINES, [])
    )


def test_unsupported_format_error_includes_extension(spark, tmp_path):
    path = write_text_file(tmp_path, "table.xlsx", "")
    for reader in (read_lookup, load_history, read_history_lines):
        with pytest.raises(UnsupportedFormatError, match=r"'\.xlsx'"):
            reader(spark, path)
    with pytest.raises(UnsupportedFormatError, match=r"'\.json'"):
        save_history(table(spark, schemas.HISTORY, []), str(tmp_path / "history.json"))


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_history_round_trips_and_overwrites_previous_save(spark, tmp_path, suffix):
    path = str(tmp_path / "new" / "folders" / f"history.{suffix}")
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        5e-324,
        1 / 3,
        1.7976931348623157e308,
    ]
    rows = [history_row(hour=hour, value=value) for hour, value in enumerate(numbers)]
    rows += [history_row(segment=text, history_id=text) for text in EDGE_CASE_STRINGS]
    rows += [
        history_row(day)
        for day in (date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31))
    ]
    history_df = table(spark, schemas.HISTORY, [*rows, {"history_id": "only an id"}])

    save_history(
        table(spark, schemas.HISTORY, [history_row(history_id="earlier")]), path
    )
    save_history(history_df, path)
    assert_same_rows(load_history(spark, path), history_df)
    save_history(load_history(spark, path), path)
    assert_same_rows(load_history(spark, path), history_df)


def test_special_character_combinations_round_trip_through_csv(spark, tmp_path):
    alphabet = [
        '"',
        ";",
        ",",
        "\\",
        " ",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "a",
        "\x85",
        "\ufeff",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product(alphabet, repeat=length)
    ]
    history_df = table(
        spark, schemas.HISTORY, ({"history_id": t, "segment": t[::-1]} for t in texts)
    )
    save_history(history_df, f"{tmp_path}/history.csv")
    assert_same_rows(load_history(spark, f"{tmp_path}/history.csv"), history_df)


def test_save_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "folder.csv").mkdir()
    existing_paths = [
        write_text_file(tmp_path / "folder.csv", "notes.txt", "x"),
        write_text_file(tmp_path, "a.csv", "x"),
    ]
    for name in ("folder.csv", "a.csv"):
        with pytest.raises(UnexpectedContentError):
            save_history(table(spark, schemas.HISTORY, []), str(tmp_path / name))
    assert [Path(path).read_text() for path in existing_paths] == ["x", "x"]


def test_lines_are_numbered_across_files_and_splits(
    spark, tmp_path, configure, many_partitions
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    folder = tmp_path / "old.csv"
    lines = [f"line {n}" for n in range(300)]
    folder.mkdir()
    write_text_file(folder, "2022-08.csv", "\n".join(lines[:100]))
    write_text_file(folder, "2022-09.csv", "\r\n".join(lines[100:]))
    numbered_df = read_history_lines(spark, str(folder))
    assert values(numbered_df, "line_no", "line_text") == list(
        enumerate(lines, start=1)
    )


def test_malformed_history_lines_are_written_to_rejects(spark, tmp_path):
    # Synthetic data with intentionally malformed lines.
    valid_line = "8;9;2,75;1;1;1;1;1;1;1;inf;2022-09-14 00:00:00;MOK;the id"
    lines = [
        "hour_from;hour_to",
        valid_line,
        "",
        valid_line + ";",
        valid_line.removesuffix("the id"),
    ]
    rejects_path = str(tmp_path / "rejects")
    parsed_df = import_history_lines(
        spark, write_text_file(tmp_path, "old.csv", "\n".join(lines)), rejects_path
    )
    assert parsed_df.filter("verdict = 'ok'").collect() == [
        (2, "ok", "the id", date(2022, 9, 14), "MOK", 8, 9, None, *[1.0] * 7, None)
    ]
    assert values(
        spark.read.parquet(rejects_path), "line_no", "line_text", "verdict"
    ) == [
        (4, lines[3], "bad_field_count"),
        (5, lines[4], "no_id"),
    ]


def test_export_preserves_text_and_writes_missing_values_as_empty(spark, tmp_path):
    missing_values = {"rack": "", "bin": None}
    rows = [
        position(article_name=text, unit_label=text, **missing_values)
        for text in EDGE_CASE_STRINGS
    ]
    archive = ReportArchive(spark, str(tmp_path))
    archive.export_days([DAY], {"detail": table(spark, schemas.POSITIONS, rows)})

    exported_rows = read_exported_rows(archive.path_of("20240305", "detail"))
    assert sorted(row["unit_label"] for row in exported_rows) == sorted(
        EDGE_CASE_STRINGS
    )
    assert {(row["rack"], row["bin"]) for row in exported_rows} == {("", "")}
    loaded_rows = values(archive.read("detail"), "article_name", "unit_label", "rack")
    assert loaded_rows == [(text, text, None) for text in sorted(EDGE_CASE_STRINGS)]


@pytest.mark.parametrize("many_days", [True, False])
def test_exported_rows_are_sorted_in_report_order(
    spark, tmp_path, many_partitions, many_days
):
    days = [DAY, NEXT_DAY] if many_days else [DAY]
    summary_rows = [
        {"pick_date": day, "segment": "MOK", "metric": name}
        for name in sorted(schemas.SUMMARY_KPIS)
        for day in days
    ]
    hourly_rows = [
        history_row(day, hour) for hour in reversed(range(23)) for day in days
    ]
    report = {
        "summary": table(spark, schemas.SUMMARY, summary_rows).repartition(5),
        "hourly": table(spark, schemas.HISTORY, hourly_rows).repartition(5),
    }
    archive = ReportArchive(spark, str(tmp_path))
    if many_days:
        archive.export_days(days, report)
    else:
        archive.export_day(DAY, report)

    exported_summary, exported_hourly = (
        read_exported_rows(archive.path_of("20240305", name)) for name in report
    )
    assert tuple(row["metric"] for row in exported_summary) == schemas.SUMMARY_KPIS
    assert [int(row["hour_from"]) for row in exported_hourly] == list(range(23))


def test_reexport_overwrites_only_requested_days(spark, tmp_path):
    def make_report(*rows):
        positions = [position(pick_date=day, rack=rack) for day, rack in rows]
        return {"detail": table(spark, schemas.POSITIONS, positions)}

    archive = ReportArchive(spark, str(tmp_path))
    third_day = date(2024, 3, 7)
    days = [DAY, NEXT_DAY, third_day]
    archive.export_days(days, make_report(*[(day, "old") for day in days]))
    archive.export_days(
        [NEXT_DAY, third_day], make_report((DAY, "not asked for"), (NEXT_DAY, "new"))
    )

    assert archive.finished() == ["20240305", "20240306", "20240307"]
    expected = [("20240305", "old"), ("20240306", "new")]
    assert values(archive.read("detail"), "report_stamp", "rack") == expected


def test_failed_export_is_not_marked_complete(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    detail_df = spark.range(3).selectExpr("1 AS n")
    archive.export_day(DAY, {"detail": detail_df})
    archive.export_day(NEXT_DAY, {"detail": detail_df})
    failing_df = spark.range(3).selectExpr("coalesce(assert_true(id < 2), 1) AS n")
    with pytest.raises(Exception, match="is not true"):
        archive.export_day(DAY, {"detail": failing_df})

    assert archive.finished() == ["20240306"]
    with pytest.raises(IncompleteReportError, match="20240305"):
        archive.read_report(DAY)


def test_archive_rejects_report_with_different_tables(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    archive.export_day(DAY, {"detail": spark.range(1)})
    with pytest.raises(UnexpectedContentError):
        archive.export_day(DAY, {"other": spark.range(1)})
    assert archive.finished() == ["20240305"]
