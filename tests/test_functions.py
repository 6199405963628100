"""Tests for scalar functions, using hand-picked values and Python's calendar as a reference."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from pickmetrics.functions import arithmetic, measures, parsing, periods, stamps
from pickmetrics.schemas import DATE, DOUBLE, INT, TEXT, build_schema
from tests.builders import table

MULTI_YEAR_DATES = [date(2023, 1, 1) + timedelta(days=n) for n in range(1100)]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts a function's output for each input (a value or a tuple)."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(function, input_types, cases):
        columns = [f"input_{n}" for n in range(len(input_types))]
        rows = (
            dict(zip(columns, key if len(input_types) > 1 else [key])) for key in cases
        )
        input_df = table(spark, build_schema(**dict(zip(columns, input_types))), rows)
        outputs = (
            input_df.select(function(*map(col, columns)))
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert dict(zip(cases, outputs)) == cases

    return assert_outputs


def test_to_number_parses_only_finite_decimals(check):
    valid_cases = {
        " 120 ": 120.0,
        "1.2e2": 120.0,
        ".75": 0.75,
        "5.": 5.0,
        "-3": -3.0,
        "+1E-1": 0.1,
    }
    invalid_inputs = ["", " ", ".", "1,5", "1D", "2f", "NaN", "inf", "1e999"]
    invalid_inputs += ["0x1p3", "１", "1\n", "\t1", None]
    check(parsing.to_number, [TEXT], valid_cases | dict.fromkeys(invalid_inputs))


def test_whole_numbers_must_fit_an_int(check):
    cases = {
        "8": 8,
        "8.0": 8,
        "2.4e1": 24,
        "8.5": None,
        "noon": None,
        "2147483648": None,
    }
    check(parsing.to_whole_number, [TEXT], cases)


def test_to_iso_date_parses_only_valid_iso_dates(check):
    valid_inputs = [
        "2023-03-01",
        "  2023-03-01 ",
        "2023-03-01 08:00",
        "2023-03-01Tany\nthing",
    ]
    invalid_inputs = [
        "2023-03",
        "01.03.2023",
        "2023-02-29",
        "2023-3-1",
        "2023-03-011",
        "0000-01-01",
        "",
    ]
    cases = dict.fromkeys(valid_inputs, date(2023, 3, 1)) | dict.fromkeys(
        invalid_inputs
    )
    check(parsing.to_iso_date, [TEXT], cases)


def test_non_finite_numbers_become_null(check):
    check(
        parsing.finite,
        [DOUBLE],
        {1e308: 1e308, math.nan: None, -math.inf: None, None: None},
    )


def test_packed_dates_match_python_calendar(check):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    cases = {
        year * 10_000 + month * 100 + day: date_or_none(year, month, day)
        for year in (1000, 1900, 2023, 2024, 9999)
        for month in (*range(15), 99)
        for day in (*range(34), 60, 99)
    }
    invalid_inputs = [0, -20240305, 2024031, 202403051, 2**31 - 1, -(2**31), None]
    check(stamps.packed_date, [INT], cases | dict.fromkeys(invalid_inputs))


def test_short_packed_dates_are_right_padded(check):
    cases = {
        2024031: date(2024, 3, 10),
        20240305: date(2024, 3, 5),
        202403: None,
        202403051: None,
    }
    check(stamps.padded_packed_date, [INT], cases)


def test_packed_times_are_left_padded(check):
    invalid_cases = dict.fromkeys([-1, 1234567, None])
    check(stamps.packed_hour, [INT], {5: 0, 81530: 8, 240000: 24} | invalid_cases)
    check(
        stamps.packed_minute, [INT], {5: "00", 81530: "15", 86130: "61"} | invalid_cases
    )


def test_wall_clock_ignores_daylight_saving(check):
    dst_start_date = date(2024, 3, 10)
    cases = {
        (dst_start_date, 23000): datetime(2024, 3, 10, 2, 30),
        (dst_start_date, 235959): datetime(2024, 3, 10, 23, 59, 59),
        **{
            (dst_start_date, packed): None
            for packed in (240000, 86130, 80060, -1, None)
        },
    }
    check(stamps.wall_clock, [DATE, INT], cases)


def test_report_day_is_friday_on_monday_and_previous_day_otherwise(check):
    days = {4: 1, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9}
    cases = {
        date(2024, 3, run_day): date(2024, 3, report_day)
        for run_day, report_day in days.items()
    }
    assert {run_date: periods.report_day_for(run_date) for run_date in cases} == cases
    check(periods.business_date, [DATE], cases | {None: None})


def test_leap_day_maps_to_feb_28_in_prior_year_and_march_1_in_next_year(check):
    leap_day = date(2024, 2, 29)
    prior_year_cases = {leap_day: date(2023, 2, 28)}
    check(
        lambda day: periods.period_bounds(day)["prior_year_day"],
        [DATE],
        prior_year_cases,
    )
    anniversary_cases = {
        leap_day: date(2025, 3, 1),
        date(2023, 2, 28): date(2024, 2, 28),
    }
    check(periods.anniversary, [DATE], anniversary_cases)


def test_working_day_index_is_contiguous(check):
    weekdays = [day for day in MULTI_YEAR_DATES if day.weekday() < 5]
    start_index = periods.working_day_index(lit(weekdays[0]))
    cases = {day: index for index, day in enumerate(weekdays)}
    check(lambda day: periods.working_day_index(day) - start_index, [DATE], cases)


def test_line_volume_switches_from_pieces_to_packs(check):
    cases = {
        (2, 10, 500, 6000): 1.0,
        (10, 10, 500, 6000): 6.0,
        (15, 10, None, 6000): 9.0,
        (2, 10, 500, None): 1.0,
        (5, 0, 500, 6000): None,
        (-5, 0, 500, 6000): -2.5,
        (5, None, 500, 6000): None,
        (1e308, 1, 500, 6000): None,
    }
    check(measures.line_volume, [DOUBLE] * 4, cases)


def test_level_value_parses_last_seven_characters(check):
    cases = {
        "L10000012": 12.0,
        "12": 12.0,
        "L1000012": 1000012.0,
        "FLOOR": None,
        "1D": None,
    }
    check(measures.level_value, [TEXT], cases)


def test_pick_count_uses_pieces_or_level_units(check):
    cases = {(2, 10, 1): 2.0, (20, 10, 10): 2.0, (10, 10, 20): 0.5, (3, 10, 0): 3.0}
    null_cases = dict.fromkeys(
        [(5, 0, 0), (5, None, 1), (5, 10, None), (1e308, 1e-9, 1e-3)]
    )
    check(measures.pick_count, [DOUBLE] * 3, cases | null_cases)


def test_unpacked_flag_is_set_when_pack_holds_multiple_picks(check):
    cases = {
        (10, 1): True,
        (10, 10): False,
        (10, 0): True,
        (0, 0): False,
        (10, -1): False,
    }
    check(
        measures.unpacked_flag,
        [DOUBLE] * 2,
        cases | {(None, 0): None, (10, None): None},
    )


def test_composite_keys_preserve_position_of_null_parts(check):
    composite_key_cases = {("B", "O", 1): "B_O_1", (None, "O", 1): "_O_1"}
    check(measures.composite_key, [TEXT, TEXT, INT], composite_key_cases)
    history_key_cases = {(date(2024, 3, 5), "MOK", 9): "2024-03-05_MOK_9_10"}
    check(measures.history_key, [DATE, TEXT, INT], history_key_cases)


def test_ties_round_to_even_after_scaling(check):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12, None: None}
    check(lambda value: arithmetic.round_half_even(value, 2), [DOUBLE], cases)


def test_relative_change_is_null_for_zero_or_null_baseline(check):
    cases = {(3, 2): 0.5, (0, 2): -1.0, (3, 0): None, (None, 2): None, (3, None): None}
    check(arithmetic.relative_change, [DOUBLE] * 2, cases)
