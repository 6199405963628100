"""Tests for the daily summary, hourly KPIs and comparison against hand-calculated values."""

from datetime import date

import pytest

from pickmetrics import DataFolder, Settings, schemas
from pickmetrics.operators import queries, steps
from pickmetrics.operators.compare import kpi_comparison
from pickmetrics.operators.enrich import enrich_positions
from pickmetrics.operators.kpis import (
    compute_daily_summary,
    hourly_kpis,
    compute_summary_and_hourly,
)
from pickmetrics.operators.normalize import fill_text
from pickmetrics.operators.report import build_daily_report
from pickmetrics.operators.tallies import compute_kpis_by
from tests.builders import DAY, history_row, lookup, position, table, values
from tests.comparing import assert_same_rows

COLUMNS = (
    "pick_hour container_id pick_list_id stop_id quantity pack_size piece_volume level_code tour"
).split()
POSITIONS = [
    (8, "B1", "K1", "S1", 2, 10, 500, "L10000001", "0107"),
    (8, "B1", "K1", "S1", 20, 10, 500, "L10000010", "0107"),
    (8, "B2", "K2", "S1", 10, 10, 500, "L10000020", "0207"),
    (8, "B3", "K2", "S2", 5, None, None, "L10000001", "9907"),
    (9, None, "K3", "S2", 1, 10, 125, "FLOOR", "0307"),
    (23, "B4", "K4", "S3", 3, 10, 500, "L10000000", "0107"),
]


@pytest.fixture(scope="module")
def detail(spark):
    rows = [position(**dict(zip(COLUMNS, row))) for row in POSITIONS]
    return enrich_positions(
        fill_text(table(spark, schemas.POSITIONS, rows)), lookup(spark)
    )


def kpis_by_hour(hourly_df):
    return {
        hour: tuple(kpis)
        for hour, *kpis in values(hourly_df, "hour_from", *schemas.HOURLY_KPIS)
    }


def compare(spark, day, history_rows, value=4.125, **options):
    row = {
        "pick_date": day,
        "segment": "MOK",
        "metric": "volume_per_position",
        "value": value,
    }
    summary_df = table(spark, schemas.SUMMARY, [row])
    history_df = table(spark, schemas.HISTORY, history_rows)
    return kpi_comparison(summary_df, history_df, **options).first()


def test_summary(detail):
    assert dict(values(compute_daily_summary(detail), "metric", "value")) == {
        "positions": 6,
        "volume_per_position": 4.125,
        "picks_per_position": 1.875,
        "positions_per_container": 1.2,
        "positions_per_stop": 2.0,
        "volume_per_container": 5.15625,
        "utilization": 0.0825,
        "unpacked_share": 0.5,
    }


def test_hourly_kpis(detail):
    assert kpis_by_hour(hourly_kpis(detail)) == {
        **dict.fromkeys(range(23), (None,) * 9),
        8: (6.33, 1.5, 2.0, 2.0, 0.152, 0.3333, 0.6667, 0.3333, 0.0),
        9: (0.12, None, 1.0, 1.0, 0.002, None, 0.0, 0.0, 1.0),
    }


def test_last_hour_and_capacity_are_configurable(detail):
    hourly_df = hourly_kpis(
        detail, settings=Settings(last_hour=23, container_litres=10)
    )
    assert kpis_by_hour(hourly_df)[23] == (1.5, 3.0, 1.0, 1.0, 0.15, 1.0, 1.0, 0.0, 0.0)


def test_single_pass_matches_separate_aggregations(detail):
    summary_df, hourly_df = compute_summary_and_hourly(detail)
    assert_same_rows(summary_df, compute_daily_summary(detail))
    assert_same_rows(hourly_df, hourly_kpis(detail))


def test_missing_columns_produce_null_kpis(detail):
    legacy_df = detail.drop("segment", "container_id", "picks").withColumnRenamed(
        "tour_category", "AB"
    )
    assert kpis_by_hour(hourly_kpis(legacy_df))[8] == (
        6.33,
        None,
        2.0,
        2.0,
        None,
        0.3333,
        0.6667,
        0.3333,
        0,
    )
    minimal_hourly_df = hourly_kpis(detail.select("pick_date", "pick_hour", "stop_id"))
    assert kpis_by_hour(minimal_hourly_df)[8] == (
        None,
        None,
        None,
        2.0,
        None,
        None,
        None,
        None,
        None,
    )


def test_null_ids_are_excluded_from_group_means(detail):
    null_ids_df = detail.replace("", None, "container_id")
    kpis = ["positions", "positions_per_container", "volume_per_container"]
    assert values(compute_kpis_by(null_ids_df, ["pick_date"], kpis), *kpis) == [
        (6, 5 / 4, 20.5 / 3)
    ]


def test_comparison(spark):
    history_rows = [
        history_row(date(2023, 3, 5), 8, 5.0),
        history_row(date(2023, 3, 6), 8, 100.0),
        history_row(date(2024, 2, 29), 8, 9.0),
        history_row(date(2024, 3, 1), 8, 6.0),
        history_row(date(2024, 3, 4), 8, 2.0),
        history_row(date(2024, 3, 4), 9, 4.0),
        history_row(date(2024, 3, 4), 10, None),
        history_row(date(2024, 3, 4), 8, 50.0, segment="D1"),
        history_row(DAY, 8, 12.0),
    ]
    expected = (3.0, 0.375, 4.5, -1 / 12, 6.0, -0.3125, 5.0, -0.175)
    assert compare(spark, DAY, history_rows)[3:] == pytest.approx(expected)
    assert (
        compare(spark, DAY, history_rows, include_report_day=True).month_to_date == 7.0
    )


def test_prior_day_uses_previous_calendar_day_across_year_boundary(spark):
    assert (
        compare(spark, date(2024, 3, 4), [history_row(date(2024, 3, 2))]).prior_day
        is None
    )
    new_year_row = compare(
        spark, date(2024, 1, 1), [history_row(date(2023, 12, 31), value=0.0)]
    )
    assert new_year_row[3:] == (0.0, *[None] * 7)


@pytest.mark.parametrize(
    ("day", "expected"),
    [(date(2024, 2, 29), 1.0), (date(2025, 2, 28), 3.0), (date(2025, 3, 1), 4.0)],
)
def test_prior_year_to_date_around_leap_day(spark, day, expected):
    values_by_date = {
        date(2023, 2, 28): 1,
        date(2023, 3, 1): 9,
        date(2024, 2, 28): 3,
        date(2024, 2, 29): 5,
    }
    history_rows = [
        history_row(pick_date, value=value)
        for pick_date, value in values_by_date.items()
    ]
    assert compare(spark, day, history_rows).prior_year_to_date == expected


def test_report_has_all_rows_without_picks_or_history(spark, detail):
    report = build_daily_report(
        detail, table(spark, schemas.HISTORY, []), date(2024, 3, 6)
    )
    assert values(report["summary"], "value") == [0.0, *[None] * 7]
    assert kpis_by_hour(report["hourly"]) == dict.fromkeys(range(23), (None,) * 9)
    assert [row[3:] for row in report["comparison"].collect()] == [(None,) * 8] * 6


def test_any_site_can_be_reported_as_a_segment(spark, odd_dir):
    report_df = queries.daily_report(spark, odd_dir, DAY, "D1")
    all_sites_df = DataFolder(spark, odd_dir).sources().detail(Settings(all_sites=True))
    expected = all_sites_df.filter(f"site = 'D1' AND pick_date = '{DAY}'").count()
    assert values(report_df.filter("row_label = 'positions'"), "value") == [expected]
    assert expected > 0


@pytest.mark.parametrize(
    "query", [queries.hour_totals, queries.area_totals, queries.history_overview]
)
def test_totals_are_sorted_by_key(spark, odd_dir, many_partitions, query):
    keys = [row[:2] for row in query(spark, odd_dir).collect()]
    assert keys == sorted(keys)


def test_summary_rows_follow_metric_order(spark, odd_dir):
    metrics = [row.metric for row in steps.sort_report(spark, odd_dir).collect()]
    assert metrics == list(schemas.SUMMARY_KPIS) * (len(metrics) // 8)
