"""Tests for building the detail table from raw picks and untyped sheets."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from pickmetrics import DataFolder, Settings, schemas
from pickmetrics.errors import MissingColumnsError
from pickmetrics.operators.extract import get_booked_pick_lines, extract_positions
from pickmetrics.operators.normalize import normalize_positions
from pickmetrics.operators.tours import prepare_lookup
from tests.builders import article, lookup, pick, sources, table, values
from tests.comparing import assert_same_rows


def test_deduplicates_picks_within_same_minute(spark):
    picks = [pick(time_packed=81500), pick(time_packed=81559), pick(time_packed=81600)]
    assert values(sources(spark, picks).detail(), "pick_minute") == ["15", "16"]


def test_deduplication_distinguishes_null_from_empty_string(spark):
    detail = sources(spark, [pick(rack=None), pick(rack=""), pick(rack="")]).detail()
    assert values(detail, "rack") == ["", ""]


def test_filters_are_case_and_whitespace_sensitive(spark):
    excluded = [
        pick(status="OK "),
        pick(status="ok"),
        pick(site="gsl"),
        pick(company="2"),
    ]
    area_picks = [pick(area=area) for area in ("V1", None, "v1", " V1", "")]
    assert values(sources(spark, excluded + area_picks).detail(), "area") == [
        "",
        " V1",
        "v1",
    ]


def test_master_join_fans_out_on_distinct_rows_and_keeps_unmatched_picks(spark):
    master = [
        article(),
        article(),
        article(pack_size=5.0),
        article(company="001", pack_size=7.0),
    ]
    picks = [pick(), pick(article_id="2"), pick(article_id=None)]
    detail = sources(spark, picks, [*master, article(article_id=None)]).detail()
    expected = [("", None), ("1", 5.0), ("1", 10.0), ("2", None)]
    assert values(detail, "article_id", "pack_size") == expected


def test_duplicate_input_rows_do_not_change_positions(spark, odd_dir):
    folder = DataFolder(spark, odd_dir)
    picks = folder.picks.union(folder.picks)
    articles = folder.articles.union(folder.articles)
    assert_same_rows(extract_positions(picks, articles), folder.positions())


def test_detail_table_matches_declared_schema(spark):
    assert (
        schemas.to_nullable_schema(sources(spark, []).detail().schema) == schemas.DETAIL
    )


def test_error_lists_missing_columns(spark):
    inputs = sources(spark, [])
    with pytest.raises(MissingColumnsError, match="picks lacks .*: status, tour"):
        extract_positions(inputs.picks.drop("tour", "status"), inputs.articles)
    with pytest.raises(MissingColumnsError, match="articles lacks .*: pack_size"):
        extract_positions(inputs.picks, inputs.articles.drop("pack_size"))


def test_settings_control_site_filter_and_segment_name(spark):
    inputs = sources(spark, [pick(), pick(site="HAM"), pick(site=None)])
    custom = Settings(site="HAM", segment="North", segment_no=2)
    assert values(inputs.detail(custom), "segment", "container_order_key") == [
        ("North", "B1_O1_2")
    ]
    assert values(inputs.detail(Settings(all_sites=True)), "segment") == ["HAM", "MOK"]


@pytest.mark.parametrize("fields", [{"container_litres": 0}, {"last_hour": 24}])
def test_rejects_invalid_settings(fields):
    with pytest.raises(ValueError, match=next(iter(fields))):
        Settings(**fields)


def test_duplicate_lines_keep_earliest_booking_time(spark):
    early = datetime(2024, 3, 5, 9)
    late = datetime(2024, 3, 8)
    duplicates = [("a", late), ("a", early), ("b", late), ("b", None)]
    picks = sources(
        spark, [pick(rack=rack, booked_at=ts) for rack, ts in duplicates]
    ).picks
    assert values(get_booked_pick_lines(picks), "rack", "booked_at") == [
        ("a", early),
        ("b", None),
    ]


def test_conflicting_and_empty_tour_keys_are_unmatched(spark, caplog):
    rows = [
        ("01", 1, "GK"),
        ("01", 1, "GK"),
        ("02", 1, "P"),
        ("02", 2, "P"),
        ("", 1, "N"),
    ]
    inputs = sources(spark, [pick(tour=tour) for tour in ("0107", "0207", "")])
    inputs = replace(inputs, lookup=lookup(spark, *rows))
    expected = [("", None), ("0107", "GK"), ("0207", None)]
    assert values(inputs.detail(), "tour", "tour_category") == expected
    assert values(inputs.checked().detail(), "tour", "tour_category") == expected
    assert caplog.messages[-1].endswith(": 02")


def test_logs_every_rejected_tour_key(spark, caplog):
    keys = [f"{number:02x}" for number in range(150)]
    prepare_lookup(
        lookup(spark, *((key, meters, "P") for key in keys for meters in (1, 2)))
    )
    logged_keys = [
        key for message in caplog.messages for key in message.split(": ")[1].split(", ")
    ]
    assert sorted(logged_keys) == keys


def test_lookup_table_and_category_column_are_optional(spark):
    inputs = sources(spark, [pick()])
    variants = [None, inputs.lookup.limit(0), inputs.lookup.drop("tour_category")]
    actual = [
        values(
            replace(inputs, lookup=variant).detail(), "shelf_meters", "tour_category"
        )
        for variant in variants
    ]
    assert actual == [[(None, None)], [(None, None)], [(10.0, None)]]


def test_normalize_skips_missing_columns_and_accepts_typed_columns(spark):
    schema = schemas.build_schema(
        pick_date=schemas.TIMESTAMP_NTZ, quantity=schemas.INT, rack=schemas.INT
    )
    sheet = table(
        spark, schema, [{"pick_date": datetime(2023, 3, 1, 23, 30), "quantity": 4}]
    )
    assert normalize_positions(sheet).first().asDict() == {
        "pick_date": date(2023, 3, 1),
        "quantity": 4.0,
        "rack": "",
    }
