"""Tests for ingesting CSV deliveries of pick records."""

from datetime import datetime

import pytest

from pickmetrics import schemas
from pickmetrics.cli import main
from pickmetrics.errors import MissingColumnsError, UnreadableDeliveryError
from pickmetrics.files import Location
from pickmetrics.operators.extract import filter_picks_by_date
from pickmetrics.plans.ingest import ingest_deliveries
from pickmetrics.sources.tables import read_picks
from tests.builders import DAY, pick, values
from tests.comparing import get_final_plan

HEADER = ",".join(reversed(schemas.BOOKED_PICKS.names))


def make_csv_line(**overrides):
    row = pick(booked_at="2024-03-10 02:30:00.000001") | overrides
    return ",".join(str(row[name]) for name in HEADER.split(","))


@pytest.fixture
def deliver(tmp_path):
    def write(name, *lines, header=HEADER):
        (tmp_path / name).write_bytes(
            "".join(f"{line}\r\n" for line in (header, *lines)).encode()
        )
        return str(tmp_path / name)

    return write


def test_ingest_is_idempotent_after_interruption(spark, deliver, tmp_path, monkeypatch):
    def move_then_interrupt(
        location, name, target, original_move=Location.move_unless_taken
    ):
        original_move(location, name, target)
        raise InterruptedError

    output_path = f"{tmp_path}/picks.parquet"
    first_csv = deliver(
        "first.csv",
        make_csv_line(rack=""),
        make_csv_line(rack='""'),
        make_csv_line(rack='" a,""\r\n"'),
    )
    second_csv = deliver(
        "2nd 50%.csv",
        make_csv_line(),
        make_csv_line(),
        make_csv_line(date_packed=20240304),
        make_csv_line(date_packed=0),
    )
    argv = ["ingest", "--deliveries", first_csv, second_csv, "--output", output_path]
    ingest_deliveries(spark, {"first.csv": first_csv}, output_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_unless_taken", move_then_interrupt)
        main(argv)
    assert [main(argv), main(argv)] == [0, 0]

    ingested_df = ingest_deliveries(spark, {}, output_path)
    assert values(ingested_df, "delivery") == ["2nd 50%.csv"] * 4 + ["first.csv"] * 3
    assert set(values(ingested_df, "booked_at")) == {datetime(2024, 3, 10, 2, 30, 0, 1)}
    single_day_df = filter_picks_by_date(read_picks(spark, output_path), DAY, DAY)
    assert values(single_day_df, "rack") == ["", ' a,"\r\n', "001", "001", None]
    assert "PartitionFilters: [isnotnull(pick_date" in get_final_plan(single_day_df)


@pytest.mark.parametrize("one_row_per_line", [False, True])
def test_invalid_delivery_is_named_in_error_and_adds_no_rows(
    spark, deliver, tmp_path, one_row_per_line
):
    def load(*lines, **kwargs):
        deliveries = {"march": deliver("march.csv", make_csv_line(), *lines, **kwargs)}
        return ingest_deliveries(
            spark, deliveries, f"{tmp_path}/picks.parquet", one_row_per_line
        )

    with pytest.raises(MissingColumnsError, match="delivery march .* tour"):
        load(header=HEADER.replace("tour", "other"))
    for malformed_line in (
        make_csv_line(quantity="two"),
        make_csv_line(booked_at="noon"),
        make_csv_line() + ",extra",
        make_csv_line()[:40],
    ):
        with pytest.raises(UnreadableDeliveryError, match="delivery march"):
            load(malformed_line)
    assert load().count() == 1
