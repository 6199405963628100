"""Tests for the streaming jobs with late and duplicate rows, restarts and failed batches."""

import itertools
import random
import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from pickmetrics import DataFolder, HistoryStore, schemas
from pickmetrics.cli import main
from pickmetrics.operators.kpis import hourly_kpis
from pickmetrics.sources.versioned import VersionManifest
from pickmetrics.streaming import containers, history, sessions, throughput
from pickmetrics.streaming.feed import Feed, await_all
from tests.builders import article, history_row, pick, table, values
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_edge_case_rows


@pytest.fixture
def feed(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "landing").mkdir()
    return Feed(
        str(tmp_path / "landing"), str(tmp_path / "checkpoint"), bytes_per_batch=1
    )


@pytest.fixture
def land(feed):
    """Return a function that writes rows to one landing file, read as a single micro-batch."""
    file_numbers = itertools.count()

    def write(rows, schema=schemas.BOOKED_PICKS):
        arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
        pq.write_table(arrow_table, Path(feed.path, f"{next(file_numbers)}.parquet"))

    return write


@pytest.fixture
def fail_after_saving(monkeypatch):
    """Return a runner that fails a batch right after a table commit, so a restart replays it."""

    def publish_and_fail(manifest, publish=VersionManifest.publish, **changes):
        publish(manifest, **changes)
        raise InterruptedError

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionManifest, "publish", publish_and_fail)
            await_all(start_query())

    return run


@pytest.fixture(scope="module")
def shuffled_picks():
    picks = generate_edge_case_rows()["pick_history"]
    random.Random(1).shuffle(picks)
    return [picks[:500], picks[500:510], picks[510:]]


def make_scan(event_time, **overrides):
    packed = {
        "date_packed": int(f"{event_time:%Y%m%d}"),
        "time_packed": int(f"{event_time:%H%M%S}"),
    }
    return pick(**packed, **overrides)


def backdate_checkpoint_batch(spark, offset_file):
    """Backdate a batch's timestamp in the checkpoint offset log to well before other batches."""
    entry, n_subs = re.subn(
        r'(?<="batchTimestampMs":)\d+', "1000", Path(offset_file).read_text()
    )
    assert n_subs == 1
    path = spark._jvm.org.apache.hadoop.fs.Path(offset_file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    stream.write(entry.encode())
    stream.close()


def run_command(feed, name, **paths):
    options = {"landing": feed.path, "checkpoint": feed.checkpoint, **paths}
    assert (
        main([name, *(f"--{option}={path}" for option, path in options.items())]) == 0
    )


def test_hourly_history_matches_batch_result_after_backdated_batch_replay(
    spark, odd_dir, feed, land, shuffled_picks, fail_after_saving, tmp_path
):
    folder = DataFolder(spark, odd_dir)
    store = HistoryStore(spark, str(tmp_path / "history"))

    def start_query():
        return history.start_hourly_history(feed, folder.articles, folder.lookup, store)

    land(shuffled_picks[0])
    await_all(start_query())
    land(shuffled_picks[2])
    fail_after_saving(start_query)
    backdate_checkpoint_batch(spark, f"{feed.checkpoint}/hourly/offsets/1")
    land(shuffled_picks[1] + shuffled_picks[0])
    await_all(start_query())
    assert_same_rows(store.read(), hourly_kpis(folder.detail(with_tours=True)))


def test_backlog_only_job_saves_state_snapshot_instead_of_changelog(
    spark, feed, land, tmp_path
):
    land([pick()])
    articles = table(spark, schemas.ARTICLES, [article()])
    store = HistoryStore(spark, str(tmp_path / "history"))
    await_all(history.start_hourly_history(feed, articles, None, store))

    state_files = {
        file.name for file in Path(feed.checkpoint, "hourly", "state").rglob("1.*")
    }
    assert "1.zip" in state_files and "1.changelog" not in state_files


def test_stale_update_never_overwrites_newer_record(spark, feed, land, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    latest = history_row(value=None, batch_seq=7, row_no=2)
    stale = [history_row(batch_seq=6, row_no=3), history_row(batch_seq=7, row_no=1)]
    for batch in ([latest], [*stale, history_row(hour=9, batch_seq=1, row_no=4)]):
        land(batch, schemas.HISTORY_UPDATES)
        run_command(feed, "stream-updates", history=store.path)
    stored = values(store.table().read(), "hour_from", "batch_seq", "utilization")
    assert stored == [(8, 7, None), (9, 1, 1.0)]


def test_single_hour_upsert_does_not_rewrite_files_of_other_days(
    spark, feed, land, tmp_path
):
    store = HistoryStore(spark, str(tmp_path / "history"))
    store.upsert(
        table(
            spark,
            schemas.HISTORY,
            [history_row(date(2024, 3, day)) for day in (4, 5, 6)],
        )
    )
    files_before = set(store.read().inputFiles())
    land([history_row(hour=9, batch_seq=1, row_no=1)], schemas.HISTORY_UPDATES)
    await_all(history.start_history_upsert(feed, store))

    changed_df = spark.read.parquet(*set(store.read().inputFiles()) ^ files_before)
    assert values(changed_df, "pick_date") == [date(2024, 3, 5)] * 2
    assert store.read().count() == 4


def test_alerts_are_raised_updated_and_cleared_while_job_runs(
    spark, feed, land, tmp_path
):
    path = str(tmp_path / "alerts")
    articles = table(spark, schemas.ARTICLES, [article()])
    query = containers.start_overfull_alerts(
        replace(feed, interval="0 seconds"), articles, path
    )

    def alerts_after(*picks):
        land(picks)
        query.processAllAvailable()
        return values(
            containers.read_overfull_alerts(spark, path), "positions", "volume"
        )

    try:
        assert alerts_after(
            pick(quantity=110), pick(quantity=200, container_id="")
        ) == [(1, 66)]
        assert alerts_after(pick(quantity=110), pick(quantity=10)) == [(2, 72)]
        assert alerts_after(pick(quantity=-19)) == []
    finally:
        query.stop()


def test_late_scan_merges_sessions_across_midnight(
    spark, feed, land, fail_after_saving, tmp_path
):
    path = str(tmp_path / "sessions")
    monday = datetime(2024, 3, 4)
    before = monday - timedelta(seconds=300)
    after = monday + timedelta(seconds=300)

    def run_and_read_sessions():
        run_command(feed, "stream-sessions", output=path)
        sessions_df = sessions.read_pick_list_sessions(spark, path)
        return values(sessions_df, "session_start", "session_end", "scans")

    land([make_scan(before), make_scan(after), make_scan(monday, pick_list_id="")])
    assert run_and_read_sessions() == [(before, before, 1), (after, after, 1)]
    land([make_scan(monday), make_scan(after, rack="002")])
    fail_after_saving(lambda: sessions.start_pick_list_sessions(spark, feed, path))
    assert run_and_read_sessions() == [(before, after, 3)]

    new_checkpoint_feed = replace(feed, checkpoint=str(tmp_path / "other"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_all(sessions.start_pick_list_sessions(spark, new_checkpoint_feed, path))


def test_sessions_match_brute_force_for_out_of_order_scans(spark, feed, land, tmp_path):
    rng = random.Random(2)
    start = datetime(2024, 3, 3, 20)
    scans = [
        (f"K{n % 3}", start + timedelta(minutes=rng.randrange(500))) for n in range(240)
    ]
    for offset in range(0, 240, 80):
        land(
            make_scan(ts, pick_list_id=list_id)
            for list_id, ts in scans[offset : offset + 80]
        )
    await_all(
        sessions.start_pick_list_sessions(spark, feed, str(tmp_path / "sessions"))
    )

    expected = []
    for list_id, ts in sorted(set(scans)):
        if (
            expected
            and expected[-1][0] == list_id
            and ts - expected[-1][2] < timedelta(seconds=600)
        ):
            expected[-1] = (list_id, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((list_id, ts, ts, 1))
    actual = sessions.read_pick_list_sessions(spark, str(tmp_path / "sessions"))
    assert values(actual, *actual.columns) == expected


def test_picks_count_in_four_windows_and_late_picks_are_rejected(
    spark, feed, land, tmp_path
):
    output_path = str(tmp_path / "windows")
    late_path = str(tmp_path / "late")
    ts = datetime(2024, 3, 10, 2, 45)
    max_delay = timedelta(hours=2)
    too_late = make_scan(ts, booked_at=ts + max_delay + timedelta(microseconds=1))
    second_before = make_scan(ts - timedelta(seconds=1), quantity=float("nan"))
    for batch in (
        [make_scan(ts, booked_at=ts + max_delay), too_late],
        [second_before, too_late],
    ):
        land(batch)
        run_command(feed, "stream-throughput", output=output_path, rejects=late_path)

    actual = throughput.read_area_throughput(spark, output_path)
    counts = {
        60: (1, 0, 0.0),
        45: (2, 2, 2.0),
        30: (2, 2, 2.0),
        15: (2, 2, 2.0),
        0: (1, 2, 2.0),
    }
    expected = [
        (ts - timedelta(minutes=offset), "A1", *row) for offset, row in counts.items()
    ]
    assert values(actual, *actual.columns) == expected
    assert Counter(values(spark.read.parquet(late_path), "booked_at")) == {
        too_late["booked_at"]: 2
    }
