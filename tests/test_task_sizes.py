"""Tests for per-task memory and shuffle size, using synthetic data treated as a large dataset."""

import json
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pickmetrics import DataFolder, schemas, sizing
from pickmetrics.analytics.workload import pick_list_workload
from pickmetrics.catalog import QUERIES
from pickmetrics.definitions import build_sql
from pickmetrics.operators.skew import SLICE_COLUMN, salt_join_inputs
from pickmetrics.plans.ingest import ingest_deliveries
from pickmetrics.sources.delimited import csv_writer
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.tables import read_untyped
from tests.builders import article, history_row, pick, table
from tests.comparing import assert_same_rows, get_final_plan, run_reference_sql
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.test_definitions import DEFINITIONS

MIB = 2**20
FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "2"}
# Spark uses the estimated cost of opening a file as a lower bound for the split size.
MIN_FILE_OPEN_COST = {"spark.sql.files.openCostInBytes": "1"}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the edge-case tables plus 60,000 extra picks, most of them for a single article."""
    rows = generate_edge_case_rows()
    rows["pick_history"] = rows["pick_history"] + [
        pick(
            date_packed=20240304 + n % 3,
            article_id=f"slow {n % 499}" if n % 10 == 0 else "best seller",
            order_id=f"order {n}",
            container_id=f"container {n // 2}",
            pick_list_id=f"list {n // 4}",
            stop_id=f"stop {n // 8}",
        )
        for n in range(60_000)
    ]
    ids = ["best seller", *(f"slow {n}" for n in range(499))]
    rows["article_master"] = rows["article_master"] + [
        article(article_id=name) for name in ids
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), rows)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, many_partitions):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 40_000)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4_000)


@pytest.fixture
def recorded_tasks(spark, tmp_path):
    """Return a context manager yielding a list that receives the block's task metrics on exit."""

    @contextmanager
    def record():
        context = spark._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path / "events"
        log_dir.mkdir()
        conf = context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener_args = (
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf, context.hadoopConfiguration()
        )
        listener.start()
        context.addSparkListener(listener)
        tasks = []
        try:
            yield tasks
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with (log_dir / "tasks").open() as events:
            end_events = [
                json.loads(line)
                for line in events
                if "SparkListenerTaskEnd" in line[:40]
            ]
        tasks += [
            event["Task Metrics"] for event in end_events if "Task Metrics" in event
        ]

    return record


@pytest.fixture
def checked_run(spark, busy_dir, recorded_tasks):
    """Return a runner that checks a query against its reference SQL and returns task metrics."""

    def run(name):
        with recorded_tasks() as tasks:
            rows = QUERIES[name](spark, busy_dir).toArrow()
        assert_same_rows(
            rows, run_reference_sql(build_sql(DEFINITIONS.get(name, name)), busy_dir)
        )
        return tasks

    return run


def max_peak_memory(tasks):
    return max(task["Peak Execution Memory"] for task in tasks)


def get_writer_tasks(tasks):
    return [task for task in tasks if task["Output Metrics"]["Records Written"]]


def shuffled_rows_read(tasks):
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]


def test_hot_key_below_skew_threshold_is_spread_across_tasks(
    checked_run, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 1_000)
    assert max(shuffled_rows_read(checked_run("join_article_master"))) < 10_000


@pytest.mark.parametrize(
    "name",
    [
        "pick_list_workload",
        "kpi_subtotals",
        "multi_site_run",
        "distinct_positions",
        "extract_positions",
        "filter_report_scope",
        "tag_segment",
        "sort_report",
        "backfill_history",
        "history_reconciliation",
        "hourly_kpis",
        "round_kpis",
        "enrich_positions",
    ],
)
def test_peak_task_memory_is_bounded(checked_run, name):
    assert max_peak_memory(checked_run(name)) < 16 * MIB


def test_pick_list_workload_scales_beyond_session_shuffle_partitions(
    checked_run, configure
):
    configure(FEW_PARTITIONS)
    assert max(shuffled_rows_read(checked_run("pick_list_workload"))) < 10_000


@pytest.mark.parametrize("bytes_per_task", [100, MIB])
def test_pick_list_workload_counts_only_known_containers_and_racks(
    spark, monkeypatch, tmp_path, bytes_per_task
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", bytes_per_task)
    columns = ("pick_list_id", "container_id", "area", "rack", "pick_minute", "picks")
    positions = [
        ("L1", "C1", "A", "1", "05", 2.0),
        ("L1", "C1", "A", "1", "05", 2.0),
        ("L1", "", "", "", "09", None),
        ("L1", None, None, "2", None, 1.0),
        ("L2", None, "A", None, None, None),
        (None, "C1", "A", "1", "05", 1.0),
    ]
    rows = [dict(zip(columns, row), pick_hour=1) for row in positions]
    table(spark, schemas.DETAIL, rows).write.parquet(str(tmp_path / "detail"))
    workload = pick_list_workload(spark.read.parquet(str(tmp_path / "detail")))
    assert [tuple(row) for row in workload.orderBy("pick_list_id").collect()] == [
        (None, "L1", 4, 5.0, 0.0, 1, 2, 65, 5),
        (None, "L2", 1, 0.0, 0.0, 0, 0, None, None),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "multi_site_run",
        "sort_report",
        "backfill_history",
        "history_reconciliation",
        "hourly_kpis",
        "round_kpis",
    ],
)
def test_kpi_task_memory_is_bounded_with_few_shuffle_partitions(
    checked_run, configure, name
):
    configure(FEW_PARTITIONS)
    assert max_peak_memory(checked_run(name)) < 16 * MIB


def test_duration_model_task_memory_is_bounded(spark, busy_dir, recorded_tasks):
    with recorded_tasks() as tasks:
        predicted = QUERIES["predict_pick_list_minutes"](spark, busy_dir)
        assert (
            predicted.filter(col("pick_list_id").startswith("list ")).count() == 45_000
        )
    assert max_peak_memory(tasks) < 16 * MIB


def test_duration_model_scales_beyond_session_shuffle_partitions(
    spark, busy_dir, recorded_tasks, configure
):
    configure(FEW_PARTITIONS)
    with recorded_tasks() as tasks:
        QUERIES["predict_pick_list_minutes"](spark, busy_dir).count()
    assert max(shuffled_rows_read(tasks)) < 10_000


def test_validated_picks_are_written_without_buffering(checked_run):
    assert max_peak_memory(get_writer_tasks(checked_run("quarantine_picks"))) == 0


def test_ingested_picks_are_written_without_buffering(
    spark, busy_dir, recorded_tasks, tmp_path
):
    picks = DataFolder(spark, busy_dir).picks
    delivery = str(tmp_path / "delivery")
    csv_writer(picks).save(delivery)
    with recorded_tasks() as tasks:
        stored = ingest_deliveries(
            spark, {"march": delivery}, str(tmp_path / "picks.parquet")
        )
    assert stored.count() == picks.count()
    assert max_peak_memory(get_writer_tasks(tasks)) == 0


@pytest.mark.parametrize(
    "name",
    [
        "distinct_positions",
        "extract_positions",
        "filter_report_scope",
        "tag_segment",
        "enrich_positions",
    ],
)
def test_picks_are_partitioned_evenly(checked_run, name):
    assert max(shuffled_rows_read(checked_run(name))) < 1.2 * sizing.ROWS_PER_TASK


def test_distinct_picks_join_master_without_sort_or_second_shuffle(
    spark, busy_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(QUERIES["distinct_positions"](spark, busy_dir))
    assert "Sort" not in plan
    assert not [
        line
        for line in plan.splitlines()
        if SLICE_COLUMN in line and "ENSURE_REQ" in line
    ]


@pytest.mark.parametrize(
    ("master_key", "fits_a_task"), [("id", True), ("id % 2", False)]
)
def test_large_master_is_partitioned_even_with_small_left_side(
    spark, master_key, fits_a_task
):
    small_df = spark.range(4).selectExpr("string(nullif(id, 0)) AS key")
    master = spark.range(80_000).selectExpr(f"string({master_key}) AS key", "id")
    left, right = salt_join_inputs(small_df, master, "key")
    joined = left.join(right, ["key", SLICE_COLUMN], "left").drop(SLICE_COLUMN)
    assert right.rdd.getNumPartitions() >= 20
    assert ("ShuffledHashJoin" in get_final_plan(joined)) == fits_a_task
    assert_same_rows(joined, small_df.join(master, "key", "left"))


def test_task_sizing_accounts_for_three_parts_per_pick_list(
    spark, busy_dir, recorded_tasks
):
    with recorded_tasks() as tasks:
        QUERIES["predict_pick_list_minutes"](spark, busy_dir).count()
    rows_per_split = 60_000 / sizing.estimate_input_splits(
        DataFolder(spark, busy_dir).picks
    )
    assert 3 * max(shuffled_rows_read(get_writer_tasks(tasks))) < 2 * rows_per_split


@pytest.mark.parametrize(
    "name",
    [
        "multi_site_run",
        "backfill_history",
        "history_reconciliation",
        "hourly_kpis",
        "round_kpis",
    ],
)
def test_id_aggregation_scales_beyond_session_shuffle_partitions(
    checked_run, configure, name
):
    configure(FEW_PARTITIONS)
    assert max(shuffled_rows_read(checked_run(name))) < 15_000


@pytest.fixture
def long_log(spark, tmp_path):
    """Return a history log with 20,000 distinct IDs."""
    rows = [
        history_row(value=n / 7, history_id=f"id {n}", row_no=n) for n in range(20_000)
    ]
    table(spark, schemas.HISTORY_LOG, rows).write.parquet(str(tmp_path / "log"))
    return spark.read.parquet(str(tmp_path / "log"))


def test_large_history_write_scales_beyond_session_shuffle_partitions(
    spark, long_log, recorded_tasks, configure, tmp_path
):
    configure(FEW_PARTITIONS)
    store = HistoryStore(spark, str(tmp_path / "history"))
    with recorded_tasks() as tasks:
        store.adopt(long_log)
    assert_same_rows(store.read(), long_log.select(*schemas.HISTORY.names))
    assert max(shuffled_rows_read(tasks)) < 5_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_reconciliation_shuffles_only_recomputed_hours(spark, recorded_tasks, tmp_path):
    unrelated_rows = [
        history_row(history_id=f"id {n}", row_no=n) for n in range(2, 20_000)
    ]
    log = [
        history_row(value=3.0, row_no=0),
        history_row(value=7.0, row_no=1),
        *unrelated_rows,
    ]
    tables = {
        "pick_history": [pick()],
        "article_master": [article()],
        "kpi_history": log,
    }
    data_dir = write_tables(tmp_path, tables)
    with recorded_tasks() as tasks:
        actual = QUERIES["history_reconciliation"](spark, data_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql(build_sql("history_reconciliation"), data_dir)
    )
    assert set(actual["stored_value"].to_pylist()) == {7.0}
    assert sum(shuffled_rows_read(tasks)) < 100


@pytest.fixture
def most_rows_read(spark, recorded_tasks, configure, tmp_path):
    """Return a runner that checks a query against its reference SQL using small row groups.

    The runner returns the maximum number of input rows read by any shuffle-writing task.
    """

    def run(name, source_dir):
        configure(MIN_FILE_OPEN_COST)
        data_dir = tmp_path / "divisible"
        data_dir.mkdir()
        for file in Path(source_dir).glob("*.parquet"):
            pq.write_table(
                pq.read_table(file), data_dir / file.name, row_group_size=500
            )
        with recorded_tasks() as tasks:
            rows = QUERIES[name](spark, str(data_dir)).toArrow()
        assert_same_rows(
            rows,
            run_reference_sql(build_sql(DEFINITIONS.get(name, name)), str(data_dir)),
        )
        map_tasks = [
            t for t in tasks if t["Shuffle Write Metrics"]["Shuffle Records Written"]
        ]
        return max(task["Input Metrics"]["Records Read"] for task in map_tasks)

    return run


@pytest.mark.parametrize(
    "name",
    [
        "extract_positions",
        "filter_report_scope",
        "tag_segment",
        "backfill_history",
        "hourly_kpis",
        "round_kpis",
        "enrich_positions",
    ],
)
def test_picks_are_read_in_small_splits(most_rows_read, busy_dir, name):
    assert most_rows_read(name, busy_dir) <= sizing.ROWS_PER_TASK


def test_small_splits_preserve_session_rows_and_pruning(
    spark, busy_dir, configure, tmp_path
):
    configure({**MIN_FILE_OPEN_COST, "spark.sql.maxMetadataStringLength": "2000"})
    path = str(tmp_path / "picks.parquet")
    DataFolder(spark, busy_dir).picks.write.partitionBy("date_packed").parquet(path)
    conf_before = spark.conf.getAll
    actual = read_untyped(spark, path)
    expected = spark.read.parquet(path)
    assert actual.sparkSession is spark
    assert spark.conf.getAll == conf_before
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)
    plan = get_final_plan(
        actual.filter("date_packed = 20240305 AND order_id = 'order 1'")
    )
    assert "PartitionFilters: [isnotnull(date_packed" in plan
    assert "EqualTo(order_id,order 1)" in plan


def test_backfill_sorts_log_and_stored_months_in_small_splits(
    most_rows_read, monkeypatch, tmp_path
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 20_000)
    log = [
        history_row(value=n / 7, history_id=f"id {n}", row_no=n) for n in range(12_000)
    ]
    tables = {
        "pick_history": [pick()],
        "article_master": [article()],
        "kpi_history": log,
    }
    assert most_rows_read("backfill_history", write_tables(tmp_path, tables)) <= 1_000
