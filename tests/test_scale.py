"""Scalability tests: predicate pushdown, shuffle counts, skew handling and shared storage."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
)

from pickmetrics import DataFolder, schemas
from pickmetrics.catalog import QUERIES
from pickmetrics.definitions import build_sql
from pickmetrics.errors import NoSharedFolderError
from pickmetrics.files import path_exists
from pickmetrics.operators.history import build_history_versions
from pickmetrics.operators.kpis import compute_daily_summary
from pickmetrics.operators.skew import (
    SLICE_COLUMN,
    skew_join,
    assign_range_slices,
    add_running_sums,
)
from pickmetrics.sources.delimited import csv_writer
from pickmetrics.sources.tables import read_picks
from pickmetrics.workspace import (
    materialize,
    rolling_table,
    get_shared_folder,
    temporary_table,
)
from tests.builders import DAY, history_row, table, values
from tests.comparing import assert_same_rows, get_final_plan, run_reference_sql


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 400 END")
    amount = expr("CASE WHEN id % 7 > 0 THEN id % 5 END")
    return spark.range(30_000, numPartitions=8).withColumns(
        {"key": key, "amount": amount}
    )


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    one_day = DataFolder(spark, sample_dir).sources().between(DAY, DAY)
    plan = get_final_plan(compute_daily_summary(one_day.detail()))
    scan = next(line for line in plan.splitlines() if "pick_history" in line)
    for predicate in ("GreaterThanOrEqual(date_packed,20240305)", "EqualTo(site,GSL)"):
        assert predicate in scan
    assert "booked_at" not in scan


@pytest.mark.parametrize("kind", ["bigint", "string", "decimal(10, 0)"])
def test_date_filter_is_pushed_down_for_any_packed_date_type(
    spark, odd_dir, tmp_path, kind
):
    inputs = DataFolder(spark, odd_dir).sources()
    path = str(tmp_path / "picks.parquet")
    cast_columns = {
        name: col(name).cast(kind) for name in ("date_packed", "time_packed")
    }
    inputs.picks.withColumns(cast_columns).write.parquet(path)

    one_day = replace(inputs, picks=read_picks(spark, path)).between(DAY, DAY)
    assert "GreaterThanOrEqual(date_packed,20240305)" in get_final_plan(one_day.picks)
    assert_same_rows(one_day.detail(), inputs.between(DAY, DAY).detail())


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("extract_positions", 2), ("area_totals", 4), ("history_baselines", 3)],
)
def test_queries_have_expected_shuffle_count(spark, sample_dir, name, shuffles):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"- Exchange ", plan)) == shuffles


@pytest.mark.parametrize(
    "name", ["hourly_kpis", "kpi_comparison", "approx_fill_quantiles"]
)
def test_picks_are_scanned_once_without_python_udfs_or_single_partition(
    spark, sample_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan parquet [company") == 1
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_period_article_count_uses_pruned_scan_without_second_extract(
    spark, sample_dir
):
    plan = get_final_plan(QUERIES["period_to_date_kpis"](spark, sample_dir))
    scans = re.findall(r"FileScan parquet \[(company.*?)\]", plan)
    assert sorted(len(columns.split(",")) for columns in scans) == [7, 18]
    assert len(re.findall(r"- Exchange .*package_id", plan)) == 1


def test_master_join_splits_hot_key(spark, sample_dir, nothing_fits_a_broadcast):
    folder = DataFolder(spark, sample_dir)
    skewed_key = when(F.hash("time_packed") % 3 == 0, "hot").otherwise(
        col("article_id")
    )
    folder.picks = folder.picks.withColumn("article_id", skewed_key)
    assert "skew=true" in get_final_plan(
        folder.detail().groupBy("article_id").agg(F.sum("picks"))
    )


def test_large_picks_csv_is_read_in_multiple_partitions(
    spark, sample_dir, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "256k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    csv_writer(DataFolder(spark, sample_dir).picks.coalesce(1)).save(
        f"{tmp_path}/picks.csv"
    )
    unsplit_df, split_df = (
        read_picks(spark, f"{tmp_path}/picks.csv", is_split)
        for is_split in (False, True)
    )
    assert (
        len(set(values(split_df.select(spark_partition_id().alias("task")), "task")))
        > 8
    )
    assert_same_rows(split_df, unsplit_df)

    header = ",".join(schemas.PICKS.names)
    (tmp_path / "broken.csv").write_text(
        f'{header}\n{"x," * 6}"a line\nbreak"{",x" * 11}\n'
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_picks(spark, f"{tmp_path}/broken.csv", one_row_per_line=True).select(
            "site"
        ).collect()


def test_skew_join_splits_hot_key_when_joining_group_totals(
    lopsided, nothing_fits_a_broadcast
):
    joined = skew_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    check = joined.groupBy("key").agg(
        (count("id") == F.max("count")).alias("ok"), F.max("id")
    )
    assert "skew=true" in get_final_plan(check)
    assert set(values(check, "ok")) == {True}


def test_range_slices_are_balanced_despite_hot_key(lopsided, many_partitions):
    sizes = values(
        assign_range_slices(lopsided, ["key", "id"]).groupBy(SLICE_COLUMN).count(),
        "count",
    )
    assert len(sizes) == 8
    assert max(sizes) < 30_000 / 5


@pytest.mark.parametrize("is_sampled", [True, False])
def test_running_sums_match_window_function(lopsided, many_partitions, is_sampled):
    df = lopsided.withColumn("place", expr("id div 9"))
    slice_expr = None if is_sampled else expr("place div 100")
    actual = add_running_sums(
        df, ["key"], ["place"], {"sum": col("amount")}, slice_expr
    )
    window = Window.partitionBy("key")
    expected = {
        "sum_total": F.sum("amount").over(window),
        "sum": coalesce(F.sum("amount").over(window.orderBy("place")), lit(0)),
    }
    assert_same_rows(actual, df.withColumns(expected))


def test_versions_of_one_id_are_numbered_across_slices(spark, many_partitions):
    rows = [
        history_row(value=n // 3, row_no=n % 100, batch_seq=n // 10) for n in range(200)
    ]
    log = table(spark, schemas.HISTORY_LOG, rows[:100])
    versions = build_history_versions(
        log, table(spark, schemas.HISTORY_UPDATES, rows[100:])
    )
    expected = [(n + 1, n % 100, n % 3 == 0, n == 199) for n in range(200)]
    assert values(versions, "version_no", "row_no", "changed", "is_current") == expected


@pytest.mark.parametrize(
    ("name", "definition"),
    [
        ("article_abc_classes", "article_abc_classes"),
        ("replay_report_runs", "replayed_runs"),
    ],
)
def test_sliced_queries_match_reference_sql_without_broadcasts(
    spark, odd_dir, nothing_fits_a_broadcast, name, definition
):
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_reference_sql(build_sql(definition), odd_dir)
    )


def test_intermediate_tables_are_stored_in_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    with temporary_table(spark.range(3), "numbers") as temp_df:
        files = temp_df.inputFiles()
        assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)
    assert not path_exists(spark, files[0])
    assert values(materialized_df, "id") == [0, 1, 2]


def test_rolling_table_keeps_only_latest_version(spark):
    with rolling_table("numbers") as save:
        first = save(spark.range(3))
        second = save(first.selectExpr("id + 1 AS id"))
        assert not path_exists(spark, first.inputFiles()[0])
        assert values(second, "id") == [1, 2, 3]
    assert not path_exists(spark, second.inputFiles()[0])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolderError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
