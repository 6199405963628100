"""Tests for the models, evaluated on held-out data and injected anomalies."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product, starmap
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pickmetrics import DataFolder, schemas
from pickmetrics.analytics.workload import pick_list_workload
from pickmetrics.models import queries
from pickmetrics.models.durations import predict_pick_list_minutes
from pickmetrics.models.forecast import forecast_hourly_positions
from pickmetrics.models.pack_volumes import estimate_pack_volumes
from pickmetrics.models.queries import FORECAST_FROM, PREDICT_FROM
from pickmetrics.models.stops import cluster_stop_profiles
from pickmetrics.models.tours import classify_tour_category
from pickmetrics.models.unusual_days import detect_unusual_days
from pickmetrics.workspace import materialize
from tests.builders import history_row, pick, sources, table, values
from tests.comparing import assert_same_rows

CATEGORIES = ("GK", "P", "N", "other")


@pytest.fixture(scope="module")
def detail(spark, sample_dir):
    return materialize(DataFolder(spark, sample_dir).detail(with_tours=True), "detail")


@pytest.mark.parametrize(("scale", "share_of_error"), [("sf0.01", 0.8), ("sf0.1", 0.5)])
def test_forecast_beats_mean_baseline_without_leakage(
    spark, data_root, scale, share_of_error
):
    detail = materialize(DataFolder(spark, str(data_root / scale)).detail(), "detail")
    valid_df = detail.filter("pick_hour <= 23")
    train_df = valid_df.filter(col("pick_date") < FORECAST_FROM)
    per_area = Counter(values(train_df, "area"))
    n_days = len(set(values(train_df, "pick_date")))

    forecast = forecast_hourly_positions(detail, FORECAST_FROM)
    rows = forecast.collect()
    assert len({row[:3] for row in rows}) == len(rows) == 7 * 24 * len(per_area)
    assert sum(row.actual for row in rows) == valid_df.count() - per_area.total()
    baseline_sse = sum(
        (row.actual - per_area[row.area] / 24 / n_days) ** 2 for row in rows
    )
    assert (
        sum((row.actual - row.predicted) ** 2 for row in rows)
        < share_of_error * baseline_sse
    )
    train_only_forecast = forecast_hourly_positions(
        train_df.repartition(3), FORECAST_FROM
    )
    assert_same_rows(train_only_forecast.drop("actual"), forecast.drop("actual"))


def test_duration_model_beats_median_baseline_without_leakage(detail):
    workload = pick_list_workload(detail).dropna()
    is_train = col("pick_date") < PREDICT_FROM
    median_minutes = median(values(workload.filter(is_train), "minutes"))

    predicted = predict_pick_list_minutes(workload, PREDICT_FROM)
    rows = predicted.collect()
    assert len(rows) == workload.filter(~is_train).count()
    mae = mean(abs(row.minutes - row.predicted_minutes) for row in rows)
    assert mae < 0.5 * mean(abs(row.minutes - median_minutes) for row in rows)

    masked_df = workload.withColumn(
        "minutes", when(is_train, col("minutes")).otherwise(1)
    )
    masked_predictions = predict_pick_list_minutes(
        masked_df.repartition(3), PREDICT_FROM
    )
    assert_same_rows(masked_predictions.drop("minutes"), predicted.drop("minutes"))


def test_tour_classifier_beats_majority_baseline_without_leakage(detail):
    classified = classify_tour_category(detail, PREDICT_FROM)
    labeled = classified.dropna(subset="known_category").collect()
    baseline = max(Counter(row.known_category for row in labeled).values()) / len(
        labeled
    )
    assert (
        mean(row.known_category == row.predicted_category for row in labeled)
        > baseline + 0.1
    )

    train_category = when(col("pick_date") < PREDICT_FROM, col("tour_category"))
    masked_df = detail.withColumn("tour_category", train_category).repartition(3)
    masked_predictions = classify_tour_category(masked_df, PREDICT_FROM)
    assert_same_rows(
        masked_predictions.drop("known_category"), classified.drop("known_category")
    )


def test_stop_clusters_are_compact_and_independent_of_partitioning(detail, configure):
    clustered = cluster_stop_profiles(detail)
    rows = np.array([row[1:] for row in clustered.collect()])
    points, labels = np.c_[np.log(rows[:, :2]), rows[:, 2]], rows[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert ((points - centroids[labels]) ** 2).sum() < 0.3 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.98
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(cluster_stop_profiles(detail.repartition(3)), clustered)


def test_pack_volume_model_beats_naive_baseline_on_held_out_companies(spark, data_root):
    articles = DataFolder(spark, str(data_root / "sf0.1")).articles
    estimated = estimate_pack_volumes(articles)
    held_out = estimated.filter("known AND company IS DISTINCT FROM '002'").collect()
    error = median(abs(row.estimated_volume / row.pack_volume - 1) for row in held_out)
    naive = median(
        abs(row.piece_volume * row.pack_size / row.pack_volume - 1) for row in held_out
    )
    assert len(held_out) >= 100
    assert error < 0.5 * naive

    scaled_volume = when(col("company") == "002", 1).otherwise(3) * col("pack_volume")
    reestimated = estimate_pack_volumes(
        articles.withColumn("pack_volume", scaled_volume)
    )
    assert_same_rows(reestimated.drop("pack_volume"), estimated.drop("pack_volume"))


@pytest.mark.parametrize(
    ("query", "column", "is_valid"),
    [
        (
            queries.forecast_hourly_positions,
            "predicted",
            lambda value: 0 <= value < math.inf,
        ),
        (
            queries.predict_pick_list_minutes,
            "predicted_minutes",
            lambda value: 1 <= value <= 1440,
        ),
        (
            queries.estimate_pack_volumes,
            "estimated_volume",
            lambda value: 0 < value < math.inf,
        ),
        (
            queries.classify_tour_category,
            "predicted_category",
            lambda value: value in CATEGORIES,
        ),
        (queries.cluster_stop_profiles, "cluster_id", lambda value: 0 <= value <= 3),
        (queries.detect_unusual_days, "score", lambda value: 0 <= value <= 4),
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, odd_dir, query, column, is_valid):
    predictions = values(query(spark, odd_dir), column)
    assert predictions
    assert all(map(is_valid, predictions))


@pytest.mark.parametrize("days", [[20240305], [20240105, 20240305]])
def test_models_predict_with_little_or_no_training_data(spark, days):
    detail_df = sources(spark, [pick(date_packed=day) for day in days]).detail()
    durations = predict_pick_list_minutes(pick_list_workload(detail_df), PREDICT_FROM)
    assert values(durations, "predicted_minutes") == [1.0]
    categories = values(
        classify_tour_category(detail_df, PREDICT_FROM), "predicted_category"
    )
    assert categories == ["GK" if len(days) > 1 else "other"]
    assert values(cluster_stop_profiles(detail_df), "cluster_id") == [0]


def test_detects_injected_anomalies_and_ignores_single_spike(spark):
    rng = random.Random(6)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(60)]
    shifted_day = days[10]
    gap_day = days[20]
    spike_day = days[30]
    reversed_day = days[40]

    def make_row(day, segment, hour):
        level = (22 - hour if day == reversed_day else hour) * (
            1 if segment == "MOK" else 50
        )
        kpis = {name: rng.gauss(level, 1) for name in schemas.HOURLY_KPIS}
        if day == shifted_day:
            kpis["utilization"] -= 5
        if day == spike_day and hour == 8:
            kpis["late_share"] = 1e9
        if hour < 3 or (day == gap_day and hour > 18):
            kpis = dict.fromkeys(kpis)
        return history_row(day, hour, segment=segment, **kpis)

    rows = starmap(make_row, product(days, ["MOK", "D1"], range(23)))
    scores = detect_unusual_days(table(spark, schemas.HISTORY, rows)).collect()
    assert len(scores) == 120
    unusual = [row for row in scores if row.is_unusual]
    assert Counter(r.pick_date for r in unusual) == {
        shifted_day: 2,
        gap_day: 2,
        reversed_day: 2,
    }
    assert {r.leading_metric for r in unusual if r.pick_date == shifted_day} == {
        "utilization"
    }
    assert {r.silent_hours for r in unusual if r.pick_date == gap_day} == {4}
