"""Entry points that train and apply the models on the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pickmetrics.analytics.workload import pick_list_workload
from pickmetrics.models import (
    durations,
    forecast,
    pack_volumes,
    stops,
    tours,
    unusual_days,
)
from pickmetrics.sources.tables import DataFolder

# Default cutoff dates: the models train on data before these days.
FORECAST_FROM = date(2024, 3, 4)
PREDICT_FROM = date(2024, 2, 26)


def forecast_hourly_positions(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual position counts for each area and hour of one week."""
    return forecast.forecast_hourly_positions(
        DataFolder(spark, data_dir).positions(), first_day
    )


def predict_pick_list_minutes(
    spark: SparkSession, data_dir: str, first_day: date = PREDICT_FROM
) -> DataFrame:
    """Return predicted and actual pick list durations in minutes from ``first_day`` on."""
    workload_df = pick_list_workload(DataFolder(spark, data_dir).detail())
    return durations.predict_pick_list_minutes(workload_df, first_day)


def classify_tour_category(
    spark: SparkSession, data_dir: str, first_day: date = PREDICT_FROM
) -> DataFrame:
    """Return predicted and known trip categories from ``first_day`` on."""
    detail_df = DataFolder(spark, data_dir).detail(with_tours=True)
    return tours.classify_tour_category(detail_df, first_day)


def estimate_pack_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pack volume of every article with a piece volume and a pack size."""
    return pack_volumes.estimate_pack_volumes(DataFolder(spark, data_dir).articles)


def cluster_stop_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stops into four clusters."""
    return stops.cluster_stop_profiles(DataFolder(spark, data_dir).detail())


def detect_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every stored day against its segment's baseline."""
    return unusual_days.detect_unusual_days(DataFolder(spark, data_dir).history())
