"""Pick list duration prediction."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log

from pickmetrics.functions.arithmetic import clamp
from pickmetrics.models.features import log_scale, with_features
from pickmetrics.workspace import materialize

_MINUTES_PER_DAY = 1440.0


def predict_pick_list_minutes(workload_df: DataFrame, first_day: date) -> DataFrame:
    """Train on timed pick lists before ``first_day`` and predict durations from that day on.

    The model is a log-log linear regression, so it estimates the typical duration and is not
    inflated by the few lists left idle for hours. Without training data, it falls back to one
    minute per position.
    """
    pick_lists_df = materialize(workload_df.dropna(subset="minutes"), "lists")
    features = {
        "positions": log("positions"),
        **{
            name: log_scale(col(name))
            for name in ("picks", "volume", "containers", "racks")
        },
    }
    in_training_period = col("pick_date") < first_day
    features_df = with_features(pick_lists_df, features).withColumn(
        "label", log("minutes")
    )

    train_df = features_df.filter(in_training_period)
    if train_df.isEmpty():
        scored_df = features_df.withColumn("prediction", features["positions"])
    else:
        scored_df = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(features_df)
        )

    minutes = clamp(exp("prediction"), 1.0, _MINUTES_PER_DAY)
    return scored_df.filter(~in_training_period).select(
        "pick_date",
        "pick_list_id",
        "minutes",
        F.round(minutes, 2).alias("predicted_minutes"),
    )
