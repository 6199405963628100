"""Tour category classification based on pick times and workload."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    log,
    stddev_pop,
    struct,
)

from pickmetrics.functions.stamps import minute_of_day
from pickmetrics.models.features import FEATURES_COLUMN, log_scale, with_features
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.workspace import materialize

OTHER_CATEGORY = "other"
_TRIP_KEYS = ("pick_date", "tour")


def classify_tour_category(
    detail_df: DataFrame, first_day: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on trips before ``first_day`` and predict a category for each trip from that day on.

    A trip is one tour on one day. The model, a multinomial logistic regression, uses neither IDs
    nor lookup columns as features, so it also works for tours missing from the lookup.
    """
    category_codes = [
        settings.key_account_category,
        settings.shuttle_category,
        settings.late_category,
    ]
    classes = lit([OTHER_CATEGORY, *category_codes])
    trips_df = materialize(_build_trip_features(detail_df, category_codes), "trips")
    hour = col("hours_after_noon")
    features = {
        "positions": log("positions"),
        "hour": hour,
        "hour_squared": hour * hour,
        "spread": log_scale(col("spread_in_hours")),
        **{name: col(name) for name in ("quantity", "volume", "unpacked_share")},
    }
    in_training_period = col("pick_date") < first_day
    features_df = with_features(trips_df, features)

    train_df = features_df.filter(in_training_period).dropna(subset="label")
    if train_df.isEmpty():
        predicted_label = lit(0)
    else:
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=30, tol=1e-4
        )
        predicted_label = _predict_class(estimator.fit(train_df))

    return features_df.filter(~in_training_period).select(
        *_TRIP_KEYS,
        "positions",
        get(classes, "label").alias("known_category"),
        get(classes, predicted_label).alias("predicted_category"),
    )


def _predict_class(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted class as a column expression.

    ``transform`` would serialize the model's training summary for the executors, which can fail.
    """
    features = vector_to_array(col(FEATURES_COLUMN))
    margins = [
        sum((features[i] * weight for i, weight in enumerate(weights)), lit(intercept))
        for weights, intercept in zip(
            model.coefficientMatrix.toArray().tolist(),
            model.interceptVector.toArray().tolist(),
        )
    ]
    class_scores = (
        struct(margin, lit(i).alias("label")) for i, margin in enumerate(margins)
    )
    return array_max(array(*class_scores))["label"]


def _build_trip_features(detail_df: DataFrame, category_codes: list[str]) -> DataFrame:
    """Aggregate features per trip; ``label`` is the category's 1-based index, or 0 if unlisted."""
    hours = minute_of_day(col("pick_hour"), col("pick_minute")) / 60 - 12
    label = array_position(lit(category_codes), col("tour_category")).cast("int")
    features = {
        "hours_after_noon": avg("hours"),
        "spread_in_hours": stddev_pop("hours"),
        "quantity": avg(log_scale(col("quantity"))),
        "volume": avg(log_scale(col("line_volume"))),
        "unpacked_share": avg(col("unpacked").cast("int")),
    }
    return (
        detail_df.filter(col("tour") != "")
        .withColumn("hours", hours)
        .groupBy(*_TRIP_KEYS)
        .agg(
            count("*").alias("positions"),
            F.max(label).alias("label"),
            *(
                coalesce(feature, lit(0.0)).alias(name)
                for name, feature in features.items()
            ),
        )
    )
