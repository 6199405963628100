"""Feature vectors for the models."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, log1p

from pickmetrics.functions.arithmetic import clamp, round_half_even

FEATURES_COLUMN = "features"

_DECIMAL_PLACES = 6
# Exceeds the logarithm of any finite double, so only sums that overflowed are clamped.
_MAX_FEATURE_VALUE = 1000.0


def log_scale(amount: Column) -> Column:
    """Return ``log(1 + amount)`` to compress large values, treating negatives and nulls as 0."""
    return log1p(greatest(amount, lit(0.0)))


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the feature vector, rounded so that it does not depend on upstream summation order."""
    input_columns = {
        f"{name}_input": round_half_even(
            clamp(value, -_MAX_FEATURE_VALUE, _MAX_FEATURE_VALUE), _DECIMAL_PLACES
        )
        for name, value in features.items()
    }
    assembler = VectorAssembler(
        inputCols=list(input_columns), outputCol=FEATURES_COLUMN
    )
    return assembler.transform(df.withColumns(input_columns)).drop(*input_columns)
