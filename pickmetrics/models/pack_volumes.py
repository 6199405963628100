"""Imputation of missing article pack volumes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, exp, lit, log, median

from pickmetrics.functions.arithmetic import clamp, round_half_even
from pickmetrics.functions.parsing import is_positive
from pickmetrics.operators.skew import skew_join
from pickmetrics.settings import DEFAULTS, Settings

_COLUMNS = (
    "article_id",
    "company",
    "group_code",
    "unit_label",
    "piece_volume",
    "pack_size",
    "pack_volume",
)
# At this article count, a pack type's median has the same weight as the global median.
_PRIOR_ARTICLE_COUNT = 2
# Exponents within this bound give finite, positive doubles.
_MAX_EXPONENT = 700.0


def estimate_pack_volumes(
    articles_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each pack's volume as the total volume of its pieces times a packaging factor.

    The factor is the median over the reported company's known packs with that ``unit_label``,
    shrunk towards the global median for rare labels. Rounding the factors first limits the memory
    used by the exact medians, which only keep a count per distinct value.
    """
    valid_df = (
        articles_df.filter(
            is_positive(col("piece_volume")) & is_positive(col("pack_size"))
        )
        .select(*_COLUMNS)
        .distinct()
        .withColumn("known", is_positive(col("pack_volume")))
    )
    log_content_volume = log("piece_volume") + log("pack_size")
    log_factor = round_half_even(log("pack_volume") - log_content_volume, 3)
    train_df = valid_df.filter(col("known") & (col("company") == settings.company))

    global_median = train_df.agg(median(log_factor)).first()[0] or 0.0
    label_weight = count("*") / (count("*") + _PRIOR_ARTICLE_COUNT)
    label_effects_df = train_df.groupBy("unit_label").agg(
        (label_weight * (median(log_factor) - global_median)).alias("label_effect")
    )

    exponent = log_content_volume + global_median + coalesce("label_effect", lit(0.0))
    clamped_exponent = clamp(exponent, -_MAX_EXPONENT, _MAX_EXPONENT)
    return skew_join(valid_df, label_effects_df, ["unit_label"], "left").select(
        *valid_df.columns, exp(clamped_exponent).alias("estimated_volume")
    )
