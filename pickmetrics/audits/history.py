"""Audits of the stored history: completeness, reconciliation with the picks and baseline bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
)

from pickmetrics.functions.arithmetic import guarded_ratio, total
from pickmetrics.functions.parsing import finite
from pickmetrics.functions.periods import month_start, working_day_index
from pickmetrics.operators.history import VERSION_ORDER, is_idle
from pickmetrics.schemas import BASELINE_KPIS, DAY_KEYS, HOURLY_KPI_PLACES, HOURLY_KPIS
from pickmetrics.settings import DEFAULTS, Settings

UPSERT_OUTCOMES = ("inserted", "unchanged", "blanked", "changed")
# Two computations may round a tie differently, so allow a difference of one in the last digit.
_TOLERANCE_IN_LAST_DIGITS = 1.5


def history_reconciliation(hourly: DataFrame, history: DataFrame) -> DataFrame:
    """Return recomputed hourly values that are missing from or differ from the stored history."""
    stored_kpis = struct(*(finite(col(name)).alias(name) for name in HOURLY_KPIS))
    stored = history.select("history_id", stored_kpis.alias("stored"))
    comparisons = [
        struct(
            lit(name).alias("metric"),
            col("stored")[name].alias("stored_value"),
            col(name).alias("recomputed_value"),
            lit(_TOLERANCE_IN_LAST_DIGITS / 10**decimal_places).alias("tolerance"),
        )
        for name, decimal_places in HOURLY_KPI_PLACES.items()
    ]
    stored_value = col("stored_value")
    recomputed_value = col("recomputed_value")
    state = (
        when(col("is_absent") & recomputed_value.isNotNull(), "not_stored")
        .when(stored_value.isNull() != recomputed_value.isNull(), "null_mismatch")
        .when(F.abs(stored_value - recomputed_value) > col("tolerance"), "differs")
    )
    return (
        hourly.join(stored, "history_id", "left")
        .select(
            "history_id",
            isnull("stored").alias("is_absent"),
            inline(array(*comparisons)),
        )
        .select(
            "history_id", "metric", state.alias("state"), stored_value, recomputed_value
        )
        .dropna(subset="state")
    )


def history_gaps(history: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find each segment's ranges of consecutive working days (Mon-Fri) with missing hourly rows."""
    expected_hours = settings.last_hour + 1
    day = col("day")
    hour_bit = when(
        col("hour_from").between(0, expected_hours - 1), expr("shiftleft(1, hour_from)")
    )
    stored = (
        history.dropna(subset=DAY_KEYS)
        .groupBy(*DAY_KEYS)
        .agg(bit_count(bit_or(hour_bit.otherwise(0))).alias("hours_present"))
    )

    # Explode each stored date to fill in the missing dates up to the next stored one.
    next_date = lead("pick_date").over(
        Window.partitionBy("segment").orderBy("pick_date")
    )
    hours_present = when(day == col("pick_date"), col("hours_present")).otherwise(0)
    incomplete_days = (
        stored.withColumn("until", coalesce(date_sub(next_date, 1), "pick_date"))
        .withColumn(
            "day", explode(sequence(unix_date("pick_date"), unix_date("until")))
        )
        .withColumn("day", date_from_unix_date(day))
        .withColumn("missing", expected_hours - hours_present)
        .filter((weekday(day) < 5) & (col("missing") > 0))
    )

    gap_id = working_day_index(day) - row_number().over(
        Window.partitionBy("segment").orderBy(day)
    )
    return (
        incomplete_days.withColumn("run", gap_id)
        .groupBy("segment", "run")
        .agg(
            F.min(day).alias("gap_start"),
            F.max(day).alias("gap_end"),
            count("*").alias("days"),
            F.sum("missing").alias("missing_hours"),
        )
        .drop("run")
    )


def preview_history_upsert(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Dry-run an upsert into the current history and count its outcomes per day and segment."""
    latest_version = max_by(struct(*DAY_KEYS, *HOURLY_KPIS), struct(*VERSION_ORDER))
    latest_updates = (
        updates.groupBy("history_id")
        .agg(latest_version.alias("winner"), (count("*") - 1).alias("superseded"))
        .select("history_id", "superseded", "winner.*")
    )
    existing = history.select("history_id", struct(*HOURLY_KPIS).alias("old"))
    outcome = (
        when(isnull("old"), "inserted")
        .when(col("old") == struct(*HOURLY_KPIS), "unchanged")
        .when(is_idle(), "blanked")
        .otherwise("changed")
    )
    counts = [count_if(col("outcome") == name).alias(name) for name in UPSERT_OUTCOMES]
    return (
        latest_updates.join(existing, "history_id", "left")
        .withColumn("outcome", outcome)
        .groupBy(*DAY_KEYS)
        .agg(*counts, F.sum("superseded").alias("superseded"))
    )


def baseline_bias(summary: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compare each daily KPI with the mean of its hourly values, which serves as its baseline.

    ``ratio`` minus 1 is the change a comparison would report if the next day were identical.
    """
    keys = [*DAY_KEYS, "metric"]
    hourly_means = (
        hourly.unpivot(DAY_KEYS, BASELINE_KPIS, "metric", "value")
        .groupBy(*keys)
        .agg(avg("value").alias("hourly_mean"), count("value").alias("hours"))
    )
    joined = summary.withColumnRenamed("value", "day_value").join(hourly_means, keys)
    return joined.withColumn(
        "ratio", guarded_ratio(col("day_value"), col("hourly_mean"))
    )


def store_inventory(history: DataFrame) -> DataFrame:
    """Compute control totals per month and segment from history rows with an ``origin`` column."""
    return history.groupBy(
        month_start(col("pick_date")).alias("pick_month"), "segment"
    ).agg(
        count("*").alias("history_rows"),
        count_if(col("origin") == "text").alias("from_text"),
        count_distinct("pick_date").alias("days"),
        count_if(is_idle()).alias("idle_rows"),
        total(finite(col("volume_per_position"))).alias("volume_total"),
    )
