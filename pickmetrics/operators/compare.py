"""Comparison of daily KPIs with prior-day, month-to-date, year-to-date and prior-year baselines.

Baselines are means of daily means of rounded hourly values, whereas a day's own value is computed
over the whole day. Two identical days can therefore show a change.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, unix_date, when, year

from pickmetrics.functions.arithmetic import relative_change
from pickmetrics.functions.periods import anniversary, month_start
from pickmetrics.operators.history import compute_daily_values
from pickmetrics.schemas import BASELINE_KPIS, BASELINES, COMPARED_KPIS, DAY_KEYS


def kpi_comparison(
    summary: DataFrame, history: DataFrame, include_report_day: bool = False
) -> DataFrame:
    """Build the comparison table: four baselines and their relative changes for six daily KPIs."""
    return select_comparison_table(
        compare_with_history(summary, history, include_report_day)
    )


def select_comparison_table(comparison_df: DataFrame) -> DataFrame:
    """Select the rows and columns of :func:`compare_with_history` that appear in a report."""
    return comparison_df.filter(col("metric").isin(*COMPARED_KPIS)).drop("value")


def compare_with_history(
    summary: DataFrame, history: DataFrame, include_report_day: bool = False
) -> DataFrame:
    """Add baselines and relative changes to every summary row; null for KPIs that are not stored.

    By default a day's own history rows are excluded, which makes reruns idempotent.
    ``include_report_day`` includes them in the month-to-date and year-to-date baselines.
    """
    stored_df = compute_daily_values(history, BASELINE_KPIS).withColumnRenamed(
        "value", "stored"
    )
    timeline_df = summary.withColumn("is_reported", lit(True)).unionByName(
        stored_df, allowMissingColumns=True
    )
    columns = []
    for name in BASELINES:
        columns += [
            name,
            relative_change(col("value"), col(name)).alias(f"{name}_change"),
        ]
    return _add_baselines(timeline_df, include_report_day).select(
        *DAY_KEYS, "metric", "value", *columns
    )


def history_baselines(history: DataFrame) -> DataFrame:
    """Return every stored day's values with baselines that include the day itself."""
    timeline_df = compute_daily_values(history, BASELINE_KPIS).withColumns(
        {"is_reported": lit(True), "stored": col("value")}
    )
    baselines_df = _add_baselines(timeline_df, include_report_day=True)
    return baselines_df.select(*DAY_KEYS, "metric", "value", *BASELINES)


def _add_baselines(timeline_df: DataFrame, include_report_day: bool) -> DataFrame:
    """Return a timeline's reported rows with baselines computed from its ``stored`` values.

    Each stored value is duplicated and shifted forward one year, which makes the prior-year
    baseline another running mean. This needs a single shuffle and a few rows per calendar day in
    each window, whereas a range join would pair every report day with up to two years of history.
    """
    day, stored = col("pick_date"), col("stored")
    is_shifted = col("is_echo")
    shift_flags = when(stored.isNull(), lit([False])).otherwise(lit([False, True]))
    exploded_df = timeline_df.withColumn("is_echo", explode(shift_flags)).withColumns(
        {
            "pick_date": when(is_shifted, anniversary(day)).otherwise(day),
            "stored": when(~is_shifted, stored),
            "stored_last_year": when(is_shifted, stored),
        }
    )
    with_periods_df = exploded_df.withColumns(
        {"day_no": unix_date(day), "year": year(day), "month": month_start(day)}
    )

    series_window, year_window, month_window = (
        Window.partitionBy("segment", "metric", *period_keys).orderBy("day_no")
        for period_keys in ([], ["year"], ["month"])
    )
    to_date_frame = (Window.unboundedPreceding, 0 if include_report_day else -1)
    return (
        with_periods_df.withColumn(
            "prior_day", F.max(stored).over(series_window.rangeBetween(-1, -1))
        )
        .withColumns(
            {
                "month_to_date": avg(stored).over(
                    month_window.rangeBetween(*to_date_frame)
                ),
                "year_to_date": avg(stored).over(
                    year_window.rangeBetween(*to_date_frame)
                ),
                "prior_year_to_date": avg("stored_last_year").over(year_window),
            }
        )
        .filter(col("is_reported") & ~is_shifted)
    )
