"""Single-table views of a full report, used to validate it or compare it with another."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, isnull, length, lit

from pickmetrics import schemas
from pickmetrics.functions.arithmetic import total
from pickmetrics.functions.parsing import finite
from pickmetrics.operators.report import Report

# The column of each report table whose sum serves as its control total.
CONTROL_COLUMNS = {
    "detail": "line_volume",
    "summary": "value",
    "hourly": "volume_per_position",
    "comparison": "year_to_date",
    "hour_totals": "volume",
    "area_totals": "picks",
    "history": "volume_per_position",
    "history_overview": "volume_per_position",
}
_PARTITION_KEYS = ("report_stamp", "report_table")


def unpivot_report(report: Report) -> DataFrame:
    """Unpivot the summary, hourly and comparison tables to one row per value, including nulls."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        label = col("history_id" if "history_id" in table.columns else "metric")
        value_columns = [
            field.name for field in table.schema if field.dataType == schemas.DOUBLE
        ]
        id_columns = [lit(name).alias("report_table"), label.alias("row_label")]
        return table.unpivot(id_columns, value_columns, "column_label", "value")

    return _union(unpivot_table(name, table) for name, table in report.items())


def control_totals(report: Report) -> DataFrame:
    """Return the row count and control column sum of each table, including empty tables."""
    return _union(
        table.agg(
            lit(name).alias("report_table"),
            count("*").alias("row_count"),
            total(finite(col(CONTROL_COLUMNS[name]))).alias("control_total"),
        )
        for name, table in report.items()
    )


def export_inventory(tables: Iterable[DataFrame]) -> DataFrame:
    """Count rows, null cells and text characters per day for tables read from a report archive."""

    def compute_row_stats(table: DataFrame) -> DataFrame:
        fields = table.drop(*_PARTITION_KEYS).schema
        nulls = reduce(add, (isnull(field.name).cast("int") for field in fields))
        text = concat_ws(
            "", *(field.name for field in fields if field.dataType == schemas.TEXT)
        )
        return table.select(
            *_PARTITION_KEYS, nulls.alias("blanks"), length(text).alias("chars")
        )

    return (
        _union(map(compute_row_stats, tables))
        .groupBy(*_PARTITION_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.sum("blanks").alias("blank_cells"),
            F.sum("chars").alias("text_chars"),
        )
    )


def delivery_inventory(picks: DataFrame) -> DataFrame:
    """Compute control totals per ``delivery`` and ``pick_date`` to reconcile with the sender."""
    fields = schemas.BOOKED_PICKS.fields
    null_flags = [isnull(field.name).cast("int") for field in fields]
    lengths = [
        coalesce(length(f.name), lit(0)) for f in fields if f.dataType == schemas.TEXT
    ]
    return picks.groupBy("delivery", "pick_date").agg(
        count("*").alias("pick_rows"),
        F.sum(reduce(add, null_flags)).alias("null_cells"),
        F.sum(reduce(add, lengths)).alias("text_chars"),
        total(finite(col("quantity"))).alias("quantity_total"),
        F.max("booked_at").alias("last_booked_at"),
    )


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
