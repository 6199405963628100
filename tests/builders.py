"""Test data builders with default rows, so each test overrides only the relevant fields."""

from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pickmetrics import Sources, schemas

DAY = date(2024, 3, 5)


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several as tuples, sorted with nulls last."""
    rows = sorted(
        df.select(*columns).collect(), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def pick(**changes: object) -> dict:
    return {
        "company": "002",
        "group_code": "999",
        "status": "OK",
        "date_packed": 20240305,
        "time_packed": 81500,
        "site": "GSL",
        "area": "A1",
        "rack": "001",
        "bin": "01",
        "level_code": "L10000001",
        "article_id": "1",
        "quantity": 2.0,
        "container_id": "B1",
        "pick_list_id": "K1",
        "package_id": "P1",
        "stop_id": "S1",
        "order_id": "O1",
        "tour": "0107",
    } | changes


def article(**changes: object) -> dict:
    return {
        "article_id": "1",
        "company": "002",
        "group_code": "999",
        "article_name": "Tea",
        "unit_label": "carton",
        "piece_volume": 500.0,
        "pack_volume": 6000.0,
        "pack_size": 10.0,
    } | changes


def position(**changes: object) -> dict:
    return (
        pick()
        | article()
        | {"pick_date": DAY, "pick_hour": 8, "pick_minute": "15"}
        | changes
    )


def history_row(
    day: date = DAY, hour: int = 8, value: float | None = 1.0, **changes: object
) -> dict:
    """Build a history row with every KPI set to ``value``."""
    segment = changes.get("segment") or "MOK"
    return {
        "history_id": f"{day}_{segment}_{hour}_{hour + 1}",
        "pick_date": day,
        "segment": segment,
        "hour_from": hour,
        "hour_to": hour + 1,
        **dict.fromkeys(schemas.HOURLY_KPIS, value),
    } | changes


def lookup(spark: SparkSession, *rows: tuple) -> DataFrame:
    rows = rows or (("01", 10.0, "GK"), ("02", 20.0, "P"), ("03", 30.0, "N"))
    columns = schemas.TOUR_LOOKUP.names
    return table(spark, schemas.TOUR_LOOKUP, (dict(zip(columns, row)) for row in rows))


def sources(
    spark: SparkSession, picks: Iterable[dict], articles: Iterable[dict] = ()
) -> Sources:
    return Sources(
        table(spark, schemas.BOOKED_PICKS, picks),
        table(spark, schemas.ARTICLES, articles or [article()]),
        lookup(spark),
    )
