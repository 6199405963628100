"""Input and output table schemas, and the KPIs shown in each report."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pickmetrics.errors import MissingColumnsError
from pickmetrics.functions.parsing import to_stored_double

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def to_nullable_schema(schema: StructType) -> StructType:
    """Copy a schema's column names and types, making every column nullable."""
    return build_schema(**{field.name: field.dataType for field in schema})


# KPIs for each report table, in display order.
SUMMARY_KPIS = (
    "positions",
    "volume_per_position",
    "picks_per_position",
    "positions_per_container",
    "positions_per_stop",
    "volume_per_container",
    "utilization",
    "unpacked_share",
)
COMPARED_KPIS = (
    "volume_per_position",
    "picks_per_position",
    "positions_per_container",
    "positions_per_stop",
    "utilization",
    "unpacked_share",
)
# Decimal places to which each hourly KPI is rounded and stored.
HOURLY_KPI_PLACES = {
    "volume_per_position": 2,
    "picks_per_position": 2,
    "positions_per_list": 2,
    "positions_per_stop": 2,
    "utilization": 4,
    "unpacked_share": 4,
    "key_account_share": 4,
    "shuttle_share": 4,
    "late_share": 4,
}
HOURLY_KPIS = tuple(HOURLY_KPI_PLACES)
BASELINE_KPIS = tuple(name for name in COMPARED_KPIS if name in HOURLY_KPIS)
BASELINES = ("prior_day", "month_to_date", "year_to_date", "prior_year_to_date")

DAY_KEYS = ("pick_date", "segment")

PICKS = build_schema(
    company=TEXT,
    group_code=TEXT,
    status=TEXT,
    date_packed=INT,
    time_packed=INT,
    site=TEXT,
    area=TEXT,
    rack=TEXT,
    bin=TEXT,
    level_code=TEXT,
    article_id=TEXT,
    quantity=DOUBLE,
    container_id=TEXT,
    pick_list_id=TEXT,
    package_id=TEXT,
    stop_id=TEXT,
    order_id=TEXT,
    tour=TEXT,
)
BOOKED_PICKS = build_schema(PICKS, booked_at=TIMESTAMP_NTZ)
ARTICLES = build_schema(
    article_id=TEXT,
    company=TEXT,
    group_code=TEXT,
    article_name=TEXT,
    unit_label=TEXT,
    piece_volume=DOUBLE,
    pack_volume=DOUBLE,
    pack_size=DOUBLE,
)
TOUR_LOOKUP = build_schema(tour_key=TEXT, shelf_meters=DOUBLE, tour_category=TEXT)
STORAGE_BINS = build_schema(area=TEXT, rack=TEXT, bin=TEXT, capacity=DOUBLE)
RACK_DISTANCES = build_schema(area=TEXT, from_rack=TEXT, to_rack=TEXT, meters=DOUBLE)
REPORT_RUNS = build_schema(
    run_id=LONG, segment=TEXT, started_at=TIMESTAMP_NTZ, requested_date=DATE
)

POSITIONS = build_schema(
    pick_date=DATE,
    pick_hour=INT,
    pick_minute=TEXT,
    site=TEXT,
    area=TEXT,
    rack=TEXT,
    bin=TEXT,
    level_code=TEXT,
    article_id=TEXT,
    article_name=TEXT,
    quantity=DOUBLE,
    piece_volume=DOUBLE,
    pack_volume=DOUBLE,
    container_id=TEXT,
    pick_list_id=TEXT,
    package_id=TEXT,
    stop_id=TEXT,
    order_id=TEXT,
    pack_size=DOUBLE,
    tour=TEXT,
    unit_label=TEXT,
)
MASTER_COLUMNS = (
    "article_name",
    "piece_volume",
    "pack_volume",
    "pack_size",
    "unit_label",
)
PICK_LINES = StructType(
    [field for field in POSITIONS if field.name not in MASTER_COLUMNS]
)
DETAIL = build_schema(
    POSITIONS,
    segment=TEXT,
    segment_no=INT,
    container_order_key=TEXT,
    stop_list_key=TEXT,
    line_volume=DOUBLE,
    level_value=DOUBLE,
    picks=DOUBLE,
    unpacked=BOOLEAN,
    shelf_meters=DOUBLE,
    tour_category=TEXT,
)

SUMMARY = build_schema(pick_date=DATE, segment=TEXT, metric=TEXT, value=DOUBLE)
COMPARISON = build_schema(
    pick_date=DATE,
    segment=TEXT,
    metric=TEXT,
    **{name + suffix: DOUBLE for name in BASELINES for suffix in ("", "_change")},
)

HISTORY = build_schema(
    history_id=TEXT,
    pick_date=DATE,
    segment=TEXT,
    hour_from=INT,
    hour_to=INT,
    **dict.fromkeys(HOURLY_KPIS, DOUBLE),
)
HISTORY_LOG = build_schema(HISTORY, row_no=LONG)
HISTORY_UPDATES = build_schema(HISTORY, batch_seq=LONG, row_no=LONG)
HISTORY_LINES = build_schema(line_no=LONG, line_text=TEXT)


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Raise ``MissingColumnsError`` if any of ``names`` are missing, listing them with ``label``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{label} lacks required columns: {', '.join(missing)}"
        )


def conform(
    df: DataFrame, schema: StructType, label: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast a DataFrame's columns to match ``schema``.

    Column names are matched case-insensitively. Missing ``optional`` columns and values that cannot
    be cast become null. Columns that already have the target type are not cast, which preserves
    predicate pushdown.
    """
    require_columns(df, [name for name in schema.names if name not in optional], label)
    actual_fields = {field.name.lower(): field for field in df.schema}
    return df.select(
        *(
            _cast_to_declared_type(field, actual_fields.get(field.name))
            for field in schema
        )
    )


def conform_picks(df: DataFrame, label: str) -> DataFrame:
    """Apply :func:`conform` to raw picks, treating ``booked_at`` as optional.

    ``date_packed`` keeps its source type, even a wider numeric type or a string, because a cast
    would prevent pushdown of the report date filter. An existing ``pick_date`` column is also kept
    to allow pushdown.
    """
    require_columns(df, PICKS.names, label)
    types = {field.name: field.dataType for field in BOOKED_PICKS}
    types["date_packed"] = get_column_type(df, "date_packed")
    if ("pick_date", "date") in df.dtypes:
        types["pick_date"] = DATE
    return conform(df, build_schema(**types), label, optional=["booked_at"])


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of the column whose lowercased name is ``name``."""
    return next(field.dataType for field in df.schema if field.name.lower() == name)


def _cast_to_declared_type(
    declared: StructField, actual: StructField | None
) -> Column | str:
    if actual is None:
        return lit(None).cast(declared.dataType).alias(declared.name)
    if (actual.name, actual.dataType) == (declared.name, declared.dataType):
        return declared.name
    if (actual.dataType, declared.dataType) == (TEXT, DOUBLE):
        return to_stored_double(col(actual.name)).alias(declared.name)
    return col(actual.name).try_cast(declared.dataType).alias(declared.name)
