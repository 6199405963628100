"""Type coercion of untyped position rows, such as archived sheets, to the positions schema.

Invalid values never fail the job or drop a row. Columns missing from the input are skipped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from pickmetrics import schemas
from pickmetrics.functions.parsing import (
    blank_if_null,
    to_iso_date,
    to_number,
    to_whole_number,
)
from pickmetrics.functions.reuse import built_once


def normalize_positions(df: DataFrame) -> DataFrame:
    """Convert each input row to a typed position."""
    return fill_text(coerce_numbers(coerce_dates(df)))


def coerce_dates(df: DataFrame) -> DataFrame:
    """Parse ``pick_date`` as a date, dropping any time component. Invalid dates become null."""
    schemas.require_columns(df, ["pick_date"], "positions")
    return _coerce_columns(df, schemas.DATE, to_iso_date)


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Parse the hour as an int, and quantity, volumes and pack size as finite doubles.

    Invalid values become null.
    """
    return _coerce_columns(
        _coerce_columns(df, schemas.INT, to_whole_number), schemas.DOUBLE, to_number
    )


def fill_text(df: DataFrame) -> DataFrame:
    """Cast text columns to strings and replace nulls with ''. Whitespace is not trimmed."""
    return _coerce_columns(df, schemas.TEXT, blank_if_null)


def _coerce_columns(
    df: DataFrame, data_type: DataType, parse: Callable[[Column], Column]
) -> DataFrame:
    input_cols = {name.lower() for name in df.columns}
    target_cols = [
        field.name for field in schemas.POSITIONS if field.dataType == data_type
    ]
    return df.withColumns(
        {name: _parse_column(name, parse) for name in target_cols if name in input_cols}
    )


@built_once
def _parse_column(name: str, parse: Callable[[Column], Column]) -> Column:
    return parse(col(name).cast("string"))
