"""Ingest CSV deliveries of raw picks into one typed table, partitioned by pick date."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StructField

from pickmetrics import schemas
from pickmetrics.errors import UnreadableDeliveryError
from pickmetrics.functions.parsing import to_stored_double
from pickmetrics.functions.stamps import packed_date
from pickmetrics.sources.appended import AppendOnlyTable
from pickmetrics.sources.delimited import read_cells

log = logging.getLogger(__name__)

_STORED_PICKS_SCHEMA = schemas.build_schema(
    schemas.BOOKED_PICKS, pick_date=schemas.DATE
)


def ingest_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, str],
    table_path: str,
    one_row_per_line: bool = False,
) -> DataFrame:
    """Append deliveries to the table, skipping any whose name has already been ingested.

    A delivery is a CSV file with a header, or a directory of such files. Empty fields are read as
    null and quoted empty fields as ''. Rows are not deduplicated. A delivery with a missing column
    or a malformed row fails the job, and none of its rows are appended.

    Args:
        deliveries: Mapping of delivery name to path.
        one_row_per_line: Set if no field contains a line break, which makes the files splittable.

    Returns:
        The full table, including the ``pick_date`` and ``delivery`` columns. Jobs can use
        ``table_path`` as their picks input if it ends in ``.parquet``.
    """
    table = AppendOnlyTable(spark, table_path, _STORED_PICKS_SCHEMA)
    for name, path in sorted(deliveries.items()):
        if table.has(name):
            log.info("Delivery %s is already loaded", name)
            continue
        try:
            raw_df = read_cells(spark, path, one_row_per_line=one_row_per_line)
            schemas.require_columns(
                raw_df, schemas.BOOKED_PICKS.names, f"delivery {name}"
            )
            picks = raw_df.select(*map(_strict_cast, schemas.BOOKED_PICKS))
            table.add(
                name, picks.withColumn("pick_date", packed_date(col("date_packed")))
            )
        except (PySparkException, Py4JJavaError) as error:
            raise UnreadableDeliveryError(
                f"delivery {name} was not loaded: {error}"
            ) from error
    return table.read().withColumnRenamed("portion", "delivery")


def _strict_cast(field: StructField) -> Column:
    raw_col = col(field.name)
    if field.dataType == schemas.TEXT:
        return raw_col.alias(field.name)
    is_double = field.dataType == schemas.DOUBLE
    typed_col = (
        to_stored_double(raw_col) if is_double else raw_col.try_cast(field.dataType)
    )
    cast_error = raise_error(concat(lit(f"unreadable {field.name}: "), raw_col))
    return when(raw_col != "", coalesce(typed_col, cast_error)).alias(field.name)
