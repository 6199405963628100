"""Read and write the KPI history as semicolon-separated text.

Files written by this package are quoted and round-trip exactly. Legacy history files are unquoted
and contain malformed rows, so they are read and validated line by line.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from pickmetrics import schemas
from pickmetrics.files import detect_format, path_exists
from pickmetrics.functions.parsing import (
    blank_if_null,
    null_if_blank,
    to_iso_date,
    to_number,
    to_whole_number,
)
from pickmetrics.operators.skew import add_running_sums
from pickmetrics.sources.delimited import read_first_line, read_cells, csv_writer
from pickmetrics.sources.tables import (
    TABLE_FORMATS,
    empty_table,
    read_table,
    save_in_place,
)
from pickmetrics.workspace import temporary_table

SEPARATOR = ";"
# The fields of a history line, in file order.
LINE_FIELDS = (
    "hour_from",
    "hour_to",
    *schemas.HOURLY_KPIS,
    "pick_date",
    "segment",
    "history_id",
)
# The corresponding column names in history files with German headers.
GERMAN_FIELDS = (
    "von",
    "bis",
    "Vol/POS",
    "Picks/POS",
    "POS pro Komm.liste",
    "POS/Haltepunkt",
    "Volumenauslastung",
    "Anteil BE ungleich OVE",
    "Großkunden",
    "Pendel",
    "Nachzügler",
    "KOMMDATUM",
    "Bereich",
    "HIST_ID",
)

_PARSERS = {
    schemas.TEXT: null_if_blank,
    schemas.INT: to_whole_number,
    schemas.DOUBLE: to_number,
    schemas.DATE: to_iso_date,
}


def save_history(history: DataFrame, path: str) -> None:
    """Write the history to a ``.csv`` or ``.parquet`` directory, overwriting any previous output."""
    is_csv = detect_format(path, TABLE_FORMATS) == "csv"
    df = history.select(*LINE_FIELDS)
    # Stage the data before overwriting, since it may be read from the files being replaced.
    is_overwrite = path_exists(history.sparkSession, path)
    with (
        temporary_table(df, "history") if is_overwrite else nullcontext(df)
    ) as output_df:
        writer = (
            csv_writer(output_df, SEPARATOR)
            if is_csv
            else output_df.write.format("parquet")
        )
        save_in_place(history.sparkSession, writer, path)


def load_history(spark: SparkSession, path: str | None) -> DataFrame:
    """Load :func:`save_history` output, or return an empty DataFrame if the path is missing."""
    return load_history_log(spark, path).drop("row_no")


def load_history_log(spark: SparkSession, path: str | None) -> DataFrame:
    """Load a saved history or history log with the log schema. A missing path yields no rows.

    Columns are matched by their English or German names. The CSV delimiter is a semicolon if the
    header contains one, otherwise a comma. Rows without a ``row_no`` are numbered in file order.
    """
    if not path_exists(spark, path):
        return empty_table(spark, schemas.HISTORY_LOG)
    if detect_format(path, TABLE_FORMATS) == "parquet":
        raw_df = spark.read.parquet(path)
    else:
        raw_df = read_cells(
            spark, path, SEPARATOR if SEPARATOR in read_first_line(spark, path) else ","
        )
    german_to_english = dict(zip(GERMAN_FIELDS, LINE_FIELDS))
    raw_df = raw_df.toDF(
        *(german_to_english.get(name, name) for name in raw_df.columns)
    )
    history_log = schemas.conform(
        raw_df, schemas.HISTORY_LOG, path, optional=["row_no"]
    )
    return history_log.withColumn(
        "row_no", coalesce("row_no", monotonically_increasing_id())
    )


def read_history_lines(spark: SparkSession, path: str | None) -> DataFrame:
    """Read legacy history files as ``line_no`` and ``line_text``. A missing path yields no rows.

    A ``.csv`` path is a file or a directory of files, whose lines are numbered in file name order.
    A ``.parquet`` path contains lines that are already numbered.
    """
    if not path_exists(spark, path):
        return empty_table(spark, schemas.HISTORY_LINES)
    if detect_format(path, TABLE_FORMATS) == "parquet":
        return read_table(spark, path, schemas.HISTORY_LINES)
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    sort_keys = ["file_path", "file_block_start", "place"]
    return add_running_sums(lines, [], sort_keys, {"line_no": lit(1)}).select(
        "line_no", "line_text"
    )


def parse_history_lines(
    lines: DataFrame, header_prefix: str | None = None
) -> DataFrame:
    """Parse lines into typed history columns and a ``verdict``, skipping headers and empty lines.

    The verdict is 'bad_field_count', 'no_id' or 'ok'. Unparseable values become null without
    invalidating the line. ``header_prefix`` identifies header lines in earlier legacy formats.
    """
    text, fields = col("line_text"), col("fields")
    data_lines = lines.filter(
        (text != "") & ~text.startswith(LINE_FIELDS[0] + SEPARATOR)
    )
    if header_prefix:
        data_lines = data_lines.filter(~text.startswith(header_prefix))
    split_df = data_lines.withColumn("fields", split(text, SEPARATOR)).withColumn(
        "fields", when(size(fields) == len(LINE_FIELDS), fields)
    )
    verdict = (
        when(fields.isNull(), "bad_field_count")
        .when(fields[LINE_FIELDS.index("history_id")] == "", "no_id")
        .otherwise("ok")
    )
    typed_columns = [
        _PARSERS[field.dataType](fields[LINE_FIELDS.index(field.name)]).alias(
            field.name
        )
        for field in schemas.HISTORY
    ]
    return split_df.select(
        "line_no", "line_text", verdict.alias("verdict"), *typed_columns
    )


def import_history_lines(
    spark: SparkSession,
    path: str | None,
    rejects_path: str,
    header_prefix: str | None = None,
) -> DataFrame:
    """Parse legacy history files and record invalid lines with their raw text and verdict.

    Invalid lines are appended to ``rejects_path``, unless an earlier import already recorded them.
    """
    parsed_df = parse_history_lines(read_history_lines(spark, path), header_prefix)
    _append_rejects(parsed_df.filter(col("verdict") != "ok"), rejects_path)
    return parsed_df.drop("line_text")


def import_saved_history(
    spark: SparkSession, path: str | None, rejects_path: str
) -> DataFrame:
    """Return :func:`load_history_log` rows that have an ID and quarantine the rest as text lines."""
    history_log = load_history_log(spark, path)
    line_text = concat_ws(
        SEPARATOR, *(blank_if_null(col(name)) for name in LINE_FIELDS)
    )
    reject_columns = {
        "line_no": col("row_no"),
        "line_text": line_text,
        "verdict": lit("no_id"),
    }
    _append_rejects(
        history_log.filter(isnull("history_id")).withColumns(reject_columns),
        rejects_path,
    )
    return history_log.dropna(subset="history_id")


def _append_rejects(lines: DataFrame, path: str) -> None:
    rejects = lines.select("line_no", "line_text", "verdict")
    if path_exists(lines.sparkSession, path):
        rejects = rejects.subtract(
            lines.sparkSession.read.schema(rejects.schema).parquet(path)
        )
    rejects.write.parquet(path, mode="append")
