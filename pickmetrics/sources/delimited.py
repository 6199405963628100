"""Readers and writers for a shared CSV dialect that round-trips arbitrary values.

Files have a header, embedded quotes are escaped by doubling, and whitespace is preserved. Both null
and '' are written as an empty field, which reads back as null.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_DIALECT = {
    "header": True,
    "escape": '"',
    # The default is NUL, which makes the reader drop NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable column pruning: Spark only validates a row's field count when it parses every field.
_STRICT_OPTIONS = {"mode": "FAILFAST", "columnPruning": False}


def csv_writer(df: DataFrame, separator: str = ",") -> DataFrameWriter:
    """Return a CSV writer configured for the shared dialect."""
    return df.write.format("csv").options(
        sep=separator, lineSep="\n", emptyValue="", **_DIALECT
    )


def csv_reader(
    spark: SparkSession, separator: str = ",", one_row_per_line: bool = False
) -> DataFrameReader:
    """Return a CSV reader for files from any source, with line endings detected automatically.

    Files that may contain multiline fields are not splittable. Set ``one_row_per_line`` if there
    are no such fields: files are then read in splits, and a malformed row fails the job.
    """
    reader = spark.read.format("csv").options(sep=separator, **_DIALECT)
    return (
        reader.options(**_STRICT_OPTIONS)
        if one_row_per_line
        else reader.options(multiLine=True)
    )


def lossless_csv_reader(spark: SparkSession, separator: str = ",") -> DataFrameReader:
    """A reader for what :func:`text_writer` wrote, which keeps carriage returns inside fields."""
    return csv_reader(spark, separator).options(lineSep="\n", mode="FAILFAST")


def read_cells(
    spark: SparkSession, path: str, separator: str = ",", one_row_per_line: bool = False
) -> DataFrame:
    """Read CSV files with identical headers as raw string columns.

    Empty fields become null and quoted empty fields become ''. The line separator is inferred from
    the first header. A row with too few or too many fields fails the job.
    """
    # Use a unique sentinel for nullValue; otherwise Spark also reads a quoted '' as null.
    options = {"nullValue": uuid.uuid4().hex, "enforceSchema": False, **_STRICT_OPTIONS}
    if not one_row_per_line:
        options["lineSep"] = (
            "\r\n" if read_first_line(spark, path).endswith("\r") else "\n"
        )
    return csv_reader(spark, separator, one_row_per_line).load(path, **options)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the text before the first line feed of a file, or of one file in a directory."""
    lines = (
        spark.read.text(path, lineSep="\n")
        .filter("_metadata.file_block_start = 0")
        .take(1)
    )
    return lines[0].value if lines else ""
