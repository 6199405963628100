"""Small test corpora. All texts are synthetic, and some are deliberately low quality."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " two\twords ",
    "no\u00a0break\u2003wide\x1cspace \x00 nul",
    "Ünï çödé 漢字 😀 İ ß",
    "x" * 300_000,
    "again " * 3_000,
)
# Column names that the operators use internally, plus one that needs escaping.
COLLIDING_COLUMNS = (
    *"row record cell place before count order_0 number copy cut all_ids values limits".split(),
    *"document key part lot first leader quality bins words x".split(),
    "dotted.`name`",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, count: int, vocabulary: int = 5_000) -> str:
    """Generate sentences of synthetic words with skewed frequencies and occasional line breaks."""
    rng, parts = random.Random(seed), []
    for i in range(count):
        word_id = int(vocabulary ** rng.random())
        word = "".join(
            ("ba", "ne", "ri", "so", "tu", "k", "al", "em", "o", "din")[int(d)]
            for d in str(word_id)
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        suffix = "." if i == count - 1 else separator
        parts.append((word.title() if not parts or "." in parts[-1] else word) + suffix)
    return "".join(parts)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs default to a sequence from 0."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else list(ids), pa.int64())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return df.repartition(3)


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal and output columns."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)),
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}
    assert len(set(rows[0].__fields__)) == len(rows[0])


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
