"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the documents output by the previous stage, and the data
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the
last preserve their input columns. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from pickmetrics import build_session
from pickmetrics.llm.decontamination import find_leaks, split_items
from pickmetrics.llm.frames import shuffles_released
from pickmetrics.llm.packing import assemble_sequences, pack_pieces
from pickmetrics.llm.quality_classifier import score_quality
from pickmetrics.llm.queries import TOKENIZER, quality_model, read_table
from pickmetrics.llm.simhash import drop_near_duplicates
from pickmetrics.llm.substrings import remove_repeats
from pickmetrics.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from pickmetrics.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including null and blank ones."""
    scored = score_quality(_wrap_rows(docs), quality_model(spark, sf_dir))
    return scored.filter("predicted = 1").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings and drop documents that consist entirely of them.

    Recomputes ``n_chars``, if present, for modified documents. Other documents are unchanged.
    """
    cleaned = remove_repeats(_wrap_rows(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated = updated.withField("n_chars", length("kept_text").cast("long"))
    document = when(col("n_removed") > 0, updated).otherwise(col("document"))
    return cleaned.select(document.alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and blank documents are kept."""
    flagged = find_leaks(
        _wrap_rows(docs), split_items(read_table(spark, sf_dir, "benchmark"))
    )
    return flagged.filter("NOT contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a training sequence."""
    pieces = tokenize_into_pieces(
        docs.select("doc_id", "text"), resolve_tokenizer_path(TOKENIZER)
    )
    return pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with shuffles_released(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and save the assembled sequences."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the tables as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
