"""Run each corpus operator on a full table from a data directory, using production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from pickmetrics.llm.crf import LineCRF
from pickmetrics.llm.decontamination import find_leaks, split_items
from pickmetrics.llm.language_model import score_fluency, train_model
from pickmetrics.llm.packing import pack_pieces
from pickmetrics.llm.quality_classifier import score_quality, train_classifier
from pickmetrics.llm.quality_rules import COUNT_COLUMNS, evaluate_rules, add_text_counts
from pickmetrics.llm.sharding import assign_shards, shard_for_key
from pickmetrics.llm.simhash import near_duplicate_groups
from pickmetrics.llm.substrings import remove_repeats
from pickmetrics.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from pickmetrics.llm.urls import ALLOW, BLOCK, apply_url_rules

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"
# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> LineCRF:
    """Train the line classifier on the labels outside the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_classifier(read_table(spark, data_dir, "documents"), labels)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict."""
    rule_rows = inline(array(*(struct(*map(lit, rule)) for rule in rules)))
    rules_df = spark.range(0, 1, 1, 1).select(rule_rows).toDF("host", "path", "verdict")
    evaluated = apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a hash of each remaining text."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = regexp_replace(
        coalesce("kept_text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def shard_assignments(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's size, shard and slot, plus its shard if one more shard were added."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(col("doc_id"), [1] * (num_shards + 1))
    return assign_shards(records, [1] * num_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    flagged = find_leaks(read_table(spark, data_dir, "documents"), items)
    return flagged.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the line classifier and flag those in the holdout split."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and its results for the base rules and adaptive limits."""
    doc_stats = add_text_counts(read_table(spark, data_dir, "documents"))
    evaluated = evaluate_rules(
        doc_stats.select("doc_id", "lang", "source", *COUNT_COLUMNS)
    )
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token checksum, sequence and offset."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and return each one's pseudo-likelihood."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_fluency(docs, train_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
