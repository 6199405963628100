"""Co-occurrence analysis of articles on pick lists.

This is an exact overlap join. Generating all article pairs of every list would be quadratic in the
longest list, so candidates are pruned first, without affecting the result:

* An article on fewer than ``min_lists`` lists cannot be part of a qualifying pair.
* For each article, up to ``min_lists - 1`` long lists are deferred, longest first. A pair sharing
  ``min_lists`` lists still co-occurs on one that is deferred for neither (the prefix filter of
  Chaudhuri, Ganti and Kaushik, 2006). Deferred lists are only probed to verify candidate pairs.
* The rest of each long list is split into blocks, and block pairs are distributed across all tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from pickmetrics.operators.extract import accepted_picks
from pickmetrics.operators.skew import skew_join
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.workspace import materialize

_PICK_LIST_KEYS = ["pick_date", "pick_list_id"]
_PAIR_KEYS = ["article_a", "article_b"]


def article_pair_affinity(
    picks: DataFrame,
    min_lists: int = 3,
    block_size: int = 128,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return article pairs that share at least ``min_lists`` pick lists, with their lift.

    Lists with more than ``block_size`` articles are treated as long; this does not affect results.
    """
    distinct_entries = (
        accepted_picks(picks, settings)
        .filter((col("pick_list_id") != "") & (col("article_id") != ""))
        .select(*_PICK_LIST_KEYS, "article_id")
        .distinct()
    )
    entries = materialize(distinct_entries, "list-entries")
    list_lengths = entries.groupBy(*_PICK_LIST_KEYS).agg(count("*").alias("length"))
    num_lists, max_length = list_lengths.agg(count("*"), F.max("length")).first()

    article_counts = entries.groupBy("article_id").agg(count("*").alias("lists"))
    frequent_articles = materialize(
        article_counts.filter(col("lists") >= min_lists), "articles"
    )
    entries = skew_join(entries, frequent_articles.select("article_id"), ["article_id"])

    if (max_length or 0) <= block_size:
        pairs = _pairs_within_blocks(
            _split_into_blocks(entries.withColumn("blocks", lit(1)))
        )
        pairs = pairs.groupBy(*_PAIR_KEYS).agg(count("*").alias("lists_both"))
    else:
        long_lists = list_lengths.filter(col("length") > block_size)
        pairs = _count_pairs_with_long_lists(entries, long_lists, min_lists, block_size)

    pairs = pairs.filter(col("lists_both") >= min_lists)
    for side in "ab":
        key = f"article_{side}"
        pairs = skew_join(pairs, frequent_articles.toDF(key, f"lists_{side}"), [key])
    lists_both, lists_a, lists_b = (
        col(f"lists_{s}").cast("double") for s in ("both", "a", "b")
    )
    lift = lists_both * num_lists / (lists_a * lists_b)
    return pairs.select(
        *_PAIR_KEYS, "lists_both", "lists_a", "lists_b", lift.alias("lift")
    )


def _count_pairs_with_long_lists(
    entries: DataFrame, long_lists: DataFrame, min_lists: int, block_size: int
) -> DataFrame:
    """Compute the exact ``lists_both`` for every candidate pair that may reach ``min_lists``."""
    with_length = skew_join(entries, long_lists, _PICK_LIST_KEYS, "left")
    window = Window.partitionBy("article_id").orderBy(desc("length"), *_PICK_LIST_KEYS)
    ranked = with_length.dropna(subset="length").withColumn(
        "place", row_number().over(window)
    )
    deferred = materialize(
        ranked.filter(col("place") < min_lists).select(*entries.columns), "held"
    )

    prefix = with_length.join(deferred, entries.columns, "left_anti")
    block_count = coalesce(ceil(col("length") / block_size).cast("int"), lit(1))
    blocks = materialize(
        _split_into_blocks(prefix.withColumn("blocks", block_count)), "blocks"
    )
    candidates = (
        _pairs_within_blocks(blocks)
        .unionByName(_pairs_across_blocks(blocks))
        .groupBy(*_PAIR_KEYS)
        .count()
    )

    deferred_lists = deferred.groupBy("article_id").agg(
        collect_list(struct(*_PICK_LIST_KEYS))
    )
    for side in "ab":
        key = f"article_{side}"
        candidates = skew_join(
            candidates, deferred_lists.toDF(key, f"held_{side}"), [key], "left"
        )
    lists_to_probe = coalesce(
        array_union("held_a", "held_b"), "held_a", "held_b", array()
    )
    probes = candidates.filter(col("count") + size(lists_to_probe) >= min_lists).select(
        *_PAIR_KEYS, "count", inline_outer(lists_to_probe)
    )

    long_entries = with_length.dropna(subset="length").select(
        *_PICK_LIST_KEYS, "article_id", lit(True)
    )
    for side in "ab":
        key = f"article_{side}"
        probes = probes.join(
            long_entries.toDF(*_PICK_LIST_KEYS, key, f"has_{side}"),
            [*_PICK_LIST_KEYS, key],
            "left",
        )
    probe_matches = count_if(col("has_a") & col("has_b"))
    return probes.groupBy(*_PAIR_KEYS).agg(
        (F.max("count") + probe_matches).alias("lists_both")
    )


def _split_into_blocks(entries: DataFrame) -> DataFrame:
    """Hash each list's articles into the number of blocks given by ``blocks``, and sort each."""
    block = pmod(F.hash("article_id"), col("blocks")).alias("block")
    articles = sort_array(collect_list("article_id")).alias("articles")
    return entries.groupBy(*_PICK_LIST_KEYS, "blocks", block).agg(articles)


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(
        "articles", posexplode("articles").alias("place", "article_a")
    )
    later_articles = F.slice("articles", col("place") + 2, size("articles"))
    return exploded.select("article_a", explode(later_articles).alias("article_b"))


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    later_block = explode(sequence(col("block") + 1, col("blocks") - 1)).alias("other")
    earlier_block = explode(sequence(lit(0), col("block") - 1)).alias("own")
    left = blocks.filter("block < blocks - 1").select(
        *_PICK_LIST_KEYS, col("block").alias("own"), later_block, "articles"
    )
    right = blocks.filter("block > 0").select(
        *_PICK_LIST_KEYS,
        earlier_block,
        col("block").alias("other"),
        col("articles").alias("others"),
    )
    # Block pairs are small but expensive to expand, so Spark must not coalesce partitions by size.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*_PICK_LIST_KEYS, "own", "other"]
    block_pairs = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), keys
    )
    return (
        block_pairs.select(explode("articles").alias("x"), "others")
        .select("x", explode("others").alias("y"))
        .select(
            least("x", "y").alias("article_a"), greatest("x", "y").alias("article_b")
        )
    )
