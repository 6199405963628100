"""Test text counts against a pure Python reference, and per-source outlier thresholds."""

import re
from collections import Counter

from pyspark.sql.functions import lit

from pickmetrics.llm.quality_rules import COUNT_COLUMNS, apply_rules, add_text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    get_executed_plan,
    prose,
    with_colliding_columns,
    words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def count_plainly(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_and_base_rules_match_python_reference(spark):
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c",
        "x\nx\n \n \nx \nx\r\nx",
        "<#>|*$%&!",
        "ab c d a bc d",
    ]
    texts += [prose(seed, 20 * seed, vocabulary=9) for seed in range(15)]
    texts += [
        " ".join(part)
        for part in (
            unique_words[:49],
            unique_words[:50],
            unique_words + unique_words[:20],
        )
    ]
    texts += [" ".join(unique_words + unique_words[:21])] * 2
    docs = make_documents(spark, texts).withColumns(
        dict.fromkeys(["lang", "source"], lit(None).cast("string"))
    )
    result_df = apply_rules(
        with_colliding_columns(docs, "n_words", "kept", "failed_signals")
    )

    rows = collect_sorted_by_id(result_df)
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(count_plainly, texts)
    )
    assert [row.base_failed for row in rows[-5:]] == [True, False, False, True, True]
    assert not any(row.kept for row in rows if row.base_failed)
    assert_colliding_columns_preserved(rows)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        get_executed_plan(result_df) + get_executed_plan(add_text_counts(docs)),
    )
    assert apply_rules(docs.limit(0)).collect() == []


def test_outlier_thresholds_vary_by_source(spark):
    def make_table_text(seed):
        return prose(seed, 120).replace(" ", "| ")

    rows = [(n, prose(n, 120), "en", "news") for n in range(300)]
    rows += [(n, make_table_text(n), "en", "tables") for n in range(300, 360)]
    groups = [("en", "tables"), ("en", "news"), ("en", "tiny"), (None, None)]
    rows += [(1_000 + n, make_table_text(0), *group) for n, group in enumerate(groups)]
    rows += [(2_000, prose(0, 120), "rare", "tiny")]

    results = collect_sorted_by_id(
        apply_rules(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    )
    failures = {row.doc_id: row.failed_signals for row in results if not row.kept}
    assert failures == dict.fromkeys([1_001, 1_002, 1_003], ["symbols"])
